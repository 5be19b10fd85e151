"""Jobs that run continuous feeds over the trade topic until the available records are drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_with_schema
from tradewatch.sources.topic import read_topic_stream, table_path
from tradewatch.streaming import feeds

TOPIC_TABLE = "trade_messages"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(data_dir, TOPIC_TABLE))


def _drain_append(spark: SparkSession, feed: DataFrame, name: str) -> DataFrame:
    root = scratch_root(spark, name)
    feeds.append_to_files(feed, f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(feed.schema).parquet(f"{root}/out")


def _drain_table(spark: SparkSession, feed: DataFrame, name: str, finish=None) -> DataFrame:
    root = scratch_root(spark, name)
    feeds.rewrite_table(feed, f"{root}/out", f"{root}/_checkpoint", finish).awaitTermination()
    return spark.read.parquet(f"{root}/out")


def read_trade_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic read as a stream: position, broker time and payload text."""
    return _drain_append(spark, feeds.topic_positions(_stream(spark, data_dir)), "topic")


def stream_labelled_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices for labelled records, appended as the stream is read."""
    return _drain_append(spark, feeds.notice_stream(_stream(spark, data_dir)), "notices")


def stream_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of the topic stream: records, labelled and normal."""
    return _drain_table(spark, feeds.feed_totals(_stream(spark, data_dir)), "feed_summary")


def stream_trader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trader-and-desk profiles over the cleaned trade stream."""
    return _drain_table(
        spark, feeds.profile_stream(_stream(spark, data_dir)), "trader_profiles", feeds.finish_profiles
    )


def stream_wash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wash pairs matched continuously, with legs in different micro-batches.

    One feed decodes the topic and stores the legs; the other matches them.
    """
    root = scratch_root(spark, "wash_legs")
    legs = feeds.wash_legs(_stream(spark, data_dir))
    feeds.append_to_files(legs, f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    stored = spark.readStream.schema(legs.schema).parquet(f"{root}/out")
    feeds.append_wash_pairs(stored, f"{root}/pairs", f"{root}/_pairs_checkpoint").awaitTermination()
    schema = feeds.wash_pair_stream(stored).schema
    return read_with_schema(spark, f"{root}/pairs", schema).select(*schema.names)
