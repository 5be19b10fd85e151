"""Jobs that publish trades to the topic: from the ticket outbox, or replayed from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.operators.decode import decode_payloads, encode_trades
from tradewatch.operators.publishing import feed_counts, labelled_notices, value_tickets
from tradewatch.schema import TRADE_COLUMNS
from tradewatch.session import scratch_root
from tradewatch.sources.tables import overwrite, read_trade_log
from tradewatch.sources.topic import read_topic, table_path, write_topic_archive

TICKETS_TABLE = "trade_tickets"
TOPIC_NAME = "equity-trades"


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outbox of trades waiting to be published."""
    return spark.read.parquet(table_path(data_dir, TICKETS_TABLE))


def trade_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox tickets with trade_value set to quantity * price at two decimals."""
    return value_tickets(tickets(spark, data_dir))


def encode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valued tickets encoded as topic records (symbol key, JSON value with nulls)."""
    return encode_trades(trade_valuation(spark, data_dir), keep=["trade_id"])


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valued tickets as records and decode them again with the topic's schema."""
    return decode_payloads(encode_trade_messages(spark, data_dir), keep=()).select(*TRADE_COLUMNS)


def labelled_trade_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices for outbox tickets labelled suspicious."""
    return labelled_notices(tickets(spark, data_dir))


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, labelled-suspicious and normal counts of the outbox."""
    return feed_counts(tickets(spark, data_dir))


def publish(trades: DataFrame, topic_root: str, topic: str, side_root: str | None = None) -> None:
    """Publish valued trades to a topic archive, with notices and feed counts as side outputs.

    For a Kafka topic, ``tradewatch.sources.topic.kafka_writer`` sends the same records with the
    producer settings (all replicas, 3 retries, 10 ms linger, gzip).
    """
    write_topic_archive(encode_trades(trades), topic_root, topic)
    if side_root:
        write_side_outputs(trades, side_root)


def write_side_outputs(trades: DataFrame, root: str) -> None:
    """Write the notices for labelled trades and the feed counts under ``root``."""
    overwrite(labelled_notices(trades), f"{root}/labelled_trade_notices")
    overwrite(feed_counts(trades), f"{root}/feed_summary")


def _published(spark: SparkSession, topic_root: str) -> DataFrame:
    records = read_topic(spark, topic_root)
    return records.select(F.get_json_object(F.col("value").cast("string"), "$.trade_id").alias("trade_id"), "key", "value")


def publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the outbox tickets, publish them keyed by symbol and return the written records."""
    root = scratch_root(spark, "publish")
    publish(trade_valuation(spark, data_dir), f"{root}/topic", TOPIC_NAME, side_root=f"{root}/side")
    return _published(spark, f"{root}/topic")


def replay_log_to_topic(spark: SparkSession, data_dir: str, topic: str = "equity-trades-replay") -> DataFrame:
    """Republish every stored log row (the twelve fields as stored) to the named topic."""
    root = scratch_root(spark, "replay")
    log = read_trade_log(spark, table_path(data_dir, "trade_log")).select(*TRADE_COLUMNS)
    write_topic_archive(encode_trades(log), f"{root}/{topic}", topic)
    return read_topic(spark, f"{root}/{topic}").select("key", "value")
