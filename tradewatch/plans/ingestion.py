"""Jobs that ingest the trade topic into the run-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.functions.grading import risk_level
from tradewatch.operators.reports import by_risk_score
from tradewatch.schema import FLAGGED_TRADES_COLUMNS
from tradewatch.plans import outbox
from tradewatch.session import scratch_root
from tradewatch.sources.tables import overwrite, read_table
from tradewatch.sources.topic import read_topic, read_topic_stream, table_path
from tradewatch.streaming import ingest

TOPIC_TABLE = "trade_messages"


def ingest_topic_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Drain the topic as a stream into a fresh table root and return the root."""
    root = root or scratch_root(spark, "ingest")
    ingest.run_ingest(read_topic_stream(spark, table_path(data_dir, TOPIC_TABLE)), root)
    return root


def ingest_topic_batch(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Process the whole topic as one batch through the same land-and-score steps."""
    root = root or scratch_root(spark, "ingest")
    ingest.process_batch(read_topic(spark, table_path(data_dir, TOPIC_TABLE)), root)
    return root


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the three tables and return the scored trade table."""
    return read_table(spark, ingest_topic_stream(spark, data_dir), "cleaned_trades")


def raw_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic run by run and return the raw trade table."""
    return read_table(spark, ingest_topic_batch(spark, data_dir), "raw_trades")


def cleaned_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic run by run and return the scored trade table."""
    return read_table(spark, ingest_topic_batch(spark, data_dir), "cleaned_trades")


def flagged_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic run by run and return the alert table."""
    return read_table(spark, ingest_topic_batch(spark, data_dir), "flagged_trades")


def alert_report_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged-trade report over the alert table that the ingest wrote."""
    root = ingest_topic_stream(spark, data_dir)
    flagged = read_table(spark, root, "flagged_trades")
    cols = [c for c in FLAGGED_TRADES_COLUMNS if c != "trade_timestamp"]
    report = flagged.select(*cols, risk_level(F.col("risk_score")).alias("risk_level"))
    path = f"{root}/reports/mart_flagged_trades"
    overwrite(report, path)
    return by_risk_score(spark.read.parquet(path))


def publish_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the waiting tickets onto an ingested topic, ingest them and return those that raise alerts.

    The topic is copied first, since the given one is only read. The tickets form a run of their own.
    """
    root = scratch_root(spark, "publish_to_alerts")
    archive = f"{root}/topic"
    read_topic(spark, table_path(data_dir, TOPIC_TABLE)).write.parquet(archive)
    ingest.run_ingest(read_topic_stream(spark, archive), root)
    before = ingest.landed_runs(spark, root)
    outbox.publish(outbox.trade_valuation(spark, data_dir), archive, outbox.TOPIC_NAME, side_root=f"{root}/side")
    ingest.run_ingest(read_topic_stream(spark, archive), root)
    alerts = read_table(spark, root, "flagged_trades").filter(~F.col("batch_id").isin(before))
    return by_risk_score(alerts.select(
        "trade_id", "trader_id", "stock_symbol", "order_type", "quantity", "price", "trade_value", "suspicious_type",
        "risk_score", risk_level(F.col("risk_score")).alias("risk_level"),
    ))


def ingest_replay(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Ingest the topic, process one written run again, and count rows per table and run.

    Without an explicit batch_id the run with the most landed trades is replayed.
    """
    root = ingest_topic_stream(spark, data_dir)
    if batch_id is None:
        busiest = (
            ingest.landed_trades(spark, root).groupBy("batch_id").count()
            .orderBy(F.desc("count"), "batch_id").limit(1).collect()
        )
        if not busiest:
            return ingest.table_counts(spark, root)
        batch_id = busiest[0].batch_id
    ingest.replay_run(spark, root, batch_id)
    return ingest.table_counts(spark, root)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic as a stream and return the quarantined records with their reason."""
    root = ingest_topic_stream(spark, data_dir)
    return ingest.quarantined(spark, root).select("partition", "offset", "batch_id", "reason", "payload")


def ingest_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table of an ingest that drops records delivered again within a minute."""
    root = scratch_root(spark, "deduplicated")
    ingest.run_ingest(read_topic_stream(spark, table_path(data_dir, TOPIC_TABLE)), root, redelivery_seconds=60)
    return read_table(spark, root, "flagged_trades")
