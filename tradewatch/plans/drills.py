"""Drills: the ingest stopped and started again at the worst moments.

A stored topic is one file, so a file stream would see every record at once. Where a drill needs records to
arrive in parts, they are copied to an inbox folder in several appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.operators.cleaning import with_run
from tradewatch.session import materialize, scratch_root
from tradewatch.sources.tables import read_table
from tradewatch.sources.topic import read_topic, read_topic_stream, table_path
from tradewatch.streaming import ingest


class Interrupted(Exception):
    """Stops a writer on purpose."""


def _deliver(records: DataFrame, inbox: str) -> None:
    records.drop("batch_id", "run_at").write.mode("append").parquet(inbox)


def _middle_run(records: DataFrame) -> int:
    runs = sorted(r.batch_id for r in with_run(records).select("batch_id").distinct().collect())
    return runs[len(runs) // 2]


def restart_in_two_phases(spark: SparkSession, data_dir: str, cut: int | None = None) -> tuple[str, int]:
    records = read_topic(spark, table_path(data_dir, "trade_messages"))
    cut = cut if cut is not None else _middle_run(records)
    root = scratch_root(spark, "restart")
    inbox = f"{root}/inbox"
    staged = with_run(records)
    _deliver(staged.filter(F.col("batch_id") <= cut), inbox)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    _deliver(staged.filter(F.col("batch_id") > cut), inbox)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    return root, cut


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored trades after an ingest that stops after some runs and starts again from its saved progress."""
    root, _ = restart_in_two_phases(spark, data_dir)
    return read_table(spark, root, "cleaned_trades")


def ingest_intraday(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Alerts after an ingest that starts twice, the first time while a run's records still arrive.

    ``cut`` is the broker time in microseconds that parts the two deliveries; without one it is the middle of the
    largest run.
    """
    records = with_run(read_topic(spark, table_path(data_dir, "trade_messages")))
    time = F.unix_micros("timestamp")
    if cut is None:
        span = records.groupBy("batch_id").agg(F.count("*").alias("n"), F.expr("(min(unix_micros(timestamp)) + max(unix_micros(timestamp))) div 2").alias("cut"))
        cut = span.orderBy(F.desc("n"), "batch_id").first()["cut"]
    root = scratch_root(spark, "intraday")
    for part in (records.filter(time < cut), records.filter(time >= cut)):
        _deliver(part, f"{root}/inbox")
        ingest.run_ingest(read_topic_stream(spark, f"{root}/inbox"), root)
    return read_table(spark, root, "flagged_trades")


def ingest_interrupted(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """What readers see per table and run after an ingest breaks off in the middle of writing a run, and after its restart.

    The ingest works through the runs in order and breaks off in ``batch_id`` (by default the last run with cleaned trades), when
    only the first of its three tables is written.
    """
    root = scratch_root(spark, "interrupted")
    stream = read_topic_stream(spark, table_path(data_dir, "trade_messages"))
    ingest.drain(stream, root)
    if batch_id is None:
        batch_id = ingest.landed_trades(spark, root).agg(F.max("batch_id")).first()[0]

    def stop(table: str) -> None:
        raise Interrupted(table)

    if batch_id is not None:
        ingest.score_changed_runs(spark, root, before=batch_id)
        try:
            ingest.score_runs(spark, root, [batch_id], on_written=stop)
        except Interrupted:
            pass
    interrupted = materialize(ingest.table_counts(spark, root))
    ingest.run_ingest(stream, root)
    phases = {"interrupted": interrupted, "finished": ingest.table_counts(spark, root)}
    first, second = (seen.select(F.lit(phase).alias("phase"), "table_name", "batch_id", "n_rows") for phase, seen in phases.items())
    return first.unionByName(second)
