"""Ingest of the trade topic, run by run, into the raw, scored and alert tables.

The ingest works in two steps:

1. Land. Each micro-batch's records are decoded once and assigned to their scheduled run (batch_id). Every decoded
   record is appended to a landing table with the first cleaning check it fails (NULL when it
   passes; the payload text is kept only for failures), and the failures are copied to a
   quarantine table. Both are partitioned by (batch_id, epoch_id), so a replayed micro-batch
   rewrites only its own partitions and landing is idempotent.
2. Score. After the drain, every run with newly landed records is scored once from all of its
   landed trades, however many micro-batches they came in, and its partitions of raw_trades,
   cleaned_trades and flagged_trades are replaced, in all three at once. A run that later receives more records is
   scored again then. Statistics never mix runs; a late trade is scored with the run it arrives in.

Progress lives in a streaming checkpoint under the same root as the tables, so a restart reads
only new records. Readers of the tables see a run's latest complete version, wherever a writer stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators.cleaning import rejection_reason, standardize, with_run
from tradewatch.operators.decode import decode_payloads, payload_text
from tradewatch.operators.rules import score_trades
from tradewatch.schema import FLAGGED_TRADES_COLUMNS, RAW_TRADES_COLUMNS, TRADE_FIELDS
from tradewatch.session import spread
from tradewatch.streaming.redelivery import drop_redeliveries
from tradewatch.sources.tables import clear_run, publish_runs, published_runs, read_table, read_with_schema, table_location, write_runs

LANDING = "_landing"
QUARANTINE = "quarantine"
CHECKPOINT = "_checkpoints/ingest"

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("broker_time", T.TimestampType()),
        *[T.StructField(n, t) for n, t in TRADE_FIELDS],
        T.StructField("trade_timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("epoch_id", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("epoch_id", T.LongType()),
    ]
)

#: Runs that are scored, kept in memory and written together.
RUNS_AT_ONCE = 50


def decode_records(records: DataFrame) -> DataFrame:
    """Topic records decoded, with position, run and broker time kept."""
    with_runs = with_run(spread(records)).withColumnRenamed("timestamp", "broker_time")
    return decode_payloads(with_runs, keep=("partition", "offset", "batch_id", "run_at", "broker_time", "value"))


def _write_by_epoch(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write one micro-batch's rows under (batch_id, epoch_id), replacing only those partitions.

    The rebalance hint lets adaptive execution cut the rows into files of the advisory size per
    run: small runs become one file, a large or skewed run is split across many tasks. Later
    reads of a run (and the tables written from them) inherit that layout.
    """
    (
        df.select(*schema.fieldNames())
        .hint("rebalance", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "epoch_id")
        .parquet(path)
    )


def land(records: DataFrame, root: str, epoch_id: int, redelivery_seconds: int | None = None) -> list[int]:
    """Step 1: land one micro-batch's decoded records, quarantine the rejected ones.

    With ``redelivery_seconds``, records that repeat another within that time are dropped first.

    Returns the runs the micro-batch touched, found from the partition folders it wrote, so no
    step of a micro-batch lists or reads the landing history of other runs.
    """
    spark = records.sparkSession
    if redelivery_seconds is not None:
        records = drop_redeliveries(records, root, epoch_id, redelivery_seconds)
    decoded = decode_records(records).withColumn("epoch_id", F.lit(epoch_id).cast("long"))
    reason = rejection_reason()
    landed = standardize(decoded.withColumn("reason", reason)).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), payload_text("value"))
    )
    _write_by_epoch(landed, table_location(root, LANDING), LANDING_SCHEMA)
    touched = landed_runs(spark, root, epoch_id)
    if touched:
        this_epoch = [f"{table_location(root, LANDING)}/batch_id={b}/epoch_id={epoch_id}" for b in touched]
        rejected = _read_parts(spark, root, this_epoch).filter(F.col("reason").isNotNull())
        _write_by_epoch(rejected, table_location(root, QUARANTINE), QUARANTINE_SCHEMA)
    return touched


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _run_ids(spark: SparkSession, pattern: str, level: int) -> list[int]:
    """batch_id values of the partition folders matching a glob; ``level`` 1 when the glob
    ends at the batch_id folder, 2 when it ends one level below."""
    hpattern, fs = _fs(spark, pattern)
    ids = set()
    for st in fs.globStatus(hpattern) or []:
        folder = st.getPath() if level == 1 else st.getPath().getParent()
        ids.add(int(folder.getName().split("=", 1)[1]))
    return sorted(ids)


def landed_runs(spark: SparkSession, root: str, epoch_id: int | None = None) -> list[int]:
    """Runs with landed records (from one micro-batch, or from any), from partition folder names."""
    if epoch_id is None:
        return _run_ids(spark, f"{table_location(root, LANDING)}/batch_id=*", 1)
    return _run_ids(spark, f"{table_location(root, LANDING)}/batch_id=*/epoch_id={epoch_id}", 2)


def changed_runs(spark: SparkSession, root: str) -> list[int]:
    """Runs whose newest landed micro-batch is not part of their scores yet."""
    pattern, fs = _fs(spark, f"{table_location(root, LANDING)}/batch_id=*/epoch_id=*")
    newest: dict[int, int] = {}
    for found in fs.globStatus(pattern) or []:
        batch_id, epoch_id = (int(p.getName().split("=", 1)[1]) for p in (found.getPath().getParent(), found.getPath()))
        newest[batch_id] = max(epoch_id, newest.get(batch_id, -1))
    scored = {batch_id: row["epoch_id"] for batch_id, row in published_runs(spark, root).items()}
    return sorted(b for b, epoch in newest.items() if b not in scored or scored[b] < epoch)


def _read_parts(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    return (
        spark.read.schema(LANDING_SCHEMA)
        .option("basePath", table_location(root, LANDING))
        .parquet(*paths)
    )


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_with_schema(spark, table_location(root, LANDING), LANDING_SCHEMA)


def landed_trades(spark: SparkSession, root: str, batch_ids: list[int] | None = None) -> DataFrame:
    """Landed records that passed cleaning: every run seen so far, or only the given runs.

    Given runs are read from their own partition folders, without listing the rest.
    """
    if batch_ids is None:
        landed = _landed(spark, root)
    else:
        landed = _read_parts(spark, root, [f"{table_location(root, LANDING)}/batch_id={b}" for b in batch_ids])
    return landed.filter(F.col("reason").isNull()).drop("reason", "payload")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records with their reason, one row per record."""
    return read_with_schema(spark, table_location(root, QUARANTINE), QUARANTINE_SCHEMA).drop("epoch_id")


def score_runs(
    spark: SparkSession,
    root: str,
    batch_ids: list[int],
    config: RuleConfig = DEFAULT_RULES,
    processed_at: dt.datetime | None = None,
    on_written: Callable[[str], None] = lambda name: None,
) -> None:
    """Step 2: score whole runs from their landed trades and replace them in all three tables at once.

    ingestion_timestamp is one processing time per run, never earlier than the run instant.
    ``on_written`` is told the name of each table when its rows are written, before readers see them.
    """
    if not batch_ids:
        return
    processed_at = processed_at or dt.datetime.now(dt.timezone.utc)
    landed = landed_trades(spark, root, batch_ids)
    epochs = _read_parts(spark, root, [f"{table_location(root, LANDING)}/batch_id={b}" for b in batch_ids])
    trades = landed.drop("epoch_id")
    stamped = trades.withColumn(
        "ingestion_timestamp", F.greatest(F.lit(processed_at).cast("timestamp"), F.col("run_at"))
    )
    # The scored runs feed three writes; keep them (memory, spilling to disk) for those writes.
    # A lost executor recomputes its share from the landing table.
    scored = score_trades(stamped, config).persist(StorageLevel.MEMORY_AND_DISK)
    published = published_runs(spark, root)
    try:
        flagged = scored.filter("is_flagged").select(*FLAGGED_TRADES_COLUMNS, "batch_id")
        tables = {"raw_trades": scored.select(*RAW_TRADES_COLUMNS, "batch_id"), "cleaned_trades": scored, "flagged_trades": flagged}
        for name, rows in tables.items():
            write_runs(rows, root, name, published)
            on_written(name)
        with_alerts = {row["batch_id"] for row in flagged.select("batch_id").distinct().collect()}
        for batch_id in set(batch_ids) - with_alerts:
            clear_run(spark, root, "flagged_trades", batch_id, int(batch_id in published and published[batch_id]["slot"] == 0))
    finally:
        scored.unpersist()
    marks = epochs.groupBy("batch_id").agg(F.max("epoch_id").alias("epoch_id")).withColumn("scored_at", F.lit(processed_at).cast("timestamp"))
    publish_runs(marks, root, published)


def process_batch(records: DataFrame, root: str, config: RuleConfig = DEFAULT_RULES, epoch_id: int = 0) -> None:
    """Land one batch of records and score the runs it touched."""
    land(records, root, epoch_id)
    score_changed_runs(records.sparkSession, root, config)


def score_changed_runs(
    spark: SparkSession, root: str, config: RuleConfig = DEFAULT_RULES, now: dt.datetime | None = None, before: int | None = None
) -> list[int]:
    """Score every run with records that its tables lack, in order and a bounded number of runs at a time.

    With ``before``, that run and all later ones are left for the next time.
    """
    changed = [b for b in changed_runs(spark, root) if before is None or b < before]
    for i in range(0, len(changed), RUNS_AT_ONCE):
        score_runs(spark, root, changed[i : i + RUNS_AT_ONCE], config, processed_at=now)
    return changed


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def run_ingest(stream: DataFrame, root: str, config: RuleConfig = DEFAULT_RULES, redelivery_seconds: int | None = None) -> None:
    """Drain the available records of a topic stream into the tables under ``root``, then stop.

    Micro-batches only land their records; the runs they touched are scored after the drain, and so
    are runs that an interrupted ingest landed but did not score.
    """
    drain(stream, root, redelivery_seconds)
    score_changed_runs(stream.sparkSession, root, config)


def drain(stream: DataFrame, root: str, redelivery_seconds: int | None = None) -> None:
    """Land the available records of a topic stream under ``root``. Refuses to start when tables
    exist without the streaming checkpoint: a fresh checkpoint would restart at epoch 0 and
    land history again.
    """
    spark = stream.sparkSession
    checkpoint = table_location(root, CHECKPOINT)
    if _exists(spark, table_location(root, LANDING)) and not _exists(spark, checkpoint):
        raise RuntimeError(f"tables under {root} exist without their ingest checkpoint {checkpoint}")
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: land(df, root, epoch, redelivery_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay_run(spark: SparkSession, root: str, batch_id: int, config: RuleConfig = DEFAULT_RULES) -> None:
    """Process an already written run again from its landed trades; its partitions are replaced."""
    score_runs(spark, root, [batch_id], config)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count per table and run."""
    parts = [
        read_table(spark, root, name).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "batch_id", "n_rows")
        for name in ("raw_trades", "cleaned_trades", "flagged_trades")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
