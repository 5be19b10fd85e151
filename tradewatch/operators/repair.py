"""Repair of the stored trade log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_repeated_runs(log: DataFrame) -> DataFrame:
    """The log without runs that a retry stored again; of runs with equal content the earliest stays.

    A run is all rows with one ingestion_timestamp. Two runs have equal content when they hold the
    same set of distinct rows, ingestion_timestamp aside. Rows repeated within a kept run all
    stay, and so do runs that share only some rows.

    Runs are compared by their number of distinct rows and two sums of 64-bit row hashes, so no run is
    ever gathered in one place.
    """
    content = F.to_json(F.struct(*[c for c in log.columns if c != "ingestion_timestamp"]), {"ignoreNullFields": "false"})
    rows = log.select("ingestion_timestamp", F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b")).distinct()
    total = lambda name: F.sum(F.col(name).cast("decimal(20,0)")).alias(name)
    runs = rows.groupBy("ingestion_timestamp").agg(F.count("*").alias("n"), total("a"), total("b"))
    kept = runs.groupBy("n", "a", "b").agg(F.min("ingestion_timestamp").alias("kept_run"))
    return log.join(kept, F.col("ingestion_timestamp").eqNullSafe(F.col("kept_run")), "left_semi")
