"""Parquet tables partitioned by run, whose runs appear in all tables at once.

Every run has two slots in each table. A new version is written to the slot that readers don't see; when all tables
have theirs, one appended row of the manifest makes it the visible one. So a writer can
stop anywhere: readers go on seeing the version before, or none, and the next attempt overwrites the hidden slot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tradewatch.schema import TABLE_SCHEMAS, TRADE_LOG_SCHEMA


MANIFEST = "_published"
MANIFEST_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("slot", IntegerType()),
        StructField("version", LongType()),
        StructField("epoch_id", LongType()),
        StructField("scored_at", TimestampType()),
    ]
)
SLOT = StructField("slot", IntegerType())


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema; no files yet gives zero rows with that schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_trade_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored trade log with its declared 13-column schema, never an inferred one."""
    return read_with_schema(spark, path, TRADE_LOG_SCHEMA)


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published runs of a table under ``root`` with its declared schema (batch_id is a long).

    Only the folders of the visible versions are read.
    """
    schema = TABLE_SCHEMAS[name]
    visible = [2 * batch_id + row["slot"] for batch_id, row in published_runs(spark, root).items()]
    table = read_with_schema(spark, table_location(root, name), StructType([*schema.fields, SLOT]))
    return table.filter((2 * F.col("batch_id") + F.col("slot")).isin(visible)).select(*schema.fieldNames())


def published_runs(spark: SparkSession, root: str) -> dict[int, Row]:
    """The manifest's latest row of each run."""
    rows = read_with_schema(spark, table_location(root, MANIFEST), MANIFEST_SCHEMA)
    latest = rows.groupBy("batch_id").agg(F.max_by(F.struct(*rows.columns), "version").alias("row"))
    return {row["batch_id"]: row["row"] for row in latest.collect()}


def publish_runs(marks: DataFrame, root: str, published: dict[int, Row]) -> None:
    """Make the hidden slots of the runs in ``marks`` (batch_id, epoch_id, scored_at) the visible ones, all with one file."""
    version = 1 + max((row["version"] for row in published.values()), default=0)
    rows = marks.select("batch_id", hidden_slot(published).alias("slot"), F.lit(version).cast("long").alias("version"), "epoch_id", "scored_at")
    rows.coalesce(1).write.mode("append").parquet(table_location(root, MANIFEST))


def hidden_slot(published: dict[int, Row]) -> F.Column:
    """The slot of column batch_id that readers don't see."""
    in_first = [batch_id for batch_id, row in published.items() if row["slot"] == 0]
    return F.col("batch_id").isin(in_first).cast("int")


def write_runs(df: DataFrame, root: str, name: str, published: dict[int, Row]) -> None:
    """Write rows to the hidden slots of their runs, replacing what an earlier attempt left there.

    Dynamic partition overwrite leaves every other run alone; a run with no rows writes nothing.
    """
    schema = TABLE_SCHEMAS[name]
    (
        df.select(*schema.fieldNames(), hidden_slot(published).alias("slot"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", "slot")
        .parquet(table_location(root, name))
    )


def clear_run(spark: SparkSession, root: str, name: str, batch_id: int, slot: int) -> None:
    """Empty one slot of a run, if it holds rows: a run without rows must not show those of an earlier attempt."""
    fields = [f for f in TABLE_SCHEMAS[name].fields if f.name != "batch_id"]
    path = f"{table_location(root, name)}/batch_id={batch_id}/slot={slot}"
    if not read_with_schema(spark, path, StructType(fields)).isEmpty():
        spark.createDataFrame([], StructType(fields)).write.mode("overwrite").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a derived table in full."""
    df.write.mode("overwrite").parquet(path)
