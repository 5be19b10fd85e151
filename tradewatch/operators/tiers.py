"""The history of every trader's risk tier, extended by new runs only.

Two tables are kept, both only ever added to: totals per run and trader, and the runs at which a trader's tier changed. A trader's tier
follows from the totals so far, so no stored trade is read again. An extension counts once its totals are written;
changes that a broken-off extension left behind are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewatch.functions.grading import trader_tier
from tradewatch.operators.reports import label_rate_pct, stage_trades
from tradewatch.schema import columns_of
from tradewatch.sources.tables import read_with_schema, table_location

TOTALS, CHANGES = "tier_totals", "tier_changes"
TRADER = ["trader_id", "trader_desk"]
TOTALS_SCHEMA = columns_of(run="timestamp", trader_id="string", trader_desk="string", trades="long", labelled="long", through="long")
CHANGES_SCHEMA = columns_of(
    trader_id="string", trader_desk="string", trader_risk_label="string", valid_from="timestamp", total_trades="long", suspicious_rate_pct="double",
    through="long",
)


def _add(rows: DataFrame, root: str, name: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("through").parquet(table_location(root, name))


def extend_tier_history(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Add the runs of the stored trade log that are later than all runs in the history under ``root``.

    A run is all rows with one ingestion_timestamp; rows without one belong to no run.
    """
    stored = read_with_schema(spark, table_location(root, TOTALS), TOTALS_SCHEMA)
    last = stored.agg(F.max("through")).first()[0]
    new = log.filter("ingestion_timestamp is not null" if last is None else F.col("ingestion_timestamp") > F.timestamp_micros(F.lit(last)))
    through = new.agg(F.max(F.unix_micros("ingestion_timestamp"))).first()[0]
    if through is None:
        return
    totals = stage_trades(new).groupBy(F.col("ingestion_timestamp").alias("run"), *TRADER).agg(
        F.count("*").alias("trades"), F.count_if("is_suspicious").alias("labelled")
    ).withColumn("through", F.lit(through).cast("long"))

    known = stored.groupBy(*TRADER).agg(F.sum("trades").alias("trades"), F.sum("labelled").alias("labelled"))
    by_run = Window.partitionBy(*TRADER).orderBy(F.col("run").asc_nulls_first())
    so_far = totals.unionByName(known, allowMissingColumns=True).withColumns({
        "total_trades": F.sum("trades").over(by_run), "total_labelled": F.sum("labelled").over(by_run),
    }).withColumn("suspicious_rate_pct", label_rate_pct("total_labelled", "total_trades"))
    graded = so_far.withColumn("trader_risk_label", trader_tier(F.col("suspicious_rate_pct")))
    changed = graded.withColumn("before", F.lag("trader_risk_label").over(by_run)).filter("run is not null and trader_risk_label is distinct from before")
    _add(changed.withColumnRenamed("run", "valid_from").select(*CHANGES_SCHEMA.fieldNames()), root, CHANGES)
    _add(totals, root, TOTALS)


def tier_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per trader, desk and span of runs with the same tier; the last span has no end."""
    complete = [row[0] for row in read_with_schema(spark, table_location(root, TOTALS), TOTALS_SCHEMA).select("through").distinct().collect()]
    changes = read_with_schema(spark, table_location(root, CHANGES), CHANGES_SCHEMA).filter(F.col("through").isin(complete))
    until = F.lead("valid_from").over(Window.partitionBy(*TRADER).orderBy("valid_from"))
    return changes.select(*TRADER, "trader_risk_label", "valid_from", until.alias("valid_to"), "total_trades", "suspicious_rate_pct")
