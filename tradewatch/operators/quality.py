"""The seven declared data checks on staged trades. A check passes when it returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.schema import ACCEPTED_SIDES

NOT_NULL_COLUMNS = ["trade_id", "trader_id", "order_type", "quantity", "price"]


def check_unique(staged: DataFrame, column: str = "trade_id") -> DataFrame:
    """Values held by two or more rows, with their row count; NULLs are ignored."""
    return (
        staged.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_not_null(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column with its NULL count, from a single aggregation pass."""
    columns = columns or NOT_NULL_COLUMNS
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)")).select(
        "column_name", F.col("null_rows").cast("long")
    )


def check_accepted_values(staged: DataFrame, column: str = "order_type", values: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row count."""
    values = values or ACCEPTED_SIDES
    return (
        staged.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def quality_report(staged: DataFrame) -> DataFrame:
    """Each of the seven checks with its failure count and verdict.

    Failures are the rows a check returns: repeated ids, NULLs in the column, or distinct
    unaccepted values.
    """
    unique = check_unique(staged).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("check_name"), F.lit("trade_id").alias("column_name"), "failures"
    )
    nulls = check_not_null(staged).select(
        F.lit("not_null").alias("check_name"), "column_name", F.col("null_rows").alias("failures")
    )
    accepted = check_accepted_values(staged).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("accepted_values").alias("check_name"), F.lit("order_type").alias("column_name"), "failures"
    )
    return unique.unionByName(nulls).unionByName(accepted).select(
        "check_name", "column_name", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed")
    )


class QualityGateError(RuntimeError):
    """Raised by a strict report refresh when at least one data check fails.

    ``failures`` holds the failing rows of the quality report, ``result`` what the job wrote all the same.
    """

    def __init__(self, message: str, failures: DataFrame, result: DataFrame | None = None):
        super().__init__(message)
        self.failures = failures
        self.result = failures if result is None else result
