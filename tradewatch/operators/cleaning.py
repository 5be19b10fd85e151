"""Cleaning decoded trades: required fields, positive finite amounts, casing and event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.functions.schedule import batch_id_of_run, run_day_after, run_instant
from tradewatch.functions.timeparse import parse_event_time
from tradewatch.operators.decode import all_fields_null

REQUIRED_FIELDS = ["trade_id", "trader_id", "stock_symbol", "quantity", "price"]
_INF = float("inf")


def finite_positive(col: Column) -> Column:
    """col > 0 and finite. Spark orders NaN above every number, so NaN is excluded explicitly."""
    return (col > 0) & ~F.isnan(col) & (col < F.lit(_INF))


def is_valid_trade() -> Column:
    """The row-level cleaning predicate: required fields present, positive finite amounts."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond & (F.col("quantity") > 0) & finite_positive(F.col("price"))


def rejection_reason() -> Column:
    """The first cleaning check a decoded record fails, or NULL when it passes."""
    reason = F.when(all_fields_null(), F.lit("undecodable"))
    for c in REQUIRED_FIELDS:
        reason = reason.when(F.col(c).isNull(), F.lit(f"missing_{c}"))
    return (
        reason.when(F.col("quantity") <= 0, F.lit("bad_quantity"))
        .when(~finite_positive(F.col("price")), F.lit("bad_price"))
    )


def with_run(records: DataFrame, broker_time: str = "timestamp") -> DataFrame:
    """Add the scheduled run that consumes each record: run_at and its yyyymmdd batch_id."""
    run_day = run_day_after(F.col(broker_time))
    return records.withColumn("_run_day", run_day).withColumn(
        "batch_id", batch_id_of_run(F.col("_run_day"))
    ).withColumn("run_at", run_instant(F.col("_run_day"))).drop("_run_day")


def standardize(trades: DataFrame) -> DataFrame:
    """Upper-case symbol and side (not trimmed) and parse the event time text."""
    return (
        trades.withColumn("stock_symbol", F.upper("stock_symbol"))
        .withColumn("order_type", F.upper("order_type"))
        .withColumn("trade_timestamp", parse_event_time(F.col("timestamp")))
    )


def keep_valid_trades(decoded: DataFrame) -> DataFrame:
    """Decoded trades that pass cleaning, standardized. Repeats and repeated ids all stay."""
    return standardize(decoded.filter(is_valid_trade()))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Decoded records that cleaning drops, with the first check each one fails."""
    return decoded.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def with_notional(trades: DataFrame) -> DataFrame:
    """Recomputed notional: unrounded quantity * price, beside the sender's trade_value."""
    return trades.withColumn("trade_value_calc", F.col("quantity") * F.col("price"))


def with_trade_value(tickets: DataFrame) -> DataFrame:
    """Set trade_value to quantity * price at two decimals, as the publisher sends it."""
    return tickets.withColumn("trade_value", F.round(F.col("quantity") * F.col("price"), 2))
