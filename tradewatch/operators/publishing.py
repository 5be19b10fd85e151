"""Outgoing trades: valuation, labelled-trade notices and feed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.operators.cleaning import with_trade_value
from tradewatch.schema import TRADE_COLUMNS


def value_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with trade_value set to quantity * price at two decimals, in the field order."""
    return with_trade_value(tickets).select(*TRADE_COLUMNS)


def labelled_notices(trades: DataFrame, keep: list[str] | tuple[str, ...] = ("trade_id",)) -> DataFrame:
    """One notice per trade the sender labels suspicious: type, trader, symbol and quantity."""
    return trades.filter(F.col("is_suspicious") == F.lit(True)).select(
        *keep, "suspicious_type", "trader_id", "stock_symbol", "quantity"
    )


def feed_counts(trades: DataFrame) -> DataFrame:
    """Total, labelled-suspicious and normal counts; a NULL label counts as normal."""
    return trades.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_suspicious") == F.lit(True)).alias("suspicious")
    ).withColumn("normal", F.col("total") - F.col("suspicious"))
