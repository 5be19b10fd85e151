"""Per-run comparison features: a trade against its trader's size and its symbol's price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators.stats import attach_group_stats


def trader_stats(trades: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Mean quantity and row count per scope and trader_id (compared exactly)."""
    return trades.groupBy(*scope, "trader_id").agg(
        F.avg("quantity").alias("avg_trader_quantity"),
        F.count(F.lit(1)).alias("trader_trade_count"),
    )


def symbol_stats(trades: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Plain (not volume-weighted) mean price per scope and symbol.

    When every price in the group is the same, that price is the mean exactly; a floating-point
    sum could otherwise leave it a unit in the last place off and show a deviation of 1e-14.
    """
    agg = trades.groupBy(*scope, "stock_symbol").agg(
        F.avg("price").alias("_avg"), F.min("price").alias("_min"), F.max("price").alias("_max")
    )
    mean = F.when(F.col("_min") == F.col("_max"), F.col("_min")).otherwise(F.col("_avg"))
    return agg.select(*scope, "stock_symbol", mean.alias("avg_stock_price"))


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("volume_spike_ratio", F.col("quantity") / F.col("avg_trader_quantity"))


def _with_deviation(df: DataFrame) -> DataFrame:
    avg = F.col("avg_stock_price")
    return df.withColumn("price_deviation_pct", F.abs((F.col("price") - avg) / avg * F.lit(100)))


def with_trader_features(
    trades: DataFrame, scope: Sequence[str] = ("batch_id",), config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Trader mean quantity and trade count in the scope, and the trade's ratio to that mean.

    The scope (by default the run) plus trader_id defines the population; the trade itself and
    repeated rows are part of it.
    """
    keys = [*scope, "trader_id"]
    return _with_ratio(attach_group_stats(trades, trader_stats(trades, scope), keys, config.max_broadcast_rows))


def with_price_features(
    trades: DataFrame, scope: Sequence[str] = ("batch_id",), config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Symbol mean price in the scope and the trade's absolute deviation from it in percent."""
    keys = [*scope, "stock_symbol"]
    return _with_deviation(attach_group_stats(trades, symbol_stats(trades, scope), keys, config.max_broadcast_rows))


def with_batch_features(
    trades: DataFrame, scope: Sequence[str] = ("batch_id",), config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Both feature sets. Both aggregates read the trades themselves; statistics never mix scopes."""
    by_trader, by_symbol = trader_stats(trades, scope), symbol_stats(trades, scope)
    out = attach_group_stats(trades, by_trader, [*scope, "trader_id"], config.max_broadcast_rows)
    out = attach_group_stats(out, by_symbol, [*scope, "stock_symbol"], config.max_broadcast_rows)
    return _with_deviation(_with_ratio(out))
