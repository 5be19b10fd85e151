"""Staging of the stored trade log, trader profiles and the two risk reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.functions.grading import risk_level, signed_notional, trader_tier
from tradewatch.functions.rounding import round_half_up
from tradewatch.functions.timeparse import parse_event_time
from tradewatch.operators.cleaning import finite_positive, is_valid_trade
from tradewatch.operators.rules import score_trades
from tradewatch.schema import CLEANED_TRADES_COLUMNS, FLAGGED_TRADES_COLUMNS

STAGED_COLUMNS = [
    "trade_id", "trader_id", "trader_desk", "stock_symbol", "exchange", "order_type", "quantity",
    "price", "trade_value", "is_suspicious", "suspicious_type", "ingestion_timestamp",
    "signed_trade_value",
]


def stage_trades(log: DataFrame) -> DataFrame:
    """Valid log rows with upper-cased codes, NORMAL for unlabelled types and a signed notional.

    Both ids must be present and both amounts positive and finite; the symbol is not checked.
    The signed notional tests the stored side exactly, so ' SELL', 'HOLD', '' and NULL get NULL.
    """
    kept = log.filter(
        F.col("trade_id").isNotNull()
        & F.col("trader_id").isNotNull()
        & (F.col("quantity") > 0)
        & finite_positive(F.col("price"))
    )
    return kept.select(
        "trade_id",
        "trader_id",
        "trader_desk",
        F.upper("stock_symbol").alias("stock_symbol"),
        F.upper("exchange").alias("exchange"),
        F.upper("order_type").alias("order_type"),
        "quantity",
        "price",
        "trade_value",
        "is_suspicious",
        F.coalesce(F.col("suspicious_type"), F.lit("NORMAL")).alias("suspicious_type"),
        "ingestion_timestamp",
        signed_notional(F.col("order_type"), F.col("quantity"), F.col("price")).alias("signed_trade_value"),
    )


def net_positions(staged: DataFrame) -> DataFrame:
    """Per (trader_id, stock_symbol): bought and sold quantity and the net signed notional.

    The signed notional is positive exactly for a stored side of 'BUY' and negative exactly for
    'SELL' (amounts are positive after staging), so its sign selects the side as stored, before
    upper-casing. Sides that are neither count nowhere; a pair without BUY or SELL rows has a
    NULL net value.
    """
    signed = F.col("signed_trade_value")
    return staged.groupBy("trader_id", "stock_symbol").agg(
        F.coalesce(F.sum(F.when(signed > 0, F.col("quantity"))), F.lit(0)).cast("long").alias("buy_quantity"),
        F.coalesce(F.sum(F.when(signed < 0, F.col("quantity"))), F.lit(0)).cast("long").alias("sell_quantity"),
        F.sum(signed).alias("net_signed_value"),
    )


def label_rate_pct(labelled: str, total: str) -> F.Column:
    """labelled * 100 / total as a double, rounded to two decimals by its binary value."""
    return round_half_up(F.col(labelled).cast("double") * F.lit(100.0) / F.col(total).cast("double"), 2)


def profile_aggregates() -> list:
    """Volume, value and label aggregates of a trader-and-desk profile."""
    return [
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.avg("quantity").alias("avg_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("trade_value").alias("total_trade_value"),
        F.avg("trade_value").alias("avg_trade_value"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_trade_count"),
        F.count_if(F.col("suspicious_type") == "WASH_TRADE").alias("wash_trade_count"),
        F.count_if(F.col("suspicious_type") == "SPOOFING").alias("spoofing_count"),
    ]


def trader_profiles(staged: DataFrame) -> DataFrame:
    """One row per (trader_id, trader_desk) over all staged history; a NULL desk is a group.

    first_trade_at and last_trade_at are ingestion times. The aggregation is partial on the map
    side, so a trader holding a large share of all trades does not load one task.
    """
    agg = staged.groupBy("trader_id", "trader_desk").agg(
        *profile_aggregates(),
        F.min("ingestion_timestamp").alias("first_trade_at"),
        F.max("ingestion_timestamp").alias("last_trade_at"),
    )
    return agg.select(
        "trader_id", "trader_desk", "total_trades", "total_quantity", "avg_quantity", "max_quantity",
        "total_trade_value", "avg_trade_value", "suspicious_trade_count", "wash_trade_count",
        "spoofing_count", label_rate_pct("suspicious_trade_count", "total_trades").alias("suspicious_rate_pct"),
        "first_trade_at", "last_trade_at",
    )


def trader_risk_report(profiles: DataFrame) -> DataFrame:
    """Profiles without average value, tiered by the sender-label rate."""
    return profiles.select(
        "trader_id", "trader_desk", "total_trades", "total_quantity", "avg_quantity", "max_quantity",
        "total_trade_value", "suspicious_trade_count", "wash_trade_count", "spoofing_count",
        "suspicious_rate_pct", "first_trade_at", "last_trade_at",
        trader_tier(F.col("suspicious_rate_pct")).alias("trader_risk_label"),
    )


def tier_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Traders and desks of the current risk report whose tier differs from the earlier one's, or that it lacks."""
    old = earlier.select(
        F.col("trader_id").alias("old_trader_id"), F.col("trader_desk").alias("old_trader_desk"),
        F.col("trader_risk_label").alias("old_label"), F.col("suspicious_rate_pct").alias("old_rate_pct"),
    )
    same = (F.col("trader_id") == F.col("old_trader_id")) & F.col("trader_desk").eqNullSafe(F.col("old_trader_desk"))
    return current.join(old, same, "left").filter(~F.col("trader_risk_label").eqNullSafe(F.col("old_label"))).select(
        "trader_id", "trader_desk", "old_label", F.col("trader_risk_label").alias("new_label"),
        "old_rate_pct", F.col("suspicious_rate_pct").alias("new_rate_pct"),
    )


def rescore_log(log: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Recompute features, rules, score and flag for every stored run of the log.

    A run is one distinct ingestion_timestamp, so a retried run is its own batch. Identifiers
    are compared as stored. The result keeps the rule columns and the label for downstream use.
    """
    kept = log.filter(is_valid_trade()).withColumn("trade_timestamp", parse_event_time(F.col("timestamp")))
    return score_trades(kept, config, scope=("ingestion_timestamp",))


def rescored_columns(scored: DataFrame) -> DataFrame:
    """The scored-trade table's columns, without the run id."""
    return scored.select(*CLEANED_TRADES_COLUMNS)


def flagged_trade_report(scored: DataFrame) -> DataFrame:
    """Flagged trades with three rule columns and severity.

    The label rule has no column, so a trade flagged by its label alone shows three false rules;
    suspicious_type is as sent.
    """
    cols = [c for c in FLAGGED_TRADES_COLUMNS if c != "trade_timestamp"]
    return scored.filter("is_flagged").select(*cols, risk_level(F.col("risk_score")).alias("risk_level"))


def by_risk_score(report: DataFrame) -> DataFrame:
    """A flagged-trade report, highest score first; the ids spread equal scores over many tasks."""
    return report.orderBy(F.desc("risk_score"), "trade_id")


def by_suspicious_rate(report: DataFrame) -> DataFrame:
    """A trader risk report, highest rate first; traders and desks spread equal rates over many tasks."""
    return report.orderBy(F.desc("suspicious_rate_pct"), "trader_id", "trader_desk")
