"""Jobs that put trades and alerts into the context of earlier runs and of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators import alerts, market
from tradewatch.operators.cleaning import keep_valid_trades
from tradewatch.operators.repair import without_repeated_runs
from tradewatch.operators.rules import score_trades
from tradewatch.plans.history import trade_log
from tradewatch.plans.topic import CLEAN_COLUMNS, SCORED_COLUMNS, cleaned_records, saved_trades
from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_with_schema


def score_against_history(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each new trade scored against its trader's last 30 days and its symbol's last week.

    The scored trades and the alerts are written as tables, by run.
    """
    root = scratch_root(spark, "score_against_history")
    trades = saved_trades(spark, data_dir, CLEAN_COLUMNS)
    read = ["trader_id", "stock_symbol", "quantity", "price", "trade_timestamp"]
    stored = keep_valid_trades(without_repeated_runs(trade_log(spark, data_dir))).select(*read)
    scored = market.score_against_history(trades, trades.select(*read).unionByName(stored), config)
    scored.write.partitionBy("batch_id").parquet(f"{root}/cleaned_trades")
    saved = read_with_schema(spark, f"{root}/cleaned_trades", scored.schema)
    saved.filter("is_flagged").write.partitionBy("batch_id").parquet(f"{root}/flagged_trades")
    return saved.select(
        "partition", "offset", "trade_id", "avg_trader_quantity", "volume_spike_ratio", "avg_stock_price", "price_deviation_pct", "risk_score", "is_flagged"
    )


def case_market_impact(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """What each alert case did to its symbol: the trader's share of the volume around it, and the price before and after."""
    trades = saved_trades(spark, data_dir, [*SCORED_COLUMNS, "partition", "offset", "trade_timestamp"])
    cases = alerts.alert_cases(score_trades(trades, config).filter("is_flagged"))
    return market.case_market_impact(cases, trades)


def rolling_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's active traders and usual trade sizes over the last five runs, from stored run summaries."""
    root = scratch_root(spark, "symbol_activity")
    market.store_symbol_summaries(cleaned_records(spark, data_dir), root)
    return market.rolling_symbol_activity(market.stored_summaries(spark, root))
