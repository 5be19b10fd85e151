"""Jobs over the stored trade log: staging, profiles, risk reports and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES
from tradewatch.operators import quality
from tradewatch.operators.quality import QualityGateError
from tradewatch.operators.repair import without_repeated_runs
from tradewatch.operators.reports import (
    by_risk_score,
    by_suspicious_rate,
    flagged_trade_report,
    net_positions,
    rescore_log,
    rescored_columns,
    stage_trades,
    trader_profiles,
    trader_risk_report,
)
from tradewatch.plans.reporting import refresh_reports as run_refresh
from tradewatch.plans.reporting import refresh_with_tier_changes
from tradewatch.operators.tiers import extend_tier_history, tier_history
from tradewatch.session import scratch_root
from tradewatch.sources.tables import overwrite
from tradewatch.sources.tables import read_trade_log as read_log
from tradewatch.sources.topic import table_path

LOG_TABLE = "trade_log"


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trade log with its declared schema."""
    return read_log(spark, table_path(data_dir, LOG_TABLE))


def read_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the declared 13 columns; nothing stored yet gives zero rows."""
    return trade_log(spark, data_dir)


def stg_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trade log: valid rows, upper-cased codes, NORMAL labels, signed notional."""
    return stage_trades(trade_log(spark, data_dir))


def int_trader_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trader-and-desk profiles over all staged history."""
    return trader_profiles(stg_trades(spark, data_dir))


def mart_trader_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trader risk report, written over the previous one and read back in rate order."""
    path = f"{scratch_root(spark, 'mart_trader_risk')}/mart_trader_risk"
    overwrite(trader_risk_report(int_trader_features(spark, data_dir)), path)
    return by_suspicious_rate(spark.read.parquet(path))


def rescore_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, rules, score and flag recomputed for every stored run."""
    return rescored_columns(rescore_log(trade_log(spark, data_dir), DEFAULT_RULES))


def mart_flagged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagged-trade report of the rescored log, written in full and read back by score."""
    path = f"{scratch_root(spark, 'mart_flagged_trades')}/mart_flagged_trades"
    overwrite(flagged_trade_report(rescore_log(trade_log(spark, data_dir))), path)
    return by_risk_score(spark.read.parquet(path))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: trade ids held by more than one staged row."""
    return quality.check_unique(stg_trades(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: NULL counts of the five required staged columns."""
    return quality.check_not_null(stg_trades(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: staged order types other than BUY and SELL."""
    return quality.check_accepted_values(stg_trades(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven data checks with failures and verdicts."""
    return quality.quality_report(stg_trades(spark, data_dir))


def net_signed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader and symbol over stored history: bought and sold quantity and net notional."""
    return net_positions(stg_trades(spark, data_dir))


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all reports from the log (not strict) and return the seven check results."""
    result = run_refresh(spark, trade_log(spark, data_dir), scratch_root(spark, "reports"), strict=False)
    return result.checks


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Strict refresh; returns the failing checks that made the run fail (none on success).

    The reports stay written when the gate fails. With ``strict`` the error, which names the failing checks, is passed on.
    """
    try:
        result = run_refresh(spark, trade_log(spark, data_dir), scratch_root(spark, "reports"), strict=True)
    except QualityGateError as err:
        if strict:
            raise
        return err.failures
    return result.checks.filter(~F.col("passed"))


def repair_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without runs that a retry stored twice, written anew, with the reports rebuilt from it."""
    root = scratch_root(spark, "repair")
    overwrite(without_repeated_runs(trade_log(spark, data_dir)), f"{root}/trade_log")
    repaired = read_log(spark, f"{root}/trade_log")
    run_refresh(spark, repaired, f"{root}/reports")
    return repaired


def risk_tier_changes(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Traders whose risk tier changed within the log's last week.

    The list is returned even when data checks fail, unless ``strict``; the error then carries it.
    """
    root = scratch_root(spark, "tier_changes")
    try:
        return refresh_with_tier_changes(spark, trade_log(spark, data_dir), root)
    except QualityGateError as err:
        if strict:
            raise
        return err.result


def risk_tier_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Which risk tier every trader and desk had when, after extending the history under ``root`` by the log's new runs."""
    root = root or scratch_root(spark, "tier_history")
    extend_tier_history(spark, trade_log(spark, data_dir), root)
    return tier_history(spark, root)


def desk_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Desk names in the stored log that differ only by case, spacing or accents."""
    from tradewatch.operators.monitoring import desk_spelling_variants as variants

    return variants(stg_trades(spark, data_dir))
