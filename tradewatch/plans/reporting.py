"""The report refresh: staging view, trader profiles, both marts, then the data checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators.quality import QualityGateError, quality_report
from tradewatch.operators.reports import (
    flagged_trade_report,
    rescore_log,
    stage_trades,
    tier_changes,
    trader_profiles,
    trader_risk_report,
)
from tradewatch.session import materialize
from tradewatch.sources.tables import overwrite

REPORT_TABLES = ["int_trader_features", "mart_trader_risk", "mart_flagged_trades", "quality_report"]


@dataclass
class RefreshResult:
    """Where a refresh wrote its outputs, and the check results."""

    root: str
    checks: DataFrame

    def table(self, name: str) -> DataFrame:
        return self.checks.sparkSession.read.parquet(f"{self.root}/{name}")


def refresh_reports(
    spark: SparkSession,
    log: DataFrame,
    out_root: str,
    strict: bool = False,
    config: RuleConfig = DEFAULT_RULES,
    view_name: str = "stg_trades",
) -> RefreshResult:
    """Rebuild every report from the full trade log, then run the seven data checks.

    stg_trades is exposed as a temporary view; int_trader_features, mart_trader_risk and
    mart_flagged_trades are replaced in full under ``out_root``. The checks run after the
    reports are written, so a failing check never undoes them. In strict mode a failing check
    raises QualityGateError naming the failing checks.
    """
    staged = stage_trades(log)
    staged.createOrReplaceTempView(view_name)
    root = out_root.rstrip("/")
    overwrite(trader_profiles(spark.table(view_name)), f"{root}/int_trader_features")
    profiles = spark.read.parquet(f"{root}/int_trader_features")
    overwrite(trader_risk_report(profiles), f"{root}/mart_trader_risk")
    overwrite(flagged_trade_report(rescore_log(log, config)), f"{root}/mart_flagged_trades")
    overwrite(quality_report(spark.table(view_name)), f"{root}/quality_report")
    checks = spark.read.parquet(f"{root}/quality_report")
    if strict:
        require_passed(checks)
    return RefreshResult(root, checks)


def require_passed(checks: DataFrame, result: DataFrame | None = None) -> None:
    """Raise QualityGateError, naming the failed checks and carrying ``result``, if there are any."""
    failed = checks.filter(~F.col("passed"))
    names = [f"{r.check_name}({r.column_name})" for r in failed.collect()]
    if names:
        raise QualityGateError("data checks failed: " + ", ".join(names), failed, result)


def refresh_with_tier_changes(spark: SparkSession, log: DataFrame, out_root: str, days: int = 7) -> DataFrame:
    """Write the traders whose risk tier changed in the log's last ``days`` days to ``out_root``/risk_tier_changes.

    The reports are built from the log as it stood then, and replaced by those of the whole log. If a
    data check fails, QualityGateError is raised after everything is written.
    """
    latest = log.agg(F.max(F.unix_micros("ingestion_timestamp"))).first()[0] or 0
    then = F.timestamp_micros(F.lit(latest - days * 86_400_000_000))
    earlier = materialize(refresh_reports(spark, log.filter(F.col("ingestion_timestamp") <= then), out_root).table("mart_trader_risk"))
    result = refresh_reports(spark, log, out_root)
    path = f"{result.root}/risk_tier_changes"
    overwrite(tier_changes(earlier, result.table("mart_trader_risk")), path)
    changes = spark.read.parquet(path)
    require_passed(result.checks, changes)
    return changes
