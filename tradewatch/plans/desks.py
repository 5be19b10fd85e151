"""Reports by desk, whatever the spelling of its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators.desks import with_merged_desks
from tradewatch.operators.monitoring import desk_alert_summary
from tradewatch.operators.reports import by_suspicious_rate, trader_profiles, trader_risk_report
from tradewatch.operators.rules import score_trades
from tradewatch.plans.history import stg_trades
from tradewatch.plans.topic import SCORED_COLUMNS, saved_trades
from tradewatch.session import scratch_root
from tradewatch.sources.tables import overwrite


def merged_desk_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The trader risk report and the desk alert summary with all spellings of a desk as one desk.

    Both are written under ``root`` (by default a new folder); the trader report is returned.
    """
    root = root or scratch_root(spark, "merged_desks")
    overwrite(trader_risk_report(trader_profiles(with_merged_desks(stg_trades(spark, data_dir)))), f"{root}/mart_trader_risk")
    trades = with_merged_desks(saved_trades(spark, data_dir, [*SCORED_COLUMNS, "trader_desk"]))
    overwrite(desk_alert_summary(score_trades(trades)), f"{root}/desk_alert_summary")
    return by_suspicious_rate(spark.read.parquet(f"{root}/mart_trader_risk"))
