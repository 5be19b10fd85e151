"""The scheduled weekday run: ingest new topic records, then rebuild the reports over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators.reports import by_suspicious_rate
from tradewatch.plans.reporting import refresh_reports
from tradewatch.schema import TRADE_LOG_SCHEMA
from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_table, read_trade_log
from tradewatch.sources.topic import read_topic_stream, table_path
from tradewatch.streaming import ingest


def stored_log(spark: SparkSession, history_path: str, root: str) -> DataFrame:
    """The whole trade log: the stored history plus the raw rows the ingest appended by run."""
    appended = read_table(spark, root, "raw_trades").select(*TRADE_LOG_SCHEMA.fieldNames())
    return read_trade_log(spark, history_path).unionByName(appended)


def daily_run(
    spark: SparkSession, topic_stream: DataFrame, history_path: str, root: str, config: RuleConfig = DEFAULT_RULES
) -> DataFrame:
    """Ingest what arrived since the last run, rebuild every report, run the seven checks.

    New raw rows land in the run-partitioned raw_trades table under ``root`` (a rerun replaces
    its runs), so the log read by the reports is the history plus those runs. With no new
    records nothing is appended and the rebuilt reports are unchanged. Returns the trader risk
    report in rate order.
    """
    ingest.run_ingest(topic_stream, root, config)
    result = refresh_reports(spark, stored_log(spark, history_path, root), f"{root}/reports", strict=False, config=config)
    return by_suspicious_rate(result.table("mart_trader_risk"))


def daily_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: ingest new records, then rebuild the trader risk report."""
    root = scratch_root(spark, "daily")
    stream = read_topic_stream(spark, table_path(data_dir, "trade_messages"))
    return daily_run(spark, stream, table_path(data_dir, "trade_log"), root)
