"""Each job against its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from tests.oracle import assert_same_rows
from tradewatch.plans import desks, drills, history, ingestion, market, orders, outbox, reference_sql, streams, topic

JOBS = {
    "decode_trade_messages": topic.decode_trade_messages,
    "decode_failures": topic.decode_failures,
    "clean_trades": topic.clean_trades,
    "rejected_trades": topic.rejected_trades,
    "trade_notional": topic.trade_notional,
    "batch_assignment": topic.batch_assignment,
    "trader_volume_features": topic.trader_volume_features,
    "price_deviation_features": topic.price_deviation_features,
    "rule_flags": topic.rule_flags,
    "risk_score": topic.risk_score,
    "trade_severity": topic.trade_severity,
    "batch_summary": topic.batch_summary,
    "rule_hit_counts": topic.rule_hit_counts,
    "score_distribution": topic.score_distribution,
    "trader_alert_summary": topic.trader_alert_summary,
    "desk_alert_summary": topic.desk_alert_summary,
    "top_traders_by_flags": topic.top_traders_by_flags,
    "threshold_sweep": topic.threshold_sweep,
    "label_rule_agreement": topic.label_rule_agreement,
    "rescore_by_day": topic.rescore_by_day,
    "late_arrivals": topic.late_arrivals,
    "duplicate_messages": topic.duplicate_messages,
    "wash_pairs": topic.wash_pairs,
    "wash_pair_trader_report": topic.wash_pair_trader_report,
    "collusion_components": topic.collusion_components,
    "trade_value_mismatches": topic.trade_value_mismatches,
    "symbol_run_summary": topic.symbol_run_summary,
    "spoof_then_fill": topic.spoof_then_fill,
    "topic_offset_gaps": topic.topic_offset_gaps,
    "read_trade_log": history.read_trade_log,
    "stg_trades": history.stg_trades,
    "int_trader_features": history.int_trader_features,
    "mart_trader_risk": history.mart_trader_risk,
    "rescore_trade_log": history.rescore_trade_log,
    "mart_flagged_trades": history.mart_flagged_trades,
    "check_unique": history.check_unique,
    "check_not_null": history.check_not_null,
    "check_accepted_values": history.check_accepted_values,
    "quality_report": history.quality_report,
    "quality_gate": history.quality_gate,
    "net_signed_value": history.net_signed_value,
    "desk_spelling_variants": history.desk_spelling_variants,
    "merged_desk_reports": desks.merged_desk_reports,
    "trade_valuation": outbox.trade_valuation,
    "json_round_trip": outbox.json_round_trip,
    "labelled_trade_notices": outbox.labelled_trade_notices,
    "feed_summary": outbox.feed_summary,
    "flagged_trades_table": ingestion.flagged_trades_table,
    "alert_report_from_topic": ingestion.alert_report_from_topic,
    "ingest_replay": ingestion.ingest_replay,
    "stream_quarantine": ingestion.stream_quarantine,
    "read_trade_topic": streams.read_trade_topic,
    "stream_labelled_notices": streams.stream_labelled_notices,
    "stream_feed_summary": streams.stream_feed_summary,
    "stream_trader_profiles": streams.stream_trader_profiles,
    "stream_wash_pairs": streams.stream_wash_pairs,
    "wash_pair_rule": topic.wash_pair_rule,
    "alert_cases": topic.alert_cases,
    "spoofed_orders": topic.spoofed_orders,
    "repair_trade_log": history.repair_trade_log,
    "risk_tier_changes": history.risk_tier_changes,
    "publish_to_alerts": ingestion.publish_to_alerts,
    "ingest_interrupted": drills.ingest_interrupted,
    "score_against_history": market.score_against_history,
    "case_market_impact": market.case_market_impact,
    "risk_tier_history": history.risk_tier_history,
    "order_lifecycle": orders.order_lifecycle,
}

# Jobs whose inputs carry the dirty shapes (broken payloads, wrong types, odd times).
DIRTY = ["decode_trade_messages", "decode_failures", "clean_trades", "rejected_trades", "risk_score", "late_arrivals",
         "wash_pairs", "stg_trades", "int_trader_features", "rescore_trade_log", "quality_report",
         "trade_value_mismatches", "desk_spelling_variants", "spoof_then_fill",
         "wash_pair_rule", "alert_cases", "spoofed_orders", "repair_trade_log", "risk_tier_changes",
         "score_against_history", "case_market_impact", "risk_tier_history", "order_lifecycle"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, small_dir, name):
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same_rows(JOBS[name](spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", DIRTY)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables")
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert_same_rows(JOBS[name](spark, odd_dir), sql, odd_dir)


# Jobs whose answers involve dates, run instants or event times.
TIME_SENSITIVE = ["batch_assignment", "clean_trades", "late_arrivals", "rescore_by_day", "rescore_trade_log"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_job_ignores_session_time_zone(spark, small_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        sql = getattr(reference_sql, f"{name.upper()}_SQL")
        assert_same_rows(JOBS[name](spark, small_dir), sql, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
