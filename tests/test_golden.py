"""Golden rows: scores on the exact rule thresholds, the trader report, checks and wash pairs."""

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_decoded, golden_log
from tradewatch.operators import quality
from tradewatch.operators.cleaning import keep_valid_trades, rejected_records
from tradewatch.operators.patterns import wash_pairs
from tradewatch.operators.reports import by_suspicious_rate, stage_trades, trader_profiles, trader_risk_report
from tradewatch.operators.rules import score_trades, with_risk_level


@pytest.fixture(scope="module")
def cleaned(spark):
    return keep_valid_trades(golden_decoded(spark))


@pytest.fixture(scope="module")
def scored(cleaned):
    rows = with_risk_level(score_trades(cleaned)).collect()
    return {(r.batch_id, r.trade_id, r.trader_id): r for r in rows}


def test_cleaning_drops_four_rows(spark, cleaned):
    assert cleaned.count() == 21
    reasons = {r.trade_id: r.reason for r in rejected_records(golden_decoded(spark)).collect()}
    assert reasons == {"g19": "missing_trader_id", "g20": "bad_quantity", "g21": "bad_price", "g22": "missing_stock_symbol"}


@pytest.mark.parametrize(
    "key, ratio, deviation, score, level",
    [
        ((0, "g01", "A"), 0.2, 0.0, 0, "CLEAN"),
        ((0, "g03", "A"), 0.2, 0.0, 0, "CLEAN"),
        ((0, "g06", "A"), 5.0, 0.0, 1, "LOW"),
        ((0, "g07", "B"), 1.0, 20.0, 1, "LOW"),
        ((0, "g08", "C"), 1.0, 20.0, 3, "HIGH"),
        ((0, "g09", "D"), 1.0, 0.0, 2, "MEDIUM"),
        ((0, "g10", "D"), 1.0, 0.0, 0, "CLEAN"),
        ((0, "g11", "E"), 1.0, 0.0, 1, "LOW"),
        ((0, "g12", "E"), 1.0, 0.0, 1, "LOW"),
        ((0, "g13", "F"), 0.001, 14.2857, 0, "CLEAN"),
        ((0, "g18", "F"), 5.995, 71.4286, 4, "HIGH"),
        ((1, "g23", "A"), 1.0, 0.0, 0, "CLEAN"),
        ((1, "g23", "B"), 1.0, 0.0, 0, "CLEAN"),
        ((1, "g24", "B"), 1.0, 0.0, 0, "CLEAN"),
    ],
)
def test_golden_scores(scored, key, ratio, deviation, score, level):
    row = scored[key]
    assert round(row.volume_spike_ratio, 4) == ratio
    assert round(row.price_deviation_pct, 4) == deviation
    assert row.risk_score == score
    assert row.is_flagged == (score >= 1)
    assert row.risk_level == level


def test_flagged_plus_clean_is_total(scored):
    flagged = sum(1 for r in scored.values() if r.is_flagged)
    assert flagged == 7 and len(scored) == 21


def test_trader_report(cleaned):
    report = by_suspicious_rate(trader_risk_report(trader_profiles(stage_trades(golden_log(cleaned))))).collect()
    got = {
        (r.trader_id, r.trader_desk): (
            r.total_trades, r.total_quantity, r.total_trade_value, r.suspicious_trade_count,
            r.wash_trade_count, r.spoofing_count, r.suspicious_rate_pct, r.trader_risk_label,
        )
        for r in report
    }
    assert got == {
        ("C", "FX"): (1, 70000, 8400000.0, 1, 0, 1, 100.0, "HIGH RISK"),
        ("D", "FX"): (1, 50000, 2500000.0, 1, 0, 1, 100.0, "HIGH RISK"),
        ("E", "FX"): (2, 12000, 120000.0, 2, 2, 0, 100.0, "HIGH RISK"),
        ("F", "FX"): (6, 60050, 12005000.0, 1, 0, 1, 16.67, "MEDIUM RISK"),
        ("A", "FX"): (7, 550, 55000.0, 0, 0, 0, 0.0, "CLEAN"),
        ("B", "FX"): (3, 300, 24000.0, 0, 0, 0, 0.0, "CLEAN"),
        ("D", "Equities"): (1, 49999, 2499950.0, 0, 0, 0, 0.0, "CLEAN"),
    }
    rates = [r.suspicious_rate_pct for r in report]
    assert rates == sorted(rates, reverse=True)


def test_checks(cleaned):
    staged = stage_trades(golden_log(cleaned))
    assert [(r.trade_id, r.n_rows) for r in quality.check_unique(staged).collect()] == [("g23", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(staged).collect()}
    assert nulls == {"trade_id": 0, "trader_id": 0, "order_type": 1, "quantity": 0, "price": 0}
    assert [(r.order_type, r.n_rows) for r in quality.check_accepted_values(staged).collect()] == [("HOLD", 1)]
    report = {(r.check_name, r.column_name): (r.failures, r.passed) for r in quality.quality_report(staged).collect()}
    assert report[("unique", "trade_id")] == (1, False)
    assert report[("not_null", "order_type")] == (1, False)
    assert report[("accepted_values", "order_type")] == (1, False)
    assert report[("not_null", "price")] == (0, True)


def test_wash_pairs(cleaned):
    pairs = {(r.buy_trade_id, r.sell_trade_id) for r in wash_pairs(cleaned).collect()}
    assert pairs == {
        ("g11", "g12"),
        ("g01", "g04"), ("g01", "g05"), ("g02", "g04"), ("g02", "g05"), ("g03", "g04"), ("g03", "g05"),
    }


def test_label_rule_can_be_switched_off(cleaned):
    from tradewatch.config import RuleConfig

    rows = {r.trade_id: r.risk_score for r in score_trades(cleaned, RuleConfig(use_label_rule=False)).collect()}
    assert rows["g11"] == 0 and rows["g18"] == 3


def test_repartitioning_changes_nothing(cleaned):
    a = score_trades(cleaned).select("trade_id", "trader_id", "risk_score").orderBy("trade_id", "trader_id").collect()
    b = score_trades(cleaned.repartition(5, F.rand(3))).select("trade_id", "trader_id", "risk_score")
    assert a == b.orderBy("trade_id", "trader_id").collect()
