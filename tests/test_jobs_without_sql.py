"""Jobs whose result has no plain-SQL statement: brute force, exact round trips, held-out accuracy."""

import json
import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tradewatch.plans import daily, history, ingestion, models, outbox, topic
from tradewatch.schema import TRADE_COLUMNS


def test_approx_distinct_ids_within_five_percent(spark, small_dir):
    approx = {r.batch_id: (r.cleaned, r.approx_distinct_ids) for r in topic.approx_distinct_trade_ids(spark, small_dir).collect()}
    cleaned = topic.clean_trades(spark, small_dir)
    exact = cleaned.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("trade_id").alias("d")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        n, est = approx[r.batch_id]
        assert n == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_approx_traders_per_symbol_within_five_percent(spark, small_dir):
    approx = {(r.batch_id, r.stock_symbol): r.approx_traders for r in topic.approx_traders_per_symbol(spark, small_dir).collect()}
    exact = topic.clean_trades(spark, small_dir).groupBy("batch_id", "stock_symbol").agg(F.countDistinct("trader_id").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(approx)
    assert all(abs(approx[(r.batch_id, r.stock_symbol)] - r.d) <= 0.05 * r.d for r in rows)


def test_quantity_percentiles_rank_within_one_percent(spark, small_dir):
    got = {r.stock_symbol: r for r in topic.quantity_percentiles(spark, small_dir).collect()}
    by_symbol = {}
    for r in topic.clean_trades(spark, small_dir).select("stock_symbol", "quantity").collect():
        by_symbol.setdefault(r.stock_symbol, []).append(r.quantity)
    assert set(got) == set(by_symbol)
    for sym, values in by_symbol.items():
        values.sort()
        n = len(values)
        row = got[sym]
        assert row.n_trades == n
        tolerance = max(1, math.floor(0.01 * n))
        for p, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{sym}: {v} does not occur"
            assert min(abs(k - target) for k in ranks) <= tolerance


def test_encoded_records_round_trip(spark, small_dir):
    records = outbox.encode_trade_messages(spark, small_dir).collect()
    valued = {r.trade_id: r.asDict() for r in outbox.trade_valuation(spark, small_dir).collect()}
    assert len(records) == len(valued)
    for rec in records:
        doc = json.loads(rec.value.decode())
        assert set(doc) == set(TRADE_COLUMNS)
        assert rec.key.decode() == valued[rec.trade_id]["stock_symbol"]
        for k in TRADE_COLUMNS:
            assert doc[k] == valued[rec.trade_id][k]


def test_published_records_and_side_outputs(spark, small_dir):
    published = outbox.publish_trades(spark, small_dir)
    tickets = outbox.tickets(spark, small_dir)
    assert published.count() == tickets.count()
    decoded = ingestion.ingest.decode_payloads(published, keep=()).select(*TRADE_COLUMNS)
    assert decoded.exceptAll(outbox.trade_valuation(spark, small_dir)).count() == 0


def test_log_replay_round_trip_keeps_nan(spark, odd_dir):
    records = outbox.replay_log_to_topic(spark, odd_dir)
    log = history.trade_log(spark, odd_dir).select(*TRADE_COLUMNS)
    assert records.count() == log.count()
    decoded = ingestion.ingest.decode_payloads(records, keep=()).select(*TRADE_COLUMNS)
    assert decoded.exceptAll(log).count() == 0 and log.exceptAll(decoded).count() == 0


@pytest.mark.parametrize("job", [ingestion.ingest_trades, ingestion.cleaned_trades_table])
def test_ingest_tables_equal_batch_scoring(spark, small_dir, job):
    table = job(spark, small_dir)
    cols = ["trade_id", "batch_id", "risk_score", "is_flagged"]
    batch = topic.risk_score(spark, small_dir).select(*cols)
    assert table.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(table.select(*cols)).count() == 0
    per_run = table.groupBy("batch_id").agg(F.countDistinct("ingestion_timestamp").alias("n"))
    assert per_run.filter("n <> 1").count() == 0


def test_raw_table_holds_the_cleaned_fields(spark, small_dir):
    raw = ingestion.raw_trades_table(spark, small_dir)
    cleaned = topic.clean_trades(spark, small_dir).select(*TRADE_COLUMNS, "batch_id")
    assert raw.drop("ingestion_timestamp").exceptAll(cleaned).count() == 0
    assert raw.count() == cleaned.count()


def test_daily_run_equals_report_over_history_plus_new_rows(spark, small_dir):
    report = daily.daily_scheduled_run(spark, small_dir)
    log_rows = history.trade_log(spark, small_dir).count()
    new_rows = topic.clean_trades(spark, small_dir).count()
    assert report.agg(F.sum("total_trades")).first()[0] <= log_rows + new_rows
    stored = history.mart_trader_risk(spark, small_dir)
    earliest = {(r.trader_id, r.trader_desk): r.first_trade_at for r in stored.collect()}
    for r in report.collect():
        key = (r.trader_id, r.trader_desk)
        if key in earliest:
            assert r.first_trade_at == earliest[key]
    rates = [r.suspicious_rate_pct for r in report.collect()]
    assert rates == sorted(rates, reverse=True)


def test_label_model_auc_on_topic_trades(spark, small_dir):
    scores = models.suspicious_label_model(spark, small_dir)
    labels = topic.clean_trades(spark, small_dir).filter(F.col("is_suspicious").isNotNull())
    joined = scores.join(labels.select("partition", "offset", F.col("is_suspicious").cast("double").alias("label")),
                         ["partition", "offset"])
    assert scores.filter((F.col("p_suspicious") < 0) | (F.col("p_suspicious") > 1)).count() == 0
    assert scores.count() == topic.clean_trades(spark, small_dir).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_suspicious", labelCol="label").evaluate(joined)
    assert auc >= 0.85


def test_peer_clusters_cover_every_trader_once(spark, small_dir):
    clusters = models.trader_peer_clusters(spark, small_dir)
    traders = history.stg_trades(spark, small_dir).select("trader_id").distinct().count()
    assert clusters.count() == traders == clusters.select("trader_id").distinct().count()
    sizes = clusters.groupBy("peer_group").agg(F.count(F.lit(1)).alias("n"), F.first("group_size").alias("size"))
    assert sizes.filter("n <> size").count() == 0


def test_quality_gate_fails_and_keeps_reports(spark, small_dir):
    from tradewatch.operators.quality import QualityGateError
    from tradewatch.plans.reporting import refresh_reports
    from tradewatch.session import scratch_root

    root = scratch_root(spark, "gate-test")
    with pytest.raises(QualityGateError) as err:
        refresh_reports(spark, history.trade_log(spark, small_dir), root, strict=True)
    assert err.value.failures.count() >= 1
    assert spark.read.parquet(f"{root}/mart_trader_risk").count() > 0
    assert spark.read.parquet(f"{root}/mart_flagged_trades").count() > 0
    assert spark.catalog.tableExists("stg_trades")


def test_top_traders_rank_order(spark, small_dir):
    rows = topic.top_traders_by_flags(spark, small_dir).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.flagged, r.trader_id) for r in rows]
    assert keys == sorted(keys)
