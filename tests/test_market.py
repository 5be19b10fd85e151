"""Trailing means, volume around alerts, stored summaries, tier histories and dropped redeliveries against brute force."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tradewatch.operators.tiers import extend_tier_history, tier_history
from tradewatch.operators.timeline import trailing_mean
from tradewatch.plans import history, ingestion, market, topic
from tradewatch.schema import TOPIC_SCHEMA
from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_table
from tradewatch.sources.topic import read_topic, read_topic_stream, table_path
from tradewatch.streaming import ingest
from tradewatch.streaming.redelivery import drop_redeliveries


def test_trailing_mean_matches_brute_force(spark):
    rng = random.Random(5)
    # Whole buckets, bucket edges, negative times and one absurd value.
    times = [rng.choice([rng.randrange(-30_000_000, 30_000_000), rng.randrange(-1500, 1500) * 20_000]) for _ in range(600)]
    rows = [(rng.choice("ab"), t, 1e300 if i == 0 else float(rng.randrange(100))) for i, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "key string, t long, value double")
    found = {(r["key"], r["t"]): r["mean"] for r in trailing_mean(frame, frame, "key", "value", 10).collect()}
    assert found.keys() == {(k, t) for k, t, _ in rows}
    for (key, t), mean in found.items():
        values = [v for k, u, v in rows if k == key and t - 10_000_000 <= u < t]
        assert (mean is None) == (not values) and (not values or math.isclose(mean, sum(values) / len(values), rel_tol=1e-12))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_symbol_activity_is_within_its_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trades = topic.clean_trades(spark, data_dir).select("batch_id", "stock_symbol", "trader_id", "quantity").collect()
    runs = sorted({t["batch_id"] for t in trades})
    want = {}
    for trade in trades:
        first = runs.index(trade["batch_id"])
        for run in runs[first : first + 5]:
            want.setdefault((run, trade["stock_symbol"]), []).append(trade)
    found = market.rolling_symbol_activity(spark, data_dir).collect()
    assert len(found) == len(want)
    for row in found:
        inside = want[row["batch_id"], row["stock_symbol"]]
        sizes, traders = sorted(t["quantity"] for t in inside), len({t["trader_id"] for t in inside})
        assert row["n_trades"] == len(inside) and abs(row["approx_traders"] - traders) <= 0.05 * traders
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            rank, slack = math.ceil(p * len(sizes)), max(1, len(sizes) / 100)
            ranks = [i + 1 for i, size in enumerate(sizes) if size == row[name]]
            assert ranks and ranks[0] - slack <= rank <= ranks[-1] + slack


def test_tier_history_extends_to_the_same_result(spark, small_dir):
    log, root = history.trade_log(spark, small_dir), scratch_root(spark, "tiers-test")
    middle = log.agg(F.percentile_approx(F.unix_micros("ingestion_timestamp"), 0.5)).first()[0]
    extend_tier_history(spark, log.filter(F.unix_micros("ingestion_timestamp") <= middle), root)
    # An extension that broke off before its totals were written leaves changes that don't count.
    left = tier_history(spark, root).select("trader_id", "trader_desk", "trader_risk_label", "valid_from", "total_trades", "suspicious_rate_pct")
    left.withColumn("through", F.lit(7)).write.mode("append").partitionBy("through").parquet(f"{root}/tier_changes")
    for _ in range(2):
        extend_tier_history(spark, log, root)
    at_once = spark_rows(history.risk_tier_history(spark, small_dir))[1]
    assert sorted(spark_rows(tier_history(spark, root))[1], key=str) == sorted(at_once, key=str)


def record(at, value, partition=0, offset=0, key=b"k"):
    start = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    value = None if value is None else bytearray(value)
    return (bytearray(key), value, "t", partition, offset, start + dt.timedelta(seconds=at), 0)


def test_redeliveries_are_dropped_across_micro_batches(spark):
    root = scratch_root(spark, "redelivery-test")
    batches = [
        # A chain that outlasts the limit, an equal time in two partitions, NULL values, and the same value under another key.
        [record(0, b"a", 0, 0), record(50, b"a", 0, 1), record(61, b"a", 0, 2), record(5, b"b", 1, 7), record(5, b"b", 0, 9), record(6, None, 0, 10), record(7, None, 0, 11),
         record(8, b"b", 0, 12, key=b"other")],
        [record(121, b"a", 0, 13), record(65, b"b", 0, 14), record(125, b"b", 0, 15)],
        [],
        [record(185, b"b", 0, 16), record(186, b"a", 0, 17)],
    ]
    kept = [{0, 2, 9, 10, 12}, {15}, set(), {17}]
    for epoch, (rows, want) in enumerate(zip(batches, kept)):
        frame = spark.createDataFrame(rows, TOPIC_SCHEMA)
        for _ in range(2):  # a replayed micro-batch decides the same
            assert {r["offset"] for r in drop_redeliveries(frame, root, epoch).collect()} == want


def test_sending_a_record_again_changes_no_alert(spark, small_dir):
    records = read_topic(spark, table_path(small_dir, "trade_messages"))
    again = records.filter("offset % 3 = 0").withColumns({"offset": F.col("offset") + 1_000_000, "timestamp": F.expr("timestamp + interval 30 seconds")})
    root = scratch_root(spark, "sent-again-test")
    records.unionByName(again).write.parquet(f"{root}/topic")
    ingest.run_ingest(read_topic_stream(spark, f"{root}/topic"), root, redelivery_seconds=60)
    columns = ["trade_id", "batch_id", "risk_score"]
    found, want = (sorted(map(tuple, t.select(columns).collect())) for t in (read_table(spark, root, "flagged_trades"), ingestion.ingest_deduplicated(spark, small_dir)))
    assert want and found == want


def test_a_replaced_run_shows_its_old_rows_until_all_tables_are_written(spark, small_dir):
    root = ingestion.ingest_topic_stream(spark, small_dir)
    counts = lambda: sorted(map(tuple, ingest.table_counts(spark, root).collect()))
    stamps = lambda: {r[0] for name in ("raw_trades", "cleaned_trades") for r in read_table(spark, root, name).filter(F.col("batch_id") == run).select("ingestion_timestamp").distinct().collect()}
    before, run = counts(), ingest.landed_runs(spark, root)[0]
    written, old = [], stamps()

    def stop(table):
        written.append(table)
        if len(written) == stop_after:
            raise InterruptedError

    later = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    for stop_after in (1, 2, 3):
        written.clear()
        with pytest.raises(InterruptedError):
            ingest.score_runs(spark, root, [run], processed_at=later, on_written=stop)
        assert counts() == before and stamps() == old
    ingest.score_runs(spark, root, [run], processed_at=later)
    assert counts() == before and len(stamps()) == 1 and stamps() != old
