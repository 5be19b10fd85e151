"""Streaming: split runs, restart, replay, empty input and cross-batch wash pairs on built rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tradewatch.operators.cleaning import keep_valid_trades
from tradewatch.operators.rules import score_trades
from tradewatch.plans.topic import CLEAN_COLUMNS
from tradewatch.schema import TOPIC_SCHEMA
from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_table
from tradewatch.sources.topic import read_topic, read_topic_stream
from tradewatch.streaming import feeds, ingest

UTC = dt.timezone.utc


def trade(tid, trader, sym, side, qty, price, event, label=False, kind=None):
    # A made-up trade payload for the test.
    return {
        "trade_id": tid, "trader_id": trader, "trader_desk": "FX", "stock_symbol": sym, "exchange": "XA",
        "order_type": side, "quantity": qty, "price": price, "trade_value": qty * price, "timestamp": event,
        "is_suspicious": label, "suspicious_type": kind,
    }


def records(rows, start_offset=0):
    out = []
    for i, (broker, payload) in enumerate(rows):
        value = None if payload is None else (payload if isinstance(payload, str) else json.dumps(payload)).encode()
        out.append((b"SYM", value, "equity-trades", 0, start_offset + i, broker, 0))
    return out


def deliver(spark, inbox, rows, start_offset=0):
    spark.createDataFrame(records(rows, start_offset), TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)


MON = dt.datetime(2026, 3, 2, 9, 0, tzinfo=UTC)  # Monday: records go to the Tuesday 06:00 run
TUE = dt.datetime(2026, 3, 3, 9, 0, tzinfo=UTC)  # Tuesday: records go to the Wednesday run

RUN_A = [
    (MON, trade("a1", "T1", "AAA", "BUY", 10, 100.0, "2026-03-02T09:00:00")),
    (MON + dt.timedelta(seconds=1), trade("a2", "T1", "AAA", "SELL", 10, 100.0, "2026-03-02T09:00:30")),
    (MON + dt.timedelta(seconds=2), trade("a3", "T1", "AAA", "BUY", 60000, 130.0, "2026-03-02T09:01:00", True, "SPOOFING")),
    (MON + dt.timedelta(seconds=3), "{bad"),
]
RUN_A_LATE_PART = [
    (MON + dt.timedelta(hours=5), trade("a4", "T2", "AAA", "BUY", 10, 90.0, "2026-03-02T14:00:00")),
    (MON + dt.timedelta(hours=5, seconds=1), trade("a5", "T1", "AAA", "BUY", 10, 100.0, "2026-03-02T14:00:01")),
]
RUN_B = [
    (TUE, trade("b1", "T1", "BBB", "SELL", 10, 50.0, "2026-03-03T09:00:00")),
    (TUE + dt.timedelta(seconds=1), trade("b2", "T2", "BBB", "BUY", 20, 50.0, "2026-03-03T09:00:01")),
]


def batch_scores(spark, inbox):
    """The same trades scored in one batch, for comparison with the stream's tables."""
    decoded = ingest.decode_records(read_topic(spark, inbox))
    return score_trades(keep_valid_trades(decoded).select(*CLEAN_COLUMNS, "run_at"))


def snapshot(df):
    return sorted(
        (r.trade_id, r.batch_id, r.risk_score, round(r.volume_spike_ratio, 9), round(r.price_deviation_pct, 9))
        for r in df.collect()
    )


def test_split_run_is_scored_whole_and_restart_reads_only_new_records(spark):
    root = scratch_root(spark, "stream-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, RUN_A)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    first = {r.trade_id: r.ingestion_timestamp for r in read_table(spark, root, "cleaned_trades").collect()}
    assert set(first) == {"a1", "a2", "a3"}

    # The rest of run A and all of run B arrive after the first start.
    deliver(spark, inbox, RUN_A_LATE_PART, start_offset=10)
    deliver(spark, inbox, RUN_B, start_offset=20)
    ingest.run_ingest(read_topic_stream(spark, inbox, max_files_per_trigger=1), root)
    cleaned = read_table(spark, root, "cleaned_trades")
    assert snapshot(cleaned) == snapshot(batch_scores(spark, inbox))
    assert cleaned.select("batch_id").distinct().count() == 2

    # One processing time per run, never before the run instant.
    stamps = cleaned.groupBy("batch_id").agg(F.countDistinct("ingestion_timestamp").alias("n")).collect()
    assert all(r.n == 1 for r in stamps)

    # A restart with nothing new changes nothing.
    before = sorted(tuple(r) for r in cleaned.collect())
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    assert sorted(tuple(r) for r in read_table(spark, root, "cleaned_trades").collect()) == before

    quarantine = ingest.quarantined(spark, root).collect()
    assert [(r.reason, r.payload) for r in quarantine] == [("undecodable", "{bad")]


def test_replay_replaces_a_run(spark):
    root = scratch_root(spark, "replay-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, RUN_A + RUN_B)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    before = sorted(tuple(r) for r in ingest.table_counts(spark, root).collect())
    ingest.replay_run(spark, root, 20260303)
    ingest.replay_run(spark, root, 20260303)
    assert sorted(tuple(r) for r in ingest.table_counts(spark, root).collect()) == before
    flagged = read_table(spark, root, "flagged_trades").collect()
    assert {r.trade_id for r in flagged} == {"a3"}


def test_empty_input_writes_nothing(spark):
    root = scratch_root(spark, "empty-test")
    inbox = f"{root}/inbox"
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(inbox)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    for name in ("raw_trades", "cleaned_trades", "flagged_trades"):
        table = read_table(spark, root, name)
        assert table.count() == 0
        assert "batch_id" in table.columns


def test_refuses_tables_without_checkpoint(spark):
    root = scratch_root(spark, "guard-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, RUN_A)
    ingest.process_batch(read_topic(spark, inbox), root)
    with pytest.raises(RuntimeError):
        ingest.run_ingest(read_topic_stream(spark, inbox), root)


def test_wash_pair_legs_in_different_batches(spark):
    root = scratch_root(spark, "wash-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, [(MON, trade("w1", "T9", "WWW", "BUY", 500, 10.0, "2026-03-02T09:00:00"))])
    deliver(spark, inbox, [(MON, trade("w2", "T9", "WWW", "SELL", 500, 10.0, "2026-03-02T09:01:00"))], 1)
    deliver(spark, inbox, [(MON, trade("w3", "T9", "WWW", "SELL", 500, 10.0, "2026-03-02T09:01:01"))], 2)
    stream = read_topic_stream(spark, inbox, max_files_per_trigger=1)
    query = feeds.append_to_files(feeds.wash_pair_stream(stream), f"{root}/pairs", f"{root}/_ck")
    query.awaitTermination()
    pairs = {(r.buy_trade_id, r.sell_trade_id) for r in spark.read.parquet(f"{root}/pairs").collect()}
    assert pairs == {("w1", "w2")}


def test_stored_wash_legs_wait_on_disk(spark):
    root = scratch_root(spark, "legs-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, [(MON, trade("w1", "T9", "WWW", "BUY", 500, 10.0, "2026-03-02T09:03:30"))])
    deliver(spark, inbox, [(MON, trade(f"s{s}", "T9", "WWW", "SELL", 500, 10.0, f"2026-03-02T09:0{s}")) for s in ("2:29", "2:30", "4:00", "4:30", "4:31")], 1)
    legs = feeds.wash_legs(read_topic_stream(spark, inbox, max_files_per_trigger=1))
    feeds.append_to_files(legs, f"{root}/legs", f"{root}/_legs").awaitTermination()
    query = feeds.append_to_files(feeds.wash_pair_stream(spark.readStream.schema(legs.schema).parquet(f"{root}/legs")), f"{root}/pairs", f"{root}/_ck")
    query.awaitTermination()
    assert {r.sell_trade_id for r in spark.read.parquet(f"{root}/pairs").collect()} == {"s2:30", "s4:00", "s4:30"}
    assert any("rocksdb" in name for state in query.lastProgress["stateOperators"] for name in state["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_wash_legs_wait_in_files_until_the_lateness_passes(spark):
    root = scratch_root(spark, "waiting-test")
    inbox = f"{root}/inbox"
    deliveries = [
        [("buy", "BUY", "2026-03-02T09:00:00")],
        [("other", "SELL", "2026-03-02T12:00:00")],
        [("close", "SELL", "2026-03-02T09:01:00"), ("apart", "SELL", "2026-03-02T09:01:01")],
        [("last", "SELL", "2026-03-06T09:01:00")],
        [("late", "SELL", "2026-03-02T09:01:00")],
        [("next", "BUY", "2026-03-06T09:01:01")],
        [("too late", "SELL", "2026-03-02T09:00:00")],
    ]
    for i, rows in enumerate(deliveries):
        deliver(spark, inbox, [(MON, trade(tid, "T9", "WWW", side, 500, 10.0, event)) for tid, side, event in rows], 10 * i)
        legs = feeds.wash_legs(read_topic_stream(spark, inbox))
        feeds.append_wash_pairs(legs, f"{root}/pairs", f"{root}/_ck").awaitTermination()
    pairs = sorted((r.buy_trade_id, r.sell_trade_id) for r in spark.read.parquet(f"{root}/pairs").collect())
    assert pairs == [("buy", "close"), ("buy", "late"), ("next", "last")]


def test_running_totals_survive_restart(spark):
    root = scratch_root(spark, "totals-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, RUN_A)

    def run():
        stream = read_topic_stream(spark, inbox)
        feeds.rewrite_table(feeds.feed_totals(stream), f"{root}/totals", f"{root}/_ck").awaitTermination()
        return tuple(spark.read.parquet(f"{root}/totals").first())

    assert run() == (4, 1, 3)
    deliver(spark, inbox, RUN_B, 10)
    assert run() == (6, 1, 5)


def test_daily_run_without_new_records_changes_nothing(spark):
    from tradewatch.plans.daily import daily_run
    from tradewatch.schema import TRADE_LOG_SCHEMA

    root = scratch_root(spark, "daily-test")
    inbox = f"{root}/inbox"
    history = f"{root}/history"
    # A made-up stored history of two trades by T1 and one by T3.
    stored = [
        ("h1", "T1", "FX", "AAA", "XA", "BUY", 10, 100.0, 1000.0, "2026-02-27T09:00:00", True, "WASH_TRADE",
         dt.datetime(2026, 2, 27, 6, 1, tzinfo=UTC)),
        ("h2", "T1", "FX", "AAA", "XA", "SELL", 10, 100.0, 1000.0, "2026-02-27T09:00:10", False, None,
         dt.datetime(2026, 2, 27, 6, 1, tzinfo=UTC)),
        ("h3", "T3", "EQ", "CCC", "XA", "BUY", 5, 20.0, 100.0, "2026-02-27T10:00:00", False, None,
         dt.datetime(2026, 2, 27, 6, 1, tzinfo=UTC)),
    ]
    spark.createDataFrame(stored, TRADE_LOG_SCHEMA).write.parquet(history)
    deliver(spark, inbox, RUN_A + RUN_B)

    first = daily_run(spark, read_topic_stream(spark, inbox), history, root)
    rows = {(r.trader_id, r.trader_desk): r for r in first.collect()}
    assert rows[("T1", "FX")].total_trades == 2 + 4
    first_at = first.filter("trader_id = 'T1'").select(F.unix_seconds("first_trade_at")).first()[0]
    assert first_at == int(dt.datetime(2026, 2, 27, 6, 1, tzinfo=UTC).timestamp())
    assert rows[("T3", "EQ")].total_trades == 1
    snapshot_before = sorted(tuple(r) for r in first.collect())

    second = daily_run(spark, read_topic_stream(spark, inbox), history, root)
    assert sorted(tuple(r) for r in second.collect()) == snapshot_before


def test_interrupted_ingest_scores_what_it_landed(spark):
    root = scratch_root(spark, "landed-only-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, RUN_A)
    ingest.land(read_topic(spark, inbox), root, 0)
    assert read_table(spark, root, "cleaned_trades").count() == 0
    assert ingest.score_changed_runs(spark, root) == [20260303]
    assert read_table(spark, root, "cleaned_trades").count() > 0
    assert ingest.score_changed_runs(spark, root) == []


def test_alerts_that_no_longer_hold_are_cleared(spark):
    # Made-up trades: the last of the first four is 30 % off the symbol's mean price until four more arrive.
    broker = dt.datetime(2026, 3, 2, 12, 0, tzinfo=UTC)
    rows = lambda prices, start: [(broker, trade(f"T{start + i}", f"R{start + i}", "AAA", "BUY", 10, p, "2026-03-02T12:00:00")) for i, p in enumerate(prices)]
    root = scratch_root(spark, "cleared-alerts-test")
    inbox = f"{root}/inbox"
    deliver(spark, inbox, rows([100.0, 100.0, 100.0, 130.0], 0))
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    assert read_table(spark, root, "flagged_trades").count() == 1
    deliver(spark, inbox, rows([115.0] * 4, 4), start_offset=4)
    ingest.run_ingest(read_topic_stream(spark, inbox), root)
    assert read_table(spark, root, "cleaned_trades").filter("is_flagged").count() == 0
    assert read_table(spark, root, "cleaned_trades").count() == 8
    assert read_table(spark, root, "flagged_trades").count() == 0
