"""Column functions: exact rounding, the run calendar, event-time parsing and JSON decoding."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradewatch.functions.rounding import round_half_up
from tradewatch.functions.schedule import batch_id_of_run, run_day_after, run_instant, window_open_day
from tradewatch.functions.timeparse import parse_event_time
from tradewatch.operators.decode import decode_payloads
from tradewatch.operators.reports import label_rate_pct

UTC = dt.timezone.utc


def exact_round(x: float) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_round_half_up_uses_binary_value(spark):
    values = [0.575, 1.005, 2.675, 0.125, 16.666666666666668, 57.5, 0.0, 100.0, 14.285714285714286, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round_half_up(F.col("x")).alias("y")).collect()]
    assert got == [exact_round(v) for v in values]
    assert got[0] == 0.57 and got[1] == 1.0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=200))
def test_label_rate_matches_exact_decimal_rounding(spark, pairs):
    pairs = [(min(k, n), n) for k, n in pairs]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r.rate for r in df.select(label_rate_pct("k", "n").alias("rate")).collect()]
    assert got == [exact_round(float(k) * 100.0 / float(n)) for k, n in pairs]


@pytest.mark.parametrize(
    "k, n, tier_rate",
    [(1, 20, 5.0), (1, 10, 10.0), (1, 5, 20.0), (23, 4000, 0.57)],
)
def test_rates_on_tier_boundaries(spark, k, n, tier_rate):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    assert df.select(label_rate_pct("k", "n")).first()[0] == tier_rate


@pytest.mark.parametrize(
    "broker, batch, run_at",
    [
        ("2026-03-02T05:59:59.999999", 20260302, "2026-03-02T06:00:00"),
        ("2026-03-02T06:00:00", 20260303, "2026-03-03T06:00:00"),
        ("2026-03-06T06:00:01", 20260309, "2026-03-09T06:00:00"),
        ("2026-03-07T12:00:00", 20260309, "2026-03-09T06:00:00"),
        ("2026-03-08T23:59:59", 20260309, "2026-03-09T06:00:00"),
        ("2026-02-27T08:07:21", 20260302, "2026-03-02T06:00:00"),
    ],
)
@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_run_calendar_ignores_session_zone(spark, broker, batch, run_at, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        ts = dt.datetime.fromisoformat(broker).replace(tzinfo=UTC)
        df = spark.createDataFrame([(ts,)], "t timestamp").select(run_day_after(F.col("t")).alias("d"))
        row = df.select(batch_id_of_run(F.col("d")).alias("b"), F.unix_seconds(run_instant(F.col("d"))).alias("s")).first()
        assert row.b == batch
        assert row.s == int(dt.datetime.fromisoformat(run_at).replace(tzinfo=UTC).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_window_opens_at_previous_weekday_run(spark):
    monday = (dt.date(2026, 3, 9) - dt.date(1970, 1, 1)).days
    tuesday = monday + 1
    df = spark.createDataFrame([(monday,), (tuesday,)], "d long")
    assert [r[0] for r in df.select(window_open_day(F.col("d"))).collect()] == [monday - 3, monday]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2026-03-02T10:00:00", "2026-03-02T10:00:00+00:00"),
        ("2026-03-02T10:00:00.123456", "2026-03-02T10:00:00.123456+00:00"),
        ("2026-03-02", "2026-03-02T00:00:00+00:00"),
        ("2026-03-02T10:00:00Z", "2026-03-02T10:00:00+00:00"),
        ("2026-03-02T10:00:00+05:30", "2026-03-02T04:30:00+00:00"),
        ("not-a-time", None),
        ("", None),
        ("2026-02-30T10:00:00", None),
        ("2026", None),
        (None, None),
    ],
)
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_parsing(spark, text, expected, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(text,)], "t string")
        got = df.select(F.unix_micros(parse_event_time(F.col("t")))).first()[0]
        want = None if expected is None else int(dt.datetime.fromisoformat(expected).timestamp() * 1_000_000)
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Made-up payloads covering every broken shape a sender can produce.
PAYLOADS = [
    ('{"trade_id": "a", "quantity": "10", "price": 1.5}', {"trade_id": "a", "quantity": None, "price": 1.5}),
    ('{"trade_id": "b", "quantity": 10.0, "price": "1.5"}', {"trade_id": "b", "quantity": None, "price": None}),
    ('{"trade_id": "c", "quantity": 3000000000, "price": 2}', {"trade_id": "c", "quantity": None, "price": 2.0}),
    ('{"trade_id": 7, "is_suspicious": "true"}', {"trade_id": "7", "is_suspicious": None}),
    ('{"trade_id": "d", "Price": 3, "memo": "x"}', {"trade_id": "d", "price": None}),
    ('{bad', {"trade_id": None}),
    ("", {"trade_id": None}),
    ("null", {"trade_id": None}),
    ('[{"trade_id": "e"}]', {"trade_id": None}),
    (None, {"trade_id": None}),
]


@pytest.mark.parametrize("payload, expected", PAYLOADS)
def test_decode_edge_cases(spark, payload, expected):
    df = spark.createDataFrame([(None if payload is None else payload.encode(),)], "value binary")
    row = decode_payloads(df, keep=()).first().asDict()
    for k, v in expected.items():
        assert row[k] == v


def test_decode_keeps_nan_price(spark):
    df = spark.createDataFrame([(b'{"trade_id": "n", "price": NaN}',)], "value binary")
    price = decode_payloads(df, keep=()).first().price
    assert price != price


def test_reference_rounding_sql_matches_exact_decimal_rounding():
    import duckdb

    from tradewatch.plans.reference_sql import _round2_binary

    values = [0.575, 1.005, 2.675, 0.125, 16.666666666666668, 57.5, 0.0, 100.0, 14.285714285714286]
    values += [float(k) * 100.0 / float(n) for k in range(0, 60, 7) for n in range(1, 4001, 37) if k <= n]
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT x, {_round2_binary('x')} FROM (SELECT unnest(?::DOUBLE[]) AS x)", [values]
    ).fetchall()
    assert [r[1] for r in rows] == [exact_round(r[0]) for r in rows]


def test_object_without_trade_keys_is_a_decode_failure(spark):
    from tradewatch.operators.decode import decode_failures

    # Made-up records: one object with only unknown keys, one usable trade.
    rows = [
        (b"K", b'{"venue_ref": "x", "memo": "nothing here"}', "t", 0, 0, dt.datetime(2026, 3, 2, tzinfo=UTC), 0),
        (b"K", b'{"trade_id": "a"}', "t", 0, 1, dt.datetime(2026, 3, 2, tzinfo=UTC), 0),
    ]
    from tradewatch.schema import TOPIC_SCHEMA

    failures = decode_failures(spark.createDataFrame(rows, TOPIC_SCHEMA)).collect()
    assert [(r.offset, r.payload) for r in failures] == [(0, '{"venue_ref": "x", "memo": "nothing here"}')]


@pytest.mark.parametrize(
    "row, reason",
    [
        ({"trade_id": None, "trader_id": "T", "stock_symbol": "S", "quantity": 0, "price": -1.0}, "missing_trade_id"),
        ({"trade_id": "a", "trader_id": None, "stock_symbol": None, "quantity": 1, "price": 1.0}, "missing_trader_id"),
        ({"trade_id": "a", "trader_id": "T", "stock_symbol": "S", "quantity": None, "price": None}, "missing_quantity"),
        ({"trade_id": "a", "trader_id": "T", "stock_symbol": "S", "quantity": 0, "price": float("nan")}, "bad_quantity"),
        ({"trade_id": "a", "trader_id": "T", "stock_symbol": "S", "quantity": 5, "price": float("inf")}, "bad_price"),
        ({"trade_id": "a", "trader_id": "T", "stock_symbol": "", "quantity": 5, "price": 0.01}, None),
    ],
)
def test_rejection_reason_is_the_first_failing_check(spark, row, reason):
    from tradewatch.operators.cleaning import rejection_reason
    from tradewatch.schema import TRADE_SCHEMA

    full = {f.name: None for f in TRADE_SCHEMA.fields} | row
    df = spark.createDataFrame([tuple(full[f.name] for f in TRADE_SCHEMA.fields)], TRADE_SCHEMA)
    assert df.select(rejection_reason()).first()[0] == reason


@pytest.mark.parametrize(
    "kwargs",
    [{"volume_spike_ratio": 0}, {"spoofing_quantity": -1}, {"price_deviation_pct": -0.5}, {"max_broadcast_rows": -1},
     {"volume_spike_ratio": float("nan")}],
)
def test_rule_config_rejects_meaningless_thresholds(kwargs):
    from tradewatch.config import RuleConfig

    with pytest.raises(ValueError):
        RuleConfig(**kwargs)
    assert RuleConfig(max_broadcast_rows=0).max_broadcast_rows == 0
