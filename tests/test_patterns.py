"""Pattern operators against brute force on built rows, including exact-gap edge cases."""

import datetime as dt
import random

import pytest

from tradewatch.operators.patterns import (
    collusion_components,
    connected_components,
    trader_links,
    wash_pair_trader_report,
    wash_pairs,
)

BASE = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "partition int, offset long, trade_id string, trader_id string, stock_symbol string, order_type string, "
    "quantity int, price double, trade_timestamp timestamp"
)


def frame(spark, rows):
    return spark.createDataFrame(
        [(0, i, f"t{i}", trader, sym, side, qty, price, ts) for i, (trader, sym, side, qty, price, ts) in enumerate(rows)],
        SCHEMA,
    )


def brute_pairs(rows, gap_us=60_000_000, same_trader=True):
    out = set()
    for i, b in enumerate(rows):
        for j, s in enumerate(rows):
            if b[2] != "BUY" or s[2] != "SELL" or b[5] is None or s[5] is None:
                continue
            if b[1:2] + b[3:5] != s[1:2] + s[3:5]:
                continue
            if (b[0] == s[0]) != same_trader:
                continue
            if abs((b[5] - s[5]) // dt.timedelta(microseconds=1)) <= gap_us:
                out.add((i, j))
    return out


def random_rows(seed, n=600):
    # Made-up trades crowded onto few traders, lots and minutes, so that many pairs exist.
    rnd = random.Random(seed)
    return [
        (
            f"T{rnd.randint(0, 12)}", rnd.choice(["S1", "S2"]), rnd.choice(["BUY", "SELL", "HOLD"]),
            rnd.choice([100, 200]), rnd.choice([10.0, 10.5]),
            None if rnd.random() < 0.02 else BASE + dt.timedelta(microseconds=rnd.randint(0, 900_000_000)),
        )
        for _ in range(n)
    ]


# Legs exactly 60 s apart across a bucket boundary match; a microsecond more does not.
EDGE = [
    ("A", "S", "BUY", 10, 1.0, BASE + dt.timedelta(seconds=59, microseconds=999_999)),
    ("A", "S", "SELL", 10, 1.0, BASE + dt.timedelta(seconds=119, microseconds=999_999)),
    ("A", "S", "SELL", 10, 1.0, BASE + dt.timedelta(seconds=120)),
    ("B", "S", "SELL", 10, 1.0, BASE + dt.timedelta(seconds=119, microseconds=999_999)),
    ("C", "S", "SELL", 10, 1.0, BASE - dt.timedelta(microseconds=1)),
    ("D", "S", "SELL", 10, 1.0, BASE + dt.timedelta(seconds=120, microseconds=1)),
]


@pytest.mark.parametrize("rows", [EDGE, random_rows(1), random_rows(2)])
def test_wash_pairs_equal_brute_force(spark, rows):
    got = {(int(r.buy_offset), int(r.sell_offset)) for r in wash_pairs(frame(spark, rows)).collect()}
    assert got == brute_pairs(rows)


@pytest.mark.parametrize("rows", [EDGE, random_rows(5), random_rows(6)])
def test_wash_pair_report_counts_every_pair(spark, rows):
    want = {}
    for i, _ in brute_pairs(rows):
        trader, symbol, _, quantity, price, _ = rows[i]
        n, symbols, notional = want.get(trader, (0, set(), 0.0))
        want[trader] = (n + 1, symbols | {symbol}, notional + quantity * price)
    got = {r.trader_id: (r.n_pairs, r.n_symbols, r.pair_notional) for r in wash_pair_trader_report(frame(spark, rows)).collect()}
    assert got == {t: (n, len(s), pytest.approx(v)) for t, (n, s, v) in want.items()}


def rings(links):
    """Each trader's ring as a frozen set, by merging the sets that a link joins."""
    ring = {}
    for a, b in links:
        joined = ring.get(a, {a}) | ring.get(b, {b})
        ring.update({trader: joined for trader in joined})
    return {trader: frozenset(others) for trader, others in ring.items()}


def sparse_rows(seed):
    # Made-up trades of many traders and lots, few per minute, so that rings stay apart.
    rnd = random.Random(seed)
    return [
        (f"T{rnd.randint(0, 150)}", "S", rnd.choice(["BUY", "SELL"]), rnd.randint(1, 4), 10.0, BASE + dt.timedelta(seconds=rnd.randint(0, 9_000)))
        for _ in range(220)
    ]


@pytest.mark.parametrize("rows", [EDGE, random_rows(3), random_rows(4), *map(sparse_rows, range(4))])
def test_trader_links_join_the_same_rings_as_all_links(spark, rows):
    got = {(r.src, r.dst) for r in trader_links(frame(spark, rows)).collect()}
    every = {tuple(sorted((rows[i][0], rows[j][0]))) for i, j in brute_pairs(rows, same_trader=False)}
    assert got <= every
    assert rings(got) == rings(every)


def test_links_grow_with_traders_not_with_their_pairs(spark):
    # Made-up crowd: 200 buyers and 200 sellers of one lot within a minute.
    rows = [(f"{side}{i}", "S", side, 10, 1.0, BASE + dt.timedelta(milliseconds=i)) for side in ("BUY", "SELL") for i in range(200)]
    assert trader_links(frame(spark, rows)).count() <= 6 * 400


def test_connected_components_on_a_chain_and_a_pair(spark):
    links = spark.createDataFrame([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b"), ("x", "y")], "src string, dst string")
    got = {r.node: r.label for r in connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "x": "x", "y": "x"}


def test_collusion_components_sizes(spark):
    rows = EDGE
    got = {r.trader_id: (r.component_id, r.component_size) for r in collusion_components(frame(spark, rows)).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3)}


def test_spoof_then_fill_window_edges(spark):
    from tradewatch.operators.patterns import spoof_then_fill

    rows = [
        ("A", "S", "SELL", 60000, 10.0, BASE),
        ("A", "S", "BUY", 100, 10.0, BASE + dt.timedelta(seconds=300)),
        ("A", "S", "BUY", 100, 10.0, BASE + dt.timedelta(seconds=300, microseconds=1)),
        ("A", "S", "BUY", 100, 10.0, BASE),
        ("A", "S", "SELL", 100, 10.0, BASE + dt.timedelta(seconds=10)),
        ("B", "S", "BUY", 100, 10.0, BASE + dt.timedelta(seconds=10)),
        ("A", "S", "BUY", 5000, 10.0, BASE + dt.timedelta(seconds=20)),
    ]
    got = [(r.trade_id, r.n_fills, r.fill_quantity) for r in spoof_then_fill(frame(spark, rows)).collect()]
    assert got == [("t0", 1, 100)]
