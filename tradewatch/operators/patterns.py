"""Trade patterns across rows: wash pairs, rings of traders trading with each other, and
spoofing sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.operators.stats import join_spread
from tradewatch.session import materialize

WASH_PAIR_COLUMNS = [
    "buy_partition", "buy_offset", "sell_partition", "sell_offset", "buy_trade_id", "sell_trade_id",
    "trader_id", "stock_symbol", "quantity", "price",
]


def _legs(cleaned: DataFrame, side: str, prefix: str, bucket_micros: int) -> DataFrame:
    micros = F.unix_micros("trade_timestamp")
    return cleaned.filter((F.col("order_type") == side) & F.col("trade_timestamp").isNotNull()).select(
        F.col("partition").alias(f"{prefix}_partition"),
        F.col("offset").alias(f"{prefix}_offset"),
        F.col("trade_id").alias(f"{prefix}_trade_id"),
        F.col("trader_id").alias(f"{prefix}_trader_id"),
        "stock_symbol",
        "quantity",
        "price",
        micros.alias(f"{prefix}_micros"),
        F.floor(micros / F.lit(bucket_micros)).alias("bucket"),
    )


def matched_legs(cleaned: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Every same-trader BUY/SELL pair of equal symbol, quantity and price at most
    max_gap_seconds apart.

    A band join: time is cut into buckets as wide as the gap, each buy probes its own bucket and
    its two neighbours, and the exact gap is checked after the equi-join. The bucket joins the
    equality keys, so a busy trader or symbol is spread over many join keys instead of one, and
    no pair further apart than a bucket is ever formed. Every qualifying pair appears once.
    """
    gap_micros = int(round(max_gap_seconds * 1_000_000))
    bucket_micros = max(gap_micros, 1_000_000)
    buys = _legs(cleaned, "BUY", "buy", bucket_micros).withColumn(
        "bucket", F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1))
    )
    sells = _legs(cleaned, "SELL", "sell", bucket_micros)
    keys = ["stock_symbol", "quantity", "price", "bucket"]
    cond = [buys[k] == sells[k] for k in keys] + [buys["buy_trader_id"] == sells["sell_trader_id"]]
    pairs = buys.join(sells, on=cond, how="inner").filter(
        F.abs(F.col("buy_micros") - F.col("sell_micros")) <= F.lit(gap_micros)
    )
    return pairs.select(
        "buy_partition", "buy_offset", "sell_partition", "sell_offset", "buy_trade_id", "sell_trade_id",
        "buy_trader_id", "sell_trader_id", buys["stock_symbol"], buys["quantity"], buys["price"],
    )


def wash_pairs(cleaned: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Same-trader BUY/SELL pairs of equal symbol, quantity and price placed close together.

    Pairs are many-to-many: repeated records each pair again. Labels play no part.
    """
    pairs = matched_legs(cleaned, max_gap_seconds)
    return pairs.withColumnRenamed("buy_trader_id", "trader_id").select(*WASH_PAIR_COLUMNS)


def wash_pair_trader_report(cleaned: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Per trader with wash pairs: pair count, distinct symbols and notional (one leg per pair).

    The pairs are counted, not listed. Time is cut into buckets as wide as the gap. A buy pairs with
    every sell of its own bucket, with those of the next bucket up to its time plus the gap, and with
    those of the previous bucket from its time minus the gap. Each of these is a difference of
    running counts of sells, so the work grows with the trades and not with their pairs, and a busy
    trader's lot is split by bucket.
    """
    gap = int(round(max_gap_seconds * 1_000_000))
    micros = F.unix_micros("trade_timestamp")
    lot = ["trader_id", "stock_symbol", "quantity", "price"]
    legs = cleaned.filter(F.col("trade_timestamp").isNotNull()).select(
        *lot, "order_type", micros.alias("t"), F.floor(micros / F.lit(max(gap, 1))).alias("bucket")
    )

    def probe(bucket_shift: int, until, sign: int) -> F.Column:
        return F.struct((F.col("bucket") + bucket_shift).alias("bucket"), until.alias("t"), F.lit(0).alias("sells"), F.lit(sign).alias("sign"))

    end = F.lit((1 << 63) - 1)
    probes = F.array(probe(0, end, 1), probe(1, F.col("t") + gap, 1), probe(-1, end, 1), probe(-1, F.col("t") - gap - 1, -1))
    buys = legs.filter("order_type = 'BUY'").select(*lot, F.inline(probes))
    sells = legs.filter("order_type = 'SELL'").select(*lot, "bucket", "t", F.lit(1).alias("sells"), F.lit(0).alias("sign"))
    events = buys.unionByName(sells).groupBy(*lot, "bucket", "t").agg(F.sum("sells").alias("sells"), F.sum("sign").alias("sign"))
    so_far = F.sum("sells").over(Window.partitionBy(*lot, "bucket").orderBy("t"))
    pairs = events.withColumn("pairs", F.col("sign") * so_far).groupBy(*lot).agg(F.sum("pairs").alias("pairs")).filter("pairs > 0")
    return pairs.groupBy("trader_id").agg(
        F.sum("pairs").alias("n_pairs"),
        F.countDistinct("stock_symbol").alias("n_symbols"),
        F.sum(F.col("pairs") * F.col("quantity") * F.col("price")).alias("pair_notional"),
    )


def trader_links(cleaned: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Links between traders who bought and sold the same lot, enough of them to join every ring.

    Each side is first reduced to one row per (symbol, quantity, price, time bucket, trader) with its
    earliest and latest time. A bucket is as wide as the gap, so a buy and a sell in the same bucket
    are always close enough. Across neighbouring buckets, whoever is close to anyone of the other
    side is close to the one nearest in time. So each trader is linked only to the two nearest
    traders of the other side in each of three buckets (two, since the nearest may be the trader
    itself). Every link is a real one, traders are connected exactly as by all links, and a lot with
    n traders gives at most 6 n links.
    """
    gap = int(round(max_gap_seconds * 1_000_000))
    micros = F.unix_micros("trade_timestamp")
    lot = ["stock_symbol", "quantity", "price"]
    present = materialize(
        cleaned.filter(F.col("trade_timestamp").isNotNull() & F.col("order_type").isin("BUY", "SELL"))
        .groupBy(*lot, "order_type", F.floor(micros / F.lit(max(gap, 1))).alias("bucket"), "trader_id")
        .agg(F.min(micros).alias("first_t"), F.max(micros).alias("last_t"))
    )

    def nearest(order, shifts: list[int]) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*lot, "order_type", "bucket").orderBy(order, "trader_id"))
        return present.withColumn("rank", rank).filter("rank <= 2").select(
            *lot,
            F.when(F.col("order_type") == "BUY", "SELL").otherwise("BUY").alias("order_type"),
            F.explode(F.array([F.col("bucket") + s for s in shifts])).alias("bucket"),
            F.col("trader_id").alias("partner"), F.col("first_t").alias("partner_first"), F.col("last_t").alias("partner_last"),
        )

    partners = nearest(F.asc("first_t"), [0, -1]).unionByName(nearest(F.desc("last_t"), [1]))
    apart = F.greatest(F.col("partner_first") - F.col("last_t"), F.col("first_t") - F.col("partner_last"))
    linked = present.join(partners, [*lot, "order_type", "bucket"]).filter((F.col("trader_id") != F.col("partner")) & (apart <= gap))
    return linked.select(F.least("trader_id", "partner").alias("src"), F.greatest("trader_id", "partner").alias("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id reachable from it (binary string order).

    Iterative min-label propagation over the link list: each round every node takes the
    smallest label among itself and its neighbours, then labels are short-cut by taking the
    label of their label. Each round's labels are checkpointed, which bounds the lineage; the
    loop ends when no label changes, so the answer is exact. Nodes with very many links and labels of very large
    groups are spread over many tasks.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both)
    if both.isEmpty():
        return both.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    labels = materialize(
        both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    )
    while True:
        offered = join_spread(both, labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        merged = materialize(offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label")))
        further = merged.select(F.col("node").alias("label"), F.col("label").alias("next")).filter("next < label")
        updated = materialize(join_spread(merged, further, "label", "left").select("node", F.coalesce("next", "label").alias("label")))
        changed = updated.join(labels, "node").filter(updated["label"] != labels["label"]).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def collusion_components(cleaned: DataFrame, max_gap_seconds: float = 60) -> DataFrame:
    """Rings of traders linked by matching buys and sells with each other.

    One row per linked trader: its component (the smallest trader id in it) and its size.
    """
    labels = connected_components(trader_links(cleaned, max_gap_seconds))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("trader_id"), F.col("label").alias("component_id"), "component_size"
    )


def spoof_then_fill(
    cleaned: DataFrame, min_order: int = 50_000, max_fill: int = 1_000, window_seconds: int = 300
) -> DataFrame:
    """Large orders followed by the same trader's small opposite-side trades in the same symbol.

    A large BUY or SELL (at least ``min_order`` shares) followed, within ``window_seconds``
    after it (inclusive, strictly later), by small trades (at most ``max_fill`` shares) on the
    other side is the spoofing sequence: the large order moves the price, the small ones trade
    against the move. One row per large order with at least one such trade, with their count,
    total quantity and the first one's time. A band join on trader, symbol, side and a time
    bucket as wide as the window keeps busy traders spread over many keys.
    """
    width = window_seconds * 1_000_000
    micros = F.unix_micros("trade_timestamp")
    timed = cleaned.filter(F.col("trade_timestamp").isNotNull() & F.col("order_type").isin("BUY", "SELL"))
    large = timed.filter(F.col("quantity") >= min_order).select(
        "partition", "offset", "trade_id", "trader_id", "stock_symbol", "order_type", "quantity", "price",
        "trade_timestamp", micros.alias("t"),
        F.when(F.col("order_type") == "BUY", F.lit("SELL")).otherwise(F.lit("BUY")).alias("fill_side"),
        F.explode(F.array(F.floor(micros / F.lit(width)), F.floor(micros / F.lit(width)) + 1)).alias("bucket"),
    )
    small = timed.filter(F.col("quantity") <= max_fill).select(
        F.col("trader_id").alias("f_trader"), F.col("stock_symbol").alias("f_symbol"),
        F.col("order_type").alias("f_side"), F.col("quantity").alias("f_quantity"),
        F.col("trade_timestamp").alias("f_time"), micros.alias("f_t"), F.floor(micros / F.lit(width)).alias("f_bucket"),
    )
    cond = [
        large["trader_id"] == small["f_trader"],
        large["stock_symbol"] == small["f_symbol"],
        large["fill_side"] == small["f_side"],
        large["bucket"] == small["f_bucket"],
    ]
    fills = large.join(small, cond).filter((F.col("f_t") > F.col("t")) & (F.col("f_t") - F.col("t") <= F.lit(width)))
    return fills.groupBy(
        "partition", "offset", "trade_id", "trader_id", "stock_symbol", "order_type", "quantity", "price", "trade_timestamp"
    ).agg(
        F.count(F.lit(1)).alias("n_fills"),
        F.sum("f_quantity").cast("long").alias("fill_quantity"),
        F.min("f_time").alias("first_fill_at"),
    )
