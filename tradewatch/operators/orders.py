"""Patterns in the order-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spoofed_orders(
    events: DataFrame,
    min_order: int = 50_000,
    max_fill: int = 1_000,
    max_resting_seconds: int = 300,
) -> DataFrame:
    """Large orders cancelled unfilled soon after their placement, while their trader filled small
    orders on the other side.

    One row per such order. All limits are inclusive. An order is described by its earliest NEW
    event and must have no FILL event at any time. An opposite fill has the same trader and symbol, and
    falls between placement and cancellation; an event that was sent twice counts once. An order
    without an id, or without a trader or symbol, matches nothing.

    Orders are reduced to one row each before anything is joined. Fills are matched by trader,
    symbol, side and a time bucket as wide as the longest resting time, so a busy trader is spread
    over many keys.
    """
    action, side = F.upper("action"), F.upper("order_type")
    placement = F.struct(
        "event_time", "event_id", "trader_id", F.upper("stock_symbol").alias("stock_symbol"), side.alias("order_type"), "quantity"
    )
    orders = events.filter("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min(F.when((action == "NEW") & F.col("event_time").isNotNull(), placement)).alias("placed"),
        F.count_if(action == "FILL").alias("n_fills"),
        F.max(F.when(action == "CANCEL", F.col("event_time"))).alias("last_cancel_at"),
    )
    unfilled = orders.filter(
        (F.col("n_fills") == 0)
        & (F.col("placed.quantity") >= min_order)
        & F.col("placed.order_type").isin("BUY", "SELL")
        & (F.col("last_cancel_at") >= F.col("placed.event_time"))
    ).select(
        "order_id", "placed.trader_id", "placed.stock_symbol", "placed.order_type", "placed.quantity",
        F.col("placed.event_time").alias("placed_at"),
    )
    cancels = events.filter(action == "CANCEL").select("order_id", F.col("event_time").alias("cancelled_at"))
    resting = F.unix_micros("cancelled_at") - F.unix_micros("placed_at")
    cancelled = (
        unfilled.join(cancels, "order_id").filter("cancelled_at >= placed_at")
        .groupBy(*unfilled.columns).agg(F.min("cancelled_at").alias("cancelled_at"))
        .filter(resting <= max_resting_seconds * 1_000_000)
    )

    width = max(max_resting_seconds, 1) * 1_000_000
    bucket = lambda time: F.floor(F.unix_micros(time) / F.lit(width))
    probes = cancelled.withColumns({
        "fill_side": F.when(F.col("order_type") == "BUY", "SELL").otherwise("BUY"),
        "bucket": F.explode(F.array_distinct(F.array(bucket("placed_at"), bucket("cancelled_at")))),
    })
    fills = events.filter((action == "FILL") & F.col("quantity").between(1, max_fill)).select(
        "trader_id", F.upper("stock_symbol").alias("stock_symbol"), side.alias("fill_side"), bucket("event_time").alias("bucket"),
        F.struct(*[c for c in events.columns if c != "event_id"]).alias("fill"),
    )
    matched = probes.join(fills, ["trader_id", "stock_symbol", "fill_side", "bucket"]).filter(
        F.col("fill.event_time").between(F.col("placed_at"), F.col("cancelled_at"))
    )
    return matched.select(*cancelled.columns, "fill").distinct().groupBy(*cancelled.columns).agg(
        F.count("*").alias("opposite_fills"), F.sum("fill.quantity").cast("long").alias("opposite_quantity")
    ).select(
        "order_id", "trader_id", "stock_symbol", "order_type", "quantity", "placed_at", "cancelled_at",
        (resting / 1_000_000).alias("resting_seconds"), "opposite_fills", "opposite_quantity",
    )


def order_lifecycles(events: DataFrame) -> DataFrame:
    """One row per order: what was asked, executed and withdrawn, and how it ended.

    An event that was sent twice counts once. status is BROKEN where the events don't add up: no placement, a missing or non-positive
    quantity, more executed and withdrawn than ordered, or less although the rest was cancelled. Otherwise it is
    FILLED, CANCELLED, PARTIAL or OPEN.
    """
    sent = events.groupBy(*[c for c in events.columns if c != "event_id"]).agg(F.min("event_id").alias("event_id"))
    sent = sent.withColumns({c: F.upper(c) for c in ("action", "order_type", "stock_symbol")}).filter("action in ('NEW', 'FILL', 'CANCEL')")
    of = lambda action, value: F.when(F.col("action") == action, value)
    quantity = F.coalesce("quantity", F.lit(0)).cast("long")
    priced = (F.col("action") == "FILL") & F.col("price").isNotNull() & (F.col("quantity") > 0)
    orders = sent.groupBy("order_id").agg(
        F.min(of("NEW", F.struct("event_time", "event_id", "trader_id", "stock_symbol", "order_type", "quantity"))).alias("placed"),
        F.coalesce(F.sum(of("FILL", quantity)), F.lit(0)).alias("filled_quantity"),
        F.coalesce(F.sum(of("CANCEL", quantity)), F.lit(0)).alias("cancelled_quantity"),
        F.try_divide(F.sum(F.when(priced, F.col("price") * F.col("quantity"))), F.sum(F.when(priced, F.col("quantity")))).alias("avg_fill_price"),
        F.max("event_time").alias("last_event_at"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad"),
        F.count_if(F.col("action") == "CANCEL").alias("cancels"), F.count_if(F.col("action") == "FILL").alias("fills"),
    )
    ordered, done = F.col("placed.quantity"), F.col("filled_quantity") + F.col("cancelled_quantity")
    broken = F.col("placed").isNull() | (F.col("bad") > 0) | (done > ordered) | ((F.col("cancels") > 0) & (done < ordered))
    status = (
        F.when(broken, "BROKEN").when(F.col("filled_quantity") == ordered, "FILLED").when(F.col("cancels") > 0, "CANCELLED")
        .when(F.col("fills") > 0, "PARTIAL").otherwise("OPEN")
    )
    return orders.select(
        "order_id", "placed.trader_id", "placed.stock_symbol", "placed.order_type", "placed.quantity", F.col("placed.event_time").alias("placed_at"),
        "filled_quantity", "cancelled_quantity", "avg_fill_price", "last_event_at", status.alias("status"),
    )
