"""Alerts beyond single trades: the wash-pair rule and cases of related alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOT = ["trader_id", "stock_symbol", "quantity", "price"]


def with_wash_pair_rule(scored: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Add rule_wash_pair, true for each leg of a wash pair, and count it in the score and the flag.

    A trade is a leg when its trader traded the same lot (symbol, quantity and price) on the other
    side at most ``max_gap_seconds`` away, in any run. A trade without an event time is no leg.

    No pairs are listed. Time is cut into buckets as wide as the gap: a trade of the other side in the same
    bucket is always close enough, and of a neighbouring bucket only the trade closest
    in time matters. So each bucket of a lot is one row, and only lots traded on both sides are joined.
    """
    gap = max_gap_seconds * 1_000_000
    time = F.unix_micros("trade_timestamp")
    bucket = F.floor(time / F.lit(max(gap, 1)))
    sides = (
        scored.filter("trade_timestamp IS NOT NULL AND order_type IN ('BUY', 'SELL')")
        .groupBy(*LOT, "order_type", bucket.alias("bucket")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    near = sides.select(*LOT, "order_type", "first", "last", "bucket", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("shift"))
    near = near.withColumn("bucket", F.col("bucket") + F.col("shift"))
    of = lambda side, shift, value: F.when((F.col("order_type") == side) & (F.col("shift") == shift), F.col(value))
    near = near.groupBy(*LOT, "bucket").agg(
        F.count_if(F.col("order_type") == "BUY").alias("buys"),
        F.count_if(F.col("order_type") == "SELL").alias("sells"),
        *[
            F.struct(F.max(of(side, 1, "last")).alias("before"), F.max(of(side, 0, "last")).alias("same"), F.min(of(side, -1, "first")).alias("after")).alias(name)
            for side, name in (("SELL", "near_buy"), ("BUY", "near_sell"))
        ],
    ).filter("buys > 0 AND sells > 0").drop("buys", "sells")

    other = F.when(F.col("order_type") == "BUY", F.col("near_buy")).when(F.col("order_type") == "SELL", F.col("near_sell"))
    leg = other["same"].isNotNull() | (time - other["before"] <= gap) | (other["after"] - time <= gap)
    joined = scored.withColumn("bucket", bucket).join(near, [*LOT, "bucket"], "left")
    return (
        joined.withColumn("rule_wash_pair", F.coalesce(leg, F.lit(False)))
        .withColumn("risk_score", F.col("risk_score") + F.col("rule_wash_pair").cast("int"))
        .withColumn("is_flagged", F.col("risk_score") >= 1)
        .select(*scored.columns, "rule_wash_pair")
    )


def alert_cases(flagged: DataFrame, max_quiet_seconds: int = 1_800) -> DataFrame:
    """One row per case: a trader's alerts in one symbol, each at most ``max_quiet_seconds`` after the last.

    Alerts without an event time form one case of their own per trader and symbol, with NULL times.

    Alerts in one time bucket as wide as the quiet time always share a case, so they are aggregated first. What
    is then put in order is at most one row per bucket, however many alerts a trader has.
    """
    quiet = max(max_quiet_seconds, 1) * 1_000_000
    bucket = F.floor(F.unix_micros("trade_timestamp") / F.lit(quiet))
    totals = [F.sum("n_alerts").alias("n_alerts"), F.sum("quantity").cast("long").alias("quantity"), F.max("max_risk_score").alias("max_risk_score")]
    span = [F.min("opened_at").alias("opened_at"), F.max("last_alert_at").alias("last_alert_at")]
    alerts = flagged.select(
        "trader_id", "stock_symbol", bucket.alias("bucket"), F.col("trade_timestamp").alias("opened_at"),
        F.col("trade_timestamp").alias("last_alert_at"), F.lit(1).alias("n_alerts"), "quantity", F.col("risk_score").alias("max_risk_score"),
    )
    buckets = alerts.groupBy("trader_id", "stock_symbol", "bucket").agg(*span, *totals)
    in_order = Window.partitionBy("trader_id", "stock_symbol").orderBy("bucket")
    pause = F.unix_micros("opened_at") - F.unix_micros(F.lag("last_alert_at").over(in_order))
    opens = F.coalesce(pause > max_quiet_seconds * 1_000_000, F.lit(True)).cast("int")
    cases = buckets.withColumn("opens", opens).withColumn("case", F.sum("opens").over(in_order))
    return cases.groupBy("trader_id", "stock_symbol", "case").agg(*span, *totals).drop("case")
