"""Trades and alerts seen against the market's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.operators.rules import RULE_COLUMNS, with_risk_score, with_rule_flags
from tradewatch.operators.timeline import gather_before, reversed_time, trailing_mean
from tradewatch.schema import columns_of
from tradewatch.session import materialize
from tradewatch.sources.tables import read_with_schema, table_location

DAY = 86_400
SUMMARIES = "symbol_summaries"
SUMMARY_SCHEMA = columns_of(stock_symbol="string", n_trades="long", traders="binary", sizes="binary", batch_id="long")


def score_against_history(
    trades: DataFrame, earlier: DataFrame, config: RuleConfig = DEFAULT_RULES, trader_days: int = 30, symbol_days: int = 7
) -> DataFrame:
    """``trades`` scored against their trader's mean size and their symbol's mean price before them.

    ``earlier`` holds all trades that count, usually these included. The means are taken over the ``trader_days``
    and ``symbol_days`` before each trade, so a small run's own averages can't hide an unusual trade, and later trades never change a
    score. A mean over nothing is NULL, as for a trade without an event time, and trips no rule.
    """
    t = F.unix_micros("trade_timestamp").alias("t")
    timed = trades.filter("trade_timestamp is not null").withColumn("t", t)
    events = materialize(earlier.filter("trade_timestamp is not null").select("trader_id", "stock_symbol", "quantity", "price", t))
    found = trailing_mean(timed, events, "trader_id", "quantity", trader_days * DAY, "avg_trader_quantity")
    found = trailing_mean(found, events, "stock_symbol", "price", symbol_days * DAY, "avg_stock_price", times=timed)
    found = found.unionByName(trades.filter("trade_timestamp is null"), allowMissingColumns=True)
    featured = found.drop("t").withColumns({
        "volume_spike_ratio": F.col("quantity") / F.col("avg_trader_quantity"),
        "price_deviation_pct": F.abs(F.col("price") - F.col("avg_stock_price")) / F.col("avg_stock_price") * 100,
    })
    flagged = with_rule_flags(featured, config)
    return with_risk_score(flagged.withColumns({rule: F.coalesce(rule, F.lit(False)) for rule in RULE_COLUMNS}))


def case_market_impact(cases: DataFrame, trades: DataFrame, margin_seconds: int = 1_800) -> DataFrame:
    """Per alert case with times: its trader's share of the symbol's volume around it, and the price before and after.

    The volume counts from ``margin_seconds`` before the first alert to as long after the last. The prices
    are those of the last trade before the case and the first one after it, however far away.
    """
    margin, width = margin_seconds * 1_000_000, 600_000_000
    cases = materialize(cases.filter("opened_at is not null").select(
        "trader_id", "stock_symbol", "opened_at", "last_alert_at", F.unix_micros("opened_at").alias("opened"), F.unix_micros("last_alert_at").alias("ended"),
    ))
    events = materialize(trades.filter("trade_timestamp is not null").select(
        "trader_id", "stock_symbol", "quantity", F.unix_micros("trade_timestamp").alias("t"),
        F.struct(F.unix_micros("trade_timestamp").alias("t"), "partition", "offset", "price").alias("trade"),
    ))
    edges = cases.select("trader_id", "stock_symbol", F.explode(F.array(F.col("opened") - margin, F.col("ended") + margin + 1, "opened")).alias("t"))
    traded, symbol, own = {"quantity": (F.sum, "quantity")}, ["stock_symbol"], ["trader_id", "stock_symbol"]
    market = materialize(gather_before(edges, events, symbol, traded | {"trade": (F.max, "trade")}, width))
    of_trader = materialize(gather_before(edges, events, own, traded, width))
    ends = cases.select("stock_symbol", reversed_time("ended").alias("t"))
    after = gather_before(ends, events.withColumn("t", reversed_time("t")), symbol, {"next": (F.min, "trade")}, width)

    found = cases
    for name, source, keys, value, at in (
        ("market_from", market, symbol, "quantity", F.col("opened") - margin), ("market_to", market, symbol, "quantity", F.col("ended") + margin + 1),
        ("own_from", of_trader, own, "quantity", F.col("opened") - margin), ("own_to", of_trader, own, "quantity", F.col("ended") + margin + 1),
        ("before", market, symbol, "trade.price", F.col("opened")), ("after", after, symbol, "next.price", reversed_time("ended")),
    ):
        found = found.withColumn("t", at).join(source.select(*keys, "t", F.col(value).alias(name)), [*keys, "t"], "left").drop("t")
    volume = lambda name: F.coalesce(F.col(f"{name}_to"), F.lit(0)) - F.coalesce(F.col(f"{name}_from"), F.lit(0))
    return found.select(
        "trader_id", "stock_symbol", "opened_at", "last_alert_at", volume("market").alias("market_quantity"),
        F.try_divide(volume("own") * 100, volume("market")).alias("trader_share_pct"), F.col("before").alias("price_before"), F.col("after").alias("price_after"),
        ((F.col("after") - F.col("before")) / F.col("before") * 100).alias("price_change_pct"),
    )


def store_symbol_summaries(trades: DataFrame, root: str) -> None:
    """Write one mergeable summary per run and symbol under ``root``; runs that are written again replace theirs.

    A summary holds the number of trades, a sketch of the distinct traders and one of the trade sizes.
    """
    summaries = trades.groupBy("batch_id", "stock_symbol").agg(
        F.count("*").alias("n_trades"), F.hll_sketch_agg("trader_id", 14).alias("traders"),
        F.kll_sketch_agg_bigint(F.col("quantity").cast("bigint"), 1024).alias("sizes"),
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_location(root, SUMMARIES))


def rolling_symbol_activity(summaries: DataFrame, runs: int = 5) -> DataFrame:
    """Per run and symbol: trades, distinct traders and usual sizes over that run and the ``runs`` - 1 before it.

    Answered from stored summaries alone; no trade is read. Traders are estimated within a few percent, and the sizes, which
    do occur, have a rank within 1 % of the exact one.
    """
    # One row per run: a few hundred a year.
    numbered = summaries.select("batch_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("batch_id")))
    until = numbered.select(F.col("batch_id").alias("until"), F.explode(F.sequence(F.col("number") - (runs - 1), F.col("number"))).alias("number"))
    covers = numbered.join(until, "number").select("batch_id", "until")
    merged = summaries.join(F.broadcast(covers), "batch_id").groupBy("until", "stock_symbol").agg(
        F.sum("n_trades").alias("n_trades"), F.hll_union_agg("traders").alias("traders"), F.kll_merge_agg_bigint("sizes").alias("sizes"),
    )
    return merged.select(
        F.col("until").alias("batch_id"), "stock_symbol", "n_trades", F.hll_sketch_estimate("traders").cast("double").alias("approx_traders"),
        *[F.kll_sketch_get_quantile_bigint("sizes", F.lit(p / 100)).cast("int").alias(f"p{p}") for p in (50, 95, 99)],
    )


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    return read_with_schema(spark, table_location(root, SUMMARIES), SUMMARY_SCHEMA)
