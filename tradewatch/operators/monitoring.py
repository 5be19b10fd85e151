"""Run-level and trader-level monitoring aggregates over scored trades and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.functions.grading import risk_level
from tradewatch.functions.schedule import run_day_of_batch, window_open_day
from tradewatch.operators.desks import spelling_key
from tradewatch.operators.stats import broadcast_if_small
from tradewatch.session import materialize

# The grid of thresholds evaluated by threshold_grid_counts: volume-spike ratios and
# price-deviation percentages.
VOLUME_GRID = [3.0, 4.0, 5.0, 6.0, 8.0]
DEVIATION_GRID = [10.0, 15.0, 20.0, 25.0, 30.0]


def batch_summary(scored: DataFrame) -> DataFrame:
    """Per run: cleaned, flagged and clean trade counts."""
    return (
        scored.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("is_flagged").alias("flagged"))
        .withColumn("clean", F.col("total") - F.col("flagged"))
    )


def rule_hit_counts(scored: DataFrame) -> DataFrame:
    """Per run: how many trades trip each rule, and how many are flagged."""
    return scored.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if("rule_volume_spike").alias("volume_spike_hits"),
        F.count_if("rule_spoofing").alias("spoofing_hits"),
        F.count_if("rule_price_deviation").alias("price_deviation_hits"),
        F.count_if("rule_generator_flag").alias("label_hits"),
        F.count_if("is_flagged").alias("flagged"),
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Per run and risk score that occurs: the number of trades."""
    return scored.groupBy("batch_id", "risk_score").agg(F.count(F.lit(1)).alias("n_trades"))


def trader_alert_summary(scored: DataFrame) -> DataFrame:
    """Per trader over all runs: cleaned and flagged counts by severity and the top score."""
    level = risk_level(F.col("risk_score"))
    return scored.groupBy("trader_id").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if(F.col("risk_score") >= 1).alias("flagged"),
        F.count_if(level == "HIGH").alias("high"),
        F.count_if(level == "MEDIUM").alias("medium"),
        F.count_if(level == "LOW").alias("low"),
        F.max("risk_score").alias("max_risk_score"),
    )


def desk_alert_summary(scored: DataFrame) -> DataFrame:
    """Per run and desk as sent (NULL is a desk): cleaned, flagged and the flagged share."""
    return (
        scored.groupBy("batch_id", "trader_desk")
        .agg(F.count(F.lit(1)).alias("cleaned"), F.count_if("is_flagged").alias("flagged"))
        .withColumn("flagged_pct", F.col("flagged").cast("double") * F.lit(100.0) / F.col("cleaned").cast("double"))
    )


def top_traders_by_flags(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k traders with the most flagged trades, ties by trader_id; a top-k report."""
    counts = scored.filter("is_flagged").groupBy("trader_id").agg(F.count(F.lit(1)).alias("flagged"))
    order = [F.desc("flagged"), F.asc("trader_id")]
    top = counts.orderBy(*order).limit(k)
    # The rank window runs over the k rows left after the limit, so one partition is enough.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "trader_id", "flagged")


def threshold_grid_counts(
    featured: DataFrame,
    config: RuleConfig = DEFAULT_RULES,
    volume_grid: list[float] | None = None,
    deviation_grid: list[float] | None = None,
) -> DataFrame:
    """Flagged-trade counts for every pair of volume and deviation thresholds.

    One aggregation pass computes every grid point as its own conditional count; the result
    is then unpivoted to one row per grid point. The size rule and the label rule stay fixed.
    """
    volume_grid = volume_grid or VOLUME_GRID
    deviation_grid = deviation_grid or DEVIATION_GRID
    fixed = F.col("quantity") >= F.lit(config.spoofing_quantity)
    if config.use_label_rule:
        fixed = fixed | F.coalesce(F.col("is_suspicious"), F.lit(False))
    aggs, points = [], []
    for i, v in enumerate(volume_grid):
        for j, d in enumerate(deviation_grid):
            name = f"g_{i}_{j}"
            hit = fixed | (F.col("volume_spike_ratio") >= F.lit(v)) | (F.col("price_deviation_pct") >= F.lit(d))
            aggs.append(F.count_if(hit).alias(name))
            points.append(f"CAST({v!r} AS DOUBLE), CAST({d!r} AS DOUBLE), `{name}`")
    stacked = f"stack({len(points)}, {', '.join(points)}) AS (volume_threshold, deviation_threshold, flagged)"
    return featured.agg(*aggs).select(F.expr(stacked)).select(
        "volume_threshold", "deviation_threshold", F.col("flagged").cast("long")
    )


def label_rule_agreement(scored: DataFrame) -> DataFrame:
    """Cross-count of (any data rule fires, sender labels suspicious)."""
    rules_hit = F.col("rule_volume_spike") | F.col("rule_spoofing") | F.col("rule_price_deviation")
    return (
        scored.select(rules_hit.alias("rules_hit"), F.col("rule_generator_flag").alias("labelled"))
        .groupBy("rules_hit", "labelled")
        .agg(F.count(F.lit(1)).alias("n_trades"))
    )


def approx_distinct_ids(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run: exact cleaned count and a HyperLogLog++ estimate of distinct trade ids."""
    return cleaned.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.approx_count_distinct("trade_id", rsd).cast("double").alias("approx_distinct_ids"),
    )


def approx_traders_per_symbol(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run and symbol: an estimate of the number of distinct active traders."""
    return cleaned.groupBy("batch_id", "stock_symbol").agg(
        F.approx_count_distinct("trader_id", rsd).cast("double").alias("approx_traders")
    )


def quantity_percentiles(cleaned: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per symbol: trade count and approximate 50th, 95th and 99th percentile quantity.

    percentile_approx merges mergeable quantile summaries, so a hot symbol is summarised in
    parallel; with this accuracy the rank error is at most n/accuracy.
    """
    pct = F.percentile_approx("quantity", [0.5, 0.95, 0.99], accuracy)
    return (
        cleaned.groupBy("stock_symbol")
        .agg(F.count(F.lit(1)).alias("n_trades"), pct.alias("_p"))
        .select(
            "stock_symbol",
            "n_trades",
            F.col("_p")[0].cast("int").alias("p50"),
            F.col("_p")[1].cast("int").alias("p95"),
            F.col("_p")[2].cast("int").alias("p99"),
        )
    )


def late_arrivals(cleaned: DataFrame) -> DataFrame:
    """Trades whose event time precedes the window of the run that processed them.

    Needs batch_id, broker_time and trade_timestamp. A run's window opens at the previous
    weekday run instant; lateness is broker time minus event time in seconds.
    """
    open_day = window_open_day(run_day_of_batch(F.col("batch_id")))
    window_open = F.timestamp_seconds(open_day * F.lit(86_400) + F.lit(6 * 3600))
    lateness = (F.unix_micros("broker_time") - F.unix_micros("trade_timestamp")).cast("double") / F.lit(1e6)
    return cleaned.filter(
        F.col("trade_timestamp").isNotNull() & (F.col("trade_timestamp") < window_open)
    ).select(
        "partition", "offset", "trade_id", "batch_id", "trade_timestamp", "broker_time",
        lateness.alias("lateness_seconds"),
    )


def record_digest() -> F.Column:
    """256 bits that stand for a topic record's key and value, NULL included."""
    parts = [F.coalesce(F.sha2(F.col(c), 256), F.lit("null")) for c in ("key", "value")]
    return F.sha2(F.concat(parts[0], F.lit("|"), parts[1]), 256)


def duplicate_messages(records: DataFrame, max_broadcast_rows: int = DEFAULT_RULES.max_broadcast_rows) -> DataFrame:
    """(key, value) pairs delivered more than once, compared byte for byte.

    Payloads can be several kilobytes, so the first pass groups only 256-bit digests of key and
    value; only records whose digest repeats (a small share) are then grouped by their actual
    bytes, which keeps the answer exact even under a digest collision. The repeated digests are
    broadcast to the records when their count allows, so payloads are not shuffled to find them.
    """
    keyed = records.select("key", "value", "timestamp", record_digest().alias("_digest"))
    repeated = keyed.groupBy("_digest").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_digest")
    repeated = broadcast_if_small(materialize(repeated), max_broadcast_rows)
    candidates = keyed.join(repeated, "_digest", "left_semi")
    return (
        candidates.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("timestamp").alias("first_broker_time"),
            F.max("timestamp").alias("last_broker_time"),
        )
        .filter(F.col("n_records") > 1)
        .select(
            F.col("key").cast("string").alias("key_text"),
            F.col("value").cast("string").alias("payload"),
            "n_records", "first_broker_time", "last_broker_time",
        )
    )


def trade_value_mismatches(cleaned: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per run: trades whose sender value is missing, zero, or stale against quantity * price.

    A value is stale when it differs from the recomputed notional by more than ``tolerance``
    (one cent by default). The sender's value feeds the value profiles of the trader reports, so
    a run with many stale values makes those profiles unreliable.
    """
    notional = F.col("quantity") * F.col("price")
    value = F.col("trade_value")
    missing = value.isNull() | F.isnan(value)
    zero = ~missing & (value == 0)
    stale = ~missing & ~zero & (F.abs(value - notional) > F.lit(tolerance))
    return cleaned.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("cleaned"),
        F.count_if(missing).alias("missing_value"),
        F.count_if(zero).alias("zero_value"),
        F.count_if(stale).alias("stale_value"),
        F.max(F.when(stale, F.abs(value - notional))).alias("max_abs_difference"),
    )


def symbol_run_summary(cleaned: DataFrame) -> DataFrame:
    """Per run and symbol: trades, shares, notional, volume-weighted and plain mean price, range.

    share_of_run_trades is the symbol's share of its run's trades, which shows hot symbols.
    The trades are read once: the per-symbol rows are written, and the run totals are summed from
    them. Both sides of the final join are small aggregates, so adaptive execution picks the join
    from their measured sizes.
    """
    per_symbol = cleaned.groupBy("batch_id", "stock_symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.sum("quantity").cast("long").alias("shares"),
        F.sum(F.col("quantity") * F.col("price")).alias("notional"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    per_symbol = materialize(per_symbol)
    per_run = per_symbol.groupBy("batch_id").agg(F.sum("n_trades").alias("run_trades"))
    return per_symbol.join(per_run, "batch_id").select(
        "batch_id", "stock_symbol", "n_trades", "shares", "notional",
        (F.col("notional") / F.col("shares")).alias("vwap"), "mean_price", "min_price", "max_price",
        (F.col("n_trades").cast("double") / F.col("run_trades").cast("double")).alias("share_of_run_trades"),
    )


def desk_spelling_variants(staged: DataFrame) -> DataFrame:
    """Desk names that differ only by case, spacing or accents, with each spelling's row count.

    Reports group by the desk as sent, so such spellings split one desk into several groups.
    One row per spelling of a key (see ``spelling_key``) that has two or more spellings; canonical_desk is the
    key's most used spelling (ties to the smallest in binary order). NULL desks are left out.
    """
    spellings = (
        staged.filter(F.col("trader_desk").isNotNull())
        .groupBy("trader_desk")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("desk_key", spelling_key("trader_desk"))
    )
    keys = spellings.groupBy("desk_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.min(F.struct((-F.col("n_rows")).alias("rank"), F.col("trader_desk").alias("desk")))["desk"].alias("canonical_desk"),
    )
    return (
        spellings.join(keys.filter(F.col("n_spellings") > 1), "desk_key")
        .select("desk_key", "trader_desk", "n_rows", "canonical_desk")
    )


def topic_offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: records held, offset range and how many offsets in it are missing.

    Offsets are contiguous within a partition, so a missing offset is a record lost before it
    reached the archive (the source tolerates lost offsets rather than failing). A partial
    aggregation, so a busy partition is counted by many tasks, not one.
    """
    return (
        records.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_broker_time"),
            F.max("timestamp").alias("last_broker_time"),
        )
        .withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_records"))
    )
