"""Laws that hold between jobs, checked on the small tables."""

from pyspark.sql import functions as F

from tradewatch.plans import history, topic


def test_score_distribution_sums_to_batch_totals(spark, small_dir):
    dist = topic.score_distribution(spark, small_dir).groupBy("batch_id").agg(F.sum("n_trades").alias("n"))
    totals = topic.batch_summary(spark, small_dir)
    joined = totals.join(dist, "batch_id", "full")
    assert joined.filter((F.col("n") != F.col("total")) | F.col("n").isNull() | F.col("total").isNull()).count() == 0
    assert totals.filter(F.col("flagged") + F.col("clean") != F.col("total")).count() == 0


def test_rule_hits_never_exceed_flagged(spark, small_dir):
    hits = topic.rule_hit_counts(spark, small_dir)
    bad = hits.filter(
        (F.col("flagged") > F.col("cleaned"))
        | (F.col("volume_spike_hits") > F.col("flagged"))
        | (F.col("spoofing_hits") > F.col("flagged"))
        | (F.col("price_deviation_hits") > F.col("flagged"))
        | (F.col("label_hits") > F.col("flagged"))
    )
    assert bad.count() == 0


def test_trader_alert_levels_add_up(spark, small_dir):
    summary = topic.trader_alert_summary(spark, small_dir)
    assert summary.filter(F.col("flagged") != F.col("high") + F.col("medium") + F.col("low")).count() == 0


def test_profiles_cover_every_staged_row(spark, small_dir):
    total = history.int_trader_features(spark, small_dir).agg(F.sum("total_trades")).first()[0]
    assert total == history.stg_trades(spark, small_dir).count()


def test_cleaned_and_rejected_cover_every_record_once(spark, small_dir):
    keys = ["partition", "offset"]
    cleaned = topic.clean_trades(spark, small_dir).select(*keys)
    rejected = topic.rejected_trades(spark, small_dir).select(*keys)
    records = topic.topic_records(spark, small_dir).select(*keys)
    both = cleaned.unionByName(rejected)
    assert both.count() == records.count()
    assert both.exceptAll(records).count() == 0


def test_labelled_trades_are_always_flagged(spark, small_dir):
    flags = topic.rule_flags(spark, small_dir).join(topic.risk_score(spark, small_dir), ["partition", "offset"])
    assert flags.filter(F.col("rule_generator_flag") & ~F.col("is_flagged")).count() == 0
