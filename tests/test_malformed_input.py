"""Payloads with anything besides one JSON object, offsets of event times, archive positions, report order."""

from pyspark.sql import functions as F

from tradewatch.functions.timeparse import parse_event_time
from tradewatch.operators.decode import decode_payloads
from tradewatch.operators.reports import by_risk_score
from tradewatch.session import scratch_root
from tradewatch.sources.topic import read_topic, write_topic_archive


def test_only_a_single_object_is_a_trade(spark):
    # Deliberately malformed payloads, made up for the test; the last two are valid.
    payloads = ["{'trade_id': 'a'}", '{"trade_id": "a"} junk', '{"trade_id": "a"}{"trade_id": "b"}', '{"trade_id": "a"}, {"trade_id": "b"}', "", "null",
                None, '{"trade_id": "a"}] junk', '{"trade_id": "a"}]', '[{"trade_id": "a"}]', '{"trade_id": "a"', '{"trade_id": "a"},',
                '{"trade_id": "a", "price": NaN}', '{"trade_id": "a", "price": "x"}']
    rows = spark.createDataFrame([(i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)], "offset long, value binary")
    found = {r["offset"]: r["trade_id"] for r in decode_payloads(rows, keep=["offset"]).collect()}
    assert found == {i: "a" if i >= 12 else None for i in range(len(payloads))}


def test_event_times_with_any_numeric_offset(spark):
    texts = ["2026-03-02T12:00:00+0530", "2026-03-02T12:00:00+05:30", "2026-03-02T12:00+05:30", "2026-03-02T06:30Z", "2026-03-02T06:30", "2026-03-02T11:30:00.0+05"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0] for r in frame.select(F.unix_seconds(parse_event_time(F.col("t")))).collect()} == {1772433000}


def test_appends_continue_the_offsets(spark):
    path = f"{scratch_root(spark, 'append-test')}/topic"
    records = spark.createDataFrame([(bytearray(b"k"), bytearray(b"v"))] * 6, "key binary, value binary").repartition(2)
    for _ in range(3):
        write_topic_archive(records, path, "t")
    held = read_topic(spark, path).groupBy("partition").agg(F.count_distinct("offset").alias("n"), F.count("*").alias("rows"), F.max("offset").alias("last"))
    assert all(r["n"] == r["rows"] == r["last"] + 1 for r in held.collect())


def test_equal_scores_are_sorted_by_many_tasks(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("risk_score"), F.col("id").cast("string").alias("trade_id"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = by_risk_score(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) >= 4
