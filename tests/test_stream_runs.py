"""Streams over the real topic delivered run by run: state carried across micro-batches must
give the same answers as one batch over all records."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tradewatch.operators.cleaning import with_run
from tradewatch.plans import reference_sql, topic
from tradewatch.session import scratch_root
from tradewatch.sources.tables import read_table
from tradewatch.sources.topic import read_topic, read_topic_stream, table_path
from tradewatch.streaming import feeds, ingest


@pytest.fixture(scope="module")
def inbox(spark, small_dir):
    """The topic's records written as one file per run, in run order."""
    path = f"{scratch_root(spark, 'runs-inbox')}/inbox"
    records = with_run(read_topic(spark, table_path(small_dir, "trade_messages")))
    runs = sorted(r.batch_id for r in records.select("batch_id").distinct().collect())
    for run in runs:
        records.filter(F.col("batch_id") == run).drop("batch_id", "run_at").coalesce(1).write.mode("append").parquet(path)
    assert len(spark.read.parquet(path).inputFiles()) == len(runs) > 1
    return path


def stream(spark, inbox):
    return read_topic_stream(spark, inbox, max_files_per_trigger=4)


def test_profiles_across_micro_batches(spark, small_dir, inbox):
    root = scratch_root(spark, "profiles-runs")
    feeds.rewrite_table(feeds.profile_stream(stream(spark, inbox)), f"{root}/out", f"{root}/_ck", feeds.finish_profiles).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{root}/out"), reference_sql.STREAM_TRADER_PROFILES_SQL, small_dir)


def test_wash_pairs_across_micro_batches(spark, small_dir, inbox):
    root = scratch_root(spark, "pairs-runs")
    feeds.append_to_files(feeds.wash_pair_stream(stream(spark, inbox)), f"{root}/out", f"{root}/_ck").awaitTermination()
    assert_same_rows(spark.read.parquet(f"{root}/out"), reference_sql.WASH_PAIRS_SQL, small_dir)


def test_ingest_across_micro_batches(spark, small_dir, inbox):
    root = scratch_root(spark, "ingest-runs")
    ingest.run_ingest(stream(spark, inbox), root)
    cols = ["trade_id", "batch_id", "risk_score", "is_flagged"]
    table = read_table(spark, root, "cleaned_trades").select(*cols)
    batch = topic.risk_score(spark, small_dir).select(*cols)
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0
    alerts = read_table(spark, root, "flagged_trades").select("trade_id", "batch_id", "risk_score")
    flagged = table.filter("is_flagged").select("trade_id", "batch_id", "risk_score")
    assert alerts.exceptAll(flagged).count() == 0 and flagged.exceptAll(alerts).count() == 0
    assert_same_rows(ingest.quarantined(spark, root).select("partition", "offset", "batch_id", "reason", "payload"),
                     reference_sql.REJECTED_TRADES_SQL, small_dir)
