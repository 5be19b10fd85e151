"""Physical plans: JVM-side expressions only, one JSON parse, no window over whole groups."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_decoded
from tradewatch.operators import market
from tradewatch.operators.cleaning import keep_valid_trades
from tradewatch.operators.rules import score_trades
from tradewatch.plans import history, topic
from tradewatch.session import DROP_SHUFFLES, materialize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [topic.risk_score, topic.wash_pairs, topic.threshold_sweep, history.mart_trader_risk, history.quality_report]
)
def test_no_python_udfs(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scoring_has_no_window_and_broadcasts_group_statistics(spark):
    scored = score_trades(keep_valid_trades(golden_decoded(spark)))
    text = plan_text(scored)
    assert "Window" not in text
    assert "BroadcastHashJoin" in text


def test_scores_against_history_join_only_sums_per_bucket(spark):
    trades = keep_valid_trades(golden_decoded(spark))
    text = plan_text(market.score_against_history(trades, trades))
    # One join for each of the two means. None finds a trade's mean by its time, which would move all trades again.
    assert len(re.findall("(?:SortMerge|BroadcastHash|ShuffledHash)Join", text)) == 2


def test_json_is_parsed_once(spark, small_dir):
    decoded = topic.decode_trade_messages(spark, small_dir).filter("quantity > 0 AND price > 0 AND trade_id IS NOT NULL")
    text = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 1


def test_log_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    staged = history.check_not_null(spark, small_dir)
    text = plan_text(staged)
    assert "IsNotNull(trade_id)" in text.split("PushedFilters:")[1]
    assert "ReadSchema: struct<trade_id:string,trader_id:string,order_type:string,quantity:int,price:double>" in text


def test_stored_steps_leave_no_shuffle_files(spark):
    def shuffle_files() -> set:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", files.mkString(" ")))

    before = shuffle_files()
    table = materialize(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    for _ in range(20):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before and table.count() == 100
    assert spark.conf.get(DROP_SHUFFLES, "false") == "false"
