"""Jobs that learn from the stored history."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators.models import peer_clusters, score_label_probability, trader_profile_features, train_label_model
from tradewatch.operators.reports import rescore_log, stage_trades
from tradewatch.plans.history import trade_log
from tradewatch.plans.topic import scored_records
from tradewatch.session import materialize, scratch_root


def suspicious_label_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the rescored trade log, save the model, then give every cleaned topic trade a
    probability with the saved model (as a separate scoring job would)."""
    model_path = model_path or f"{scratch_root(spark, 'label-model')}/model"
    train_label_model(rescore_log(trade_log(spark, data_dir))).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return score_label_probability(model, scored_records(spark, data_dir, keep=("partition", "offset", "order_type")), keep=["partition", "offset"])


def trader_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer groups of traders with similar behaviour, and how each trader compares."""
    return peer_clusters(materialize(trader_profile_features(stage_trades(trade_log(spark, data_dir)))))
