"""Learned views of the trades: a suspicious-label model and trader peer groups (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs the label model may use: size, price, side, the run features and the three data rules.
LABEL_FEATURES = [
    "log_quantity", "log_price", "is_buy", "is_sell", "log_avg_trader_quantity", "log_volume_spike_ratio",
    "log_avg_stock_price", "price_deviation_pct", "log_trader_trade_count", "rule_volume_spike_n",
    "rule_spoofing_n", "rule_price_deviation_n",
]


def label_features(scored: DataFrame) -> DataFrame:
    """Numeric model inputs from scored trades; the label and its rule are never used."""
    return scored.select(
        "*",
        F.log1p("quantity").alias("log_quantity"),
        F.log1p("price").alias("log_price"),
        F.coalesce((F.col("order_type") == "BUY").cast("double"), F.lit(0.0)).alias("is_buy"),
        F.coalesce((F.col("order_type") == "SELL").cast("double"), F.lit(0.0)).alias("is_sell"),
        F.log1p("avg_trader_quantity").alias("log_avg_trader_quantity"),
        F.log1p("volume_spike_ratio").alias("log_volume_spike_ratio"),
        F.log1p("avg_stock_price").alias("log_avg_stock_price"),
        F.log1p("trader_trade_count").alias("log_trader_trade_count"),
        F.col("rule_volume_spike").cast("double").alias("rule_volume_spike_n"),
        F.col("rule_spoofing").cast("double").alias("rule_spoofing_n"),
        F.col("rule_price_deviation").cast("double").alias("rule_price_deviation_n"),
    )


def train_label_model(scored_history: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees learning the sender's label from stored, rescored trades.

    Rows with a NULL label are not used. Training is distributed: trees are grown from
    aggregated split statistics, never from the rows on one machine.
    """
    train = label_features(scored_history.filter(F.col("is_suspicious").isNotNull())).withColumn(
        "label", F.col("is_suspicious").cast("double")
    )
    assembler = VectorAssembler(inputCols=LABEL_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=30, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def score_label_probability(model: PipelineModel, scored: DataFrame, keep: list[str]) -> DataFrame:
    """p_suspicious in [0, 1] for each scored trade."""
    out = model.transform(label_features(scored))
    return out.select(*keep, vector_to_array("probability")[1].alias("p_suspicious"))


PEER_FEATURES = [
    "log_total_trades", "log_avg_quantity", "log_max_quantity", "log_avg_price", "buy_share",
    "suspicious_rate", "large_order_share", "log_n_symbols",
]


def trader_profile_features(staged: DataFrame, large_order: int = 50_000) -> DataFrame:
    """One behaviour profile per trader over all staged history (partial aggregation)."""
    agg = staged.groupBy("trader_id").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.avg("quantity").alias("avg_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.avg("price").alias("avg_price"),
        F.avg(F.coalesce((F.col("order_type") == "BUY").cast("double"), F.lit(0.0))).alias("buy_share"),
        F.avg(F.coalesce(F.col("is_suspicious"), F.lit(False)).cast("double")).alias("suspicious_rate"),
        F.avg((F.col("quantity") >= large_order).cast("double")).alias("large_order_share"),
        F.approx_count_distinct("stock_symbol").alias("n_symbols"),
    )
    return agg.select(
        "*",
        F.log1p("total_trades").alias("log_total_trades"),
        F.log1p("avg_quantity").alias("log_avg_quantity"),
        F.log1p("max_quantity").alias("log_max_quantity"),
        F.log1p("avg_price").alias("log_avg_price"),
        F.log1p("n_symbols").alias("log_n_symbols"),
    )


def peer_clusters(profiles: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Assign each trader to a peer group (k-means on standardised profiles) and compare.

    Returns each trader's group, the group size, its distance to the group centre in standard
    units, and the trader's average quantity and label rate beside the group's medians.
    """
    n = profiles.count()
    k = max(1, min(k, n))
    assembler = VectorAssembler(inputCols=PEER_FEATURES, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="peer_group", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    assigned = model.transform(profiles)
    centres = model.stages[-1].clusterCenters()
    centre_df = profiles.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "peer_group int, centre array<double>"
    )
    # Centres and group summaries have exactly k rows (k is the parameter), so they are broadcast.
    with_centre = assigned.join(F.broadcast(centre_df), "peer_group")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    # Group summaries are a partial aggregation to k rows.
    groups = assigned.groupBy("peer_group").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.percentile_approx("avg_quantity", 0.5).alias("peer_median_avg_quantity"),
        F.percentile_approx("suspicious_rate", 0.5).alias("peer_median_label_rate"),
    )
    return with_centre.join(F.broadcast(groups), "peer_group").select(
        "trader_id",
        F.col("peer_group").cast("int").alias("peer_group"),
        "group_size",
        distance.alias("distance_to_centre"),
        "avg_quantity",
        "peer_median_avg_quantity",
        F.col("suspicious_rate").alias("label_rate"),
        "peer_median_label_rate",
    )
