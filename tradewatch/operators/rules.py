"""Detection rules, the risk score and the flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.functions.grading import risk_level
from tradewatch.operators.features import with_batch_features

RULE_COLUMNS = ["rule_volume_spike", "rule_spoofing", "rule_price_deviation", "rule_generator_flag"]


def with_rule_flags(featured: DataFrame, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The four inclusive rules; none is ever NULL (a NULL sender label reads as false)."""
    label = F.coalesce(F.col("is_suspicious"), F.lit(False)) if config.use_label_rule else F.lit(False)
    return (
        featured.withColumn("rule_volume_spike", F.col("volume_spike_ratio") >= F.lit(config.volume_spike_ratio))
        .withColumn("rule_spoofing", F.col("quantity") >= F.lit(config.spoofing_quantity))
        .withColumn("rule_price_deviation", F.col("price_deviation_pct") >= F.lit(config.price_deviation_pct))
        .withColumn("rule_generator_flag", label)
    )


def with_risk_score(flagged: DataFrame) -> DataFrame:
    """Unweighted count of true rules (0 to 4) and the flag, score >= 1."""
    score = sum((F.col(c).cast("int") for c in RULE_COLUMNS), F.lit(0)).cast("int")
    return flagged.withColumn("risk_score", score).withColumn("is_flagged", F.col("risk_score") >= 1)


def score_trades(
    trades: DataFrame, config: RuleConfig = DEFAULT_RULES, scope: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Features, rules, score and flag for cleaned trades, with statistics per scope."""
    return with_risk_score(with_rule_flags(with_batch_features(trades, scope, config), config))


def with_risk_level(scored: DataFrame) -> DataFrame:
    """Severity grade of the risk score."""
    return scored.withColumn("risk_level", risk_level(F.col("risk_score")))
