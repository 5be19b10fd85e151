"""Document quality: fixed rules on text statistics, then boosted trees learned from labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.boosting import BoostedTrees, fit_boosted_trees
from tradewatch.llm.wordhash import text_statistics

COUNTS = ["n_words", "word_chars", "n_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits", "n_marks", "n_lines"]
_MARKS = np.frombuffer(b"!?.,;:()[]{}\"'", np.uint8)
#: More symbols, repeated lines or repeated words never make a document better.
MONOTONIC = {1: -1, 2: -1, 3: -1}


def _statistics(data: bytes | None) -> tuple[int, ...]:
    used = np.bincount(np.frombuffer(data or b"", np.uint8), minlength=256)
    return *text_statistics(data), int(used[65:91].sum()), int(used[48:58].sum()), int(used[_MARKS].sum()), int(used[10]) + bool(data)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``statistics`` of ``COUNTS``, over the whole text; all 0 for null."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=COUNTS)

    return docs.withColumn("statistics", measure(F.col(text).cast("binary")))


def features(counts: pd.DataFrame) -> np.ndarray:
    """Ratios that describe a document whatever its length, from its counts."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.stack([
        c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / words, words / lines, np.log1p(c["n_words"]),
    ], axis=1)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, doc_id: str = "doc_id", label: str = "quality"
) -> BoostedTrees | None:
    """Fit on at most ``max_labels`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad, null unknown). None unless both
    classes occur.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_labels)
    texts = docs.select(F.col(doc_id).alias("_id"), "text").join(F.broadcast(chosen), "_id")
    table = with_statistics(texts).select("_id", "_label", "statistics.*").toPandas().sort_values(["_id", "_label", *COUNTS])
    if table["_label"].nunique() < 2:
        return None
    return fit_boosted_trees(features(table), table["_label"].to_numpy(), MONOTONIC)


def apply_quality_rules(docs: DataFrame, model: BoostedTrees | None, least: float = 0.5) -> DataFrame:
    """``docs`` with ``statistics``, base_failed, quality (the model's probability) and kept.

    base_failed: fewer than 10 words, or over 20 % of words in repeated 5-word runs. A document is kept
    if it passes and its quality is at least ``least``; without a model, if it passes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.predict(features(counts)) if shared.value else np.ones(len(counts)))

    words, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    rated = with_statistics(docs).withColumn("base_failed", (words < 10) | (100 * repeated > 20 * words))
    return rated.withColumn("quality", score("statistics")).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
