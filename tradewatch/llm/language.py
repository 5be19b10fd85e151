"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_PIECE = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_buckets(text: str | None, n_buckets: int, max_order: int = 3) -> np.ndarray:
    """Bucket of every 1- to ``max_order``-gram of a text: lower-cased letters, all else one space.

    Empty when the text is null or has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[points]
    if not is_letter.any():
        return np.empty(0, np.uint32)
    keep = is_letter | np.concatenate(([True], is_letter[:-1]))
    points = np.concatenate(([32], np.where(is_letter, points, 32)[keep], [32])).astype(np.uint32)
    shift, found, state = np.uint32(32 - n_buckets.bit_length() + 1), [], np.zeros(len(points), np.uint32)
    for order in range(max_order):
        state = state[: len(points) - order] * np.uint32(0x01000193) + points[order:] + np.uint32(order + 1)
        mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x9E3779B1)
        found.append((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x85EBCA6B) >> shift)
    return np.concatenate(found)


@dataclass
class LanguageModel:
    """log_likelihood[bucket, language], log_prior[language] and least_fit[language]; languages in code-point order.

    least_fit is the lowest mean log-likelihood per n-gram of a text that still counts as written in the language.
    """

    languages: list[str]
    log_likelihood: np.ndarray
    log_prior: np.ndarray
    least_fit: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """For each text the most probable language, its posterior, and whether the text fits that language.

        The posterior only compares the learned languages, so it is near 1 for a text in none of them too.
        Without letters: ("und", 0.0, False). Without languages nothing can be ruled out: ("und", 0.0, True).

        The texts are one sparse matrix of n-gram counts, multiplied by the log-likelihoods piece by piece.
        """
        sizes, totals = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(self.languages)))
        held, rows, waiting = [], [], 0
        for i, text in enumerate(texts):
            grams = gram_buckets(text, len(self.log_likelihood))
            sizes[i] = len(grams)
            for start in range(0, len(grams), _PIECE):
                held.append(grams[start : start + _PIECE])
                rows.append(i)
                waiting += len(held[-1])
                if waiting >= _PIECE:
                    self._add(totals, rows, held)
                    held, rows, waiting = [], [], 0
        self._add(totals, rows, held)
        if not self.languages:
            return pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "fits": sizes > 0}, index=range(len(texts)))
        totals += self.log_prior
        best, every, known = totals.argmax(axis=1), np.arange(len(texts)), sizes > 0
        fits = (totals[every, best] - self.log_prior[best]) / np.maximum(sizes, 1) >= self.least_fit[best]
        score = 1 / np.exp(totals - totals[every, best][:, None]).sum(axis=1)
        return pd.DataFrame({"lang": np.where(known, np.array(self.languages, dtype=object)[best], UNDETERMINED), "score": score * known, "fits": fits & known})

    def _add(self, totals: np.ndarray, rows: list[int], grams: list[np.ndarray]) -> None:
        if grams and self.languages:
            starts = np.cumsum([0, *map(len, grams[:-1])])
            np.add.at(totals, rows, np.add.reduceat(self.log_likelihood[np.concatenate(grams)], starts, axis=0, dtype=np.float64))


def train_language_model(
    labelled: DataFrame, text: str = "text", label: str = "lang", n_buckets: int = 1 << 16, smoothing: float = 0.5, tolerance: float = 1.5
) -> LanguageModel:
    """Count the n-grams of every labelled text by language, in the tasks, and fit the model.

    Rows with a null label are left out. The driver receives at most ``n_buckets`` counts and one
    text count per language, however many texts there are. ``n_buckets`` is a power of two.

    A text fits a language if its mean log-likelihood per n-gram is at most ``tolerance`` standard deviations
    below the mean of all n-grams in that language's labelled texts. A few mislabelled texts hardly move that limit.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, value in zip(batch["label"], batch["text"]):
                counts = totals.setdefault(language, np.zeros(n_buckets + 1, np.int64))
                grams = gram_buckets(value, n_buckets)
                if len(grams) > n_buckets // 4:
                    counts[:-1] += np.bincount(grams, minlength=n_buckets)
                else:
                    np.add.at(counts, grams, 1)
                counts[-1] += len(grams) > 0
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"label": language, "bucket": used, "n": counts[used]})

    rows = labelled.select(F.col(label).cast("string").alias("label"), F.col(text).cast("string").alias("text"))
    counted = (
        rows.filter("label is not null").mapInPandas(count, "label string, bucket long, n long")
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["label"].unique())
    column = {name: i for i, name in enumerate(languages)}
    table = np.zeros((n_buckets + 1, len(languages)))
    table[counted["bucket"], counted["label"].map(column).astype(int)] = counted["n"]
    texts, grams = table[-1], table[:-1] + smoothing
    log_likelihood = np.log(grams / grams.sum(axis=0))
    share = table[:-1] / np.maximum(table[:-1].sum(axis=0), 1)
    mean = (share * log_likelihood).sum(axis=0)
    deviation = np.sqrt((share * (log_likelihood - mean) ** 2).sum(axis=0))
    return LanguageModel(
        languages, log_likelihood.astype(np.float32), np.log(np.maximum(texts, 1) / max(texts.sum(), 1)), mean - tolerance * deviation
    )


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred (string), score (double, 0 to 1) and lang_fits (boolean); columns of these names are replaced.

    A null text or one without a letter gets "und", 0 and false. lang_fits is also false for a text unlike the
    labelled ones of its predicted language, such as one in a language that was not learned. The model is broadcast; its size
    depends on the buckets and languages only.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fits boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(list(texts))

    found = docs.withColumn("_language", predict(F.col(text).cast("string")))
    return found.withColumns(
        {"lang_pred": F.col("_language.lang"), "score": F.col("_language.score"), "lang_fits": F.col("_language.fits")}
    ).drop("_language")
