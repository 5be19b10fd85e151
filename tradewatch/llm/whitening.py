"""Whitening of embeddings by their exact principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.exact_eigen import characteristic_modulo, combine, largest_roots, primes_for, unit_vectors
from tradewatch.session import materialize

_SAFE = 1 << 52


@dataclass
class Whitening:
    """n fitted vectors with their sums, unit components as columns, and each component's variance and share of all."""

    n: int
    sums: list[int]
    components: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def whiten(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (x - mean) @ self.components / np.sqrt(self.variance)


def _products(x: np.ndarray) -> np.ndarray:
    """x' x without rounding."""
    small = not x.size or int(np.abs(x).max()) ** 2 * len(x) < _SAFE
    return x.T.astype(np.float64) @ x if small else x.T.astype(object) @ x.astype(object)


def integer_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 64, largest: float = 2.0**40) -> DataFrame:
    """``vectors`` with a column _x, the entries as floor(scale * entry).

    Rows whose vector is null or empty, or holds a null, non-finite or huge entry (``largest`` or more), go.
    """
    entries = F.col(vector).cast("array<double>")
    usable = (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < largest))
    return vectors.filter(usable).withColumn("_x", F.transform(entries, lambda c: F.floor(c * scale).cast("bigint")))


def fit_whitening(distinct: DataFrame, n_components: int = 16) -> Whitening | None:
    """Components of the integer vectors _x of ``distinct``, all of one length; None when they have no variance.

    The tasks sum up products; the driver gets one number per pair of dimensions, however many vectors there are.
    Components without any variance are left out, so there can be fewer than ``n_components``.
    """
    spark = distinct.sparkSession

    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["_x"])
                gram = _products(np.concatenate([np.ones((len(x), 1), np.int64), x], axis=1))
                total = total + np.array([[int(v) for v in row] for row in gram], dtype=object)
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "value": [Decimal(v) for v in total[i, j]]})

    sums = (
        distinct.select("_x").mapInPandas(sum_products, "i int, j int, value decimal(38,0)")
        .groupBy("i", "j").agg(F.sum("value").cast("string").alias("value")).collect()
    )
    if not sums:
        return None
    d = max(row["j"] for row in sums)
    gram = np.zeros((d + 1, d + 1), dtype=object)
    for row in sums:
        gram[row["i"], row["j"]] = gram[row["j"], row["i"]] = int(row["value"])
    n, totals = gram[0, 0], gram[0, 1:]
    scatter = n * gram[1:, 1:] - np.outer(totals, totals)
    trace = int(np.trace(scatter))
    if trace == 0:
        return None

    # No coefficient exceeds the product of (1 + eigenvalue), nor that the power of the mean factor.
    primes = primes_for((2 + trace // d) ** d)

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [characteristic_modulo(scatter, int(p)) for p in batch["prime"]]
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": found})

    table = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 8))
    found = table.mapInPandas(residues, "prime long, coefficients array<long>").collect()
    roots = largest_roots(combine((row["prime"], row["coefficients"]) for row in found), n_components)
    components = np.concatenate([unit_vectors(scatter, trace, root, times) for root, times in roots], axis=1)
    explained = np.repeat([float(root) for root, _ in roots], [times for _, times in roots])
    return Whitening(n, [int(s) for s in totals], components, explained * (trace / n**2), explained)


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    k = len(model.variance)

    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if len(batch):
                white = model.whiten(np.stack(batch["_x"]))
                white = np.concatenate([np.ones((len(white), 1)), white], axis=1)
                total += white.T @ white
        yield pd.DataFrame({"i": np.repeat(np.arange(k + 1), k + 1), "j": np.tile(np.arange(k + 1), k + 1), "value": total.ravel()})

    sums = distinct.select("_x").mapInPandas(sum_products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = sums.toPandas().pivot(index="i", columns="j", values="value").to_numpy() / model.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def whiten_vectors(vectors: DataFrame, vector: str = "embedding", n_components: int = 16, scale: int = 64, vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) per usable row of ``vectors``.

    Entries are rounded down to multiples of 1 / ``scale``, and the components are fitted to the n distinct rounded
    vectors, so copies have no weight. ``whitened`` holds a row's standardised coordinates along the components by falling variance, and
    ``explained`` their shares of all variance. deviation is the exact sum over dimensions of
    (n * entry - sum of entries) squared, as a decimal.

    Null and repeated ids stay as they are. Rows with an unusable vector go, and so do vectors
    of another length than most (the longer, at a tie). Without any variance the result is empty.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("_vector")), "_vector", scale).drop("_vector")
    distinct = materialize(rows.select("_x").distinct())
    usual = distinct.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = "deviation decimal(38,0), whitened array<double>"
    fitted = distinct.filter(F.size("_x") == usual["length"]) if usual else distinct
    model = fit_whitening(fitted, n_components) if usual else None
    if model is None:
        return spark.createDataFrame([], f"vec_id {vectors.schema[vec_id].dataType.simpleString()}, n long, {schema}, explained array<double>, identity_error double")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(schema)
    def transform(x: pd.Series) -> pd.DataFrame:
        fit = shared.value
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        values = np.stack(x)
        from_mean = values.astype(object) * fit.n - np.array(fit.sums, dtype=object)
        return pd.DataFrame({"deviation": [Decimal(v) for v in (from_mean**2).sum(axis=1)], "whitened": list(fit.whiten(values))})

    found = rows.filter(F.size("_x") == usual["length"]).withColumn("_found", transform("_x"))
    return found.select(
        "vec_id", F.lit(model.n).cast("long").alias("n"), "_found.deviation", "_found.whitened",
        F.array(*[F.lit(float(e)) for e in model.explained]).alias("explained"), F.lit(identity_error(fitted, model)).alias("identity_error"),
    )
