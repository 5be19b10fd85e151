"""Mixing documents of several sources to target weights, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.operators.stats import broadcast_if_small
from tradewatch.session import materialize

MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size, ...) with each source's target, as a double.

    Sources take ``weights`` in turn, in code-point order with null last, and share the total of all
    sizes. No target exceeds ``max_epochs`` times its source's size; what is cut off goes to the
    others by weight. With sources ordered by limit over weight, the common level of the uncapped
    ones is the highest of (total - limits before) / (weights from here on).
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighted = weighted.withColumn("limit", F.col("source_size").cast("double") * max_epochs)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everywhere)))
        .drop("weight", "limit", "level")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0,
    doc_id: str = "doc_id", source: str = "source", text: str = "text", carried: Sequence[str] = (),
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) per row of ``docs``, then its columns ``carried``; sizes are in words.

    A source gives whole epochs while its target allows, then documents in a random order that only
    ``seed`` and the ids decide, up to exactly its budget: the document at the cut counts for the words
    that still fit. A null or wordless text has size 0 and nothing taken. Rows that are equal
    in id are ordered by size, so the sum of their words is defined, though not which of them is cut.

    Each source's random keys are split into about as many ranges as a range has rows (the square root
    of its documents). Running totals inside the ranges plus the totals of earlier ranges give the
    running total over the source, and no task holds more than some ranges, whatever a source's share.
    """
    sized = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 1).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null")).alias("source_key"), *carried,
    ))
    totals = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("ranges"))
    targets = materialize(source_targets(totals, weights, max_epochs))
    placed = sized.join(broadcast_if_small(targets.drop("source"), MAX_BROADCAST_SOURCES), "source_key")
    placed = placed.withColumn("range", F.floor(F.col("key") / F.lit(2.0**63) * F.col("ranges")))

    earlier = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("source_key", "range").agg(F.sum("size").alias("in_range"))
    offsets = offsets.select("source_key", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source_key", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["source_key", "range"])

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("offset") - F.col("inside")))
    return summed.select("doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"), *carried)
