"""What happened before a point in time, for any number of points and however busy a key is.

Time is cut into buckets. Whole buckets before a point are summed up from one row per bucket, and only the events in
the point's own bucket are put in order. So no task sorts all events of a busy trader or symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.session import materialize

FOREVER = Window.unboundedPreceding
#: Buckets that a trailing span is cut into.
BUCKETS = 500


def _combine(aggregate: Callable, a: Column, b: Column) -> Column:
    if aggregate is F.sum:
        return F.coalesce(a + b, a, b)
    return F.least(a, b) if aggregate is F.min else F.greatest(a, b)


def gather_before(
    points: DataFrame, events: DataFrame, keys: Sequence[str], aggregates: dict[str, tuple[Callable, str]], width: int
) -> DataFrame:
    """``keys``, t and the aggregates over all events of the same keys with a smaller t, once per distinct point.

    ``points`` and ``events`` have a whole number t; no key is NULL. ``aggregates`` names a column and F.sum, F.min or F.max for
    each result, NULL where nothing happened. ``width`` is that of a bucket.
    """
    happened = events.groupBy(*keys, "t").agg(*[f(c).alias(name) for name, (f, c) in aggregates.items()])
    marks = points.select(*keys, "t", F.lit(True).alias("is_point")).distinct()
    both = happened.unionByName(marks, allowMissingColumns=True)
    both = materialize(both.withColumn("bucket", F.expr(f"(t - pmod(t, {width}L)) div {width}L")))
    in_order = Window.partitionBy(*keys, "bucket").orderBy("t").rangeBetween(FOREVER, -1)
    near = both.select(*keys, "bucket", "t", "is_point", *[f(name).over(in_order).alias(name) for name, (f, _) in aggregates.items()]).filter("is_point")
    whole = both.groupBy(*keys, "bucket").agg(*[f(name).alias(name) for name, (f, _) in aggregates.items()])
    earlier = Window.partitionBy(*keys).orderBy("bucket").rangeBetween(FOREVER, -1)
    far = whole.select(*keys, "bucket", *[f(name).over(earlier).alias(f"far_{name}") for name, (f, _) in aggregates.items()])
    joined = near.join(far, [*keys, "bucket"])
    return joined.select(*keys, "t", *[_combine(f, F.col(name), F.col(f"far_{name}")).alias(name) for name, (f, _) in aggregates.items()])


def reversed_time(t: Column | str) -> Column:
    """Turns "before" into "after", for whole numbers in the same buckets."""
    return -(F.col(t) if isinstance(t, str) else t) - 1


def trailing_mean(
    points: DataFrame, events: DataFrame, key: str, value: str, seconds: int, name: str = "mean", times: DataFrame | None = None
) -> DataFrame:
    """``points`` with the mean of ``value`` over the ``seconds`` before each as the column ``name``; t holds microseconds.

    The span includes its start and excludes the point itself. Nothing is subtracted from running totals, so an extreme value
    leaves later means alone. ``times`` holds key and t of all points, for when ``points`` itself is costly to read twice.

    A span is a whole number of buckets. So the events that leave it during a point's bucket are those of one earlier bucket, and each
    event is sent to both: the points move once and need no join by time.
    """
    span = seconds * 1_000_000
    width = span // BUCKETS
    bucket = F.expr(f"(t - pmod(t, {width}L)) div {width}L")
    events = events.filter(F.col(key).isNotNull() & F.col("t").isNotNull())
    entering = events.select(key, "t", F.col(value).alias("_entering"))
    leaving = events.select(key, (F.col("t") + span).alias("t"), F.col(value).alias("_leaving"))
    rows = points.withColumn("_is_point", F.lit(True)).unionByName(entering, True).unionByName(leaving, True).withColumn("_bucket", bucket)
    own = Window.partitionBy(key, "_bucket")
    entered, stayed = own.orderBy("t").rangeBetween(FOREVER, -1), own.orderBy(F.col("t").desc()).rangeBetween(FOREVER, 0)
    near = rows.withColumns({
        "_total": _combine(F.sum, F.sum("_entering").over(entered), F.sum("_leaving").over(stayed)),
        "_n": F.count("_entering").over(entered) + F.count("_leaving").over(stayed),
    }).filter("_is_point").drop("_is_point", "_entering", "_leaving")

    asked = (points if times is None else times).select(key, bucket.alias("_bucket"), F.lit(None).alias(value))
    whole = events.select(key, bucket.alias("_bucket"), value).unionByName(asked).groupBy(key, "_bucket").agg(F.sum(value).alias("total"), F.count(value).alias("n"))
    between = Window.partitionBy(key).orderBy("_bucket").rangeBetween(1 - BUCKETS, -1)
    far = whole.select(key, "_bucket", F.sum("total").over(between).alias("_far_total"), F.sum("n").over(between).alias("_far_n"))
    mean = F.try_divide(_combine(F.sum, F.col("_total"), F.col("_far_total")), _combine(F.sum, F.col("_n"), F.col("_far_n")))
    return near.join(far, [key, "_bucket"], "left").withColumn(name, mean).select(*points.columns, name)
