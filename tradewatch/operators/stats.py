"""Attaching per-group statistics to rows without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.session import materialize


def attach_group_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str], max_broadcast_rows: int) -> DataFrame:
    """Left-join per-group statistics onto every row, matching NULL keys to NULL keys.

    ``stats`` is an aggregate of ``rows`` (partial aggregation makes it immune to hot keys), and
    ``rows`` should be cheap to scan again (a table or a checkpoint). The aggregate is computed once
    and written, then its rows are counted: with at most ``max_broadcast_rows`` rows it is broadcast,
    so the row side is never shuffled and a hot trader or symbol costs nothing extra. A larger
    aggregate falls back to a shuffled join, where adaptive execution splits skewed partitions.
    """
    renamed = [f"_k{i}" for i in range(len(keys))]
    stats = materialize(
        stats.select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], *[c for c in stats.columns if c not in keys])
    )
    cond = [rows[k].eqNullSafe(stats[r]) for k, r in zip(keys, renamed)]
    return rows.join(broadcast_if_small(stats, max_broadcast_rows), on=cond, how="left").drop(*renamed)


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner", copies: int = 64, least: int = 500) -> DataFrame:
    """Join a ``lookup`` with unique keys to rows, however many of them share a key.

    Keys of more than a thousandth of all rows (and of more than ``least``) are dealt over ``copies`` tasks, and only their
    lookup rows are copied. ``rows`` is counted first, so it should be cheap to scan again.
    """
    sizes = rows.groupBy(key).count()
    often = sizes.filter(F.col("count") > least).withColumn("total", F.lit(rows.count())).filter("count * 1000 > total")
    keys = [row[key] for row in often.collect()]
    if not keys:
        return rows.join(lookup, key, how)
    dealt = lambda yes, no: F.when(F.col(key).isin(keys), yes).otherwise(no)
    spread = rows.withColumn("_copy", dealt(F.pmod(F.xxhash64(*rows.columns), F.lit(copies)).cast("int"), F.lit(0)))
    copied = lookup.withColumn("_copy", F.explode(dealt(F.sequence(F.lit(0), F.lit(copies - 1)), F.array(F.lit(0)))))
    return spread.join(copied, [key, "_copy"], how).drop("_copy")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``, else unchanged.

    The count is an action on ``df``; use it for small derived sets (keys, digests) whose size
    is not known in advance, so that a large side is never shuffled just to meet them.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
