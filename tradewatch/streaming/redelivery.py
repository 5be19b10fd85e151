"""Records that a sender delivers again, dropped as they arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES
from tradewatch.operators.monitoring import record_digest
from tradewatch.operators.stats import broadcast_if_small
from tradewatch.schema import columns_of
from tradewatch.session import materialize
from tradewatch.sources.tables import read_with_schema, table_location

RECENT = "_recent"
RECENT_SCHEMA = columns_of(digest="string", t="long")
ARRIVAL = ["digest", "t", "partition", "offset"]


def drop_redeliveries(records: DataFrame, root: str, epoch_id: int, limit_seconds: int = 60) -> DataFrame:
    """``records`` of one micro-batch without those that repeat a kept record's key and value within the limit.

    The limit is broker time and inclusive; a record that was dropped itself does not extend it. Kept records of the last
    ``limit_seconds`` are remembered under ``root`` for the next micro-batch, which makes restarts safe: each micro-batch reads what the one
    before it wrote and writes its own file set, so one that is replayed decides the same again. Older ones are forgotten.
    """
    spark, limit = records.sparkSession, limit_seconds * 1_000_000
    folder = lambda epoch: f"{table_location(root, RECENT)}/{epoch % 2}"
    recent = read_with_schema(spark, folder(epoch_id - 1), RECENT_SCHEMA) if epoch_id else spark.createDataFrame([], RECENT_SCHEMA)
    keyed = records.withColumns({"digest": record_digest(), "t": F.unix_micros("timestamp")})
    arrivals = materialize(keyed.select(*ARRIVAL).unionByName(recent, allowMissingColumns=True))

    # Only a record soon after an equal one can be a redelivery; few have such a neighbour, and only these are looked at in turn.
    in_order = Window.partitionBy("digest").orderBy("t", F.col("partition").asc_nulls_first(), "offset")
    close = lambda neighbour: F.coalesce(F.abs(F.col("t") - neighbour) <= limit, F.lit(False))
    near = arrivals.withColumn("near", close(F.lag("t").over(in_order)) | close(F.lead("t").over(in_order))).filter("near").drop("near")

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest, kept = None, 0
        for batch in batches:
            dropped = []
            for i, (own, t) in enumerate(zip(batch["digest"], batch["t"])):
                if own == digest and t - kept <= limit:
                    dropped.append(i)
                else:
                    digest, kept = own, t
            yield batch.iloc[dropped]

    order = ["digest", "t", F.col("partition").asc_nulls_first(), "offset"]
    repeated = near.repartition("digest").sortWithinPartitions(*order).mapInPandas(again, "digest string, t bigint, partition int, offset bigint")
    repeated = broadcast_if_small(materialize(repeated.filter("offset is not null")), DEFAULT_RULES.max_broadcast_rows)
    newest = arrivals.agg(F.max("t")).first()[0] or 0
    held = arrivals.filter(F.col("t") >= newest - limit).join(repeated, ARRIVAL, "left_anti")
    held.select("digest", "t").write.mode("overwrite").parquet(folder(epoch_id))
    return keyed.join(repeated, ARRIVAL, "left_anti").select(*records.columns)
