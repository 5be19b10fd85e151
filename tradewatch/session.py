"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Removes a query's shuffle files when it ends instead of when the driver happens to collect garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that reliable checkpoints and job outputs go to.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is used as it is.
    A local session without one gets a fresh local folder; on a cluster that is an error, since
    executors do not see each other's disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewatch-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tradewatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet under the checkpoint folder and read it back.

    Used where one expensive input (for example decoded JSON payloads) feeds several
    aggregations and joins. The written table cuts the lineage, so a lost executor re-reads
    files instead of re-parsing; unlike an RDD checkpoint it is written in a single job and
    later reads prune columns and push filters down.

    Nothing reads the shuffle files of this job again, so Spark drops them once the table is written.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark, 'materialized')}/data"
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(DROP_SHUFFLES) if before is None else spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Topic records in as many partitions as the setting ``spark.tradewatch.topic.partitions`` names.

    Set it for an archive written as one large row group, which a single task would otherwise
    decode. Without the setting no payload is shuffled. Streams are left as they are (a Kafka
    source splits offset ranges itself with its minPartitions option).
    """
    partitions = df.sparkSession.conf.get("spark.tradewatch.topic.partitions", None)
    return df if partitions is None or df.isStreaming else df.repartition(int(partitions))
