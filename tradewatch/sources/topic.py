"""The trade topic: Kafka, or a Parquet archive of its records, as a table or a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tradewatch.schema import TOPIC_SCHEMA
from tradewatch.sources.tables import read_with_schema

# Producer settings for publishing trades: wait for all replicas, retry 3 times, linger 10 ms,
# gzip-compress record batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "10",
    "kafka.compression.type": "gzip",
}


# Consumer settings for the trade topic: start from the earliest offset and keep going when
# offsets have been deleted by retention.
CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream can list: a folder as it is, a single file as a one-item glob."""
    if path.endswith(".parquet") and "{" not in path:
        parent, _, name = path.rstrip("/").rpartition("/")
        return f"{parent}/{{{name}}}"
    return path


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic archive (Kafka's record columns in Parquet) as a static table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic archive as a stream: each new file is a set of newly arrived records."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def kafka_stream_reader(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataStreamReader:
    """A Kafka stream of the topic from the earliest offset that continues past lost offsets."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .options(**CONSUMER_OPTIONS)
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to the topic; needs the Spark Kafka connector on the classpath."""
    return kafka_stream_reader(spark, bootstrap_servers, topic).load()


def kafka_writer(records: DataFrame, bootstrap_servers: str, topic: str) -> DataFrameWriter:
    """A batch writer that publishes key/value records with the producer settings."""
    return (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**PRODUCER_OPTIONS)
    )


def kafka_stream_writer(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """A streaming writer that publishes key/value records with the producer settings."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .options(**PRODUCER_OPTIONS)
    )


def write_topic_archive(records: DataFrame, path: str, topic: str) -> None:
    """Append key/value records to a topic archive folder (gzip-compressed Parquet).

    The archive carries Kafka's record columns, so ``read_topic`` and ``read_topic_stream`` read
    it back. Each Spark partition of the write continues the topic partition of its number after
    the last offset there, and the broker time is the write time. One writer at a time.
    """
    spark = records.sparkSession
    held = read_with_schema(spark, path, TOPIC_SCHEMA).groupBy("partition").agg(F.max("offset").alias("last")).collect()
    following = F.create_map(*[F.lit(x) for row in held for x in (row["partition"], row["last"] + 1)]) if held else F.create_map()
    first = F.coalesce(F.try_element_at(following.cast("map<int,bigint>"), F.spark_partition_id()), F.lit(0))
    row_in_partition = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    out = records.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (first + row_in_partition).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").option("compression", "gzip").parquet(path)
