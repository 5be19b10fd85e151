"""Sources and sinks: topic settings, the archive path rules and table reads."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tradewatch.schema import RAW_TRADES_SCHEMA, TRADE_LOG_SCHEMA
from tradewatch.session import scratch_root
from tradewatch.sources import topic
from tradewatch.sources.tables import read_table, read_trade_log


def test_consumer_and_producer_settings():
    assert topic.CONSUMER_OPTIONS == {"startingOffsets": "earliest", "failOnDataLoss": "false"}
    assert topic.PRODUCER_OPTIONS == {
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "10",
        "kafka.compression.type": "gzip",
    }


def test_kafka_reader_and_writer_build_without_a_broker(spark):
    assert isinstance(topic.kafka_stream_reader(spark, "localhost:1", "t"), DataStreamReader)
    df = spark.createDataFrame([(b"k", b"v")], "key binary, value binary")
    assert isinstance(topic.kafka_writer(df, "localhost:1", "t"), DataFrameWriter)


def test_stream_path_turns_a_file_into_a_one_item_glob():
    assert topic.stream_path("/d/trade_messages.parquet") == "/d/{trade_messages.parquet}"
    assert topic.stream_path("/d/inbox") == "/d/inbox"


def test_missing_tables_read_as_empty_with_declared_schema(spark):
    root = scratch_root(spark, "missing")
    log = read_trade_log(spark, f"{root}/nothing")
    assert log.count() == 0 and log.schema == TRADE_LOG_SCHEMA
    raw = read_table(spark, root, "raw_trades")
    assert raw.count() == 0 and raw.schema == RAW_TRADES_SCHEMA
