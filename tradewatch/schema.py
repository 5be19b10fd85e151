"""Schemas of the trade record, the topic record and the stored tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def columns_of(**types: str) -> StructType:
    """A schema from column names and Spark's type names, such as trades="long"."""
    schema = StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


# The twelve fields of one trade, in the order the sender writes them.
TRADE_FIELDS = [
    ("trade_id", StringType()),
    ("trader_id", StringType()),
    ("trader_desk", StringType()),
    ("stock_symbol", StringType()),
    ("exchange", StringType()),
    ("order_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("trade_value", DoubleType()),
    ("timestamp", StringType()),
    ("is_suspicious", BooleanType()),
    ("suspicious_type", StringType()),
]
TRADE_COLUMNS = [name for name, _ in TRADE_FIELDS]
TRADE_SCHEMA = StructType([StructField(n, t, True) for n, t in TRADE_FIELDS])

# One record of the trade topic, as a Kafka source (or an archive of it) delivers it.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

# The stored trade log: the twelve fields after cleaning plus the run's processing time.
TRADE_LOG_SCHEMA = StructType(
    TRADE_SCHEMA.fields + [StructField("ingestion_timestamp", TimestampType(), True)]
)

RAW_TRADES_SCHEMA = StructType(TRADE_LOG_SCHEMA.fields + [StructField("batch_id", LongType(), True)])

CLEANED_TRADES_COLUMNS = [
    "trade_id", "trader_id", "trader_desk", "stock_symbol", "exchange", "order_type",
    "quantity", "price", "trade_value", "trade_timestamp", "ingestion_timestamp",
    "avg_trader_quantity", "volume_spike_ratio", "avg_stock_price", "price_deviation_pct",
    "trader_trade_count", "risk_score", "is_flagged",
]
CLEANED_TRADES_SCHEMA = StructType(
    [
        StructField("trade_id", StringType()),
        StructField("trader_id", StringType()),
        StructField("trader_desk", StringType()),
        StructField("stock_symbol", StringType()),
        StructField("exchange", StringType()),
        StructField("order_type", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("trade_value", DoubleType()),
        StructField("trade_timestamp", TimestampType()),
        StructField("ingestion_timestamp", TimestampType()),
        StructField("avg_trader_quantity", DoubleType()),
        StructField("volume_spike_ratio", DoubleType()),
        StructField("avg_stock_price", DoubleType()),
        StructField("price_deviation_pct", DoubleType()),
        StructField("trader_trade_count", LongType()),
        StructField("risk_score", IntegerType()),
        StructField("is_flagged", BooleanType()),
        StructField("batch_id", LongType()),
    ]
)

FLAGGED_TRADES_COLUMNS = [
    "trade_id", "trader_id", "stock_symbol", "order_type", "quantity", "price", "trade_value",
    "suspicious_type", "risk_score", "volume_spike_ratio", "price_deviation_pct",
    "trade_timestamp", "rule_volume_spike", "rule_spoofing", "rule_price_deviation",
]
FLAGGED_TRADES_SCHEMA = StructType(
    [
        StructField("trade_id", StringType()),
        StructField("trader_id", StringType()),
        StructField("stock_symbol", StringType()),
        StructField("order_type", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("trade_value", DoubleType()),
        StructField("suspicious_type", StringType()),
        StructField("risk_score", IntegerType()),
        StructField("volume_spike_ratio", DoubleType()),
        StructField("price_deviation_pct", DoubleType()),
        StructField("trade_timestamp", TimestampType()),
        StructField("rule_volume_spike", BooleanType()),
        StructField("rule_spoofing", BooleanType()),
        StructField("rule_price_deviation", BooleanType()),
        StructField("batch_id", LongType()),
    ]
)

RAW_TRADES_COLUMNS = [f.name for f in RAW_TRADES_SCHEMA.fields if f.name != "batch_id"]

TABLE_SCHEMAS = {
    "raw_trades": RAW_TRADES_SCHEMA,
    "cleaned_trades": CLEANED_TRADES_SCHEMA,
    "flagged_trades": FLAGGED_TRADES_SCHEMA,
}

# Order sides that the data checks accept.
ACCEPTED_SIDES = ["BUY", "SELL"]
