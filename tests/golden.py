"""Hand-written trades that sit exactly on the rule thresholds and reach every score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.schema import TRADE_SCHEMA

# batch_id, trade_id, trader_id, trader_desk, stock_symbol, order_type, quantity, price,
# is_suspicious, suspicious_type. exchange is XA, trade_value is quantity * price and the
# event time is 2024-01-01T10:00:00 for every row.
GOLDEN_ROWS = [
    (0, "g01", "A", "FX", "AAA", "BUY", 10, 100.0, False, None),
    (0, "g02", "A", "FX", "AAA", "BUY", 10, 100.0, False, None),
    (0, "g03", "A", "FX", "aaa", "buy", 10, 100.0, False, None),
    (0, "g04", "A", "FX", "AAA", "SELL", 10, 100.0, False, None),
    (0, "g05", "A", "FX", "AAA", "SELL", 10, 100.0, False, None),
    (0, "g06", "A", "FX", "AAA", "BUY", 250, 100.0, False, None),
    (0, "g07", "B", "FX", "BBB", "BUY", 100, 80.0, False, None),
    (0, "g08", "C", "FX", "BBB", "SELL", 70000, 120.0, True, "SPOOFING"),
    (0, "g09", "D", "FX", "CCC", "SELL", 50000, 50.0, True, "SPOOFING"),
    (0, "g10", "D", "Equities", "CCC", "SELL", 49999, 50.0, False, None),
    (0, "g11", "E", "FX", "DDD", "BUY", 6000, 10.0, True, "WASH_TRADE"),
    (0, "g12", "E", "FX", "DDD", "SELL", 6000, 10.0, True, "WASH_TRADE"),
    (0, "g13", "F", "FX", "EEE", "BUY", 10, 100.0, False, None),
    (0, "g14", "F", "FX", "EEE", "BUY", 10, 100.0, False, None),
    (0, "g15", "F", "FX", "EEE", "BUY", 10, 100.0, False, None),
    (0, "g16", "F", "FX", "EEE", "BUY", 10, 100.0, False, None),
    (0, "g17", "F", "FX", "EEE", "BUY", 10, 100.0, False, None),
    (0, "g18", "F", "FX", "EEE", "SELL", 60000, 200.0, True, "SPOOFING"),
    (0, "g19", None, "FX", "AAA", "BUY", 10, 100.0, False, None),
    (0, "g20", "A", "FX", "AAA", "BUY", 0, 100.0, False, None),
    (0, "g21", "A", "FX", "AAA", "BUY", 10, -1.0, False, None),
    (0, "g22", "A", "FX", None, "BUY", 10, 100.0, False, None),
    (1, "g23", "A", "FX", "AAA", "BUY", 250, 100.0, False, None),
    (1, "g23", "B", "FX", "BBB", "HOLD", 100, 80.0, False, None),
    (1, "g24", "B", "FX", "BBB", None, 100, 80.0, False, None),
]


def golden_decoded(spark: SparkSession) -> DataFrame:
    """The golden rows shaped like decoded topic records, with a position and a run."""
    rows = []
    for i, (batch, tid, trader, desk, sym, side, qty, price, label, kind) in enumerate(GOLDEN_ROWS):
        rows.append(
            (0, i, batch, tid, trader, desk, sym, "XA", side, qty, price, qty * price, "2024-01-01T10:00:00", label, kind)
        )
    schema = "partition int, offset long, batch_id long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TRADE_SCHEMA.fields
    )
    return spark.createDataFrame(rows, schema)


def golden_log(cleaned: DataFrame) -> DataFrame:
    """Cleaned golden rows stored as a trade log, one ingestion time per run."""
    return cleaned.withColumn(
        "ingestion_timestamp",
        F.when(F.col("batch_id") == 0, F.lit("2024-01-02 06:00:00")).otherwise(F.lit("2024-01-03 06:00:00")).cast("timestamp"),
    )
