"""Decoding topic records into trades, and encoding trades as topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tradewatch.schema import TRADE_COLUMNS, TRADE_SCHEMA

END_MARK = "end of payload"


def payload_text(value: Column | str = "value") -> Column:
    """The record payload as UTF-8 text (NULL stays NULL)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def decode_payloads(records: DataFrame, keep: list[str] | tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse each record's JSON payload into the twelve trade fields with the fixed schema.

    Keys match exactly and unknown keys are ignored. A field of the wrong type becomes NULL on
    its own; a payload that is NULL, empty, malformed, JSON null or not an object gives all twelve
    fields NULL, and so does one with anything besides a single object. To tell, the payload is parsed as an
    array element with an end mark after it: only a whole object leaves exactly these two. The parse runs
    once per record: its result is expanded through a generator, so filters on the fields cannot be
    pushed below it and duplicate the parse.
    """
    wrapped = F.concat(F.lit("["), payload_text("value"), F.lit(f', {{"trade_id": "{END_MARK}"}}]'))
    parsed = F.from_json(wrapped, ArrayType(TRADE_SCHEMA), {"allowSingleQuotes": "false"})
    found = records.select(*keep, F.explode(F.array(parsed)).alias("_trades"))
    whole = (F.size("_trades") == 2) & (F.get("_trades", F.lit(1))["trade_id"] == END_MARK)
    return found.select(*keep, F.inline_outer(F.when(whole, F.slice("_trades", 1, 1))))


def all_fields_null(cols: list[str] | None = None) -> Column:
    """True when every trade field is NULL, i.e. the payload decoded to no trade at all."""
    cols = cols or TRADE_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return cond


def decode_failures(records: DataFrame) -> DataFrame:
    """Topic records whose payload decodes to no trade, with the payload text kept for triage."""
    decoded = decode_payloads(
        records.withColumn("payload", payload_text("value")).withColumnRenamed("timestamp", "broker_time"),
        keep=("partition", "offset", "broker_time", "payload"),
    )
    return decoded.filter(all_fields_null()).select("partition", "offset", "broker_time", "payload")


def encode_trades(trades: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Topic records for trades: the symbol as UTF-8 key, the twelve fields as a JSON value.

    NULL fields are written as JSON null rather than omitted, so a reader sees every field.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in TRADE_COLUMNS]), {"ignoreNullFields": "false"})
    return trades.select(
        *keep,
        F.col("stock_symbol").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )
