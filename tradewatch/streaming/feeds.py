"""Continuous feeds over the trade topic stream.

Every feed is an ordinary streaming DataFrame plus a sink: append feeds use the Parquet file
sink, whose commit log makes every record appear once across restarts; running aggregates keep
their state in the query checkpoint and rewrite a small result table after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewatch.operators.cleaning import keep_valid_trades
from tradewatch.operators.publishing import labelled_notices
from tradewatch.operators.reports import label_rate_pct
from tradewatch.sources.tables import read_with_schema
from tradewatch.streaming.ingest import decode_records

#: Keeps what a feed remembers between micro-batches on the executors' disks instead of in their heaps. No extra lookup counts the
#: rows, and no micro-batch runs without new records only to forget old ones.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def topic_positions(stream: DataFrame) -> DataFrame:
    """Each record's position, broker time and payload text; nothing parsed or dropped."""
    return stream.select("partition", "offset", F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))


def notice_stream(stream: DataFrame) -> DataFrame:
    """A notice per record whose decoded label is true (before cleaning, repeats included)."""
    return labelled_notices(decode_records(stream), keep=("partition", "offset"))


def feed_totals(stream: DataFrame) -> DataFrame:
    """Running totals: every record, labelled-suspicious records and the rest."""
    decoded = decode_records(stream)
    return decoded.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_suspicious") == F.lit(True)).alias("suspicious"),
    ).withColumn("normal", F.col("total") - F.col("suspicious"))


def profile_stream(stream: DataFrame) -> DataFrame:
    """Running trader-and-desk profiles over the cleaned trades of the stream."""
    cleaned = keep_valid_trades(decode_records(stream))
    return cleaned.groupBy("trader_id", "trader_desk").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("trade_value").alias("total_trade_value"),
        F.count_if(F.col("is_suspicious")).alias("suspicious_trade_count"),
        F.count_if(F.col("suspicious_type") == "WASH_TRADE").alias("wash_trade_count"),
        F.count_if(F.col("suspicious_type") == "SPOOFING").alias("spoofing_count"),
    )


def finish_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "trader_id", "trader_desk", "total_trades", "total_quantity", "max_quantity", "total_trade_value",
        "suspicious_trade_count", "wash_trade_count", "spoofing_count",
        label_rate_pct("suspicious_trade_count", "total_trades").alias("suspicious_rate_pct"),
    )


def wash_legs(stream: DataFrame) -> DataFrame:
    """What pairs are matched on, of every valid BUY or SELL with an event time, decoded from the topic's records."""
    cleaned = keep_valid_trades(decode_records(stream))
    return cleaned.filter(F.col("order_type").isin("BUY", "SELL") & F.col("trade_timestamp").isNotNull()).select(
        "partition", "offset", "trade_id", "trader_id", "stock_symbol", "quantity", "price", "order_type", "trade_timestamp"
    )


def wash_pair_stream(stream: DataFrame, max_gap_seconds: int = 60, max_lateness_hours: int = 96) -> DataFrame:
    """Wash pairs matched continuously, including legs that arrive in different micro-batches.

    ``stream`` holds the topic's records, or the ``wash_legs`` of them as stored by another feed. Both sides of the join read it, so
    records are decoded twice and stored legs are not.

    A stream-stream inner join on trader, symbol, quantity, price and a time bucket four times as wide as
    the gap, with an event-time band. Each buy is keyed under the buckets that its band touches, one or
    two, and each sell under its own, so every pair is found once while a busy trader's
    legs spread over many state keys instead of one. Unmatched legs wait in the join state
    until the watermark (latest event time seen minus max_lateness_hours) passes them.

    Legs of an ordinary table are matched by an ordinary join. If they have a column ``is_new``, only pairs with a new leg are found.
    """
    cleaned = stream if "trade_timestamp" in stream.columns else wash_legs(stream)
    delay = f"{max_lateness_hours} hours"
    width = max(4 * max_gap_seconds, 1)
    marked = "is_new" in cleaned.columns

    def legs(side: str, p: str) -> DataFrame:
        bucket = lambda shift: F.floor((F.unix_seconds("trade_timestamp") + shift) / F.lit(width))
        keyed = F.explode(F.array_distinct(F.array(bucket(-max_gap_seconds), bucket(max_gap_seconds)))) if side == "BUY" else bucket(0)
        return cleaned.filter(F.col("order_type") == side).select(
            F.col("partition").alias(f"{p}_partition"),
            F.col("offset").alias(f"{p}_offset"),
            F.col("trade_id").alias(f"{p}_trade_id"),
            F.col("trader_id").alias(f"{p}_trader_id"),
            F.col("stock_symbol").alias(f"{p}_symbol"),
            F.col("quantity").alias(f"{p}_quantity"),
            F.col("price").alias(f"{p}_price"),
            F.col("trade_timestamp").alias(f"{p}_time"),
            keyed.alias(f"{p}_bucket"),
            *([F.col("is_new").alias(f"{p}_is_new")] if marked else []),
        ).withWatermark(f"{p}_time", delay)

    buys, sells = legs("BUY", "buy"), legs("SELL", "sell")
    cond = F.expr(
        "buy_trader_id = sell_trader_id AND buy_symbol = sell_symbol AND buy_quantity = sell_quantity "
        "AND buy_price = sell_price AND buy_bucket = sell_bucket "
        f"AND sell_time BETWEEN buy_time - INTERVAL {max_gap_seconds} SECONDS AND buy_time + INTERVAL {max_gap_seconds} SECONDS"
        + (" AND (buy_is_new OR sell_is_new)" if marked else "")
    )
    return buys.join(sells, cond, "inner").select(
        "buy_partition", "buy_offset", "sell_partition", "sell_offset", "buy_trade_id", "sell_trade_id",
        F.col("buy_trader_id").alias("trader_id"), F.col("buy_symbol").alias("stock_symbol"),
        F.col("buy_quantity").alias("quantity"), F.col("buy_price").alias("price"),
    )


def append_to_files(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a feed to a Parquet folder; the sink's log keeps every row exactly once.

    The feed's rows must come with the records that complete them, not with the passing of time. It runs with STATE_SETTINGS, except
    for those that the session sets itself.
    """
    writer = feed.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = feed.sparkSession.conf
    added = [name for name in STATE_SETTINGS if conf.get(name, None) is None]
    try:
        for name in added:
            conf.set(name, STATE_SETTINGS[name])
        return writer.start()  # The query takes the settings over here.
    finally:
        for name in added:
            conf.unset(name)


def append_wash_pairs(
    legs: DataFrame, path: str, checkpoint: str, max_gap_seconds: int = 60, max_lateness_hours: int = 96, available_now: bool = True
) -> StreamingQuery:
    """Append the wash pairs of a stream of stored ``wash_legs`` to a Parquet folder, a subfolder per micro-batch.

    Made for large micro-batches, such as a topic's backlog: ``wash_pair_stream`` matches each with itself and with the waiting legs in
    one sorted join, instead of looking up every leg in a state store. Every micro-batch reads and rewrites all waiting legs, so where
    few records arrive at a time, ``append_to_files`` suits better.

    Legs wait until the latest event time seen is more than max_lateness_hours ahead of any leg that they could pair with. They lie in
    two folders of the checkpoint, written in turn, so a micro-batch that is repeated finds the same legs and replaces its own pairs.
    """
    schema = legs.schema
    keep_micros = (max_lateness_hours * 3600 + max_gap_seconds) * 1_000_000

    def match(batch: DataFrame, epoch: int) -> None:
        waiting = read_with_schema(batch.sparkSession, f"{checkpoint}/waiting/{(epoch + 1) % 2}", schema)
        known = waiting.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
        wash_pair_stream(known, max_gap_seconds, max_lateness_hours).write.mode("overwrite").parquet(f"{path}/micro_batch={epoch}")
        latest = known.agg(F.unix_micros(F.max("trade_timestamp"))).first()[0] or 0
        kept = known.drop("is_new").filter(F.col("trade_timestamp") >= F.timestamp_micros(F.lit(latest - keep_micros)))
        kept.write.mode("overwrite").parquet(f"{checkpoint}/waiting/{epoch % 2}")

    writer = legs.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rewrite_table(feed: DataFrame, path: str, checkpoint: str, finish=None, available_now: bool = True) -> StreamingQuery:
    """Keep a running aggregate's full result in a table, rewritten after every micro-batch.

    The aggregate's state is in the checkpoint, so a restart continues the totals.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    writer = feed.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
