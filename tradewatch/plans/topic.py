"""Jobs over the trade topic: decode, clean, score and monitor its records in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewatch.config import DEFAULT_RULES, RuleConfig
from tradewatch.functions.timeparse import utc_date
from tradewatch.operators import alerts, monitoring, orders, patterns
from tradewatch.operators.cleaning import keep_valid_trades, rejected_records, with_notional, with_run
from tradewatch.operators.decode import decode_payloads, payload_text
from tradewatch.operators.decode import decode_failures as failed_records
from tradewatch.operators.rules import score_trades, with_risk_level
from tradewatch.schema import TRADE_COLUMNS
from tradewatch.session import materialize, scratch_root, spread
from tradewatch.sources.tables import overwrite, read_with_schema
from tradewatch.sources.topic import read_topic, table_path

TOPIC_TABLE = "trade_messages"
CLEAN_COLUMNS = ["partition", "offset", "batch_id", *TRADE_COLUMNS, "trade_timestamp"]
# What the features and rules read.
SCORED_COLUMNS = ["batch_id", "trader_id", "stock_symbol", "quantity", "price", "is_suspicious"]
POSITION = ("partition", "offset", "trade_id")
# What finding trades that belong together reads.
LEG_COLUMNS = ["trader_id", "stock_symbol", "order_type", "quantity", "price", "trade_timestamp"]


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade topic's records as a table."""
    return spread(read_topic(spark, table_path(data_dir, TOPIC_TABLE)))


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records with their position, run and broker time."""
    records = with_run(topic_records(spark, data_dir)).withColumnRenamed("timestamp", "broker_time")
    return decode_payloads(records, keep=("partition", "offset", "batch_id", "run_at", "broker_time", "value"))


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trades, decoded on the fly for jobs that read them once."""
    return keep_valid_trades(decoded_records(spark, data_dir)).drop("value")


def saved_trades(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Cleaned trades for jobs that read them several times: parsed once, only ``columns`` written."""
    return materialize(cleaned_records(spark, data_dir).select(*columns))


def scored_records(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned trades with run features, the four rules, risk score and flag, and the columns ``keep``."""
    return score_trades(saved_trades(spark, data_dir, [*SCORED_COLUMNS, *keep]), config)


def decode_trade_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record's payload decoded into the twelve fields."""
    return decode_payloads(topic_records(spark, data_dir)).select("partition", "offset", *TRADE_COLUMNS)


def _quarantine(df: DataFrame, name: str) -> DataFrame:
    path = f"{scratch_root(df.sparkSession, name)}/{name}"
    overwrite(df, path)
    return read_with_schema(df.sparkSession, path, df.schema)


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decode to no trade, written to a quarantine table and read back."""
    return _quarantine(failed_records(topic_records(spark, data_dir)), "decode_failures")


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades that pass cleaning, with run, upper-cased symbol and side and parsed event time."""
    return cleaned_records(spark, data_dir).select(*CLEAN_COLUMNS)


def rejected_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records cleaning drops, with the first failing check, written to a quarantine table."""
    rejected = rejected_records(decoded_records(spark, data_dir)).select(
        "partition", "offset", "batch_id", "reason", payload_text("value").alias("payload")
    )
    return _quarantine(rejected, "rejected_trades")


def trade_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trade's unrounded quantity * price beside the sender's value."""
    return with_notional(cleaned_records(spark, data_dir)).select(
        "partition", "offset", "trade_id", "quantity", "price", "trade_value", "trade_value_calc"
    )


def batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled weekday 06:00 UTC run that consumes each topic record."""
    return with_run(topic_records(spark, data_dir)).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), "batch_id", "run_at"
    )


def trader_volume_features(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each cleaned trade's trader mean quantity, trade count and ratio within its run."""
    from tradewatch.operators.features import with_trader_features

    return with_trader_features(saved_trades(spark, data_dir, ["partition", "offset", "batch_id", "trader_id", "quantity"]), config=config).select(
        "partition", "offset", "batch_id", "trader_id", "quantity", "avg_trader_quantity",
        "volume_spike_ratio", "trader_trade_count",
    )


def price_deviation_features(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each cleaned trade's symbol mean price and absolute deviation within its run."""
    from tradewatch.operators.features import with_price_features

    return with_price_features(saved_trades(spark, data_dir, ["partition", "offset", "batch_id", "stock_symbol", "price"]), config=config).select(
        "partition", "offset", "batch_id", "stock_symbol", "price", "avg_stock_price", "price_deviation_pct"
    )


def rule_flags(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The four detection rules on each cleaned trade."""
    return scored_records(spark, data_dir, config, keep=POSITION).select(
        "partition", "offset", "batch_id", "trade_id", "rule_volume_spike", "rule_spoofing",
        "rule_price_deviation", "rule_generator_flag",
    )


def risk_score(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each cleaned trade's risk score (rules tripped) and flag."""
    return scored_records(spark, data_dir, config, keep=POSITION).select(
        "partition", "offset", "batch_id", "trade_id", "risk_score", "is_flagged"
    )


def trade_severity(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each cleaned trade's risk score graded HIGH, MEDIUM, LOW or CLEAN."""
    return with_risk_level(scored_records(spark, data_dir, config, keep=POSITION)).select(
        "partition", "offset", "trade_id", "risk_score", "risk_level"
    )


def batch_summary(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per run: cleaned, flagged and clean trade counts."""
    return monitoring.batch_summary(scored_records(spark, data_dir, config))


def rule_hit_counts(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per run: trades tripping each rule, and flagged trades."""
    return monitoring.rule_hit_counts(scored_records(spark, data_dir, config))


def score_distribution(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per run and risk score: the number of trades."""
    return monitoring.score_distribution(scored_records(spark, data_dir, config))


def trader_alert_summary(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per trader: cleaned and flagged counts by severity and the highest score."""
    return monitoring.trader_alert_summary(scored_records(spark, data_dir, config))


def desk_alert_summary(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Per run and desk as sent: cleaned and flagged counts and the flagged share."""
    return monitoring.desk_alert_summary(scored_records(spark, data_dir, config, keep=("trader_desk",)))


def top_traders_by_flags(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """The ten traders with the most flagged trades, ranked."""
    return monitoring.top_traders_by_flags(scored_records(spark, data_dir, config), k=10)


def threshold_sweep(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Flagged-trade counts over a grid of volume and deviation thresholds."""
    from tradewatch.operators.features import with_batch_features

    return monitoring.threshold_grid_counts(with_batch_features(saved_trades(spark, data_dir, SCORED_COLUMNS), config=config), config)


def label_rule_agreement(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Cross-count of data-rule hits against the sender's label."""
    return monitoring.label_rule_agreement(scored_records(spark, data_dir, config))


def rescore_by_day(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Scores with statistics per UTC event day; NULL event times form one scope of their own."""
    trades = saved_trades(spark, data_dir, [*SCORED_COLUMNS, "partition", "offset", "trade_timestamp"])
    cleaned = trades.withColumn("event_day", utc_date(F.col("trade_timestamp")))
    return score_trades(cleaned, config, scope=("event_day",)).select(
        "partition", "offset", "event_day", "volume_spike_ratio", "price_deviation_pct", "risk_score", "is_flagged"
    )


def approx_distinct_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: cleaned count and an estimate of distinct trade ids."""
    return monitoring.approx_distinct_ids(cleaned_records(spark, data_dir))


def approx_traders_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol: an estimate of distinct active traders."""
    return monitoring.approx_traders_per_symbol(cleaned_records(spark, data_dir))


def quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: trade count and approximate median, 95th and 99th percentile size."""
    return monitoring.quantity_percentiles(cleaned_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trades whose event time precedes their run's window, with the lateness."""
    return monitoring.late_arrivals(cleaned_records(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records delivered more than once with identical key and payload."""
    return monitoring.duplicate_messages(topic_records(spark, data_dir))


def wash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-trader BUY/SELL pairs of equal symbol, quantity and price within 60 seconds."""
    return patterns.wash_pairs(saved_trades(spark, data_dir, [*POSITION, *LEG_COLUMNS]), max_gap_seconds=60)


def wash_pair_trader_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trader: wash pairs, distinct symbols and pair notional."""
    return patterns.wash_pair_trader_report(saved_trades(spark, data_dir, LEG_COLUMNS), max_gap_seconds=60)


def collusion_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of traders linked by matching buys and sells with each other."""
    return patterns.collusion_components(cleaned_records(spark, data_dir), max_gap_seconds=60)


def trade_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: trades whose sender value is missing, zero or stale."""
    return monitoring.trade_value_mismatches(cleaned_records(spark, data_dir))


def symbol_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and symbol: activity, VWAP, price range and share of the run."""
    return monitoring.symbol_run_summary(cleaned_records(spark, data_dir))


def spoof_then_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large orders followed within five minutes by the same trader's small opposite-side trades."""
    return patterns.spoof_then_fill(saved_trades(spark, data_dir, [*POSITION, *LEG_COLUMNS]))


def wash_pair_rule(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each cleaned trade's severity when being a leg of a wash pair counts as a fifth rule.

    The scored trades and the alerts with the raised scores are written as tables, by run.
    """
    root = scratch_root(spark, "wash_pair_rule")
    raised = with_risk_level(alerts.with_wash_pair_rule(score_trades(saved_trades(spark, data_dir, CLEAN_COLUMNS), config)))
    raised.write.partitionBy("batch_id").parquet(f"{root}/cleaned_trades")
    scored = read_with_schema(spark, f"{root}/cleaned_trades", raised.schema)
    scored.filter("is_flagged").write.partitionBy("batch_id").parquet(f"{root}/flagged_trades")
    return scored.select("partition", "offset", "batch_id", "trade_id", "rule_wash_pair", "risk_score", "is_flagged", "risk_level")


def alert_cases(spark: SparkSession, data_dir: str, config: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """A trader's alerts in one symbol, grouped into cases separated by half an hour without any."""
    return alerts.alert_cases(scored_records(spark, data_dir, config, keep=("trade_timestamp",)).filter("is_flagged"))


def spoofed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large orders cancelled unfilled while their trader filled small ones on the other side."""
    return orders.spoofed_orders(spark.read.parquet(table_path(data_dir, "order_events")))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range and missing offsets."""
    return monitoring.topic_offset_gaps(read_topic(spark, table_path(data_dir, TOPIC_TABLE)))
