"""Reference SQL (DuckDB dialect) for jobs whose result can be stated in plain SQL.

Each constant computes one job's result over the tables registered as views under their own
names (trade_messages, trade_log, trade_tickets). The tests run these in DuckDB and compare
them with the Spark jobs. They are written independently of the Spark plans: run windows use
date arithmetic, per-run statistics use window functions.
"""


def _round2_binary(x: str) -> str:
    """SQL rounding a non-negative double to two decimals by its exact binary value.

    p = x * 100 is split from its exact rounding error (Dekker's two-product with the 2**27 + 1
    splitter); the error decides the direction when p sits exactly on a half.
    """
    hi = f"(({x}) * 134217729.0 - (({x}) * 134217729.0 - ({x})))"
    lo = f"(({x}) - {hi})"
    p = f"(({x}) * 100.0)"
    err = f"(({hi} * 100.0 - {p}) + {lo} * 100.0)"
    d = f"({p} - floor({p}) - 0.5)"
    up = f"CASE WHEN {d} > 0 THEN 1 WHEN {d} < 0 THEN 0 WHEN {err} >= 0 THEN 1 ELSE 0 END"
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE CAST(floor({p}) + {up} AS DOUBLE) / 100.0 END)"


# Topic records with their run: the first weekday 06:00 UTC strictly after the broker time.
RUNS_CTE = """
runs0 AS (
  SELECT *, ("timestamp" AT TIME ZONE 'UTC') AS broker_utc FROM trade_messages
), runs1 AS (
  SELECT *, CASE WHEN broker_utc < CAST(CAST(broker_utc AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR
                 THEN CAST(broker_utc AS DATE) ELSE CAST(broker_utc AS DATE) + 1 END AS cand FROM runs0
), runs AS (
  SELECT *, CASE isodow(cand) WHEN 6 THEN cand + 2 WHEN 7 THEN cand + 1 ELSE cand END AS run_date FROM runs1
), runs_ext AS (
  SELECT *, CAST(strftime(run_date, '%Y%m%d') AS BIGINT) AS batch_id,
         CAST(CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOUR AS VARCHAR) || '+00' AS run_at_text
  FROM runs
)"""

# Spark's JSON reading rules for the twelve fields.
DECODED_CTE = RUNS_CTE + """,
texts AS (
  SELECT "partition", "offset", batch_id, run_date, CAST(run_at_text AS TIMESTAMPTZ) AS run_at,
         "timestamp" AS broker_time, decode(value) AS payload FROM runs_ext
), docs AS (
  SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
                 THEN CAST(payload AS JSON) END AS doc FROM texts
), decoded AS (
  SELECT "partition", "offset", batch_id, run_date, run_at, broker_time, payload,
    CASE WHEN json_type(doc, '$.trade_id') <> 'NULL' THEN json_extract_string(doc, '$.trade_id') END AS trade_id,
    CASE WHEN json_type(doc, '$.trader_id') <> 'NULL' THEN json_extract_string(doc, '$.trader_id') END AS trader_id,
    CASE WHEN json_type(doc, '$.trader_desk') <> 'NULL' THEN json_extract_string(doc, '$.trader_desk') END AS trader_desk,
    CASE WHEN json_type(doc, '$.stock_symbol') <> 'NULL' THEN json_extract_string(doc, '$.stock_symbol') END AS stock_symbol,
    CASE WHEN json_type(doc, '$.exchange') <> 'NULL' THEN json_extract_string(doc, '$.exchange') END AS exchange,
    CASE WHEN json_type(doc, '$.order_type') <> 'NULL' THEN json_extract_string(doc, '$.order_type') END AS order_type,
    CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(doc, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract_string(doc, '$.price') AS DOUBLE)
         WHEN json_type(doc, '$.price') = 'VARCHAR' THEN CASE json_extract_string(doc, '$.price')
           WHEN 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN '+NaN' THEN CAST('NaN' AS DOUBLE) WHEN '-NaN' THEN CAST('NaN' AS DOUBLE)
           WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE) WHEN '+Infinity' THEN CAST('Infinity' AS DOUBLE)
           WHEN 'INF' THEN CAST('Infinity' AS DOUBLE) WHEN '+INF' THEN CAST('Infinity' AS DOUBLE)
           WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE) WHEN '-INF' THEN CAST('-Infinity' AS DOUBLE) END
         END AS price,
    CASE WHEN json_type(doc, '$.trade_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN CAST(json_extract_string(doc, '$.trade_value') AS DOUBLE)
         WHEN json_type(doc, '$.trade_value') = 'VARCHAR' THEN CASE json_extract_string(doc, '$.trade_value')
           WHEN 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN '+NaN' THEN CAST('NaN' AS DOUBLE) WHEN '-NaN' THEN CAST('NaN' AS DOUBLE)
           WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE) WHEN '+Infinity' THEN CAST('Infinity' AS DOUBLE)
           WHEN 'INF' THEN CAST('Infinity' AS DOUBLE) WHEN '+INF' THEN CAST('Infinity' AS DOUBLE)
           WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE) WHEN '-INF' THEN CAST('-Infinity' AS DOUBLE) END
         END AS trade_value,
    CASE WHEN json_type(doc, '$.timestamp') <> 'NULL' THEN json_extract_string(doc, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(doc, '$.is_suspicious') = 'BOOLEAN'
         THEN CAST(json_extract_string(doc, '$.is_suspicious') AS BOOLEAN) END AS is_suspicious,
    CASE WHEN json_type(doc, '$.suspicious_type') <> 'NULL' THEN json_extract_string(doc, '$.suspicious_type') END AS suspicious_type
  FROM docs
)"""

_EVENT_TIME = (
    "CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?)?(Z|[+-]\\d{{2}}:\\d{{2}})?$') "
    "THEN TRY_CAST(CASE WHEN length({t}) = 10 THEN {t} || 'T00:00:00Z' "
    "WHEN regexp_matches({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {t} ELSE {t} || 'Z' END AS TIMESTAMPTZ) END"
)


def event_time_sql(col: str) -> str:
    return _EVENT_TIME.format(t=col)


# Positive and finite. NaN and infinities are recognised by their text, which does not depend
# on how the engine orders NaN.
_FINITE_PRICE = "price > 0 AND lower(CAST(price AS VARCHAR)) NOT IN ('nan', '-nan', 'inf', '-inf', 'infinity', '-infinity')"

_VALID = (
    "trade_id IS NOT NULL AND trader_id IS NOT NULL AND stock_symbol IS NOT NULL AND quantity IS NOT NULL "
    f"AND price IS NOT NULL AND quantity > 0 AND {_FINITE_PRICE}"
)

CLEANED_CTE = DECODED_CTE + f""",
cleaned AS (
  SELECT "partition", "offset", batch_id, run_date, run_at, broker_time, trade_id, trader_id, trader_desk,
         upper(stock_symbol) AS stock_symbol, exchange, upper(order_type) AS order_type, quantity, price,
         trade_value, "timestamp", is_suspicious, suspicious_type, {event_time_sql('"timestamp"')} AS trade_timestamp
  FROM decoded WHERE {_VALID}
)"""


def _scored(source: str, scope: str) -> str:
    return f"""
featured_{scope} AS (
  SELECT *,
    avg(quantity) OVER (PARTITION BY {scope}, trader_id) AS avg_trader_quantity,
    count(*) OVER (PARTITION BY {scope}, trader_id) AS trader_trade_count,
    CASE WHEN min(price) OVER (PARTITION BY {scope}, stock_symbol) = max(price) OVER (PARTITION BY {scope}, stock_symbol)
         THEN min(price) OVER (PARTITION BY {scope}, stock_symbol)
         ELSE avg(price) OVER (PARTITION BY {scope}, stock_symbol) END AS avg_stock_price
  FROM {source}
), ruled_{scope} AS (
  SELECT *, quantity / avg_trader_quantity AS volume_spike_ratio,
         abs((price - avg_stock_price) / avg_stock_price * 100) AS price_deviation_pct
  FROM featured_{scope}
), scored_{scope} AS (
  SELECT *, volume_spike_ratio >= 5.0 AS rule_volume_spike, quantity >= 50000 AS rule_spoofing,
         price_deviation_pct >= 20.0 AS rule_price_deviation, coalesce(is_suspicious, false) AS rule_generator_flag,
         CAST((volume_spike_ratio >= 5.0)::INT + (quantity >= 50000)::INT + (price_deviation_pct >= 20.0)::INT
              + coalesce(is_suspicious, false)::INT AS INTEGER) AS risk_score
  FROM ruled_{scope}
)"""


SCORED_CTE = CLEANED_CTE + "," + _scored("cleaned", "batch_id")

_LEVEL = (
    "CASE WHEN risk_score >= 3 THEN 'HIGH' WHEN risk_score = 2 THEN 'MEDIUM' "
    "WHEN risk_score = 1 THEN 'LOW' ELSE 'CLEAN' END"
)

DECODE_TRADE_MESSAGES_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price,
       trade_value, "timestamp", is_suspicious, suspicious_type FROM decoded"""

_ALL_NULL = (
    "trade_id IS NULL AND trader_id IS NULL AND trader_desk IS NULL AND stock_symbol IS NULL AND exchange IS NULL "
    "AND order_type IS NULL AND quantity IS NULL AND price IS NULL AND trade_value IS NULL AND \"timestamp\" IS NULL "
    "AND is_suspicious IS NULL AND suspicious_type IS NULL"
)

DECODE_FAILURES_SQL = "WITH " + DECODED_CTE + f"""
SELECT "partition", "offset", broker_time, payload FROM decoded WHERE {_ALL_NULL}"""

CLEAN_TRADES_SQL = "WITH " + CLEANED_CTE + """
SELECT "partition", "offset", batch_id, trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity,
       price, trade_value, "timestamp", is_suspicious, suspicious_type, trade_timestamp FROM cleaned"""

REJECTED_TRADES_SQL = "WITH " + DECODED_CTE + f""",
reasons AS (
  SELECT "partition", "offset", batch_id, payload,
    CASE WHEN {_ALL_NULL} THEN 'undecodable'
         WHEN trade_id IS NULL THEN 'missing_trade_id' WHEN trader_id IS NULL THEN 'missing_trader_id'
         WHEN stock_symbol IS NULL THEN 'missing_stock_symbol' WHEN quantity IS NULL THEN 'missing_quantity'
         WHEN price IS NULL THEN 'missing_price' WHEN quantity <= 0 THEN 'bad_quantity'
         WHEN NOT ({_FINITE_PRICE}) THEN 'bad_price' END AS reason
  FROM decoded
)
SELECT "partition", "offset", batch_id, reason, payload FROM reasons WHERE reason IS NOT NULL"""

TRADE_NOTIONAL_SQL = "WITH " + CLEANED_CTE + """
SELECT "partition", "offset", trade_id, quantity, price, trade_value, CAST(quantity AS DOUBLE) * price AS trade_value_calc
FROM cleaned"""

BATCH_ASSIGNMENT_SQL = "WITH " + RUNS_CTE + """
SELECT "partition", "offset", "timestamp" AS broker_time, batch_id, CAST(run_at_text AS TIMESTAMPTZ) AS run_at
FROM runs_ext"""

TRADER_VOLUME_FEATURES_SQL = "WITH " + SCORED_CTE + """
SELECT "partition", "offset", batch_id, trader_id, quantity, avg_trader_quantity, volume_spike_ratio, trader_trade_count
FROM scored_batch_id"""

PRICE_DEVIATION_FEATURES_SQL = "WITH " + SCORED_CTE + """
SELECT "partition", "offset", batch_id, stock_symbol, price, avg_stock_price, price_deviation_pct FROM scored_batch_id"""

RULE_FLAGS_SQL = "WITH " + SCORED_CTE + """
SELECT "partition", "offset", batch_id, trade_id, rule_volume_spike, rule_spoofing, rule_price_deviation,
       rule_generator_flag FROM scored_batch_id"""

RISK_SCORE_SQL = "WITH " + SCORED_CTE + """
SELECT "partition", "offset", batch_id, trade_id, risk_score, risk_score >= 1 AS is_flagged FROM scored_batch_id"""

TRADE_SEVERITY_SQL = "WITH " + SCORED_CTE + f"""
SELECT "partition", "offset", trade_id, risk_score, {_LEVEL} AS risk_level FROM scored_batch_id"""

BATCH_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT batch_id, count(*) AS total, count(*) FILTER (WHERE risk_score >= 1) AS flagged,
       count(*) FILTER (WHERE risk_score = 0) AS clean
FROM scored_batch_id GROUP BY batch_id"""

RULE_HIT_COUNTS_SQL = "WITH " + SCORED_CTE + """
SELECT batch_id, count(*) AS cleaned,
       count(*) FILTER (WHERE rule_volume_spike) AS volume_spike_hits,
       count(*) FILTER (WHERE rule_spoofing) AS spoofing_hits,
       count(*) FILTER (WHERE rule_price_deviation) AS price_deviation_hits,
       count(*) FILTER (WHERE rule_generator_flag) AS label_hits,
       count(*) FILTER (WHERE risk_score >= 1) AS flagged
FROM scored_batch_id GROUP BY batch_id"""

SCORE_DISTRIBUTION_SQL = "WITH " + SCORED_CTE + """
SELECT batch_id, risk_score, count(*) AS n_trades FROM scored_batch_id GROUP BY batch_id, risk_score"""

TRADER_ALERT_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT trader_id, count(*) AS cleaned, count(*) FILTER (WHERE risk_score >= 1) AS flagged,
       count(*) FILTER (WHERE risk_score >= 3) AS high, count(*) FILTER (WHERE risk_score = 2) AS medium,
       count(*) FILTER (WHERE risk_score = 1) AS low, max(risk_score) AS max_risk_score
FROM scored_batch_id GROUP BY trader_id"""

DESK_ALERT_SUMMARY_SQL = "WITH " + SCORED_CTE + """
SELECT batch_id, trader_desk, count(*) AS cleaned, count(*) FILTER (WHERE risk_score >= 1) AS flagged,
       CAST(count(*) FILTER (WHERE risk_score >= 1) AS DOUBLE) * 100.0 / count(*) AS flagged_pct
FROM scored_batch_id GROUP BY batch_id, trader_desk"""

TOP_TRADERS_BY_FLAGS_SQL = "WITH " + SCORED_CTE + """,
counts AS (SELECT trader_id, count(*) AS flagged FROM scored_batch_id WHERE risk_score >= 1 GROUP BY trader_id)
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, trader_id) AS INTEGER) AS rank, trader_id, flagged
FROM counts ORDER BY flagged DESC, trader_id LIMIT 10"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + """,
grid AS (
  SELECT CAST(v AS DOUBLE) AS volume_threshold, CAST(d AS DOUBLE) AS deviation_threshold
  FROM (VALUES (3), (4), (5), (6), (8)) vs(v), (VALUES (10), (15), (20), (25), (30)) ds(d)
)
SELECT volume_threshold, deviation_threshold,
       (SELECT count(*) FROM scored_batch_id s
        WHERE s.volume_spike_ratio >= g.volume_threshold OR s.price_deviation_pct >= g.deviation_threshold
           OR s.quantity >= 50000 OR coalesce(s.is_suspicious, false)) AS flagged
FROM grid g"""

LABEL_RULE_AGREEMENT_SQL = "WITH " + SCORED_CTE + """
SELECT rule_volume_spike OR rule_spoofing OR rule_price_deviation AS rules_hit, rule_generator_flag AS labelled,
       count(*) AS n_trades
FROM scored_batch_id GROUP BY 1, 2"""

RESCORE_BY_DAY_SQL = "WITH " + CLEANED_CTE + """,
by_day AS (SELECT *, CAST(trade_timestamp AT TIME ZONE 'UTC' AS DATE) AS event_day FROM cleaned),""" + _scored(
    "by_day", "event_day"
) + """
SELECT "partition", "offset", event_day, volume_spike_ratio, price_deviation_pct, risk_score, risk_score >= 1 AS is_flagged
FROM scored_event_day"""

LATE_ARRIVALS_SQL = "WITH " + CLEANED_CTE + """,
opened AS (
  SELECT *, CAST(CASE WHEN isodow(run_date) = 1 THEN run_date - 3 ELSE run_date - 1 END AS TIMESTAMP)
            + INTERVAL 6 HOUR AS window_open_utc FROM cleaned
)
SELECT "partition", "offset", trade_id, batch_id, trade_timestamp, broker_time,
       (epoch_us(broker_time) - epoch_us(trade_timestamp)) / 1e6 AS lateness_seconds
FROM opened WHERE trade_timestamp IS NOT NULL AND (trade_timestamp AT TIME ZONE 'UTC') < window_open_utc"""

DUPLICATE_MESSAGES_SQL = """
SELECT decode(key) AS key_text, decode(value) AS payload, count(*) AS n_records,
       min("timestamp") AS first_broker_time, max("timestamp") AS last_broker_time
FROM trade_messages GROUP BY key, value HAVING count(*) > 1"""

_WASH_LEGS = """
buys AS (SELECT * FROM cleaned WHERE order_type = 'BUY' AND trade_timestamp IS NOT NULL),
sells AS (SELECT * FROM cleaned WHERE order_type = 'SELL' AND trade_timestamp IS NOT NULL)"""

WASH_PAIRS_SQL = "WITH " + CLEANED_CTE + "," + _WASH_LEGS + """
SELECT b."partition" AS buy_partition, b."offset" AS buy_offset, s."partition" AS sell_partition,
       s."offset" AS sell_offset, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id, b.trader_id,
       b.stock_symbol, b.quantity, b.price
FROM buys b JOIN sells s ON b.trader_id = s.trader_id AND b.stock_symbol = s.stock_symbol
  AND b.quantity = s.quantity AND b.price = s.price
  AND abs(epoch_us(b.trade_timestamp) - epoch_us(s.trade_timestamp)) <= 60000000"""

WASH_PAIR_TRADER_REPORT_SQL = "WITH " + CLEANED_CTE + "," + _WASH_LEGS + """,
pairs AS (
  SELECT b.trader_id, b.stock_symbol, b.quantity, b.price
  FROM buys b JOIN sells s ON b.trader_id = s.trader_id AND b.stock_symbol = s.stock_symbol
    AND b.quantity = s.quantity AND b.price = s.price
    AND abs(epoch_us(b.trade_timestamp) - epoch_us(s.trade_timestamp)) <= 60000000
)
SELECT trader_id, count(*) AS n_pairs, count(DISTINCT stock_symbol) AS n_symbols,
       sum(CAST(quantity AS DOUBLE) * price) AS pair_notional
FROM pairs GROUP BY trader_id"""

COLLUSION_COMPONENTS_SQL = "WITH RECURSIVE " + CLEANED_CTE + "," + _WASH_LEGS + """,
links AS (
  SELECT DISTINCT least(b.trader_id, s.trader_id) AS a, greatest(b.trader_id, s.trader_id) AS b
  FROM buys b JOIN sells s ON b.trader_id <> s.trader_id AND b.stock_symbol = s.stock_symbol
    AND b.quantity = s.quantity AND b.price = s.price
    AND abs(epoch_us(b.trade_timestamp) - epoch_us(s.trade_timestamp)) <= 60000000
), edges AS (SELECT a AS x, b AS y FROM links UNION SELECT b AS x, a AS y FROM links),
reach(node, other) AS (
  SELECT x, x FROM edges
  UNION
  SELECT r.node, e.y FROM reach r JOIN edges e ON r.other = e.x
), comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS trader_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

# ---------------------------------------------------------------- stored trade log

STAGED_CTE = """
stg AS (
  SELECT trade_id, trader_id, trader_desk, upper(stock_symbol) AS stock_symbol, upper(exchange) AS exchange,
         upper(order_type) AS order_type, quantity, price, trade_value, is_suspicious,
         coalesce(suspicious_type, 'NORMAL') AS suspicious_type, ingestion_timestamp,
         CASE WHEN order_type = 'BUY' THEN quantity * price WHEN order_type = 'SELL' THEN quantity * price * -1 END
           AS signed_trade_value
  FROM trade_log
  WHERE trade_id IS NOT NULL AND trader_id IS NOT NULL AND quantity > 0 AND """ + _FINITE_PRICE + """
)"""

STG_TRADES_SQL = "WITH " + STAGED_CTE + " SELECT * FROM stg"

_RATE = _round2_binary("CAST(count(*) FILTER (WHERE is_suspicious) AS DOUBLE) * 100.0 / count(*)")

PROFILES_CTE = STAGED_CTE + f""",
profiles AS (
  SELECT trader_id, trader_desk, count(*) AS total_trades, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         avg(quantity) AS avg_quantity, max(quantity) AS max_quantity, sum(trade_value) AS total_trade_value,
         avg(trade_value) AS avg_trade_value, count(*) FILTER (WHERE is_suspicious) AS suspicious_trade_count,
         count(*) FILTER (WHERE suspicious_type = 'WASH_TRADE') AS wash_trade_count,
         count(*) FILTER (WHERE suspicious_type = 'SPOOFING') AS spoofing_count,
         {_RATE} AS suspicious_rate_pct,
         min(ingestion_timestamp) AS first_trade_at, max(ingestion_timestamp) AS last_trade_at
  FROM stg GROUP BY trader_id, trader_desk
)"""

INT_TRADER_FEATURES_SQL = "WITH " + PROFILES_CTE + " SELECT * FROM profiles"

MART_TRADER_RISK_SQL = "WITH " + PROFILES_CTE + """
SELECT trader_id, trader_desk, total_trades, total_quantity, avg_quantity, max_quantity, total_trade_value,
       suspicious_trade_count, wash_trade_count, spoofing_count, suspicious_rate_pct, first_trade_at, last_trade_at,
       CASE WHEN suspicious_rate_pct >= 20 THEN 'HIGH RISK' WHEN suspicious_rate_pct >= 10 THEN 'MEDIUM RISK'
            WHEN suspicious_rate_pct >= 5 THEN 'LOW RISK' ELSE 'CLEAN' END AS trader_risk_label
FROM profiles ORDER BY suspicious_rate_pct DESC"""

CHECK_UNIQUE_SQL = "WITH " + STAGED_CTE + """
SELECT trade_id, count(*) AS n_rows FROM stg WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "WITH " + STAGED_CTE + """
SELECT 'trade_id' AS column_name, count(*) FILTER (WHERE trade_id IS NULL) AS null_rows FROM stg
UNION ALL SELECT 'trader_id', count(*) FILTER (WHERE trader_id IS NULL) FROM stg
UNION ALL SELECT 'order_type', count(*) FILTER (WHERE order_type IS NULL) FROM stg
UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM stg
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM stg"""

CHECK_ACCEPTED_VALUES_SQL = "WITH " + STAGED_CTE + """
SELECT order_type, count(*) AS n_rows FROM stg
WHERE order_type IS NOT NULL AND order_type NOT IN ('BUY', 'SELL') GROUP BY order_type"""

_CHECK_RESULTS_CTE = STAGED_CTE + """,
results AS (
  SELECT 'unique' AS check_name, 'trade_id' AS column_name,
         (SELECT count(*) FROM (SELECT trade_id FROM stg WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null', 'trade_id', (SELECT count(*) FROM stg WHERE trade_id IS NULL)
  UNION ALL SELECT 'not_null', 'trader_id', (SELECT count(*) FROM stg WHERE trader_id IS NULL)
  UNION ALL SELECT 'not_null', 'order_type', (SELECT count(*) FROM stg WHERE order_type IS NULL)
  UNION ALL SELECT 'not_null', 'quantity', (SELECT count(*) FROM stg WHERE quantity IS NULL)
  UNION ALL SELECT 'not_null', 'price', (SELECT count(*) FROM stg WHERE price IS NULL)
  UNION ALL SELECT 'accepted_values', 'order_type',
         (SELECT count(DISTINCT order_type) FROM stg WHERE order_type IS NOT NULL AND order_type NOT IN ('BUY', 'SELL'))
)"""

QUALITY_REPORT_SQL = "WITH " + _CHECK_RESULTS_CTE + """
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results"""

QUALITY_GATE_SQL = "WITH " + _CHECK_RESULTS_CTE + """
SELECT check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results
WHERE failures > 0"""

NET_SIGNED_VALUE_SQL = "WITH " + STAGED_CTE + """
SELECT trader_id, stock_symbol,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_type = 'BUY'), 0) AS BIGINT) AS buy_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_type = 'SELL'), 0) AS BIGINT) AS sell_quantity,
       sum(signed_trade_value) AS net_signed_value
FROM stg GROUP BY trader_id, stock_symbol"""

READ_TRADE_LOG_SQL = "SELECT * FROM trade_log"

RESCORED_CTE = f"""
kept AS (
  SELECT *, {event_time_sql('"timestamp"')} AS trade_timestamp FROM trade_log WHERE {_VALID}
),""" + _scored("kept", "ingestion_timestamp")

RESCORE_TRADE_LOG_SQL = "WITH " + RESCORED_CTE + """
SELECT trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price, trade_value,
       trade_timestamp, ingestion_timestamp, avg_trader_quantity, volume_spike_ratio, avg_stock_price,
       price_deviation_pct, trader_trade_count, risk_score, risk_score >= 1 AS is_flagged
FROM scored_ingestion_timestamp"""

MART_FLAGGED_TRADES_SQL = "WITH " + RESCORED_CTE + f"""
SELECT trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type, risk_score,
       volume_spike_ratio, price_deviation_pct, rule_volume_spike, rule_spoofing, rule_price_deviation,
       {_LEVEL} AS risk_level
FROM scored_ingestion_timestamp WHERE risk_score >= 1 ORDER BY risk_score DESC"""

# ---------------------------------------------------------------- outgoing tickets

TRADE_VALUATION_SQL = """
SELECT trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price,
       round(CAST(quantity AS DOUBLE) * price, 2) AS trade_value, "timestamp", is_suspicious, suspicious_type
FROM trade_tickets"""

JSON_ROUND_TRIP_SQL = TRADE_VALUATION_SQL

LABELLED_TRADE_NOTICES_SQL = """
SELECT trade_id, suspicious_type, trader_id, stock_symbol, quantity FROM trade_tickets WHERE is_suspicious"""

FEED_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE is_suspicious) AS suspicious,
       count(*) - count(*) FILTER (WHERE is_suspicious) AS normal
FROM trade_tickets"""

# ---------------------------------------------------------------- ingest tables

FLAGGED_TRADES_TABLE_SQL = "WITH " + SCORED_CTE + """
SELECT trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type, risk_score,
       volume_spike_ratio, price_deviation_pct, trade_timestamp, rule_volume_spike, rule_spoofing,
       rule_price_deviation, batch_id
FROM scored_batch_id WHERE risk_score >= 1"""

ALERT_REPORT_FROM_TOPIC_SQL = "WITH " + SCORED_CTE + f"""
SELECT trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type, risk_score,
       volume_spike_ratio, price_deviation_pct, rule_volume_spike, rule_spoofing, rule_price_deviation,
       {_LEVEL} AS risk_level
FROM scored_batch_id WHERE risk_score >= 1 ORDER BY risk_score DESC"""

INGEST_REPLAY_SQL = "WITH " + SCORED_CTE + """
SELECT 'raw_trades' AS table_name, batch_id, count(*) AS n_rows FROM scored_batch_id GROUP BY batch_id
UNION ALL SELECT 'cleaned_trades', batch_id, count(*) FROM scored_batch_id GROUP BY batch_id
UNION ALL SELECT 'flagged_trades', batch_id, count(*) FROM scored_batch_id WHERE risk_score >= 1 GROUP BY batch_id"""

STREAM_QUARANTINE_SQL = REJECTED_TRADES_SQL

# ---------------------------------------------------------------- streaming feeds

READ_TRADE_TOPIC_SQL = """
SELECT "partition", "offset", "timestamp" AS broker_time, decode(value) AS value FROM trade_messages"""

STREAM_LABELLED_NOTICES_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", suspicious_type, trader_id, stock_symbol, quantity FROM decoded WHERE is_suspicious"""

STREAM_FEED_SUMMARY_SQL = "WITH " + DECODED_CTE + """
SELECT count(*) AS total, count(*) FILTER (WHERE is_suspicious) AS suspicious,
       count(*) - count(*) FILTER (WHERE is_suspicious) AS normal FROM decoded"""

STREAM_TRADER_PROFILES_SQL = "WITH " + CLEANED_CTE + f"""
SELECT trader_id, trader_desk, count(*) AS total_trades, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       max(quantity) AS max_quantity, sum(trade_value) AS total_trade_value,
       count(*) FILTER (WHERE is_suspicious) AS suspicious_trade_count,
       count(*) FILTER (WHERE suspicious_type = 'WASH_TRADE') AS wash_trade_count,
       count(*) FILTER (WHERE suspicious_type = 'SPOOFING') AS spoofing_count,
       {_RATE} AS suspicious_rate_pct
FROM cleaned GROUP BY trader_id, trader_desk"""

STREAM_WASH_PAIRS_SQL = WASH_PAIRS_SQL

# ---------------------------------------------------------------- run-level data quality

TRADE_VALUE_MISMATCHES_SQL = "WITH " + CLEANED_CTE + """,
flags AS (
  SELECT batch_id, trade_value, CAST(quantity AS DOUBLE) * price AS notional,
         trade_value IS NULL OR lower(CAST(trade_value AS VARCHAR)) IN ('nan', '-nan') AS missing
  FROM cleaned
), kinds AS (
  SELECT *, NOT missing AND trade_value = 0 AS zero,
         NOT missing AND trade_value <> 0 AND abs(trade_value - notional) > 0.01 AS stale
  FROM flags
)
SELECT batch_id, count(*) AS cleaned, count(*) FILTER (WHERE missing) AS missing_value,
       count(*) FILTER (WHERE zero) AS zero_value, count(*) FILTER (WHERE stale) AS stale_value,
       max(abs(trade_value - notional)) FILTER (WHERE stale) AS max_abs_difference
FROM kinds GROUP BY batch_id"""

SYMBOL_RUN_SUMMARY_SQL = "WITH " + CLEANED_CTE + """
SELECT batch_id, stock_symbol, count(*) AS n_trades, CAST(sum(quantity) AS BIGINT) AS shares,
       sum(CAST(quantity AS DOUBLE) * price) AS notional,
       sum(CAST(quantity AS DOUBLE) * price) / sum(quantity) AS vwap,
       avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY batch_id) AS share_of_run_trades
FROM cleaned GROUP BY batch_id, stock_symbol"""

_DESK_KEY = "lower(regexp_replace(strip_accents(trader_desk), '\\s+', '', 'g'))"
DESK_SPELLING_VARIANTS_SQL = "WITH " + STAGED_CTE + """,
spellings AS (
  SELECT trader_desk, count(*) AS n_rows,
         """ + _DESK_KEY + """ AS desk_key
  FROM stg WHERE trader_desk IS NOT NULL GROUP BY trader_desk
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY desk_key) AS n_spellings,
         first_value(trader_desk) OVER (PARTITION BY desk_key ORDER BY n_rows DESC, trader_desk) AS canonical_desk
  FROM spellings
)
SELECT desk_key, trader_desk, n_rows, canonical_desk FROM ranked WHERE n_spellings > 1"""

SPOOF_THEN_FILL_SQL = "WITH " + CLEANED_CTE + """,
timed AS (SELECT * FROM cleaned WHERE trade_timestamp IS NOT NULL AND order_type IN ('BUY', 'SELL'))
SELECT l."partition", l."offset", l.trade_id, l.trader_id, l.stock_symbol, l.order_type, l.quantity, l.price,
       l.trade_timestamp, count(*) AS n_fills, CAST(sum(s.quantity) AS BIGINT) AS fill_quantity,
       min(s.trade_timestamp) AS first_fill_at
FROM timed l JOIN timed s
  ON l.trader_id = s.trader_id AND l.stock_symbol = s.stock_symbol AND l.order_type <> s.order_type
 AND l.quantity >= 50000 AND s.quantity <= 1000
 AND epoch_us(s.trade_timestamp) > epoch_us(l.trade_timestamp)
 AND epoch_us(s.trade_timestamp) - epoch_us(l.trade_timestamp) <= 300000000
GROUP BY ALL"""

TOPIC_OFFSET_GAPS_SQL = """
SELECT "partition", count(*) AS n_records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_broker_time, max("timestamp") AS last_broker_time,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets
FROM trade_messages GROUP BY 1"""

WASH_PAIR_RULE_SQL = "WITH " + SCORED_CTE + f""",
pairs AS ({WASH_PAIRS_SQL}),
legs AS (
  SELECT buy_partition AS "partition", buy_offset AS "offset" FROM pairs
  UNION SELECT sell_partition, sell_offset FROM pairs
), raised AS (
  SELECT s.* EXCLUDE (risk_score), l."offset" IS NOT NULL AS rule_wash_pair,
         CAST(s.risk_score + (l."offset" IS NOT NULL)::INT AS INTEGER) AS risk_score
  FROM scored_batch_id s LEFT JOIN legs l ON s."partition" = l."partition" AND s."offset" = l."offset"
)
SELECT "partition", "offset", batch_id, trade_id, rule_wash_pair, risk_score, risk_score >= 1 AS is_flagged,
       {_LEVEL} AS risk_level FROM raised"""

ALERT_CASES_SQL = "WITH " + SCORED_CTE + """,
alerts AS (
  SELECT *, trade_timestamp IS NULL AS untimed, epoch_us(trade_timestamp) AS t FROM scored_batch_id WHERE risk_score >= 1
), steps AS (
  SELECT *, CASE WHEN untimed OR t - lag(t) OVER (PARTITION BY trader_id, stock_symbol, untimed ORDER BY t) <= 1800000000
                 THEN 0 ELSE 1 END AS opens FROM alerts
), cases AS (
  SELECT *, sum(opens) OVER (PARTITION BY trader_id, stock_symbol, untimed ORDER BY t ROWS UNBOUNDED PRECEDING) AS case_number
  FROM steps
)
SELECT trader_id, stock_symbol, min(trade_timestamp) AS opened_at, max(trade_timestamp) AS last_alert_at,
       count(*) AS n_alerts, CAST(sum(quantity) AS BIGINT) AS quantity, max(risk_score) AS max_risk_score
FROM cases GROUP BY trader_id, stock_symbol, untimed, case_number"""

SPOOFED_ORDERS_SQL = """
WITH sent AS (
  SELECT * EXCLUDE (event_id), min(event_id) AS event_id FROM order_events GROUP BY ALL
), events AS (
  SELECT * REPLACE (upper(action) AS action, upper(order_type) AS order_type, upper(stock_symbol) AS stock_symbol) FROM sent
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS n
  FROM events WHERE action = 'NEW' AND order_id IS NOT NULL AND event_time IS NOT NULL
), ended AS (
  SELECT p.order_id, p.trader_id, p.stock_symbol, p.order_type, p.quantity, p.event_time AS placed_at,
         min(c.event_time) AS cancelled_at
  FROM placed p JOIN events c ON c.order_id = p.order_id AND c.action = 'CANCEL' AND c.event_time >= p.event_time
  WHERE p.n = 1 AND p.quantity >= 50000 AND p.order_type IN ('BUY', 'SELL')
    AND p.order_id NOT IN (SELECT order_id FROM events WHERE action = 'FILL' AND order_id IS NOT NULL)
  GROUP BY ALL
)
SELECT o.*, (epoch_us(o.cancelled_at) - epoch_us(o.placed_at)) / 1000000.0::DOUBLE AS resting_seconds,
       count(*) AS opposite_fills, CAST(sum(f.quantity) AS BIGINT) AS opposite_quantity
FROM ended o JOIN events f ON f.action = 'FILL' AND f.trader_id = o.trader_id AND f.stock_symbol = o.stock_symbol
  AND f.order_type = CASE o.order_type WHEN 'BUY' THEN 'SELL' ELSE 'BUY' END
  AND f.quantity BETWEEN 1 AND 1000 AND f.event_time BETWEEN o.placed_at AND o.cancelled_at
WHERE epoch_us(o.cancelled_at) - epoch_us(o.placed_at) <= 300000000
GROUP BY ALL"""

REPAIR_TRADE_LOG_SQL = """
WITH runs AS (
  SELECT ingestion_timestamp AS run, list_sort(list(DISTINCT row(
    trade_id, trader_id, trader_desk, stock_symbol, exchange, order_type, quantity, price, trade_value, "timestamp",
    is_suspicious, suspicious_type))) AS content
  FROM trade_log GROUP BY run
), kept AS (SELECT min(run) AS run FROM runs GROUP BY content)
SELECT l.* FROM trade_log l JOIN kept k ON l.ingestion_timestamp IS NOT DISTINCT FROM k.run"""

_WEEK_AGO = "(SELECT max(ingestion_timestamp) - INTERVAL 168 HOUR FROM trade_log)"

RISK_TIER_CHANGES_SQL = f"""
WITH old AS ({MART_TRADER_RISK_SQL.replace("FROM trade_log", f"FROM (SELECT * FROM trade_log WHERE ingestion_timestamp <= {_WEEK_AGO})")}),
new AS ({MART_TRADER_RISK_SQL})
SELECT new.trader_id, new.trader_desk, old.trader_risk_label AS old_label, new.trader_risk_label AS new_label,
       old.suspicious_rate_pct AS old_rate_pct, new.suspicious_rate_pct AS new_rate_pct
FROM new LEFT JOIN old ON new.trader_id = old.trader_id AND new.trader_desk IS NOT DISTINCT FROM old.trader_desk
WHERE old.trader_risk_label IS DISTINCT FROM new.trader_risk_label"""

PUBLISH_TO_ALERTS_SQL = f"""
WITH published AS (
  SELECT * REPLACE (upper(stock_symbol) AS stock_symbol, upper(order_type) AS order_type), 1 AS run
  FROM ({TRADE_VALUATION_SQL}) WHERE {_VALID}
), {_scored("published", "run")}
SELECT trade_id, trader_id, stock_symbol, order_type, quantity, price, trade_value, suspicious_type, risk_score,
       {_LEVEL} AS risk_level FROM scored_run WHERE risk_score >= 1 ORDER BY risk_score DESC"""

MERGED_DESK_REPORTS_SQL = "WITH " + PROFILES_CTE.replace("FROM stg GROUP BY trader_id, trader_desk", "FROM merged GROUP BY trader_id, trader_desk").replace(
    "profiles AS (",
    f"""spellings AS (SELECT trader_desk, {_DESK_KEY} AS key, count(*) AS n FROM stg WHERE trader_desk IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT key, first_value(trader_desk) OVER (PARTITION BY key ORDER BY n DESC, trader_desk) AS name FROM spellings),
merged AS (SELECT stg.* REPLACE (name AS trader_desk) FROM stg LEFT JOIN names ON {_DESK_KEY} = key),
profiles AS (""",
) + MART_TRADER_RISK_SQL.split(PROFILES_CTE)[1]

_COUNTS = "SELECT * FROM (" + INGEST_REPLAY_SQL + ")"
INGEST_INTERRUPTED_SQL = f"""
SELECT 'finished' AS phase, * FROM ({_COUNTS})
UNION ALL SELECT 'interrupted', * FROM ({_COUNTS}) WHERE batch_id < (SELECT max(batch_id) FROM ({_COUNTS}))"""

SCORE_AGAINST_HISTORY_SQL = "WITH " + CLEANED_CTE + f""",
repaired AS ({REPAIR_TRADE_LOG_SQL}),
earlier AS (
  SELECT trader_id, stock_symbol, quantity, price, epoch_us(trade_timestamp) AS t FROM cleaned
  UNION ALL SELECT trader_id, upper(stock_symbol), quantity, price, epoch_us({event_time_sql('"timestamp"')}) FROM repaired WHERE {_VALID}
), sizes AS (
  SELECT c."partition", c."offset", avg(e.quantity) AS mean FROM cleaned c JOIN earlier e ON e.trader_id = c.trader_id
    AND e.t >= epoch_us(c.trade_timestamp) - 2592000000000 AND e.t < epoch_us(c.trade_timestamp) GROUP BY ALL
), prices AS (
  SELECT c."partition", c."offset", avg(e.price) AS mean FROM cleaned c JOIN earlier e ON e.stock_symbol = c.stock_symbol
    AND e.t >= epoch_us(c.trade_timestamp) - 604800000000 AND e.t < epoch_us(c.trade_timestamp) GROUP BY ALL
), compared AS (
  SELECT c.*, s.mean AS avg_trader_quantity, c.quantity / s.mean AS volume_spike_ratio, p.mean AS avg_stock_price,
         abs(c.price - p.mean) / p.mean * 100 AS price_deviation_pct
  FROM cleaned c LEFT JOIN sizes s USING ("partition", "offset") LEFT JOIN prices p USING ("partition", "offset")
), ruled AS (
  SELECT *, CAST(coalesce(volume_spike_ratio >= 5, false)::INT + (quantity >= 50000)::INT + coalesce(price_deviation_pct >= 20, false)::INT
                 + coalesce(is_suspicious, false)::INT AS INTEGER) AS risk_score FROM compared
)
SELECT "partition", "offset", trade_id, avg_trader_quantity, volume_spike_ratio, avg_stock_price, price_deviation_pct, risk_score,
       risk_score >= 1 AS is_flagged FROM ruled"""

CASE_MARKET_IMPACT_SQL = "WITH cases AS (SELECT * FROM (" + ALERT_CASES_SQL + ") WHERE opened_at IS NOT NULL)," + CLEANED_CTE + """,
market AS (SELECT * FROM cleaned WHERE trade_timestamp IS NOT NULL),
volume AS (
  SELECT c.trader_id, c.stock_symbol, c.opened_at, CAST(sum(m.quantity) AS BIGINT) AS market_quantity,
         CAST(sum(m.quantity) FILTER (WHERE m.trader_id = c.trader_id) AS DOUBLE) * 100 / sum(m.quantity) AS trader_share_pct
  FROM cases c JOIN market m ON m.stock_symbol = c.stock_symbol
    AND epoch_us(m.trade_timestamp) BETWEEN epoch_us(c.opened_at) - 1800000000 AND epoch_us(c.last_alert_at) + 1800000000 GROUP BY ALL
), before AS (
  SELECT c.trader_id, c.stock_symbol, c.opened_at, max_by(m.price, (epoch_us(m.trade_timestamp), m."partition", m."offset")) AS price_before
  FROM cases c JOIN market m ON m.stock_symbol = c.stock_symbol AND m.trade_timestamp < c.opened_at GROUP BY ALL
), after AS (
  SELECT c.trader_id, c.stock_symbol, c.opened_at, min_by(m.price, (epoch_us(m.trade_timestamp), m."partition", m."offset")) AS price_after
  FROM cases c JOIN market m ON m.stock_symbol = c.stock_symbol AND m.trade_timestamp > c.last_alert_at GROUP BY ALL
)
SELECT trader_id, stock_symbol, opened_at, last_alert_at, market_quantity, trader_share_pct, price_before, price_after,
       (price_after - price_before) / price_before * 100 AS price_change_pct
FROM cases JOIN volume USING (trader_id, stock_symbol, opened_at) LEFT JOIN before USING (trader_id, stock_symbol, opened_at)
LEFT JOIN after USING (trader_id, stock_symbol, opened_at)"""

RISK_TIER_HISTORY_SQL = "WITH " + STAGED_CTE + f""",
runs AS (
  SELECT trader_id, trader_desk, ingestion_timestamp AS run, count(*) AS n, count(*) FILTER (WHERE is_suspicious) AS labelled FROM stg GROUP BY ALL
), so_far AS (
  SELECT trader_id, trader_desk, run, CAST(sum(n) OVER w AS BIGINT) AS total_trades, CAST(sum(labelled) OVER w AS DOUBLE) AS total_labelled
  FROM runs WINDOW w AS (PARTITION BY trader_id, trader_desk ORDER BY run)
), rated AS (SELECT *, {_round2_binary("total_labelled * 100.0 / total_trades")} AS rate FROM so_far),
graded AS (
  SELECT *, CASE WHEN rate >= 20 THEN 'HIGH RISK' WHEN rate >= 10 THEN 'MEDIUM RISK' WHEN rate >= 5 THEN 'LOW RISK' ELSE 'CLEAN' END AS tier FROM rated
), changed AS (
  SELECT * FROM (SELECT *, lag(tier) OVER (PARTITION BY trader_id, trader_desk ORDER BY run) AS was FROM graded) WHERE tier IS DISTINCT FROM was
)
SELECT trader_id, trader_desk, tier AS trader_risk_label, run AS valid_from, lead(run) OVER (PARTITION BY trader_id, trader_desk ORDER BY run) AS valid_to,
       total_trades, rate AS suspicious_rate_pct FROM changed"""

ORDER_LIFECYCLE_SQL = """
WITH sent AS (SELECT * EXCLUDE (event_id), min(event_id) AS event_id FROM order_events GROUP BY ALL),
events AS (
  SELECT * REPLACE (upper(action) AS action, upper(order_type) AS order_type, upper(stock_symbol) AS stock_symbol)
  FROM sent WHERE upper(action) IN ('NEW', 'FILL', 'CANCEL')
), placed AS (
  SELECT * FROM events WHERE action = 'NEW' QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1
), summed AS (
  SELECT order_id, CAST(coalesce(sum(quantity) FILTER (WHERE action = 'FILL'), 0) AS BIGINT) AS filled_quantity,
         CAST(coalesce(sum(quantity) FILTER (WHERE action = 'CANCEL'), 0) AS BIGINT) AS cancelled_quantity,
         sum(price * quantity) FILTER (WHERE action = 'FILL' AND price IS NOT NULL AND quantity > 0)
           / sum(quantity) FILTER (WHERE action = 'FILL' AND price IS NOT NULL AND quantity > 0) AS avg_fill_price,
         max(event_time) AS last_event_at, bool_or(quantity IS NULL OR quantity <= 0) AS bad,
         bool_or(action = 'CANCEL') AS cancelled, bool_or(action = 'FILL') AS filled
  FROM events GROUP BY order_id
)
SELECT s.order_id, p.trader_id, p.stock_symbol, p.order_type, p.quantity, p.event_time AS placed_at, s.filled_quantity, s.cancelled_quantity,
       s.avg_fill_price, s.last_event_at,
       CASE WHEN p.event_id IS NULL OR bad OR filled_quantity + cancelled_quantity > p.quantity
                 OR cancelled AND filled_quantity + cancelled_quantity < p.quantity THEN 'BROKEN'
            WHEN filled_quantity = p.quantity THEN 'FILLED' WHEN cancelled THEN 'CANCELLED' WHEN filled THEN 'PARTIAL' ELSE 'OPEN' END AS status
FROM summed s LEFT JOIN placed p USING (order_id)"""
