"""SQL oracles (DuckDB dialect) stating what the batch queries return.

Each statement runs over the tables registered as views under their own names
(``ticks``, ``pairs``, ``tick_log``, ``events``, ...).  They rank each key's
ticks and use last price minus the lagged baseline, with no panes or buckets,
so that agreement with the Spark plans is an independent check.
"""

from __future__ import annotations


def _fdiv(x: str, n: int) -> str:
    """Exact floor division of an integer expression by a positive constant."""
    return f"(({x}) - ((({x}) % {n}) + {n}) % {n}) // {n}"


def _starts(t: str, size_ms: int, adv_ms: int) -> str:
    """unnest() of every window start holding time ``t``."""
    lo = f"greatest(0, {_fdiv(f'{t} - {size_ms}', adv_ms)} + 1) * {adv_ms}"
    return f"unnest(range({lo}, {t} + 1, {adv_ms}))"


# Usable typed ticks, one row per seq.
VALID_TICKS = """valid AS (
  SELECT DISTINCT key, id, timestamp_ms, ccy, price, seq FROM ticks
  WHERE key IS NOT NULL AND timestamp_ms IS NOT NULL AND timestamp_ms >= 0 AND price IS NOT NULL
    AND (ccy IS NULL OR ccy IN (SELECT ccy FROM pairs)))"""

# Usable ticks after dropping redeliveries: lowest seq per key and non-null id.
DEDUPED_TICKS = VALID_TICKS + """,
deduped AS (
  SELECT * FROM valid WHERE id IS NULL
  UNION ALL
  SELECT * FROM valid WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key, id ORDER BY seq) = 1)"""

# Every log message decoded, with its status and first rejection reason.
DECODED_MESSAGES = """raw AS (
  SELECT "partition", "offset", key AS key_bytes, value AS value_bytes, log_time,
         CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt
  FROM tick_log),
typed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
  FROM raw),
fields AS (
  SELECT *,
    json_type(doc, '$.id') AS id_t, json_type(doc, '$.timestampMs') AS ts_t,
    json_type(doc, '$.ccy') AS ccy_t, json_type(doc, '$.price') AS price_t,
    TRY_CAST(json_extract_string(doc, '$.price') AS DECIMAL(27,8)) AS price_v
  FROM typed),
checked AS (
  SELECT *,
    CASE WHEN txt IS NULL THEN 'null_value'
      WHEN doc IS NULL
        OR coalesce(id_t NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(ccy_t NOT IN ('VARCHAR', 'NULL'), false)
        OR coalesce(ts_t NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
        OR (ts_t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(doc, '$.timestampMs') AS BIGINT) IS NULL)
        OR coalesce(price_t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'NULL'), false)
        OR (price_t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND price_v IS NULL)
      THEN 'malformed' ELSE 'ok' END AS status
  FROM fields),
decoded AS (
  SELECT "partition", "offset", key, key_bytes, value_bytes, log_time, status,
    CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.id') END AS id,
    CASE WHEN status = 'ok' THEN json_extract(doc, '$.timestampMs')::BIGINT END AS timestamp_ms,
    CASE WHEN status = 'ok' THEN json_extract_string(doc, '$.ccy') END AS ccy,
    CASE WHEN status = 'ok' THEN price_v END AS price
  FROM checked),
reasoned AS (
  SELECT *,
    CASE WHEN status <> 'ok' THEN status
      WHEN ccy IS NOT NULL AND ccy NOT IN (SELECT ccy FROM pairs) THEN 'unknown_ccy'
      WHEN timestamp_ms IS NULL THEN 'missing_timestamp'
      WHEN timestamp_ms < 0 THEN 'negative_timestamp'
      WHEN key IS NULL THEN 'null_key'
      WHEN price IS NULL THEN 'missing_price' END AS reject_reason
  FROM decoded),
usable AS (SELECT * FROM reasoned WHERE reject_reason IS NULL)"""


def _event_difference(size_s: int, adv_s: int, source: str = "valid", order: str = "timestamp_ms, seq") -> str:
    size, adv = size_s * 1000, adv_s * 1000
    return f"""
o AS (SELECT *, coalesce(lag(price) OVER (PARTITION BY key ORDER BY {order}), price) AS prev_price,
        row_number() OVER (PARTITION BY key ORDER BY {order}) AS rn FROM {source}),
w AS (SELECT o.*, s AS window_start_ms FROM o, {_starts('timestamp_ms', size, adv)} AS r(s)),
diff AS (
  SELECT key, window_start_ms, window_start_ms + {size} AS window_end_ms,
         CAST(arg_max(price, rn) - arg_min(prev_price, rn) AS DECIMAL(38,8)) AS difference,
         arg_max_null(id, rn) AS last_id, arg_max(price, rn) AS last_price,
         arg_min(prev_price, rn) AS baseline, bool_or(rn = 1) AS starts_key,
         arg_min(rn, rn) AS first_rn
  FROM w GROUP BY key, window_start_ms)"""


def _arrival_difference(size_s: int, adv_s: int, source: str = "valid", order: str = "seq") -> str:
    return _event_difference(size_s, adv_s, source, order)


PRICE_DIFFERENCE = f"WITH {VALID_TICKS}, {_event_difference(600, 60)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
PRICE_DIFFERENCE_TEST_SETTINGS = f"WITH {VALID_TICKS}, {_event_difference(10, 1)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
TUMBLING_DIFFERENCE = f"WITH {VALID_TICKS}, {_event_difference(3600, 3600)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
PRICE_DIFFERENCE_UNEVEN_ADVANCE = f"WITH {VALID_TICKS}, {_event_difference(10000, 3000)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
PRICE_DIFFERENCE_RANGE = (
    f"WITH {VALID_TICKS}, {_event_difference(600, 60)} SELECT key, window_start_ms, window_end_ms, difference FROM diff "
    "WHERE window_start_ms >= 1738627200000 AND window_start_ms < 1738800000000"
)
PRICE_DIFFERENCE_DEDUPED = f"WITH {DEDUPED_TICKS}, {_event_difference(600, 60, 'deduped')} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
PRICE_DIFFERENCE_ARRIVAL = f"WITH {VALID_TICKS}, {_arrival_difference(600, 60)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
PRICE_DIFFERENCE_ARRIVAL_DEDUPED = f"WITH {DEDUPED_TICKS}, {_arrival_difference(600, 60, 'deduped')} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
WINDOW_STATE = f"WITH {VALID_TICKS}, {_event_difference(600, 60)} SELECT key, window_start_ms, window_end_ms, last_id, last_price, difference FROM diff"
WINDOW_STATE_ARRIVAL = f"WITH {VALID_TICKS}, {_arrival_difference(600, 60)} SELECT key, window_start_ms, window_end_ms, last_id, last_price, difference FROM diff"
WINDOW_BASELINE = (
    f"WITH {VALID_TICKS}, {_event_difference(600, 60)} "
    "SELECT key, window_start_ms, window_end_ms, baseline, first_rn = 1 AS cold FROM diff"
)

PRICE_DIFFERENCE_MULTI_SPEC = f"""WITH {VALID_TICKS},
o AS (SELECT *, coalesce(lag(price) OVER (PARTITION BY key ORDER BY timestamp_ms, seq), price) AS prev_price,
        row_number() OVER (PARTITION BY key ORDER BY timestamp_ms, seq) AS rn FROM valid),
w AS (
  SELECT o.*, spec_id, size_s, s * advance_s * 1000 AS window_start_ms
  FROM o, window_specs,
       unnest(range(greatest(0, CAST(floor((timestamp_ms - size_s * 1000) / (advance_s * 1000.0)) AS BIGINT) + 1),
                    timestamp_ms // (advance_s * 1000) + 1)) AS r(s))
SELECT spec_id, key, window_start_ms, window_start_ms + any_value(size_s) * 1000 AS window_end_ms,
       CAST(arg_max(price, rn) - arg_min(prev_price, rn) AS DECIMAL(38,8)) AS difference
FROM w GROUP BY spec_id, key, window_start_ms"""

PRICE_DIFFERENCE_SEEDED = f"""WITH {VALID_TICKS}, {_event_difference(600, 60)},
hist AS (SELECT DISTINCT key, close_ms, price FROM price_history WHERE price IS NOT NULL)
SELECT d.key, d.window_start_ms, d.window_end_ms,
  CAST(d.last_price - CASE WHEN d.first_rn = 1
      THEN coalesce((SELECT arg_max(h.price, h.close_ms) FROM hist h WHERE h.key = d.key AND h.close_ms < d.window_start_ms), d.baseline)
      ELSE d.baseline END AS DECIMAL(38,8)) AS difference
FROM diff d"""


def _running(order: str) -> str:
    return f"""WITH {VALID_TICKS}, {_event_difference(600, 60, order=order)}
SELECT w.key, w.window_start_ms, w.window_start_ms + 600000 AS window_end_ms, w.seq,
       CAST(w.price - d.baseline AS DECIMAL(38,8)) AS difference
FROM w JOIN diff d USING (key, window_start_ms)"""


RUNNING_DIFFERENCE = _running("timestamp_ms, seq")
RUNNING_DIFFERENCE_ARRIVAL = _running("seq")

TICK_DELTA = f"""WITH {VALID_TICKS}
SELECT key, seq, coalesce(lag(price) OVER (PARTITION BY key ORDER BY timestamp_ms, seq), price) AS prev_price,
       price - coalesce(lag(price) OVER (PARTITION BY key ORDER BY timestamp_ms, seq), price) AS delta
FROM valid"""

ASSIGN_WINDOWS = f"""WITH {VALID_TICKS}
SELECT key, seq, s AS window_start_ms, s + 600000 AS window_end_ms FROM valid, {_starts('timestamp_ms', 600000, 60000)} AS r(s)"""

EVENT_TIME = """SELECT DISTINCT seq, make_timestamp(timestamp_ms * 1000) AS event_time
FROM ticks WHERE timestamp_ms IS NOT NULL"""

TICK_COUNTS_BY_KEY = f"""WITH {VALID_TICKS}
SELECT key, count(DISTINCT seq) AS n_ticks, min(timestamp_ms) AS first_timestamp_ms, max(timestamp_ms) AS last_timestamp_ms
FROM valid GROUP BY key"""

VALIDATE_TICK_ROWS = """SELECT DISTINCT seq,
  CASE WHEN ccy IS NOT NULL AND ccy NOT IN (SELECT ccy FROM pairs) THEN 'unknown_ccy'
       WHEN timestamp_ms IS NULL THEN 'missing_timestamp'
       WHEN timestamp_ms < 0 THEN 'negative_timestamp'
       WHEN key IS NULL THEN 'null_key'
       WHEN price IS NULL THEN 'missing_price' END AS reject_reason
FROM ticks"""

DROP_REDELIVERED_TICKS = f"WITH {DEDUPED_TICKS} SELECT key, id, timestamp_ms, ccy, price, seq FROM deduped"

ARRIVAL_EVENT_DIVERGENCE = f"""WITH {VALID_TICKS},
ev AS (WITH {_event_difference(600, 60).strip()} SELECT * FROM diff),
ar AS (WITH {_arrival_difference(600, 60).strip()} SELECT * FROM diff)
SELECT ev.key, ev.window_start_ms, ev.window_end_ms, ev.difference AS difference_event, ar.difference AS difference_arrival
FROM ev JOIN ar USING (key, window_start_ms) WHERE ev.difference <> ar.difference"""

STEADY_WINDOW_REPORT = f"""WITH {VALID_TICKS}, {_event_difference(10, 1)}
SELECT key, window_start_ms, window_end_ms, difference FROM diff
QUALIFY row_number() OVER (PARTITION BY key ORDER BY window_start_ms) > 10
    AND row_number() OVER (PARTITION BY key ORDER BY window_start_ms) < count(*) OVER (PARTITION BY key) - 10"""

TUMBLING_RECONCILIATION = f"""WITH {VALID_TICKS}, {_event_difference(3600, 3600)},
sums AS (SELECT key, CAST(sum(difference) AS DECIMAL(38,8)) AS window_sum FROM diff GROUP BY key),
ends AS (SELECT key, CAST(arg_max(price, rn) - arg_min(price, rn) AS DECIMAL(38,8)) AS last_minus_first FROM o GROUP BY key)
SELECT key, window_sum, last_minus_first, window_sum = last_minus_first AS balanced FROM sums JOIN ends USING (key)"""

LATE_TICKS = f"""WITH {VALID_TICKS},
m AS (SELECT *, max(timestamp_ms) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM valid)
SELECT key, seq, s AS window_start_ms, s + 600000 AS window_end_ms, s + 600000 > m - 85800000 AS accepted
FROM m, {_starts('timestamp_ms', 600000, 60000)} AS r(s)"""

LATE_TICK_REPORT = f"""WITH pairs_ AS ({LATE_TICKS}),
per_tick AS (SELECT key, seq, count(*) FILTER (WHERE NOT accepted) AS rejected, bool_or(accepted) AS kept FROM pairs_ GROUP BY key, seq)
SELECT key, count(*) AS n_ticks, sum(rejected)::BIGINT AS n_rejected_pairs, count(*) FILTER (WHERE NOT kept) AS n_dropped_ticks
FROM per_tick GROUP BY key"""

DECODE_TICKS = f"""WITH {DECODED_MESSAGES}
SELECT "partition", "offset", key, status, id, timestamp_ms, ccy, price FROM decoded"""

VALIDATE_TICKS = f"""WITH {DECODED_MESSAGES}
SELECT "partition", "offset", reject_reason FROM reasoned"""

REJECT_REASON_COUNTS = f"""WITH {DECODED_MESSAGES}
SELECT reject_reason, count(*) AS n_messages, count(*) / (SELECT count(*) FROM tick_log) AS share
FROM reasoned GROUP BY reject_reason"""

TICK_QUARANTINE = f"""WITH {DECODED_MESSAGES}
SELECT "partition", "offset", key_bytes AS key, value_bytes AS value, reject_reason FROM reasoned WHERE reject_reason IS NOT NULL"""

PRICE_MOVE_REPLAY = f"""WITH {DECODED_MESSAGES}, {_event_difference(600, 60, 'usable', 'timestamp_ms, "partition", "offset"')}
SELECT key, window_start_ms, window_end_ms, difference FROM diff"""

PRICE_MOVE_REPLAY_ARRIVAL = f"""WITH {DECODED_MESSAGES}, {_event_difference(600, 60, 'usable', '"partition", "offset"')}
SELECT key, window_start_ms, window_end_ms, difference FROM diff"""

LATE_MESSAGES = f"""WITH {DECODED_MESSAGES},
m AS (SELECT *, max(timestamp_ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM usable)
SELECT "partition", "offset", key, s AS window_start_ms, s + 600000 AS window_end_ms, s + 600000 > m - 85800000 AS accepted
FROM m, {_starts('timestamp_ms', 600000, 60000)} AS r(s)"""

PRICE_MOVE_REPLAY_WITH_GRACE = f"""WITH {DECODED_MESSAGES},
m AS (SELECT *, max(timestamp_ms) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM usable),
p AS (SELECT m.*, s AS window_start_ms FROM m, {_starts('timestamp_ms', 600000, 60000)} AS r(s) WHERE s + 600000 > m - 85800000),
kept AS (SELECT DISTINCT key, timestamp_ms, "partition", "offset", price FROM p),
win AS (SELECT key, window_start_ms, arg_max(price, (timestamp_ms, "partition", "offset")) AS last_price,
               arg_min(price, (timestamp_ms, "partition", "offset")) AS first_price FROM p GROUP BY key, window_start_ms)
SELECT key, window_start_ms, window_start_ms + 600000 AS window_end_ms,
  CAST(last_price - coalesce((SELECT arg_max(k.price, (k.timestamp_ms, k."partition", k."offset")) FROM kept k
                              WHERE k.key = win.key AND k.timestamp_ms < win.window_start_ms), first_price) AS DECIMAL(38,8)) AS difference
FROM win"""

PRICE_MOVE_REPLAY_DEDUPED = f"""WITH {DECODED_MESSAGES},
once AS (
  SELECT * FROM usable WHERE id IS NULL
  UNION ALL
  SELECT * FROM usable WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key, id ORDER BY "partition", "offset") = 1),
{_event_difference(600, 60, 'once', 'timestamp_ms, "partition", "offset"')}
SELECT key, window_start_ms, window_end_ms, difference FROM diff"""

LARGEST_MOVES = f"""WITH {VALID_TICKS}, {_event_difference(600, 60)}
SELECT key, window_start_ms, window_end_ms, difference,
       row_number() OVER (PARTITION BY key ORDER BY abs(difference) DESC, window_start_ms) AS rank
FROM diff QUALIFY rank <= 5"""

WINDOW_COVERAGE_REPORT = f"""WITH {VALID_TICKS},
o AS (SELECT *, lag(timestamp_ms) OVER (PARTITION BY key ORDER BY timestamp_ms, seq) AS prev_t,
        row_number() OVER (PARTITION BY key ORDER BY timestamp_ms, seq) AS rn FROM valid),
w AS (SELECT o.*, s AS window_start_ms FROM o, {_starts('timestamp_ms', 600000, 60000)} AS r(s)),
win AS (SELECT key, window_start_ms, arg_min(prev_t, rn) AS baseline_t, min(rn) AS first_rn FROM w GROUP BY key, window_start_ms)
SELECT key, count(*) AS n_windows, count(*) FILTER (WHERE first_rn = 1) AS n_cold_windows,
       count(*) FILTER (WHERE baseline_t < window_start_ms - 600000) AS n_stale_windows,
       min(window_start_ms) AS first_window_start_ms, max(window_start_ms) AS last_window_start_ms
FROM win GROUP BY key"""

# The current result table: the greatest batch's values per key and window start.
CURRENT = """cur AS (
  SELECT key, window_start_ms, arg_max(window_end_ms, batch_id) AS window_end_ms, arg_max(difference, batch_id) AS difference
  FROM result_updates GROUP BY key, window_start_ms)"""

UPSERT_RESULTS = f"WITH {CURRENT} SELECT * FROM cur"
COMPACT_RESULTS = UPSERT_RESULTS
RESULTS_AS_OF_BATCH = """SELECT key, window_start_ms, arg_max(window_end_ms, batch_id) AS window_end_ms, arg_max(difference, batch_id) AS difference
FROM result_updates WHERE batch_id <= 2048 GROUP BY key, window_start_ms"""
ORDERED_RESULTS = f"""WITH {CURRENT}
SELECT *, row_number() OVER (ORDER BY key COLLATE "binary", window_start_ms) - 1 AS position FROM cur"""
LOOKUP_WINDOW = f"WITH {CURRENT} SELECT * FROM cur WHERE key = 'zor_usd' AND window_start_ms = 1738542120000"
LOOKUP_WINDOWS_BULK = f"""WITH {CURRENT}
SELECT l.lookup_id, l.key, l.window_start_ms, c.key IS NOT NULL AS found, c.window_end_ms, c.difference
FROM window_lookups l LEFT JOIN cur c ON c.key = l.key AND c.window_start_ms = l.window_start_ms"""
LAST_WINDOW = f"""WITH {CURRENT} SELECT * FROM cur ORDER BY key COLLATE "binary" DESC, window_start_ms DESC LIMIT 1"""
STEADY_WINDOWS = f"""WITH {CURRENT}
SELECT * FROM cur
QUALIFY row_number() OVER (PARTITION BY key ORDER BY window_start_ms) > 10
    AND row_number() OVER (PARTITION BY key ORDER BY window_start_ms) < count(*) OVER (PARTITION BY key) - 10"""

# Stand-in ticks from the shared events table.
EVENT_TICKS = """valid AS (
  SELECT event_type AS key, CAST(event_id AS VARCHAR) AS id, epoch_us(ts) // 1000 AS timestamp_ms,
         upper(event_type) AS ccy, CAST(value AS DECIMAL(27,8)) AS price, event_id AS seq
  FROM events WHERE ts IS NOT NULL AND value IS NOT NULL)"""
DELAYED_EVENT_TICKS = """valid AS (
  SELECT event_type AS key, CAST(event_id AS VARCHAR) AS id, epoch_us(ts) // 1000 AS timestamp_ms,
         upper(event_type) AS ccy, CAST(value AS DECIMAL(27,8)) AS price,
         2 * event_id + CASE WHEN event_id % 7 = 0 THEN 1001 ELSE 0 END AS seq
  FROM events WHERE ts IS NOT NULL AND value IS NOT NULL)"""

EVENT_ORDER = "timestamp_ms, seq, price"
EVENTS_PRICE_DIFFERENCE = f"WITH {EVENT_TICKS}, {_event_difference(600, 60, order=EVENT_ORDER)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
EVENTS_TUMBLING_DIFFERENCE = f"WITH {EVENT_TICKS}, {_event_difference(3600, 3600, order=EVENT_ORDER)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
EVENTS_SIX_HOUR_DIFFERENCE = f"WITH {EVENT_TICKS}, {_event_difference(21600, 3600, order=EVENT_ORDER)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
EVENTS_UNEVEN_DIFFERENCE = f"WITH {EVENT_TICKS}, {_event_difference(10000, 3000, order=EVENT_ORDER)} SELECT key, window_start_ms, window_end_ms, difference FROM diff"
EVENTS_PRICE_DIFFERENCE_ARRIVAL = f"WITH {DELAYED_EVENT_TICKS}, {_arrival_difference(600, 60, order="seq, timestamp_ms, price")} SELECT key, window_start_ms, window_end_ms, difference FROM diff"

SQL_ORACLES: dict[str, str] = {
    "price_difference": PRICE_DIFFERENCE,
    "price_difference_test_settings": PRICE_DIFFERENCE_TEST_SETTINGS,
    "tumbling_difference": TUMBLING_DIFFERENCE,
    "price_difference_uneven_advance": PRICE_DIFFERENCE_UNEVEN_ADVANCE,
    "price_difference_multi_spec": PRICE_DIFFERENCE_MULTI_SPEC,
    "price_difference_range": PRICE_DIFFERENCE_RANGE,
    "price_difference_seeded": PRICE_DIFFERENCE_SEEDED,
    "price_difference_deduped": PRICE_DIFFERENCE_DEDUPED,
    "price_difference_arrival": PRICE_DIFFERENCE_ARRIVAL,
    "price_difference_arrival_deduped": PRICE_DIFFERENCE_ARRIVAL_DEDUPED,
    "window_state": WINDOW_STATE,
    "window_state_arrival": WINDOW_STATE_ARRIVAL,
    "window_baseline": WINDOW_BASELINE,
    "running_difference": RUNNING_DIFFERENCE,
    "running_difference_arrival": RUNNING_DIFFERENCE_ARRIVAL,
    "tick_delta": TICK_DELTA,
    "assign_windows": ASSIGN_WINDOWS,
    "event_time": EVENT_TIME,
    "tick_counts_by_key": TICK_COUNTS_BY_KEY,
    "validate_tick_rows": VALIDATE_TICK_ROWS,
    "drop_redelivered_ticks": DROP_REDELIVERED_TICKS,
    "arrival_event_divergence": ARRIVAL_EVENT_DIVERGENCE,
    "steady_window_report": STEADY_WINDOW_REPORT,
    "tumbling_reconciliation": TUMBLING_RECONCILIATION,
    "late_ticks": LATE_TICKS,
    "late_tick_report": LATE_TICK_REPORT,
    "largest_moves": LARGEST_MOVES,
    "window_coverage_report": WINDOW_COVERAGE_REPORT,
    "upsert_results": UPSERT_RESULTS,
    "compact_results": COMPACT_RESULTS,
    "results_as_of_batch": RESULTS_AS_OF_BATCH,
    "ordered_results": ORDERED_RESULTS,
    "lookup_window": LOOKUP_WINDOW,
    "lookup_windows_bulk": LOOKUP_WINDOWS_BULK,
    "last_window": LAST_WINDOW,
    "steady_windows": STEADY_WINDOWS,
}
