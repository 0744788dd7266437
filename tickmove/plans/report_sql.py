"""What the reports return, as SQL (DuckDB dialect) over the tables registered under their own names."""

from __future__ import annotations

from tickmove.plans.sql_oracles import CURRENT, DECODED_MESSAGES, VALID_TICKS, _event_difference

PRICE_MOVE_HOURLY_SUMMARY = f"""WITH {VALID_TICKS}, {_event_difference(3600, 3600)}
SELECT d.key, d.window_start_ms, d.window_end_ms, d.difference, count(*) AS n_ticks, max(w.price) AS high, min(w.price) AS low
FROM diff d JOIN w USING (key, window_start_ms) GROUP BY ALL"""

PRICE_MOVE_ALERTS = f"""WITH {VALID_TICKS}, {_event_difference(600, 60)},
large AS (SELECT *, sign(difference) AS way FROM diff WHERE difference <> 0 AND abs(difference) * 100 >= abs(baseline)),
opened AS (SELECT *, coalesce(lag(window_start_ms) OVER s <> window_start_ms - 60000, true) AS opens FROM large
           WINDOW s AS (PARTITION BY key, way ORDER BY window_start_ms)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY key, way ORDER BY window_start_ms) AS run FROM opened)
SELECT key, min(window_start_ms) AS start_ms, max(window_end_ms) AS end_ms, count(*) AS n_windows,
       arg_max(difference, abs(difference)) AS peak_difference
FROM numbered GROUP BY key, way, run"""

AUDIT_STORED_RESULTS = f"""WITH {VALID_TICKS}, {_event_difference(600, 60)}, {CURRENT}
SELECT coalesce(c.key, d.key) AS key, coalesce(c.window_start_ms, d.window_start_ms) AS window_start_ms,
  CASE WHEN c.key IS NULL THEN 'missing' WHEN d.key IS NULL THEN 'extra' ELSE 'wrong' END AS status,
  c.window_end_ms AS stored_end_ms, c.difference AS stored_difference, d.difference AS expected_difference
FROM cur c FULL JOIN diff d ON c.key = d.key AND c.window_start_ms = d.window_start_ms
WHERE c.difference IS DISTINCT FROM d.difference OR c.window_end_ms IS DISTINCT FROM d.window_end_ms"""

ARRIVAL_DELAY_REPORT = f"""WITH {DECODED_MESSAGES},
once AS (
  SELECT * FROM usable WHERE id IS NULL
  UNION ALL
  SELECT * FROM usable WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY key, id ORDER BY "partition", "offset") = 1),
delays AS (SELECT key, epoch_us(log_time) // 1000 - timestamp_ms AS delay FROM once),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY delay) AS rank, count(*) OVER (PARTITION BY key) AS n FROM delays)
SELECT key, count(*) AS n_ticks, min(delay) FILTER (WHERE rank * 100 >= n * 50) AS median_ms,
       min(delay) FILTER (WHERE rank * 100 >= n * 99) AS p99_ms, max(delay) AS max_ms
FROM ranked GROUP BY key"""

EXTEND_PRICE_HISTORY = f"""WITH {VALID_TICKS},
closes AS (SELECT key, (timestamp_ms // 60000 + 1) * 60000 AS close_ms, arg_max(price, (timestamp_ms, seq)) AS price FROM valid GROUP BY ALL)
SELECT key, close_ms, price FROM closes
UNION ALL
SELECT DISTINCT key, close_ms, price FROM price_history h
WHERE NOT EXISTS (SELECT 1 FROM closes c WHERE c.key = h.key AND c.close_ms = h.close_ms)"""

CO_MOVING_PAIRS = f"""WITH {VALID_TICKS}, listed AS (SELECT * FROM valid WHERE key IN (SELECT key FROM pairs)),
{_event_difference(3600, 3600, 'listed')},
joint AS (SELECT a.key AS key_a, b.key AS key_b, a.difference::DOUBLE AS x, b.difference::DOUBLE AS y
         FROM diff a JOIN diff b ON a.window_start_ms = b.window_start_ms AND a.key < b.key),
centred AS (SELECT *, x - avg(x) OVER p AS dx, y - avg(y) OVER p AS dy FROM joint WINDOW p AS (PARTITION BY key_a, key_b))
SELECT key_a, key_b, count(*) AS n_hours,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN sum(dx * dy) / sqrt(sum(dx * dx) * sum(dy * dy)) END AS correlation
FROM centred GROUP BY key_a, key_b HAVING count(*) >= 2"""

MARKET_SNAPSHOT = f"""WITH {VALID_TICKS}, seen AS (SELECT *, (timestamp_ms, seq) AS place FROM valid WHERE timestamp_ms < 1739145600000),
last AS (
  SELECT key, max(timestamp_ms) AS last_tick_ms, arg_max(price, place) AS last_price, arg_min(price, place) AS first_price,
    arg_max(price, place) FILTER (WHERE timestamp_ms < 1739145600000 - 600000) AS p10,
    arg_max(price, place) FILTER (WHERE timestamp_ms < 1739145600000 - 3600000) AS p60,
    arg_max(price, place) FILTER (WHERE timestamp_ms < 1739145600000 - 86400000) AS p24 FROM seen GROUP BY key)
SELECT p.ccy, p.key, last_tick_ms, last_price, last_price - coalesce(p10, first_price) AS move_10m,
       last_price - coalesce(p60, first_price) AS move_1h, last_price - coalesce(p24, first_price) AS move_24h
FROM pairs p LEFT JOIN last USING (key)"""

PRICE_AT_TIME = f"""WITH {VALID_TICKS}, ticked AS (
  SELECT lookup_id, arg_max(v.price, (timestamp_ms, seq)) AS price, max(timestamp_ms) AS ms
  FROM window_lookups l JOIN valid v ON v.key = l.key AND timestamp_ms < window_start_ms GROUP BY lookup_id),
closed AS (
  SELECT lookup_id, arg_max(h.price, close_ms) AS price, max(close_ms) AS ms
  FROM window_lookups l JOIN price_history h ON h.key = l.key AND close_ms < window_start_ms AND h.price IS NOT NULL GROUP BY lookup_id)
SELECT l.lookup_id, l.key, l.window_start_ms, coalesce(t.price, c.price) AS price, coalesce(t.ms, c.ms) AS price_ms,
       CASE WHEN t.ms IS NOT NULL THEN 'tick' WHEN c.ms IS NOT NULL THEN 'history' END AS source
FROM window_lookups l LEFT JOIN ticked t USING (lookup_id) LEFT JOIN closed c USING (lookup_id)"""

RESULT_REVISIONS = f"""WITH {CURRENT}, once AS (SELECT DISTINCT key, window_start_ms, batch_id, difference FROM result_updates),
errors AS (SELECT o.key, window_start_ms, count(*) AS n, max(abs(o.difference - c.difference)) AS error
           FROM once o JOIN cur c USING (key, window_start_ms) GROUP BY o.key, window_start_ms)
SELECT key, count(*) AS n_windows, sum(n)::BIGINT AS n_updates, count(*) FILTER (WHERE error > 0) AS n_revised, max(error) AS max_error
FROM errors GROUP BY key"""

MISFILED_TICKS = f"""WITH {VALID_TICKS}
SELECT v.key, v.ccy, p.key AS listed_key, count(*) AS n_ticks, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM valid v JOIN pairs p ON p.ccy = v.ccy AND p.key <> v.key GROUP BY ALL"""

ARCHIVE_OLD_TICKS = f"""WITH {VALID_TICKS},
needed AS (SELECT arg_max(seq, (timestamp_ms, seq)) AS seq FROM valid WHERE timestamp_ms < 1738886400000 GROUP BY key)
SELECT DISTINCT key, id, timestamp_ms, ccy, price, seq FROM ticks
WHERE timestamp_ms IS NULL OR timestamp_ms >= 1738886400000 OR seq IN (SELECT seq FROM needed)"""

REPORT_SQL: dict[str, str] = {
    "price_move_hourly_summary": PRICE_MOVE_HOURLY_SUMMARY,
    "price_move_alerts": PRICE_MOVE_ALERTS,
    "audit_stored_results": AUDIT_STORED_RESULTS,
    "arrival_delay_report": ARRIVAL_DELAY_REPORT,
    "extend_price_history": EXTEND_PRICE_HISTORY,
    "co_moving_pairs": CO_MOVING_PAIRS,
    "market_snapshot": MARKET_SNAPSHOT,
    "price_at_time": PRICE_AT_TIME,
    "result_revisions": RESULT_REVISIONS,
    "misfiled_ticks": MISFILED_TICKS,
    "archive_old_ticks": ARCHIVE_OLD_TICKS,
}
