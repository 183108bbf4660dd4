"""DuckDB SQL stating what several jobs return, over tables registered as views
under their names (``log_lines``, ``containers``, ``legacy_exports``, ...).

The statements are written from the job descriptions, independently of the
Spark code, and serve as its test oracle.
"""

from __future__ import annotations

# Characters U+0001 to U+0020, trimmed from lines and fields.
_WS = " || ".join(f"chr({i})" for i in range(1, 33))

_GRAMMAR = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) ([^ ]*) \[(.*)\] ([^ ]*): (.*)$"
_THREAD = r"(?s)\[(.*)\](.*)"
_FREED = r"^([^ :]+):[^ ]* freed by .* in ([^ ]+)"
_LAST_URL = r"^(?:[\s\S]* )?url=([^ ]*)"
_HOST = r"^[A-Za-z0-9+.\-]+://(?:[^/?#@]*@)?(\[[^\]]*\]|[^:/?#]*)"

# Parsed records of any relation ``lines`` with the log line columns.
RECORDS_CTE = f"""
_stripped AS (
  SELECT *, regexp_replace(machine, '_[^_]*$', '') AS norm_machine, trim(line, {_WS}) AS s FROM lines),
_groups AS (
  SELECT *, CASE WHEN regexp_matches(s, '{_GRAMMAR}') THEN [
      regexp_extract(s, '{_GRAMMAR}', 1), regexp_extract(s, '{_GRAMMAR}', 2), regexp_extract(s, '{_GRAMMAR}', 3),
      regexp_extract(s, '{_GRAMMAR}', 4), regexp_extract(s, '{_GRAMMAR}', 5)] END AS g FROM _stripped),
_fields AS (
  SELECT *, trim(g[1], {_WS}) AS time_text, trim(g[2], {_WS}) AS level, trim(g[3], {_WS}) AS thread,
         trim(g[4], {_WS}) AS logger, trim(g[5], {_WS}) AS message FROM _groups),
records AS (
  SELECT *, epoch_ms(try_strptime(time_text, '%Y-%m-%d %H:%M:%S,%g')) AS ts_ms,
    CASE WHEN regexp_matches(thread, '{_THREAD}') THEN regexp_extract(thread, '{_THREAD}', 1) END AS vertex,
    CASE WHEN regexp_matches(thread, '{_THREAD}') THEN trim(regexp_extract(thread, '{_THREAD}', 2), {_WS}) END
      AS thread_id
  FROM _fields)"""

_E2E_CTE = f"""
e2e AS (
  SELECT application, container, norm_machine AS src, ts_ms, vertex, thread_id,
    CASE WHEN regexp_matches(message, '{_FREED}') THEN regexp_extract(message, '{_FREED}', 1) END AS dest,
    CASE WHEN regexp_matches(message, '{_FREED}')
          AND regexp_full_match(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', ''), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', '') AS BIGINT) END AS time_ms
  FROM records WHERE contains(line, 'freed'))"""

_MAPPING_CTE = """
mapping AS (
  SELECT CAST(row_number() OVER (ORDER BY machine) AS INTEGER) AS id, machine
  FROM (SELECT DISTINCT regexp_replace(machine, '_[^_]*$', '') AS machine FROM log_lines
        WHERE machine IS NOT NULL))"""


def _metric(key: str) -> str:
    pieces = f"list_transform(string_split(message, ','), lambda p: trim(p, {_WS}))"
    hit = (f"list_filter({pieces}, lambda p: len(string_split(p, '=')) = 2 "
           f"AND lower(string_split(p, '=')[1]) = '{key.lower()}' AND trim(string_split(p, '=')[2], {_WS}) <> '')[1]")
    return f"trim(string_split({hit}, '=')[2], {_WS})"


def _int(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


PARSE_LOG_RECORDS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines), {RECORDS_CTE}
SELECT application, norm_machine AS machine, container, log_file, line_no, ts_ms, level, thread, logger, message,
       vertex, thread_id FROM records"""

EXTRACT_END_TO_END_TIMINGS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE}
SELECT * FROM e2e"""

EXTRACT_FETCH_REQUESTS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'for url')), {RECORDS_CTE},
req AS (SELECT *, CASE WHEN regexp_matches(message, '{_LAST_URL}') THEN regexp_extract(message, '{_LAST_URL}', 1) END
          AS url FROM records)
SELECT application, container, norm_machine AS src, ts_ms, vertex, thread_id,
  CASE WHEN regexp_matches(url, '{_HOST}') THEN regexp_extract(url, '{_HOST}', 1) END AS dest, url FROM req"""

EXTRACT_FETCH_COMPLETIONS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'Completed') AND (contains(line, 'CompressedSize')
   OR contains(line, 'EndTime') OR contains(line, 'TimeTaken') OR contains(line, 'Rate'))), {RECORDS_CTE},
m AS (SELECT *, {_metric('CompressedSize')} AS cs, {_metric('EndTime')} AS et, {_metric('TimeTaken')} AS tt,
        {_metric('Rate')} AS rate FROM records)
SELECT application, container, norm_machine AS src, ts_ms, vertex, thread_id, {_int('cs')} AS compressed_size,
  {_int('et')} AS end_time, {_int('tt')} AS time_taken, rate FROM m"""

NUMBER_MACHINES_SQL = f"""WITH {_MAPPING_CTE} SELECT id, machine FROM mapping"""

PLOT_TIMINGS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE}, {_MAPPING_CTE}
SELECT DISTINCT s.id AS src_id, e2e.ts_ms, e2e.vertex, e2e.thread_id, d.id AS dest_id, e2e.time_ms
FROM e2e JOIN mapping s ON e2e.src = s.machine JOIN mapping d ON e2e.dest = d.machine"""

SLOWEST_LINKS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE}
SELECT src, dest, count(*) AS transfers, sum(time_ms) AS total_ms, sum(time_ms) / count(*) AS mean_ms,
       max(time_ms) AS max_ms
FROM e2e WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL GROUP BY src, dest"""

LOG_LEVEL_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines), {RECORDS_CTE}
SELECT application, norm_machine AS machine, level, count(*) AS lines FROM records GROUP BY ALL"""

SHUFFLE_TIME_DECILES_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
v AS (SELECT time_ms, row_number() OVER (ORDER BY time_ms) AS r, count(*) OVER () AS n FROM e2e
      WHERE time_ms IS NOT NULL),
d AS (SELECT range::INTEGER AS decile FROM range(11))
SELECT d.decile,
  (SELECT (max(CASE WHEN r = greatest(1, (n * d.decile + 9) // 10) THEN time_ms END)
         + max(CASE WHEN r = least(n, (n * d.decile) // 10 + 1) THEN time_ms END)) / 2.0 FROM v) AS value
FROM d"""

CONTAINER_LOG_VOLUME_SQL = """
SELECT application, container, log_file, count(*) AS lines,
  count(*) FILTER (WHERE line IS NULL OR line = '') AS blank_lines,
  coalesce(sum(octet_length(encode(line))), 0) AS bytes, coalesce(max(octet_length(encode(line))), 0) AS max_line_bytes
FROM (SELECT DISTINCT * FROM log_lines) WHERE container IS NOT NULL GROUP BY ALL"""

CONTAINERS_WITHOUT_LOGS_SQL = """
SELECT container_id, application, node_id, exit_status FROM containers
WHERE container_id NOT IN (SELECT container FROM log_lines WHERE container IS NOT NULL)"""

LOAD_LEGACY_END_TO_END_SQL = """
WITH rows AS (
  SELECT export_path, line_no, string_split(regexp_replace(text, '\\r$', ''), ',') AS f FROM legacy_exports
  WHERE list_contains(string_split(export_path, '/'), 'end_to_end_result.csv')
    AND regexp_replace(text, '\\r$', '') <> '')
SELECT export_path, line_no, nullif(f[1], '') AS src,
  CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms,
  nullif(f[3], '') AS vertex, nullif(f[4], '') AS thread_id, nullif(f[5], '') AS dest,
  CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS time_ms
FROM rows"""

_REFERENCE_SQL_BASE = {
    "slowest_links": SLOWEST_LINKS_SQL,
    "log_level_counts": LOG_LEVEL_COUNTS_SQL,
    "container_log_volume": CONTAINER_LOG_VOLUME_SQL,
    "containers_without_logs": CONTAINERS_WITHOUT_LOGS_SQL,
    "load_legacy_end_to_end": LOAD_LEGACY_END_TO_END_SQL,
}

# ---------------------------------------------------------------------------
# Statements over distinct rows of the log table.

_DISTINCT = "lines AS (SELECT DISTINCT * FROM log_lines)"

DEDUPE_LOG_LINES_SQL = "SELECT DISTINCT * FROM log_lines"

DISCOVER_MACHINES_SQL = """
SELECT DISTINCT regexp_replace(machine, '_[^_]*$', '') AS machine FROM log_lines WHERE machine IS NOT NULL"""

APPLICATION_LOG_SUMMARY_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE}
SELECT application, count(*) AS lines, count(level) AS parsed_lines,
  count(*) FILTER (WHERE level = 'ERROR') AS error_lines, count(*) FILTER (WHERE level = 'WARN') AS warn_lines,
  count(DISTINCT norm_machine) AS machines, count(DISTINCT container) AS containers,
  min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, max(received_at) AS last_received_at
FROM records GROUP BY application"""

CONTAINER_LIFECYCLE_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
s AS (SELECT container, count(*) AS n, count(*) FILTER (WHERE level = 'ERROR') AS e, min(ts_ms) AS f,
             max(ts_ms) AS l FROM records WHERE container IS NOT NULL GROUP BY container)
SELECT c.container_id, c.application, c.node_id, c.exit_status,
  epoch_ms(c.finished_at) - epoch_ms(c.allocated_at) AS alive_ms, coalesce(s.n, 0) AS lines,
  coalesce(s.e, 0) AS error_lines, s.f AS first_log_ms, s.l AS last_log_ms
FROM containers c LEFT JOIN s ON s.container = c.container_id"""

LOGS_WITHOUT_CONTAINER_RECORD_SQL = """
SELECT application, container, min(regexp_replace(machine, '_[^_]*$', '')) AS machine, count(*) AS lines
FROM (SELECT DISTINCT * FROM log_lines)
WHERE container IS NOT NULL AND container NOT IN (SELECT container_id FROM containers)
GROUP BY application, container"""

_CID = "^container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)$"

AM_RESTARTS_SQL = f"""
WITH ids AS (SELECT container_id AS id FROM containers UNION SELECT container FROM log_lines
             WHERE container IS NOT NULL),
m AS (SELECT id, 'application_' || regexp_extract(id, '{_CID}', 1) || '_' || regexp_extract(id, '{_CID}', 2) AS app,
             CAST(regexp_extract(id, '{_CID}', 3) AS HUGEINT) AS att
      FROM ids WHERE regexp_full_match(id, '{_CID}') AND regexp_extract(id, '{_CID}', 4) = '000001')
SELECT app AS application, CAST(count(DISTINCT att) AS INTEGER) AS am_attempts,
       (list(id ORDER BY att DESC, id DESC))[1] AS last_am_container
FROM m GROUP BY app HAVING count(DISTINCT att) >= 2"""

FIRST_ERROR_PER_CONTAINER_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
e AS (SELECT *, row_number() OVER (PARTITION BY application, container ORDER BY ts_ms, log_file, line_no) AS r
      FROM records WHERE level = 'ERROR' AND container IS NOT NULL AND ts_ms IS NOT NULL)
SELECT application, container, norm_machine AS machine, log_file, line_no, ts_ms, logger, message FROM e WHERE r = 1"""


def _resolve_cte(names: str) -> str:
    """Best inventory row per name of relation ``names(name)``: host, then fqdn, then ip; latest added."""
    return f"""
_cand AS (
  SELECT n.name, h.host_id, trim(h.host, {_WS}) AS host, h.rack, 1 AS pref, h.added_at FROM {names} n
    JOIN cluster_hosts h ON trim(h.host, {_WS}) = n.name
  UNION ALL SELECT n.name, h.host_id, trim(h.host, {_WS}), h.rack, 2, h.added_at FROM {names} n
    JOIN cluster_hosts h ON lower(h.fqdn) = lower(n.name)
  UNION ALL SELECT n.name, h.host_id, trim(h.host, {_WS}), h.rack, 3, h.added_at FROM {names} n
    JOIN cluster_hosts h ON h.ip = n.name),
resolved AS (
  SELECT name, (list(host ORDER BY pref, added_at DESC, host_id DESC))[1] AS host,
    (list(host_id ORDER BY pref, added_at DESC, host_id DESC))[1] AS host_id,
    (list(rack ORDER BY pref, added_at DESC, host_id DESC))[1] AS rack,
    (list(pref ORDER BY pref, added_at DESC, host_id DESC))[1] AS pref
  FROM _cand GROUP BY name),
racks AS (
  SELECT n.name, CASE WHEN r.name IS NULL THEN 'unresolved' WHEN r.rack IS NULL THEN 'unknown' ELSE r.rack END
    AS rack FROM {names} n LEFT JOIN resolved r ON r.name = n.name)"""


MACHINE_ERROR_RATES_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
m AS (SELECT norm_machine AS machine, count(*) AS lines, count(*) FILTER (WHERE level = 'ERROR') AS error_lines
      FROM records GROUP BY 1),
names AS (SELECT machine AS name FROM m), {_resolve_cte("names")}
SELECT m.machine, racks.rack, lines, error_lines, 1000.0 * error_lines / lines AS errors_per_1000
FROM m JOIN racks ON racks.name = m.machine"""

_LAGS = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
l AS (SELECT application, container, norm_machine AS machine, epoch_ms(received_at) - ts_ms AS lag FROM records
      WHERE ts_ms IS NOT NULL)"""

INGEST_LAG_REPORT_SQL = _LAGS + """,
r AS (SELECT machine, lag, row_number() OVER (PARTITION BY machine ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY machine) AS n FROM l)
SELECT machine, max(n) AS lines, max(lag) FILTER (WHERE rn = greatest(1, (n * 50 + 99) // 100)) AS p50_lag_ms,
  max(lag) FILTER (WHERE rn = greatest(1, (n * 99 + 99) // 100)) AS p99_lag_ms, max(lag) AS max_lag_ms,
  count(*) FILTER (WHERE lag > 3600000) AS late_lines
FROM r GROUP BY machine"""

LATE_CONTAINERS_SQL = _LAGS + """
SELECT application, container, count(*) FILTER (WHERE lag > 3600000) AS late_lines, count(*) AS lines,
  max(lag) AS max_lag_ms
FROM l WHERE container IS NOT NULL GROUP BY application, container HAVING count(*) FILTER (WHERE lag > 3600000) > 0"""

FETCH_FAILURES_BY_LINK_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE}
SELECT application, norm_machine AS src, regexp_extract(message, '^Failed to connect to ([^:, ]*)', 1) AS dest,
  count(*) AS failures, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM records WHERE level = 'WARN' AND starts_with(message, 'Failed to connect to ') GROUP BY ALL"""

LOG_MESSAGE_TEMPLATES_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE}
SELECT logger, level, regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS lines,
  count(DISTINCT application) AS applications, min(message) AS example
FROM records WHERE level IS NOT NULL GROUP BY ALL"""

TAIL_CONTAINER_LOGS_SQL = """
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE container IS NOT NULL),
r AS (SELECT *, dense_rank() OVER (PARTITION BY application, container, log_file ORDER BY line_no DESC) AS dr FROM d)
SELECT application, container, log_file, line_no, line FROM r WHERE dr <= 20"""

GREP_WITH_CONTEXT_SQL = """
WITH d AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE container IS NOT NULL),
m AS (SELECT DISTINCT application, container, log_file, line_no FROM d WHERE regexp_matches(line, 'ERROR|Exception'))
SELECT d.application, d.container, d.log_file, d.line_no, d.line,
  coalesce(regexp_matches(d.line, 'ERROR|Exception'), false) AS is_match
FROM d WHERE EXISTS (SELECT 1 FROM m WHERE m.application = d.application AND m.container = d.container
  AND m.log_file = d.log_file AND d.line_no BETWEEN m.line_no - 2 AND m.line_no + 2)"""

EXCEPTION_EVENTS_SQL = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE container IS NOT NULL), {RECORDS_CTE},
t AS (SELECT *, (level IS NULL AND s IS NOT NULL AND s <> '' AND NOT regexp_matches(s, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))
        AS cont, coalesce(level IN ('WARN', 'ERROR'), false) AS head,
        row_number() OVER (PARTITION BY application, container, log_file ORDER BY line_no, line, received_at) AS rn
      FROM records),
a AS (SELECT *, max(CASE WHEN NOT cont THEN rn END) OVER (PARTITION BY application, container, log_file ORDER BY rn
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS anchor FROM t),
c AS (SELECT a.application, a.container, a.log_file, a.anchor, a.rn, a.s FROM a
      JOIN t h ON h.application = a.application AND h.container = a.container AND h.log_file = a.log_file
       AND h.rn = a.anchor AND h.head WHERE a.cont),
agg AS (SELECT application, container, log_file, anchor, split_part(arg_min(s, rn), ':', 1) AS exception,
          CAST(count(*) FILTER (WHERE starts_with(s, 'at ')) AS INTEGER) AS frames,
          CAST(count(*) AS INTEGER) AS lines FROM c GROUP BY ALL)
SELECT t.application, t.container, t.norm_machine AS machine, t.log_file, t.line_no, t.ts_ms, t.level, t.logger,
  t.message, agg.exception, agg.frames, agg.lines
FROM t JOIN agg ON agg.application = t.application AND agg.container = t.container AND agg.log_file = t.log_file
 AND agg.anchor = t.rn"""

# ---------------------------------------------------------------------------
# Per-fetch statements: completions and requests of a relation ``lines``.

_FETCH_CTES = f"""
{RECORDS_CTE},
completions AS (
  SELECT application, container, norm_machine AS src, ts_ms, vertex, thread_id, message,
    {_int(_metric('CompressedSize'))} AS compressed_size, {_int(_metric('EndTime'))} AS end_time,
    {_int(_metric('TimeTaken'))} AS time_taken, {_metric('Rate')} AS rate
  FROM records WHERE contains(line, 'Completed') AND (contains(line, 'CompressedSize') OR contains(line, 'EndTime')
    OR contains(line, 'TimeTaken') OR contains(line, 'Rate'))),
requests AS (
  SELECT application, container, norm_machine AS src, ts_ms, vertex, thread_id,
    CASE WHEN regexp_matches(message, '{_LAST_URL}') THEN regexp_extract(message, '{_LAST_URL}', 1) END AS url
  FROM records WHERE contains(line, 'for url')),
requests2 AS (SELECT *, CASE WHEN regexp_matches(url, '{_HOST}') THEN regexp_extract(url, '{_HOST}', 1) END AS dest
  FROM requests),
req_latest AS (
  SELECT application, container, src, vertex, thread_id, ts_ms, max(dest) AS dest FROM requests2
  WHERE application IS NOT NULL AND container IS NOT NULL AND src IS NOT NULL AND vertex IS NOT NULL
    AND thread_id IS NOT NULL AND ts_ms IS NOT NULL AND dest IS NOT NULL GROUP BY ALL),
attributed AS (
  SELECT c.*, r.dest, r.ts_ms AS request_ts_ms FROM completions c ASOF LEFT JOIN req_latest r
    ON c.application = r.application AND c.container = r.container AND c.src = r.src AND c.vertex = r.vertex
   AND c.thread_id = r.thread_id AND c.ts_ms >= r.ts_ms)"""

_FETCH_LINES = """lines AS (SELECT * FROM log_lines WHERE contains(line, 'for url') OR contains(line, 'Completed'))"""
_FETCH_DISTINCT = ("lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) "
                   "WHERE contains(line, 'for url') OR contains(line, 'Completed'))")

ATTEMPT_TIMINGS_SQL = f"""
WITH {_FETCH_LINES}, {_FETCH_CTES}
SELECT application, container, ts_ms, vertex, thread_id, src, dest, time_taken, rate, compressed_size FROM attributed"""

ATTEMPT_PAIRS_SQL = f"""
WITH {_FETCH_LINES}, {_FETCH_CTES}
SELECT c.ts_ms, c.vertex, c.thread_id, c.src, r.dest, c.time_taken, c.rate, c.compressed_size
FROM completions c JOIN requests2 r ON c.vertex = r.vertex AND c.thread_id = r.thread_id AND c.src = r.src"""

FETCH_WAIT_TIMES_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES}
SELECT application, container, src, dest, vertex, thread_id, ts_ms, request_ts_ms, ts_ms - request_ts_ms AS wait_ms,
  time_taken FROM attributed WHERE dest IS NOT NULL"""

FETCH_THROUGHPUT_BY_LINK_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES}
SELECT src, dest, count(*) AS fetches, sum(compressed_size) AS bytes, sum(time_taken) AS busy_ms,
  (sum(compressed_size) / 1048576.0) / (sum(time_taken) / 1000.0) AS mb_per_s
FROM attributed WHERE dest IS NOT NULL AND compressed_size IS NOT NULL AND time_taken > 0 GROUP BY src, dest"""

FETCH_TIME_MODEL_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES},
p AS (SELECT dest, compressed_size / 1048576.0 AS x, CAST(time_taken AS DOUBLE) AS y FROM attributed
      WHERE dest IS NOT NULL AND compressed_size IS NOT NULL AND time_taken > 0),
g AS (SELECT dest, count(*) AS n, avg(y) AS my, min(x) = max(x) AS xc, min(y) = max(y) AS yc,
        regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS r2 FROM p GROUP BY dest)
SELECT dest, n AS rows, CASE WHEN n < 2 OR xc THEN my ELSE a END AS intercept_ms,
  CASE WHEN n < 2 OR xc THEN NULL ELSE b END AS ms_per_mb,
  CASE WHEN n < 2 OR xc OR yc THEN NULL ELSE r2 END AS r2
FROM g"""

VERTEX_SHUFFLE_SUMMARY_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES}
SELECT application, vertex, count(*) AS fetches, coalesce(sum(compressed_size), 0) AS bytes,
  coalesce(sum(time_taken), 0) AS busy_ms, max(time_taken) AS max_time_taken, count(DISTINCT dest) AS sources,
  count(DISTINCT src) AS readers
FROM attributed WHERE vertex IS NOT NULL GROUP BY application, vertex"""

FETCH_SIZE_HISTOGRAM_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES}
SELECT application, CAST(CASE WHEN compressed_size = 0 THEN 0 ELSE length(bin(compressed_size)) END AS INTEGER)
  AS bucket, count(*) AS fetches, sum(compressed_size) AS bytes
FROM completions WHERE compressed_size >= 0 GROUP BY ALL"""

REQUESTED_MAP_ATTEMPTS_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES},
m AS (SELECT *, list_filter(string_split(regexp_extract(url, '[?&]map=([^&]*)', 1), ','), lambda p: p <> '') AS l
      FROM requests2 WHERE url IS NOT NULL AND regexp_matches(url, '[?&]map='))
SELECT application, container, src, ts_ms, vertex, thread_id, dest, unnest(l) AS attempt,
  CAST(generate_subscripts(l, 1) AS INTEGER) AS position FROM m"""

_ATTEMPT = "CASE WHEN contains(message, 'Completed fetch for attempt: ') THEN " \
           "regexp_extract(message, 'Completed fetch for attempt: ([^ ]*)', 1) END"

UNFULFILLED_FETCH_REQUESTS_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES},
m AS (SELECT *, list_filter(string_split(regexp_extract(url, '[?&]map=([^&]*)', 1), ','), lambda p: p <> '') AS l
      FROM requests2 WHERE url IS NOT NULL AND regexp_matches(url, '[?&]map=') AND container IS NOT NULL),
asked AS (SELECT application, container, ts_ms, unnest(l) AS attempt FROM m),
done AS (SELECT DISTINCT application, container, {_ATTEMPT} AS attempt FROM completions)
SELECT a.application, a.container, a.attempt, count(*) AS requests, min(a.ts_ms) AS first_request_ms FROM asked a
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.application = a.application AND d.container = a.container
                  AND d.attempt = a.attempt)
GROUP BY ALL"""

REPEATED_FETCH_COMPLETIONS_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES},
c AS (SELECT *, {_ATTEMPT} AS attempt FROM completions WHERE container IS NOT NULL)
SELECT application, container, attempt, count(*) AS completions, coalesce(sum(compressed_size), 0) AS bytes
FROM c WHERE attempt IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""


REFERENCE_SQL = {
    **_REFERENCE_SQL_BASE,
    "application_log_summary": APPLICATION_LOG_SUMMARY_SQL,
    "container_lifecycle": CONTAINER_LIFECYCLE_SQL,
    "logs_without_container_record": LOGS_WITHOUT_CONTAINER_RECORD_SQL,
    "am_restarts": AM_RESTARTS_SQL,
    "first_error_per_container": FIRST_ERROR_PER_CONTAINER_SQL,
    "machine_error_rates": MACHINE_ERROR_RATES_SQL,
    "ingest_lag_report": INGEST_LAG_REPORT_SQL,
    "late_containers": LATE_CONTAINERS_SQL,
    "fetch_failures_by_link": FETCH_FAILURES_BY_LINK_SQL,
}

# ---------------------------------------------------------------------------
# Links, plotting variants, legacy exports and applications.

_LINKS = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
links AS (SELECT * FROM e2e WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL)"""

HOST_SHUFFLE_PROFILE_SQL = _LINKS + """,
hosts AS (SELECT src AS host FROM links UNION SELECT dest FROM links)
SELECT h.host, (SELECT count(*) FROM links WHERE src = h.host) AS as_src_transfers,
  (SELECT avg(time_ms) FROM links WHERE src = h.host) AS as_src_mean_ms,
  (SELECT count(*) FROM links WHERE dest = h.host) AS as_dest_transfers,
  (SELECT avg(time_ms) FROM links WHERE dest = h.host) AS as_dest_mean_ms
FROM hosts h"""

SHUFFLE_TIME_BY_HOUR_SQL = _LINKS + """
SELECT application, (ts_ms // 3600000) * 3600000 AS hour_start_ms, count(*) AS transfers, avg(time_ms) AS mean_ms,
  max(time_ms) AS max_ms FROM links WHERE ts_ms IS NOT NULL GROUP BY ALL"""

TOP_SLOWEST_FETCHES_PER_APPLICATION_SQL = _LINKS + """,
r AS (SELECT *, rank() OVER (PARTITION BY application ORDER BY time_ms DESC) AS rk FROM links)
SELECT application, CAST(rk AS INTEGER) AS rank, src, dest, vertex, thread_id, ts_ms, time_ms FROM r WHERE rk <= 10"""

LINK_ANOMALY_FLAGS_SQL = _LINKS + """,
m AS (SELECT application, src, dest, count(*) AS transfers, avg(time_ms) AS mean_ms FROM links GROUP BY ALL),
med AS (SELECT application, quantile_cont(mean_ms, 0.5) AS mm FROM m GROUP BY application),
dev AS (SELECT m.*, med.mm, abs(m.mean_ms - med.mm) AS d FROM m JOIN med USING (application)),
mad AS (SELECT application, quantile_cont(d, 0.5) AS mad FROM dev GROUP BY application)
SELECT application, src, dest, transfers, mean_ms,
  CASE WHEN mad <> 0 THEN (mean_ms - mm) / (1.4826 * mad) END AS z,
  coalesce(CASE WHEN mad <> 0 THEN (mean_ms - mm) / (1.4826 * mad) END > 3.5, false) AS anomalous
FROM dev JOIN mad USING (application)"""

RACK_SHUFFLE_MATRIX_SQL = _LINKS + f""",
names AS (SELECT src AS name FROM links UNION SELECT dest FROM links), {_resolve_cte("names")}
SELECT s.rack AS src_rack, d.rack AS dest_rack, count(*) AS transfers, avg(time_ms) AS mean_ms, max(time_ms) AS max_ms
FROM links JOIN racks s ON s.name = links.src JOIN racks d ON d.name = links.dest GROUP BY ALL"""

RESOLVE_HOST_ALIASES_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'for url') OR contains(line, 'freed')), {RECORDS_CTE},
e2e AS (SELECT CASE WHEN regexp_matches(message, '{_FREED}') THEN regexp_extract(message, '{_FREED}', 1) END AS dest
        FROM records WHERE contains(line, 'freed')),
req AS (SELECT CASE WHEN regexp_matches(message, '{_LAST_URL}') THEN regexp_extract(message, '{_LAST_URL}', 1) END
          AS url FROM records WHERE contains(line, 'for url')),
names AS (
  SELECT dest AS name FROM e2e WHERE dest IS NOT NULL
  UNION SELECT regexp_extract(url, '{_HOST}', 1) FROM req WHERE regexp_matches(url, '{_HOST}')
  UNION SELECT regexp_replace(machine, '_[^_]*$', '') FROM log_lines WHERE machine IS NOT NULL),
{_resolve_cte("names")}
SELECT n.name, r.host, r.host_id, r.rack,
  CASE r.pref WHEN 1 THEN 'host' WHEN 2 THEN 'fqdn' WHEN 3 THEN 'ip' END AS matched_by
FROM names n LEFT JOIN resolved r ON r.name = n.name"""

UNMAPPED_DESTINATIONS_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE}, {_MAPPING_CTE}
SELECT dest, count(*) AS transfers, count(time_ms) AS timed FROM e2e
WHERE dest IS NOT NULL AND dest NOT IN (SELECT machine FROM mapping) GROUP BY dest"""

SHUFFLE_TIME_DECILES_BY_APPLICATION_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
v AS (SELECT application, time_ms, row_number() OVER (PARTITION BY application ORDER BY time_ms) AS r,
        count(*) OVER (PARTITION BY application) AS n FROM e2e WHERE time_ms IS NOT NULL),
d AS (SELECT range::INTEGER AS decile FROM range(11))
SELECT v.application, d.decile,
  (max(CASE WHEN r = greatest(1, (n * d.decile + 9) // 10) THEN time_ms END)
   + max(CASE WHEN r = least(n, (n * d.decile) // 10 + 1) THEN time_ms END)) / 2.0 AS value
FROM v, d GROUP BY v.application, d.decile"""

PLOT_TIMINGS_BY_APPLICATION_SQL = f"""
WITH lines AS (SELECT * FROM log_lines WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
mapping AS (SELECT application, CAST(row_number() OVER (PARTITION BY application ORDER BY machine) AS INTEGER) AS id,
              machine FROM (SELECT DISTINCT application, regexp_replace(machine, '_[^_]*$', '') AS machine
                            FROM log_lines WHERE machine IS NOT NULL))
SELECT DISTINCT e2e.application, s.id AS src_id, e2e.ts_ms, e2e.vertex, e2e.thread_id, d.id AS dest_id, e2e.time_ms
FROM e2e JOIN mapping s ON s.application = e2e.application AND e2e.src = s.machine
JOIN mapping d ON d.application = e2e.application AND e2e.dest = d.machine"""

SLOWEST_TRANSFERS_TOP_N_SQL = f"""
WITH p AS ({PLOT_TIMINGS_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY time_ms DESC NULLS LAST, src_id ASC NULLS LAST, ts_ms ASC NULLS LAST,
        vertex ASC NULLS LAST, thread_id ASC NULLS LAST, dest_id ASC NULLS LAST) AS position FROM p)
SELECT CAST(position AS INTEGER) AS position, src_id, ts_ms, vertex, thread_id, dest_id, time_ms FROM o
WHERE position <= 100"""


def _legacy(kind: str, names: list[str], ints: list[int]) -> str:
    cols = []
    for i, n in enumerate(names, start=1):
        cols.append(f"CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS BIGINT) END AS {n}"
                    if i in ints else f"nullif(f[{i}], '') AS {n}")
    return f"""
WITH rows AS (
  SELECT export_path, line_no, string_split(regexp_replace(text, '\\r$', ''), ',') AS f FROM legacy_exports
  WHERE list_contains(string_split(export_path, '/'), '{kind}') AND regexp_replace(text, '\\r$', '') <> '')
SELECT export_path, line_no, {', '.join(cols)} FROM rows"""


LOAD_LEGACY_ATTEMPT_INFO_SQL = _legacy(
    "rate.csv", ["src", "ts_ms", "vertex", "thread_id", "compressed_size", "end_time", "time_taken", "rate"], [2, 5, 6, 7])
LOAD_LEGACY_REQUESTS_SQL = _legacy("srcToAttempt.csv", ["src", "ts_ms", "vertex", "thread_id", "dest", "url"], [2])

QUARANTINE_LEGACY_EXPORTS_SQL = """
WITH k AS (
  SELECT export_path, line_no, regexp_replace(text, '\\r$', '') AS t,
    list_filter(string_split(export_path, '/'), lambda p: suffix(p, '.csv')) AS kinds FROM legacy_exports),
r AS (SELECT *, CASE WHEN len(kinds) > 0 THEN kinds[len(kinds)] END AS kind, string_split(t, ',') AS f FROM k),
spec AS (SELECT * FROM (VALUES ('machine_mapping.csv', 2, [1]), ('rate.csv', 8, [2, 5, 6, 7]),
           ('srcToAttempt.csv', 6, [2]), ('end_to_end_result.csv', 6, [2, 6]),
           ('end_to_end_result_for_plotting.csv', 6, [1, 2, 5, 6])) AS s(kind, n, ints)),
c AS (SELECT r.*, spec.n, spec.ints FROM r LEFT JOIN spec USING (kind)),
reasons AS (
  SELECT export_path, line_no, kind, CASE
    WHEN n IS NULL THEN 'unknown_kind'
    WHEN t = '' THEN 'empty'
    WHEN len(f) <> n THEN 'field_count'
    WHEN list_contains(f, '') THEN 'missing_value'
    WHEN len(list_filter(ints, lambda i: NOT regexp_full_match(f[i], '-?[0-9]+'))) > 0 THEN 'bad_number' END AS reason
  FROM c)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

LINK_REGRESSION_VS_LEGACY_SQL = _LINKS + """,
legacy_rows AS (""" + _legacy("end_to_end_result.csv", ["src", "ts_ms", "vertex", "thread_id", "dest", "time_ms"],
                              [2, 6]).replace("WITH rows AS", "WITH rows2 AS").replace("FROM rows", "FROM rows2") + """),
l AS (SELECT src, dest, count(*) AS n, avg(time_ms) AS m FROM legacy_rows
      WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL GROUP BY ALL),
c AS (SELECT src, dest, count(*) AS n, avg(time_ms) AS m FROM links GROUP BY ALL)
SELECT src, dest, l.n AS legacy_transfers, l.m AS legacy_mean_ms, c.n AS current_transfers, c.m AS current_mean_ms,
  CASE WHEN l.m <> 0 THEN c.m / l.m END AS ratio FROM l JOIN c USING (src, dest)"""

_STATE_RANK = ("CASE state WHEN 'SUBMITTED' THEN 0 WHEN 'ACCEPTED' THEN 1 WHEN 'RUNNING' THEN 2 "
               "WHEN 'FINISHED' THEN 3 WHEN 'FAILED' THEN 3 WHEN 'KILLED' THEN 3 ELSE -1 END")

UPSERT_APPLICATION_STATE_SQL = f"""
SELECT application, reported_at, state, final_status, app_name, app_type, user_name, queue, started_at, finished_at,
  am_host, progress, diagnostics FROM (
  SELECT *, row_number() OVER (PARTITION BY application ORDER BY reported_at DESC, {_STATE_RANK} DESC,
    final_status DESC, app_name DESC, diagnostics DESC NULLS LAST) AS r FROM app_reports) WHERE r = 1"""

APPLICATION_SHUFFLE_REPORT_SQL = f"""
WITH state AS ({UPSERT_APPLICATION_STATE_SQL}),
d AS (SELECT DISTINCT * FROM log_lines),
counts AS (SELECT application, count(*) AS n FROM d GROUP BY application),
lines AS (SELECT * FROM d WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
sh AS (SELECT application, count(*) AS t, sum(time_ms) AS s, max(time_ms) AS m FROM e2e WHERE time_ms IS NOT NULL
       GROUP BY application)
SELECT st.application, app_name, user_name, queue, state, final_status,
  epoch_ms(finished_at) - epoch_ms(started_at) AS run_ms, coalesce(counts.n, 0) AS log_lines_count,
  coalesce(sh.t, 0) AS transfers, coalesce(sh.s, 0) AS total_shuffle_ms, sh.m AS max_shuffle_ms
FROM state st LEFT JOIN counts USING (application) LEFT JOIN sh USING (application)"""

QUARANTINE_UNPARSED_LINES_SQL = f"""
WITH lines AS (SELECT * FROM log_lines), {RECORDS_CTE}
SELECT application, machine, container, log_file, line_no, line, CASE
  WHEN line IS NULL THEN 'null_line' WHEN s = '' THEN 'empty' WHEN g IS NULL THEN 'no_match'
  WHEN ts_ms IS NULL THEN 'bad_time' END AS reason
FROM records WHERE line IS NULL OR s = '' OR g IS NULL OR ts_ms IS NULL"""

REFERENCE_SQL.update({
    "host_shuffle_profile": HOST_SHUFFLE_PROFILE_SQL,
    "shuffle_time_by_hour": SHUFFLE_TIME_BY_HOUR_SQL,
    "top_slowest_fetches_per_application": TOP_SLOWEST_FETCHES_PER_APPLICATION_SQL,
    "link_anomaly_flags": LINK_ANOMALY_FLAGS_SQL,
    "rack_shuffle_matrix": RACK_SHUFFLE_MATRIX_SQL,
    "resolve_host_aliases": RESOLVE_HOST_ALIASES_SQL,
    "load_legacy_attempt_info": LOAD_LEGACY_ATTEMPT_INFO_SQL,
    "load_legacy_requests": LOAD_LEGACY_REQUESTS_SQL,
    "quarantine_legacy_exports": QUARANTINE_LEGACY_EXPORTS_SQL,
    "link_regression_vs_legacy": LINK_REGRESSION_VS_LEGACY_SQL,
})

# ---------------------------------------------------------------------------
# Grep, mapping merge, incremental ingest and the streaming jobs' final tables.

# Java's '.' stops at these line terminators; written out for RE2.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"

GREP_LINES_SQL = "SELECT * FROM log_lines WHERE line IS NOT NULL"

COMPLETED_FETCH_GREP_SQL = f"""
SELECT * FROM log_lines WHERE line IS NOT NULL AND regexp_full_match(line, '{_DOT}*Completed{_DOT}*')
  AND (regexp_full_match(line, '{_DOT}*CompressedSize{_DOT}*') OR regexp_full_match(line, '{_DOT}*EndTime{_DOT}*')
    OR regexp_full_match(line, '{_DOT}*TimeTaken{_DOT}*') OR regexp_full_match(line, '{_DOT}*Rate{_DOT}*'))"""


INGEST_LOG_LINES_INCREMENTAL_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE}
SELECT application, norm_machine AS machine, container, log_file, line_no, line, received_at, ts_ms, level, thread,
  logger, message, vertex, thread_id FROM records"""

_ON_TIME = "ts_ms IS NOT NULL AND epoch_ms(received_at) - ts_ms <= 14400000"

STREAM_LINK_WINDOWS_SQL = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE},
e2e AS (
  SELECT norm_machine AS src, ts_ms, received_at,
    CASE WHEN regexp_matches(message, '{_FREED}') THEN regexp_extract(message, '{_FREED}', 1) END AS dest,
    CASE WHEN regexp_matches(message, '{_FREED}')
          AND regexp_full_match(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', ''), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', '') AS BIGINT) END AS time_ms
  FROM records)
SELECT (ts_ms // 300000) * 300000 AS window_start_ms, src, dest, count(*) AS transfers, avg(time_ms) AS mean_ms,
  max(time_ms) AS max_ms
FROM e2e WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL AND {_ON_TIME} GROUP BY ALL"""

STREAM_ERROR_RATE_WINDOWS_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE}
SELECT (ts_ms // 60000) * 60000 AS window_start_ms, norm_machine AS machine, count(*) AS lines,
  count(*) FILTER (WHERE level = 'ERROR') AS error_lines
FROM records WHERE level IS NOT NULL AND {_ON_TIME} GROUP BY ALL"""

STREAM_SLOW_FETCH_ALERTS_SQL = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE},
e2e AS (
  SELECT application, norm_machine AS src, vertex, thread_id, ts_ms, received_at,
    CASE WHEN regexp_matches(message, '{_FREED}') THEN regexp_extract(message, '{_FREED}', 1) END AS dest,
    CASE WHEN regexp_matches(message, '{_FREED}')
          AND regexp_full_match(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', ''), '-?[0-9]+')
         THEN TRY_CAST(regexp_replace(regexp_extract(message, '{_FREED}', 2), 'ms$', '') AS BIGINT) END AS time_ms
  FROM records)
SELECT application, src, dest, vertex, thread_id, ts_ms, time_ms, received_at FROM e2e
WHERE dest IS NOT NULL AND time_ms >= 10000"""

REFERENCE_SQL.update({
})

# ---------------------------------------------------------------------------
# Signatures, surface, components, readers and the per-application analysis.

EXCEPTION_SIGNATURES_SQL = f"""
SELECT exception, logger, count(*) AS events, count(DISTINCT application) AS applications,
  count(DISTINCT machine) AS machines, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM ({EXCEPTION_EVENTS_SQL}) GROUP BY ALL"""

SHUFFLE_SURFACE_SQL = f"""
WITH p AS ({PLOT_TIMINGS_SQL}),
pts AS (SELECT CAST(src_id AS DOUBLE) AS px, CAST(dest_id AS DOUBLE) AS py, CAST(sum(time_ms) AS DOUBLE) AS s,
          count(*) AS c FROM p WHERE time_ms IS NOT NULL GROUP BY ALL),
b AS (SELECT min(px) AS x0, max(px) AS x1, min(py) AS y0, max(py) AS y1 FROM pts),
nodes AS (SELECT CAST(ti.i AS INTEGER) AS i, CAST(tj.j AS INTEGER) AS j, x0 + (x1 - x0) * ti.i / 49 AS x,
            y0 + (y1 - y0) * tj.j / 49 AS y
          FROM range(50) ti(i), range(50) tj(j), b WHERE x0 IS NOT NULL),
w AS (SELECT i, j, x, y, s, c, (px - x) * (px - x) + (py - y) * (py - y) AS d2 FROM nodes, pts)
SELECT i, j, x, y, CASE WHEN sum(c) FILTER (WHERE d2 = 0) > 0
    THEN sum(s) FILTER (WHERE d2 = 0) / sum(c) FILTER (WHERE d2 = 0)
    ELSE sum(s / d2) FILTER (WHERE d2 > 0) / sum(c / d2) FILTER (WHERE d2 > 0) END AS z
FROM w GROUP BY i, j, x, y"""

TRANSFER_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')),
{RECORDS_CTE}, {_E2E_CTE},
e AS (SELECT src AS a, dest AS b FROM e2e WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL
      UNION SELECT dest, src FROM e2e WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL),
reach(v, r) AS (SELECT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT v, min(r) AS c FROM reach GROUP BY v)
SELECT v AS host, c AS component, count(*) OVER (PARTITION BY c) AS component_size FROM comp"""




REFERENCE_SQL.update({
    "transfer_graph_components": TRANSFER_GRAPH_COMPONENTS_SQL,
})

# ---------------------------------------------------------------------------
# Load of hosts. Every moment is compared with every interval of its host.

_HOST_NAMES = f"""
names AS (SELECT dest AS name FROM e2e WHERE dest IS NOT NULL UNION SELECT norm_machine FROM records WHERE norm_machine IS NOT NULL),
{_resolve_cte("names")},
hosts AS (SELECT n.name, coalesce(r.host, n.name) AS host FROM names n LEFT JOIN resolved r ON r.name = n.name)"""

SERVING_HOST_CONCURRENCY_SQL = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
{_HOST_NAMES},
t AS (SELECT h.host, ts_ms - time_ms AS s, ts_ms AS e,
        {{'a': application, 'c': container, 's': src, 'v': vertex, 't': string_split(thread_id, ' ')[1]}} AS fetcher
      FROM e2e JOIN hosts h ON e2e.dest = h.name WHERE ts_ms IS NOT NULL AND time_ms > 0),
counts AS (SELECT m.host, m.s, count(DISTINCT t.fetcher) AS n FROM (SELECT DISTINCT host, s FROM t) m
           JOIN t ON t.host = m.host AND t.s <= m.s AND m.s < t.e GROUP BY ALL),
peaks AS (SELECT host, max(n) AS peak, arg_min(s, (-n, s)) AS first_at FROM counts GROUP BY host),
reach AS (SELECT host, s, e, max(e) OVER (PARTITION BY host ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t),
busy AS (SELECT host, count(*) AS transfers, sum(greatest(0, e - greatest(s, coalesce(before, s)))) AS busy_ms FROM reach GROUP BY host)
SELECT host, transfers, peak, first_at, CAST(busy_ms AS BIGINT) FROM busy JOIN peaks USING (host)"""

TRANSFER_PROBLEMS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM log_lines), {RECORDS_CTE}, {_E2E_CTE}, {_HOST_NAMES},
p AS (SELECT h.host, ts_ms FROM records JOIN hosts h ON norm_machine = h.name WHERE level IN ('WARN', 'ERROR') AND ts_ms IS NOT NULL),
t AS (SELECT e2e.*, a.host AS reader, b.host AS server FROM e2e JOIN hosts a ON src = a.name JOIN hosts b ON dest = b.name
      WHERE ts_ms IS NOT NULL AND time_ms IS NOT NULL)
SELECT application, container, src, dest, vertex, thread_id, ts_ms, time_ms,
  (SELECT count(*) FROM p WHERE p.host = reader AND p.ts_ms BETWEEN t.ts_ms - time_ms AND t.ts_ms),
  (SELECT count(*) FROM p WHERE p.host = server AND p.ts_ms BETWEEN t.ts_ms - time_ms AND t.ts_ms) FROM t"""

ATTEMPT_TRAIL_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
named AS (SELECT *, unnest(list_distinct(regexp_extract_all(line, 'attempt(?:_[0-9]+)+'))) AS attempt FROM records)
SELECT application, attempt, count(*), count(*) FILTER (WHERE level = 'ERROR'), count(DISTINCT container), count(DISTINCT norm_machine),
  min(ts_ms), max(ts_ms) FROM named GROUP BY ALL"""

RUN_OVER_RUN_SHUFFLE_SQL = f"""
WITH state AS ({UPSERT_APPLICATION_STATE_SQL}),
lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
means AS (SELECT application, count(*) AS n, avg(time_ms) AS m FROM e2e
          WHERE src IS NOT NULL AND dest IS NOT NULL AND time_ms IS NOT NULL GROUP BY application),
runs AS (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY started_at, application) AS r
         FROM state LEFT JOIN means USING (application) WHERE started_at IS NOT NULL)
SELECT a.application, a.app_name, a.started_at, coalesce(a.n, 0), a.m, b.application, b.m, CASE WHEN b.m <> 0 THEN a.m / b.m END
FROM runs a LEFT JOIN runs b ON a.app_name = b.app_name AND a.r = b.r + 1"""

LINK_TIME_TREND_SQL = _LINKS + """,
d AS (SELECT *, (ts_ms - min(ts_ms) OVER (PARTITION BY application, src, dest)) / 3600000.0 AS h FROM links WHERE ts_ms IS NOT NULL)
SELECT application, src, dest, count(*), avg(time_ms), min(ts_ms), max(ts_ms),
  CASE WHEN min(ts_ms) < max(ts_ms) THEN regr_slope(time_ms, h) END FROM d GROUP BY ALL"""

STRAGGLER_FETCHERS_SQL = f"""
WITH {_FETCH_DISTINCT}, {_FETCH_CTES},
t AS (SELECT application, container, src, vertex, string_split(thread_id, ' ')[1] AS fetcher, count(*) AS n, sum(time_taken) AS busy
      FROM completions WHERE container IS NOT NULL AND vertex IS NOT NULL AND thread_id IS NOT NULL AND time_taken IS NOT NULL GROUP BY ALL),
m AS (SELECT *, median(busy) OVER (PARTITION BY application, vertex) AS mid FROM t)
SELECT application, container, src, vertex, fetcher, n, CAST(busy AS BIGINT), CAST(mid AS DOUBLE) FROM m WHERE busy > 3 * mid"""

UNUSUAL_CONTAINERS_SQL = f"""
WITH {_DISTINCT}, {RECORDS_CTE},
k AS (SELECT application, log_file, container, {{'l': logger, 'v': level, 't': regexp_replace(message, '[0-9]+', '#', 'g')}} AS kind, count(*) AS n
      FROM records WHERE container IS NOT NULL AND level IS NOT NULL GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY application, log_file, container) AS p,
        sum(n) OVER (PARTITION BY application, log_file, kind) / sum(n) OVER (PARTITION BY application, log_file) AS q,
        count(*) OVER (PARTITION BY application, log_file, kind) AS c FROM k)
SELECT application, log_file, container, CAST(sum(n) AS BIGINT), count(*), CAST(coalesce(sum(n) FILTER (WHERE c = 1), 0) AS BIGINT),
  greatest(0, sum(p * ln(p / q))) FROM s GROUP BY ALL"""

APPLICATION_TIME_BREAKDOWN_SQL = f"""
WITH state AS (SELECT application, epoch_ms(started_at) AS s, epoch_ms(finished_at) AS e FROM ({UPSERT_APPLICATION_STATE_SQL})),
first AS (SELECT application, epoch_ms(min(reported_at)) AS r FROM app_reports GROUP BY application),
runs AS (SELECT application, s AS began, e AS ended FROM state WHERE e > s), lines AS (SELECT * FROM log_lines), {RECORDS_CTE}, {_E2E_CTE},
i AS (SELECT application, greatest(ts_ms - time_ms, began) AS a, least(ts_ms, ended) AS b FROM e2e JOIN runs USING (application)
      WHERE dest IS NOT NULL AND time_ms > 0 AND ts_ms IS NOT NULL),
reach AS (SELECT *, max(b) OVER (PARTITION BY application ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM i WHERE a < b),
busy AS (SELECT application, CAST(sum(greatest(0, b - greatest(a, coalesce(before, a)))) AS BIGINT) AS ms FROM reach GROUP BY application),
m AS (SELECT application, ts_ms AS at_ms FROM records JOIN runs USING (application) WHERE ts_ms BETWEEN began AND ended
      UNION SELECT application, began FROM runs UNION SELECT application, ended FROM runs),
g AS (SELECT application, at_ms, lead(at_ms) OVER (PARTITION BY application ORDER BY at_ms) - at_ms AS gap FROM m),
silent AS (SELECT application, max(gap) AS gap, arg_min(at_ms, (-gap, at_ms)) AS since FROM g WHERE gap IS NOT NULL GROUP BY application)
SELECT state.application, s - r, CASE WHEN e > s THEN e - s END, CASE WHEN e > s THEN coalesce(busy.ms, 0) END, silent.gap, silent.since
FROM state JOIN first USING (application) LEFT JOIN busy USING (application) LEFT JOIN silent USING (application)"""

LOG_INDEX_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM log_lines WHERE container IS NOT NULL AND line IS NOT NULL),
t AS (SELECT *, unnest(list_distinct(regexp_extract_all(line, '[A-Za-z0-9_\x{80}-\x{10FFFF}]+'))) AS term FROM d)
SELECT term, application, container, log_file, count(*), min(line_no), max(line_no) FROM t GROUP BY ALL"""

LINK_HISTORY_SQL = f"""
WITH lines AS (SELECT * FROM (SELECT DISTINCT * FROM log_lines) WHERE contains(line, 'freed')), {RECORDS_CTE}, {_E2E_CTE},
old AS ({LOAD_LEGACY_END_TO_END_SQL}),
t AS (SELECT trim(src, {_WS}) AS src, trim(dest, {_WS}) AS dest, ts_ms, time_ms, 0 AS legacy FROM e2e
      UNION ALL SELECT trim(src, {_WS}), trim(dest, {_WS}), ts_ms, time_ms, 1 FROM old),
names AS (SELECT src AS name FROM t WHERE src IS NOT NULL UNION SELECT dest FROM t WHERE dest IS NOT NULL),
{_resolve_cte("names")},
hosts AS (SELECT n.name, coalesce(r.host, n.name) AS host FROM names n LEFT JOIN resolved r ON r.name = n.name)
SELECT CAST(floor(ts_ms / 86400000) AS BIGINT) * 86400000, a.host, b.host, count(*), CAST(sum(legacy) AS BIGINT), avg(time_ms), max(time_ms)
FROM t JOIN hosts a ON t.src = a.name JOIN hosts b ON t.dest = b.name WHERE ts_ms IS NOT NULL AND time_ms IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL.update({
    "build_link_history": LINK_HISTORY_SQL,
    "build_log_index": LOG_INDEX_SQL,
    "link_time_trend": LINK_TIME_TREND_SQL,
    "unusual_containers": UNUSUAL_CONTAINERS_SQL,
    "serving_host_concurrency": SERVING_HOST_CONCURRENCY_SQL,
    "transfer_problems": TRANSFER_PROBLEMS_SQL,
})
