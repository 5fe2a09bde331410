"""SQL stating the result of the reports that plain SQL can express, over the
stored tables registered as views under their names.  The tests compare
each report with its SQL; the SQL is written for DuckDB."""

from __future__ import annotations

TRAILING_PAGEVIEWS_SQL = """
WITH hits AS (
  SELECT DISTINCT hit_id, path, CAST(ts AS DATE) AS day FROM page_hits
  WHERE ts >= TIMESTAMP '2013-03-01 00:00:00' AND ts < TIMESTAMP '2024-12-01 00:00:00'
), counts AS (
  SELECT path,
         COUNT(*) FILTER (WHERE day >= DATE '2024-11-23') AS last7days,
         COUNT(*) FILTER (WHERE day >= DATE '2024-10-31') AS last30days,
         COUNT(*) AS total
  FROM hits GROUP BY path
)
SELECT 'last7days' AS range, path, CAST(last7days AS BIGINT) AS views FROM counts WHERE last7days > 0
UNION ALL
SELECT 'last30days', path, CAST(last30days AS BIGINT) FROM counts WHERE last30days > 0
UNION ALL
SELECT 'total', path, CAST(total AS BIGINT) FROM counts WHERE total > 0
"""

CAP_REPORT_ROWS_SQL = """
WITH report AS (""" + TRAILING_PAGEVIEWS_SQL + """), ranked AS (
  SELECT range, path, views,
         CAST(ROW_NUMBER() OVER (PARTITION BY range ORDER BY views DESC, path ASC) AS BIGINT) AS rank
  FROM report
)
SELECT range, path, views, rank FROM ranked WHERE rank <= 5000
"""

PAGEVIEW_DAILY_COUNTS_SQL = """
WITH hits AS (
  SELECT hit_id, any_value(regexp_extract(path, '^([^?#]*)', 1)) AS path_key,
         any_value(CAST(ts AS DATE)) AS day, any_value(client_id) AS client_id
  FROM page_hits GROUP BY hit_id
)
SELECT path_key, day, CAST(COUNT(*) AS BIGINT) AS views, CAST(COUNT(DISTINCT client_id) AS BIGINT) AS visitors
FROM hits GROUP BY path_key, day
"""

FIND_STALE_OBJECTS_SQL = """
WITH parsed AS (
  SELECT object_key, size_bytes, updated,
         CASE WHEN regexp_matches(updated, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z$')
              THEN try_strptime(substr(updated, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS updated_utc
  FROM object_listing
)
SELECT object_key, size_bytes, updated, updated_utc AS updated_at
FROM parsed
WHERE updated_utc IS NULL OR updated_utc < TIMESTAMP '2024-11-29 00:00:00'
"""

LATEST_RESPONSES_SQL = """
SELECT object_key, service, url, fetched_at, seq, body FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, seq DESC) AS pick
  FROM responses
) WHERE pick = 1
"""

STALE_LATEST_RESPONSES_SQL = """
WITH latest AS (""" + LATEST_RESPONSES_SQL + """)
SELECT object_key, service, url, fetched_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-12-01 00:00:00+00') - epoch_us(fetched_at)) / 3600000000.0) AS BIGINT)
         AS age_hours
FROM latest
WHERE fetched_at < TIMESTAMPTZ '2024-11-29 00:00:00+00'
"""

DEDUPE_TASK_MESSAGES_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(data) AS data,
       CAST(min(delivery_attempt) AS INTEGER) AS first_attempt
FROM task_messages GROUP BY message_id
"""

READER_VISITS_SQL = """
WITH once AS (
  SELECT hit_id, any_value(client_id) AS client_id, any_value(ts) AS ts, any_value(regexp_extract(path, '^[^?#]*')) AS page
  FROM page_hits WHERE client_id IS NOT NULL GROUP BY hit_id
), marked AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY client_id ORDER BY ts, hit_id) <= INTERVAL 30 MINUTE AS goes_on FROM once
), numbered AS (
  SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE) OVER (PARTITION BY client_id ORDER BY ts, hit_id) AS visit FROM marked
)
SELECT client_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS hits, count(DISTINCT page) AS pages,
       arg_min(page, (ts, hit_id)) AS entry_page, arg_max(page, (ts, hit_id)) AS exit_page
FROM numbered GROUP BY client_id, visit
"""

READER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT client_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM page_hits WHERE client_id IS NOT NULL
), cohorts AS (
  SELECT week, min(week) OVER (PARTITION BY client_id) AS first_week FROM weeks
), counts AS (
  SELECT first_week, date_diff('day', first_week, week) // 7 AS weeks_later, count(*) AS readers FROM cohorts GROUP BY ALL
)
SELECT *, readers / max(readers) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY first_week) AS share FROM counts
"""

ORACLE_SQL: dict[str, str] = {
    "reader_visits_job": READER_VISITS_SQL,
    "reader_retention": READER_RETENTION_SQL,
    "trailing_pageviews": TRAILING_PAGEVIEWS_SQL,
    "cap_report_rows": CAP_REPORT_ROWS_SQL,
    "pageview_daily_counts": PAGEVIEW_DAILY_COUNTS_SQL,
    "find_stale_objects": FIND_STALE_OBJECTS_SQL,
    "land_latest_responses": LATEST_RESPONSES_SQL,
    "stream_latest_responses": LATEST_RESPONSES_SQL,
    "stale_latest_responses": STALE_LATEST_RESPONSES_SQL,
    "dedupe_task_messages": DEDUPE_TASK_MESSAGES_SQL,
}
