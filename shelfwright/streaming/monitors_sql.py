"""DuckDB SQL for the final state of each monitor once all rows have arrived."""

from shelfwright.plans.indexing_sql import IS_LIVE
from shelfwright.plans.logs_sql import ROUTED_REQUESTS

_REQUESTS = (
    f"SELECT DISTINCT * FROM ({ROUTED_REQUESTS}) JOIN index_request USING (request_id)"
)

RUNNING_RELEASE_COUNTS = f"""
    SELECT release_version, count(f.file_id) AS file_count, count(f.file_id) FILTER ({IS_LIVE}) AS live_count,
           count(*) - count(f.file_id) AS n_unmatched
    FROM ar_file_info LEFT JOIN data_file f USING (file_id) GROUP BY ALL"""

HOURLY_REQUEST_RATES = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(back) AS window_start, route,
           count(*) AS n_requests, count(*) FILTER (status <> 'ok') AS n_rejected,
           count(DISTINCT argument) AS n_arguments
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({_REQUESTS})) GROUP BY ALL"""

REQUEST_BURSTS = f"""
    WITH marked AS (
        SELECT argument AS doc_id, received_at,
               received_at > lag(received_at) OVER (PARTITION BY argument ORDER BY received_at) + INTERVAL 5 MINUTE
                   AS after_gap
        FROM ({_REQUESTS}) WHERE route = 'file' AND status = 'ok'
    )
    SELECT doc_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS n_requests
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY doc_id ORDER BY received_at) AS burst FROM marked)
    GROUP BY doc_id, burst"""

REQUEST_DELIVERIES = f"""
    SELECT r.request_id, route, count(DISTINCT line_no) AS n_lines, min(sent_at) AS first_sent_at,
           n_lines > 0 AS delivered
    FROM ({_REQUESTS}) r
    LEFT JOIN bulk_line l
        ON l.request_id = r.request_id AND sent_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
    WHERE status = 'ok' AND route IN ('all', 'file', 'release')
    GROUP BY r.request_id, route"""
