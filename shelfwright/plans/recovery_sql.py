"""DuckDB SQL reference queries for the requests to replay and the results of the other recovery jobs."""

from shelfwright.plans.indexing_sql import (
    BUILT_INDEX,
    NEWEST_RELEASE,
    STORED_INDEX,
    deletes_sql,
    synced_sql,
)
from shelfwright.plans.logs_sql import ROUTED_REQUESTS

ORDERED_REQUESTS = f"""
    SELECT route, argument FROM ({ROUTED_REQUESTS}) JOIN index_request USING (request_id)
    WHERE status = 'ok' AND route <> 'repository'
    ORDER BY received_at, request_id"""

FULL_RUN_OUTCOMES = f"""
    WITH built AS ({BUILT_INDEX}), unchanged AS (
        SELECT doc_id FROM (
            SELECT *, count(*) AS sides FROM (
                SELECT * EXCLUDE (doi, curator_note) FROM ({STORED_INDEX})
                UNION ALL BY NAME
                SELECT * REPLACE (file_size::VARCHAR AS file_size) FROM built
            ) GROUP BY ALL
        ) WHERE sides = 2
    ), actions AS (
        SELECT doc_id, true AS is_upsert FROM built
        UNION ALL
        SELECT doc_id, false FROM ({deletes_sql(NEWEST_RELEASE)})
    )
    SELECT doc_id, bool_or(is_upsert) AS has_upsert, count(*) FILTER (NOT is_upsert) AS n_deletes,
           CASE WHEN doc_id NOT IN (SELECT doc_id FROM file_cases)
                    THEN if(bool_and(is_upsert), 'created', 'not_found')
                WHEN NOT bool_and(is_upsert) THEN 'deleted'
                WHEN doc_id IN (FROM unchanged) THEN 'unchanged'
                ELSE 'updated' END AS outcome
    FROM actions GROUP BY doc_id"""

REPAIRED_INDEX = synced_sql(
    BUILT_INDEX,
    f"SELECT doc_id FROM file_cases ANTI JOIN ({BUILT_INDEX}) USING (doc_id)",
)
