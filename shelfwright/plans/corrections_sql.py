"""DuckDB reference queries for the correction jobs."""

from shelfwright.plans.indexing_sql import (
    BUILT_INDEX,
    CASE_COLUMNS,
    documents_sql,
    flat_sql,
)
from shelfwright.schemas import PARTICIPANT_FIELDS

_DECODED_FIELDS = ", ".join(
    f"try(decode(c.{name})) AS {name}" for name in PARTICIPANT_FIELDS
)
_INVALID_COLUMN_NAMES = ", ".join(
    f"if(c.{name} IS NOT NULL AND try(decode(c.{name})) IS NULL, '{name}', NULL)"
    for name in PARTICIPANT_FIELDS
)
_DECODED = f"""
    SELECT DISTINCT change_id, participant_id, changed_at, withdrawn, {_DECODED_FIELDS},
           list_sort(list_distinct([{_INVALID_COLUMN_NAMES}])) AS bad_columns
    FROM participant_change c"""

DECODED_CHANGES = f"SELECT * EXCLUDE (changed_at, withdrawn) FROM ({_DECODED})"

MERGED_PARTICIPANTS = f"""
    WITH latest AS (
        SELECT * FROM ({_DECODED}) WHERE withdrawn OR len(bad_columns) = 0
        QUALIFY row_number() OVER (PARTITION BY participant_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT *, 'unchanged' AS status FROM participant ANTI JOIN latest USING (participant_id)
    UNION ALL
    SELECT participant_id, {", ".join(f"l.{name}" for name in PARTICIPANT_FIELDS)},
           CASE WHEN p.participant_id IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"l.{name} IS DISTINCT FROM p.{name}" for name in PARTICIPANT_FIELDS)}
                THEN 'updated' ELSE 'unchanged' END
    FROM latest l LEFT JOIN participant p USING (participant_id) WHERE NOT withdrawn"""

CORRECTED_INDEX = documents_sql(flat_sql(participants=f"({MERGED_PARTICIPANTS})"))

CHANGED_DOCUMENTS = f"""
    WITH built AS ({BUILT_INDEX}), corrected AS ({CORRECTED_INDEX})
    SELECT *, if(doc_id IN (SELECT doc_id FROM built), 'update', 'create') AS action
    FROM (SELECT * FROM corrected EXCEPT SELECT * FROM built)
    UNION ALL BY NAME
    SELECT doc_id, 'delete' AS action FROM built ANTI JOIN corrected USING (doc_id)"""

_SCRUBBED_LISTS = ", ".join(
    f"if(action = 'update', [v FOR v, i IN {path} IF NOT list_contains(places, i)], NULL) AS {name}"
    for path, name in CASE_COLUMNS.items()
)
SCRUBBED_DOCUMENTS = f"""
    WITH leavers AS (
        SELECT redcap_id FROM participant ANTI JOIN ({MERGED_PARTICIPANTS}) USING (participant_id)
        WHERE redcap_id <> ''
    ), slots AS (
        SELECT doc_id, unnest(cases.samples.participant_id) AS redcap_id,
               generate_subscripts(cases.samples.participant_id, 1) AS place
        FROM file_cases
    ), hits AS (
        SELECT doc_id, cases, places, len(places) AS slots_removed,
               if(len(places) = len(cases.samples.participant_id), 'delete', 'update') AS action
        FROM (SELECT doc_id, list(place) AS places FROM slots SEMI JOIN leavers USING (redcap_id) GROUP BY ALL)
        JOIN file_cases USING (doc_id)
    )
    SELECT doc_id, action, slots_removed, {_SCRUBBED_LISTS} FROM hits"""
