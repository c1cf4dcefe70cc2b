"""DuckDB SQL reference queries for the log jobs."""

from shelfwright.functions.nested import leaf_types
from shelfwright.schemas import STORED_DOCUMENT_SCHEMA, TEXT, without_fields

ROUTED_REQUESTS = r"""
    SELECT DISTINCT request_id,
           CASE WHEN url_path = '/api/v1/index/file_cases' THEN 'all'
                WHEN url_path = '/api/v1/index/repository_index' THEN 'repository'
                WHEN regexp_full_match(url_path, '/api/v1/index/file_cases/file_id/[^/]+') THEN 'file'
                WHEN regexp_full_match(url_path, '/api/v1/index/file_cases/release_ver/[^/]+') THEN 'release'
                ELSE 'unknown' END AS route,
           if(route IN ('file', 'release'), string_split(url_path, '/')[-1], NULL) AS argument,
           CASE WHEN route = 'unknown' THEN 'not_found'
                WHEN NOT (http_method = 'GET' OR (http_method = 'PUT' AND route <> 'repository')) THEN 'bad_method'
                WHEN route <> 'release' THEN 'ok'
                WHEN regexp_full_match(argument, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(argument AS DOUBLE)) THEN 'ok'
                ELSE 'bad_version' END AS status,
           if(route = 'release' AND status = 'ok', TRY_CAST(argument AS DOUBLE), NULL) AS version_number
    FROM index_request"""

_PARSED_LINES = """
    WITH parsed AS (
        SELECT DISTINCT *, if(json_valid(line_text), line_text, NULL) AS j FROM bulk_line
    ), targets AS (
        SELECT *, if(len(json_keys(j)) = 1, coalesce(j -> '$.update', j -> '$.delete'), NULL) AS target FROM parsed
    ), lines AS (
        SELECT *,
               if(json_type(target, '$._index') = 'VARCHAR' AND json_type(target, '$._id') = 'VARCHAR',
                  json_keys(j)[1], NULL) AS verb,
               if(verb IS NOT NULL, target ->> '$._index', NULL) AS index_name,
               if(verb IS NOT NULL, target ->> '$._id', NULL) AS doc_id,
               if(json_type(j, '$.doc') = 'OBJECT', j -> '$.doc', NULL) AS doc
        FROM targets
    )
    SELECT l.request_id, l.line_no, l.sent_at,
           CASE WHEN l.verb = 'delete' THEN 'delete'
                WHEN l.verb = 'update' THEN if(below.doc IS NULL, 'update_without_document', 'update')
                WHEN l.doc IS NOT NULL THEN if(above.verb = 'update', 'document', 'stray_document')
                WHEN l.line_text <> '' THEN 'malformed'
                ELSE 'blank' END AS kind,
           if(kind = 'document', above.index_name, l.index_name) AS index_name,
           if(kind = 'document', above.doc_id, l.doc_id) AS doc_id,
           list_sort(list_distinct(json_keys(l.doc))) AS doc_fields,
           below.doc AS sent
    FROM lines l
    LEFT JOIN lines above ON above.request_id = l.request_id AND above.line_no = l.line_no - 1
    LEFT JOIN lines below ON below.request_id = l.request_id AND below.line_no = l.line_no + 1"""

_ACTIONS = f"""
    SELECT *, max(if(kind = 'delete', turn, 0)) OVER (PARTITION BY index_name, doc_id) AS last_delete
    FROM (
        SELECT *, row_number() OVER (ORDER BY sent_at, request_id, line_no) AS turn
        FROM ({_PARSED_LINES}) WHERE kind IN ('update', 'delete')
    )"""

LINE_KINDS = f"SELECT request_id, line_no, kind, index_name, doc_id, doc_fields FROM ({_PARSED_LINES})"

LAST_ACTIONS = f"""
    SELECT index_name, doc_id, arg_max(kind, turn) AS last_action, arg_max(request_id, turn) AS request_id,
           arg_max(line_no, turn) AS line_no, max(sent_at) AS sent_at,
           count(*) FILTER (kind = 'update') AS n_updates, count(*) FILTER (kind = 'delete') AS n_deletes,
           count(*) FILTER (turn > last_delete) AS updates_since_delete
    FROM ({_ACTIONS}) GROUP BY ALL"""

ACTION_OUTCOMES = f"""
    SELECT request_id, line_no, doc_id, sent_at, action_no, superseded_at,
           if(kind = 'update', if(existed, 'updated', 'created'), if(existed, 'deleted', 'not_found')) AS outcome
    FROM (
        SELECT *, row_number() OVER w AS action_no, lead(sent_at) OVER w AS superseded_at,
               coalesce(lag(kind) OVER w = 'update', doc_id IN (SELECT doc_id FROM file_cases)) AS existed
        FROM ({_ACTIONS}) WHERE index_name = 'file_cases'
        WINDOW w AS (PARTITION BY doc_id ORDER BY turn)
    )"""


def _applied_field_sql(path: str, sql_type: str) -> str:
    """Build SQL for a field's value from the last update that sets it or nulls an ancestor, else its stored value."""
    parts = path.split(".")
    ancestor_null_checks = [
        f"json_type(u, '$.{'.'.join(parts[:depth])}') = 'NULL'"
        for depth in range(1, len(parts))
    ]
    last_update = f"""[u FOR u IN updates IF {" OR ".join([f"json_exists(u, '$.{path}')", *ancestor_null_checks])}][-1]"""
    return f"""
        CASE WHEN {last_update} IS NOT NULL THEN json_transform({last_update} -> '$.{path}', '{sql_type}')
             WHEN coalesce(last_delete, 0) = 0 THEN c.{path} END AS {"_".join(parts)}"""


_APPLIED_FIELDS = ", ".join(
    _applied_field_sql(path, '"VARCHAR"' if dtype == TEXT else '["VARCHAR"]')
    for path, dtype in leaf_types(
        without_fields(STORED_DOCUMENT_SCHEMA, "doc_id")
    ).items()
)
INDEX_AFTER_LOG = f"""
    SELECT doc_id, {_APPLIED_FIELDS}
    FROM file_cases c FULL JOIN (
        SELECT doc_id, last_delete, list(sent ORDER BY turn) FILTER (turn > last_delete) AS updates
        FROM ({_ACTIONS}) WHERE index_name = 'file_cases' GROUP BY ALL
    ) USING (doc_id)
    WHERE last_delete IS NULL OR updates IS NOT NULL"""

DOCUMENTS_PER_INDEX = f"""
    SELECT 'file_cases' AS index_name, count(*) AS n_documents FROM ({INDEX_AFTER_LOG})
    UNION ALL
    SELECT index_name, count(*) FILTER (last_action = 'update') FROM ({LAST_ACTIONS})
    WHERE index_name <> 'file_cases' GROUP BY index_name HAVING sum(n_updates) > 0"""
