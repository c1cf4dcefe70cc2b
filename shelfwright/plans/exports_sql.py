"""DuckDB reference queries for the export jobs."""

from shelfwright.operators.documents import REPOSITORY_TEXT_FIELDS
from shelfwright.operators.flat import FLAT_COLUMNS
from shelfwright.plans.indexing_sql import (
    BUILT_INDEX,
    ROW_ORDER_CLAUSE,
    IS_LIVE,
    NEWEST_RELEASE,
    deletes_sql,
    documents_sql,
    flat_sql,
)
from shelfwright.schemas import PARTICIPANT_FIELDS


def repository_sql(flat_query: str, extra_keys: str = "") -> str:
    """Return SQL that aggregates flat rows into repository documents."""
    text_exprs = ", ".join(
        f"nullif(first(r.{name} ORDER BY row_no), '') AS {name}"
        for name in REPOSITORY_TEXT_FIELDS
    )
    source_columns = {
        name: name
        for name in ("experimental_strategy", "workflow_type", *PARTICIPANT_FIELDS)
    }
    set_exprs = ", ".join(
        f"list(DISTINCT r.{source} ORDER BY r.{source}) FILTER (r.{source} <> '') AS {name}"
        for name, source in (source_columns | {"dois": "doi"}).items()
    )
    return f"""
        SELECT dl_file_id AS file_id, {text_exprs}, {set_exprs}, first(r.file_size ORDER BY row_no) AS file_size,
               if(first(r.release_version ORDER BY row_no) = max(newest), ['Recently Released'], NULL)
                   AS release_version,
               if(count(*) > 1, 'Multiple Participants', nullif(replace(first(r.redcap_id), '-', ''), ''))
                   AS participant_id_sort,
               nullif(substr(first(r.file_name ORDER BY row_no), 38), '') AS file_name_sort,
               coalesce(nullif(first(r.platform ORDER BY row_no), ''), 'aaaaa') AS platform_sort {extra_keys}
        FROM (SELECT *, row_number() OVER ({ROW_ORDER_CLAUSE}) AS row_no, {NEWEST_RELEASE} AS newest FROM ({flat_query})) r
        WHERE dl_file_id IS NOT NULL
        GROUP BY ALL"""


def published_sql(documents_query: str) -> str:
    """Return SQL that replaces empty repository document ids with null."""
    return f"SELECT * REPLACE (nullif(file_id, '') AS file_id) FROM ({documents_query})"


def actions_sql(documents_query: str, deletes_query: str) -> str:
    """Return SQL for a payload's actions, omitting the raw text because its whitespace and escaping may vary."""
    return f"""
        SELECT 0 AS seq, 'update' AS action, 'file_cases' AS index_name, true AS doc_as_upsert, * FROM ({documents_query})
        UNION ALL BY NAME
        SELECT 1 AS seq, 'delete' AS action, 'file_cases' AS index_name, doc_id FROM ({deletes_query})"""


def dump_sql(flat_query: str, counts_query: str) -> str:
    """Return SQL that full-joins flat rows and release counts on row number."""
    return f"""
        SELECT * FROM (SELECT row_number() OVER ({ROW_ORDER_CLAUSE}) AS row_no, {", ".join(FLAT_COLUMNS)} FROM ({flat_query}))
        FULL JOIN (SELECT row_number() OVER (ORDER BY release_version NULLS FIRST) AS row_no, * FROM ({counts_query}))
        USING (row_no)"""


def release_count_sql(version: str) -> str:
    """Return SQL for a single row with the release row count of a version."""
    return f"""
        SELECT max(release_version) AS release_version, count(*) AS file_count
        FROM ar_file_info JOIN data_file USING (file_id) WHERE release_version = {version}"""


_RELEASE_ROWS = flat_sql(f"{IS_LIVE} AND release_version = 3.1")

FULL_RUN_ACTIONS = actions_sql(BUILT_INDEX, deletes_sql(NEWEST_RELEASE))

RELEASE_RUN_ACTIONS = actions_sql(documents_sql(_RELEASE_ROWS), deletes_sql("3.1"))

REPOSITORY_DOCUMENTS = repository_sql(flat_sql())

EXPORTED_DOCUMENTS = published_sql(REPOSITORY_DOCUMENTS)

REPOSITORY_DOCUMENTS_BY_RELEASE = published_sql(
    repository_sql(
        flat_sql(f"{IS_LIVE} AND release_version IS NOT NULL"),
        ", r.release_version AS source_release",
    )
)

REPOSITORY_ARRAYS = f"""
    SELECT min(file_id) AS first_id, max(file_id) AS last_id, count(*)::INTEGER AS n_documents
    FROM (SELECT file_id, row_number() OVER (ORDER BY file_id) - 1 AS place FROM ({REPOSITORY_DOCUMENTS}))
    GROUP BY place // 100"""

FULL_DUMP = dump_sql(
    flat_sql(),
    "SELECT release_version, count(*) AS file_count FROM ar_file_info JOIN data_file USING (file_id) GROUP BY ALL",
)

RELEASE_DUMP = dump_sql(_RELEASE_ROWS, release_count_sql("3.1"))
