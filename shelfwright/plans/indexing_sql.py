"""DuckDB reference queries for the indexing jobs. They use the naive approach: join all tables, then aggregate."""

from shelfwright.operators.documents import FIRST_ROW_FIELDS
from shelfwright.operators.flat import FLAT_COLUMNS
from shelfwright.plans.indexing import DEFAULT_PUBLIC_IDS
from shelfwright.schemas import CASE_LISTS

ROW_ORDER_CLAUSE = "ORDER BY file_id, participant_id, doi_id NULLS FIRST, release_version NULLS FIRST, metadata_type_id"
IS_LIVE = "release_sunset_version IS NULL"
NEWEST_RELEASE = "(SELECT max(release_version) FROM ar_file_info)"
CASE_COLUMNS = {path: path.replace(".", "_") for path in CASE_LISTS}


def flat_sql(condition: str = IS_LIVE, participants: str = "participant") -> str:
    """Return SQL that joins the seven staging tables and filters the rows by a condition."""
    return f"""
        SELECT * FROM data_file
        JOIN file_participant USING (file_id)
        JOIN {participants} USING (participant_id)
        LEFT JOIN doi_files USING (file_id)
        LEFT JOIN doi USING (doi_id)
        JOIN ar_file_info USING (file_id)
        JOIN metadata_type USING (metadata_type_id)
        WHERE {condition}"""


def documents_sql(flat_query: str, extra_keys: str = "") -> str:
    """Return SQL that aggregates flat rows into search documents, with one column per list."""
    scalar_exprs = ", ".join(
        f"first({name} ORDER BY row_no) AS {name}" for name in FIRST_ROW_FIELDS
    )
    list_exprs = ", ".join(
        f"list({CASE_LISTS[path]} ORDER BY row_no) AS {name}"
        for path, name in CASE_COLUMNS.items()
    )
    return f"""
        SELECT dl_file_id AS doc_id, dl_file_id AS file_id, {scalar_exprs}, {list_exprs},
               list(DISTINCT doi ORDER BY doi NULLS FIRST) AS dois {extra_keys}
        FROM (SELECT *, row_number() OVER ({ROW_ORDER_CLAUSE}) AS row_no FROM ({flat_query}))
        WHERE dl_file_id IS NOT NULL
        GROUP BY ALL"""


def deletes_sql(version: str) -> str:
    """Return SQL that selects one row per delete action in the run for a version."""
    return f"""
        SELECT dl_file_id AS doc_id FROM data_file JOIN ar_file_info USING (file_id)
        WHERE release_sunset_version = round({version})
          AND dl_file_id IN (SELECT dl_file_id FROM data_file GROUP BY ALL HAVING count(*) = 1)"""


def synced_sql(
    documents_query: str, deletes_query: str, scope_condition: str = "true"
) -> str:
    """Return SQL for the stored index after applying the in-scope upserts and deletes."""
    return f"""
        WITH stored AS ({STORED_INDEX}), built AS (SELECT * FROM ({documents_query}) WHERE {scope_condition})
        SELECT * FROM (
            SELECT * FROM stored ANTI JOIN built USING (doc_id)
            UNION ALL BY NAME
            SELECT built.* REPLACE (built.file_size::VARCHAR AS file_size), stored.doi, stored.curator_note
            FROM built LEFT JOIN stored USING (doc_id)
        ) ANTI JOIN (SELECT * FROM ({deletes_query}) WHERE {scope_condition}) USING (doc_id)"""


STORED_INDEX = f"""
    SELECT * EXCLUDE (cases), {", ".join(f"{path} AS {name}" for path, name in CASE_COLUMNS.items())}
    FROM file_cases"""

FLAT_ROWS = f"SELECT {', '.join(FLAT_COLUMNS)}, release_version FROM ({flat_sql()})"

BUILT_INDEX = documents_sql(flat_sql())

ROLLED_BACK_INDEX = documents_sql(
    flat_sql(f"release_version <= 6.0 AND ({IS_LIVE} OR release_sunset_version > 6.0)")
)

INDEX_AFTER_FULL_RUN = synced_sql(BUILT_INDEX, deletes_sql(NEWEST_RELEASE))

INDEX_AFTER_FILE_RUNS = synced_sql(
    BUILT_INDEX, deletes_sql(NEWEST_RELEASE), f"doc_id IN {DEFAULT_PUBLIC_IDS}"
)

INDEX_AFTER_RELEASE_RUN = synced_sql(
    documents_sql(flat_sql(f"{IS_LIVE} AND release_version = 2.5")), deletes_sql("2.5")
)

BACKFILLED_INDEX = f"""
    WITH last_written AS (
        SELECT * FROM ({documents_sql(flat_sql(), ", release_version AS written_by")})
        QUALIFY written_by = max(written_by) OVER (PARTITION BY doc_id)
    ), deleted AS (
        SELECT doc_id, run
        FROM (SELECT DISTINCT release_version AS run FROM ar_file_info), LATERAL ({deletes_sql("run")})
    )
    SELECT * FROM last_written w ANTI JOIN deleted d ON w.doc_id = d.doc_id AND d.run >= w.written_by"""
