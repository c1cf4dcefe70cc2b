"""DuckDB reference queries for the diagnostic reports."""

from shelfwright.operators.documents import FIRST_ROW_FIELDS
from shelfwright.plans.indexing_sql import ROW_ORDER_CLAUSE, IS_LIVE, flat_sql
from shelfwright.plans.participants_sql import LIVE_FILES

UNINDEXED_LIVE_FILES = f"""
    SELECT file_id, dl_file_id, dl_file_id IS NULL AS no_public_id,
           NOT EXISTS (FROM file_participant l JOIN participant USING (participant_id) WHERE l.file_id = f.file_id)
               AS no_participant,
           NOT EXISTS (FROM ar_file_info r JOIN metadata_type USING (metadata_type_id)
                       WHERE r.file_id = f.file_id AND {IS_LIVE}) AS no_metadata,
           EXISTS (FROM ({flat_sql()}) other WHERE other.dl_file_id = f.dl_file_id) AS covered_by_other
    FROM ({LIVE_FILES}) f
    WHERE dl_file_id IS NULL OR file_id NOT IN (SELECT file_id FROM ({flat_sql()}))"""

HIDDEN_VALUES = f"""
    WITH cells AS (
        SELECT dl_file_id AS doc_id, row_no, unnest({list(FIRST_ROW_FIELDS)}) AS field,
               unnest([{", ".join(f"{name}::VARCHAR" for name in FIRST_ROW_FIELDS)}]) AS value
        FROM (SELECT *, row_number() OVER ({ROW_ORDER_CLAUSE}) AS row_no FROM ({flat_sql()}))
        WHERE dl_file_id IS NOT NULL
    )
    SELECT doc_id, field, kept_value, list(DISTINCT value ORDER BY value NULLS FIRST) AS hidden_values,
           count(*) AS n_hidden_rows
    FROM (SELECT *, first_value(value) OVER (PARTITION BY doc_id, field ORDER BY row_no) AS kept_value FROM cells)
    WHERE value IS DISTINCT FROM kept_value
    GROUP BY ALL"""

DOCUMENT_FANOUT = f"""
    SELECT dl_file_id AS doc_id, count(*) AS n_slots, count(DISTINCT file_id) AS n_files,
           count(DISTINCT participant_id) AS n_participants, count(DISTINCT doi) AS n_dois,
           count(DISTINCT release_version) AS n_releases, n_slots > 1 AND n_participants = 1 AS falsely_multiple
    FROM ({flat_sql()}) WHERE dl_file_id IS NOT NULL GROUP BY dl_file_id"""

SHARED_ID_VERSIONS = f"""
    SELECT file_id, dl_file_id, count(*) OVER (PARTITION BY dl_file_id) AS n_versions,
           row_number() OVER w AS version_no, lead(file_id) OVER w AS replaced_by,
           file_size - lag(file_size) OVER w AS size_change,
           file_id IN (SELECT file_id FROM ({LIVE_FILES})) AS is_live
    FROM data_file WHERE dl_file_id IS NOT NULL
    WINDOW w AS (PARTITION BY dl_file_id ORDER BY file_id)
    QUALIFY n_versions > 1"""

DUPLICATE_UPLOADS = """
    SELECT if(starts_with(file_name, dl_file_id || '_'), substr(file_name, length(dl_file_id) + 2), file_name)
               AS base_name,
           file_size, count(DISTINCT dl_file_id) AS n_public_ids, count(*) AS n_files,
           arg_min(dl_file_id, file_id) AS original_id, file_size * (n_public_ids - 1) AS spare_bytes
    FROM data_file WHERE dl_file_id IS NOT NULL AND file_size > 0 AND base_name <> ''
    GROUP BY base_name, file_size
    HAVING n_public_ids > 1"""
