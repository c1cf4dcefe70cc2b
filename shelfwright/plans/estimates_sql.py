"""DuckDB reference queries for the exact values that the approximate jobs estimate."""

from shelfwright.plans.indexing_sql import IS_LIVE, flat_sql
from shelfwright.schemas import METADATA_FIELDS

EXACT_FACET_PARTICIPANTS = f"""
    SELECT facet, facet_value, count(DISTINCT participant_id) AS participants, count(DISTINCT dl_file_id) AS documents
    FROM ({flat_sql()}) UNPIVOT (facet_value FOR facet IN ({", ".join(METADATA_FIELDS)}))
    WHERE dl_file_id IS NOT NULL AND facet_value <> ''
    GROUP BY ALL"""

LIVE_SIZES_BY_FORMAT = f"""
    SELECT data_format, list(file_size ORDER BY file_size) AS sizes
    FROM (
        SELECT DISTINCT file_id, file_size, data_format
        FROM data_file JOIN ar_file_info USING (file_id) JOIN metadata_type USING (metadata_type_id)
        WHERE {IS_LIVE} AND file_size >= 0
    ) GROUP BY ALL"""

EXACT_RELEASE_REACH = """
    WITH reached AS (
        SELECT DISTINCT release_version, participant_id
        FROM ar_file_info JOIN data_file USING (file_id)
        JOIN file_participant USING (file_id) JOIN participant USING (participant_id)
        WHERE release_version IS NOT NULL
    )
    SELECT release_version, count(*) AS participants,
           (SELECT count(DISTINCT participant_id) FROM reached WHERE release_version <= r.release_version) AS cumulative
    FROM reached r GROUP BY release_version"""
