"""DuckDB reference queries for the facet reports."""

from shelfwright.plans.exports_sql import REPOSITORY_DOCUMENTS
from shelfwright.plans.facets import (
    DEFAULT_SELECTION,
    FACETS,
    MATRIX_DIMENSIONS,
    SCALAR_FACETS,
)
from shelfwright.plans.indexing_sql import flat_sql

_DOCUMENT_FACET_VALUES = f"WITH documents AS MATERIALIZED ({REPOSITORY_DOCUMENTS}) " + " UNION ALL ".join(
    f"""SELECT file_id, file_size, '{facet}' AS facet,
               {facet if facet in SCALAR_FACETS else f"unnest({facet})"} AS facet_value FROM documents"""
    for facet in FACETS
)

FACET_COUNTS = f"""
    SELECT facet, facet_value, count(*) AS n_documents, sum(greatest(file_size, 0))::BIGINT AS total_bytes,
           row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value) AS value_rank
    FROM ({_DOCUMENT_FACET_VALUES}) WHERE facet_value IS NOT NULL GROUP BY facet, facet_value"""

_IS_SELECTED = " OR ".join(
    f"(facet = '{facet}' AND facet_value IN {list(values)})"
    for facet, values in DEFAULT_SELECTION.items()
)
FILTERED_FACET_COUNTS = f"""
    WITH held AS (
        SELECT *, {_IS_SELECTED} AS selected FROM ({_DOCUMENT_FACET_VALUES})
        WHERE facet IN {list(DEFAULT_SELECTION)} AND facet_value IS NOT NULL
    )
    SELECT facet, facet_value, count(*) AS n_documents, selected FROM held h
    WHERE {len(DEFAULT_SELECTION) - 1} = (
        SELECT count(DISTINCT facet) FROM held WHERE file_id = h.file_id AND facet <> h.facet AND selected
    )
    GROUP BY ALL"""

SORTED_POSITIONS = f"""
    SELECT file_id,
           row_number() OVER (ORDER BY participant_id_sort NULLS LAST, file_id) AS by_participant,
           row_number() OVER (ORDER BY file_name_sort NULLS LAST, file_id) AS by_name,
           row_number() OVER (ORDER BY platform_sort NULLS LAST, file_id) AS by_platform
    FROM ({REPOSITORY_DOCUMENTS})"""

_DIMENSIONS = ", ".join(
    f"coalesce(nullif({name}, ''), '(none)') AS {name}" for name in MATRIX_DIMENSIONS
)
AVAILABILITY_MATRIX = f"""
    SELECT experimental_strategy, tissue_type, access,
           count(DISTINCT participant_id) AS n_participants, count(DISTINCT dl_file_id) AS n_documents
    FROM (SELECT participant_id, dl_file_id, {_DIMENSIONS} FROM ({flat_sql()}) WHERE dl_file_id IS NOT NULL)
    GROUP BY CUBE (experimental_strategy, tissue_type, access)"""
