"""DuckDB SQL reference queries for the maintenance jobs."""

from shelfwright.plans.indexing_sql import IS_LIVE, STORED_INDEX

COPIED_INDEX = STORED_INDEX

INDEX_WITH_NUMERIC_SIZES = f"""
    SELECT * EXCLUDE (size) REPLACE (size AS file_size), if(size IS NULL, file_size, NULL) AS rejected_size
    FROM (
        SELECT *, if(regexp_full_match(file_size, ' *[+-]?[0-9]+ *'), TRY_CAST(file_size AS BIGINT), NULL) AS size
        FROM ({STORED_INDEX})
    )"""

INDEX_WITH_DOI_LISTS = f"""
    SELECT * EXCLUDE (doi, known) REPLACE (if(len(known) = 0, [NULL], known) AS dois)
    FROM (SELECT *, list_sort(list_distinct(coalesce(dois, []) || [doi])) AS known FROM ({STORED_INDEX}))"""

PURGED_DOCUMENTS = f"""
    SELECT doc_id, c.file_name, max(release_sunset_version) AS last_sunset,
           CASE WHEN count(f.file_id) = 0 THEN 'unknown_file'
                WHEN count(r.file_id) = 0 THEN 'never_released'
                ELSE 'sunset' END AS reason
    FROM file_cases c
    LEFT JOIN data_file f ON f.dl_file_id = c.doc_id
    LEFT JOIN ar_file_info r ON r.file_id = f.file_id
    GROUP BY ALL
    HAVING count(r.file_id) FILTER ({IS_LIVE}) = 0"""
