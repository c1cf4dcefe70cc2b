"""DuckDB reference queries for the data set and package reports."""

from shelfwright.plans.participants_sql import LIVE_FILES

_CITED_FILES = """
    SELECT DISTINCT doi_id, file_id, dl_file_id, file_size
    FROM doi JOIN doi_files USING (doi_id) JOIN data_file USING (file_id)"""

DATA_SET_SUMMARIES = f"""
    WITH live AS ({LIVE_FILES}), cited AS (
        SELECT *, CASE WHEN file_id IN (SELECT file_id FROM live) THEN 'live'
                       WHEN dl_file_id IN (SELECT dl_file_id FROM live) THEN 'replaced'
                       ELSE 'unavailable' END AS state
        FROM ({_CITED_FILES})
    )
    SELECT d.doi_id, d.doi, count(file_id) AS n_files, count(*) FILTER (state = 'live') AS n_live,
           count(*) FILTER (state = 'replaced') AS n_replaced,
           count(*) FILTER (state = 'unavailable') AS n_unavailable,
           sum(greatest(file_size, 0))::BIGINT AS total_bytes,
           (SELECT count(DISTINCT participant_id)
            FROM cited c JOIN file_participant USING (file_id) JOIN participant USING (participant_id)
            WHERE c.doi_id = d.doi_id) AS n_participants
    FROM doi d LEFT JOIN cited USING (doi_id)
    GROUP BY d.doi_id, d.doi"""

SIMILAR_DATA_SETS = f"""
    WITH cited AS (SELECT *, count(*) OVER (PARTITION BY doi_id) AS size FROM ({_CITED_FILES}))
    SELECT a.doi_id AS doi_id_a, b.doi_id AS doi_id_b, count(*) AS n_shared,
           max(a.size + b.size) - n_shared AS n_either, n_shared / n_either AS similarity
    FROM cited a JOIN cited b ON a.file_id = b.file_id AND a.doi_id < b.doi_id
    GROUP BY a.doi_id, b.doi_id
    HAVING 5 * n_shared >= 4 * n_either"""

PACKAGE_SUMMARIES = f"""
    SELECT package_id, count(*) AS n_files, count(r.file_id) AS n_released, count(*) FILTER (is_live) AS n_live,
           count(*) FILTER (is_live AND dl_file_id IN (SELECT doc_id FROM file_cases)) AS n_searchable,
           sum(if(is_live, greatest(file_size, 0), 0))::BIGINT AS live_bytes,
           min(earliest) AS first_release, max(latest) AS last_release
    FROM (SELECT *, file_id IN (SELECT file_id FROM ({LIVE_FILES})) AS is_live FROM data_file)
    LEFT JOIN (
        SELECT file_id, min(release_version) AS earliest, max(release_version) AS latest FROM ar_file_info GROUP BY ALL
    ) r USING (file_id)
    GROUP BY package_id"""

PACKAGE_LINEAGE = """
    WITH RECURSIVE files AS (
        SELECT *, min(file_id) OVER (PARTITION BY package_id) AS start FROM data_file WHERE package_id <> ''
    ), successors AS (
        SELECT package_id,
               arg_min(next_package, next_start) FILTER (next_start > start AND dl_file_id IS NOT NULL) AS successor
        FROM (
            SELECT *, lead(package_id) OVER w AS next_package, lead(start) OVER w AS next_start
            FROM files WINDOW w AS (PARTITION BY dl_file_id ORDER BY file_id)
        ) GROUP BY ALL
    ), walk AS (
        SELECT package_id, package_id AS reached, 0::BIGINT AS hops FROM successors
        UNION ALL
        SELECT w.package_id, s.successor, hops + 1
        FROM walk w JOIN successors s ON s.package_id = w.reached WHERE s.successor IS NOT NULL
    )
    SELECT package_id, successor, arg_max(reached, hops) AS final_package, max(hops) AS hops
    FROM walk JOIN successors USING (package_id) GROUP BY ALL"""
