"""DuckDB SQL reference queries for the release reports."""

from shelfwright.plans.indexing_sql import IS_LIVE, NEWEST_RELEASE

_VERSIONS = "SELECT DISTINCT release_version AS version FROM ar_file_info WHERE release_version IS NOT NULL"
_PUBLIC_ROWS = "SELECT * FROM ar_file_info JOIN data_file USING (file_id) WHERE dl_file_id IS NOT NULL"
_IN_INDEX = "dl_file_id IN (SELECT doc_id FROM file_cases)"
_IS_SHARED = "dl_file_id IN (SELECT dl_file_id FROM data_file GROUP BY ALL HAVING count(dl_file_id) > 1)"

RELEASE_FILE_COUNTS = f"""
    SELECT release_version, count(*) AS file_count, count(*) FILTER ({IS_LIVE}) AS live_count,
           count(DISTINCT dl_file_id) AS n_public_ids,
           coalesce(release_version = {NEWEST_RELEASE}, false) AS is_newest
    FROM ar_file_info JOIN data_file USING (file_id) GROUP BY release_version"""

DELETES_BY_RELEASE = f"""
    SELECT version AS release_version, dl_file_id, count(*) AS n_actions, {_IN_INDEX} AS in_index,
           dl_file_id IN (SELECT dl_file_id FROM ({_PUBLIC_ROWS}) WHERE {IS_LIVE}) AS still_live
    FROM ({_PUBLIC_ROWS}) JOIN ({_VERSIONS}) ON release_sunset_version = round(version)
    WHERE NOT {_IS_SHARED}
    GROUP BY version, dl_file_id"""

MISSED_DELETES = f"""
    SELECT dl_file_id, if({_IS_SHARED}, 'shared_id', 'sunset_not_reached') AS reason,
           max(release_sunset_version) AS last_sunset, {_IN_INDEX} AS in_index
    FROM ({_PUBLIC_ROWS}) ANTI JOIN ({DELETES_BY_RELEASE}) USING (dl_file_id)
    GROUP BY dl_file_id
    HAVING NOT bool_or({IS_LIVE})"""

AVAILABILITY_SPANS = f"""
    WITH lifetimes AS (
        SELECT dl_file_id, release_version AS since, coalesce(release_sunset_version, 10000.0) AS until
        FROM ({_PUBLIC_ROWS}) WHERE since < until
    ), openings AS (
        SELECT DISTINCT dl_file_id, since AS from_version FROM lifetimes l
        ANTI JOIN lifetimes earlier
            ON earlier.dl_file_id = l.dl_file_id AND earlier.since < l.since AND earlier.until >= l.since
    )
    SELECT l.dl_file_id, from_version, nullif(max(until), 10000)::DECIMAL(5, 1) AS until_version,
           count(*) AS n_rows, row_number() OVER (PARTITION BY l.dl_file_id ORDER BY from_version)::INTEGER AS span_no
    FROM lifetimes l ASOF JOIN openings o ON o.dl_file_id = l.dl_file_id AND l.since >= o.from_version
    GROUP BY l.dl_file_id, from_version"""

RELEASE_NOTES = f"""
    WITH states AS (
        SELECT version, dl_file_id,
               list_sort(list_distinct(list(if(in_force, file_id, NULL)))) AS files,
               list_sort(list_distinct(list(if(in_force, metadata_type_id, NULL)))) AS kinds
        FROM (
            SELECT *, release_version <= version AND ({IS_LIVE} OR release_sunset_version > version) AS in_force
            FROM (SELECT *, unnest((SELECT list(version) FROM ({_VERSIONS}))) AS version FROM ({_PUBLIC_ROWS}))
        ) GROUP BY ALL
    ), steps AS (
        SELECT *, lag(files, 1, []) OVER w AS old_files, lag(kinds, 1, []) OVER w AS old_kinds
        FROM states WINDOW w AS (PARTITION BY dl_file_id ORDER BY version)
    )
    SELECT version AS release_version, dl_file_id, len(old_files) AS files_before, len(files) AS files_after,
           CASE WHEN files_before = 0 THEN 'added' WHEN files_after = 0 THEN 'removed'
                WHEN files <> old_files THEN 'replaced' ELSE 'reclassified' END AS change_type
    FROM steps WHERE files <> old_files OR kinds <> old_kinds"""
