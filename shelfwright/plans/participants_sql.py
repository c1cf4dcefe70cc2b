"""DuckDB SQL reference queries for the participant reports."""

from shelfwright.plans.indexing_sql import IS_LIVE

LIVE_FILES = f"SELECT * FROM data_file WHERE file_id IN (SELECT file_id FROM ar_file_info WHERE {IS_LIVE})"

PARTICIPANTS_BY_LIVE_FILE = f"""
    SELECT list(participant_id) AS people
    FROM file_participant JOIN participant USING (participant_id) JOIN ({LIVE_FILES}) USING (file_id)
    GROUP BY file_id"""

PARTICIPANT_SUMMARIES = f"""
    WITH held AS (
        SELECT DISTINCT participant_id, file_id, file_size FROM file_participant JOIN ({LIVE_FILES}) USING (file_id)
    ), by_strategy AS (
        SELECT participant_id, experimental_strategy, count(DISTINCT file_id) AS n_files
        FROM held JOIN ar_file_info USING (file_id) JOIN metadata_type USING (metadata_type_id)
        WHERE {IS_LIVE} AND experimental_strategy <> '' GROUP BY ALL
    )
    SELECT p.participant_id, redcap_id, count(file_id) AS n_files,
           sum(greatest(file_size, 0))::BIGINT AS total_bytes,
           (SELECT coalesce(list(struct_pack(experimental_strategy, s.n_files) ORDER BY experimental_strategy), [])
            FROM by_strategy s WHERE s.participant_id = p.participant_id) AS strategies,
           coalesce(max(file_id, 5), []) AS newest_files
    FROM participant p LEFT JOIN held USING (participant_id)
    GROUP BY p.participant_id, redcap_id"""

COLLIDING_STUDY_IDS = """
    SELECT participant_id, redcap_id, bare_id,
           count(*) OVER (PARTITION BY bare_id) AS group_size,
           min(participant_id) OVER (PARTITION BY bare_id) AS first_participant_id,
           count(*) OVER (PARTITION BY redcap_id) > 1 AS exact_twin,
           (SELECT count(DISTINCT file_id) FROM file_participant l WHERE l.participant_id = p.participant_id)
               AS n_files
    FROM (
        SELECT *, translate(redcap_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ- ', 'abcdefghijklmnopqrstuvwxyz') AS bare_id
        FROM participant
    ) p
    WHERE bare_id <> ''
    QUALIFY group_size > 1"""
