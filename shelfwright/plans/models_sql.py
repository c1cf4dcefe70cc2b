"""DuckDB SQL reference queries for the two models' input data and for brute-force association rule mining."""

from shelfwright.plans.indexing_sql import IS_LIVE, NEWEST_RELEASE, flat_sql

_FIRST_RELEASE = (
    "(SELECT min(release_version) FROM ar_file_info WHERE file_id = f.file_id)"
)
_SPLIT = f"if({_FIRST_RELEASE} = {NEWEST_RELEASE}, 'test', 'train')"

LABELLED_FILES = f"""
    SELECT f.file_id, if(len(types) = 1, types[1], NULL) AS known_type,
           if(len(types) = 1, {_SPLIT}, 'unlabelled') AS split
    FROM data_file f LEFT JOIN (
        SELECT file_id, list(DISTINCT data_type) AS types
        FROM ar_file_info JOIN metadata_type USING (metadata_type_id) WHERE data_type <> '' GROUP BY ALL
    ) USING (file_id)"""

SIZED_FILES = f"""
    SELECT DISTINCT f.file_id, metadata_type_id, {_SPLIT} AS split, log10(file_size) AS log_size
    FROM data_file f JOIN ar_file_info USING (file_id) JOIN metadata_type USING (metadata_type_id)
    WHERE {IS_LIVE} AND file_size > 0"""

STRATEGY_RULES = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT participant_id, experimental_strategy AS item FROM ({flat_sql()}) WHERE item <> ''
    ), subsets AS (
        SELECT participant_id, [item] AS antecedent FROM items
        UNION ALL
        SELECT participant_id, antecedent || [item] FROM subsets JOIN items USING (participant_id)
        WHERE item > antecedent[-1]
    ), rules AS (
        SELECT antecedent, item AS consequent, count(*) AS n_both, max(n_antecedent) - count(*) AS n_lacking,
               max(n_consequent) AS n_consequent, (SELECT count(DISTINCT participant_id) FROM items) AS n_baskets
        FROM (SELECT *, count(*) OVER (PARTITION BY antecedent) AS n_antecedent FROM subsets)
        JOIN (SELECT *, count(*) OVER (PARTITION BY item) AS n_consequent FROM items) USING (participant_id)
        WHERE NOT list_contains(antecedent, item)
        GROUP BY antecedent, item
    )
    SELECT antecedent, consequent, n_both, n_lacking, n_both / (n_both + n_lacking) AS confidence,
           confidence / (n_consequent / n_baskets) AS lift
    FROM rules WHERE 20 * n_both >= n_baskets AND 5 * n_both >= 3 * (n_both + n_lacking)"""
