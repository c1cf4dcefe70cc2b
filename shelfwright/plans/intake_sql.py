"""DuckDB SQL reference queries for the intake jobs."""

from shelfwright.plans.intake import FOREIGN_KEYS
from shelfwright.schemas import STAGING_SCHEMAS, TEXT

COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
           count(*) - count(value) AS n_null, count(*) FILTER (text = '') AS n_empty,
           count(DISTINCT value) AS n_distinct, max(length(text))::INTEGER AS max_length
    FROM (SELECT t.{field.name} AS value, {"value" if field.dataType == TEXT else "NULL::VARCHAR"} AS text
          FROM {table} t)"""
    for table, schema in STAGING_SCHEMAS.items()
    for field in schema
)

LINK_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(t.{column}) AS n_null,
           count(t.{column}) FILTER (p.{column} IS NULL) AS n_dangling,
           count(DISTINCT t.{column}) FILTER (p.{column} IS NULL) AS n_dangling_ids,
           (SELECT count(*) FROM {parent} ANTI JOIN {table} USING ({column})) AS n_unused_parents,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats
    FROM {table} t LEFT JOIN {parent} p ON p.{column} = t.{column}"""
    for table, column, parent in FOREIGN_KEYS
)
