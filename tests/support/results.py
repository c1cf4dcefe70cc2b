"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shelfwright.schemas import TABLE_SCHEMAS


def collect_rows(result):
    """Collect a DataFrame or an iterable of rows into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def rows_by_key(result, key="doc_id"):
    """Index rows by ``key``, asserting that it is unique."""
    rows = collect_rows(result)
    indexed_rows = {row[key]: row for row in rows}
    assert len(indexed_rows) == len(rows)
    return indexed_rows


def sorted_tuples(result, *columns):
    """Return the selected columns as tuples in a deterministic order."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)), key=repr
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, counting duplicates and rounding floats to nine decimal places."""
    actual, expected = (
        Counter(map(_normalize_value, collect_rows(result)))
        for result in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows, key=repr)[:3] for rows in (actual - expected, expected - actual)
    )
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}\nmissing rows: {missing}"


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value
