"""Helpers for building test rows and writing them as Parquet tables."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfwright.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)


def write_catalog(data_dir, **tables):
    """Write each table as a directory with one Parquet file. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_file(data_dir, table_name, rows):
    """Append a Parquet file to a table. Rows are dicts or tuples of the leading columns; missing columns are null."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a dotfile, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"part-{part_number:03d}.parquet")


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def timestamp_at(minutes=0, **timedelta_kwargs):
    """Return a timestamp offset from ``START``, the beginning of the two-week log period."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def make_release_row(file_id, version="1.0", sunset=None, kind=1):
    """Build an ``ar_file_info`` row."""
    return file_id, kind, version and Decimal(version), sunset and Decimal(sunset)


def make_published_tables(*public_ids):
    """Build staging tables with one active file per public ID, numbered from 1 and linked to a single participant."""
    file_ids = range(1, len(public_ids) + 1)
    return {
        "data_file": [
            (n, public_id, f"name-{n}", 10 * n, "pkg")
            for n, public_id in zip(file_ids, public_ids)
        ],
        "file_participant": [(n, 1) for n in file_ids],
        "participant": [
            (1, "10-1", "Biopsy", "Acute", "40-49", "Female", "Main", "North")
        ],
        "ar_file_info": [make_release_row(n) for n in file_ids],
        "metadata_type": [
            (1, "open", "Scope", "Imaging", "Images", "Stitching", "tiff", "Slide")
        ],
    }
