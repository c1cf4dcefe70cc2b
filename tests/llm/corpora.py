"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.tables import SCHEMAS

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "id",
    "size",
    "count",
    "line",
    "hash",
    "locator",
    "digest",
    "_metadata",
    "copy",
    "a.b",
)

LONG_TEXT = " ".join(f"word{i % 9973}x{i % 31}" for i in range(70_000))

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\r\v\f", "en", "a"),
    (4, "One", "en", None),
    (5, "ONE", None, "b"),
    (6, "Éa\u00a0b İ 😀 \x00 end", "fr", "b"),
    (7, "éa\u00a0b İ 😀 \x00 end", "fr", "é"),
    (8, "the same row twice, id and all", "en", "a"),
    (8, "the same row twice, id and all", "en", "a"),
    (8, "another text under that id", "en", "a"),
    (None, "a text without an id", "en", "b"),
    (None, "one", "en", "b"),
    (-9, LONG_TEXT, "en", ""),
]


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, filling any missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema)).repartition(3)


def documents(spark, rows):
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    return make_df(spark, rows, SCHEMAS["documents"]).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(data_dir, **tables):
    """Append one Parquet file to each corpus table in the data directory."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_dir / f"part-{part_number}.parquet",
        )
    return str(data_dir)


def random_words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def random_text(n_words, seed):
    return " ".join(random_words(n_words, seed))


def run_corpus_sql(data_dir, query):
    """Run a DuckDB query against the corpus tables of a sample dataset and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()
