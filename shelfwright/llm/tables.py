"""Schemas and reader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality long, toxic long",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring any other columns in its files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
