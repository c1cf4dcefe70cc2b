"""Read and write documents as JSON Lines: one object per line, one file per task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwright.functions.json_values import UNLIMITED_PARSER_OPTIONS
from shelfwright.operators.ordering import number_rows
from shelfwright.storage.scratch import materialize


def write_json(
    documents: DataFrame, folder: str, folder_per: str | None = None
) -> None:
    """Write the documents with null fields omitted, optionally partitioned by the ``folder_per`` column."""
    writer = documents.write.partitionBy(folder_per) if folder_per else documents.write
    writer.json(folder, ignoreNullFields=True)


def write_json_arrays(
    documents: DataFrame, folder: str, sort_key: str, batch_size: int
) -> None:
    """Write one JSON array of up to ``batch_size`` documents per line, batched in order of the unique ``sort_key``."""
    if batch_size < 1:
        raise ValueError(f"an array must hold at least one document, not {batch_size}")
    serialized = documents.select(
        sort_key, F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("text")
    )
    numbered, _ = number_rows(materialize(serialized), [sort_key], "place")
    sorted_json = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
    json_array = F.concat(F.lit("["), F.array_join(sorted_json, ","), F.lit("]")).alias(
        "array"
    )
    numbered.groupBy(F.expr(f"(place - 1) DIV {batch_size}")).agg(json_array).select(
        "array"
    ).write.text(folder)


def read_json(
    spark: SparkSession, folders: str | list[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines documents. A malformed line fails the job."""
    return spark.read.options(**UNLIMITED_PARSER_OPTIONS).json(
        folders, schema=schema, mode="FAILFAST"
    )
