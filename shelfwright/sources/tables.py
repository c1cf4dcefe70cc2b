"""Batch and streaming readers for the tables in a data folder, using their declared schemas.

A data folder stores each table as ``NAME.parquet``, either a single file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwright.errors import SchemaMismatchError
from shelfwright.schemas import TABLE_SCHEMAS
from shelfwright.storage.files import SharedPath

# Process a backlog in micro-batches of about this size, so that an interruption does not lose all progress.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, including files added later."""
    return stream_files(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], files_per_batch
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    if SharedPath(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    # By default the source skips files a week older than the newest one; raise maxFileAge to keep all late files.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` if a declared column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, expected {field.dataType.simpleString()}"
        for field in TABLE_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
