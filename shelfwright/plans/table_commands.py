"""Count, describe, create, copy, retype or drop a stored index or any other stored table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfwright.functions.nested import field_types, leaf_types
from shelfwright.plans.maintenance import copy_index, retype_field
from shelfwright.schemas import DOCUMENT_SCHEMA
from shelfwright.storage.files import SharedPath
from shelfwright.storage.table import StoredTable
from shelfwright.storage.versions import VersionedFolder


def names(spark: SparkSession, work_dir: str) -> str:
    """List the tables and exports in a work directory."""
    entries = SharedPath(spark, work_dir).names()
    return "\n".join(
        name
        for name in entries
        if VersionedFolder(spark, f"{work_dir}/{name}").is_published()
    )


def count(spark: SparkSession, path: str) -> int:
    """Count the documents."""
    return StoredTable(spark, path).read().count()


def mapping(spark: SparkSession, path: str, field: str | None = None) -> str:
    """Show the type of every field, or of a single field given its dotted path."""
    schema = StoredTable(spark, path).read().schema
    types = leaf_types(schema) if field is None else {field: field_types(schema)[field]}
    return "\n".join(
        f"{name} {data_type.simpleString()}" for name, data_type in types.items()
    )


def get(spark: SparkSession, path: str, doc_id: str) -> str:
    """Show one document as JSON."""
    matches = StoredTable(spark, path).read().where(F.col("doc_id") == F.lit(doc_id))
    row = matches.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()
    if row is None:
        raise LookupError(f"{path} has no document {doc_id!r}")
    return row[0]


def create(spark: SparkSession, path: str, fields: str | None = None) -> str:
    """Create an empty index with the current mapping or a DDL schema such as "doc_id string, size bigint"."""
    index = StoredTable(spark, path, ["doc_id"])
    if index.exists():
        raise FileExistsError(f"there is a table at {path} already")
    index.create(StructType.fromDDL(fields) if fields else DOCUMENT_SCHEMA)
    return f"created {path}"


def copy(spark: SparkSession, path: str, destination: str) -> str:
    """Copy all documents to another index."""
    copy_index(StoredTable(spark, path), StoredTable(spark, destination, ["doc_id"]))
    return f"copied {path} to {destination}"


def retype(spark: SparkSession, path: str, field: str, new_type: str) -> str:
    """Change the type of a field, keeping a backup and a report of the values that fail to cast."""
    rejected = retype_field(StoredTable(spark, path), field, DataType.fromDDL(new_type))
    return f"{field} is now {new_type}; {rejected.count()} values did not convert"


def compact(spark: SparkSession, path: str) -> str:
    """Compact the table into a single plain Parquet folder and show its path."""
    table = StoredTable(spark, path)
    table.compact()
    return folders(spark, path)


def drop(spark: SparkSession, path: str) -> str:
    """Drop the table. Its data files remain until they are cleaned up."""
    StoredTable(spark, path).drop()
    return f"dropped {path}"


def folders(spark: SparkSession, path: str) -> str:
    """Show the folders that make up the current version of a table or export."""
    return "\n".join(VersionedFolder(spark, path).current().folders.values())


def unused(spark: SparkSession, path: str) -> str:
    """Show the folders that the current version does not reference."""
    return "\n".join(VersionedFolder(spark, path).unused_folders())
