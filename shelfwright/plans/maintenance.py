"""Jobs that copy, migrate and clean up a stored index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from shelfwright.errors import VerificationError
from shelfwright.functions.nested import flatten
from shelfwright.functions.values import (
    null_if_empty_array,
    empty_array_if_null,
    sorted_distinct,
)
from shelfwright.operators.merging import conform_to_schema, merge_rows
from shelfwright.operators.releases import (
    build_file_histories,
    build_public_id_histories,
)
from shelfwright.plans.lifecycle import write_backup
from shelfwright.schemas import INDEX_NAME, with_fields, without_fields
from shelfwright.session import run_concurrently
from shelfwright.sources.staging import read_staging
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def index_copy(
    spark: SparkSession,
    data_dir: str,
    destination: str = f"{INDEX_NAME}_v2",
    work_dir: str | None = None,
) -> DataFrame:
    """Copy all documents to another index with the same mapping, as a backup or before a migration."""
    workspace = Workspace(spark, work_dir)
    destination_index = workspace.index(destination)
    copy_index(workspace.working_index(data_dir), destination_index)
    return flatten(destination_index.read())


def index_retype_file_size(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Migrate ``file_size`` from string to 64-bit integer, and report the values that failed to convert.

    Only integers convert, with an optional sign and surrounding spaces. Strings such as ``12.0`` or
    ``1,200`` are rejected rather than coerced.
    """
    index = Workspace(spark, work_dir).working_index(data_dir)
    parsed_size = F.when(
        F.col("file_size").rlike(_INTEGER_PATTERN),
        F.trim("file_size").try_cast("bigint"),
    )
    report = retype_field(index, "file_size", LongType(), parsed_size)
    rejected_sizes = report.select(
        "doc_id", F.col("file_size").cast("string").alias("rejected_size")
    )
    return flatten(index.read().join(rejected_sizes, "doc_id", "left"))


def index_doi_to_array(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the legacy scalar ``doi`` field into the ``dois`` array and drop it from the mapping."""
    index = Workspace(spark, work_dir).working_index(data_dir)
    schema = index.read().schema
    if "doi" in schema.names:
        merged_dois = sorted_distinct(
            F.array_append(empty_array_if_null("dois"), F.col("doi"))
        )
        # Represent "no DOI" as [null], consistent with newly built documents.
        dois = F.coalesce(null_if_empty_array(merged_dois), F.array(F.lit(None)))
        migrate_index(index, without_fields(schema, "doi"), {"dois": dois})
    return flatten(index.read())


def index_orphan_purge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete and return orphaned documents, which have no live file and would never be reindexed."""
    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    purged_table = workspace.table("purged_documents")
    histories = build_public_id_histories(
        build_file_histories(read_staging(spark, data_dir))
    )
    reason = (
        F.when(F.col("n_files").isNull(), "unknown_file")
        .when(~F.col("is_released"), "never_released")
        .otherwise("sunset")
    )
    purged_table.replace(
        index.read()
        .join(histories.withColumnRenamed("dl_file_id", "doc_id"), "doc_id", "left")
        .where(~F.col("is_live").eqNullSafe(True))
        .select("doc_id", reason.alias("reason"), "last_sunset", "file_name")
    )
    index.merge(deletes=purged_table.read(), rewrite=True)
    return purged_table.read()


def copy_index(source: StoredTable, destination: StoredTable) -> None:
    """Upsert all source documents into the destination index, creating it with the same mapping if missing."""
    documents = source.read()
    merged_df = merge_rows(
        destination.create(documents.schema).read(), destination.key, documents
    )
    destination.replace(
        merged_df, check=lambda written_df: _check_counts_match(documents, written_df)
    )


def retype_field(
    index: StoredTable, field: str, new_type: DataType, cast_expr: Column | None = None
) -> DataFrame:
    """Change the type of a top-level field, and return the old values that became null, by ``doc_id``.

    ``cast_expr`` overrides the default ``try_cast``. A backup and a report of rejected values are written
    next to the index before it is modified. Once the field has the new type, reruns are no-ops.
    """
    spark, documents = index.spark, index.read()
    backup = StoredTable(spark, f"{index.path}_backup", ["doc_id"])
    report = StoredTable(spark, f"{index.path}_rejected_{field}")
    old_values = documents.select("doc_id", field)
    if documents.schema[field].dataType != new_type:
        cast_expr = F.col(field).try_cast(new_type) if cast_expr is None else cast_expr
        run_concurrently(
            spark,
            lambda: write_backup(documents, backup),
            lambda: report.replace(
                old_values.where(F.col(field).isNotNull() & cast_expr.isNull())
            ),
        )
        migrate_index(
            index,
            with_fields(documents.schema, **{field: new_type}),
            {field: cast_expr},
        )
    return report.create(old_values.schema).read()


def migrate_index(
    index: StoredTable, new_schema: StructType, column_updates: dict[str, Column]
) -> None:
    """Migrate the index to a new schema through a temporary index.

    The index stays readable and unchanged until the temporary index is written and its row count verified.
    It then switches to the new data atomically, without moving files. A run that stops earlier has no effect.
    """
    version = index.current()
    documents = index.read(version)
    temp_index = index.temporary().create(new_schema)
    try:
        temp_index.replace(
            conform_to_schema(documents.withColumns(column_updates), new_schema)
        )
        _check_counts_match(documents, temp_index.read())
        index.take_over(temp_index, replacing=version)
    finally:
        temp_index.drop()


def _check_counts_match(source: DataFrame, written_df: DataFrame) -> None:
    expected_count, actual_count = run_concurrently(
        source.sparkSession, source.count, written_df.count
    )
    if actual_count != expected_count:
        raise VerificationError(
            f"the new index holds {actual_count} documents, but its source holds {expected_count}"
        )
