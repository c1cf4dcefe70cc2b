"""Staging table ingestion: consistent snapshots and a referential integrity audit."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import VerificationError
from shelfwright.functions.values import matching_condition_names
from shelfwright.operators.joins import flag_matches
from shelfwright.operators.profiling import profile_columns
from shelfwright.schemas import STAGING_SCHEMAS
from shelfwright.session import run_concurrently
from shelfwright.sources.database import Database
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.sources.tables import check_schema, table_path
from shelfwright.storage.versions import CONTENT
from shelfwright.storage.workspace import Workspace


class ForeignKey(NamedTuple):
    """A link table column that references a row in its parent table."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("file_participant", "file_id", "data_file"),
    ForeignKey("file_participant", "participant_id", "participant"),
    ForeignKey("doi_files", "file_id", "data_file"),
    ForeignKey("doi_files", "doi_id", "doi"),
    ForeignKey("ar_file_info", "file_id", "data_file"),
    ForeignKey("ar_file_info", "metadata_type_id", "metadata_type"),
)
LINK_TABLES = tuple(dict.fromkeys(fk.table for fk in FOREIGN_KEYS))

SNAPSHOT = "snapshot"


def staging_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the seven staging tables to a validated snapshot, and profile its columns.

    The snapshot can itself be used as a ``data_dir``. It is published only after all seven tables are written.
    """

    def validate_schema(name: str) -> None:
        check_schema(
            name,
            spark.read.parquet(table_path(data_dir, name), mergeSchema=True).schema,
        )

    run_concurrently(
        spark, *(partial(validate_schema, name) for name in STAGING_SCHEMAS)
    )
    with Workspace(spark, work_dir).export(SNAPSHOT).publishing() as draft:
        _write_tables(read_staging(spark, data_dir), draft.folder)
    return _profile_staging(read_staging(spark, draft.folder))


def staging_database_extract(
    spark: SparkSession,
    database: Database,
    max_attempts: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Take a consistent snapshot of the staging database using parallel reads, and profile its columns.

    Parallel connections cannot share a transaction, so every table is read again after the copy and
    compared by checksum. If all match, the copy reflects the database state between the two passes;
    otherwise the extract is retried.
    """
    export = Workspace(spark, work_dir).export(SNAPSHOT)
    for _ in range(max_attempts):
        base_version = export.current()
        folder = export.new_folder()
        source = database.staging(spark)
        _write_tables(source, folder)
        snapshot = read_staging(spark, folder)
        if _compute_table_checksums(snapshot) == _compute_table_checksums(source):
            export.publish(base_version, {CONTENT: folder})
            return _profile_staging(snapshot)
    raise VerificationError(
        f"the database changed during each of {max_attempts} attempts to copy it"
    )


def staging_link_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count null, dangling and duplicate rows per foreign key, and quarantine rows with a null or dangling key."""
    staging = read_staging(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def quarantine_invalid_rows(table: str) -> None:
        workspace.quarantine(table).replace(_find_invalid_link_rows(staging, table))

    run_concurrently(
        spark, *(partial(quarantine_invalid_rows, table) for table in LINK_TABLES)
    )
    return (
        _link_counts(staging)
        .join(_count_duplicates(staging), "table_name", "left")
        .fillna(0)
    )


def _write_tables(staging: Staging, folder: str) -> None:
    writers = {name: staging.table(name).write for name in STAGING_SCHEMAS}
    write_tasks = (
        partial(writer.parquet, table_path(folder, name))
        for name, writer in writers.items()
    )
    run_concurrently(staging.data_file.sparkSession, *write_tasks)


def _profile_staging(staging: Staging) -> DataFrame:
    return profile_columns({name: staging.table(name) for name in STAGING_SCHEMAS})


def _compute_table_checksums(staging: Staging) -> set[tuple]:
    """Return each table's row count and sum of row hashes, which is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)").alias("hash")
    hash_dfs = [
        staging.table(name).select(F.lit(name).alias("table"), row_hash)
        for name in STAGING_SCHEMAS
    ]
    return set(
        reduce(DataFrame.union, hash_dfs)
        .groupBy("table")
        .agg(F.count("*"), F.sum("hash"))
        .collect()
    )


def _find_invalid_link_rows(staging: Staging, table: str) -> DataFrame:
    """Return link rows with a null or dangling key, plus their ``reasons``. Indexing drops or blanks these rows."""
    df, conditions = staging.table(table), {}
    for fk in (fk for fk in FOREIGN_KEYS if fk.table == table):
        df = flag_matches(df, staging.table(fk.parent), fk.column, f"has_{fk.parent}")
        conditions[f"null {fk.column}"] = F.col(fk.column).isNull()
        conditions[f"dangling {fk.column}"] = F.col(fk.column).isNotNull() & ~F.col(
            f"has_{fk.parent}"
        )
    invalid_df = df.where(
        reduce(lambda acc, condition: acc | condition, conditions.values())
    )
    return invalid_df.select(
        *STAGING_SCHEMAS[table].names,
        matching_condition_names(conditions).alias("reasons"),
    )


def _link_counts(staging: Staging) -> DataFrame:
    """Compute integrity counts for all six foreign keys at once, over a union of child and parent keys."""
    key_dfs = []
    for fk in FOREIGN_KEYS:
        label_exprs = (f"'{fk.table}' AS table_name", f"'{fk.column}' AS column_name")
        child_df = staging.table(fk.table)
        parent_df = staging.table(fk.parent)
        key_dfs.append(
            child_df.selectExpr(
                *label_exprs, f"{fk.column} AS id", "1 AS uses", "false AS known"
            )
        )
        key_dfs.append(parent_df.selectExpr(*label_exprs, fk.column, "0", "true"))
        # This placeholder affects no counts, but guarantees an output row even if both tables are empty.
        key_dfs.append(
            child_df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
                *label_exprs, "NULL", "0", "false"
            )
        )
    counts_per_id = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "column_name", "id")
        .agg(F.sum("uses").alias("uses"), F.bool_or("known").alias("known"))
    )
    ref_count = F.col("uses")
    is_null = F.col("id").isNull()
    is_dangling = ~is_null & ~F.col("known")
    return counts_per_id.groupBy("table_name", "column_name").agg(
        F.sum(ref_count).alias("n_rows"),
        F.sum(F.when(is_null, ref_count)).alias("n_null"),
        F.sum(F.when(is_dangling, ref_count)).alias("n_dangling"),
        F.count_if(is_dangling).alias("n_dangling_ids"),
        F.count_if(F.col("known") & (ref_count == 0)).alias("n_unused_parents"),
    )


def _count_duplicates(staging: Staging) -> DataFrame:
    count_dfs = [
        staging.table(table)
        .groupBy(*STAGING_SCHEMAS[table].names)
        .count()
        .select(F.lit(table).alias("table_name"), "count")
        for table in LINK_TABLES
    ]
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name")
        .agg(F.sum(F.col("count") - 1).alias("n_repeats"))
    )
