"""Catalog export jobs: bulk payloads for a search cluster, repository documents, and the CSV dump.

Each export is written to a new folder and published only when complete, so consumers never see partial output.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwright.functions.nested import flatten
from shelfwright.functions.values import array_literal
from shelfwright.functions.versions import version_equals
from shelfwright.operators.changes import change_set, resolve_sunset_to_delete
from shelfwright.operators.documents import (
    DroppedRowCounter,
    prepare_for_publication,
    build_repository_documents,
)
from shelfwright.operators.flat import (
    FLAT_COLUMNS,
    ROW_ORDER,
    build_file_facts,
    denormalise_catalog,
)
from shelfwright.operators.merging import create_empty_df
from shelfwright.operators.ordering import number_rows
from shelfwright.operators.releases import (
    latest_release_subquery,
    join_releases_to_files,
)
from shelfwright.operators.scoping import FULL_SCOPE, Scope
from shelfwright.schemas import INDEX_NAME, VERSION, struct, without_fields
from shelfwright.session import run_concurrently
from shelfwright.sinks.csv_dump import write_csv
from shelfwright.sinks.json_documents import read_json, write_json, write_json_arrays
from shelfwright.sinks.payload_files import read_payload, write_payload
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.files import SharedPath
from shelfwright.storage.scratch import leaves_no_scratch
from shelfwright.storage.versions import VersionedFolder
from shelfwright.storage.workspace import Workspace

_RELEASE_PARTITION_PREFIX = "source_release="
_RELEASE_COUNT_SCHEMA = struct(release_version=VERSION, file_count=LongType())


@leaves_no_scratch
def change_set_export(
    spark: SparkSession,
    data_dir: str,
    public_id: str | None = None,
    version: str | None = None,
    index_name: str = INDEX_NAME,
    work_dir: str | None = None,
) -> DataFrame:
    """Write a run's upserts and deletes as bulk payload files, and return the actions read back from them."""
    scope = Scope.parse(public_id, version)
    staging = read_staging(spark, data_dir)
    dropped_counter = DroppedRowCounter()
    changes = change_set(
        staging,
        scope,
        resolve_sunset_to_delete(staging, scope),
        dropped_counter,
        mark_sole=True,
    )
    with Workspace(spark, work_dir).export("change_set").publishing() as draft:
        write_payload(changes, draft.folder, index_name)
        draft.notes |= dropped_counter.report()
    return flatten(read_payload(spark, draft.folder))


@leaves_no_scratch
def repository_export(
    spark: SparkSession,
    data_dir: str,
    public_id: str | None = None,
    version: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Export repository documents as JSON, including value sets, sort keys and the latest-release label."""
    scope = Scope.parse(public_id, version)
    staging = read_staging(spark, data_dir)
    dropped_counter = DroppedRowCounter()
    facts = build_file_facts(scope.narrow(staging))
    documents = build_repository_documents(
        facts, latest_release_subquery(staging), dropped_counter
    )
    with Workspace(spark, work_dir).export("repository").publishing() as draft:
        write_json(prepare_for_publication(documents), draft.folder)
        draft.notes |= dropped_counter.report()
    return read_json(spark, draft.folder, documents.schema)


@leaves_no_scratch
def repository_export_by_release(
    spark: SparkSession,
    data_dir: str,
    version: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Export repository documents partitioned by release, building each partition from that release's rows only.

    If a version is given, only that release is exported and all other partitions remain published.
    """
    scope = Scope.parse(version=version)
    staging = read_staging(spark, data_dir)
    facts = build_file_facts(scope.narrow(staging), per_release=True)
    documents = build_repository_documents(facts, latest_release_subquery(staging))

    with Workspace(spark, work_dir).export(
        "repository_by_release"
    ).publishing() as draft:
        write_json(
            prepare_for_publication(documents),
            draft.folder,
            folder_per="source_release",
        )
        previous_folders = {} if scope == FULL_SCOPE else draft.replaces.folders
        draft.parts = {
            name: folder
            for name, folder in previous_folders.items()
            if Decimal(name) != scope.version
        }
        for name in SharedPath(spark, draft.folder).names(
            f"{_RELEASE_PARTITION_PREFIX}*"
        ):
            draft.parts[name.removeprefix(_RELEASE_PARTITION_PREFIX)] = (
                f"{draft.folder}/{name}"
            )

    if not draft.parts:
        return create_empty_df(spark, documents.schema)
    exported = read_json(
        spark,
        list(draft.parts.values()),
        without_fields(documents.schema, "source_release"),
    )
    release_from_path = F.regexp_extract(
        "_metadata.file_path", f"{_RELEASE_PARTITION_PREFIX}([^/]+)/[^/]+$", 1
    )
    return exported.select(release_from_path.cast(VERSION).alias("source_release"), "*")


@leaves_no_scratch
def repository_array_export(
    spark: SparkSession,
    data_dir: str,
    documents_per_array: int = 100,
    work_dir: str | None = None,
) -> DataFrame:
    """Export repository documents as JSON arrays, for search services that accept one array per upload.

    A single array of the whole catalog would be too large to build or send, so each output line is an array
    of bounded length, ordered by public id. Returns each array's id range and size, read back from the output.
    """
    staging = read_staging(spark, data_dir)
    documents = build_repository_documents(
        build_file_facts(staging), latest_release_subquery(staging)
    )
    with Workspace(spark, work_dir).export("repository_arrays").publishing() as draft:
        write_json_arrays(documents, draft.folder, "file_id", documents_per_array)
    ids = F.from_json("value", "array<struct<file_id:string>>", {"mode": "FAILFAST"})[
        "file_id"
    ]
    arrays = spark.read.text(draft.folder).select(ids.alias("ids"))
    return arrays.selectExpr(
        "array_min(ids) AS first_id",
        "array_max(ids) AS last_id",
        "size(ids) AS n_documents",
    )


def dump_all(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dump all live flat rows to CSV as a dry run, alongside the file count of each release."""
    return write_dump(
        read_staging(spark, data_dir), Workspace(spark, work_dir).export("dump")
    )


def dump_release(
    spark: SparkSession,
    data_dir: str,
    version: str = "3.1",
    public_id: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Dump one release to CSV as a dry run. A public id overrides the row filter but does not affect the count."""
    scope = Scope.parse(public_id, version)
    return write_dump(
        read_staging(spark, data_dir), Workspace(spark, work_dir).export("dump"), scope
    )


def write_dump(
    staging: Staging, export: VersionedFolder, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Write the flat rows and the release counts side by side to CSV, and return the combined rows.

    The two are aligned by position only: the n-th count goes in row n, and the shorter side is padded with nulls.
    The result has a ``row_no`` column; the files omit it and are written in row order instead.
    """
    spark = export.spark
    denormalised = denormalise_catalog(scope.narrow(staging)).select(
        *ROW_ORDER, *FLAT_COLUMNS
    )
    (rows, n_rows), counts = run_concurrently(
        spark,
        lambda: number_rows(denormalised, ROW_ORDER, "row_no"),
        lambda: _release_counts(staging, scope.version),
    )
    if len(counts) > n_rows:
        padding = spark.range(n_rows + 1, len(counts) + 1, numPartitions=1).toDF(
            "row_no"
        )
        rows = rows.unionByName(padding, allowMissingColumns=True)
    row_no = F.col("row_no")
    count = F.when(
        row_no <= len(counts),
        F.element_at(array_literal(counts, _RELEASE_COUNT_SCHEMA), row_no.cast("int")),
    )
    dump = rows.withColumn("count", count).select("row_no", *FLAT_COLUMNS, "count.*")
    with export.publishing() as draft:
        write_csv(dump.drop("row_no"), draft.folder)
    return dump


def _release_counts(staging: Staging, version: Decimal | None) -> list[dict]:
    """Count release rows, live or not, per version. For a given version, return a single count, even if it is 0.

    The version type has five digits, which bounds the number of rows collected to the driver.
    """
    release_rows = join_releases_to_files(staging)
    file_count = F.count("*").alias("file_count")
    if version is None:
        counts = release_rows.groupBy("release_version").agg(file_count)
    else:
        version_rows = release_rows.where(version_equals("release_version", version))
        counts = version_rows.agg(
            F.max("release_version").alias("release_version"), file_count
        )
    sorted_counts = sorted(
        counts.collect(),
        key=lambda row: (row.release_version is not None, row.release_version),
    )
    return [row.asDict() for row in sorted_counts]
