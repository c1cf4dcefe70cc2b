"""Jobs that build the search index from staging and keep it in sync."""

import logging
from collections.abc import Sequence
from itertools import batched, dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.functions.versions import parse_version
from shelfwright.operators.changes import get_deletable_sunsets, build_run_change_set
from shelfwright.operators.documents import DroppedRowCounter, build_search_documents
from shelfwright.operators.flat import (
    FLAT_COLUMNS,
    build_file_facts,
    denormalise_catalog,
)
from shelfwright.operators.joins import hashing_small_partitions
from shelfwright.operators.merging import conform_to_schema
from shelfwright.operators.releases import list_release_versions
from shelfwright.operators.replay import compute_net_release_changes
from shelfwright.operators.scoping import (
    FULL_SCOPE,
    Scope,
    snapshot_as_of,
    filter_by_release,
)
from shelfwright.schemas import DOCUMENT_SCHEMA, INDEX_NAME, VERSION, with_fields
from shelfwright.sinks.payload_files import read_change_set
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import (
    leaves_no_scratch,
    materialize,
    materialize_partitioned,
)
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace

log = logging.getLogger(__name__)

BACKFILLED_DOCUMENT_SCHEMA = with_fields(DOCUMENT_SCHEMA, written_by=VERSION)

# Public ids that the single-file sync refreshes by default.
DEFAULT_PUBLIC_IDS = (
    "7c1e5a90-3b2d-4f68-9a41-d05be6c8f273",
    "e92f4b06-81d7-4c3a-b5e8-6f0a27d1c954",
)


def flat_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish live files joined with participants, DOIs and metadata as a denormalised table for analysts."""
    table = Workspace(spark, work_dir).table("flat_rows")
    table.replace(
        denormalise_catalog(read_staging(spark, data_dir)).select(
            *FLAT_COLUMNS, "release_version"
        )
    )
    return table.read()


@leaves_no_scratch
def index_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fully rebuild the search index, with one nested document per live public file."""
    index = Workspace(spark, work_dir).index()
    build_index(read_staging(spark, data_dir), index)
    return flatten(index.read())


@leaves_no_scratch
def index_rollback(
    spark: SparkSession,
    data_dir: str,
    version: str = "6.0",
    work_dir: str | None = None,
) -> DataFrame:
    """Build a separate index from the release rows that were live as of an earlier version."""
    release = parse_version(version)
    index = Workspace(spark, work_dir).index(f"{INDEX_NAME}_as_of_{release}")
    build_index(snapshot_as_of(read_staging(spark, data_dir), release), index)
    return flatten(index.read())


@leaves_no_scratch
def index_sync_all(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert every live file's document, then delete the files that the latest release sunsets."""
    return _run_sync(spark, data_dir, FULL_SCOPE, work_dir)


@leaves_no_scratch
def index_sync_file(
    spark: SparkSession,
    data_dir: str,
    public_ids: str | Sequence[str] = DEFAULT_PUBLIC_IDS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert or delete the document for each public id. Multiple ids are synced independently in a single pass."""
    return _run_sync(spark, data_dir, Scope.parse(public_ids), work_dir)


@leaves_no_scratch
def index_sync_release(
    spark: SparkSession,
    data_dir: str,
    version: str = "2.5",
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the documents of one release, then delete the files that it sunsets."""
    return _run_sync(spark, data_dir, Scope.parse(version=version), work_dir)


@leaves_no_scratch
def change_set_apply(
    spark: SparkSession, data_dir: str, payload_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge an exported change set into the index, so that exactly the reviewed changes are applied."""
    changes = read_change_set(spark, payload_dir)
    index = Workspace(spark, work_dir).working_index(data_dir)
    index.merge(changes.surviving_updates(stored=True), changes.deletes)
    return flatten(index.read())


@leaves_no_scratch
def release_backfill(
    spark: SparkSession,
    data_dir: str,
    releases_per_step: int = 4,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill an empty index as if every release had been synced in order, resuming if previously interrupted."""
    index = Workspace(spark, work_dir).index(f"{INDEX_NAME}_backfill")
    backfill_index(read_staging(spark, data_dir), index, releases_per_step)
    return flatten(index.read())


def build_index(staging: Staging, index: StoredTable) -> None:
    """Write all documents with the current mapping. The previous index stays available until the write completes."""
    dropped_counter = DroppedRowCounter()
    facts = build_file_facts(staging, mark_sole=True, store_links=False)
    with hashing_small_partitions(index.spark):
        index.replace(
            conform_to_schema(
                build_search_documents(facts, dropped_counter), DOCUMENT_SCHEMA
            )
        )
    index.annotate(**dropped_counter.report())


def sync_index(staging: Staging, index: StoredTable, scope: Scope = FULL_SCOPE) -> None:
    """Apply a run's change set to the index in a single idempotent merge.

    Values are cast to the types in the index's mapping, and fields that staging does not supply are preserved.
    """
    dropped_counter = DroppedRowCounter()
    changes = build_run_change_set(staging, scope, dropped_counter)
    index.merge(
        changes.surviving_updates(), changes.deletes, rewrite=scope == FULL_SCOPE
    )
    index.annotate(**dropped_counter.report())


def backfill_index(
    staging: Staging, index: StoredTable, releases_per_step: int
) -> None:
    """Apply all releases starting from the first one that the index has not recorded as applied.

    All steps are computed in one pass over staging. Each step's merge then commits its applied releases with its data.
    """
    if releases_per_step < 1:
        raise ValueError(f"a step needs at least one release, not {releases_per_step}")
    applied = set(
        index.create(BACKFILLED_DOCUMENT_SCHEMA).notes.get("applied_releases", [])
    )
    versions = list_release_versions(staging)
    pending = list(dropwhile(lambda version: str(version) in applied, versions))
    if not pending:
        return
    sunsets = materialize(get_deletable_sunsets(staging))
    pending_staging = (
        staging
        if pending == versions
        else filter_by_release(staging, F.col("release_version") >= pending[0])
    )
    upserts, deletes = compute_net_release_changes(
        sunsets, pending, pending_staging, releases_per_step
    )
    with hashing_small_partitions(index.spark):
        upserts = materialize_partitioned(
            upserts.select(
                "step", *DOCUMENT_SCHEMA.names, F.col("turn").alias("written_by")
            ),
            "step",
        )
    deletes = materialize_partitioned(deletes.select("step", "doc_id"), "step")
    for step, step_versions in enumerate(batched(pending, releases_per_step)):
        in_step = F.col("step") == step
        applied_after_step = [
            str(version) for version in versions if version <= step_versions[-1]
        ]
        index.merge(
            upserts.where(in_step),
            deletes.where(in_step),
            applied_releases=applied_after_step,
        )
        log.info("applied releases %s to %s", step_versions[0], step_versions[-1])


def _run_sync(
    spark: SparkSession, data_dir: str, scope: Scope, work_dir: str | None
) -> DataFrame:
    index = Workspace(spark, work_dir).working_index(data_dir)
    sync_index(read_staging(spark, data_dir), index, scope)
    return flatten(index.read())
