"""Streaming jobs that update documents as requests, links, release rows or corrections arrive.

Each micro-batch rebuilds the affected documents with the same operators as the batch jobs, so updates are
idempotent and independent of arrival order.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.functions.versions import is_live, parse_optional_version
from shelfwright.operators.changes import change_set, resolve_sunset_to_delete
from shelfwright.operators.documents import (
    prepare_for_publication,
    build_repository_documents,
    build_search_documents,
)
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.joins import hashing_small_partitions
from shelfwright.operators.participants import (
    CHANGE_ORDER,
    get_latest_changes,
    get_linked_public_ids,
    get_invalid_changes,
    split_upserts_and_deletes,
)
from shelfwright.operators.releases import get_latest_release
from shelfwright.operators.requests import get_accepted_file_requests
from shelfwright.operators.scoping import (
    FULL_SCOPE,
    filter_by_public_ids,
    lookup_public_ids,
)
from shelfwright.plans.indexing import build_index
from shelfwright.schemas import (
    DOCUMENT_SCHEMA,
    REPOSITORY_DOCUMENT_SCHEMA,
    TEXT_LIST,
    VERSION,
    with_fields,
)
from shelfwright.session import run_concurrently
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import leaves_no_scratch, materialize
from shelfwright.storage.table import StoredTable
from shelfwright.storage.workspace import Workspace
from shelfwright.streaming.batches import (
    DEFAULT_TRIGGER,
    Pace,
    append_idempotent,
    run_stream,
)


def stream_file_requests_sync(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the single-file sync for every file in the request stream, one micro-batch of ids at a time."""
    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    staging = read_staging(spark, data_dir)
    sunset = resolve_sunset_to_delete(staging, FULL_SCOPE)

    def sync_requested_files(batch_df: DataFrame, batch_id: int) -> None:
        changes = change_set(
            filter_by_public_ids(staging, batch_df.distinct()), FULL_SCOPE, sunset
        )
        index.merge(changes.surviving_updates(), changes.deletes)

    requests = get_accepted_file_requests(pace.stream(spark, data_dir, "index_request"))
    run_stream(
        requests.select(F.col("doc_id").alias("dl_file_id")),
        sync_requested_files,
        workspace.within("file_requests"),
        pace,
    )
    return flatten(index.read())


def stream_link_documents(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Build a new index incrementally as participant links arrive, keeping each document's lists in order."""
    state = Workspace(spark, work_dir).within("link_documents")
    stream = pace.stream(spark, data_dir, "file_participant")
    links = state.table("links").create(stream.schema)
    index = state.index().create(DOCUMENT_SCHEMA)
    staging = read_staging(spark, data_dir)

    def add_links(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(links, batch_df, batch_id)
        affected = _get_affected_staging(
            batch_df, staging.replacing(file_participant=links.read()), index
        )
        index.merge(build_search_documents(build_file_facts(affected)))

    run_stream(stream, add_links, state, pace)
    return flatten(index.read())


def stream_release_documents(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert repository documents as release rows arrive, and reassign the release label on a newer release."""
    state = Workspace(spark, work_dir).within("release_documents")
    stream = pace.stream(spark, data_dir, "ar_file_info")
    releases = state.table("releases").create(stream.schema)
    documents = state.table("documents", "file_id").create(REPOSITORY_DOCUMENT_SCHEMA)
    staging = read_staging(spark, data_dir)

    def add_releases(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(releases, batch_df, batch_id)
        labelled_version = parse_optional_version(documents.notes.get("newest_release"))
        latest_version = _max_version(
            labelled_version,
            get_latest_release(staging.replacing(ar_file_info=batch_df)),
        )
        affected = _get_affected_staging(
            batch_df.where(is_live()),
            staging.replacing(ar_file_info=releases.read()),
            documents,
        )
        upserts = build_repository_documents(
            build_file_facts(affected, mark_sole=True),
            F.lit(latest_version).cast(VERSION),
        )
        if labelled_version is not None and latest_version > labelled_version:
            upserts = upserts.unionByName(
                _remove_label(documents.read(), except_for=affected)
            )
        with hashing_small_partitions(spark):
            documents.merge(
                upserts,
                newest_release=None if latest_version is None else str(latest_version),
            )

    run_stream(stream, add_releases, state, pace)
    return prepare_for_publication(documents.read())


@leaves_no_scratch
def stream_participant_reindex(
    spark: SparkSession,
    data_dir: str,
    pace: Pace = DEFAULT_TRIGGER,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply a stream of corrections and withdrawals to the participant table and reindex the affected documents.

    The timestamp of each participant's latest change is stored, so a late-arriving older change cannot overwrite it.
    """
    state = Workspace(spark, work_dir).within("participant_reindex")
    stream = pace.stream(spark, data_dir, "participant_change")
    participants = state.working_participants(data_dir)
    index = state.index()
    applied_changes = state.table("winners", "participant_id").create(
        stream.select("participant_id", *CHANGE_ORDER).schema
    )
    quarantine = state.quarantine("participant_change", "change_id")
    quarantine.create(with_fields(stream.schema, bad_columns=TEXT_LIST))
    staging = read_staging(spark, data_dir)
    if not index.exists():
        build_index(staging, index)

    def apply_changes(batch_df: DataFrame, batch_id: int) -> None:
        participant_ids = batch_df.select("participant_id").distinct()
        latest_changes = materialize(
            _drop_superseded_changes(
                get_latest_changes(batch_df),
                applied_changes.read(matching=participant_ids),
            )
        )
        affected, *_ = run_concurrently(
            spark,
            lambda: filter_by_public_ids(
                staging, get_linked_public_ids(staging, latest_changes)
            ),
            lambda: quarantine.merge(get_invalid_changes(batch_df)),
            lambda: applied_changes.merge(latest_changes),
            lambda: participants.merge(*split_upserts_and_deletes(latest_changes)),
        )
        updated_staging = affected.replacing(participant=participants.read())
        rebuilt_docs = build_search_documents(
            build_file_facts(updated_staging, mark_sole=True, store_links=False)
        )
        with hashing_small_partitions(spark):
            index.merge(
                rebuilt_docs,
                deletes=affected.data_file.select(F.col("dl_file_id").alias("doc_id")),
            )

    run_stream(stream, apply_changes, state, pace)
    return flatten(index.read())


def _get_affected_staging(
    batch_df: DataFrame, staging: Staging, documents: StoredTable
) -> Staging:
    """Return the staging data affected by the batch, or all of it if no documents have been written yet."""
    return (
        staging
        if documents.is_unwritten()
        else filter_by_public_ids(staging, lookup_public_ids(staging, batch_df))
    )


def _remove_label(documents: DataFrame, except_for: Staging) -> DataFrame:
    """Return the labelled documents with their release label cleared, excluding those about to be rebuilt."""
    excluded_ids = except_for.data_file.select(
        F.col("dl_file_id").alias("file_id")
    ).distinct()
    labelled_docs = documents.where(F.col("release_version").isNotNull()).join(
        excluded_ids, "file_id", "left_anti"
    )
    return labelled_docs.withColumn("release_version", F.lit(None))


def _drop_superseded_changes(
    changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Drop changes older than the participant's last applied change. Ties are kept so a retried batch can finish."""
    recorded = applied_changes.select(
        "participant_id", F.struct(*CHANGE_ORDER).alias("recorded")
    )
    is_current = F.col("recorded").isNull() | (
        F.struct(*CHANGE_ORDER) >= F.col("recorded")
    )
    return (
        changes.join(recorded, "participant_id", "left")
        .where(is_current)
        .drop("recorded")
    )


def _max_version(*versions: Decimal | None) -> Decimal | None:
    return max((version for version in versions if version is not None), default=None)
