"""Propagate participant corrections, registrations and withdrawals to staging and the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import VerificationError
from shelfwright.functions.encoding import decode_or_null, undecodable_columns
from shelfwright.functions.nested import flatten
from shelfwright.operators.documents import build_search_documents
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.merging import merge_rows
from shelfwright.operators.participants import (
    get_effective_changes,
    get_latest_changes,
    get_linked_public_ids,
    get_invalid_changes,
    split_upserts_and_deletes,
)
from shelfwright.operators.scoping import filter_by_public_ids
from shelfwright.operators.slots import remove_slots, find_slots_by_study_id
from shelfwright.schemas import (
    DOCUMENT_SCHEMA,
    PARTICIPANT_FIELDS,
    STUDY_ID_LIST,
    without_fields,
)
from shelfwright.session import run_concurrently
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.sources.tables import read_table
from shelfwright.storage.scratch import (
    leaves_no_scratch,
    materialize,
    materialize_with_metrics,
)
from shelfwright.storage.workspace import Workspace


def participant_decode(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode the binary columns of each change as strict UTF-8, and quarantine rows that fail to decode."""
    changes = read_table(spark, data_dir, "participant_change").distinct()
    checked = changes.withColumn("bad_columns", undecodable_columns(changes))
    quarantine = Workspace(spark, work_dir).quarantine("undecodable_participant_change")
    quarantine.replace(checked.where(F.size("bad_columns") > 0))
    return decode_or_null(checked).select(
        "change_id", "participant_id", *PARTICIPANT_FIELDS, "bad_columns"
    )


def participant_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each participant's latest valid change into the participant table, and return each row with its status.

    The merged table is a copy in the work directory, to be loaded into staging. Until then, index runs
    continue to read participants from their data directory.
    """
    workspace = Workspace(spark, work_dir)
    participants = workspace.working_participants(data_dir)
    changes = read_table(spark, data_dir, "participant_change")
    pending_changes = get_effective_changes(
        participants.read(), get_latest_changes(changes)
    )
    (effective_changes, metrics), _ = run_concurrently(
        spark,
        lambda: materialize_with_metrics(pending_changes, count=F.count("*")),
        lambda: workspace.quarantine("participant_change").replace(
            get_invalid_changes(changes)
        ),
    )
    if metrics["count"]:
        participants.merge(*split_upserts_and_deletes(effective_changes))
    statuses = effective_changes.select("participant_id", "status")
    return (
        participants.read()
        .join(statuses, "participant_id", "left")
        .fillna({"status": "unchanged"})
    )


@leaves_no_scratch
def participant_change_reindex(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the minimal change set that applies the pending participant changes to the search documents.

    Only documents linked to a changed participant are built, once before and once after applying
    the changes.
    """
    staging = read_staging(spark, data_dir)
    latest_changes = get_latest_changes(
        read_table(spark, data_dir, "participant_change")
    )
    effective_changes = materialize(
        get_effective_changes(staging.participant, latest_changes)
    )
    before = filter_by_public_ids(
        staging, get_linked_public_ids(staging, effective_changes)
    )
    merged = merge_rows(
        staging.participant,
        ["participant_id"],
        *split_upserts_and_deletes(effective_changes),
    )
    after = before.replacing(participant=materialize(merged))

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "create").when(new.isNull(), "delete").otherwise("update")
    )
    change_set = Workspace(spark, work_dir).table("participant_change_set")
    change_set.replace(
        _build_packed_documents(before, "old")
        .join(_build_packed_documents(after, "new"), "doc_id", "full")
        .where(~old.eqNullSafe(new))
        .select("doc_id", action.alias("action"), "new.*")
    )
    return flatten(change_set.read())


@leaves_no_scratch
def participant_withdrawal_scrub(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove the slots of withdrawn participants from the stored documents, without rebuilding the index.

    The index identifies participants only by study id, so a slot is removed even if another participant
    shares the id. Documents with no remaining participants are deleted.
    """
    withdrawals = get_latest_changes(
        read_table(spark, data_dir, "participant_change")
    ).where("withdrawn")
    withdrawn_participants = read_table(spark, data_dir, "participant").join(
        withdrawals, "participant_id", "left_semi"
    )
    study_ids = materialize(
        withdrawn_participants.where(F.col("redcap_id") != "")
        .select("redcap_id")
        .distinct()
    )

    workspace = Workspace(spark, work_dir)
    index = workspace.working_index(data_dir)
    scrubbed = workspace.table("scrubbed_documents")
    stored = index.read()
    has_participants = F.size(STUDY_ID_LIST) > 0
    scrubbed.replace(
        remove_slots(
            stored, materialize(find_slots_by_study_id(stored, study_ids))
        ).select(
            "doc_id",
            F.when(has_participants, "update").otherwise("delete").alias("action"),
            "slots_removed",
            F.when(has_participants, F.col("cases")).alias("cases"),
        )
    )

    def verify_no_withdrawn_slots(written: DataFrame) -> None:
        if n_remaining := find_slots_by_study_id(written, study_ids).count():
            raise VerificationError(
                f"{n_remaining} slots still name a withdrawn participant"
            )

    # Rewrite the index: a merge would only logically delete the old slots and leave them in the data files.
    index.replace(
        _with_scrubbed_cases(stored, scrubbed.read()), check=verify_no_withdrawn_slots
    )
    return flatten(scrubbed.read())


def _with_scrubbed_cases(stored: DataFrame, scrubbed: DataFrame) -> DataFrame:
    changes = scrubbed.select("doc_id", F.struct("action", "cases").alias("scrub"))
    retained_docs = stored.join(changes, "doc_id", "left").where(
        ~F.col("scrub.action").eqNullSafe("delete")
    )
    return retained_docs.withColumn("cases", F.coalesce("scrub.cases", "cases")).select(
        *stored.columns
    )


def _build_packed_documents(staging: Staging, column_name: str) -> DataFrame:
    body = F.struct(*without_fields(DOCUMENT_SCHEMA, "doc_id").names)
    return build_search_documents(build_file_facts(staging)).select(
        "doc_id", body.alias(column_name)
    )
