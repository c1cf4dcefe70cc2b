"""Validation, deduplication and change detection for corrections to the participant table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.encoding import decode_or_null, undecodable_columns
from shelfwright.operators.joins import skew_join
from shelfwright.operators.scoping import lookup_public_ids
from shelfwright.schemas import PARTICIPANT_FIELDS
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize

# Sort order of a participant's changes; the last one takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the deduplicated invalid changes with their raw bytes and a ``bad_columns`` list."""
    return (
        changes.where(~_is_valid_change(changes))
        .distinct()
        .withColumn("bad_columns", undecodable_columns(changes))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each participant, decoded."""
    change = F.struct(*CHANGE_ORDER, "withdrawn", *PARTICIPANT_FIELDS)
    return (
        decode_or_null(changes.where(_is_valid_change(changes)))
        .groupBy("participant_id")
        .agg(F.max(change).alias("latest"))
        .select("participant_id", "latest.*")
    )


def get_effective_changes(
    participants: DataFrame, latest_changes: DataFrame
) -> DataFrame:
    """Drop no-op changes and add a ``status`` of inserted, updated or removed to the rest."""
    values = F.struct(*PARTICIPANT_FIELDS)
    stored_values = F.col("stored")
    status = (
        F.when(F.col("withdrawn"), F.when(stored_values.isNotNull(), "removed"))
        .when(stored_values.isNull(), "inserted")
        .when(stored_values != values, "updated")
    )
    joined = latest_changes.join(
        participants.select("participant_id", values.alias("stored")),
        "participant_id",
        "left",
    )
    return (
        joined.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .drop("stored")
    )


def split_upserts_and_deletes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded changes into the upserts and deletes for a merge."""
    return changes.where(~F.col("withdrawn")), changes.where("withdrawn")


def get_linked_public_ids(staging: Staging, participants: DataFrame) -> DataFrame:
    """Return the public ids of files linked to any of the participants. Expects one row per participant."""
    links = skew_join(
        staging.file_participant,
        participants.select("participant_id"),
        "participant_id",
        "left_semi",
    )
    return lookup_public_ids(staging, materialize(links.select("file_id").distinct()))


def _is_valid_change(changes: DataFrame) -> Column:
    """Check that every column can be decoded. Withdrawals are always valid, since their values are not used."""
    return F.col("withdrawn") | (F.size(undecodable_columns(changes)) == 0)
