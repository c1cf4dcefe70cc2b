"""Build the change set of an index run: the documents to upsert and the ids to delete."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError
from shelfwright.functions.versions import (
    is_live,
    versions_deleting_row,
    get_sunset_for_version,
    version_equals,
)
from shelfwright.operators.documents import DroppedRowCounter, build_search_documents
from shelfwright.operators.flat import build_file_facts
from shelfwright.operators.joins import skew_join
from shelfwright.operators.releases import get_latest_release
from shelfwright.operators.scoping import Scope
from shelfwright.operators.screening import split_by_bloom_filter
from shelfwright.session import run_concurrently
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize


@dataclass(frozen=True)
class ChangeSet:
    """``updates`` holds full documents. ``deletes`` holds one ``doc_id`` per sunset row and may contain duplicates.

    Deletes are applied after updates, so an id that appears in both is deleted.
    """

    updates: DataFrame
    deletes: DataFrame

    def surviving_updates(self, stored: bool = False) -> DataFrame:
        """Exclude updates to deleted ids. Materialized (``stored``) updates are scanned twice instead of shuffled."""
        if not stored:
            return self.updates.join(self.deletes.distinct(), "doc_id", "left_anti")
        unmatched, possible_matches = split_by_bloom_filter(
            self.updates, self.deletes, ["doc_id"]
        )
        return unmatched.unionByName(
            ChangeSet(possible_matches, self.deletes).surviving_updates()
        )


def change_set(
    staging: Staging,
    scope: Scope,
    sunset: Decimal | None,
    drop_counter: DroppedRowCounter | None = None,
    mark_sole: bool = False,
) -> ChangeSet:
    """Build the in-scope documents and the deletes for one sunset version. Earlier sunsets are not reprocessed."""
    return _changes(staging, scope, lambda: sunset, drop_counter, mark_sole)


def build_run_change_set(
    staging: Staging, scope: Scope, drop_counter: DroppedRowCounter | None = None
) -> ChangeSet:
    """Build the change set that a run will apply. Raise ``CatalogError`` if no version determines the deletes."""
    if (
        scope.version is None
        and staging.ar_file_info.where(F.col("release_version").isNotNull()).isEmpty()
    ):
        raise CatalogError(
            "no release row has a version, so there is no telling which files to delete"
        )
    return _changes(
        staging, scope, lambda: resolve_sunset_to_delete(staging, scope), drop_counter
    )


def resolve_sunset_to_delete(staging: Staging, scope: Scope) -> Decimal | None:
    """Return the sunset version to delete, based on the scope's version or else the latest release, if any."""
    version = get_latest_release(staging) if scope.version is None else scope.version
    return None if version is None else get_sunset_for_version(version)


def get_files_with_unique_public_id(
    staging: Staging, needed: DataFrame | None = None
) -> DataFrame:
    """Return the files whose public id is unique. A run deletes only these files.

    If an id is shared, another version may have replaced the sunset one. Files whose ``file_id`` is
    not in ``needed`` may be omitted to avoid shuffling their ids.
    """
    files = staging.data_file.where(F.col("dl_file_id").isNotNull())
    if needed is not None:
        _, candidate_files = split_by_bloom_filter(files, needed, ["file_id"])
        _, files = split_by_bloom_filter(files, candidate_files, ["dl_file_id"])
    return (
        files.groupBy("dl_file_id")
        .agg(F.count("*").alias("n_files"), F.min("file_id").alias("file_id"))
        .where(F.col("n_files") == 1)
        .drop("n_files")
    )


def get_deletable_sunsets(staging: Staging) -> DataFrame:
    """Count release rows as ``n_actions`` per file and sunset version, for files with a unique public id."""
    sunset_rows = staging.ar_file_info.where(~is_live())
    sunsets = sunset_rows.groupBy("file_id", "release_sunset_version").agg(
        F.count("*").alias("n_actions")
    )
    return get_files_with_unique_public_id(staging, needed=sunset_rows).join(
        sunsets, "file_id"
    )


def expand_deletes_by_release(sunsets: DataFrame, versions: list[Decimal]) -> DataFrame:
    """Explode each ``get_deletable_sunsets`` row into one row per ``release_version`` whose run deletes it."""
    return sunsets.withColumn(
        "release_version", F.explode(versions_deleting_row(versions))
    )


def _changes(
    staging: Staging,
    scope: Scope,
    resolve_sunset: Callable[[], Decimal | None],
    drop_counter: DroppedRowCounter | None,
    mark_sole: bool = False,
) -> ChangeSet:
    scoped_staging = scope.narrow(staging)

    def build_deletes() -> DataFrame:
        """Build the deletes, materializing them because they are small and read twice."""
        candidates = staging if scope.public_ids is None else scoped_staging
        sunset_rows = candidates.ar_file_info.where(~is_live())

        def get_doc_ids(release_rows: DataFrame) -> DataFrame:
            files = get_files_with_unique_public_id(
                candidates, needed=release_rows if scope.public_ids is None else None
            )
            return skew_join(release_rows, files, "file_id").select(
                F.col("dl_file_id").alias("doc_id")
            )

        # Finding the latest release scans all release rows, which runs scoped to specific ids rarely need.
        sunset = (
            None
            if scope.public_ids is not None and get_doc_ids(sunset_rows).isEmpty()
            else resolve_sunset()
        )
        if sunset is None:
            return get_doc_ids(sunset_rows).limit(0)
        return materialize(
            get_doc_ids(
                sunset_rows.where(version_equals("release_sunset_version", sunset))
            )
        )

    def build_updates() -> DataFrame:
        return build_search_documents(
            build_file_facts(scoped_staging, mark_sole=mark_sole), drop_counter
        )

    return ChangeSet(
        *run_concurrently(staging.data_file.sparkSession, build_updates, build_deletes)
    )
