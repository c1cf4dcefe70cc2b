"""Release reports: the contents, changes and deletes of each release."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.functions.values import array_literal
from shelfwright.functions.versions import (
    VERSION_UPPER_BOUND,
    is_live,
    versions_deleting_row,
)
from shelfwright.operators.changes import (
    get_deletable_sunsets,
    expand_deletes_by_release,
)
from shelfwright.operators.intervals import merge_intervals
from shelfwright.operators.joins import flag_matches
from shelfwright.operators.releases import (
    build_file_histories,
    flag_indexed,
    get_live_file_ids,
    latest_release_subquery,
    build_public_id_histories,
    list_release_versions,
    join_releases_to_files,
)
from shelfwright.schemas import VERSION
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.workspace import read_index


def release_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release rows, live rows and public IDs per release, and flag the newest release."""
    staging = read_staging(spark, data_dir)
    counts = (
        join_releases_to_files(staging)
        .groupBy("release_version")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(is_live()).alias("live_count"),
            F.count_distinct("dl_file_id").alias("n_public_ids"),
        )
    )
    is_newest = F.col("release_version") == latest_release_subquery(staging)
    return counts.withColumn("is_newest", F.coalesce(is_newest, F.lit(False)))


def release_deletes(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Preview the deletes of each release's run, and flag files that are still live."""
    staging = read_staging(spark, data_dir)
    deletes = expand_deletes_by_release(
        get_deletable_sunsets(staging), list_release_versions(staging)
    )
    deletes = flag_matches(deletes, get_live_file_ids(staging), "file_id", "still_live")
    return flag_indexed(deletes, read_index(spark, data_dir, index_dir)).select(
        "release_version", "dl_file_id", "n_actions", "still_live", "in_index"
    )


def missed_deletes(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Find fully sunset files that no run deletes because their ID is shared or no release maps to their sunset."""
    staging = read_staging(spark, data_dir)
    has_deleting_release = ~is_live() & (
        F.size(versions_deleting_row(list_release_versions(staging))) > 0
    )
    file_histories = build_file_histories(
        staging, is_reached=F.bool_or(has_deleting_release)
    )
    id_histories = build_public_id_histories(
        file_histories, is_reached=F.bool_or("is_reached")
    )
    is_shared = F.col("n_files") > 1
    missed = id_histories.where(
        F.col("is_released") & ~F.col("is_live") & (is_shared | ~F.col("is_reached"))
    ).select(
        "dl_file_id",
        F.when(is_shared, "shared_id").otherwise("sunset_not_reached").alias("reason"),
        "last_sunset",
    )
    return flag_indexed(missed, read_index(spark, data_dir, index_dir))


def release_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each public ID's release rows into contiguous version spans, showing withdrawals and re-releases."""
    spans = merge_intervals(
        _release_intervals(read_staging(spark, data_dir)), ["dl_file_id"]
    )
    return spans.select(
        "dl_file_id",
        "span_no",
        F.col("start").alias("from_version"),
        F.nullif("end", F.lit(VERSION_UPPER_BOUND))
        .cast(VERSION)
        .alias("until_version"),
        F.col("weight").alias("n_rows"),
    )


def release_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the public files that each release added, removed, replaced or reclassified.

    A public ID changes exactly where an interval of one of its files or metadata types starts or ends.
    Examining only those boundaries avoids comparing the state of every ID at every release.
    """
    intervals = _membership_intervals(read_staging(spark, data_dir))
    changes = (
        intervals.selectExpr(
            "dl_file_id",
            "is_file",
            "stack(2, start, 1, end, -1) AS (release_version, step)",
        )
        .where(F.col("release_version").isNotNull())
        .groupBy("dl_file_id", "release_version")
        .agg(
            F.sum(F.when(F.col("is_file"), F.col("step")).otherwise(0)).alias(
                "file_gain"
            ),
            F.bool_or("is_file").alias("files_differ"),
        )
        .withColumn(
            "files_after",
            F.sum("file_gain").over(
                Window.partitionBy("dl_file_id").orderBy("release_version")
            ),
        )
        .withColumn("files_before", F.col("files_after") - F.col("file_gain"))
    )
    change_type = (
        F.when(F.col("files_before") == 0, "added")
        .when(F.col("files_after") == 0, "removed")
        .when(F.col("files_differ"), "replaced")
        .otherwise("reclassified")
    )
    return changes.select(
        "release_version",
        "dl_file_id",
        change_type.alias("change_type"),
        "files_before",
        "files_after",
    )


def _release_intervals(staging: Staging) -> DataFrame:
    """Return the release rows of public files as version intervals, excluding rows that never took effect."""
    end = F.coalesce("release_sunset_version", F.lit(VERSION_UPPER_BOUND))
    release_rows = join_releases_to_files(staging).where(
        F.col("dl_file_id").isNotNull() & (F.col("release_version") < end)
    )
    return release_rows.withColumns(
        {"start": F.col("release_version"), "end": end, "weight": F.lit(1)}
    )


def _membership_intervals(staging: Staging) -> DataFrame:
    """Return the release intervals during which each file and metadata type belongs to a public ID."""
    later_releases = F.filter(
        array_literal(list_release_versions(staging), VERSION),
        lambda v: v >= F.col("end"),
    )
    members = (
        _release_intervals(staging)
        # A sunset only takes effect in the first release at or after the sunset version.
        .withColumn(
            "end", F.coalesce(F.get(later_releases, 0), F.lit(VERSION_UPPER_BOUND))
        )
        .selectExpr(
            "*", "stack(2, true, file_id, false, metadata_type_id) AS (is_file, member)"
        )
        .where(F.col("member").isNotNull())
    )
    intervals = merge_intervals(members, ["dl_file_id", "is_file", "member"])
    return intervals.withColumn(
        "end", F.nullif("end", F.lit(VERSION_UPPER_BOUND)).cast(VERSION)
    )
