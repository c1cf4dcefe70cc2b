"""Diagnostic reports for the index: unindexed files, conflicting values and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.versions import is_live
from shelfwright.operators.documents import FIRST_ROW_FIELDS
from shelfwright.operators.flat import build_file_facts, get_participant_links
from shelfwright.operators.joins import flag_matches, skew_join
from shelfwright.operators.ordering import sequence_groups
from shelfwright.operators.releases import get_live_file_ids
from shelfwright.sources.staging import read_staging
from shelfwright.storage.scratch import materialize


def unindexed_live_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each unindexed live file is excluded, and whether another version covers its public id."""
    staging = read_staging(spark, data_dir)
    live_rows = flag_matches(
        staging.ar_file_info.where(is_live()),
        staging.metadata_type,
        "metadata_type_id",
        "known",
    )
    live_files = live_rows.groupBy("file_id").agg(
        (~F.bool_or("known")).alias("no_metadata")
    )
    linked_files = (
        get_participant_links(staging)
        .select("file_id", F.lit(True).alias("linked"))
        .distinct()
    )
    files = (
        staging.data_file.join(live_files, "file_id")
        .join(linked_files, "file_id", "left")
        .select(
            "file_id",
            "dl_file_id",
            F.col("dl_file_id").isNull().alias("no_public_id"),
            F.col("linked").isNull().alias("no_participant"),
            "no_metadata",
        )
    )
    files = materialize(files)
    is_unindexed = (
        F.col("no_public_id") | F.col("no_participant") | F.col("no_metadata")
    )
    indexed_ids = files.where(~is_unindexed).select("dl_file_id").distinct()
    unindexed_files = flag_matches(
        files.where(is_unindexed), indexed_ids, "dl_file_id", "covered_by_other"
    )
    return unindexed_files.select(*files.columns, "covered_by_other")


def first_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conflicting values dropped when a document takes its scalar fields from its first flat row.

    The most important case is a file marked as both open and controlled.
    """
    facts = build_file_facts(read_staging(spark, data_dir), participant_fields=())
    facts = facts.where("is_release AND dl_file_id IS NOT NULL")
    releases = materialize(
        facts.select(F.col("dl_file_id").alias("doc_id"), "release", "n_rows")
    )
    first_releases = (
        releases.groupBy("doc_id")
        .agg(F.min("release").alias("first"), F.count("*").alias("n_releases"))
        .where(F.col("n_releases") > 1)
    )
    fields = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"first.{name}").cast("string").alias("kept_value"),
            F.col(f"release.{name}").cast("string").alias("value"),
        )
        for name in FIRST_ROW_FIELDS
    ]
    # Wrap values in a struct, because collect_set would otherwise drop nulls.
    hidden_values = F.sort_array(F.collect_set(F.struct("value")))["value"]
    return (
        skew_join(releases, first_releases, "doc_id")
        .select("doc_id", "n_rows", F.inline(F.array(*fields)))
        .where(~F.col("value").eqNullSafe(F.col("kept_value")))
        .groupBy("doc_id", "field", "kept_value")
        .agg(
            hidden_values.alias("hidden_values"), F.sum("n_rows").alias("n_hidden_rows")
        )
    )


def document_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out of each document, and flag those with multiple slots but only one participant."""
    measures = {
        "n_files": F.when(F.col("is_release"), F.col("file_id")),
        "n_participants": F.col("participant.participant_id"),
        "n_dois": F.col("citation.doi"),
        "n_releases": F.col("release.release_version"),
    }
    values = F.posexplode(
        F.array(*(value.cast("string") for value in measures.values()))
    ).alias("measure", "value")
    distinct_values = (
        build_file_facts(read_staging(spark, data_dir), participant_fields=())
        .select(F.col("dl_file_id").alias("doc_id"), "n_rows", values)
        .dropna(subset=["doc_id", "value"])
        .groupBy("doc_id", "measure", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    is_measure = {name: F.col("measure") == i for i, name in enumerate(measures)}
    return (
        distinct_values.groupBy("doc_id")
        .agg(
            F.sum(F.when(is_measure["n_files"], F.col("n_rows"))).alias("n_slots"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in is_measure.items()
            ),
        )
        .withColumn(
            "falsely_multiple", (F.col("n_slots") > 1) & (F.col("n_participants") == 1)
        )
    )


def shared_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions of each public id shared by multiple files. Shared ids are protected from deletes."""
    staging = read_staging(spark, data_dir)
    files = staging.data_file.select("file_id", "dl_file_id", "file_size").where(
        F.col("dl_file_id").isNotNull()
    )
    versions = sequence_groups(
        files, "dl_file_id", ["file_id"], carry=["file_id", "file_size"]
    )
    shared_versions = versions.where(F.col("group_size") > 1)
    return flag_matches(
        shared_versions, get_live_file_ids(staging), "file_id", "is_live"
    ).select(
        "file_id",
        "dl_file_id",
        F.col("group_size").alias("n_versions"),
        F.col("position").alias("version_no"),
        F.col("next.file_id").alias("replaced_by"),
        (F.col("file_size") - F.col("previous.file_size")).alias("size_change"),
        "is_live",
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate uploads: files with the same base name and size under multiple public ids."""
    name = F.col("file_name")
    id_prefix = F.concat("dl_file_id", F.lit("_"))
    base_name = F.when(
        name.startswith(id_prefix), F.substr(name, F.length(id_prefix) + 1)
    ).otherwise(name)
    uploads = (
        read_staging(spark, data_dir)
        .data_file.withColumn("base_name", base_name)
        .where(
            F.col("dl_file_id").isNotNull()
            & (F.col("file_size") > 0)
            & (F.col("base_name") != "")
        )
        .groupBy("file_size", "base_name", "dl_file_id")
        .agg(F.count("*").alias("n_files"), F.min("file_id").alias("file_id"))
    )
    return (
        uploads.groupBy("file_size", "base_name")
        .agg(
            F.count("*").alias("n_public_ids"),
            F.sum("n_files").alias("n_files"),
            F.min_by("dl_file_id", "file_id").alias("original_id"),
        )
        .where(F.col("n_public_ids") > 1)
        .withColumn("spare_bytes", F.col("file_size") * (F.col("n_public_ids") - 1))
        .select(
            "base_name",
            "file_size",
            "n_public_ids",
            "n_files",
            "original_id",
            "spare_bytes",
        )
    )
