"""Participant reports: file summaries, study ID collisions and file-sharing groups."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.functions.values import (
    file_size_or_zero,
    null_if_empty_string,
    empty_array_if_null,
)
from shelfwright.functions.versions import is_live
from shelfwright.operators.flat import get_participant_links
from shelfwright.operators.graphs import connected_components
from shelfwright.operators.joins import skew_join
from shelfwright.operators.releases import get_live_files
from shelfwright.sinks.json_documents import read_json, write_json
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import materialize
from shelfwright.storage.workspace import Workspace


def participant_documents(
    spark: SparkSession, data_dir: str, n_newest: int = 5, work_dir: str | None = None
) -> DataFrame:
    """Export one JSON document per participant, summarizing their live files and listing the newest ones."""
    staging = read_staging(spark, data_dir)
    participant_files = materialize(
        skew_join(
            staging.file_participant.dropna().distinct(),
            _live_file_attributes(staging),
            "file_id",
        )
    )
    totals = participant_files.groupBy("participant_id").agg(
        F.count("*").alias("n_files"), F.sum("bytes").alias("total_bytes")
    )
    strategies = (
        participant_files.select(
            "participant_id", F.explode("strategies").alias("experimental_strategy")
        )
        .groupBy("participant_id", "experimental_strategy")
        .agg(F.count("*").alias("n_files"))
        .groupBy("participant_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("experimental_strategy", "n_files"))
            ).alias("strategies")
        )
    )
    # Spark applies the rank limit before the shuffle, so a heavily linked participant never needs a full sort.
    newest_files = (
        participant_files.withColumn(
            "age",
            F.row_number().over(
                Window.partitionBy("participant_id").orderBy(F.desc("file_id"))
            ),
        )
        .where(F.col("age") <= n_newest)
        .groupBy("participant_id")
        .agg(F.sort_array(F.collect_list("file_id"), asc=False).alias("newest_files"))
    )
    documents = staging.participant.select("participant_id", "redcap_id")
    for summary in (totals, strategies, newest_files):
        documents = documents.join(summary, "participant_id", "left")
    documents = documents.fillna(0, ["n_files", "total_bytes"]).withColumns(
        {name: empty_array_if_null(name) for name in ("strategies", "newest_files")}
    )
    with Workspace(spark, work_dir).export(
        "participant_documents"
    ).publishing() as draft:
        write_json(documents, draft.folder)
    return read_json(spark, draft.folder, documents.schema)


def participant_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants whose study IDs collide in search, which ignores hyphens, spaces and case."""
    staging = read_staging(spark, data_dir)
    normalized_id = F.translate(
        "redcap_id", f"{ascii_uppercase}- ", ascii_lowercase
    ).alias("bare_id")
    participants = staging.participant.select(
        "participant_id", "redcap_id", normalized_id
    ).where(F.col("bare_id") != "")
    collision_groups = (
        participants.groupBy("bare_id")
        .agg(
            F.count("*").alias("group_size"),
            F.min("participant_id").alias("first_participant_id"),
        )
        .where(F.col("group_size") > 1)
    )
    duplicate_flags = participants.groupBy("redcap_id").agg(
        (F.count("*") > 1).alias("exact_twin")
    )
    file_counts = staging.file_participant.groupBy("participant_id").agg(
        F.count_distinct("file_id").alias("n_files")
    )
    collisions = skew_join(
        skew_join(participants, collision_groups, "bare_id"),
        duplicate_flags,
        "redcap_id",
    )
    return collisions.join(file_counts, "participant_id", "left").select(
        *participants.columns,
        "group_size",
        "first_participant_id",
        "exact_twin",
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
    )


def participant_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group participants connected by shared live files; each group can be embargoed or reindexed independently.

    Each participant of a file gets an edge to the file's minimum participant ID, its anchor. This yields the
    same connected components as pairwise edges would, with only one edge per file-participant link.
    """
    staging = read_staging(spark, data_dir)
    links = get_participant_links(staging).select("file_id", "participant_id")
    anchors = links.groupBy("file_id").agg(F.min("participant_id").alias("anchor"))
    anchors = materialize(anchors.join(get_live_files(staging), "file_id", "left_semi"))
    edges = (
        skew_join(links, anchors, "file_id")
        .select("participant_id", "anchor")
        .toDF("a", "b")
    )
    components = connected_components(edges.where(F.col("a") != F.col("b")).distinct())

    members = materialize(
        staging.participant.select(F.col("participant_id").alias("node"))
        .join(components, "node", "left")
        .join(anchors.groupBy(F.col("anchor").alias("node")).count(), "node", "left")
        .selectExpr(
            "node",
            "coalesce(component, node) AS component",
            "coalesce(count, 0) AS anchored_files",
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("n_participants"),
        F.sum("anchored_files").alias("n_files"),
    )
    return skew_join(members, groups, "component").select(
        F.col("node").alias("participant_id"), "group_id", "n_participants", "n_files"
    )


def _live_file_attributes(staging: Staging) -> DataFrame:
    """Return each live file with its size in ``bytes`` and the distinct ``strategies`` of its live rows."""
    strategies = (
        staging.ar_file_info.where(is_live())
        .join(staging.metadata_type, "metadata_type_id", "left")
        .groupBy("file_id")
        .agg(
            F.collect_set(null_if_empty_string("experimental_strategy")).alias(
                "strategies"
            )
        )
    )
    return staging.data_file.select(
        "file_id", file_size_or_zero("file_size").alias("bytes")
    ).join(strategies, "file_id")
