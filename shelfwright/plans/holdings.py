"""Reports on the two file groupings: published data sets (DOIs) and uploaded packages."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.functions.values import file_size_or_zero
from shelfwright.operators.flat import get_participant_links
from shelfwright.operators.graphs import resolve_pointer_chains
from shelfwright.operators.joins import flag_matches, skew_join
from shelfwright.operators.ordering import sequence_groups
from shelfwright.operators.releases import (
    build_file_histories,
    flag_indexed,
    get_live_files,
)
from shelfwright.operators.similarity import find_similar_sets
from shelfwright.operators.unions import count_union_members
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import materialize
from shelfwright.storage.workspace import read_index


def doi_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each data set, including how many of its cited files are live, replaced or unavailable."""
    staging = read_staging(spark, data_dir)
    files = build_file_histories(staging).select(
        "file_id", "dl_file_id", "file_size", "is_live"
    )
    cited_files = materialize(
        skew_join(staging.doi_files.dropna().distinct(), files, "file_id")
    )

    is_live = F.col("is_live")
    has_live_version = F.col("has_live_version")
    availability = (
        flag_matches(
            cited_files,
            get_live_files(staging).select("dl_file_id").distinct(),
            "dl_file_id",
            "has_live_version",
        )
        .groupBy("doi_id")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_live).alias("n_live"),
            F.count_if(~is_live & has_live_version).alias("n_replaced"),
            F.count_if(~is_live & ~has_live_version).alias("n_unavailable"),
            F.sum(file_size_or_zero("file_size")).alias("total_bytes"),
        )
    )
    participant_counts = count_union_members(
        cited_files.selectExpr("doi_id AS union_id", "file_id AS set_id"),
        get_participant_links(staging).selectExpr(
            "file_id AS set_id", "participant_id AS member"
        ),
    ).toDF("doi_id", "n_participants")
    return (
        staging.doi.join(availability, "doi_id", "left")
        .join(participant_counts, "doi_id", "left")
        .fillna(0)
    )


def similar_doi_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-duplicate data sets, such as unlinked editions, by the Jaccard similarity of their files."""
    pairs = find_similar_sets(
        _cited_files(read_staging(spark, data_dir)), Fraction(str(threshold))
    )
    doi_pairs = pairs.withColumnsRenamed({"a": "doi_id_a", "b": "doi_id_b"})
    return doi_pairs.withColumn("similarity", F.col("n_shared") / F.col("n_either"))


def package_summary(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count the released, live and searchable files in each uploaded package."""
    files = flag_indexed(
        build_file_histories(read_staging(spark, data_dir)),
        read_index(spark, data_dir, index_dir),
    )
    is_live = F.col("is_live")
    return files.groupBy("package_id").agg(
        F.count("*").alias("n_files"),
        F.count_if("is_released").alias("n_released"),
        F.count_if(is_live).alias("n_live"),
        F.count_if(is_live & F.col("in_index")).alias("n_searchable"),
        F.sum(file_size_or_zero(F.when(is_live, F.col("file_size")))).alias(
            "live_bytes"
        ),
        F.min("first_release").alias("first_release"),
        F.max("last_release").alias("last_release"),
    )


def package_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each package's chain of re-uploads to the final package that supersedes it.

    A package's successor is the earliest later package that contains the next version of one of
    its files. Packages are ordered by their minimum file id, so chains cannot contain cycles.
    """
    files = read_staging(spark, data_dir).data_file.where(F.col("package_id") != "")
    first_file_ids = files.groupBy("package_id").agg(F.min("file_id").alias("start"))
    successors = materialize(_find_package_successors(files, first_file_ids))
    final_packages = resolve_pointer_chains(successors).withColumnRenamed(
        "target", "end"
    )
    return (
        first_file_ids.select(F.col("package_id").alias("node"))
        .join(successors, "node", "left")
        .join(final_packages, "node", "left")
        .selectExpr(
            "node AS package_id",
            "target AS successor",
            "coalesce(end, node) AS final_package",
            "coalesce(hops, 0) AS hops",
        )
    )


def _cited_files(staging: Staging) -> DataFrame:
    """Return the distinct links between existing data sets and existing files as ``(set_id, member)`` rows."""
    links = skew_join(
        staging.doi_files.distinct(),
        staging.data_file.select("file_id"),
        "file_id",
        "left_semi",
    )
    links = skew_join(links, staging.doi.select("doi_id"), "doi_id", "left_semi")
    return links.select(
        F.col("doi_id").alias("set_id"), F.col("file_id").alias("member")
    )


def _find_package_successors(files: DataFrame, first_file_ids: DataFrame) -> DataFrame:
    """Return a ``(node, target)`` edge from each package to its successor, if it has one."""
    versions = files.select("dl_file_id", "file_id", "package_id").where(
        F.col("dl_file_id").isNotNull()
    )
    edges = (
        sequence_groups(versions, "dl_file_id", ["file_id"], carry=["package_id"])
        .selectExpr("package_id AS node", "next.package_id AS target")
        .where(F.col("node") != F.col("target"))
        .distinct()
    )
    for side in ("node", "target"):
        edges = skew_join(edges, first_file_ids.toDF(side, f"{side}_start"), side)
    forward_edges = edges.where(F.col("target_start") > F.col("node_start"))
    return forward_edges.groupBy("node").agg(
        F.min_by("target", "target_start").alias("target")
    )
