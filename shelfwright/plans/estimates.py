"""Approximate dashboard metrics from fixed-size sketches, which are partially aggregated before any shuffle."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.operators.flat import (
    get_live_releases_with_metadata,
    get_participant_links,
)
from shelfwright.operators.joins import skew_join
from shelfwright.operators.releases import get_live_file_metadata_types
from shelfwright.schemas import METADATA_FIELDS
from shelfwright.sources.staging import read_staging
from shelfwright.storage.scratch import materialize
from shelfwright.storage.workspace import Workspace

# Each HyperLogLog sketch has 2 ** 14 buckets: about 16 kB, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_facet_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct participant and public file counts for each value of each metadata facet.

    Sketches are built from the links once per metadata type, then merged for each of the seven facets.
    """
    staging = read_staging(spark, data_dir)
    files = get_live_file_metadata_types(staging).where(F.col("dl_file_id").isNotNull())
    # Hash the id to reduce shuffle size, and because sketches ignore empty strings.
    files = files.select(
        "file_id", "metadata_type_id", F.xxhash64("dl_file_id").alias("document")
    )
    sketches = (
        skew_join(get_participant_links(staging), files, "file_id")
        .groupBy("metadata_type_id")
        .agg(
            _build_sketch("participant_id").alias("participants"),
            _build_sketch("document").alias("documents"),
        )
    )
    return (
        sketches.join(staging.metadata_type, "metadata_type_id")
        .unpivot(
            ["participants", "documents"], list(METADATA_FIELDS), "facet", "facet_value"
        )
        .where(F.col("facet_value") != "")
        .groupBy("facet", "facet_value")
        .agg(
            *(
                _estimate_union_count(name).alias(f"approx_{name}")
                for name in ("participants", "documents")
            )
        )
    )


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of live file sizes per format, for storage planning."""
    staging = read_staging(spark, data_dir)
    formats = (
        get_live_releases_with_metadata(staging)
        .select("file_id", "data_format")
        .distinct()
    )
    files = formats.join(staging.data_file.where(F.col("file_size") >= 0), "file_id")
    sizes = materialize(
        files.select(F.struct("data_format").alias("format"), "file_size")
    )
    size_as_double = F.col("file_size").cast("double")
    approx_quantiles = F.percentile_approx(
        size_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    # The sketch stores doubles, so map each estimate back to an actual file size that rounds to it.
    quantile_aggs = [
        F.min(
            F.when(size_as_double == F.col("estimates")[i], F.col("file_size"))
        ).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    return (
        skew_join(
            sizes,
            sizes.groupBy("format").agg(approx_quantiles.alias("estimates")),
            "format",
        )
        .groupBy("format.data_format")
        .agg(
            F.count("*").alias("n_files"),
            F.max("file_size").alias("max_size"),
            *quantile_aggs,
        )
    )


def approx_release_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store a sketch of each release's participants, and estimate per-release and cumulative distinct counts."""
    staging = read_staging(spark, data_dir)
    file_releases = (
        staging.ar_file_info.select("file_id", "release_version").dropna().distinct()
    )
    file_releases = file_releases.join(staging.data_file, "file_id", "left_semi")
    sketches = Workspace(spark, work_dir).table("release_reach")
    sketches.replace(
        skew_join(get_participant_links(staging), file_releases, "file_id")
        .groupBy("release_version")
        .agg(_build_sketch("participant_id").alias("participants"))
    )
    # An unpartitioned window is safe here because there is only one row per release.
    cumulative_sketch = F.hll_union_agg("participants").over(
        Window.orderBy("release_version")
    )
    return sketches.read().select(
        "release_version",
        F.hll_sketch_estimate("participants").alias("approx_participants"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_cumulative"),
    )


def estimate_reach_between(
    sketches: DataFrame, start_version: Decimal, end_version: Decimal
) -> int:
    """Estimate the distinct participants in an inclusive range of releases, using only the stored sketches."""
    in_range = sketches.where(
        F.col("release_version").between(start_version, end_version)
    )
    return in_range.agg(_estimate_union_count("participants")).first()[0]


def _build_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _estimate_union_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
