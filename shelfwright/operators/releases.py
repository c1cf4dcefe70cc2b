"""Release lookups and summaries for the catalog, per file and per public id."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.versions import is_live
from shelfwright.operators.joins import flag_matches, skew_join
from shelfwright.sources.staging import Staging


def get_latest_release(staging: Staging) -> Decimal | None:
    """Return the highest version across all release rows, including sunset and orphaned rows."""
    return _newest(staging).first()[0]


def latest_release_subquery(staging: Staging) -> Column:
    """Return ``get_latest_release`` as a scalar subquery, which runs only if the result is used."""
    return _newest(staging).scalar()


def list_release_versions(staging: Staging) -> list[Decimal]:
    """Collect the distinct versions in ascending order. The five-digit version type bounds the list size."""
    versions = staging.ar_file_info.select("release_version").dropna().distinct()
    return sorted(row.release_version for row in versions.collect())


def join_releases_to_files(staging: Staging) -> DataFrame:
    """Join release rows to their files, dropping rows for unknown files."""
    return skew_join(staging.ar_file_info, staging.data_file, "file_id")


def get_live_file_ids(staging: Staging) -> DataFrame:
    """Return the distinct ``file_id`` values of the live release rows."""
    return staging.ar_file_info.where(is_live()).select("file_id").distinct()


def get_live_files(staging: Staging) -> DataFrame:
    """Return the files that have a live release row."""
    return staging.data_file.join(get_live_file_ids(staging), "file_id", "left_semi")


def get_live_file_metadata_types(staging: Staging) -> DataFrame:
    """Return one row per file and metadata type in its live release rows, including unknown types."""
    metadata_types = (
        staging.ar_file_info.where(is_live())
        .select("file_id", "metadata_type_id")
        .distinct()
    )
    return staging.data_file.join(metadata_types, "file_id")


def build_file_histories(staging: Staging, **extra_aggregates: Column) -> DataFrame:
    """Return every file with a summary of its release rows, including any ``extra_aggregates``."""
    summaries = staging.ar_file_info.groupBy("file_id").agg(
        F.bool_or(is_live()).alias("is_live"),
        F.min("release_version").alias("first_release"),
        F.max("release_version").alias("last_release"),
        F.max("release_sunset_version").alias("last_sunset"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )
    return staging.data_file.join(summaries, "file_id", "left").withColumns(
        {
            "is_released": F.col("is_live").isNotNull(),
            "is_live": F.coalesce("is_live", F.lit(False)),
        }
    )


def build_public_id_histories(
    file_histories: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate the output of ``build_file_histories`` by public id, including any ``extra_aggregates``."""
    return (
        file_histories.where(F.col("dl_file_id").isNotNull())
        .groupBy("dl_file_id")
        .agg(
            F.count("*").alias("n_files"),
            F.bool_or("is_released").alias("is_released"),
            F.bool_or("is_live").alias("is_live"),
            F.max("last_sunset").alias("last_sunset"),
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )


def flag_indexed(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``in_index``: whether the index has a document for the row's public id."""
    return flag_matches(
        df, index.select(F.col("doc_id").alias("dl_file_id")), "dl_file_id", "in_index"
    )


def _newest(staging: Staging) -> DataFrame:
    return staging.ar_file_info.agg(F.max("release_version").alias("newest"))
