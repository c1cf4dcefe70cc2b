"""Reports on a stored index: its mapping, its documents, and its drift from staging.

All reports read the index in the data folder unless ``index_dir`` points to a stored table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwright.functions.nested import flatten
from shelfwright.functions.values import (
    matching_condition_names,
    empty_array_if_null,
    sorted_distinct,
)
from shelfwright.operators.drift import detect_drift
from shelfwright.operators.profiling import profile_fields
from shelfwright.operators.requests import route_requests
from shelfwright.operators.slots import case_list_lengths, zip_slots
from shelfwright.schemas import (
    CASE_LISTS,
    INDEX_NAME,
    PARTICIPANT_FIELDS,
    STUDY_ID_LIST,
)
from shelfwright.sources.staging import read_staging
from shelfwright.sources.tables import read_table, table_path
from shelfwright.storage.workspace import read_index


def index_mapping_profile(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Profile the index: its actual fields and types, its document count, and the completeness of each field."""
    if index_dir:
        return profile_fields(read_index(spark, data_dir, index_dir))
    return profile_fields(spark.read.parquet(table_path(data_dir, INDEX_NAME)))


def index_lookup(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Look up the stored document for every file in the request log, regardless of request method."""
    request_counts = (
        route_requests(read_table(spark, data_dir, "index_request"))
        .where(F.col("route") == "file")
        .groupBy(F.col("argument").alias("doc_id"))
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    documents = read_index(spark, data_dir, index_dir).select(
        F.lit(True).alias("found"), "*"
    )
    return flatten(
        request_counts.join(documents, "doc_id", "left").withColumn(
            "found", F.col("found").isNotNull()
        )
    )


def index_case_slots(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Explode the parallel lists into one row per slot; a slot is complete if all seven lists have that position."""
    documents = read_index(spark, data_dir, index_dir).withColumn(
        "shortest", F.least(*case_list_lengths())
    )
    slots = documents.select(
        "doc_id",
        "shortest",
        F.posexplode(zip_slots(*CASE_LISTS)).alias("place", "slot"),
    )
    return slots.select(
        "doc_id",
        (F.col("place") + 1).alias("position"),
        *(f"slot.{name}" for name in PARTICIPANT_FIELDS),
        (F.col("place") < F.col("shortest")).alias("is_complete"),
    )


def index_document_audit(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Validate stored documents against the structure the indexer produces, returning one row per violation."""
    has_id_prefix = F.col("file_name").startswith(F.concat("doc_id", F.lit("_")))
    problem_conditions = {
        "id_mismatch": ~F.col("file_id").eqNullSafe(F.col("doc_id")),
        "name_without_id": ~has_id_prefix.eqNullSafe(True),
        "no_participants": ~F.exists(
            empty_array_if_null(STUDY_ID_LIST), lambda study_id: study_id.isNotNull()
        ),
        "uneven_lists": F.least(*case_list_lengths())
        != F.greatest(*case_list_lengths()),
        "repeated_doi": F.size(F.array_compact(empty_array_if_null("dois")))
        > F.size(sorted_distinct("dois")),
        "several_tissue_sources": F.size(
            F.array_remove(sorted_distinct("cases.tissue_source"), "")
        )
        > 1,
    }
    documents = read_index(spark, data_dir, index_dir)
    return documents.select(
        "doc_id",
        F.explode(matching_condition_names(problem_conditions)).alias("problem"),
    )


def index_drift(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Classify each document as missing, orphaned, stale or in sync with staging."""
    return detect_drift(
        read_staging(spark, data_dir), read_index(spark, data_dir, index_dir)
    )


def cohort_file_manifest(
    spark: SparkSession,
    data_dir: str,
    access: str = "open",
    sex: str = "Female",
    tissue_type: str = "Chronic Disease",
    index_dir: str | None = None,
) -> DataFrame:
    """List the files of a cohort. Unlike a facet search, both conditions must hold for the same participant."""
    filter_columns = ("cases.demographics.sex", "cases.samples.tissue_type")
    matching_slots = F.filter(
        zip_slots(*filter_columns, STUDY_ID_LIST),
        lambda slot: (slot["sex"] == sex) & (slot["tissue_type"] == tissue_type),
    )
    n_matching = F.size("matching").cast("long")
    return (
        read_index(spark, data_dir, index_dir)
        .where(F.col("access") == access)
        .withColumn("matching", matching_slots)
        .where(n_matching > 0)
        .select(
            "doc_id",
            "file_name",
            n_matching.alias("n_matching"),
            sorted_distinct("matching.redcap_id").alias("study_ids"),
            (n_matching == F.greatest(*map(F.size, filter_columns))).alias(
                "only_cohort"
            ),
        )
    )


def review_sample(
    spark: SparkSession,
    data_dir: str,
    per_stratum: int = 20,
    seed: int = 1,
    index_dir: str | None = None,
) -> DataFrame:
    """Draw a deterministic sample for manual review, stratified by data category and access.

    Documents with the lowest hash of seed and id are selected, so row order and partitioning do not affect the result.
    Each task emits only its local top-k rows, so a large stratum is never shuffled to one partition in full.
    """
    documents = read_index(spark, data_dir, index_dir).withColumn(
        "stratum", F.struct("data_category", "access")
    )
    stratum_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
    )
    sample = documents.withColumn("lot", F.row_number().over(stratum_window)).where(
        F.col("lot") <= per_stratum
    )
    stratum_sizes = documents.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return sample.join(stratum_sizes, "stratum").select(
        "doc_id",
        "data_category",
        "access",
        "file_name",
        "stratum_size",
        weight.alias("weight"),
    )
