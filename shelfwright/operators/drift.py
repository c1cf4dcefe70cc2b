"""Detect drift between a stored index and the documents that would be built from staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.values import matching_condition_names, empty_array_if_null
from shelfwright.operators.documents import FIRST_ROW_FIELDS, aggregate_facts
from shelfwright.operators.flat import build_file_facts, extract_identifiers
from shelfwright.schemas import STUDY_ID_LIST
from shelfwright.sources.staging import Staging
from shelfwright.storage.scratch import materialize


def detect_drift(staging: Staging, index: DataFrame) -> DataFrame:
    """Return the ``status`` (missing, orphan, stale or same) and ``changed_fields`` for each ``doc_id``.

    Scalars are compared as strings. DOIs and study ids are compared as sets, so element order and
    duplicates do not make a document stale.
    """
    facts = materialize(build_file_facts(staging, participant_fields=["redcap_id"]))
    stored = index.select("doc_id", F.struct(*FIRST_ROW_FIELDS).alias("stored"))
    expected = aggregate_facts(facts.where("is_release")).selectExpr(
        "dl_file_id AS doc_id", "first AS built"
    )
    differences = {
        name: F.expr(f"NOT string(stored.{name}) <=> string(built.{name})")
        for name in FIRST_ROW_FIELDS
    } | {"dois": F.col("dois_differ"), "participant_id": F.col("study_ids_differ")}
    in_both = F.col("stored").isNotNull() & F.col("built").isNotNull()
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("built").isNull(), "orphan")
        .when(F.size("changed_fields") > 0, "stale")
        .otherwise("same")
    )
    return (
        expected.join(_find_set_differences(facts, index), "doc_id", "left")
        .join(stored, "doc_id", "full")
        .withColumn(
            "changed_fields",
            empty_array_if_null(F.when(in_both, matching_condition_names(differences))),
        )
        .select("doc_id", status.alias("status"), "changed_fields")
    )


def _find_set_differences(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Flag differing study id and DOI sets by finding elements on only one side, without collecting either set."""
    stored = (
        index.select("doc_id", F.explode(F.array_compact(STUDY_ID_LIST)), F.lit(None))
        .union(index.select("doc_id", F.lit(None), F.explode(F.array_compact("dois"))))
        .withColumn("is_built", F.lit(False))
    )
    return (
        extract_identifiers(facts)
        .withColumn("is_built", F.lit(True))
        .union(stored)
        .groupBy("doc_id", "study_id", "doi")
        .agg((F.min("is_built") == F.max("is_built")).alias("one_sided"))
        .where("one_sided")
        .groupBy("doc_id")
        .agg(
            (F.count("study_id") > 0).alias("study_ids_differ"),
            (F.count("doi") > 0).alias("dois_differ"),
        )
    )
