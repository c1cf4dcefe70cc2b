"""Operations on the parallel arrays of stored documents, which may be null or of unequal length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.nested import build_nested_column
from shelfwright.functions.values import empty_array_if_null
from shelfwright.operators.joins import skew_join
from shelfwright.schemas import CASE_LISTS, CASES_SCHEMA, STUDY_ID_LIST


def case_list_lengths() -> list[Column]:
    """Return the lengths of the seven case arrays, treating a null array as empty."""
    return [F.size(empty_array_if_null(path)) for path in CASE_LISTS]


def zip_slots(*paths: str) -> Column:
    """Zip the given arrays into one struct per slot, with fields named as in the participant table.

    Shorter arrays are padded with nulls.
    """
    return F.arrays_zip(
        *(empty_array_if_null(path).alias(CASE_LISTS[path]) for path in paths)
    )


def find_slots_by_study_id(documents: DataFrame, study_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the zero-based ``slot`` for each occurrence of the given distinct ``redcap_id`` values."""
    exploded = documents.select(
        "doc_id", F.posexplode(STUDY_ID_LIST).alias("slot", "redcap_id")
    )
    return skew_join(exploded, study_ids, "redcap_id", "left_semi").drop("redcap_id")


def remove_slots(documents: DataFrame, slots: DataFrame) -> DataFrame:
    """Remove the given slots, returning the updated ``cases`` and ``slots_removed`` for each affected document.

    Element order is preserved, slots beyond the end of a shorter array are ignored, and nulls stay null.
    """
    slots_by_doc = slots.groupBy("doc_id").agg(F.collect_list("slot").alias("removed"))
    remaining_slots = F.array_except(
        F.sequence(F.lit(0), F.greatest(*case_list_lengths()) - 1), "removed"
    )

    def filter_array(path: str) -> Column:
        values = F.col(path)
        in_bounds_slots = F.filter("kept", lambda slot: slot < F.size(values))
        return F.when(
            values.isNotNull(), F.transform(in_bounds_slots, lambda slot: values[slot])
        )

    cases = build_nested_column(
        "cases",
        CASES_SCHEMA,
        filter_array,
        has_struct=lambda path: F.col(path).isNotNull(),
    )
    return (
        documents.join(slots_by_doc, "doc_id")
        .withColumn("kept", remaining_slots)
        .select(
            "doc_id",
            F.size("removed").cast("long").alias("slots_removed"),
            cases.alias("cases"),
        )
    )
