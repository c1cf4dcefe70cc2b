"""Aggregate the facts for each public id into a search document or a repository document.

Each is a single aggregation with map-side combining that collects only the values the document
contains. A document is one row, so only its own arrays have to fit in a task's memory.
"""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfwright.functions.nested import build_nested_column
from shelfwright.functions.values import null_if_empty_string, null_if_empty_array
from shelfwright.schemas import (
    CASE_LISTS,
    CASES_SCHEMA,
    DOCUMENT_SCHEMA,
    FILE_FIELDS,
    METADATA_FIELDS,
    PARTICIPANT_FIELDS,
    REPOSITORY_DOCUMENT_SCHEMA,
)

log = logging.getLogger(__name__)

# Labels that the repository's search page shows and sorts by.
RECENT_LABEL = "Recently Released"
MULTIPLE_PARTICIPANTS = "Multiple Participants"
NO_PLATFORM_SORT_KEY = "aaaaa"

# Stored file names start with the 36-character public id and an underscore.
NAME_PREFIX_LENGTH = 37

# The scalar fields of a search document, all taken from its first flat row.
FIRST_ROW_FIELDS = (*METADATA_FIELDS, *FILE_FIELDS)

# Maps each set-valued field of a repository document to its source column in the facts.
REPOSITORY_SET_FIELDS = {
    "experimental_strategy": "release.experimental_strategy",
    "workflow_type": "release.workflow_type",
    "dois": "citation.doi",
    **{name: f"participant.{name}" for name in PARTICIPANT_FIELDS},
}
REPOSITORY_TEXT_FIELDS = (
    "access",
    "platform",
    "data_category",
    "file_name",
    "data_format",
    "data_type",
    "package_id",
)


class DroppedRowCounter:
    """Counts flat rows dropped for having no public id, in the same pass that builds the documents."""

    def __init__(self) -> None:
        self._observation = Observation()
        self._measure = F.sum(
            F.when(F.col("dl_file_id").isNull(), F.col("n_rows"))
        ).alias("rows")

    def watch(self, groups: DataFrame) -> DataFrame:
        """Attach the observation to the aggregated groups, before the null-id group is filtered out."""
        self._groups = groups
        return groups.observe(self._observation, self._measure)

    def report(self) -> dict[str, int]:
        """Log the count and return it as metadata to publish. Call this after the documents are written."""
        try:
            count = self._observation.get["rows"]
        except (Py4JJavaError, KeyError):
            # Spark prunes empty branches from the plan, along with their observations.
            count = self._groups.agg(self._measure).first()["rows"]
        if count:
            log.warning("%d flat rows have no public id and are in no document", count)
        return {"rows_without_public_id": count or 0}


def aggregate_facts(
    facts: DataFrame,
    drop_counter: DroppedRowCounter | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per document with its ``first`` flat row, flat row count and any extra ``aggregates``.

    Facts arrive partitioned by file, so rows flagged ``is_sole`` are aggregated within their partition. This
    avoids shuffling most documents, unless the next step needs them partitioned by public id anyway.
    """

    def aggregate_by_document(df: DataFrame, *extra_keys: str) -> DataFrame:
        groups = df.groupBy(
            *extra_keys, "dl_file_id", *_release_grouping_columns(facts)
        ).agg(
            F.min("release").alias("first"),
            F.sum(F.when(F.col("is_release"), F.col("n_rows"))).alias("n_rows"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        return groups.drop(*extra_keys)

    if "is_sole" in facts.columns:
        groups = aggregate_by_document(facts.where("is_sole"), "file_id").union(
            aggregate_by_document(facts.where("NOT is_sole"))
        )
    else:
        groups = aggregate_by_document(facts)
    return (drop_counter.watch(groups) if drop_counter else groups).where(
        F.col("dl_file_id").isNotNull()
    )


def build_search_documents(
    facts: DataFrame, drop_counter: DroppedRowCounter | None = None
) -> DataFrame:
    """Build the nested documents for the search index.

    The arrays in ``cases`` have one element per flat row, in row order, including nulls and duplicates. A link's
    flat rows are adjacent and yield the same element, so they are run-length encoded for the shuffle and
    expanded at the end. Elements are collected as whole structs, which keeps the seven arrays aligned.
    """
    overflow_error = F.raise_error(
        F.concat(F.lit("too many slots for one list in "), "dl_file_id")
    )
    run = F.struct(
        "file_id",
        "participant",
        F.coalesce(F.col("n_rows").try_cast("int"), overflow_error).alias("length"),
    )
    groups = aggregate_facts(
        facts,
        drop_counter,
        citations=F.sort_array(F.collect_set("citation")),
        runs=F.sort_array(F.collect_list(F.when(F.col("is_link"), run))),
    )
    participants = F.flatten(
        F.transform(
            "runs", lambda run: F.array_repeat(run["participant"], run["length"])
        )
    )
    fields = {name: F.col(f"first.{name}") for name in FIRST_ROW_FIELDS} | {
        "doc_id": F.col("dl_file_id"),
        "file_id": F.col("dl_file_id"),
        "dois": F.col("citations.doi"),
        "cases": build_nested_column(
            "cases", CASES_SCHEMA, lambda path: F.col(f"slots.{CASE_LISTS[path]}")
        ),
    }
    return (
        groups.withColumn("slots", participants)
        .withColumns(fields)
        .select(*_release_grouping_columns(facts), *DOCUMENT_SCHEMA.names)
    )


def build_repository_documents(
    facts: DataFrame,
    latest_release: Column,
    drop_counter: DroppedRowCounter | None = None,
) -> DataFrame:
    """Build the flat documents for the repository's search page, with value sets, sort keys and blanks removed.

    A document is labelled as recent if its first flat row belongs to ``latest_release``. It sorts under
    "Multiple Participants" if it has more than one flat row, even if they all have the same participant.
    """
    set_aggs = {
        name: F.sort_array(F.array_remove(F.collect_set(path), ""))
        for name, path in REPOSITORY_SET_FIELDS.items()
    }
    fields = {
        **{
            name: null_if_empty_string(f"first.{name}")
            for name in REPOSITORY_TEXT_FIELDS
        },
        **{name: null_if_empty_array(F.col(name)) for name in REPOSITORY_SET_FIELDS},
        "file_id": F.col("dl_file_id"),
        "file_size": F.col("first.file_size"),
        "release_version": F.when(
            F.col("first.release_version") == latest_release,
            F.array(F.lit(RECENT_LABEL)),
        ),
        "participant_id_sort": F.when(
            F.col("n_rows") > 1, MULTIPLE_PARTICIPANTS
        ).otherwise(null_if_empty_string(F.replace("study_id", F.lit("-")))),
        "file_name_sort": null_if_empty_string(
            F.substr("first.file_name", F.lit(NAME_PREFIX_LENGTH + 1))
        ),
        "platform_sort": F.coalesce(
            null_if_empty_string("first.platform"), F.lit(NO_PLATFORM_SORT_KEY)
        ),
    }
    groups = aggregate_facts(
        facts, drop_counter, study_id=F.min("participant.redcap_id"), **set_aggs
    )
    return groups.withColumns(fields).select(
        *_release_grouping_columns(facts), *REPOSITORY_DOCUMENT_SCHEMA.names
    )


def prepare_for_publication(documents: DataFrame) -> DataFrame:
    """Replace an empty ``file_id`` with null in repository documents. Done last, as earlier steps use it as a key."""
    return documents.withColumn("file_id", null_if_empty_string("file_id"))


def _release_grouping_columns(facts: DataFrame) -> list[str]:
    """Return the extra grouping key, if any, that aggregates per-release facts into one document per release."""
    return ["source_release"] if "source_release" in facts.columns else []
