"""Classify the lines of bulk payloads and pair each update with its document.

A payload is newline-delimited JSON. A delete is a single action line. An update is an action line that
identifies the document, followed by a line with the document body.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.json_values import (
    ROOT,
    is_valid_json,
    object_keys_at,
    parse_strict_json,
    extract_large_json_keys,
    extract_large_json_value,
    is_valid_json_object,
    string_at,
)

LINE_KEY = ("request_id", "line_no")

# Actions are applied in the order of these columns, taken from each action's first line.
ACTION_ORDER = ("sent_at", *LINE_KEY)

# Lines of these kinds are well-formed but are missing the other line of their pair.
UNPAIRED_KINDS = ("update_without_document", "stray_document")

_ACTION_TYPES = ("update", "delete")

# Ids are parsed as variants, whose size limit is just above this. A longer id fails the job.
_MAX_ID_BYTES = 2**27 - 16


def pair_lines(lines: DataFrame) -> DataFrame:
    """Pair each document line with the preceding line, regardless of its kind, and deduplicate lines.

    ``kind``, ``index_name``, ``doc_id``, ``sent_at`` and ``line_text`` describe the line at ``line_no``,
    unless it is a document or missing. ``doc_fields``, ``doc_sent_at`` and ``doc_text`` describe the next
    line, if it is a document. The grouping key includes the line number, so large payloads do not cause
    skew.
    """
    classified = _classify_lines(lines)
    is_document = F.col("doc_fields").isNotNull()
    line_columns = {
        name: F.when(~is_document, F.col(name))
        for name in ("kind", "sent_at", "line_text")
    }
    doc_columns = {
        "doc_sent_at": F.when(is_document, F.col("sent_at")),
        "doc_text": F.when(is_document, F.col("line_text")),
    }
    shifted = classified.withColumns(
        line_columns
        | doc_columns
        | {"line_no": F.col("line_no") - is_document.cast("long")}
    )
    value_columns = [*line_columns, "index_name", "doc_id", "doc_fields", *doc_columns]
    return shifted.groupBy("request_id", "line_no").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in value_columns)
    )


def filter_complete_actions(
    pairs: DataFrame, index_name: str | None = None
) -> DataFrame:
    """Return all deletes and the updates that have a document, optionally filtered to one index."""
    actions = pairs.where((F.col("kind") == "delete") | _is_paired_update())
    if index_name is not None:
        actions = actions.where(F.col("index_name") == index_name)
    return actions.select(
        "request_id",
        "line_no",
        "sent_at",
        F.col("kind").alias("action"),
        "index_name",
        "doc_id",
        "line_text",
        *(
            F.when(F.col("kind") == "update", F.col(name)).alias(name)
            for name in ("doc_fields", "doc_text")
        ),
    )


def get_unmatched_lines(pairs: DataFrame) -> DataFrame:
    """Return the raw lines that are not part of a complete action, with the reason in ``kind``."""
    kind, null = F.col("kind"), F.lit(None)
    current_line = F.struct(
        "line_no",
        "sent_at",
        "line_text",
        F.when(kind == "update", "update_without_document")
        .otherwise(kind)
        .alias("kind"),
        "index_name",
        "doc_id",
        null.alias("doc_fields"),
    )
    doc_line = F.struct(
        (F.col("line_no") + 1).alias("line_no"),
        F.col("doc_sent_at").alias("sent_at"),
        F.col("doc_text").alias("line_text"),
        F.lit("stray_document").alias("kind"),
        null.alias("index_name"),
        null.alias("doc_id"),
        "doc_fields",
    )
    unmatched = F.array(
        F.when(kind != "delete", current_line),
        F.when(F.col("doc_sent_at").isNotNull(), doc_line),
    )
    return pairs.where(~_is_paired_update()).select(
        "request_id", F.inline(F.array_compact(unmatched))
    )


def _is_paired_update() -> Column:
    return F.col("kind").eqNullSafe("update") & F.col("doc_sent_at").isNotNull()


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line independently. Document lines have a non-null ``doc_fields``."""
    is_parsed = F.col("parsed")
    is_streamed = F.col("streamed")
    action_type = F.col("verb")

    def extract_keys(path: str = "") -> Column:
        variant_keys = object_keys_at("json", f"{ROOT}.{path}" if path else ROOT)
        return F.when(is_parsed, variant_keys).when(
            is_streamed, extract_large_json_keys("line_text", path)
        )

    def extract_string(path: str) -> Column:
        streamed_value = string_at(
            extract_large_json_value("line_text", path, "variant"), "$"
        )
        return F.when(is_parsed, string_at("json", f"{ROOT}.{path}")).otherwise(
            streamed_value
        )

    def extract_action_field(name: str) -> Column:
        return F.coalesce(
            *(
                F.when(action_type == action, extract_string(f"{action}.{name}"))
                for action in _ACTION_TYPES
            )
        )

    is_action = F.col("index_name").isNotNull() & F.col("doc_id").isNotNull()
    kind = (
        F.when(is_action, action_type)
        .when(
            action_type.isin(*_ACTION_TYPES)
            & (F.octet_length("line_text") > _MAX_ID_BYTES),
            F.raise_error("an id is too long"),
        )
        .when(F.col("line_text") != "", "malformed")
        .otherwise("blank")
    )
    return (
        lines.withColumn("json", parse_strict_json("line_text"))
        .withColumn("parsed", is_valid_json("json", "line_text"))
        .withColumn(
            "streamed",
            F.when(F.col("json").isNull(), is_valid_json_object("line_text")),
        )
        .withColumn("members", extract_keys())
        .withColumn("verb", F.when(F.size("members") == 1, F.get("members", 0)))
        .withColumns(
            {
                "index_name": extract_action_field("_index"),
                "doc_id": extract_action_field("_id"),
            }
        )
        .select(
            *lines.columns,
            kind.alias("kind"),
            *(
                F.when(is_action, F.col(name)).alias(name)
                for name in ("index_name", "doc_id")
            ),
            F.sort_array(extract_keys("doc")).alias("doc_fields"),
        )
    )
