"""Read and write change sets as NDJSON bulk payloads, the format that search clusters ingest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from shelfwright.functions.json_values import UNLIMITED_PARSER_OPTIONS
from shelfwright.operators.changes import ChangeSet
from shelfwright.schemas import DOCUMENT_SCHEMA, TEXT, struct, without_fields
from shelfwright.session import run_concurrently

# The numeric prefixes put all updates before all deletes when files are sent in path order.
UPDATES_FOLDER = "0-updates"
DELETES_FOLDER = "1-deletes"

_DOCUMENT_START = '{"doc":'
_DOCUMENT_END = ',"doc_as_upsert":true}'
_BODY_SCHEMA = without_fields(DOCUMENT_SCHEMA, "doc_id")

# Each pattern matches a complete action with no missing lines.
_ACTION_PATTERNS = {
    "update": r'\A\{"update":[^\n]*\n\{"doc":[^\n]*\z',
    "delete": r'\A\{"delete":',
}

# Nulls must be written explicitly to clear stored values. ASCII-only output is safe with any line splitter.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def format_delete_action(index_name: str) -> Column:
    """Format the bulk delete line for ``doc_id``."""
    return _format_action_line("delete", index_name)


def format_update_action(index_name: str, document_json: Column) -> Column:
    """Format the two upsert lines for ``doc_id`` as a single value so that they are never separated."""
    return F.concat(
        _format_action_line("update", index_name),
        F.lit(f"\n{_DOCUMENT_START}"),
        document_json,
        F.lit(_DOCUMENT_END),
    )


def document_to_json() -> Column:
    """Serialize all search document fields except ``doc_id`` as a JSON object."""
    return F.to_json(F.struct(*_BODY_SCHEMA.names), _JSON_OPTIONS)


def write_payload(changes: ChangeSet, folder: str, index_name: str) -> None:
    """Write a change set as UTF-8 text files, each of which is a valid payload."""
    updates = changes.updates.select(
        format_update_action(index_name, document_to_json())
    )
    deletes = changes.deletes.select(format_delete_action(index_name))
    run_concurrently(
        updates.sparkSession,
        lambda: updates.write.text(f"{folder}/{UPDATES_FOLDER}"),
        lambda: deletes.write.text(f"{folder}/{DELETES_FOLDER}"),
    )


def read_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Read a payload as one row per action, with its ``seq``, ``action``, target, document and ``payload_text``."""
    actions = _read_updates(spark, folder).unionByName(
        _read_deletes(spark, folder), allowMissingColumns=True
    )
    return actions.select(
        "seq",
        "action",
        "index_name",
        "doc_id",
        "doc_as_upsert",
        *_BODY_SCHEMA.names,
        "payload_text",
    )


def read_change_set(spark: SparkSession, folder: str) -> ChangeSet:
    """Read a change set written by ``write_payload``. A malformed line fails the job."""
    return ChangeSet(
        updates=_read_updates(spark, folder).select(*DOCUMENT_SCHEMA.names),
        deletes=_read_deletes(spark, folder).select("doc_id"),
    )


def _read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read updates, splitting on the document suffix to pair action and document lines without a shuffle."""
    records = spark.read.text(
        f"{folder}/{UPDATES_FOLDER}", lineSep=f"{_DOCUMENT_END}\n"
    )
    updates = _parse_action_target(
        records.select(F.concat("value", F.lit(_DOCUMENT_END))), 0, "update"
    )
    parsed_body = _parse_json(
        F.substring_index("payload_text", "\n", -1),
        struct(doc=_BODY_SCHEMA, doc_as_upsert=BooleanType()),
    )
    return updates.withColumn("line", parsed_body).select(
        *updates.columns, "line.doc_as_upsert", "line.doc.*"
    )


def _read_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_action_target(
        spark.read.text(f"{folder}/{DELETES_FOLDER}"), 1, "delete"
    )


def _parse_action_target(
    raw_actions: DataFrame, seq: int, action_type: str
) -> DataFrame:
    payload_text = F.col("payload_text")
    action_line = F.substring_index(payload_text, "\n", 1)
    malformed_error = F.raise_error(
        F.concat(F.lit("the payload is damaged near "), action_line)
    )
    return (
        raw_actions.toDF("payload_text")
        .withColumn(
            "payload_text",
            F.when(
                payload_text.rlike(_ACTION_PATTERNS[action_type]), payload_text
            ).otherwise(malformed_error),
        )
        .withColumn(
            "line",
            _parse_json(
                action_line, struct(**{action_type: struct(_index=TEXT, _id=TEXT)})
            ),
        )
        .select(
            F.lit(seq).alias("seq"),
            F.lit(action_type).alias("action"),
            F.col(f"line.{action_type}._index").alias("index_name"),
            F.col(f"line.{action_type}._id").alias("doc_id"),
            payload_text,
        )
    )


def _parse_json(line: Column, schema: StructType) -> Column:
    return F.from_json(line, schema, {"mode": "FAILFAST"} | UNLIMITED_PARSER_OPTIONS)


def _format_action_line(action_type: str, index_name: str) -> Column:
    """Format a bulk action line, JSON-escaping any special characters in the document ID."""
    target = F.struct(F.lit(index_name).alias("_index"), F.col("doc_id").alias("_id"))
    return F.to_json(F.struct(target.alias(action_type)), _JSON_OPTIONS)
