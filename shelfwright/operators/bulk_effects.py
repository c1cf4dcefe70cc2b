"""Compute the net effect of bulk actions on a document without replaying them sequentially.

An update sets some fields and a delete clears all of them, so only the latest delete and the latest value
of each field matter. An *effect* row stores these as ``deleted_at``, ``updated_at`` and one struct of
``at`` and ``value`` per field path. Each is aggregated with ``max``, so combining effects is
order-independent and idempotent. This enables map-side aggregation for frequently updated documents and
makes late and duplicate actions safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfwright.functions.json_values import (
    object_keys_at,
    extract_large_json_keys,
    extract_large_json_value,
    type_at,
)
from shelfwright.functions.nested import build_nested_column, field_types
from shelfwright.operators.bulk_lines import ACTION_ORDER, LINE_KEY
from shelfwright.operators.bulk_packing import action_text
from shelfwright.operators.joins import skew_join
from shelfwright.schemas import TEXT, without_fields


def compute_net_effects(actions: DataFrame, mapping: StructType) -> DataFrame:
    """Aggregate complete actions into one effect per ``doc_id``. Fields not in the mapping are ignored."""
    fields = field_types(without_fields(mapping, "doc_id"))
    field_updates = []
    for path, data_type in fields.items():
        sent_value = F.col(f"doc.{path}")
        value = (
            sent_value.isNotNull() if isinstance(data_type, StructType) else sent_value
        )
        field_updates.append(
            F.when(_is_field_sent(path), F.struct("at", value.alias("value"))).alias(
                _field_update_column_name(path)
            )
        )
    return combine_effects(
        _parse_documents(actions, mapping)
        .withColumn("at", F.struct(*ACTION_ORDER))
        .select(
            "doc_id",
            F.when(F.col("action") == "delete", F.col("at")).alias("deleted_at"),
            F.when(F.col("action") == "update", F.col("at")).alias("updated_at"),
            *field_updates,
        )
    )


def combine_effects(effects: DataFrame) -> DataFrame:
    """Merge effects into one row per document."""
    return effects.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in effects.columns if name != "doc_id")
    )


def is_last_action_delete() -> Column:
    """Return whether the last action of an effect is a delete. Never null."""
    return F.col("deleted_at").isNotNull() & ~_is_after_delete("updated_at")


def apply_effects(documents: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply effects to the stored documents as upserts and deletes, and return the resulting documents."""

    def resolve_value(path: str, stored_value: Column) -> Column:
        sent_value = F.col(f"{_field_update_column_name(path)}.value")
        return F.when(_is_set_after_delete(path), sent_value).when(
            F.col("deleted_at").isNull(), stored_value
        )

    def merge_field(field: StructField) -> Column:
        if field.name == "doc_id":
            return F.col("doc_id")
        value = build_nested_column(
            field.name,
            field.dataType,
            leaf=lambda path: resolve_value(path, F.col(path)),
            has_struct=lambda path: resolve_value(path, F.col(path).isNotNull()),
        )
        return value.alias(field.name)

    return (
        documents.join(effects, "doc_id", "full")
        .where(~is_last_action_delete())
        .select(*map(merge_field, documents.schema))
    )


def compact_actions(actions: DataFrame) -> DataFrame:
    """Drop superseded actions, returning the rest with their logged ``text`` and sort key ``turn``. Needs no mapping.

    An action is superseded by a later delete of its document; an update also by a later update of the same field set.
    """
    doc_schema = F.coalesce(
        F.schema_of_variant(F.try_parse_json("doc_text")),
        F.to_json(F.struct(*LINE_KEY)),
    )
    latest = actions.groupBy(
        F.struct("index_name", "doc_id").alias("target"),
        "action",
        F.when(F.col("action") == "update", doc_schema).alias("layout"),
        F.get_json_object("doc_text", "$.doc_as_upsert").alias("may_create"),
    ).agg(
        F.max(
            F.struct(F.struct(*ACTION_ORDER).alias("turn"), action_text().alias("text"))
        ).alias("last")
    )
    deletes = actions.where(F.col("action") == "delete").groupBy(
        F.struct("index_name", "doc_id").alias("target")
    )
    joined = skew_join(
        latest,
        deletes.agg(F.max(F.struct(*ACTION_ORDER)).alias("deleted_at")),
        "target",
        "left",
    )
    return joined.where("deleted_at IS NULL OR last.turn >= deleted_at").select(
        "target.*", "action", "last.*"
    )


def _parse_documents(actions: DataFrame, mapping: StructType) -> DataFrame:
    """Add ``doc``, parsed with the mapping as its schema, and the JSON keys of it and its nested objects."""
    fields = field_types(mapping)
    object_paths = [
        "doc",
        *(
            f"doc.{path}"
            for path, data_type in fields.items()
            if isinstance(data_type, StructType)
        ),
    ]
    fits_variant = F.col("json").isNotNull()

    def extract_value(path: str, sql_type: str) -> Column:
        variant_value = F.try_variant_get("json", f"$.{path}", sql_type)
        return F.when(fits_variant, variant_value).otherwise(
            extract_large_json_value("doc_text", path, sql_type)
        )

    def extract_keys(path: str) -> Column:
        variant_keys = object_keys_at("json", f"$.{path}")
        return F.when(fits_variant, variant_keys).otherwise(
            extract_large_json_keys("doc_text", path)
        )

    parse_error = F.raise_error(F.concat(F.lit("cannot read the update of "), "doc_id"))
    doc = F.when(
        F.col("doc_text").isNotNull(),
        F.coalesce(extract_value("doc", mapping.simpleString()), parse_error),
    )
    parsed = actions.withColumn("json", F.try_parse_json("doc_text")).withColumns(
        {"doc": doc}
        | {_object_keys_column_name(path): extract_keys(path) for path in object_paths}
    )
    if fields.get("file_size") != TEXT:
        return parsed
    # A file size in scientific notation is a valid number, so normalize it to plain digits.
    digits = F.try_variant_get("size", "$", "decimal(38,0)").cast(TEXT)
    as_text = F.try_variant_get("size", "$", "string")
    size = F.coalesce(
        F.when(type_at("size", "$") == "DOUBLE", digits), as_text, "doc.file_size"
    )
    with_size = parsed.withColumn("size", extract_value("doc.file_size", "variant"))
    return with_size.withColumn("doc", F.col("doc").withField("file_size", size))


def _is_field_sent(path: str) -> Column:
    """Return whether the update sets a field, either by including its key or by setting an ancestor to null."""
    parent, _, name = path.rpartition(".")
    if not parent:
        return F.array_contains(_object_keys_column_name("doc"), name)
    return _is_field_sent(parent) & F.coalesce(
        F.array_contains(_object_keys_column_name(f"doc.{parent}"), name), F.lit(True)
    )


def _is_set_after_delete(path: str) -> Column:
    return _is_after_delete(f"{_field_update_column_name(path)}.at")


def _is_after_delete(order_column: str) -> Column:
    return F.expr(
        f"{order_column} IS NOT NULL AND (deleted_at IS NULL OR {order_column} > deleted_at)"
    )


def _field_update_column_name(path: str) -> str:
    return "set_" + path.replace(".", "__")


def _object_keys_column_name(path: str) -> str:
    return "members_" + path.replace(".", "__")
