"""Exact, single-pass profiling of all the columns of a table.

Columns are unpivoted to one row per value, and equal values are pre-aggregated before the shuffle. The
distinct values of a column therefore stay distributed and are never collected on a single node.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfwright.functions.nested import leaf_types
from shelfwright.functions.values import array_literal, sorted_distinct
from shelfwright.schemas import TEXT, TEXT_LIST, struct


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and distinct counts and the maximum string length per table and column."""
    columns, unpivoted_tables = [], []
    for table_name, table in tables.items():
        values = F.array(*(F.col(column).cast(TEXT) for column in table.columns))
        exploded = table.select(F.posexplode(values).alias("number", "value"))
        unpivoted_tables.append(
            exploded.withColumn("number", F.col("number") + len(columns))
        )
        columns += [
            (table_name, field.name, field.dataType.simpleString())
            for field in table.schema
        ]

    value = F.col("value")
    counts = {
        "n_rows": F.sum("count"),
        "n_null": F.sum(F.when(value.isNull(), F.col("count"))),
        "n_empty": F.sum(F.when(value == "", F.col("count"))),
        "n_distinct": F.count(value),
    }
    value_counts = (
        reduce(DataFrame.union, unpivoted_tables).groupBy("number", "value").count()
    )
    profiles = value_counts.groupBy("number").agg(
        *_alias_aggregates(counts), F.max(F.length(value)).alias("max_length")
    )
    column_metadata = _create_numbered_df(
        profiles.sparkSession, columns, "table_name", "column_name", "column_type"
    )
    return column_metadata.join(profiles, "number", "left").select(
        "table_name",
        "column_name",
        *_fill_null_counts(counts),
        F.when(F.col("column_type") == "string", F.col("max_length")).alias(
            "max_length"
        ),
    )


def profile_fields(documents: DataFrame) -> DataFrame:
    """Return each leaf field's type, its total and populated document counts, and its distinct value count."""
    field_types = leaf_types(documents.schema)
    values = [
        (
            sorted_distinct(F.col(path).cast(TEXT_LIST))
            if isinstance(data_type, ArrayType)
            else F.array(F.col(path).cast(TEXT))
        )
        for path, data_type in field_types.items()
    ]
    elements = documents.select(
        F.posexplode(F.array(*values)).alias("number", "values")
    ).select("number", F.posexplode_outer("values").alias("place", "value"))
    # Count each document once per field, using the first element or the null row emitted for an empty array.
    is_first_element = F.coalesce("place", F.lit(0)) == 0
    value_counts = elements.groupBy("number", "value").agg(
        F.count_if(is_first_element).alias("count")
    )
    counts = {
        "n_documents": F.sum("count"),
        "n_filled": F.sum(F.when(F.col("value").isNotNull(), F.col("count"))),
        "n_distinct": F.count("value"),
    }
    profiles = value_counts.groupBy("number").agg(*_alias_aggregates(counts))
    fields = [
        (path, data_type.simpleString()) for path, data_type in field_types.items()
    ]
    field_metadata = _create_numbered_df(
        documents.sparkSession, fields, "field", "field_type"
    )
    return field_metadata.join(profiles, "number", "left").select(
        "field", "field_type", *_fill_null_counts(counts)
    )


def _create_numbered_df(
    spark: SparkSession, records: list[tuple[str, ...]], *column_names: str
) -> DataFrame:
    """Create a DataFrame of metadata records with a 0-based ``number``, so that empty tables still get a profile."""
    rows = [
        dict(zip(column_names, record, strict=True), number=index)
        for index, record in enumerate(records)
    ]
    row_type = struct(number=IntegerType(), **dict.fromkeys(column_names, TEXT))
    return spark.tvf.inline(array_literal(rows, row_type))


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _fill_null_counts(counts: dict[str, Column]) -> list[Column]:
    return [F.coalesce(name, F.lit(0)).alias(name) for name in counts]
