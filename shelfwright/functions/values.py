"""Column helpers for empty strings, unknown file sizes and arrays."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def array_literal(elements: list[Any], element_type: DataType) -> Column:
    """Build an array column from a single literal, regardless of the number of elements."""
    return F.from_json(
        F.lit(json.dumps(elements, default=str)), ArrayType(element_type)
    )


def null_if_empty_string(column: Column | str) -> Column:
    """Replace an empty string with null. Whitespace-only strings are preserved."""
    return F.nullif(column, F.lit(""))


def null_if_empty_array(column: Column) -> Column:
    """Replace an empty array with null."""
    return F.when(F.size(column) > 0, column)


def empty_array_if_null(column: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(column, F.array())


def sorted_distinct(column: Column | str) -> Column:
    """Return an array's distinct non-null elements in code point order, or an empty array for null input."""
    return F.sort_array(
        F.array_except(empty_array_if_null(column), F.array(F.lit(None)))
    )


def set_fingerprint(column: str) -> Column:
    """Aggregate distinct rows into a fingerprint (``size`` and a 128-bit hash) without collecting them."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), column)).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    return F.struct(F.count("*").alias("size"), *hash_halves)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that evaluate to true, in code point order."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def file_size_or_zero(size: Column | str) -> Column:
    """Replace unknown (null or negative) file sizes with 0 so they can be summed."""
    return F.greatest(size, F.lit(0))


def create_literal_df(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows without requiring a Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(array_literal(rows, schema)))
