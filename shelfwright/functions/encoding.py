"""Strict UTF-8 decoding for text columns that database connectors return as binary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shelfwright.functions.values import matching_condition_names
from shelfwright.schemas import TEXT_LIST


def binary_columns(df: DataFrame) -> list[str]:
    """Return the names of the binary columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, BinaryType)]


def undecodable_columns(df: DataFrame) -> Column:
    """Return, for each row, the sorted names of the binary columns that contain invalid UTF-8."""
    invalid_conditions = {
        name: ~F.is_valid_utf8(F.col(name).cast("string"))
        for name in binary_columns(df)
    }
    return matching_condition_names(invalid_conditions).cast(TEXT_LIST)


def decode_or_null(df: DataFrame) -> DataFrame:
    """Decode all binary columns as UTF-8. Invalid values become null; nothing is repaired or trimmed."""
    return df.withColumns(
        {
            name: F.try_validate_utf8(F.col(name).cast("string"))
            for name in binary_columns(df)
        }
    )


def decode_or_fail(df: DataFrame) -> DataFrame:
    """Decode all binary columns as UTF-8, failing the job on the first invalid value."""
    return df.withColumns(
        {
            name: F.validate_utf8(F.col(name).cast("string"))
            for name in binary_columns(df)
        }
    )
