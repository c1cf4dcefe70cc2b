"""Helpers to traverse, flatten and rebuild nested documents. Fields are addressed by dotted paths."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def field_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Map each field path to its data type, listing structs before their nested fields."""
    types_by_path = {}
    for field in schema:
        types_by_path[prefix + field.name] = field.dataType
        if isinstance(field.dataType, StructType):
            types_by_path |= field_types(field.dataType, f"{prefix}{field.name}.")
    return types_by_path


def leaf_types(schema: StructType) -> dict[str, DataType]:
    """Map each non-struct field path to its data type. Arrays are treated as leaves."""
    return {
        path: dtype
        for path, dtype in field_types(schema).items()
        if not isinstance(dtype, StructType)
    }


def flatten(df: DataFrame) -> DataFrame:
    """Flatten structs into one column per leaf: ``cases.samples.protocol`` becomes ``cases_samples_protocol``."""
    paths = list(leaf_types(df.schema))
    return df.select(*paths).toDF(*(path.replace(".", "_") for path in paths))


def build_nested_column(
    path: str,
    data_type: DataType,
    leaf: Callable[[str], Column],
    has_struct: Callable[[str], Column] | None = None,
) -> Column:
    """Recursively build the column at ``path``, calling ``leaf`` to get the expression for each leaf path.

    ``has_struct`` returns the condition under which the struct at a path is non-null. If omitted, no struct is null.
    """
    if not isinstance(data_type, StructType):
        return leaf(path)
    fields = [
        build_nested_column(f"{path}.{f.name}", f.dataType, leaf, has_struct).alias(
            f.name
        )
        for f in data_type
    ]
    return (
        F.when(has_struct(path), F.struct(*fields)) if has_struct else F.struct(*fields)
    )
