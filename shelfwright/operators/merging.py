"""Upserts and deletes on a keyed DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise as empty and prune."""
    return conform_to_schema(spark.range(1).select(), schema).where(F.lit(False))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra columns."""
    input_cols = set(df.columns)
    source_exprs = {
        name: f"`{name}`" if name in input_cols else "NULL" for name in schema.names
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[field.name]} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        )
    )


def merge_rows(
    target: DataFrame,
    key_cols: Sequence[str],
    upserts: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Return ``target`` after removing the keys in ``deletes`` and then applying ``upserts``.

    An upsert overwrites every column it contains, even with null, and leaves the others unchanged. Values
    are cast to the target types. ``upserts`` must contain each key at most once.
    """
    schema, key_cols = target.schema, list(key_cols)
    if deletes is not None:
        target = target.join(
            deletes.select(*key_cols).distinct(), key_cols, "left_anti"
        )
    if upserts is None:
        return target.select(*schema.names)
    upsert_schema = StructType(
        [field for field in schema if field.name in upserts.columns]
    )
    value_cols = [name for name in upsert_schema.names if name not in key_cols]
    source = conform_to_schema(upserts, upsert_schema).select(
        *key_cols, F.struct(*value_cols).alias("_new")
    )
    return target.join(source, key_cols, "full").selectExpr(
        *(
            (
                f"IF(_new IS NULL, `{name}`, _new.`{name}`) AS `{name}`"
                if name in value_cols
                else f"`{name}`"
            )
            for name in schema.names
        )
    )
