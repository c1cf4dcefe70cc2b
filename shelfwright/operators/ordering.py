"""Row numbers, running totals and lag/lead values, computed without sorting a large group in a single task.

Rows are range-partitioned by their sort order and checkpointed. Each partition is processed independently,
and a one-row summary per partition propagates results across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shelfwright.functions.values import array_literal
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import checkpoint, materialize

# Groups with more rows than this are split across tasks.
MAX_GROUP_ROWS = 20_000

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and return the result, sorted by that number, with the row count."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_offset, n_rows = _compute_partition_offsets(partitioned, F.count("*"))
    return (
        partitioned.withColumn(output_col, partition_offset + F.col("_place") + 1).drop(
            "_range", "_place"
        ),
        n_rows,
    )


def with_running_offset(
    df: DataFrame, order_by: SortOrder, size: str, output_col: str
) -> DataFrame:
    """Add the running total of ``size`` over all preceding rows, excluding the current row."""
    partitioned = _range_partition_and_sort(df, order_by)
    partition_offset, _ = _compute_partition_offsets(partitioned, F.sum(size))
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = partition_offset + F.sum(size).over(running_window) - F.col(size)
    return partitioned.withColumn(output_col, offset).drop("_range", "_place")


def sequence_groups(
    df: DataFrame, key: str, order_by: SortOrder, carry: Sequence[str] = ()
) -> DataFrame:
    """Order the rows of each non-null ``key`` and add their position and lag/lead values.

    Adds a 1-based ``position``, ``group_size``, and the structs ``previous`` and ``next`` with the
    ``carry`` columns of the adjacent rows, null at group boundaries. Small groups use a plain window;
    large ones are split across tasks. ``df`` is evaluated more than once.
    """
    df = df.withColumn("_carried", F.struct(*carry) if carry else F.lit(True))
    skewed_keys = (
        df.groupBy(key).count().where(F.col("count") > MAX_GROUP_ROWS).select(key)
    )
    if skewed_keys.isEmpty():
        return _sequence_with_window(df, [key], order_by).drop("_carried")
    skewed_keys = materialize(skewed_keys)
    small_groups = _sequence_with_window(
        skew_join(df, skewed_keys, key, "left_anti"), [key], order_by
    )
    large_groups = _sequence_across_ranges(
        skew_join(df, skewed_keys, key, "left_semi"), key, order_by
    )
    return small_groups.unionByName(large_groups).drop("_carried")


def _sequence_with_window(
    df: DataFrame, partition_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "group_size": F.count("*").over(unbounded_window),
            "previous": F.lag("_carried").over(window),
            "next": F.lead("_carried").over(window),
        }
    )


def _sequence_across_ranges(df: DataFrame, key: str, order_by: SortOrder) -> DataFrame:
    partitioned = _range_partition_and_sort(df, [key, *order_by])
    partition_summaries = partitioned.groupBy(key, "_range").agg(
        F.count("*").alias("size"),
        F.min_by("_carried", "_place").alias("head"),
        F.max_by("_carried", "_place").alias("tail"),
    )
    window = Window.partitionBy(key).orderBy("_range")
    boundaries = partition_summaries.select(
        key,
        "_range",
        (F.sum("size").over(window) - F.col("size")).alias("_rows_before"),
        F.sum("size").over(Window.partitionBy(key)).alias("_group_size"),
        F.lag("tail").over(window).alias("_tail_before"),
        F.lead("head").over(window).alias("_head_after"),
    )
    global_cols = {
        "position": F.col("position") + F.col("_rows_before"),
        "group_size": F.col("_group_size"),
        "previous": F.coalesce("previous", "_tail_before"),
        "next": F.coalesce("next", "_head_after"),
    }
    locally_sequenced = _sequence_with_window(partitioned, [key, "_range"], ["_place"])
    return (
        locally_sequenced.join(boundaries, [key, "_range"])
        .withColumns(global_cols)
        .select(*df.columns, *global_cols)
    )


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and checkpoint ``df``, adding the partition id ``_range`` and the row index ``_place`` within it.

    Range bounds come from sampling, so the checkpoint is needed for later passes to see the same partitions.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index}
        )
    )


def _compute_partition_offsets(
    partitioned: DataFrame, measure: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``measure`` over all preceding partitions, and the grand total.

    Collects one value per partition to the driver.
    """
    totals = dict(partitioned.groupBy("_range").agg(measure).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        ),
    ]
    return array_literal(offsets, LongType())[F.col("_range")], offsets[-1]
