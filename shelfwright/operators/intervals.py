"""Merging of overlapping or nearby intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame, key_cols: Sequence[str], gap: int = 0
) -> DataFrame:
    """Merge the intervals of each key wherever one starts at most ``gap`` after the end of an earlier one.

    Input and output have the key columns, numeric ``start`` and ``end``, and a ``weight``, which is summed.
    Adds a 1-based ``span_no``. Intervals that start in the same bucket of width ``gap`` always merge, so they
    are pre-aggregated before the shuffle. The window then sees one row per bucket, however many rows a key has.
    """
    bucket: Column = (
        F.col("start") - F.pmod("start", F.lit(gap)) if gap else F.col("start")
    )
    aggregates = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    )
    buckets = intervals.groupBy(*key_cols, bucket.alias("cell")).agg(*aggregates)

    window = Window.partitionBy(*key_cols).orderBy("cell")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.coalesce(F.col("start") > max_previous_end + gap, F.lit(True))
    span_no = F.count_if("opens_span").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = buckets.withColumn("opens_span", is_span_start).withColumn(
        "span_no", span_no.cast("int")
    )
    return numbered.groupBy(*key_cols, "span_no").agg(*aggregates)
