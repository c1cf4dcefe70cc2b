"""Join helpers for data with skewed keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.session import set_conf_default

# Maximum number of keys to collect to the driver for an IN filter.
MAX_LISTED_KEYS = 1_000

# The largest shuffle partition to build a hash table from. Spark ignores a limit under its advisory partition size.
MAX_HASHED_PARTITION = "64m"


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Make adaptive query execution (AQE) split skewed joins even if that adds a shuffle."""
    set_conf_default(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


@contextmanager
def hashing_small_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow shuffled hash joins, which skip the sort, when all partitions of one side are small.

    AQE decides from runtime sizes, so larger partitions still use a sort-merge join and can spill.
    """
    conf_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    was_unset = spark.conf.get(conf_key, None) is None
    set_conf_default(spark, conf_key, MAX_HASHED_PARTITION)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split skewed keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle. An input that was
    just grouped or joined by the same key is already partitioned and skips its shuffle, leaving the skewed
    key in one task. Recomputing the join key hides that partitioning from the planner. A small side is still
    broadcast. In outer, semi and anti joins, the skewed side must be on the left.
    """
    force_skew_join_optimization(left.sparkSession)
    recomputed_key = F.greatest(key, key)
    return left.withColumn(key, recomputed_key).join(
        right.withColumn(key, recomputed_key), key, how
    )


def flag_matches(
    df: DataFrame, unique_keys: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key is in ``unique_keys``."""
    flagged_keys = unique_keys.select(key, F.lit(True).alias(flag_col))
    return skew_join(df, flagged_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def build_key_pushdown_filter(df: DataFrame, key: str) -> Column | None:
    """Return an IN filter on the keys in ``df``, or None if there are too many.

    Scans can push the filter down to skip row groups and pages.
    """
    values = [row[0] for row in df.select(key).take(MAX_LISTED_KEYS + 1)]
    return (
        F.col(key).isin(sorted(set(values) - {None}))
        if len(values) <= MAX_LISTED_KEYS
        else None
    )
