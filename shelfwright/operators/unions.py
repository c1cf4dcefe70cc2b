"""Exact distinct counts over unions of sets, such as the participants of all the files in a data set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.values import set_fingerprint
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize

# A set that belongs to more unions than this is treated as a hot key and is not replicated to each union.
MAX_COPIES = 100


def count_union_members(union_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct members for each non-empty ``union_id``.

    ``union_sets`` has distinct rows of ``union_id`` and ``set_id``; ``members`` has ``set_id`` and ``member``.
    A large set that belongs to many unions would make a plain join quadratic. To avoid this, members are counted
    once per combination of hot sets, and each union then adds the members found only in its other sets.
    """
    members = members.distinct()
    hot_sets = (
        union_sets.groupBy("set_id")
        .count()
        .where(F.col("count") > MAX_COPIES)
        .select("set_id")
    )
    if hot_sets.isEmpty():
        return (
            _distinct_members_by("union_id", union_sets, members)
            .groupBy("union_id")
            .count()
        )

    hot_sets = materialize(hot_sets)
    hot_union_sets = skew_join(union_sets, hot_sets, "set_id", "left_semi")
    fingerprints = materialize(
        hot_union_sets.groupBy("union_id").agg(set_fingerprint("set_id").alias("blend"))
    )
    sets_by_fingerprint = (
        skew_join(hot_union_sets, fingerprints, "union_id")
        .select("blend", "set_id")
        .distinct()
    )
    hot_members = materialize(
        _distinct_members_by("blend", sets_by_fingerprint, members)
    )

    cold_members = _distinct_members_by(
        "union_id", skew_join(union_sets, hot_sets, "set_id", "left_anti"), members
    )
    cold_only = skew_join(cold_members, fingerprints, "union_id", "left").join(
        hot_members, ["blend", "member"], "left_anti"
    )
    hot_counts = skew_join(
        fingerprints, hot_members.groupBy("blend").count(), "blend"
    ).drop("blend")
    partial_counts = cold_only.groupBy("union_id").count().unionByName(hot_counts)
    return partial_counts.groupBy("union_id").agg(F.sum("count").alias("count"))


def _distinct_members_by(
    group_key: str, group_sets: DataFrame, members: DataFrame
) -> DataFrame:
    return (
        skew_join(members, group_sets, "set_id").select(group_key, "member").distinct()
    )
