"""Jaccard similarity self-join using MinHash LSH with exact verification.

Identical sets are deduplicated first and always found. MinHash signatures for the remaining sets are plain
aggregates, so members are never collected into arrays and high-frequency members add no extra cost. Sets whose
signatures match on a whole band become candidate pairs, and their overlap is then computed exactly.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.values import set_fingerprint
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize

# Probability of missing a pair exactly at the threshold. It drops steeply at higher similarities.
FALSE_NEGATIVE_RATE = 1e-4

# Bands are made as selective as a signature of this length allows.
_SIGNATURE_LENGTH = 96


def find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets with Jaccard similarity of at least ``threshold``, subject to ``FALSE_NEGATIVE_RATE``.

    Takes distinct rows of ``set_id`` and ``member``; returns ``a`` < ``b``, ``n_shared`` and ``n_either``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    members = materialize(members)
    set_mapping = materialize(_group_identical_sets(members))
    canonical_sets = set_mapping.where(F.col("set_id") == F.col("original")).select(
        "set_id", "size"
    )

    candidates = find_candidate_pairs(
        skew_join(members, canonical_sets, "set_id", "left_semi"), threshold
    )
    similar_pairs = _compute_overlaps(candidates, members).where(
        _meets_ratio_threshold(F.col("n_shared"), F.col("n_either"), threshold)
    )
    self_pairs = canonical_sets.select("set_id", "set_id", "size", "size")
    return _expand_duplicate_pairs(similar_pairs.union(self_pairs), set_mapping)


def find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share an LSH bucket and whose size ratio meets the threshold, with sizes."""
    n_bands, band_size = _choose_lsh_bands(threshold)
    minhashes = [
        f"min(xxhash64({seed}, member))" for seed in range(n_bands * band_size)
    ]
    bands = ", ".join(
        f"xxhash64({band}, {', '.join(minhashes[band::n_bands])})"
        for band in range(n_bands)
    )
    signatures = members.groupBy("set_id").agg(
        F.count("*").alias("size"), F.expr(f"array({bands})").alias("bands")
    )
    buckets = materialize(signatures).select(F.explode("bands"), "set_id", "size")
    collisions = skew_join(
        buckets.toDF("band", "a", "size_a"), buckets.toDF("band", "b", "size_b"), "band"
    )
    size_filter = _meets_ratio_threshold(
        F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), threshold
    )
    return (
        collisions.where((F.col("a") < F.col("b")) & size_filter)
        .drop("band")
        .distinct()
    )


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Map each set to its canonical id, ``original``: the lowest ``set_id`` with the same members."""
    fingerprints = members.groupBy("set_id").agg(
        set_fingerprint("member").alias("fingerprint")
    )
    canonical_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("set_id").alias("original")
    )
    return skew_join(fingerprints, canonical_ids, "fingerprint").select(
        "set_id", "original", "fingerprint.size"
    )


def _choose_lsh_bands(threshold: Fraction) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band."""

    def count_required_bands(band_size: int) -> int:
        match_prob = float(threshold) ** band_size
        return (
            1
            if match_prob == 1
            else math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log1p(-match_prob))
        )

    band_size = 1
    while (band_size + 1) * count_required_bands(band_size + 1) <= _SIGNATURE_LENGTH:
        band_size += 1
    return count_required_bands(band_size), band_size


def _compute_overlaps(candidates: DataFrame, members: DataFrame) -> DataFrame:
    a_members = skew_join(
        candidates, members.select(F.col("set_id").alias("a"), "member"), "a"
    )
    intersection = a_members.join(
        members.select(F.col("set_id").alias("b"), "member"),
        ["b", "member"],
        "left_semi",
    )
    overlap_counts = intersection.groupBy("a", "b", "size_a", "size_b").agg(
        F.count("*").alias("n_shared")
    )
    return overlap_counts.selectExpr(
        "a", "b", "n_shared", "size_a + size_b - n_shared AS n_either"
    )


def _expand_duplicate_pairs(pairs: DataFrame, set_mapping: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to include their duplicates. The cost is linear in the output size."""
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            set_mapping.select("original", "set_id").toDF(side, f"copy_{side}"),
            side,
        )
    return pairs.where(
        (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    ).select(
        F.least("copy_a", "copy_b").alias("a"),
        F.greatest("copy_a", "copy_b").alias("b"),
        "n_shared",
        "n_either",
    )


def _meets_ratio_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    """Check ``count / total >= threshold`` in integer arithmetic, so rounding cannot drop a pair at the threshold."""
    return (
        count.cast("decimal(38,0)") * threshold.denominator
        >= total.cast("decimal(38,0)") * threshold.numerator
    )
