"""Bloom filter pruning, to avoid shuffling wide rows whose join key cannot match.

The keys of the other side are hashed into a fixed-size Bloom filter, which is broadcast. It has no false negatives.
The false positive rate grows with the number of keys, which increases shuffle volume but does not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches of ``keys_df``. Each output scans ``df``."""
    return split_by_key_hashes(df, keys_df.select(key_hash(key)), key)


def split_by_key_hashes(
    df: DataFrame, hashes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` like ``split_by_bloom_filter``, using keys already hashed with ``key_hash``."""
    word_index, mask = _place(F.col("_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _place(key_hash(key))
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(~might_match).drop("_word", "_bits"), probed.where(
        might_match
    ).drop("_word", "_bits")


def key_hash(key: Sequence[str]) -> Column:
    """Hash the key columns into ``_hash``. Key types must be the same on both sides of the join."""
    return F.xxhash64(*key).alias("_hash")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run an exact anti join on materialized rows, shuffling their keys but very few full rows.

    A key-only anti join identifies the false positives, and a second Bloom filter selects their full rows.
    """
    key = list(key)
    unmatched, candidates = split_by_bloom_filter(df, keys_df, key)
    _, to_recheck = split_by_bloom_filter(
        candidates, candidates.select(*key).join(keys_df, key, "left_anti"), key
    )
    return unmatched.unionByName(to_recheck.join(keys_df, key, "left_anti"))


def _place(hash_col: Column) -> tuple[Column, Column]:
    """Return a hash's word index and two-bit mask. Shifts use only the lowest six bits of the shift amount."""
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(hash_col, offset).cast("int"),
        )
        for offset in (52, 58)
    )
    return F.pmod(hash_col, F.lit(FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
