"""Row keys for documents, and joins with narrow tables that avoid unnecessary shuffles of document text."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize_with_metrics

# Maximum size of a broadcast table, measured by serializing its rows as JSON.
BROADCAST_BYTES = 16 * 2**20

# Log2 of the maximum number of 64-bit words in a Bloom filter, regardless of how many keys it holds.
_SIEVE_ADDRESS_BITS = 20

# At this many keys the Bloom filter's false positive rate is about 1/6; beyond that it is not worth the extra scan.
SIEVE_KEYS = 16 * 2**_SIEVE_ADDRESS_BITS


def row_key() -> Column:
    """Build a non-null join key that is equal only for rows with the same ``doc_id`` and ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a narrow lookup table, using a broadcast if it is small and otherwise a shuffle that splits hot keys."""
    materialized, n_bytes, _ = _measured(lookup_df)
    return skew_join(
        df,
        F.broadcast(materialized) if n_bytes <= BROADCAST_BYTES else materialized,
        key,
        how,
    )


def anti_join(df: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded_keys``, shuffling as few wide rows as possible.

    Small key sets are broadcast. Up to ``SIEVE_KEYS`` keys go into a Bloom filter, and only possible matches are
    shuffled, at the cost of a second scan. Beyond that, all rows are shuffled. The result is the same in each case.
    """
    keys, n_bytes, n_keys = _measured(excluded_keys.select(key))
    if n_bytes <= BROADCAST_BYTES:
        return skew_join(df, F.broadcast(keys), key, "left_anti")
    if n_keys > SIEVE_KEYS:
        return skew_join(df, keys, key, "left_anti")
    probed, might_match = _probe_bloom_filter(df, keys, key)
    candidates, unmatched = (
        probed.where(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )
    return skew_join(candidates, keys, key, "left_anti").unionByName(unmatched)


def drop_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the documents whose ``row_key`` is in ``keys``, preserving all columns."""
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return anti_join(keyed_docs, keys, "key").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one document for each ``row_key`` in ``keys``, preserving all columns."""
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return (
        lookup_join(keyed_docs, keys.select("key"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``keys``, plus false positives, without a shuffle. An exact join must follow.

    Uses a fixed-size Bloom filter stored as a table of 64-bit words. More keys only raise the false positive rate.
    """
    probed, might_match = _probe_bloom_filter(df, keys, key)
    return probed.where(might_match).select(*df.columns)


def _measured(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize ``df`` to scratch files and return it with its JSON size in bytes and its row count."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns)))
    materialized, metrics = materialize_with_metrics(
        df, n_bytes=F.sum(row_bytes), n_rows=F.count("*")
    )
    return materialized, metrics["n_bytes"] or 0, metrics["n_rows"]


def _probe_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their Bloom filter word, and a non-null predicate for possible matches."""
    key_hash = F.xxhash64(key)
    word_index = F.shiftrightunsigned(key_hash, 64 - _SIEVE_ADDRESS_BITS).alias(
        "address"
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("word"))
    probed = df.select("*", word_index, mask.alias("bits")).join(
        F.broadcast(bloom_filter), "address", "left"
    )
    return probed, F.col("word").isNotNull() & (
        F.col("word").bitwiseAND(F.col("bits")) == F.col("bits")
    )
