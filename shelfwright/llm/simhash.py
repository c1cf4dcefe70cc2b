"""Near-duplicate detection using SimHash, with an exact tiled comparison of the fingerprints.

Fingerprints are deduplicated first, so a group of copies is one value. They are then split into bounded-size *tiles*,
each with a single popcount. Fingerprints within Hamming distance ``radius`` differ in popcount by at most ``radius``,
so tile pairs with a larger difference are skipped; the rest are compared exhaustively using XOR and popcount.

That alone would still be quadratic, so tiles are built within hash buckets (*lanes*). Matching fingerprints agree on
at least one of ``radius + 1`` bit blocks, and each fingerprint is bucketed by every block, so no match is missed.
Beyond half a billion documents, buckets are keyed on combinations of smaller blocks to keep their size stable.

Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle yields one shingle of all its
words. A null text or one without words has fingerprint zero and is matched like any other.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import map_text_batches
from shelfwright.llm.rows import (
    lookup_join,
    select_one_row_per_key,
    row_key,
    drop_by_row_key,
)
from shelfwright.operators.graphs import make_block_root_finder, connected_components
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42

# Target number of fingerprints per tile and per bucket. These affect the execution plan, never the result.
TILE_SIZE = 1024
LANE_SIZE = 8192

_MAX_MASKS = 60
_SHINGLE_BATCH_SIZE = 2**15
_EDGE_BATCH_SIZE = 250_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    A group is a connected component of matches. ``component_id`` is its smallest id, or null if all its ids are null.
    """
    return _cluster_documents(docs, shingle_words, radius).select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep a single copy of the row with the smallest id (nulls last) in each near-duplicate group."""
    duplicates = _cluster_documents(docs, shingle_words, radius).where(
        F.col("group_size") > 1
    )
    key_counts = duplicates.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("leads") | (F.col("count") > 1))
    )
    return drop_by_row_key(docs, duplicate_keys).union(
        select_one_row_per_key(docs, duplicate_keys.where("leads"))
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def build_candidate_tile_pairs(
    fingerprints: DataFrame, n_values: int, radius: int
) -> DataFrame:
    """Return the tile pairs, as arrays ``left`` and ``right``, in which distinct ``fingerprint`` values may match.

    A skewed bucket gets more tiles rather than larger ones, and its pairs are distributed across all tasks.
    """
    n_buckets = max(1, math.ceil(n_values / LANE_SIZE))
    blocks = [
        F.col("fingerprint").bitwiseAND(F.lit(mask))
        for mask in _build_bucket_masks(radius, n_buckets)
    ]
    buckets = [
        F.pmod(F.xxhash64(block), n_buckets) + i * n_buckets
        for i, block in enumerate(blocks)
    ]
    bucketed = fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("lane")
    )
    bucketed = bucketed.select(
        "fingerprint",
        F.struct("lane", F.bit_count("fingerprint").alias("ones")).alias("cell"),
    )

    tile_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("n_tiles")
    )
    assignments = lookup_join(bucketed, tile_counts, "cell").withColumn(
        "tile", F.pmod(F.hash("fingerprint"), "n_tiles")
    )
    tiles = assignments.groupBy("cell", "tile").agg(
        F.collect_list("fingerprint").alias("right")
    )

    left_tiles = tiles.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(radius)))
    ).select(
        F.col("cell")
        .withField("ones", F.col("cell.ones") + F.col("gap"))
        .alias("cell"),
        "gap",
        F.col("tile").alias("left_tile"),
        F.col("right").alias("left"),
    )
    pairs = skew_join(left_tiles, tiles, "cell").where(
        (F.col("gap") > 0) | (F.col("left_tile") <= F.col("tile"))
    )
    return pairs.repartition("cell", "gap", "left_tile", "tile").select("left", "right")


def _build_bucket_masks(radius: int, n_buckets: int) -> list[int]:
    """Build signed bit masks such that any two matching fingerprints are equal under at least one.

    Each mask covers all but ``radius`` blocks. More blocks give wider masks, which can distinguish more buckets.
    """
    n_blocks = radius + 1
    while (
        2 ** (64 // n_blocks * (n_blocks - radius)) < n_buckets
        and math.comb(n_blocks + 1, radius) <= _MAX_MASKS
    ):
        n_blocks += 1
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, n_blocks - radius)
    ]


def _build_edges(pairs: DataFrame, radius: int) -> DataFrame:
    """Build edges that preserve the connectivity of all matches. Each task reduces a dense group to a star graph."""
    find_roots = make_block_root_finder(_EDGE_BATCH_SIZE)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["left"], batch["right"], strict=True):
                left, right = (tile.values.to_numpy() for tile in pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(distances <= radius), len(right)
                )
                is_distinct = left[left_idx] != right[right_idx]
                if is_distinct.any():
                    yield pa.record_batch(
                        {
                            "a": left[left_idx[is_distinct]],
                            "b": right[right_idx[is_distinct]],
                        }
                    )

    return pairs.mapInArrow(
        lambda batches: find_roots(compare_tiles(batches)), "node long, root long"
    ).toDF("a", "b")


def _cluster_documents(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``key``, ``fingerprint``, ``group_size`` and ``leader`` (the group representative's key)."""
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must lie between 0 and 63"
        )

    def hash_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "fingerprint": pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
        }

    fingerprints, metrics = materialize_with_metrics(
        map_text_batches(docs, [row_key()], hash_batch, "fingerprint long"),
        n=F.count("*"),
    )
    pairs = build_candidate_tile_pairs(
        fingerprints.select("fingerprint").distinct(), metrics["n"], radius
    )
    components = connected_components(
        materialize(_build_edges(pairs, radius))
    ).withColumnRenamed("node", "fingerprint")
    labelled = lookup_join(fingerprints, components, "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))

    representative_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    groups = labelled.groupBy("component").agg(
        representative_key.alias("leader"), F.count("*").alias("group_size")
    )
    clustered = lookup_join(
        labelled, groups.where(F.col("group_size") > 1), "component", "left"
    )
    return clustered.withColumn("leader", F.coalesce("leader", "key")).fillna(
        1, ["group_size"]
    )
