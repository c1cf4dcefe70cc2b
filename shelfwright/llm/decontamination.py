"""Benchmark contamination detection using a size-partitioned MinHash containment search.

A document *contains* an item if it has at least a ``threshold`` fraction of the item's distinct word shingles.
Equal-length signatures cannot detect this: 10 shingles out of 20,000 give a Jaccard similarity of 0.0005. Signatures
are therefore asymmetric and tuned for each item size partition:

- An item's signature is its k smallest shingle hashes. k is derived from the partition's upper size bound and exceeds
  the number of shingles a containing document may be missing, so such a document always overlaps the signature.
- A document's signature is all of its hashes up to the maximum signature hash of the partitions whose items it is
  long enough to contain. The signature therefore grows with the document.

Candidate pairs with enough signature overlap are verified against the actual shingles. There are no false negatives,
and only built-in Spark functions are used.

Text is tokenized into lowercase runs of letters and digits, so matching ignores case, punctuation and whitespace. An
item shorter than the shingle width becomes a single shingle, and documents are also shingled at that width, so it
matches wherever its words appear consecutively. Null text and text without words never match.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.rows import lookup_join, row_key, bloom_prefilter, drop_by_row_key
from shelfwright.llm.text import evaluate_once
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8

# Extra signature hashes beyond the allowed misses, so a single common phrase does not produce a candidate pair.
_MIN_SIGNATURE_MATCHES = 3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def build_contamination_report(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Report ``doc_id``, ``contaminated``, ``n_items`` and the best match's ``containment`` and ``item_id`` per row.

    Ties are broken by the smallest item id. Uncontaminated documents have containment 0 and a null ``item_id``.
    """
    best = F.min(F.struct((-F.col("containment")).alias("order"), "item_id"))
    matches = find_contained_items(docs, items, threshold, shingle_words).groupBy("key")
    matches = matches.agg(
        F.count("*").alias("n"),
        F.max("containment").alias("most"),
        best["item_id"].alias("item_id"),
    )
    return lookup_join(docs.select(row_key()), matches, "key", "left").select(
        "key.doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        F.coalesce("most", F.lit(0.0)).alias("containment"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop rows that contain a benchmark item. Duplicate rows are either all kept or all dropped."""
    return drop_by_row_key(
        docs, find_contained_items(docs, items, threshold, shingle_words)
    )


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and exact ``containment`` for each item contained in a document.

    ``items`` must have ``item_id`` and ``text`` columns. Duplicate rows in either input are counted once.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    threshold_col = F.lit(Decimal(str(threshold)))
    item_sigs = materialize(_build_item_signatures(items, threshold_col, shingle_words))
    widths = _collect_shingle_widths(item_sigs) or [shingle_words]
    keyed_docs = docs.select(row_key(), "text")
    candidates = materialize(_find_candidate_pairs(keyed_docs, item_sigs, widths))
    return _verify_candidates(keyed_docs, item_sigs, candidates, widths)


def _shingles(*widths: int) -> Column:
    """Return the shingles of ``text`` for each width, including duplicates, or null if it has no words."""

    def build_shingles(words: Column, width: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )

    def build_all_shingles(words: Column) -> Column:
        return F.when(
            F.size(words) > 0,
            F.concat(*(build_shingles(words, width) for width in widths)),
        )

    return evaluate_once(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0),
        build_all_shingles,
    )


def _build_item_signatures(
    items: DataFrame, threshold: Column, width: int
) -> DataFrame:
    """Compute each item's size ``partition``, ``signature`` and the number of shingles ``needed`` for a match."""
    deduped = items.select(
        F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), "text"
    ).distinct()
    shingle_sets = deduped.select(
        "item", F.array_distinct(_shingles(width)).alias("shingles")
    )
    n_shingles = F.array_size("shingles")
    upper_bound = F.pow(2, F.ceil(F.log2(n_shingles))).cast("long")
    signature_length = (
        F.floor((1 - threshold) * upper_bound) + _MIN_SIGNATURE_MATCHES
    ).cast("int")
    sorted_hashes = F.sort_array(
        F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    return shingle_sets.select(
        "item",
        "shingles",
        n_shingles.alias("size"),
        upper_bound.alias("partition"),
        F.ceil(threshold * n_shingles).cast("int").alias("needed"),
        F.slice(sorted_hashes, 1, signature_length).alias("signature"),
    )


def _collect_shingle_widths(item_sigs: DataFrame) -> list[int]:
    """Return the distinct item shingle widths, in words. Collects one row per width to the driver."""
    widths_df = item_sigs.where(F.col("size") > 0).select(
        F.size(F.split(F.get("shingles", 0), " "))
    )
    return sorted(width for (width,) in widths_df.distinct().collect())


def _max_signature_hash(item_sigs: DataFrame, n_shingles: Column) -> Column:
    """Return the upper bound on a document's signature hashes, or null if it is too short to contain any item.

    Collects one row per size partition to the driver. There are few, since their size bounds are powers of two.
    """
    partitions = item_sigs.where(F.col("size") > 0).groupBy("partition")
    bounds = (
        partitions.agg(F.max(F.array_max("signature")), F.min("needed"))
        .drop("partition")
        .collect()
    )
    cutoffs = [
        F.when(n_shingles >= min_size, F.lit(max_hash))
        for max_hash, min_size in sorted(bounds, reverse=True)
    ]
    return F.coalesce(*cutoffs, F.lit(None).cast("long"))


def _find_candidate_pairs(
    docs: DataFrame, item_sigs: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the (``key``, ``item``) pairs with enough signature overlap to possibly meet the containment threshold."""
    # A word plus its separator takes at least two bytes, which bounds the word count without tokenizing.
    with_cutoff = docs.withColumn(
        "ceiling", _max_signature_hash(item_sigs, (F.octet_length("text") + 1) / 2)
    )
    hashes = with_cutoff.select(
        "key", "ceiling", F.explode(_shingles(*widths))
    ).withColumn("hash", F.xxhash64("col"))
    doc_sigs = hashes.where(F.col("hash") <= F.col("ceiling")).select("key", "hash")

    min_overlap = F.size("signature") - (F.col("size") - F.col("needed"))
    inverted_index = item_sigs.select(
        "item", min_overlap.alias("least_shared"), F.explode("signature").alias("hash")
    )
    matched_hashes = skew_join(
        bloom_prefilter(doc_sigs, inverted_index, "hash").distinct(),
        inverted_index,
        "hash",
    )
    overlaps = matched_hashes.groupBy("key", "item", "least_shared").count()
    return overlaps.where(F.col("count") >= F.col("least_shared")).select("key", "item")


def _verify_candidates(
    docs: DataFrame, item_sigs: DataFrame, candidates: DataFrame, widths: list[int]
) -> DataFrame:
    """Verify candidates by exact shingle overlap. Each document is shingled once, regardless of its candidate count."""
    item_shingles = item_sigs.select(
        "item", "size", "needed", F.explode("shingles").alias("shingle")
    )
    doc_shingles = bloom_prefilter(docs, candidates, "key").select(
        "key", F.explode(_shingles(*widths)).alias("shingle")
    )
    prefiltered = bloom_prefilter(doc_shingles, item_shingles, "shingle")
    pair_shingles = skew_join(candidates, item_shingles, "item")
    overlaps = (
        pair_shingles.join(prefiltered, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "size", "needed")
        .count()
    )
    return overlaps.where(F.col("count") >= F.col("needed")).select(
        "key", "item.item_id", (F.col("count") / F.col("size")).alias("containment")
    )
