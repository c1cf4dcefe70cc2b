"""Count the units in a corpus, such as words or byte n-grams, and sum their log probabilities per document.

The vocabulary grows with the corpus and stays distributed. A bounded number of the most frequent units is broadcast
and covers nearly all occurrences. The remaining units are looked up with a join. Nothing is pruned, so the size of
the broadcast table affects the cost of scoring but never the scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import (
    split_batches,
    map_text_batches,
    segment_sums,
    text_bytes,
)
from shelfwright.llm.rows import row_key
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize

# Limits on the number of frequent units to broadcast and on the byte length of each unit.
HEAD_UNITS = 250_000
_MAX_FREQUENT_UNIT_BYTES = 40

# A task merges its buffered counts above this many rows, and flushes them if over half this many remain.
_PENDING_COUNTS = 800_000


@dataclass(frozen=True)
class Tokenizer:
    """Splits texts into units. ``cut`` yields chunks of (units in order, number of those units in each text)."""

    cut: Callable[[list[bytes]], Iterator[tuple[pa.Array, np.ndarray]]]
    sql_type: str


def count_units(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``unit`` in the texts with its ``count``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("unit", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["unit", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in split_batches(batches):
            for units, _ in tokenizer.cut(chunk["text"].to_pylist()):
                pending.append(
                    pa.table(pc.value_counts(units).flatten(), names=["unit", "count"])
                )
                if sum(map(len, pending)) > _PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                    if len(pending[0]) > _PENDING_COUNTS // 2:
                        yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_partition, f"unit {tokenizer.sql_type}, count long"
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def score_units(
    docs: DataFrame,
    tokenizer: Tokenizer,
    counts: DataFrame,
    log_prob_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``key``, ``n_units``, ``n_known`` (units found in ``counts``) and the total ``score`` for each row.

    ``log_prob_fn`` receives distinct rows of ``unit`` and ``count`` (0 for unseen units) and adds a ``score`` column.
    """
    frequent_scores = (
        log_prob_fn(_select_frequent_units(counts))
        .select("unit", "score")
        .toArrow()
        .combine_chunks()
    )
    partial_scores = materialize(
        _score_frequent_units(docs, tokenizer, frequent_scores).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_units = partial_scores.select("row", F.explode("rare").alias("unit"))
    rare_counts = (
        rare_units.select("unit")
        .distinct()
        .join(counts, "unit", "left")
        .fillna(0, ["count"])
    )
    rare_scores = skew_join(rare_units, log_prob_fn(rare_counts), "unit")
    rare_totals = rare_scores.groupBy("row").agg(
        F.sum("score").alias("rest"), F.count_if(F.col("count") == 0).alias("n_new")
    )
    return (
        partial_scores.drop("rare")
        .join(rare_totals, "row", "left")
        .select(
            "key",
            "n_units",
            (F.col("n_units") - F.coalesce("n_new", F.lit(0))).alias("n_known"),
            (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
        )
    )


def _select_frequent_units(counts: DataFrame) -> DataFrame:
    """Select up to ``HEAD_UNITS`` short units. A histogram of under 256 bins finds the count cutoff without a sort."""
    short_units = counts.where(
        F.octet_length(F.col("unit").cast("string")) <= _MAX_FREQUENT_UNIT_BYTES
    )
    count_bin = F.floor(4 * F.log2("count"))
    remaining_capacity = HEAD_UNITS
    for bin_index, n_units in sorted(
        short_units.groupBy(count_bin).count().collect(), reverse=True
    ):
        remaining_capacity -= n_units
        if remaining_capacity < 0:
            return short_units.where(count_bin > bin_index)
    return short_units


def _score_frequent_units(
    docs: DataFrame, tokenizer: Tokenizer, frequent_scores: pa.Table
) -> DataFrame:
    """Sum the scores of each text's frequent units, and list its remaining units in ``rare``."""
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(frequent_scores)

    def score_batch(texts: list[bytes]) -> dict[str, pa.Array | np.ndarray]:
        frequent_units = broadcast_scores.value["unit"].combine_chunks()
        scores = np.append(broadcast_scores.value["score"].to_numpy(), 0.0)
        n_units, n_rare = np.zeros((2, len(texts)), dtype=np.int64)
        totals, rare_units = np.zeros(len(texts)), []
        for units, lengths in tokenizer.cut(texts):
            indices = (
                pc.index_in(units, frequent_units)
                .fill_null(len(frequent_units))
                .to_numpy()
            )
            is_rare = indices == len(frequent_units)
            totals += segment_sums(scores[indices], lengths)
            n_units += lengths
            n_rare += segment_sums(is_rare, lengths, np.int64)
            rare_units.append(units.filter(is_rare))
        offsets = np.append(0, np.cumsum(n_rare)).astype(np.int32)
        return {
            "n_units": n_units,
            "score": totals,
            "rare": pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare_units)),
        }

    return map_text_batches(
        docs,
        [row_key()],
        score_batch,
        f"n_units long, score double, rare array<{tokenizer.sql_type}>",
    )
