"""Language-model scoring using prediction by partial matching (PPM), pretrained on a corpus.

Each byte is predicted from the longest context of preceding bytes seen in training. If the byte never followed that
context, the model applies an *escape* probability and backs off to the next shorter context, *excluding* the bytes
already ruled out. The escape count is the number of distinct, non-excluded bytes in the context (method C). After
escaping from the empty context, the remaining bytes are uniformly distributed, so no text has zero probability.

The context trie is stored as two tables and traversed with joins, so it does not need to fit on one machine. Each
distinct n-gram is scored once, regardless of how often it occurs.

Texts are encoded as UTF-8, ASCII lower-cased and terminated with an end symbol; null is treated as empty.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.batches import iter_byte_ngrams
from shelfwright.llm.unit_scores import Tokenizer, count_units, score_units
from shelfwright.operators.joins import skew_join
from shelfwright.storage.scratch import materialize

ORDER = 4

# A context, its next byte and a marker bit must fit in a 64-bit key.
_MAX_ORDER = 6
_ALPHABET_SIZE = 256

# This byte never occurs in UTF-8, so it can serve as both start padding and the end-of-text symbol.
_BOUNDARY = b"\xff"


@dataclass(frozen=True)
class PpmModel:
    """PPM model stored as a trie of contexts of up to ``order`` bytes.

    ``edges`` holds the ``count`` of each ``edge``: a context of ``depth`` bytes plus the byte that followed it. For
    each ``context``, ``nodes`` holds the sum of its edge counts (``total``), its number of edges (``n_symbols``), and
    the count of the same bytes in the next shorter context (``shadow``), which is excluded there after an escape.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = ORDER) -> "PpmModel":
        """Train on the byte n-gram counts of all rows, including duplicates. Empty input gives a uniform model."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"the order must lie between 0 and {_MAX_ORDER}")
        ngrams = count_units(docs, _make_ngram_tokenizer(order)).withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
        )
        edges = ngrams.groupBy(
            "depth", _trie_edge_key("unit", F.col("depth")).alias("edge")
        )
        edges = materialize(edges.agg(F.sum("count").alias("count")))

        linked_edges = edges.withColumn(
            "shorter",
            F.when(F.col("depth") > 0, _trie_edge_key("edge", F.col("depth") - 1)),
        )
        backoff_counts = (
            edges.where(F.col("depth") < order)
            .select("edge", "count")
            .toDF("shorter", "shorter_count")
        )
        nodes = (
            skew_join(linked_edges, backoff_counts, "shorter", "left")
            .groupBy(F.shiftright("edge", 8).alias("context"))
            .agg(
                F.sum("count").alias("total"),
                F.count("*").alias("n_symbols"),
                F.coalesce(F.sum("shorter_count"), F.lit(0)).alias("shadow"),
            )
        )
        return cls(order, edges, materialize(nodes))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``n_symbols``, ``score`` (log10 probability) and ``bits_per_byte``."""
        max_order_edges = self.edges.where(F.col("depth") == self.order)
        counts = max_order_edges.select(
            (F.col("edge") - _ALPHABET_SIZE ** (self.order + 1)).alias("unit"), "count"
        )
        return score_units(
            docs, _make_ngram_tokenizer(self.order), counts, self._log_probabilities
        ).select(
            "key",
            F.col("n_units").alias("n_symbols"),
            "score",
            (-F.col("score") * math.log2(10) / F.col("n_units")).alias("bits_per_byte"),
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Score the last byte of each n-gram. N-grams seen in training need only their longest context."""
        longest_context = F.shiftright(_trie_edge_key("unit", F.lit(self.order)), 8)
        seen_ngrams = skew_join(
            ngrams.where(F.col("count") > 0).withColumn("context", longest_context),
            self.nodes,
            "context",
        )
        seen_log_prob = F.log10(F.col("count") / (F.col("total") + F.col("n_symbols")))

        depths = F.explode(F.sequence(F.lit(0), F.lit(self.order))).alias("depth")
        steps = ngrams.where(F.col("count") == 0).select("unit", depths)
        steps = steps.withColumn("edge", _trie_edge_key("unit", F.col("depth")))
        steps = skew_join(
            steps,
            self.edges.where(F.col("depth") < self.order).drop("depth"),
            "edge",
            "left",
        )
        steps = skew_join(
            steps.withColumn("context", F.shiftright("edge", 8)),
            self.nodes,
            "context",
            "left",
        )
        step = F.when(
            F.col("total").isNotNull(),
            F.struct("depth", "count", "total", "n_symbols", "shadow"),
        )
        backoff_paths = steps.groupBy("unit").agg(
            F.sort_array(F.collect_list(step), asc=False).alias("walk")
        )
        unseen_scores = backoff_paths.select(
            "unit",
            F.lit(0).alias("count"),
            _log_probability(F.col("walk")).alias("score"),
        )
        return seen_ngrams.select(
            "unit", "count", seen_log_prob.alias("score")
        ).unionByName(unseen_scores)


def _make_ngram_tokenizer(order: int) -> Tokenizer:
    def tokenize(texts: list[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for ngrams, lengths in iter_byte_ngrams(
            [text.lower() for text in texts], order + 1, _BOUNDARY
        ):
            yield pa.array(ngrams), lengths

    return Tokenizer(tokenize, "long")


def _trie_edge_key(ngram_col: str, depth: Column) -> Column:
    """Return the n-gram's last ``depth + 1`` bytes, prefixed with a marker bit to keep keys unique across depths."""
    marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * (depth + 1))
    return F.col(ngram_col).bitwiseAND(marker - 1).bitwiseOR(marker)


def _log_probability(backoff_path: Column) -> Column:
    """Compute a byte's log10 probability, backing off through known contexts, longest first, until one predicts it."""

    def make_state(
        probability: Column, found: Column, excluded_count: Column, n_excluded: Column
    ) -> Column:
        return F.struct(
            probability.alias("probability"),
            found.alias("found"),
            excluded_count.cast("long").alias("excluded_count"),
            n_excluded.cast("long").alias("n_excluded"),
        )

    def update_state(state: Column, node: Column) -> Column:
        n_candidates = node["n_symbols"] - state["n_excluded"]
        denominator = node["total"] - state["excluded_count"] + n_candidates
        step_prob = F.when(n_candidates == 0, 1.0).otherwise(
            F.coalesce(node["count"], n_candidates) / denominator
        )
        next_state = make_state(
            state["probability"] * step_prob,
            node["count"].isNotNull(),
            node["shadow"],
            node["n_symbols"],
        )
        return F.when(state["found"], state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return F.log10(
            state["probability"]
            / F.when(state["found"], 1).otherwise(_ALPHABET_SIZE - state["n_excluded"])
        )

    return F.aggregate(
        backoff_path,
        make_state(F.lit(1.0), F.lit(False), F.lit(0), F.lit(0)),
        update_state,
        finish,
    )
