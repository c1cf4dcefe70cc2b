"""A unigram model with add-one (Laplace) smoothing, used as a baseline for stronger language models.

Texts are ASCII-lowercased and split on ASCII whitespace, and one end-of-text token is appended.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.unit_scores import Tokenizer, count_units, score_units
from shelfwright.storage.scratch import materialize_with_metrics

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""


def _tokenize(texts: list[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    token_lists = [[*text.lower().split(), _END_TOKEN] for text in texts]
    yield pa.array(list(chain.from_iterable(token_lists)), pa.binary()), np.array(
        [len(tokens) for tokens in token_lists]
    )


_WORD_TOKENIZER = Tokenizer(_tokenize, "binary")


@dataclass(frozen=True)
class UnigramModel:
    """Token frequencies (``unit``, ``count``), with the total token count and vocabulary size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Count the tokens in all rows, including duplicate rows."""
        counts, metrics = materialize_with_metrics(
            count_units(docs, _WORD_TOKENIZER),
            all=F.sum("count"),
            distinct=F.count("*"),
        )
        return cls(counts, metrics["all"] or 0, metrics["distinct"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` for each row."""
        log_probability = F.log10(
            (F.col("count") + 1) / (self.n_tokens + self.n_distinct + 1)
        )
        scores = score_units(
            docs,
            _WORD_TOKENIZER,
            self.counts,
            lambda tokens: tokens.withColumn("score", log_probability),
        )
        return scores.withColumnRenamed("n_units", "n_tokens")
