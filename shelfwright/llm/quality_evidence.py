"""Feature extraction for the quality classifier: surface statistics and toxic keywords.

Abusive text can be well-formed prose, so surface statistics cannot detect it. Toxic keywords (*cues*) are words that
occur mostly in toxic texts. They are learned from the labelled data, regardless of language.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.unit_scores import Tokenizer, count_units

# Limits on the number of keywords in a model and on the byte length of each keyword.
MAX_TOXIC_KEYWORDS = 20_000
_MAX_KEYWORD_BYTES = 64

# Minimum toxic fraction of the texts containing a keyword, and the non-toxic pseudo-count that penalizes rare words.
_CUE_SHARE, _DOUBT = 0.6, 2

# Character classes whose frequencies are features: uppercase letters, digits, prose punctuation and other symbols.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!#$%&*+/<=>?@[\\]^_`{|}~",
)
_CHARACTER_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES], float
)

N_FORM_FEATURES = len(_CHARACTER_CLASSES) + 8
N_CUE_FEATURES = 4

# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def extract_surface_features(text: bytes) -> list[float]:
    """Compute language-independent statistics over the full text. For an empty text, each is zero or one."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    n_words = max(len(words), 1)
    n_bytes = max(lengths.sum(), 1)
    return [
        *_CHARACTER_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        math.log(n_words),
        1 / math.sqrt(n_words),
        math.log(n_bytes / n_words),
        np.count_nonzero(lengths == 1) / n_words,
        np.count_nonzero((lengths > 1) & (lengths < 5)) / n_words,
        len(set(words)) / n_words,
        sum(map(len, set(lines))) / max(sum(map(len, lines)), 1),
        math.log(n_words / max(len(lines), 1)),
    ]


@dataclass(frozen=True)
class Cues:
    """Toxic and total document ``counts`` for each word that is a toxic keyword or one text short of qualifying."""

    counts: dict[bytes, tuple[int, int]]

    @classmethod
    def learn(
        cls, labelled: DataFrame, max_keywords: int = MAX_TOXIC_KEYWORDS
    ) -> "Cues":
        """Learn keywords from rows with ``text`` and a boolean ``toxic`` label. Null labels are ignored."""
        toxic_counts = count_units(
            labelled.where("toxic"), _DISTINCT_WORD_TOKENIZER
        ).toDF("word", "n_toxic")
        total_counts = count_units(
            labelled.where(F.col("toxic").isNotNull()), _DISTINCT_WORD_TOKENIZER
        ).toDF("word", "n_texts")
        word_counts = toxic_counts.where(
            F.octet_length("word") <= _MAX_KEYWORD_BYTES
        ).join(total_counts, "word")
        keywords = word_counts.where(
            _is_toxic_keyword(F.col("n_toxic"), F.col("n_texts") - 1)
        )
        top_keywords = keywords.orderBy(F.desc("n_toxic"), "word").limit(max_keywords)
        return cls(
            {
                bytes(word): (n_toxic, n_texts)
                for word, n_toxic, n_texts in top_keywords.collect()
            }
        )

    def features(self, text: bytes, training_label: bool | None = None) -> list[float]:
        """Compute keyword presence, count and density features over the full text, plus a length feature.

        Pass ``training_label`` if the keywords were learned from this text. Its contribution is then subtracted from
        the counts (leave-one-out), so the classifier is fitted on the features that an unseen text would have.
        """
        words = _split_words(text)
        is_toxic = bool(training_label)
        is_training_text = training_label is not None
        matched_counts = (self.counts[word] for word in self.counts.keys() & words)
        n_keywords = sum(
            _is_toxic_keyword(n_toxic - is_toxic, n_texts - is_training_text)
            for n_toxic, n_texts in matched_counts
        )
        n_words = max(len(words), 1)
        return [
            min(n_keywords, 1),
            math.log1p(n_keywords),
            math.sqrt(n_keywords / n_words),
            math.log(n_words),
        ]


def _is_toxic_keyword(n_toxic: int | Column, n_texts: int | Column) -> bool | Column:
    return n_toxic / (n_texts + _DOUBT) >= _CUE_SHARE


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _iter_distinct_words(texts: list[bytes]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    word_sets = [set(_split_words(text)) for text in texts]
    yield pa.array(list(chain.from_iterable(word_sets)), pa.binary()), np.array(
        [len(words) for words in word_sets]
    )


_DISTINCT_WORD_TOKENIZER = Tokenizer(_iter_distinct_words, "binary")
