"""Tests comparing PPM and unigram scores with byte-by-byte and count-based reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest

from shelfwright.llm import queries, unit_scores
from shelfwright.llm.ppm import PpmModel
from tests.llm.corpora import EDGE_CASE_ROWS, documents, write_corpus
from tests.support.catalogs import read_rows
from tests.support.results import collect_rows


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text):
        data = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (data[offset - self.order : offset], data[offset])
            for offset in range(self.order, len(data))
        ]

    def probability(self, context, symbol):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                byte: n
                for byte, n in self.followers.get(context[start:], {}).items()
                if byte not in excluded
            }
            total_weight = sum(counts.values()) + len(counts)
            if symbol in counts:
                return probability * counts[symbol] / total_weight
            probability *= len(counts) / total_weight if counts else 1
            excluded |= set(counts)
        return probability / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in Counter(self.events(text)).items()
        )


def assert_scores_match_reference(result, rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    training = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in training for token in tokenize(text))
    reference_ppm = ReferencePpm(training, 4)
    n_tokens, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        n_known = sum(map(bool, token_counts))
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                n_known,
                n_tokens,
                unigram_score,
                reference_ppm.score(text),
            )
        )
    actual = sorted((tuple(row.values())[:7] for row in result), key=repr)
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=repr), strict=True
    ):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


def test_lm_scoring_matches_reference_on_sample_and_edge_case_rows(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(unit_scores, "HEAD_UNITS", 300)
    monkeypatch.setattr(unit_scores, "_PENDING_COUNTS", 1000)
    rows = [
        (100 + row["doc_id"], row["text"])
        for row in read_rows(sample_data / "sf0.001", "documents")
    ]
    # These ids are held out, so the model does not see their bytes during training.
    held_out_ids = [
        doc_id
        for doc_id in range(1000, 1100)
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    rows += [
        (held_out_ids[0], "Жук ~ the thé"),
        (held_out_ids[1], None),
        *(row[:2] for row in EDGE_CASE_ROWS),
    ]
    result = collect_rows(
        queries.lm_scoring(spark, write_corpus(tmp_path, documents=rows))
    )
    assert_scores_match_reference(result, rows)
    assert (
        mean(
            row["bits_per_byte"]
            for row in result
            if row["held_out"] and 100 <= row["doc_id"] < 1000
        )
        < 3
    )


def test_reference_ppm_probabilities_sum_to_one():
    reference_ppm = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"xa", b"xx", b"\xff\xff"):
        assert sum(
            reference_ppm.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "training"),
    [(0, ["abracadabra"]), (6, ["abracadabra", "a cab"]), (2, [])],
)
def test_ppm_matches_reference_for_other_orders_and_empty_training_set(
    spark, order, training
):
    texts = ["abracadabra", "ABRACAB é", ""]
    model = PpmModel.train(documents(spark, list(enumerate(training))), order)
    scores = dict(
        model.score(documents(spark, enumerate(texts)))
        .select("key.doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        dict(enumerate(map(ReferencePpm(training, order).score, texts)))
    )
