"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from shelfwright.llm import queries
from shelfwright.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.catalogs import read_rows
from tests.support.results import rows_by_key, sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_personal_data_job_matches_reference_regexes(spark, corpus_dir):
    result = rows_by_key(queries.personal_data(spark, corpus_dir))
    for doc in read_rows(corpus_dir, "documents"):
        spans, row = reference_spans(doc["text"]), result[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == serialized.count(kind) for kind in PATTERNS)


def test_plain_spans_match_reference_regexes_on_random_input():
    rng = random.Random(0)
    fragments = [
        *"@@...-_ +()aZ019é",
        "255",
        "256",
        "b.c",
        "4111 1111 ",
        "1.2.",
        "one",
        "[at]",
        " dot ",
        "\u200b",
        "１",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        spans = find_pii_spans(text)
        assert [span[:3] for span in spans if not span.disguised] == reference_spans(
            text
        )
        assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "Jo DOT Roe AT example DOT org"),
        ("email", "jo(at)example.org"),
        ("email", "ｊｏ＠ехаmple．org"),
        ("email", "jo@exam\u200bple.org"),
        ("ip", "192 dot 0 dot two dot 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "four 111 1111 1111 111 ONE"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–١١١١"),
        ("phone", "plus one five five five five five five zero one zero zero"),
    ],
)
def test_obfuscated_span_maps_to_exact_original_offsets(kind, disguise):
    text = f"😀 ﬁrst\u00ad, nine; [dot] write to: {disguise}; two ① more"
    (span,) = find_pii_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )


def test_ordinary_prose_has_no_false_positives():
    assert not find_pii_spans(
        "Look at example.org at one. Someone bought two or three polka dot shirts, plus one tie."
    )


def test_adversarial_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "1.", "a@", "+1(", " at ", "[ ", "one "):
        find_pii_spans(fragment * 100_000)
    assert time.process_time() - start_time < 20


def test_masks_pii_and_handles_edge_case_rows(spark):
    pii_rows = [
        (None, "to jo dot roe@example.org, +4111111111111111 or 192.0.2.1."),
        (8, "jo [at] example.org"),
    ] * 2
    docs = documents(spark, [*EDGE_CASE_ROWS, *pii_rows])
    masked_rows = [(None, "to [EMAIL], +[CARD] or [IP]."), (8, "[EMAIL]")] * 2
    expected = [
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    ] + masked_rows
    assert sorted_tuples(mask_personal_data(docs), "doc_id", "text") == sorted(
        expected, key=repr
    )
    assert find_personal_data(docs).where("size(spans) = 0").count() == len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("ip", "one nine two dot zero dot two dot One-Four"),
        ("phone", "plus one, two, zero, two, five, five, five, zero, one, four, three"),
        ("email", "ann%40example%2Eorg"),
        ("email", "ann&#64;example&#x2E;org"),
    ],
)
def test_detects_spelled_out_digits_and_encoded_symbols(kind, disguise):
    text = f"Someone wrote 😀 {disguise} and one or two more things."
    assert [
        (span.kind, text[span.start : span.end]) for span in find_pii_spans(text)
    ] == [(kind, disguise)]
