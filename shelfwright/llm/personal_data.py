"""Detect and mask plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again on the deobfuscated text produced by the transducers. Matches from the
second pass are mapped back to their source offsets, so every span refers to the original text. Offsets are in code
points, and the end is exclusive. Matches of one kind are leftmost and non-overlapping; a match that fails
validation is dropped without retrying its substrings. Every pattern runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.llm.batches import map_text_batches
from shelfwright.llm.deobfuscation import NormalisedText

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """Location of a PII match. ``disguised`` is true if it was detected only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind in ``PII_KINDS`` order, then by start and end."""

    def detect_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "spans": pa.array(
                [find_pii_spans(text.decode(errors="replace")) for text in texts],
                pa.list_(_SPAN_ARROW_TYPE),
            )
        }

    return map_text_batches(docs, ["doc_id"], detect_batch, f"spans {_SPANS_SQL_TYPE}")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, replacing each PII match with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, labelled with the first span's kind. A null text becomes empty.
    """

    def mask_batch(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "text": pa.array(
                [_mask_text(text.decode(errors="replace")) for text in texts],
                pa.string(),
            )
        }

    return map_text_batches(docs, ["doc_id"], mask_batch, "text string")


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in the raw text, plus any additional spans found after deobfuscation."""
    normalised, spans = NormalisedText(text), []
    for kind, detect in _DETECTORS.items():
        raw_spans = set(detect(text))
        deobfuscated_spans = (
            {normalised.source_span(*span) for span in detect(normalised.text)}
            if normalised.changed
            else set()
        )
        spans += [
            Span(kind, *span, span not in raw_spans)
            for span in sorted(raw_spans | deobfuscated_spans)
        ]
    return spans


def _mask_text(text: str) -> str:
    parts, offset = [], 0
    for span in sorted(find_pii_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Match the domain, then scan back for the local part; a left-to-right search would be quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _find_validated_spans(
    pattern: re.Pattern[str], is_valid: Callable[[str], bool], text: str
) -> Iterator[tuple[int, int]]:
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


_DETECTORS = {
    "email": _find_email_spans,
    "ip": partial(_find_validated_spans, _IP_PATTERN, _is_ip),
    "card": partial(_find_validated_spans, _CARD_PATTERN, _is_card),
    "phone": partial(_find_validated_spans, _PHONE_PATTERN, _is_phone),
}
PII_KINDS = tuple(_DETECTORS)
