"""Transducers that deobfuscate text and map output offsets back to the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

# Cyrillic and Greek letters and typographic symbols, each followed by its ASCII look-alike.
_HOMOGLYPHS = (
    "аa еe іi јj оo рp сc ѕs уy хx АA ВB ЕE ІI КK МM НH ОO РP СC ТT ХX "
    "αa ιi νv οo ρp ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX "
    "‐- ‑- ‒- –- −- 。."
)
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner and byte order mark.
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_REPLACEMENTS = {pair[0]: pair[1] for pair in _HOMOGLYPHS.split()} | dict.fromkeys(
    _INVISIBLE_CHARACTERS, ""
)
_SPELLED_DIGIT_PATTERN = "(?:{})(?![a-z])".format(
    "|".join(f"{name}(?<![a-z]{name})" for name in _DIGIT_NAMES)
)
_OPENING, _CLOSING = r" ?[\[({<] ?", r" ?[\])}>] ?"


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of ``pattern`` with the result of calling ``output`` on it, leaving other text unchanged.

    Every match must contain one of the ``cues`` substrings, so the regex is skipped when none is present.
    """

    pattern: re.Pattern[str]
    output: Callable[[str], str]
    cues: tuple[str, ...] = ("",)

    def apply(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and a ``(new_start, new_end, old_start, old_end)`` tuple per replacement."""
        edits, offset_delta = [], 0

        def replace(match: re.Match[str]) -> str:
            nonlocal offset_delta
            replacement = self.output(match[0])
            if replacement != match[0]:
                start, end = match.span()
                edits.append(
                    (
                        start + offset_delta,
                        start + offset_delta + len(replacement),
                        start,
                        end,
                    )
                )
                offset_delta += len(replacement) - (end - start)
            return replacement

        return (
            self.pattern.sub(replace, text)
            if any(cue in text for cue in self.cues)
            else text
        ), edits


def _make_symbol_transducer(symbol: str, pattern: str, *cues: str) -> Transducer:
    return Transducer(re.compile(pattern), lambda _: symbol, cues)


def _normalise_character(character: str) -> str:
    """Map homoglyphs, Unicode digits and full-width, circled or mathematical forms to ASCII; drop invisible ones."""
    if character in _REPLACEMENTS:
        return _REPLACEMENTS[character].lower()
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character)
    return normalised.lower() if normalised.isascii() else character


def _normalise_spelled_digit(spelled: str) -> str:
    return str(_DIGIT_NAMES.index(spelled.rstrip(", -")))


_TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalise_character),
    # Consecutive spelled-out digits form a single number, so remove the separators between them too.
    Transducer(
        re.compile(
            rf"{_SPELLED_DIGIT_PATTERN}(?:(?:,? |-)(?={_SPELLED_DIGIT_PATTERN}))?"
        ),
        _normalise_spelled_digit,
        _DIGIT_NAMES,
    ),
    _make_symbol_transducer("@", r"%40|&(?:#0{0,4}64|#x0{0,4}40|commat);", "%40", "&"),
    _make_symbol_transducer(".", r"%2e|&(?:#0{0,4}46|#x0{0,4}2e|period);", "%2e", "&"),
    # A bare "at" is a common word, so only replace it before a domain name whose dot is also obfuscated.
    _make_symbol_transducer(
        "@", rf" at (?=[a-z0-9.-]++(?: dot |{_OPENING}(?:dot|\.){_CLOSING}))", " at "
    ),
    _make_symbol_transducer(
        "@", rf"{_OPENING}(?:at|@){_CLOSING}| @ |_at_", *"[({<", " @ ", "_at_"
    ),
    _make_symbol_transducer(
        ".", rf"{_OPENING}(?:dot|\.){_CLOSING}| dot |_dot_", *"[({<", "dot"
    ),
    _make_symbol_transducer("+", r"plus(?<![a-z]plus) ?(?=[0-9])", "plus"),
)


class NormalisedText:
    """Lowercased ``text`` with homoglyphs, spelled-out digits and obfuscated symbols normalised to ASCII."""

    def __init__(self, source: str):
        self.text = source.encode().lower().decode()
        self._passes = []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            if edits:
                self._passes.append(edits)

    @property
    def changed(self) -> bool:
        """Whether any transducer modified the text."""
        return bool(self._passes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced ``text[start:end]``, which must be non-empty."""
        for edits in reversed(self._passes):
            start = _get_original_span(edits, start)[0]
            end = _get_original_span(edits, end - 1)[1]
        return start, end


def _get_original_span(
    edits: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    n_prior_edits = bisect_right(edits, offset, key=lambda edit: edit[0])
    _, new_end, old_start, old_end = (
        edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
    )
    old_offset = old_end + offset - new_end
    return (old_start, old_end) if offset < new_end else (old_offset, old_offset + 1)
