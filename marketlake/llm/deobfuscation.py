"""Identifier deobfuscation with character offset mapping back to the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters mapped to their Latin homoglyphs.
_HOMOGLYPHS = dict(zip("аеорсухіјѕАВЕКМНОРСТХ", "aeopcyxijsABEKMHOPCTX")) | dict(
    zip("αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aivopABEZHIKMNOPTYX")
)
# Hyphens, figure dash, en dash, minus sign and ideographic full stop.
_HOMOGLYPHS |= dict.fromkeys("\u2010\u2011\u2012\u2013\u2212", "-") | {"\u3002": "."}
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
# Repeat counts for words that precede a digit, as in "double five".
_REPEATS = {"double": 2, "triple": 3}

_DIGIT_NAME = f"(?:{'|'.join(_DIGIT_NAMES)})"
_REPEAT = "|".join(_REPEATS)
_BRACKETED = r" ?[\[({{<] ?(?:{}) ?[\])}}>] ?"
_DOT = f"(?:{_BRACKETED.format('dot|[.]')}| dot |_dot_)"
# HTML character references, and the URL percent-encodings of "@", "+" and ".".
_HTML_ENTITY = "&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp|shy);"
_URL_ESCAPE = "%(?:40|2b|2e)"
# Any character except ASCII and accented Latin letters.
_NON_LATIN = "[^\x00-\x9f\xc0-\u024f]"

# Texts that don't match are left unchanged. The pattern is compatible with RE2, which prefilters whole batches.
OBFUSCATION_PREFILTER = rf"{_NON_LATIN}|(?i:\b(?:{_DIGIT_NAME}|plus|dot)\b|[\[({{<] ?(?:at|@|[.]) ?[\])}}>]| @ |_dot_|{_HTML_ENTITY}|{_URL_ESCAPE})"


class _Transducer(NamedTuple):
    """A regex pattern and a function that returns the replacement for each match."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]


def _transducer(pattern: str, rewrite: Callable[[re.Match], str]) -> _Transducer:
    return _Transducer(re.compile(pattern, re.IGNORECASE | re.ASCII), rewrite)


_DECODERS = (
    _transducer(_HTML_ENTITY, lambda match: html.unescape(match[0])),
    _transducer(_URL_ESCAPE, lambda match: chr(int(match[0][1:], 16))),
)
_TRANSDUCERS = (
    # Remove soft hyphens and zero-width characters.
    _transducer("[\xad\u200b-\u200f\u2060\ufeff]+", lambda _: ""),
    # Treat "oh" as zero only within a sequence of spelled-out digits.
    _transducer(
        rf"\b(?:{_DIGIT_NAME}|{_REPEAT})(?:[ -]oh\b)+",
        lambda match: match[0].lower().replace("oh", "zero"),
    ),
    _transducer(
        rf"\b({_REPEAT}) ({_DIGIT_NAME})\b",
        lambda match: " ".join([match[2]] * _REPEATS[match[1].lower()]),
    ),
    _transducer(
        rf"\b({_DIGIT_NAME})\b(?:[ -](?={_DIGIT_NAME}\b))?",
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    ),
    _transducer(r"\bplus (?=[0-9])", lambda _: "+"),
    # A bare "at" is a common word, so replace it only when the following domain is also obfuscated.
    _transducer(
        rf"{_BRACKETED.format('at|@')}| @ |(?: at |_at_)(?=[a-z0-9.-]+{_DOT}[a-z0-9])",
        lambda _: "@",
    ),
    _transducer(rf"(?<=[a-z0-9]){_DOT}(?=[a-z0-9])", lambda _: "."),
)


class _Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source_start, source_end)`` it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Deobfuscated:
    """Normalized ``text`` with escapes, homoglyphs, spelled-out digits, "at" and "dot" replaced by plain characters."""

    def __init__(self, source: str):
        self.text = source
        self._passes: list[list[_Edit]] = []
        for decoder in _DECODERS:
            self._apply(decoder)
        # Homoglyph replacement is one-to-one, so offsets don't change.
        self.text = self.text.translate(
            {
                ord(glyph): _normalize_glyph(glyph)
                for glyph in set(re.findall(_NON_LATIN, self.text))
            }
        )
        for transducer in _TRANSDUCERS:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalized text back to its span in the source."""
        for edits in reversed(self._passes):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: _Transducer) -> None:
        edits = [_Edit(0, 0, 0, 0)]

        def rewrite(match: re.Match) -> str:
            replacement = transducer.rewrite(match)
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(rewrite, self.text)
        self._passes.append(edits)


def _source_span(edits: list[_Edit], offset: int) -> tuple[int, int]:
    """Map a character offset in the output of a pass to its span in the input."""
    edit = edits[bisect_right(edits, offset, key=lambda edit: edit.start) - 1]
    if offset < edit.end:
        return edit.source_start, edit.source_end
    return edit.source_end + offset - edit.end, edit.source_end + offset - edit.end + 1


def _normalize_glyph(glyph: str) -> str:
    """Return the glyph's ASCII equivalent, or the glyph itself if it has none."""
    if glyph.isdecimal():
        return str(unicodedata.decimal(glyph))
    normalized = unicodedata.normalize("NFKC", glyph)
    normalized = _HOMOGLYPHS.get(normalized, normalized)
    return normalized if len(normalized) == 1 and normalized.isascii() else glyph
