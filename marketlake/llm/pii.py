"""Detection and redaction of plain and obfuscated email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on its deobfuscated form. Spans from the second pass are mapped
back to the original offsets, so that ``ann [at] example (dot) org`` is covered in full.
Each text is processed independently and in its entirety, without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from marketlake.llm.batches import map_texts
from marketlake.llm.deobfuscation import OBFUSCATION_PREFILTER, Deobfuscated

# Kind, start, end and whether the span is detected only after deobfuscation.
Span = tuple[str, int, int, bool]


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    """Return whether the text contains 13 to 19 digits with a valid Luhn checksum."""
    digits = _digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


# Pattern and validator for each PII kind. (*SKIP) doesn't affect the matches: it skips a character run that has
# already failed, which the regex engine would otherwise retry from every position.
_DETECTORS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        lambda text: True,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)
# Every detector requires at least one of these characters.
_PII_PREFILTER = "[@0-9]"


def find_pii(docs: DataFrame) -> DataFrame:
    """Add ``pii``, an array of spans with ``kind``, ``start``, ``end`` and a ``disguised`` flag for obfuscated PII.

    Offsets are in code points, and the end is exclusive. Spans are sorted by kind in ``KINDS`` order, then by start.
    Plain spans are the leftmost non-overlapping matches of each kind; a match that fails validation is dropped
    rather than shortened. Obfuscated spans are reported in addition to these. All rows are returned, and null or
    empty text yields an empty array.
    """
    spans = map_texts(
        lambda: _detect_batch_spans,
        "array<struct<kind:string,start:int,end:int,disguised:boolean>>",
    )
    return docs.withColumn("pii", spans)


def redact_pii(docs: DataFrame) -> DataFrame:
    """Add ``redacted``: the text with each span from :func:`find_pii` replaced by a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null text yields an empty string.
    """

    def redact_batch(texts: pa.Array) -> Iterator[str]:
        return map(_redact, texts.to_pylist(), _detect_batch_spans(texts))

    return docs.withColumn("redacted", map_texts(lambda: redact_batch, "string"))


def _detect_batch_spans(texts: pa.Array) -> Iterator[list[Span]]:
    masks = (
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in (_PII_PREFILTER, OBFUSCATION_PREFILTER)
    )
    for text, may_have_plain_pii, may_have_obfuscated_pii in zip(texts, *masks):
        spans = (
            [(*match, False) for match in _detect(text.as_py())]
            if may_have_plain_pii
            else []
        )
        if may_have_obfuscated_pii:
            spans += _detect_obfuscated_spans(text.as_py(), spans)
        yield sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:]))


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _detect_obfuscated_spans(source_text: str, plain_spans: list[Span]) -> list[Span]:
    """Return the additional spans detected after deobfuscation, with offsets into the original text."""
    deobfuscated = Deobfuscated(source_text)
    if deobfuscated.text == source_text:
        return []
    known_spans = set(plain_spans)
    sorted_intervals = sorted(span[1:3] for span in plain_spans)
    running_max_end = [0, *accumulate((end for _, end in sorted_intervals), max)]

    obfuscated_spans = []
    for kind, *span in _detect(deobfuscated.text):
        start, end = deobfuscated.source_span(*span)
        overlaps = running_max_end[bisect_left(sorted_intervals, (end, 0))] > start
        # Only emails may overlap a plain span, as they can be partially obfuscated. By contrast, "one" after a
        # complete phone number is just the next word, not another digit.
        if (kind, start, end, False) not in known_spans and (
            kind == "email" or not overlaps
        ):
            obfuscated_spans.append((kind, start, end, True))
    return obfuscated_spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
