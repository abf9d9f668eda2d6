"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re

from marketlake.llm.pii import find_pii, redact_pii
from tests.llm import corpus
from tests.llm.corpus import documents, documents_from_texts
from tests.support import collect_records, collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "ann [at] example (dot) org"),
    ("email", "ann DOT lee AT mail dot example dot org"),
    ("email", "ann{@}example[.]org"),
    ("email", "ann @ example.org"),
    ("email", "аnn＠exаmple．оrg"),
    ("email", "a​nn@​example.or\xadg"),
    ("email", "ann_at_example_dot_org"),
    ("email", "&#97;nn&commat;example&#x2E;or&#103;"),
    ("email", "ann&#xFF20;example.org"),
    ("email", "ann%2Bnews%40example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot 2 dot one-seven"),
    ("card", "four one one one 1111 １１１１ one one one one"),
    ("card", "𝟒𝟏𝟏𝟏‑1111\xa01111 ١١١١"),
    ("phone", "plus one (five five five) 010-nine nine nine nine"),
    ("phone", "plus one Triple five oh one oh oh nine double oh"),
    ("phone", "&plus;1&nbsp;555&nbsp;010&nbsp;9999"),
]


def reference_pii_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.sub("[^0-9]", "", match[0])]
            luhn_sum = sum(
                int(c)
                for i, digit in enumerate(digits[::-1])
                for c in str(digit * (1 + i % 2))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def collect_pii_spans(texts):
    return [
        [tuple(span.values()) for span in spans]
        for _, spans in collect_sorted_tuples(
            find_pii(documents_from_texts(texts)), "doc_id", "pii"
        )
    ]


def test_plain_spans_match_reference_regardless_of_obfuscated_matches():
    rng = random.Random(0)
    parts = [*"@.. -+()_a09é🙂\n", "b.c", "@x.y", "255.", "256.", "001.", "1.2.3"]
    parts += ["4111 1111", "11111111", "+1 555", " one"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(6000)]
    expected = [list(reference_pii_spans(text)) for text in texts]
    assert [
        [span[:3] for span in spans if not span[3]]
        for spans in collect_pii_spans(texts)
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_obfuscated_spans_map_to_original_text_offsets():
    prefix = "🙂 two​ things, dot by dot: "
    actual = collect_pii_spans(
        f"{leading_text}{obfuscated}; bye"
        for leading_text in ("", prefix)
        for _, obfuscated in OBFUSCATED_PII
    )
    assert actual == [
        [(kind, offset, offset + len(text), True)]
        for offset in (0, len(prefix))
        for kind, text in OBFUSCATED_PII
    ]


def test_no_false_positives_in_ordinary_prose():
    texts = [
        "Look at example.org at one or two.",
        "A polka dot dress, size nine plus 2.",
        "Привет, 1.2.3 и 2024-01-01",
    ]
    assert collect_pii_spans([*texts, "Call +1 555 010 9999 one day"]) == [
        [],
        [],
        [],
        [("phone", 5, 20, False)],
    ]


def test_no_false_positives_from_escapes_or_interjections():
    texts = [
        "Oh, double or nothing: one oh so rare win.",
        "Up 40%2 days on&nbsp;end &#0; &#xD800; &#9999999; &#1;",
    ]
    assert collect_pii_spans([*texts, "call look_at_me or the_dot_product"]) == [
        [],
        [],
        [],
    ]


def test_redacts_overlapping_and_partially_obfuscated_spans():
    text = "Mail ann [dot] lee@example.org or root@192.0.2.1, from 192.0.2.7."
    assert collect_sorted_tuples(
        redact_pii(documents_from_texts([text, None])), "redacted"
    ) == [("",), ("Mail <EMAIL> or <EMAIL>, from <IP>.",)]


def test_handles_edge_case_rows_and_clashing_columns():
    long_runs = ["a" * 300_000 + " @", "7" * 300_000, "+1" + "(" * 300_000]
    long_runs += ["x at " * 50_000 + "dot", "9" * 5000 + ".1.1.1"]
    long_runs += ["x_at_" * 50_000 + " _dot_", "one" + " oh" * 50_000, "&#64;" * 50_000]
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *long_runs]),
        *[(None, "filler " * 100_000 + "a@b.c")] * 2,
    ]
    records = collect_records(
        find_pii(corpus.with_clashing_columns(documents(*rows), "pii"))
    )
    assert [len(record["pii"]) for record in records] == [0] * (len(rows) - 2) + [1, 1]
    assert records[-1]["pii"][0]["start"] == 700_000
    corpus.assert_clashing_columns_survive(records)


def test_empty_input_returns_no_rows():
    assert collect_records(find_pii(documents())) == []
