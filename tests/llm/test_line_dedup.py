"""Tests that lines are removed exactly when their distinct site count meets the threshold, at any sketch precision."""

import random
from collections import Counter, defaultdict

import pytest

from marketlake.llm.line_dedup import remove_cross_site_lines
from tests.llm import corpus
from tests.llm.corpus import count_rows_by, documents
from tests.support import collect_records, settings


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites_by_line[line].add(site)
    for doc_id, text, _ in rows:
        retained_lines = [
            line for line in text.split("\n") if len(sites_by_line[line]) < min_sites
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


@pytest.mark.parametrize("sketch_bits", [6, 12])
def test_line_removal_is_exact_near_threshold(sketch_bits):
    rng = random.Random(0)
    pages = [[f"only on {site}"] for site in range(300)]
    for num_sites in (2, 20, *range(90, 111), 250, 300):
        for page in rng.sample(pages, num_sites):
            page.insert(rng.randint(0, len(page)), f"on {num_sites} sites")
    rows = [(site, "\n".join(page), f"site {site}") for site, page in enumerate(pages)]
    rows += [
        (1000 + page, "the refrain of one busy site\non 99 sites", "site 0")
        for page in range(150)
    ]
    with settings(corpus.FORCE_SHUFFLE_CONF):
        cleaned_df = remove_cross_site_lines(
            documents(*rows), 100, sketch_bits=sketch_bits
        )
        assert count_rows_by(
            cleaned_df, "doc_id", "text", "n_removed_lines"
        ) == Counter(reference_line_dedup(rows, 100))


def test_handles_edge_case_rows_and_clashing_columns():
    long_text = "\n".join(f"menu\nline {i}" for i in range(20_000))
    cases = [
        (1, "menu\n\nbody\n  menu \r\n", "a", "\nbody\n", 2),
        (1, "another text under one id\nmenu", "b", "another text under one id", 1),
        (None, "menu", None, "", 1),
        *[(2, "twice\nmenu\n\nshared by two", None, "twice\n\nshared by two", 1)] * 2,
        (3, "Menu\n\nshared by two", "", "Menu\n\nshared by two", 0),
        (4, long_text, "a", long_text.replace("menu\n", ""), 20_000),
        *[(5, text, "a", text, 0) for text in corpus.EDGE_CASE_TEXTS],
    ]
    docs_df = corpus.with_clashing_columns(
        documents(*cases), "n_removed_lines", "number", "document"
    )
    records = collect_records(remove_cross_site_lines(docs_df, 3))
    assert count_rows_by(records, "doc_id", "text", "n_removed_lines") == Counter(
        (case[0], *case[3:]) for case in cases
    )
    corpus.assert_clashing_columns_survive(records)


def test_spare_first_keeps_duplicate_line_in_first_document(capsys):
    docs_df = documents(
        *[
            (doc_id, f"article\nfooter {doc_id}", f"site {doc_id}")
            for doc_id in (7, 3, 9)
        ]
    )
    cleaned_df = remove_cross_site_lines(docs_df, 3, spare_first=True)
    assert set(count_rows_by(cleaned_df, "text")) == {
        ("article\nfooter 3",),
        ("footer 7",),
        ("footer 9",),
    }
    cleaned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows():
    assert remove_cross_site_lines(documents()).count() == 0
