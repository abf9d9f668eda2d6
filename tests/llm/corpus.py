"""Small test corpora. All texts and vectors are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tests.support import create_df, collect_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Disable automatic broadcast joins and partition coalescing to mimic execution on a large corpus.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "Ünï cödé 𝒳 你好\x1c\x85 end ",
    "x" * 70_000,
]

# Column names that the operators use internally, plus one that needs quoting.
_CLASHING_COLUMNS = (
    "_key",
    "_place",
    "_rank",
    "_start",
    "_score",
    "__stretch",
    "line",
    "count",
    "group",
    "root",
    "a.b",
)


def documents(*rows):
    """Create a DataFrame from (doc_id, text, source) rows. An omitted source defaults to null."""
    return create_df(DOCUMENTS_SCHEMA, rows)


def documents_from_texts(texts):
    return documents(*enumerate(texts))


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ("ba", "ke", "lo", "mi", "nu", "ra", "si", "tö", "vé", "Zu")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_clashing_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*_CLASHING_COLUMNS, *extra_columns)}
    )


def assert_clashing_columns_survive(records):
    assert records and all(
        record[name] == f"own {name}"
        for record in records
        for name in _CLASHING_COLUMNS
    )


def count_rows_by(data, *columns):
    """Count the rows of a DataFrame or list of records, grouped by the given columns."""
    records = data if isinstance(data, list) else collect_records(data)
    return Counter(tuple(record[name] for name in columns) for record in records)


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
