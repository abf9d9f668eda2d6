"""Token counting, truncation and budget checks using a lookup table of exact counts for every text prefix.

Text truncated after its n-th token doesn't always re-encode to n tokens, and a longer prefix can even have fewer.
The table gives exact counts without re-encoding. ``tokenizer_json`` is the JSON definition of a byte-level BPE.
Special tokens in the text count as one token each, and no BOS or EOS token is added.

All operators here preserve every row and require no shuffle. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, least, size, transform, when

from marketlake.llm.batches import Kernel, map_texts
from marketlake.llm.frames import unused_column_names
from marketlake.llm.prefix_counts import PrefixCounter


def count_tokens(docs: DataFrame, tokenizer_json: str, budget: int) -> DataFrame:
    """Add ``n_tokens``, an ``over_limit`` flag and ``fitting_chars`` (length of the longest prefix within budget).

    The prefix tables are used within the task and then discarded.
    """
    if budget < 0:
        raise ValueError("the budget can't be negative")

    def summarize(table: np.ndarray) -> tuple[int, int]:
        return int(table[-1]), int(np.flatnonzero(table <= budget)[-1])

    (stats_col,) = unused_column_names(docs, "found")
    n_tokens = col(stats_col)["n_tokens"]
    fitting_chars = col(stats_col)["fitting_chars"]
    docs = docs.withColumn(
        stats_col,
        _map_prefix_tables(
            tokenizer_json, summarize, "struct<n_tokens:long,fitting_chars:long>"
        ),
    )
    output_cols = {
        "n_tokens": n_tokens,
        "over_limit": n_tokens > budget,
        "fitting_chars": fitting_chars,
    }
    return docs.withColumns(output_cols).drop(stats_col)


def with_prefix_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``prefix_tokens`` to store for later lookups. Entry n is the token count of the first n characters."""
    return docs.withColumn(
        "prefix_tokens",
        _map_prefix_tables(tokenizer_json, lambda table: table, "array<int>"),
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the full text if it is shorter."""
    return get(prefix_tokens, least(n_chars, size(prefix_tokens) - 1).cast("int"))


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens."""
    return array_max(
        transform(
            prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
        )
    )


def _map_prefix_tables(
    tokenizer_json: str, map_fn: Callable[[np.ndarray], object], return_type: str
) -> Column:
    def make_kernel() -> Kernel:
        counter = PrefixCounter(tokenizer_json)
        return lambda texts: map(map_fn, counter.tables(texts.to_pylist()))

    return map_texts(make_kernel, return_type)
