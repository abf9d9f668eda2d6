"""Shared Hypothesis settings and tokenizer fixtures for the LLM tests."""

import pytest
from hypothesis import HealthCheck, settings

from marketlake.llm.batches import read_tokenizer
from marketlake.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    max_examples=300,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_bpe(spark):
    return read_tokenizer(spark, COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe(spark):
    return read_tokenizer(spark, PACKING_TOKENIZER)
