"""Tests for the ingestion and transform jobs, including interruptions and restarts."""

import json

import pytest

from marketlake.operators import quality
from marketlake.plans.runs import Run
from marketlake.sources.schemas import CANDLE, MACRO, MARKET
from tests import support
from tests.support import (
    assert_same_rows,
    at,
    candle,
    files_by_date,
    quote,
    stopped_at,
    collect_sorted_tuples,
)


@pytest.fixture
def bronze():
    quotes = [
        quote("bitcoin", at(), volume=1.0),
        quote("other", at()),
        quote("bitcoin", at(days=1), volume=99.0),
    ]
    candle_rows = [candle(at(hours=hour), at(hours=5)) for hour in range(3)]
    return {
        MARKET: support.market(*quotes),
        CANDLE: support.candles(*candle_rows),
        MACRO: support.macro(),
    }


def test_run_id_rejects_path_traversal(lake):
    with pytest.raises(ValueError, match="run id"):
        Run(lake, "../elsewhere")


def test_checks_report_zero_rows_and_null_sum_for_empty_gold_table(bronze):
    schema = "ingested_at timestamp, rsi_14 double, mcap_dominance_pct double, vol_spike_ratio double"
    checks_df = quality.run_acceptance_checks(
        bronze, bronze[MARKET], support.create_df(schema, [])
    )
    assert collect_sorted_tuples(
        checks_df.filter("check_name LIKE 'gold%'"), "check_name", "observed", "passed"
    ) == [
        ("gold_dominance_sums", None, False),
        ("gold_has_rows", 0.0, False),
        ("gold_has_spike_ratio", 0.0, False),
        ("gold_rsi_in_bounds", 0.0, True),
    ]
