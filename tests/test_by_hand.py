"""Tests queries against hand-computed results on small tables. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest

from marketlake.models.distance import DistanceModel
from marketlake.operators import parsing
from marketlake.plans import scoring
from marketlake.queries.listing import discover_queries
from marketlake.queries.quality import snapshot_freshness
from marketlake.sources import lookups, schemas
from marketlake.sources.dataset import Dataset
from marketlake.sources.schemas import (
    CANDLE,
    HISTORY_SCHEMAS,
    MACRO,
    MARKET,
    RESPONSE_SCHEMAS,
)
from tests import support
from tests.support import (
    NAN,
    about,
    at,
    candle,
    day,
    millis,
    observation,
    quote,
    response,
    collect_sorted_tuples,
)

# Poll times: T0 to T2 are in the history tables; T3 has landed but has not been ingested yet.
T0, T1, T2, T3 = (at(hours=hours, minutes=10) for hours in (0, 1, 24, 25))
MIDNIGHT = millis(at())
ONE_O_CLOCK = millis(at(hours=1))
HOURLY_BITCOIN = {"symbol": "BTCUSDT", "interval": "1h"}

QUOTES = [
    *[quote("bitcoin", T0, 100.0, 10.0, 900.0)] * 2,
    quote("other", T0, 5.0, 1.0, 100.0, symbol="old"),
    quote("bitcoin", T1, 121.0, 10.0, 900.0),
    quote("other", T1, None),
    quote("bitcoin", T2, 110.0, 160.0, 600.0, last_updated="2026-01-15T00:00:00.000Z"),
    quote("other", T2, 5.0, 3.0, 400.0, symbol="new"),
]
CANDLES = [
    candle(at(), at(minutes=30), volume=1.0),
    *[
        candle(at(hours=hour), at(hours=2.5), volume=volume)
        for hour, volume in enumerate([2.0, 6.0, NAN])
    ],
    candle(at(), at(minutes=30), interval="1m", volume=4.0),
    candle(at(), at(minutes=30), "XYZUSDT", volume=5.0, quote_asset_volume=50.0),
]
RATES = [
    observation(day(0), T1, 5.0),
    observation(day(0), T2, 5.25),
    observation(day(1), T2, None),
]
MARKET_RESPONSES = [
    response(
        1,
        [{"id": "bitcoin", "current_price": 132, "total_volume": 20, "market_cap": 1}],
        T3,
    ),
    response(2, "slow down", T3, 429),
    response(3, None, T3, None),
]
CANDLE_RESPONSES = [
    response(1, [[ONE_O_CLOCK, "100", "110", "90", "107", "8"]], T2, **HOURLY_BITCOIN),
    response(
        2,
        [[ONE_O_CLOCK, "100", "110", "90", "106", "7"]],
        at(hours=3),
        **HOURLY_BITCOIN,
    ),
]
MACRO_RESPONSES = [
    response(
        1,
        {"observations": [{"date": "2026-01-16", "value": "5.5"}]},
        T3,
        series_id="FEDFUNDS",
    )
]
LABELS = [
    (1, "bitcoin", T2.isoformat(), True, T3),
    (2, "other", T2.isoformat(), True, T3),
]

EXPECTED_GOLD = (
    "coin_id ingested_at open_time close vol_spike_ratio price_velocity rsi_14 macro_delta_rate mcap_dominance_pct",
    ("bitcoin", T0, MIDNIGHT, 105.0, 1.0, None, 100.0, None, 90.0),
    ("bitcoin", T1, MIDNIGHT, 105.0, 1.0, 21 / 60, 100.0, 0.0, 100.0),
    (
        "bitcoin",
        T2,
        ONE_O_CLOCK,
        107.0,
        160 / 60,
        -100 / 11 / 1380,
        100 * 21 / 32,
        0.25,
        60.0,
    ),
    ("bitcoin", T3, ONE_O_CLOCK, 107.0, 20 / 50, 20 / 60, 100 * 43 / 54, 0.0, 100.0),
    ("other", T0, None, None, 1.0, None, 100.0, None, 10.0),
    ("other", T2, None, None, 1.5, 0.0, 100.0, 0.25, 40.0),
)
# Maps each query name to the columns to compare, followed by the expected rows in sorted order.
EXPECTED = {
    "poll_health": (
        "source ingestion_date responses answered timed_out throttled answered_pct",
        ("candle", day(0), 1, 1, 0, 0, 100.0),
        ("candle", day(1), 1, 1, 0, 0, 100.0),
        ("macro", day(1), 1, 1, 0, 0, 100.0),
        ("market", day(1), 3, 1, 1, 1, 100 / 3),
    ),
    "unmapped_pairs": (
        "symbol candles first_open_time quote_volume",
        ("XYZUSDT", 1, MIDNIGHT, 50.0),
    ),
    "coin_symbol_history": (
        "coin_id version_no symbol valid_from valid_to polls",
        ("bitcoin", 1, "bit", T0, None, 3),
        ("other", 1, "old", T0, T2, 1),
        ("other", 2, "new", T2, None, 1),
    ),
    "cleaning_audit": (
        "source ingestion_date rows_in out_of_scope missing_value superseded kept",
        ("candle", day(0), 6, 2, 1, 1, 2),
        ("macro", day(0), 1, 0, 0, 1, 0),
        ("macro", day(1), 2, 0, 1, 0, 1),
        ("market", day(0), 5, 0, 1, 1, 3),
        ("market", day(1), 2, 0, 0, 0, 2),
    ),
    "check_silver_grain": (
        "coin_id ingestion_date snapshots silver_rows passed copied_dominance_pct true_dominance_pct",
        ("bitcoin", day(0), 2, 4, False, (900 / 19 + 50) / 2, 95.0),
        ("bitcoin", day(1), 1, 1, True, 60.0, 60.0),
        ("other", day(0), 1, 1, True, 100 / 19, 10.0),
        ("other", day(1), 1, 1, True, 40.0, 40.0),
    ),
    "reconcile_price_sources": (
        "coin_id ingestion_date compared divergent max_gap_pct",
        ("bitcoin", day(0), 2, 1, 10.0),
    ),
    "snapshot_freshness": (
        "coin_id snapshots first_at last_at age_seconds longest_gap_seconds stale_quotes",
        ("bitcoin", 3, T0, T2, 0, 23 * 3600, 1),
        ("other", 2, T0, T2, 0, 24 * 3600, 0),
    ),
    "alert_threshold_sweep": (
        "threshold alerts coins true_alerts false_alerts missed alert_precision alert_recall",
        *[(threshold, 1, 1, 1, 0, 1, 1.0, 0.5) for threshold in (1.5, 2.0, 2.5)],
        *[(threshold, 0, 0, 0, 0, 2, None, 0.0) for threshold in (3.0, 4.0, 5.0)],
    ),
    "daily_coin_summary": (
        "coin_id ingestion_date snapshots first_price high_price max_spike_ratio alerts last_rsi avg_dominance_pct",
        ("bitcoin", day(0), 2, 100.0, 121.0, 1.0, 0, 100.0, 95.0),
        ("bitcoin", day(1), 1, 110.0, 110.0, 160 / 60, 1, 100 * 21 / 32, 60.0),
        ("other", day(0), 1, 5.0, 5.0, 1.0, 0, 100.0, 10.0),
        ("other", day(1), 1, 5.0, 5.0, 1.5, 0, 100.0, 40.0),
    ),
    "candle_volume_spikes": (
        "symbol interval open_time coin_id volume vol_spike_ratio",
        ("BTCUSDT", "1h", MIDNIGHT, "bitcoin", 2.0, 1.0),
        ("BTCUSDT", "1h", ONE_O_CLOCK, "bitcoin", 6.0, 1.5),
        ("BTCUSDT", "1m", MIDNIGHT, "bitcoin", 4.0, 1.0),
        ("XYZUSDT", "1h", MIDNIGHT, None, 5.0, 1.0),
    ),
    "stream_bronze_ingest": (
        "source response_id item_no entity measure ingested_at",
        ("candle", 1, 0, "BTCUSDT", 8.0, T2),
        ("candle", 2, 0, "BTCUSDT", 7.0, at(hours=3)),
        ("macro", 1, 0, "FEDFUNDS", 5.5, T3),
        ("market", 1, 0, "bitcoin", 132.0, T3),
    ),
    "stream_silver_enrich": (
        "coin_id ingested_at open_time volume fed_funds_rate",
        ("bitcoin", T0, ONE_O_CLOCK, 6.0, 5.25),
        ("bitcoin", T1, ONE_O_CLOCK, 6.0, 5.25),
        ("bitcoin", T2, None, None, None),
        ("other", T0, None, None, 5.25),
        ("other", T2, None, None, None),
    ),
    "stream_current_candles": (
        "symbol open_time close volume ingested_at",
        ("BTCUSDT", ONE_O_CLOCK, 107.0, 8.0, T2),
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by_hand")
    tables = {
        "market_raw": (HISTORY_SCHEMAS[MARKET], QUOTES),
        "candles_raw": (HISTORY_SCHEMAS[CANDLE], CANDLES),
        "macro_raw": (HISTORY_SCHEMAS[MACRO], RATES),
        "market_responses": (RESPONSE_SCHEMAS[MARKET], MARKET_RESPONSES),
        "candle_responses": (RESPONSE_SCHEMAS[CANDLE], CANDLE_RESPONSES),
        "macro_responses": (RESPONSE_SCHEMAS[MACRO], MACRO_RESPONSES),
        "anomaly_labels": (schemas.LABEL_SCHEMA, LABELS),
        "pair_map": (schemas.PAIR_MAP_SCHEMA, lookups.DEFAULT_PAIRS.items()),
        "series_map": (schemas.SERIES_MAP_SCHEMA, lookups.DEFAULT_SERIES.items()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(support.arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_expected(df, expected):
    columns, *expected_rows = expected
    assert collect_sorted_tuples(df, *columns.split()) == about(expected_rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, data_dir, name):
    assert_matches_expected(discover_queries()[name](spark, data_dir), EXPECTED[name])


def test_freshness_ignores_snapshots_after_as_of_time(spark, data_dir):
    freshness_df = snapshot_freshness(spark, data_dir, as_of=T1)
    assert collect_sorted_tuples(
        freshness_df, "coin_id", "snapshots", "age_seconds"
    ) == [("bitcoin", 2, 0), ("other", 1, 3600)]


def test_new_snapshot_is_scored_with_features_that_include_history(
    spark, lake, data_dir
):
    dataset = Dataset(spark, data_dir)
    scoring.prepare_scoring(lake, dataset.history(MARKET))
    model = DistanceModel(
        [1.0, 0.0, 50.0], [[0.04, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 100.0]]
    )
    scoring.update_scores(
        lake,
        parsing.get_valid_rows(parsing.parse_markets(dataset.responses(MARKET))),
        model,
    )
    expected_score = 3**2 + (1 / 3) ** 2 + (80 / 27) ** 2
    assert_matches_expected(
        lake.anomaly_scores.read(),
        ("coin_id ingested_at score is_flagged", ("bitcoin", T3, expected_score, True)),
    )
