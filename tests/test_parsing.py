"""Tests for parsing response bodies into typed rows. All bodies, including malformed ones, are synthetic."""

import json

import pytest

from marketlake.operators import parsing, quality
from marketlake.sources.schemas import CANDLE, MACRO, MARKET
from tests.support import (
    at,
    day,
    create_df,
    collect_records,
    response,
    responses,
    series_map,
    collect_sorted_tuples,
)


def parse_market_bodies(*bodies):
    return parsing.parse_markets(
        responses(
            MARKET,
            *[response(response_id, body) for response_id, body in enumerate(bodies)],
        )
    )


def test_parses_integer_decimal_and_quoted_market_numbers():
    prices = [
        60000,
        60000.5,
        "60000.25",
        "1e3",
        "n/a",
        "NaN",
        "1d",
        "0x10",
        "1e999",
        True,
        [1],
        None,
    ]
    body = [
        {"id": "bitcoin", "current_price": price, "market_cap": 5} for price in prices
    ]
    valid_df = parsing.get_valid_rows(parse_market_bodies(body))
    expected = [60000.0, 60000.5, 60000.25, 1000.0] + [None] * 8
    assert collect_sorted_tuples(
        valid_df, "item_no", "current_price", "market_cap"
    ) == [(*item, 5.0) for item in enumerate(expected)]


def test_market_strings_are_preserved_and_field_names_are_case_sensitive():
    element = {
        "id": ' Mü"nze 🪙 ',
        "ID": "other",
        "Symbol": "x",
        "roi": {"times": "2.5", "currency": "usd"},
    }
    valid_df = parsing.get_valid_rows(parse_market_bodies([element]))
    assert collect_sorted_tuples(
        valid_df, "id", "symbol", "roi_times", "roi_currency"
    ) == [(' Mü"nze 🪙 ', None, 2.5, "usd")]


def test_unknown_market_fields_are_preserved():
    (row,) = collect_records(
        parsing.get_valid_rows(
            parse_market_bodies([{"id": "bitcoin", "rank": 1, "tags": ["a"]}])
        )
    )
    assert json.loads(row["other_fields"]) == {"rank": "1", "tags": '["a"]'}


def test_duplicate_json_key_uses_last_value():
    assert collect_sorted_tuples(
        parsing.get_valid_rows(parse_market_bodies('[{"id": "first", "id": "last"}]')),
        "id",
    ) == [("last",)]


def test_each_element_is_either_loaded_or_rejected():
    parsed_df = parse_market_bodies(
        [
            {"id": "bitcoin"},
            None,
            {"id": None},
            5,
            '{"id": "only text"}',
            {"id": "ethereum"},
        ]
    )
    assert collect_sorted_tuples(
        parsing.get_valid_rows(parsed_df), "item_no", "id"
    ) == [(0, "bitcoin"), (5, "ethereum")]
    assert collect_sorted_tuples(
        parsing.get_rejected_rows(parsed_df), "item_no", "reason"
    ) == [(item_no, "no_id") for item_no in (1, 2, 3, 4)]


def test_invalid_response_is_rejected_with_reason_and_raw_body():
    valid_body = '[{"id": "bitcoin"}]'
    cases = [
        (429, valid_body, "http_error"),
        (None, None, "http_error"),
        (200, None, "bad_json"),
        (200, "", "bad_json"),
        (200, valid_body[:-3], "bad_json"),
        (200, valid_body + " and more", "bad_json"),
        (200, "[{'id': 'bitcoin'}]", "bad_json"),
        (200, '{"notice": "slow down"}', "bad_shape"),
        (200, "null", "bad_shape"),
    ]
    response_rows = [
        response(response_id, body, status=status)
        for response_id, (status, body, _) in enumerate(cases)
    ]
    parsed_df = parsing.parse_markets(
        responses(MARKET, *response_rows, response(99, "[]"))
    )
    assert parsing.get_valid_rows(parsed_df).isEmpty()
    assert collect_sorted_tuples(
        parsing.get_rejected_rows(parsed_df),
        "response_id",
        "item_no",
        "rejected_text",
        "reason",
    ) == [
        (response_id, -1, body, reason)
        for response_id, (_, body, reason) in enumerate(cases)
    ]


def test_parses_candles_into_typed_columns_with_ingestion_time():
    fetched_at = at(hours=23, minutes=59, microseconds=7)
    body = [
        [3600000, "10.5", "12", "9.25", "11", "4.5", 7199999, "47.5", 31, "1", "2", "0"]
    ]
    responses_df = responses(
        CANDLE, response(7, body, fetched_at, symbol="ANYUSDT", interval="1h")
    )
    (row,) = collect_records(
        parsing.get_valid_rows(parsing.parse_candles(responses_df))
    )
    assert [row[name] for name in parsing.CANDLE_FIELDS] == [
        3600000,
        10.5,
        12.0,
        9.25,
        11.0,
        4.5,
        7199999,
        47.5,
        31,
    ]
    assert (row["symbol"], row["interval"], row["ingested_at"]) == (
        "ANYUSDT",
        "1h",
        fetched_at,
    )
    assert row["ingestion_date"] == day(0)


def test_candle_requires_only_open_time():
    body = [["5"], [6, "", None], [], [None, "1"], [1.5], [2**63], {"0": 1}, "[7]"]
    parsed_df = parsing.parse_candles(
        responses(CANDLE, response(1, body, symbol="BTCUSDT", interval="1m"))
    )
    assert collect_sorted_tuples(
        parsing.get_valid_rows(parsed_df), "open_time", "open", "num_trades"
    ) == [(5, None, None), (6, None, None)]
    assert collect_sorted_tuples(
        parsing.get_rejected_rows(parsed_df), "item_no", "reason"
    ) == [(item_no, "no_open_time") for item_no in range(2, 8)]


def test_parses_quoted_and_unquoted_integers_in_any_notation():
    cases = {
        "1000.0": 1000,
        "1e3": 1000,
        "1.25E2": 125,
        "-300e-2": -3,
        "0.0": 0,
        "0e-9": 0,
    }
    cases[f"{2**63 - 1}.0"] = 2**63 - 1
    cases |= dict.fromkeys(
        ["1.5", "125e-1", "1e19", "1e999", f"{2**63}.0", "1.00000000000000000001"]
    )
    body = ",".join(
        f"[1, 0, 0, 0, 0, 0, 0, 0, {quote_char}{text}{quote_char}]"
        for text in cases
        for quote_char in ("", '"')
    )
    parsed_df = parsing.parse_candles(
        responses(CANDLE, response(1, f"[{body}]", symbol="BTCUSDT", interval="1m"))
    )
    assert collect_sorted_tuples(parsed_df, "item_no", "num_trades") == list(
        enumerate(n for n in cases.values() for _ in range(2))
    )


def test_observations_map_to_indicators_and_missing_marker_is_null():
    observations = [
        ("2026-01-15", "5.33"),
        ("2026-01-16", "."),
        ("2026-02-30", "1"),
        ("2026-1-5", "1"),
        (None, "1"),
    ]
    body = {
        "observations": [{"date": text, "value": value} for text, value in observations]
    }
    responses_df = responses(
        MACRO,
        response(1, body, series_id="FEDFUNDS"),
        response(2, body, series_id="fedfunds"),
    )
    parsed_df = parsing.parse(MACRO, responses_df, series_map())
    assert collect_sorted_tuples(
        parsing.get_valid_rows(parsed_df), "indicator", "date", "value"
    ) == [
        ("fed_funds_rate", day(0), 5.33),
        ("fed_funds_rate", day(1), None),
    ]
    assert collect_sorted_tuples(
        parsing.get_rejected_rows(parsed_df), "response_id", "reason"
    ) == [(1, "bad_date")] * 3 + [(2, "unknown_series")]


def test_macro_responses_require_series_map():
    with pytest.raises(ValueError, match="series map"):
        parsing.parse(MACRO, responses(MACRO))


def test_batch_rows_share_one_ingestion_timestamp():
    timestamped_df = parsing.add_ingestion_time(
        create_df("id string", [("a",), ("b",), ("c",)]).repartition(3)
    )
    ((ingested_at, ingestion_date),) = set(
        collect_sorted_tuples(timestamped_df, "ingested_at", "ingestion_date")
    )
    assert ingested_at.date() == ingestion_date


def test_schema_drift_distinguishes_json_types():
    earlier = response(1, '[{"price": 1}, {"price": 2.0}, {"price": "3"}, 7]')
    later = response(
        2,
        '[{"price": 1, "price": 1.5, "new": {}}, {"price": 1e2, "new": null}]',
        at(days=1),
    )
    drift_df = quality.detect_schema_drift(
        responses(MARKET, earlier, later, response(3, '[{"hidden": 1}]', status=503))
    )
    assert collect_sorted_tuples(drift_df, *drift_df.columns) == [
        ("new", "null", 1, at(days=1), at(days=1)),
        ("new", "object", 1, at(days=1), at(days=1)),
        ("price", "fractional", 1, at(days=1), at(days=1)),
        ("price", "string", 1, at(), at()),
        ("price", "whole", 3, at(), at(days=1)),
    ]
