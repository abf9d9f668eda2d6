"""Small synthetic table exports with far more data quality issues than real data.

The data is skewed: one coin has a third of the rows. Polls occur exactly on the hour, in the same second, and exactly
7 and 30 days apart. Candles open off the hour and are polled on two days, and macro values are revised.
"""

import json
import math
import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from marketlake.sources import lookups, schemas
from marketlake.sources.schemas import (
    CANDLE,
    HISTORY_SCHEMAS,
    MACRO,
    MARKET,
    RESPONSE_SCHEMAS,
)
from tests.support import (
    NAN,
    arrow_table,
    at,
    candle,
    day,
    millis,
    observation,
    quote,
    response,
)

_HISTORY_DAYS = (0, 1, 7, 8, 22, 30, 31, 38, 39)
_CANDLE_DAYS = (0, 7, 8, 31, 38, 39)
_LANDED_DAYS = (31, 39, 40)
_SMALL_COINS = ("ethereum", "Ethereum", "flat ", "münze-🪙", "it's", "", "sleeper")
_PAIRS = {**lookups.DEFAULT_PAIRS, "MÜNZUSDT": "münze-🪙", "GHOSTUSDT": "ghost"}
_SERIES = {**lookups.DEFAULT_SERIES, "DFF": "fed_funds_rate", "UNRATE": "unemployment"}
_MALFORMED_BODIES = (
    None,
    "",
    "<html>busy</html>",
    '[{"id": "cut',
    '{"notice": 1}',
    "[]",
    "[] []",
    "null",
)


def write_dirty_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    quotes = _generate_quotes(rng)
    tables = {
        "market_raw": (HISTORY_SCHEMAS[MARKET], _add_duplicates(rng, quotes)),
        "candles_raw": (
            HISTORY_SCHEMAS[CANDLE],
            _add_duplicates(rng, _generate_candles(rng)),
        ),
        "macro_raw": (
            HISTORY_SCHEMAS[MACRO],
            _add_duplicates(rng, _generate_observations(rng)),
        ),
        "market_responses": (
            RESPONSE_SCHEMAS[MARKET],
            _build_response_rows(rng, _generate_market_responses(rng)),
        ),
        "candle_responses": (
            RESPONSE_SCHEMAS[CANDLE],
            _build_response_rows(rng, _generate_candle_responses(rng)),
        ),
        "macro_responses": (
            RESPONSE_SCHEMAS[MACRO],
            _build_response_rows(rng, _generate_macro_responses(rng)),
        ),
        "anomaly_labels": (schemas.LABEL_SCHEMA, _generate_labels(rng, quotes)),
        "pair_map": (schemas.PAIR_MAP_SCHEMA, _PAIRS.items()),
        "series_map": (schemas.SERIES_MAP_SCHEMA, _SERIES.items()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(arrow_table(schema, rows), output_dir / f"{name}.parquet")


def _maybe_corrupt(rng, value):
    return (
        rng.choice([None, NAN, math.inf, 0.0, -value / 7])
        if rng.random() < 0.12
        else value
    )


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _poll_times(days):
    seconds = (0, 0.25, 0.75, 1, 1800, 3600, 4 * 3600, 13 * 3600 + 0.5, 86399.999999)
    return [
        at(days=day_offset, seconds=second) for day_offset in days for second in seconds
    ]


def _generate_quotes(rng):
    rows = []
    for polled_at in _poll_times(_HISTORY_DAYS):
        volume_multiplier = rng.choice([1, 1, 1, 1, 12])
        has_market_caps = rng.random() > 0.05
        for coin in ("bitcoin", *rng.sample(_SMALL_COINS, 2)):
            if coin == "sleeper" and day(1) < polled_at.date() < day(38):
                continue
            price = (
                1.0 if coin == "flat " else _maybe_corrupt(rng, rng.uniform(85, 115))
            )
            volume = _maybe_corrupt(
                rng, rng.lognormvariate(10, 0.7) * volume_multiplier
            )
            market_cap = (
                _maybe_corrupt(rng, rng.uniform(1e6, 9e6)) if has_market_caps else 0.0
            )
            extra_fields = {
                "symbol": rng.choice([coin[:3]] * 8 + ["new", None]),
                "price_change_percentage_24h": _maybe_corrupt(
                    rng, round(rng.gauss(0, 5), 3)
                ),
                "last_updated": rng.choice(
                    [
                        None,
                        "never",
                        f"{polled_at - timedelta(hours=rng.random() * 2):%FT%TZ}",
                    ]
                ),
            }
            rows.append(
                quote(coin, polled_at, price, volume, market_cap, **extra_fields)
            )
    return rows


def _generate_candles(rng):
    rows = []
    for polled_at in [
        at(days=day_offset, hours=hour)
        for day_offset in _CANDLE_DAYS
        for hour in (1.5, 23.5)
    ]:
        for symbol in ("BTCUSDT", "MÜNZUSDT", "btcusdt"):
            hours = [
                polled_at.replace(minute=0) - timedelta(hours=lag)
                for lag in range(rng.choice([1, 2, 3, 16]))
            ]
            open_times = [
                ("1h", opened_at)
                for opened_at in (*hours, polled_at - timedelta(minutes=70))
            ]
            open_times += [
                ("1m", hours[-1] + timedelta(minutes=minute))
                for minute in range(rng.choice([2, 60]))
            ]
            for interval, opened_at in [*open_times, ("5m", hours[0])]:
                ohlc = {
                    name: _maybe_corrupt(rng, rng.uniform(85, 115))
                    for name in ("open", "high", "low", "close")
                }
                volume = (
                    1.0
                    if interval == "1m"
                    else _maybe_corrupt(rng, rng.choice([60.0, 75.0]))
                )
                rows.append(
                    candle(
                        opened_at, polled_at, symbol, interval, volume=volume, **ohlc
                    )
                )
    return rows


def _generate_observations(rng):
    return [
        observation(
            day(day_offset - lag),
            polled_at,
            _maybe_corrupt(rng, rng.choice([4.0, 4.25, 4.5])),
            series,
            indicator,
        )
        for day_offset in _HISTORY_DAYS
        for polled_at in (
            at(days=day_offset, seconds=0.25),
            at(days=day_offset, hours=12),
        )
        for series, indicator in _SERIES.items()
        for lag in range(3)
        if rng.random() < 0.6
    ]


def _generate_market_responses(rng):
    for polled_at in _poll_times(_LANDED_DAYS)[::2] * 2:
        elements = [
            {
                "id": coin,
                "current_price": rng.choice([rng.uniform(85, 115), 100, "99.5", "n/a"]),
                "total_volume": rng.lognormvariate(10, 1.5),
                "market_cap": rng.choice([4_000_000, 2.5e6, None, [1]]),
                "roi": rng.choice([None, {"times": 1.5, "currency": "usd"}, "none"]),
                "rank": rng.choice([1, True, 0.5]),
            }
            for coin in ("bitcoin", *rng.sample(_SMALL_COINS, 2), None)
        ]
        yield [*elements, rng.choice([None, 5, "text", [], {}])], polled_at, {}


def _generate_candle_responses(rng):
    for polled_at in [
        at(days=day_offset, hours=hour)
        for day_offset in _LANDED_DAYS
        for hour in (1.5, 1.5, 3)
    ]:
        for symbol in ("BTCUSDT", "ETHUSDT", "OTHER"):
            open_times = [
                millis(polled_at.replace(minute=0) - timedelta(hours=lag))
                for lag in range(4)
            ]
            volumes = ["8.5", 9, "", None, "NaN", str(rng.random())]
            elements = [
                [
                    ms,
                    "1",
                    "1.5",
                    "0",
                    str(rng.random()),
                    rng.choice(volumes),
                    ms,
                    "1",
                    3,
                ]
                for ms in open_times
            ]
            malformed = rng.choice(
                [None, [], [None, "1"], [open_times[0]], {"t": 1}, [1.5]]
            )
            yield [*elements, malformed], polled_at, {
                "symbol": symbol,
                "interval": rng.choice(["1h", "1h", "1m"]),
            }


def _generate_macro_responses(rng):
    for day_offset in _LANDED_DAYS * 2:
        for series in (*_SERIES, "UNKNOWN"):
            dates = [
                day(day_offset).isoformat(),
                day(day_offset - 1).isoformat(),
                rng.choice(["2026-02-30", "", None]),
            ]
            observations = [
                {"date": text, "value": rng.choice(["4.75", 5, "3.5", ".", "soon"])}
                for text in dates
            ]
            yield {"observations": observations}, at(days=day_offset, hours=12), {
                "series_id": series
            }


def _build_response_rows(rng, responses):
    ids, rows = count(1), []
    for body, polled_at, request in responses:
        rows.append(
            response(
                next(ids),
                body,
                polled_at,
                rng.choice([200] * 9 + [429, None]),
                **request,
            )
        )
        if rng.random() < 0.4:
            rows.append(
                response(
                    next(ids),
                    rng.choice([*_MALFORMED_BODIES, json.dumps(body)]),
                    polled_at,
                    **request,
                )
            )
    return rng.sample(rows, len(rows))


def _generate_labels(rng, quotes):
    quotes_to_label = [*rng.choices(quotes, k=120), quote("absent", at())]
    return [
        (
            label_id,
            row["id"],
            row["ingested_at"],
            rng.choice([True, False, False, None]),
            at(days=rng.choice([9, 39])),
        )
        for label_id, row in enumerate(quotes_to_label)
    ]
