"""Parse landed responses into typed bronze rows.

Each parser returns one row per element of a valid response and one row per invalid response. Rows that
can't be loaded have a ``reason``; :func:`get_valid_rows` and :func:`get_rejected_rows` split on that
column, so every element ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, expr, get, posexplode, when

from marketlake.functions import payloads
from marketlake.functions.numbers import finite_or_null
from marketlake.functions.payloads import text_at, to_double, to_long
from marketlake.functions.times import parse_iso_date, utc_date
from marketlake.sources.schemas import CANDLE, MACRO, MARKET, CORRUPT_RECORD_STATUS

# Columns that identify the source of a bronze row. Null for imported history.
LINEAGE_COLUMNS = ("response_id", "item_no")
WHOLE_RESPONSE_ITEM_NO = -1
UNKNOWN_SERIES = "unknown_series"
# Request parameters of each feed.
REQUEST_COLUMNS = {MARKET: (), CANDLE: ("symbol", "interval"), MACRO: ("series_id",)}

# The known fields of a market element and their types.
MARKET_FIELDS = {
    "id": "string",
    "symbol": "string",
    "name": "string",
    "image": "string",
    "current_price": "double",
    "market_cap": "double",
    "total_volume": "double",
    "price_change_percentage_24h": "double",
    "circulating_supply": "double",
    "max_supply": "double",
    "roi.times": "double",
    "roi.currency": "string",
    "roi.percentage": "double",
    "last_updated": "string",
}
# The fields of a candle element, in the order the exchange sends them.
CANDLE_FIELDS = {
    "open_time": "long",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "close_time": "long",
    "quote_asset_volume": "double",
    "num_trades": "long",
}
# The fields of a macro observation.
OBSERVATION_FIELDS = {"date": "date", "value": "double"}

_TYPE_PARSERS = {
    "string": lambda text: text,
    "double": to_double,
    "long": to_long,
    "date": parse_iso_date,
}


def add_ingestion_time(df: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add ``ingested_at`` and its UTC date. Defaults to the query start time for all rows."""
    timestamp = current_timestamp() if timestamp is None else timestamp
    return df.withColumns(
        {"ingested_at": timestamp, "ingestion_date": utc_date(timestamp)}
    )


def explode_responses(
    responses: DataFrame,
    array_field: str | None = None,
    extra_reason: Column | None = None,
) -> DataFrame:
    """Return one row per ``element`` of the body's array, or one row with a ``reason`` for an invalid response.

    ``array_field`` names the array if the body is an object. ``extra_reason`` is a rejection reason checked last.
    """
    # By default Spark treats objects with duplicate keys as malformed. JSON allows them; the last value is kept.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_success = col("http_status") < 400
    parsed_df = responses.withColumn(
        "_envelope", when(is_success, payloads.parse_envelope(col("body")))
    )
    parsed_df = parsed_df.withColumn(
        "_elements", payloads.array_at(col("_envelope"), array_field)
    )
    reason = (
        when(col("http_status") == CORRUPT_RECORD_STATUS, "torn_line")
        .when(~is_success.eqNullSafe(True), "http_error")
        .when(~payloads.is_well_formed(col("_envelope")), "bad_json")
        .when(col("_elements").isNull(), "bad_shape")
        .otherwise(extra_reason)
    )
    request_cols = [
        name for name in responses.columns if name not in ("http_status", "body")
    ]
    validated_df = parsed_df.withColumn("reason", reason).withColumn(
        "rejected_text", expr("if(reason IS NULL, null, body)")
    )
    # Exploding a plain column would make Spark add a filter for empty arrays, which parses each body again.
    explode_expr = posexplode(expr("if(reason IS NULL, _elements, array(null))")).alias(
        "item_no", "element"
    )
    elements_df = validated_df.select(
        *request_cols, "reason", "rejected_text", explode_expr
    )
    return elements_df.withColumn(
        "item_no", expr(f"if(reason IS NULL, item_no, {WHOLE_RESPONSE_ITEM_NO})")
    )


def parse_markets(responses: DataFrame) -> DataFrame:
    """Parse each object with an ID into a snapshot row. Unknown fields go to ``other_fields``."""
    elements_df = explode_responses(responses).withColumn(
        "_members", col("element").try_cast("map<string, string>")
    )

    def extract_text(path: str) -> Column:
        return (
            text_at(col("element"), f"$.{path}")
            if "." in path
            else col("_members")[path]
        )

    fields = {
        path.replace(".", "_"): (extract_text(path), dtype)
        for path, dtype in MARKET_FIELDS.items()
    }
    known_fields_sql = ", ".join(
        f"'{path.partition('.')[0]}'" for path in MARKET_FIELDS
    )
    other_fields = expr(
        f"to_json(map_filter(_members, (field, _) -> field NOT IN ({known_fields_sql})))"
    )
    typed_df = _parse_fields(elements_df, fields).withColumn(
        "other_fields", other_fields
    )
    return _finalize_parsed_rows(
        typed_df, [*fields, "other_fields"], required="id", reason="no_id"
    )


def parse_candles(responses: DataFrame) -> DataFrame:
    """Parse each positional array that starts with an open time into a candle row."""
    elements_df = explode_responses(responses).withColumn(
        "_entries", col("element").try_cast("array<string>")
    )
    fields = {
        name: (get("_entries", index), dtype)
        for index, (name, dtype) in enumerate(CANDLE_FIELDS.items())
    }
    typed_df = _parse_fields(elements_df, fields)
    return _finalize_parsed_rows(
        typed_df,
        ["symbol", "interval", *fields],
        required="open_time",
        reason="no_open_time",
    )


def parse_observations(responses: DataFrame, series_map: DataFrame) -> DataFrame:
    """Parse each dated observation of a mapped series into a row. The missing-value marker ``"."`` becomes null."""
    mapped_df = responses.join(series_map, "series_id", "left")
    elements_df = explode_responses(
        mapped_df, "observations", when(col("indicator").isNull(), UNKNOWN_SERIES)
    )
    fields = {
        name: (text_at(col("element"), f"$.{name}"), dtype)
        for name, dtype in OBSERVATION_FIELDS.items()
    }
    typed_df = _parse_fields(elements_df, fields)
    return _finalize_parsed_rows(
        typed_df,
        ["series_id", "indicator", "date", "value"],
        required="date",
        reason="bad_date",
    )


def parse(
    feed: str, responses: DataFrame, series_map: DataFrame | None = None
) -> DataFrame:
    """Parse the responses of any feed. Only the macro feed needs ``series_map``."""
    if feed == MACRO:
        if series_map is None:
            raise ValueError("macro responses can't be parsed without a series map")
        return parse_observations(responses, series_map)
    return {MARKET: parse_markets, CANDLE: parse_candles}[feed](responses)


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows to load into bronze."""
    return parsed_df.filter("reason IS NULL").drop("reason", "rejected_text")


def get_rejected_rows(
    parsed_df: DataFrame, request_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the responses and elements to quarantine, with ``request_cols`` and the rejected text."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS,
        *request_cols,
        col("ingested_at").alias("fetched_at"),
        "reason",
        "rejected_text",
        "ingestion_date",
    )


def add_null_lineage(df: DataFrame) -> DataFrame:
    """Add null lineage columns to rows that didn't come from a response."""
    if "response_id" in df.columns:
        return df
    return df.selectExpr(
        "CAST(null AS bigint) AS response_id", "CAST(null AS int) AS item_no", "*"
    )


def conform_history_to_bronze(feed: str, history_df: DataFrame) -> DataFrame:
    """Conform exported history to the schema of newly parsed rows."""
    df = add_null_lineage(history_df)
    column_types = {
        "ingested_at": "timestamp",
        "ingestion_date": "date",
        **({"date": "date"} if feed == MACRO else {}),
    }
    df = df.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )
    if feed != MARKET:
        return df
    field_exprs = [f"{path} AS {path.replace('.', '_')}" for path in MARKET_FIELDS]
    return df.selectExpr(
        *LINEAGE_COLUMNS,
        *field_exprs,
        "'{}' AS other_fields",
        "ingested_at",
        "ingestion_date",
    )


def _parse_fields(
    elements_df: DataFrame, fields: dict[str, tuple[Column, str]]
) -> DataFrame:
    """Parse each field's text into a column of the given type. An invalid value affects only its own column."""
    raw_df = elements_df.withColumns({name: text for name, (text, _) in fields.items()})
    typed_df = raw_df.withColumns(
        {name: _TYPE_PARSERS[dtype](col(name)) for name, (_, dtype) in fields.items()}
    )
    return typed_df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, (_, dtype) in fields.items()
            if dtype == "double"
        }
    )


def _finalize_parsed_rows(
    typed_df: DataFrame, columns: list[str], required: str, reason: str
) -> DataFrame:
    """Reject elements whose ``required`` column is null, and set every row's ingestion time to its fetch time."""
    reject_condition = f"reason IS NULL AND {required} IS NULL"
    return add_ingestion_time(typed_df, col("fetched_at")).select(
        *LINEAGE_COLUMNS,
        *columns,
        "ingested_at",
        "ingestion_date",
        expr(f"if({reject_condition}, '{reason}', reason) AS reason"),
        expr(
            f"if({reject_condition}, to_json(element), rejected_text) AS rejected_text"
        ),
    )
