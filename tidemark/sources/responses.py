"""Parse landed market feed responses into typed bars and events.

Each response is validated as a whole. It is *valid* if it was fetched without error, matches its
feed's schema and has an integer timestamp on every record. Timestamps are not range-checked, and
malformed prices become null without invalidating the response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    concat,
    forall,
    get_json_object,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tidemark.functions.clock import LOCAL_ZONE, Zone, date_of, epoch_to_local
from tidemark.functions.columns import all_of, with_columns_evaluated_once
from tidemark.functions.typed import (
    json_shape,
    parse_json_with_schema,
    read_number,
    read_whole,
)
from tidemark.operators.bars import OHLCV
from tidemark.operators.keyed import last_attempts
from tidemark.session import repartition_small_input

PRICES = "prices"
EVENTS = "events"

# Prices arrive as an object of parallel arrays, with timestamps under 't', or an array of objects.
_OHLCV_JSON_KEYS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}
_COLUMNAR_BARS_SCHEMA = ", ".join(
    f"{key} ARRAY<STRING>" for key in ("t", *_OHLCV_JSON_KEYS.values())
)
_ROW_BARS_SCHEMA = """
    ARRAY<STRUCT<timestamp STRING, t STRING, open STRING, high STRING, low STRING, close STRING,
                 volume STRING>>
"""
_EVENTS_SCHEMA = "ARRAY<STRUCT<time STRING, text STRING>>"


def get_latest_responses(responses_df: DataFrame) -> DataFrame:
    """Return the latest attempt per feed, run and symbol, even if that attempt failed."""
    return repartition_small_input(
        last_attempts(responses_df, ["feed", "run_date", "symbol"], "response_id")
    )


def get_first_responses(responses_df: DataFrame) -> DataFrame:
    """Return the first attempt per feed, run and symbol."""
    ranked_df = responses_df.withColumn("_earliness", bitwise_not("response_id"))
    return last_attempts(ranked_df, ["feed", "run_date", "symbol"], "_earliness").drop(
        "_earliness"
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate each response without a shuffle.

    Adds the ``bars`` and ``events`` arrays (only the one matching the feed is populated),
    ``problem`` (null for a valid response) and ``record_count`` (0 for an invalid response).
    """
    feed = col("feed")
    body = col("body")
    shape = col("_shape")
    with_shape_df = with_columns_evaluated_once(
        responses_df, {"_shape": when(isnull("error"), json_shape(body))}
    )
    arrays = when(
        (feed == PRICES) & (shape == "object"),
        parse_json_with_schema(body, _COLUMNAR_BARS_SCHEMA),
    )
    bars = when(shape == "list", _parse_row_bars(body)).otherwise(
        _parse_columnar_bars("_lists")
    )
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(with_shape_df, {"_lists": arrays}),
        {
            "bars": when(feed == PRICES, bars),
            "events": when((feed == EVENTS) & (shape == "list"), _parse_events(body)),
        },
    )
    epochs = coalesce("bars.epoch", "events.epoch")
    validated_df = with_columns_evaluated_once(
        parsed_df, {"problem": _get_validation_error(epochs)}
    )
    record_count = when(isnull("problem"), _array_size_or_zero(epochs)).otherwise(0)
    return validated_df.withColumn("record_count", record_count).drop(
        "_shape", "_lists"
    )


def _parse_columnar_bars(arrays_col: str) -> Column:
    epochs = transform(f"{arrays_col}.t", read_whole).alias("epoch")
    ohlcv_arrays = [
        col(f"{arrays_col}.{key}").alias(name) for name, key in _OHLCV_JSON_KEYS.items()
    ]
    return arrays_zip(epochs, *ohlcv_arrays)


def _parse_row_bars(body: Column) -> Column:
    def parse_bar(record: Column) -> Column:
        epoch = coalesce(read_whole(record["timestamp"]), read_whole(record["t"]))
        return struct(
            epoch.alias("epoch"), *(record[name].alias(name) for name in OHLCV)
        )

    return transform(parse_json_with_schema(body, _ROW_BARS_SCHEMA), parse_bar)


def _parse_events(body: Column) -> Column:
    def parse_event(record: Column) -> Column:
        return struct(
            read_whole(record["time"]).alias("epoch"), record["text"].alias("text")
        )

    return transform(parse_json_with_schema(body, _EVENTS_SCHEMA), parse_event)


def _array_size_or_zero(values: Column) -> Column:
    return coalesce(array_size(values), lit(0))


def _get_validation_error(epochs: Column) -> Column:
    arrays = col("_lists")
    # The feed represents an empty result as an object without timestamps.
    is_empty_result = arrays.isNotNull() & get_json_object("body", "$.t").isNull()
    lengths_match = all_of(
        _array_size_or_zero(arrays[key]) == _array_size_or_zero(arrays["t"])
        for key in _OHLCV_JSON_KEYS.values()
    )
    return (
        when(col("error").isNotNull(), concat(lit("not fetched: "), "error"))
        .when(isnull("_shape"), "the body is not JSON")
        .when(
            epochs.isNull(),
            when(~is_empty_result, "the body does not have the feed's shape"),
        )
        .when(~lengths_match, "the parallel lists differ in length")
        .when(
            ~forall(epochs, lambda epoch: epoch.isNotNull()),
            "a record has no whole-number time",
        )
    )


def get_invalid_responses(opened: DataFrame) -> DataFrame:
    """Return the invalid responses to quarantine, each with its body and ``problem``."""
    return opened.filter(col("problem").isNotNull()).drop(
        "bars", "events", "record_count"
    )


def _records(opened: DataFrame, array_col: str, keep: Sequence[str]) -> DataFrame:
    valid_df = opened.filter(isnull("problem"))
    exploded_df = valid_df.select(
        *keep, posexplode(array_col).alias("_index", "_record")
    )
    return exploded_df.select(*keep, (col("_index") + 1).alias("position"), "_record.*")


def response_bars(
    opened: DataFrame, keep: Sequence[str], zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Explode valid responses into one row per bar, with ``position`` and the ``keep`` columns."""
    bar_time = epoch_to_local("epoch", zone)
    return _records(opened, "bars", keep).select(
        *keep,
        "position",
        col("epoch").alias("bar_epoch"),
        bar_time.alias("bar_time"),
        date_of(bar_time).alias("bar_date"),
        *(read_number(name).alias(name) for name in OHLCV),
    )


def response_events(
    opened: DataFrame, keep: Sequence[str], zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Explode valid responses into one row per event, like :func:`response_bars`."""
    event_time = epoch_to_local("epoch", zone)
    return _records(opened, "events", keep).select(
        *keep,
        "position",
        col("epoch").alias("event_epoch"),
        event_time.alias("event_time"),
        date_of(event_time).alias("event_date"),
        col("text").alias("event_text"),
    )
