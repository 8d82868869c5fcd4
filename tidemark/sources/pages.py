"""Validate raw marketing feed pages and parse them into typed records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    posexplode,
    when,
)

from tidemark.functions.columns import case_when, with_columns_evaluated_once
from tidemark.functions.typed import (
    json_shape,
    parse_json_string_map,
    parse_json_with_schema,
)
from tidemark.operators.keyed import last_attempts
from tidemark.session import repartition_small_input
from tidemark.sources.feeds import FEEDS, Feed
from tidemark.sources.landing import filter_by_feed

#: The columns that identify a paginated request.
REQUEST_KEY = ("feed", "account_id", "run_date")
#: The order in which a feed's records arrive; deduplication keeps the latest version.
ARRIVAL_ORDER = ("run_date", "account_id", "page_no", "position")

_LINEAGE_COLUMNS = ("page_id", "account_id", "run_date", "page_no", "fetched_at")


def get_window_columns(df: DataFrame) -> list[str]:
    """Return ``window_no`` if present, since a run may fetch several date windows."""
    return [name for name in df.columns if name == "window_no"]


def get_request_key(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify a paginated request."""
    return [*REQUEST_KEY, *get_window_columns(df)]


def get_latest_page_attempts(pages: DataFrame) -> DataFrame:
    """Return the latest fetch attempt for each page, even if that attempt failed."""
    return repartition_small_input(
        last_attempts(pages, [*get_request_key(pages), "page_no"], "page_id")
    )


def parse_pages(pages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Parse each page's envelope without a shuffle.

    ``state`` is 'error' after a transport failure, 'malformed' if the body is not a JSON object,
    'refused' if the feed is unknown or reports a failure, and otherwise 'ok'. Only an ok page has
    ``records`` and ``totals`` (as JSON strings), ``record_count`` and ``has_next``.
    """
    return make_page_parser(feeds)(pages)


def make_page_parser(feeds: Sequence[Feed]) -> Callable[[DataFrame], DataFrame]:
    """Return :func:`parse_pages` with prebuilt expressions, for reuse across small batches."""
    is_object = isnull("error") & json_shape("body").eqNullSafe("object")
    envelopes = {
        f"_{feed.name}": when(
            col("feed") == feed.name, parse_json_with_schema("body", feed.envelope)
        )
        for feed in feeds
    }

    def dispatch_by_feed(attribute: str) -> Column:
        return case_when(
            "feed", {f.name: getattr(f, attribute)(col(f"_{f.name}")) for f in feeds}
        )

    is_ok = col("_is_object") & dispatch_by_feed("accepted")
    state = (
        when(col("error").isNotNull(), "error")
        .when(~col("_is_object"), "malformed")
        .when(is_ok, "ok")
        .otherwise("refused")
    )
    records = coalesce(dispatch_by_feed("records"), array())
    payload_columns = {
        "records": records,
        "totals": dispatch_by_feed("totals"),
        "record_count": array_size(records),
        "has_next": dispatch_by_feed("has_next").eqNullSafe(True),
    }
    output_columns = {
        "state": state,
        **{name: when(is_ok, value) for name, value in payload_columns.items()},
    }
    return lambda pages: (
        with_columns_evaluated_once(pages, {"_is_object": is_object, **envelopes})
        .withColumns(output_columns)
        .drop("_is_object", *envelopes)
    )


def parse_latest_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse the latest fetch attempt for each page of ``feed``."""
    return parse_pages(
        get_latest_page_attempts(filter_by_feed(pages, feed.name)), [feed]
    )


def get_invalid_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine, each with its body and ``state``."""
    payload_columns = ("records", "totals", "record_count", "has_next")
    return parsed_pages.filter(col("state") != "ok").drop(*payload_columns)


def explode_page_records(parsed_pages: DataFrame, feed: Feed) -> DataFrame:
    """Explode the feed's ok pages into one row per ``record``.

    Each row has the raw JSON, the page's lineage columns, a ``position`` and the typed fields.
    """
    lineage_columns = [*_LINEAGE_COLUMNS, *get_window_columns(parsed_pages)]
    indexed_record = posexplode("records").alias("_index", "record")
    exploded = filter_by_feed(parsed_pages, feed.name).select(
        *lineage_columns, indexed_record
    )
    records = exploded.select(
        *lineage_columns, (col("_index") + 1).alias("position"), "record"
    )
    return with_parsed_fields(records, "record", feed)


def with_parsed_fields(df: DataFrame, json_column: str, feed: Feed) -> DataFrame:
    """Parse ``json_column`` and add the feed's fields as typed columns."""
    parsed = with_columns_evaluated_once(
        df, {"_texts": parse_json_string_map(json_column)}
    )
    typed_columns = {
        name: parser(col("_texts")[name]) for name, parser in feed.fields.items()
    }
    return parsed.withColumns(typed_columns).drop("_texts")
