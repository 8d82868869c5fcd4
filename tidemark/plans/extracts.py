"""Typed extracts of landed data. Invalid records are quarantined with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tidemark.functions.clock import time_literal
from tidemark.operators.bars import MINUTE_VERSION
from tidemark.operators.payouts import normalize_records, with_display_amounts
from tidemark.operators.rejects import split_incomplete
from tidemark.operators.sessions import (
    SESSIONS,
    Calendar,
    fill_gaps,
    symbols_without_sessions,
)
from tidemark.session import (
    repartition_small_input,
    cached,
    reliable_checkpoint,
    run_in_parallel,
)
from tidemark.sinks.csv_export import export_csv
from tidemark.sinks.layout import WriteDistribution
from tidemark.sources.feed_fields import profile_fields
from tidemark.sources.feeds import CONVERSIONS, FEEDS
from tidemark.sources.landing import filter_by_feed
from tidemark.sources.pages import (
    get_invalid_pages,
    get_latest_page_attempts,
    parse_latest_pages,
    parse_pages,
    explode_page_records,
)
from tidemark.sources.responses import (
    EVENTS,
    PRICES,
    parse_responses,
    response_bars,
    response_events,
    get_invalid_responses,
)
from tidemark.warehouse import Warehouse


def _extract_records(
    responses: DataFrame,
    feed: str,
    extract_fn: Callable[..., DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    # Parse each body once, and keep the raw body only for responses that will be quarantined.
    invalid_body = when(isnotnull("problem"), col("body"))
    parsed = parse_responses(repartition_small_input(filter_by_feed(responses, feed)))
    checkpointed = reliable_checkpoint(parsed.withColumn("body", invalid_body))
    warehouse.table(f"quarantine/{feed}_responses").overwrite(
        get_invalid_responses(checkpointed)
    )
    records = extract_fn(checkpointed, ["response_id", "symbol"])
    key = ["response_id", "position"]
    return records.select(*key, *records.drop(*key).columns)


def extract_bars(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Extract the bars from all valid price responses, including superseded attempts."""
    return _extract_records(responses, PRICES, response_bars, warehouse)


def extract_events(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Extract the events from all valid event responses, including superseded attempts."""
    return _extract_records(responses, EVENTS, response_events, warehouse)


def extract_page_records(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write each marketing feed's records to a typed table, and return the state of every page."""
    states_table = warehouse.table("reports/page_states")
    with cached(parse_pages(pages)) as parsed:
        outputs = {
            states_table: parsed.select(
                "page_id", "feed", "state", "record_count", "has_next"
            ),
            warehouse.table("quarantine/report_pages"): get_invalid_pages(parsed),
        }
        for feed in FEEDS:
            table = warehouse.table(
                f"{feed.name}_records", spread=WriteDistribution.AS_IS
            )
            outputs[table] = explode_page_records(parsed, feed).drop("record")
        writes = [partial(table.overwrite, df) for table, df in outputs.items()]
        run_in_parallel(warehouse.spark, *writes)
    return states_table.read()


def audit_feed_fields(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Profile the fields and types in each run's valid pages and report schema drift."""
    report = warehouse.table("reports/feed_fields", order=["feed", "run_date", "field"])
    report.overwrite(profile_fields(parse_pages(get_latest_page_attempts(pages))))
    return report.read()


def export_conversions(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export the records from all valid conversion pages as CSV and return the exported rows."""
    records = explode_page_records(parse_latest_pages(pages, CONVERSIONS), CONVERSIONS)
    conversions = records.select("account_id", "run_date", *CONVERSIONS.fields)
    return export_csv(conversions, warehouse.path("exports/conversions")).read()


def extract_payouts(
    records: DataFrame, warehouse: Warehouse, load_time: datetime | str
) -> DataFrame:
    """Return payouts with a numeric id, effective payout, display amounts and load timestamp."""
    valid, rejected = split_incomplete(
        normalize_records(records), ["id", "sale_amount"]
    )
    warehouse.table("quarantine/payout_records").overwrite(rejected)
    return with_display_amounts(valid).withColumn(
        "updated_date", time_literal(load_time)
    )


def extract_session_bars(
    minute_bars: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    calendar: Calendar = SESSIONS,
) -> DataFrame:
    """Gap-fill stored minute bars on their session grid and report symbols without sessions."""
    excluded_symbols = symbols_without_sessions(minute_bars, listings, calendar)
    warehouse.table("reports/symbols_without_sessions").overwrite(excluded_symbols)
    return fill_gaps(minute_bars, MINUTE_VERSION, listings, calendar=calendar)
