"""Queries over company events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tidemark.operators.adjustment import adjusted_closes, stored_rates
from tidemark.operators.announcements import propose_actions
from tidemark.operators.bars import priced_closes
from tidemark.operators.events import current_events, price_reactions
from tidemark.plans.events import digest_events, update_events
from tidemark.plans.extracts import extract_events
from tidemark.plans.maintenance import copy_actions_and_events, import_events
from tidemark.sources.landing import read_table, stream_table
from tidemark.streaming import market
from tidemark.warehouse import Warehouse


def event_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all event responses to the stored history and return the updated event table."""
    warehouse = Warehouse.scratch(spark)
    import_events(read_table(spark, folder, "market_events"), warehouse)
    update_events(read_table(spark, folder, "market_responses"), warehouse)
    return warehouse.events().read().drop("event_time")


def event_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Build each run's notification of same-day events, with one HTML block per symbol."""
    return digest_events(
        read_table(spark, folder, "market_responses"), Warehouse.scratch(spark)
    )


def parse_event_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all valid event responses into typed events in exchange local time."""
    return extract_events(
        read_table(spark, folder, "market_responses"), Warehouse.scratch(spark)
    )


def event_price_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted price growth over one and five bars after each event."""
    rates = stored_rates(read_table(spark, folder, "corporate_actions"))
    closes = adjusted_closes(
        priced_closes(read_table(spark, folder, "daily_bars")), rates
    )
    return price_reactions(
        current_events(read_table(spark, folder, "market_events")), closes
    )


def actions_from_event_text(spark: SparkSession, folder: str) -> DataFrame:
    """Find corporate actions announced in event text but missing from the action table."""
    events = current_events(read_table(spark, folder, "market_events"))
    return propose_actions(events, read_table(spark, folder, "corporate_actions"))


def stream_event_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all event responses and return one alert per event that is not already stored."""
    warehouse = Warehouse.scratch(spark)
    responses = stream_table(spark, folder, "market_responses")
    existing_events = read_table(spark, folder, "market_events")
    market.stream_event_alerts(responses, existing_events, warehouse).awaitTermination()
    return market.alert_outbox_table(warehouse).read().drop("event_time")


def warehouse_table_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the action and event tables and return row count, key count and date range by symbol."""
    warehouse = Warehouse.scratch(spark)
    actions = read_table(spark, folder, "corporate_actions")
    copy_actions_and_events(
        actions, read_table(spark, folder, "market_events"), warehouse
    )

    def summarize_table(name: str, key_col: str, date_col: str) -> DataFrame:
        by_symbol = (
            warehouse.table(name)
            .read()
            .groupBy(lit(name).alias("table_name"), "symbol")
        )
        return by_symbol.agg(
            count("*").alias("row_count"),
            count_distinct(key_col).alias("key_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    action_stats = summarize_table("corporate_actions", "ex_date", "ex_date")
    return action_stats.unionByName(
        summarize_table("market_events", "event_epoch", "event_date")
    )
