"""Streaming jobs for market responses and bar revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.clock import bucket_start
from tidemark.functions.lookback import covered_dates
from tidemark.functions.resolutions import MINUTES_PER_DAY, resolution_minutes
from tidemark.operators.bars import MINUTE_KEY, OHLCV, current_minute_bars, resample
from tidemark.operators.events import EVENT_KEY, first_sightings
from tidemark.operators.joins import join_summary
from tidemark.operators.keyed import concat_batches, latest_by_key, newer_rows
from tidemark.session import cached
from tidemark.sinks.layout import by_day, by_month, by_time_of_day
from tidemark.sinks.loading import overwrite_slices, upsert_into
from tidemark.sinks.table import Table
from tidemark.sources.landing import SCHEMAS
from tidemark.sources.responses import (
    EVENTS,
    PRICES,
    parse_responses,
    response_bars,
    response_events,
    get_invalid_responses,
)
from tidemark.streaming.answers import start_response_stream
from tidemark.streaming.batches import Batch, start_stream
from tidemark.warehouse import BARS_SCHEMA, Warehouse

_LANDED_BARS_SCHEMA = """
    symbol STRING, bar_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
    volume DOUBLE, response_id BIGINT
"""
_DAY_OWNERS_SCHEMA = "symbol STRING, day DATE, run_date DATE, response_id BIGINT"
_ALERTS_SCHEMA = """
    symbol STRING, event_epoch BIGINT, event_time TIMESTAMP_NTZ, response_id BIGINT, line STRING
"""


def landed_bars_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`stream_price_reload`."""
    layout = {"split": [by_day("bar_time")], "order": MINUTE_KEY}
    return warehouse.table("landed_minute_bars", _LANDED_BARS_SCHEMA, **layout)


def stream_price_reload(
    responses: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Overwrite minute bars per symbol and date as price responses arrive.

    Each date is owned by the latest response that covers it, ordered by run date and response ID.
    Ownership is persisted, so an out-of-order response overwrites only the dates for which it is
    the latest. Invalid and empty responses leave the bars unchanged; invalid ones are quarantined.
    """
    table = landed_bars_table(warehouse)
    owners_table = warehouse.table(
        "state/bar_owners", _DAY_OWNERS_SCHEMA, split=[by_day("day")]
    )
    quarantine = warehouse.per_run("quarantine/streamed_price_responses")
    key_cols = ["symbol", "day"]
    version_cols = ["run_date", "response_id"]

    def process_batch(batch: Batch) -> None:
        with cached(parse_responses(batch.rows)) as parsed_df:
            days = explode(covered_dates("run_date", "back_days")).alias("day")
            candidates_df = parsed_df.filter(col("record_count") > 0).select(
                "symbol", days, *version_cols
            )
            with cached(
                newer_rows(
                    owners_table.read_like(candidates_df),
                    candidates_df,
                    key_cols,
                    version_cols,
                )
            ) as new_owners_df:
                # Both writes are idempotent: a replayed response is selected again on an equal version.
                overwrite_slices(
                    table,
                    _get_bars_from_owning_responses(parsed_df, new_owners_df),
                    new_owners_df,
                    "bar_time",
                )
                upsert_into(owners_table, new_owners_df, key_cols)
            batch.append(quarantine, get_invalid_responses(parsed_df))

    is_minute_prices = (col("feed") == PRICES) & (col("resolution") == "1m")
    source_args = (responses, "market_responses", is_minute_prices)
    return start_response_stream(
        "price_reload", *source_args, warehouse, process_batch, interval
    )


def _get_bars_from_owning_responses(
    parsed_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    bars_df = response_bars(parsed_df, ["symbol", "response_id"]).withColumnRenamed(
        "bar_date", "day"
    )
    matched_df = bars_df.join(owners_df, ["symbol", "day", "response_id"], "left_semi")
    projected_df = matched_df.select(*MINUTE_KEY, *OHLCV, "response_id", "position")
    return latest_by_key(projected_df, MINUTE_KEY, ["position"])


def stream_bar_rollup(
    revisions: DataFrame,
    warehouse: Warehouse,
    *,
    resolution: str = "30m",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``rollup`` bars at ``resolution`` as minute bars and corrections arrive.

    A superseded high or low cannot be retracted from an aggregate, so revisions are logged and each
    affected bucket is recomputed from its latest minute bars. Both tables are partitioned by hour,
    or by bucket if that is longer, so the cost per batch does not grow over the day.
    """
    bucket_minutes = resolution_minutes(resolution)
    if bucket_minutes > MINUTES_PER_DAY:
        raise ValueError("A rollup's buckets must lie within one day.")
    name = f"bar_rollup_{resolution.lower()}"
    time_partition = by_time_of_day("bar_time", max(bucket_minutes, 60))
    layout = {"split": [by_day("bar_time"), time_partition], "order": MINUTE_KEY}
    table = warehouse.table(f"rollup_bars_{resolution.lower()}", BARS_SCHEMA, **layout)
    revision_log = warehouse.table(
        f"state/{name}_minutes", SCHEMAS["minute_bars"], **layout
    )
    bucket_key = ["symbol", "_bucket"]

    def add_bucket_column(bars_df: DataFrame) -> DataFrame:
        return bars_df.withColumn("_bucket", bucket_start("bar_time", bucket_minutes))

    def process_batch(batch: Batch) -> None:
        batch.append(revision_log, batch.rows)
        with cached(
            add_bucket_column(batch.rows).select(*bucket_key).distinct()
        ) as affected_buckets_df:
            bucket_starts_df = affected_buckets_df.withColumnRenamed(
                "_bucket", "bar_time"
            )
            history_df = add_bucket_column(revision_log.read_like(bucket_starts_df))
            current_df = current_minute_bars(
                join_summary(history_df, affected_buckets_df, bucket_key, "left_semi")
            )
            partitions = table.parts_of(bucket_starts_df)
            unchanged_df = table.read(partitions).join(
                bucket_starts_df, list(MINUTE_KEY), "left_anti"
            )
            table.replace(
                partitions,
                concat_batches(unchanged_df, resample(current_df, bucket_minutes)),
            )

    return start_stream(name, revisions, warehouse, process_batch, interval)


def alert_outbox_table(warehouse: Warehouse) -> Table:
    """Return the outbox table that :func:`stream_event_alerts` appends to."""
    return warehouse.table(
        "event_alerts", _ALERTS_SCHEMA, split=[by_month("event_time")], order=EVENT_KEY
    )


def stream_event_alerts(
    responses: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert to the outbox for each company event that is not already in ``events``.

    Overlapping runs and retries deliver duplicate events. Alerts are deduplicated by event key
    against the outbox itself, so an event never triggers a second alert, even if its text changes.
    """
    outbox = alert_outbox_table(warehouse)

    def process_batch(batch: Batch) -> None:
        batch_events_df = response_events(
            parse_responses(batch.rows), ["symbol", "response_id"]
        )
        with cached(first_sightings(batch_events_df)) as deduplicated_df:
            min_epoch, max_epoch = deduplicated_df.agg(
                F.min("event_epoch"), F.max("event_epoch")
            ).first()
            alerted_keys_df = outbox.read_like(deduplicated_df).select(*EVENT_KEY)
            known_keys_df = events.select(*EVENT_KEY).unionByName(alerted_keys_df)
            known_keys_df = known_keys_df.filter(
                col("event_epoch").between(min_epoch, max_epoch)
            ).distinct()
            batch.append(
                outbox,
                deduplicated_df.join(known_keys_df, list(EVENT_KEY), "left_anti"),
            )

    source_args = (responses, "market_responses", col("feed") == EVENTS)
    return start_response_stream(
        "event_alerts", *source_args, warehouse, process_batch, interval
    )
