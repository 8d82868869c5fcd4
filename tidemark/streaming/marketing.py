"""Streaming jobs for conversion pages, payout records and ad report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.ads import CAMPAIGN_DAY_KEY, metric_sums, normalize_ad_rows
from tidemark.operators.keyed import concat_batches
from tidemark.operators.payouts import newest_records, normalize_records
from tidemark.operators.rejects import split_incomplete
from tidemark.session import cached
from tidemark.sinks.layout import WriteDistribution, by_month
from tidemark.sinks.table import Table
from tidemark.sources.feeds import CONVERSIONS
from tidemark.sources.pages import get_invalid_pages, parse_pages, explode_page_records
from tidemark.streaming.answers import start_response_stream
from tidemark.streaming.batches import Batch, start_stream
from tidemark.warehouse import Warehouse

_CONVERSION_RECORDS_SCHEMA = """
    page_id BIGINT, position INT, account_id BIGINT, conversion_id BIGINT,
    converted_at TIMESTAMP_NTZ, offer STRING, status STRING, sale_amount DOUBLE, payout DOUBLE,
    currency STRING, run_date DATE
"""
_CAMPAIGN_TOTALS_SCHEMA = """
    report_date DATE, campaign_id STRING, line_count BIGINT, impressions BIGINT, clicks BIGINT,
    conversions BIGINT, money DECIMAL(28,4)
"""


def landed_conversions_table(warehouse: Warehouse) -> Table:
    """Return the table that :func:`stream_conversion_pages` appends to."""
    return warehouse.per_run(
        "landed_conversions", _CONVERSION_RECORDS_SCHEMA, spread=WriteDistribution.AS_IS
    )


def stream_conversion_pages(
    pages: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Append records from landed or fetched conversion pages, starting with a full backfill."""
    table = landed_conversions_table(warehouse)
    quarantine = warehouse.per_run("quarantine/streamed_conversion_pages")

    def process_batch(batch: Batch) -> None:
        with cached(parse_pages(batch.rows, [CONVERSIONS])) as parsed_df:
            batch.append(table, explode_page_records(parsed_df, CONVERSIONS))
            batch.append(quarantine, get_invalid_pages(parsed_df))

    source_args = (pages, "report_pages", col("feed") == CONVERSIONS.name)
    return start_response_stream(
        "conversion_pages", *source_args, warehouse, process_batch, interval
    )


def stream_payouts(
    records: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert order revisions into the ledger; a late, older fetch never overwrites a newer one.

    Each batch appends one delta per order without reading existing rows; versions are merged on
    read. Adds a ``record_id`` column to the ledger to break ties between records of the same fetch.
    """
    ledger = warehouse.ledger()
    quarantine = warehouse.table("quarantine/streamed_payout_records")

    def process_batch(batch: Batch) -> None:
        valid_df, rejected_df = split_incomplete(
            normalize_records(batch.rows), ["id", "sale_amount"]
        )
        revisions_df = newest_records(valid_df).withColumnRenamed(
            "fetched_at", "updated_date"
        )
        batch.upsert(ledger, revisions_df, ["id"], ["updated_date", "record_id"])
        batch.append(quarantine, rejected_df)

    return start_stream("payouts", records, warehouse, process_batch, interval)


def campaign_totals_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`stream_ad_spend`."""
    layout = {"split": [by_month("report_date")], "order": CAMPAIGN_DAY_KEY}
    return warehouse.table("campaign_totals", _CAMPAIGN_TOTALS_SCHEMA, **layout)


def stream_ad_spend(
    ad_rows: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily spend and delivery totals per campaign, including arbitrarily late rows."""
    table = campaign_totals_table(warehouse)
    quarantine = warehouse.table("quarantine/streamed_ad_rows")

    def aggregate_totals(*dfs: DataFrame) -> DataFrame:
        line_count = F.sum("line_count").alias("line_count")
        return (
            concat_batches(*dfs)
            .groupBy(*CAMPAIGN_DAY_KEY)
            .agg(line_count, *metric_sums())
        )

    def process_batch(batch: Batch) -> None:
        valid_df, rejected_df = split_incomplete(
            normalize_ad_rows(batch.rows), ["report_date"]
        )
        batch.combine(
            table,
            aggregate_totals(valid_df.withColumn("line_count", lit(1))),
            CAMPAIGN_DAY_KEY,
            aggregate_totals,
        )
        batch.append(quarantine, rejected_df)

    return start_stream("ad_spend", ad_rows, warehouse, process_batch, interval)
