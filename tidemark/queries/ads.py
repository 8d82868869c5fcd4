"""Queries over the ad network's delivery data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.ads import METRIC_COLUMNS
from tidemark.functions.clock import DateLike
from tidemark.models.conversion import predict_conversion_rates
from tidemark.operators import ads, revenue
from tidemark.operators.payouts import newest_records, normalize_records
from tidemark.plans.ads import ad_spend_table, sync_ad_spend
from tidemark.queries import DEFAULT_KEYWORD
from tidemark.sources.landing import read_table, stream_table
from tidemark.streaming import marketing
from tidemark.warehouse import Warehouse


def _read_dated_ad_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ads.dated_ad_rows(read_table(spark, folder, "ad_rows"))


def normalize_ad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ad rows with report date and campaign ID added and the provider's ID dropped."""
    ad_rows = ads.normalize_ad_rows(read_table(spark, folder, "ad_rows"))
    return ad_rows.select("report_date", "day", *ads.NAME_COLUMNS, *METRIC_COLUMNS)


def select_campaigns(
    spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return daily row counts and spend for campaigns whose name contains ``keyword``."""
    return ads.select_campaigns(_read_dated_ad_rows(spark, folder), keyword)


def ad_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's delivery metrics, spend and unit costs over the whole period."""
    return ads.campaign_report(read_table(spark, folder, "ad_rows"))


def ad_detail_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate metrics by day, campaign, zone and country, with a total row for each day."""
    return ads.detail_with_totals(_read_dated_ad_rows(spark, folder))


def spend_coverage(
    spark: SparkSession, folder: str, threshold: float = 0.99
) -> DataFrame:
    """Return the smallest set of placements covering the ``threshold`` share of each day's spend."""
    ranked = ads.rank_by_spend(
        ads.daily_detail(_read_dated_ad_rows(spark, folder), ["money"])
    )
    columns = (
        "report_date",
        "spend_rank",
        *ads.PLACEMENT_KEY,
        "money",
        "running_money",
        "day_total",
    )
    return ads.limit_to_spend_coverage(ranked, threshold).select(*columns)


def top_spend_page(
    spark: SparkSession, folder: str, offset: int = 0, limit: int = 100
) -> DataFrame:
    """Return one page of each day's placements, ranked by spend."""
    return ads.spend_page(
        ads.daily_detail(_read_dated_ad_rows(spark, folder)), offset, limit
    )


def approx_spend_cutoff(
    spark: SparkSession, folder: str, threshold: float = 0.99
) -> DataFrame:
    """Estimate the per-row spend cutoff that covers the ``threshold`` share of each day's spend."""
    return ads.spend_cutoffs(_read_dated_ad_rows(spark, folder), threshold)


def campaign_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each campaign's daily spend with the affiliate orders attributed to it."""
    records = normalize_records(read_table(spark, folder, "payout_records"))
    orders = newest_records(records, ["order_time", "status", "payout", "sub1"])
    return revenue.campaign_return(_read_dated_ad_rows(spark, folder), orders)


def ad_spend_sync(
    spark: SparkSession,
    folder: str,
    run_dates: Sequence[DateLike] = ("2026-06-22", "2026-06-23"),
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Sync ad spend for each run date and return the resulting table.

    The first run backfills two weeks; later runs load one day each.
    """
    warehouse = Warehouse.scratch(spark)
    ad_rows = read_table(spark, folder, "ad_rows")
    for run_date in run_dates:
        sync_ad_spend(ad_rows, warehouse, run_date, keyword=keyword)
    return ad_spend_table(warehouse).read()


def ad_conversion_model(
    spark: SparkSession, folder: str, split_date: DateLike = "2026-06-19"
) -> DataFrame:
    """Train on data before ``split_date`` and predict placement conversion rates from then on."""
    ad_rows = read_table(spark, folder, "ad_rows")
    return predict_conversion_rates(ad_rows, Warehouse.scratch(spark), split_date)


def stream_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all ad rows and return the resulting daily totals per campaign."""
    warehouse = Warehouse.scratch(spark)
    marketing.stream_ad_spend(
        stream_table(spark, folder, "ad_rows"), warehouse
    ).awaitTermination()
    return marketing.campaign_totals_table(warehouse).read()
