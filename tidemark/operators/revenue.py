"""Affiliate revenue aggregates across feeds, and return on ad spend per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lower, when

from tidemark.functions.ads import campaign_id
from tidemark.functions.clock import date_of
from tidemark.functions.columns import total
from tidemark.operators.ads import CAMPAIGN_DAY_KEY, metric_sums


def revenue_by_day(orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, sales and commission by feed, date, lowercase status and currency."""
    return orders_df.groupBy(
        "feed", "order_date", lower("status").alias("status"), "currency"
    ).agg(
        count("*").alias("order_count"),
        total("sale").alias("total_sales"),
        total("commission").alias("total_commission"),
    )


def campaign_return(ads_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Compute daily return on ad spend, attributing orders by date and the campaign ID in ``sub1``.

    ``orders_df`` must have one row per order. Both sides are aggregated before the join.
    """
    spend_by_name_df = ads_df.groupBy("report_date", "campaign").agg(
        *metric_sums(["money"])
    )
    spend_df = (
        spend_by_name_df.groupBy(
            "report_date", campaign_id("campaign").alias("campaign_id")
        )
        .agg(*metric_sums(["money"]))
        .filter(isnotnull("campaign_id"))
    )
    is_approved = col("status") == "approved"
    order_totals_df = orders_df.groupBy(
        date_of("order_time").alias("report_date"), col("sub1").alias("campaign_id")
    ).agg(
        count("*").alias("order_count"),
        count_if(is_approved).alias("approved_count"),
        F.sum(when(is_approved, col("payout"))).alias("approved_payout"),
    )
    joined_df = spend_df.join(order_totals_df, list(CAMPAIGN_DAY_KEY), "left")
    joined_df = joined_df.fillna(
        0, ["order_count", "approved_count", "approved_payout"]
    )
    payout_per_spend = when(
        col("money") > 0, col("approved_payout") / col("money").cast("double")
    )
    return joined_df.withColumn("payout_per_spend", payout_per_spend)
