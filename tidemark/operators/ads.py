"""Ad reports: normalization, aggregation and spend-based filtering of delivery rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    col,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    struct,
    when,
)

from tidemark.functions.ads import (
    METRIC_COLUMNS,
    campaign_id,
    has_keyword,
    reaches_share,
    report_date,
    unit_costs,
)
from tidemark.functions.columns import total, with_columns_evaluated_once
from tidemark.operators.joins import join_per_date, join_summary
from tidemark.operators.ordered import ranked, running_totals

PLACEMENT_KEY = ("campaign", "zone", "geo")
NAME_COLUMNS = ("campaign", "campaign_id", "zone", "geo")
CAMPAIGN_DAY_KEY = ("report_date", "campaign_id")
TOTAL_LABEL = "Total"
MONEY_SUM_TYPE = "decimal(28,4)"

# Up to this rank, Spark applies a per-task top-k limit (WindowGroupLimit) before the shuffle.
_TOP_RANKS = 1_000
# Running sums are computed in blocks of amounts that lie within about 1% of each other.
_BLOCKS_PER_LOG_UNIT = 100


def normalize_ad_rows(raw_df: DataFrame) -> DataFrame:
    """Drop the provider's ``id`` and add ``report_date`` and ``campaign_id``.

    ``day`` keeps its raw value if it could not be parsed, and is set to null otherwise.
    """
    parsed = with_columns_evaluated_once(
        raw_df.drop("id"), {"report_date": report_date("day")}
    )
    unparsed_day = when(isnull("report_date"), col("day"))
    return parsed.withColumns(
        {"day": unparsed_day, "campaign_id": campaign_id("campaign")}
    )


def dated_ad_rows(raw_df: DataFrame) -> DataFrame:
    """Normalize ad rows and drop those without a report date."""
    return normalize_ad_rows(raw_df).filter(isnotnull("report_date"))


def metric_sums(metrics: Sequence[str] = METRIC_COLUMNS) -> list[Column]:
    """Return aggregate expressions that sum delivery metrics exactly, treating nulls as 0."""
    return [
        total(name).cast(MONEY_SUM_TYPE if name == "money" else "bigint").alias(name)
        for name in metrics
    ]


def daily_detail(
    ad_rows: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Sum metrics by report date, campaign, zone and country."""
    return ad_rows.groupBy("report_date", *PLACEMENT_KEY).agg(*metric_sums(metrics))


def campaign_report(ad_rows: DataFrame) -> DataFrame:
    """Return the metrics, unit costs and number of distinct ``zones`` for each campaign name."""
    zone_totals = ad_rows.groupBy("campaign", "zone").agg(*metric_sums())
    campaigns = zone_totals.groupBy("campaign").agg(
        *metric_sums(), count("zone").alias("zones")
    )
    costs = [cost.alias(name) for name, cost in unit_costs().items()]
    return campaigns.select("campaign", *METRIC_COLUMNS, *costs, "zones")


def as_total_rows(
    df: DataFrame, label_cols: Sequence[str] = PLACEMENT_KEY
) -> DataFrame:
    """Mark rows as totals by setting ``label_cols`` to ``TOTAL_LABEL``."""
    return df.withColumns(dict.fromkeys(label_cols, lit(TOTAL_LABEL)))


def daily_totals(detail: DataFrame) -> DataFrame:
    """Sum metrics by report date."""
    return detail.groupBy("report_date").agg(*metric_sums())


def detail_with_totals(ad_rows: DataFrame) -> DataFrame:
    """Return :func:`daily_detail` plus one ``is_total`` row per date, all with unit costs."""
    detail = daily_detail(ad_rows)
    totals = as_total_rows(daily_totals(detail)).withColumn("is_total", lit(True))
    combined = detail.withColumn("is_total", lit(False)).unionByName(totals)
    return combined.select(
        "report_date", "is_total", *PLACEMENT_KEY, *METRIC_COLUMNS
    ).withColumns(unit_costs())


def select_campaigns(ad_rows: DataFrame, keyword: str) -> DataFrame:
    """Return, per date, the campaign ids with at least one name matching ``keyword``.

    ``names``, ``detail_rows`` and ``money`` cover all rows for that id and date, including those
    with non-matching names.
    """
    name_totals = ad_rows.groupBy("report_date", "campaign").agg(
        count("*").alias("detail_rows"), *metric_sums(["money"])
    )
    id_totals = name_totals.groupBy(
        "report_date", campaign_id("campaign").alias("campaign_id")
    ).agg(
        count("*").alias("names"),
        F.sum("detail_rows").alias("detail_rows"),
        *metric_sums(["money"]),
        bool_or(has_keyword("campaign", keyword)).alias("_selected"),
    )
    return id_totals.filter(when(col("_selected"), isnotnull("campaign_id"))).drop(
        "_selected"
    )


def campaign_detail(ad_rows: DataFrame, keyword: str) -> DataFrame:
    """Return :func:`daily_detail`, with ``campaign_id``, for campaigns matching ``keyword``."""
    detail = daily_detail(ad_rows).withColumn("campaign_id", campaign_id("campaign"))
    selected = select_campaigns(ad_rows, keyword).select(*CAMPAIGN_DAY_KEY)
    return join_summary(detail, selected, CAMPAIGN_DAY_KEY, "left_semi")


def _spend_sort_order() -> list[Column]:
    return [desc("money"), *map(asc_nulls_last, PLACEMENT_KEY)]


def rank_by_spend(detail: DataFrame, total_metrics: Sequence[str] = ()) -> DataFrame:
    """Add ``spend_rank``, ``running_money`` and ``day_total``, computed within each date.

    ``running_idle`` is the running count of rows with no spend. For each metric in
    ``total_metrics``, the daily total is also added as ``total_<metric>``.
    """
    amounts = {name: col(name) for name in ["money", *total_metrics]}
    amounts["idle"] = (col("money") <= 0).cast("int")
    ranked_df = ranked(detail, ["report_date"], _spend_sort_order(), amounts)
    ranked_df = ranked_df.withColumn("day_total", col("total_money"))
    return ranked_df.withColumnRenamed("rank", "spend_rank")


def spend_page(detail: DataFrame, offset: int = 0, limit: int = 100) -> DataFrame:
    """Return up to ``limit`` rows per date by descending spend, skipping the first ``offset``."""
    if offset < 0 or limit < 0:
        raise ValueError("Offset and limit cannot be negative.")
    rank = col("spend_rank")
    if offset + limit <= _TOP_RANKS:
        row_number = F.row_number().over(
            Window.partitionBy("report_date").orderBy(*_spend_sort_order())
        )
        ranked_df = detail.withColumn("spend_rank", row_number)
    else:
        ranked_df = rank_by_spend(detail)
    other_cols = [name for name in detail.columns if name != "report_date"]
    page = ranked_df.filter((rank > offset) & (rank <= offset + limit))
    return page.select("report_date", rank.cast("bigint"), *other_cols)


def limit_to_spend_coverage(
    ranked_df: DataFrame, threshold: float = 0.99, page_size: int = 1
) -> DataFrame:
    """Keep the first pages of :func:`rank_by_spend` that cover ``threshold`` of each date's spend.

    Output ends with the first page that reaches the threshold or starts with a row with no spend.
    A page size of 1 gives a row-level cutoff.
    """
    if page_size < 1:
        raise ValueError("A page holds at least one row.")
    if page_size == 1:
        # Running spend increases until the first row with no spend, so a row-level filter suffices.
        preceding_spend = col("running_money") - col("money")
        is_needed = ~reaches_share(preceding_spend, "day_total", threshold) & (
            col("running_idle") <= 1
        )
        return ranked_df.filter((col("spend_rank") == 1) | is_needed)
    index_in_page = (col("spend_rank") - 1) % page_size
    reaches_threshold = (index_in_page == page_size - 1) & reaches_share(
        "running_money", "day_total", threshold
    )
    starts_without_spend = (index_in_page == 0) & (col("money") <= 0)
    page_end = col("spend_rank") - index_in_page + page_size - 1
    cutoffs = ranked_df.groupBy("report_date").agg(
        F.min(when(reaches_threshold | starts_without_spend, page_end)).alias("_cut")
    )
    within_cutoff = isnull("_cut") | (col("spend_rank") <= col("_cut"))
    return (
        join_per_date(ranked_df, cutoffs, ["report_date"])
        .filter(within_cutoff)
        .drop("_cut")
    )


def spend_report(
    ad_rows: DataFrame, keyword: str, threshold: float, page_size: int
) -> DataFrame:
    """Return the top detail rows and a total row per date for campaigns matching ``keyword``.

    Detail rows are kept until they cover ``threshold`` of the spend. The total includes all rows
    of the matching campaigns, even those beyond the cutoff.
    """
    ranked_df = rank_by_spend(campaign_detail(ad_rows, keyword), METRIC_COLUMNS)
    detail_row = struct(*NAME_COLUMNS, *METRIC_COLUMNS)
    dtypes = dict(ranked_df.dtypes)
    total_row = struct(
        *(lit(TOTAL_LABEL).alias(name) for name in NAME_COLUMNS),
        *(
            col(f"total_{name}").cast(dtypes[name]).alias(name)
            for name in METRIC_COLUMNS
        ),
    )
    # The top-ranked row of each date is always kept, so emit the total row alongside it.
    output_rows = when(col("spend_rank") == 1, array(detail_row, total_row)).otherwise(
        array(detail_row)
    )
    report = limit_to_spend_coverage(ranked_df, threshold, page_size).select(
        "report_date", inline(output_rows)
    )
    return report.withColumns(unit_costs())


def spend_cutoffs(ad_rows: DataFrame, threshold: float = 0.99) -> DataFrame:
    """Find each date's highest ``cutoff`` such that rows at or above it cover ``threshold``.

    Rows are aggregated into a histogram of spend amounts before the shuffle, so individual rows
    are never sorted.
    """
    histogram = ad_rows.filter(col("money") > 0).groupBy("report_date", "money").count()
    block = floor(-log("money") * _BLOCKS_PER_LOG_UNIT)
    spend = {"money": (col("money") * col("count")).cast(MONEY_SUM_TYPE)}
    cumulative = running_totals(
        histogram, ["report_date"], [desc("money")], block, spend
    )
    candidate_cutoff = when(
        reaches_share("running_money", "total_money", threshold), col("money")
    )
    return cumulative.groupBy("report_date").agg(
        F.sum("count").alias("line_count"),
        F.max("total_money").cast(MONEY_SUM_TYPE).alias("total_money"),
        F.max(candidate_cutoff).alias("cutoff"),
    )
