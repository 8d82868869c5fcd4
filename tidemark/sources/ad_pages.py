"""Read the provider's ranked ad report page by page until most of the spend is covered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_sub,
    get,
    isnotnull,
    lit,
    shiftright,
    transform,
    try_element_at,
    when,
)

from tidemark.functions.ads import METRIC_COLUMNS, reaches_share
from tidemark.functions.columns import with_columns_evaluated_once
from tidemark.functions.typed import ColumnParser, parse_json_with_schema, read_money
from tidemark.operators.ads import (
    MONEY_SUM_TYPE,
    NAME_COLUMNS,
    as_total_rows,
    normalize_ad_rows,
)
from tidemark.operators.ordered import running_totals
from tidemark.sources.feeds import AD_REPORT
from tidemark.sources.pages import (
    explode_page_records,
    get_request_key,
    get_window_columns,
    with_parsed_fields,
)
from tidemark.sources.paging import pages_reached

_COLUMNS = (
    "account_id",
    "run_date",
    "page_no",
    "position",
    "report_date",
    "day",
    *NAME_COLUMNS,
    *METRIC_COLUMNS,
)

# A running sum over a request's pages is computed in blocks of 2**10 pages.
_BLOCK_BITS = 10


def with_page_spend(
    parsed_pages: DataFrame, parser: ColumnParser = read_money
) -> DataFrame:
    """Add each ok page's spend (``money``), its first and last row's spend and the report total."""
    return make_page_spend_transform(parser)(parsed_pages)


def make_page_spend_transform(parser: ColumnParser) -> Callable[[DataFrame], DataFrame]:
    """Return :func:`with_page_spend` with prebuilt expressions, for reuse across small batches."""

    def parse_amounts(records: Column) -> Column:
        raw_amounts = transform(
            records,
            lambda record: parse_json_with_schema(record, "money STRING")["money"],
        )
        return transform(raw_amounts, lambda raw_amount: parser(raw_amount))

    def add_amount(acc: Column, amount: Column) -> Column:
        return (acc + coalesce(amount, lit(0))).cast(MONEY_SUM_TYPE)

    spend_columns = {
        "money": aggregate("_amounts", lit(0).cast(MONEY_SUM_TYPE), add_amount),
        "first_money": get("_amounts", 0),
        "last_money": try_element_at("_amounts", lit(-1)),
        "total_money": parse_amounts(array("totals"))[0],
    }
    temp_columns = {"_amounts": parse_amounts(col("records"))}
    return (
        lambda df: with_columns_evaluated_once(df, temp_columns)
        .withColumns(spend_columns)
        .drop("_amounts")
    )


def select_pages_to_threshold(
    parsed_pages: DataFrame, threshold: float = 0.99
) -> DataFrame:
    """Select each request's pages until cumulative spend reaches ``threshold`` of the report total.

    The total comes from page 1. Pagination also stops at a page whose first row has no spend, at
    the feed's last page, and at an invalid or missing page. In the result, ``has_next`` indicates
    whether pagination should have continued.
    """
    request_key = get_request_key(parsed_pages)
    page_spend = with_page_spend(parsed_pages.filter(col("page_no") >= 1)).select(
        *request_key,
        "page_no",
        (col("has_next") & (col("first_money") > 0)).alias("_has_more_spend"),
        col("money").alias("_money"),
        when(col("page_no") == 1, col("total_money")).alias("_claim"),
    )
    amounts = {"money": col("_money"), "claim": col("_claim")}
    block_id = shiftright("page_no", _BLOCK_BITS)
    cumulative_spend = running_totals(
        page_spend, request_key, ["page_no"], block_id, amounts
    )
    should_continue = col("_has_more_spend") & ~reaches_share(
        "running_money", "total_claim", threshold
    )
    page_flags = cumulative_spend.select(
        *request_key, "page_no", should_continue.eqNullSafe(True).alias("has_next")
    )
    reachable_pages = pages_reached(page_flags, col("has_next"))
    return parsed_pages.drop("has_next").join(
        reachable_pages, [*request_key, "page_no"]
    )


def extract_report_rows(pages: DataFrame) -> DataFrame:
    """Return the normalized rows of ``pages``, plus the provider's total as page 0 of each request.

    A report covers the day before its run, and each subsequent window covers one day earlier.
    """
    detail_rows = normalize_ad_rows(explode_page_records(pages, AD_REPORT))
    window_columns = get_window_columns(pages)
    first_pages = pages.filter(col("page_no") == 1).select(
        "account_id", "run_date", "totals", *window_columns
    )
    metadata = {
        "page_no": lit(0),
        "position": lit(0),
        "report_date": date_sub("run_date", col("window_no") if window_columns else 1),
        "day": lit(None).cast("string"),
    }
    totals = (
        with_parsed_fields(first_pages, "totals", AD_REPORT)
        .filter(isnotnull("money"))
        .withColumns(metadata)
    )
    columns = [*_COLUMNS, *window_columns]
    return detail_rows.select(*columns).unionByName(
        as_total_rows(totals, NAME_COLUMNS).select(*columns)
    )
