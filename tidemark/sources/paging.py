"""Determine where and how each paginated request ends.

The last page is found with a min aggregation and a join rather than by iterating over pages, so a
request may have any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, stack, when

from tidemark.functions.columns import total
from tidemark.operators.joins import join_summary
from tidemark.sources.pages import get_request_key


def pages_reached(parsed_pages: DataFrame, should_continue: Column) -> DataFrame:
    """Return the pages reachable by paginating from page 1 while ``should_continue`` is true.

    ``parsed_pages`` must have one row per page. The terminating page is included, even if invalid.
    """
    request_key = get_request_key(parsed_pages)
    page_no = col("page_no").cast("bigint")
    nonterminal_page_no = when(should_continue, page_no)
    # A request ends at the lowest requested page that is terminal or missing. Page 1 is always
    # requested.
    markers = [
        (lit(1).cast("bigint"), False),
        (nonterminal_page_no + 1, False),
        (nonterminal_page_no, True),
    ]
    stacked_markers = stack(
        lit(len(markers)), *(lit(value) for marker in markers for value in marker)
    )
    last_pages = (
        parsed_pages.select(*request_key, stacked_markers.alias("_number", "_passed"))
        .groupBy(*request_key, "_number")
        .agg(bool_or("_passed").alias("_passed"))
        .groupBy(*request_key)
        .agg(F.min(when(~col("_passed"), col("_number"))).alias("_end"))
    )
    return (
        join_summary(parsed_pages, last_pages, request_key)
        .filter(page_no <= col("_end"))
        .drop("_end")
    )


def summarize_request_outcomes(
    requests: DataFrame, reachable_pages: DataFrame
) -> DataFrame:
    """Return each request's outcome and the number of ok pages and records read.

    ``outcome`` is 'complete' if a page reported no next page, 'bad_page' if a page was not ok, and
    'missing_page' if an expected page was never received.
    """
    request_key = get_request_key(requests)
    pages = reachable_pages.select(*request_key, "state", "record_count", "has_next")
    outcome = (
        when(bool_or(col("state") != "ok"), "bad_page")
        .when(bool_or(~col("has_next")), "complete")
        .otherwise("missing_page")
    )
    return (
        pages.unionByName(requests.select(*request_key), allowMissingColumns=True)
        .groupBy(*request_key)
        .agg(
            outcome.alias("outcome"),
            count("record_count").cast("int").alias("pages_read"),
            total("record_count").alias("records_read"),
        )
    )
