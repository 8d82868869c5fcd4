"""Ad jobs: load the rows that account for nearly all of each day's spend, plus the daily total."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.functions.ads import matches_report_dates
from tidemark.functions.clock import DateLike, as_date
from tidemark.operators.ads import PLACEMENT_KEY, dated_ad_rows, spend_report
from tidemark.operators.requests import AD_HISTORY_DAYS
from tidemark.operators.runs import RunDates, select_runs
from tidemark.session import cached, run_in_parallel
from tidemark.sinks.layout import by_day
from tidemark.sinks.loading import replace_days
from tidemark.sinks.table import Table
from tidemark.sources.ad_pages import select_pages_to_threshold, extract_report_rows
from tidemark.sources.feeds import AD_REPORT
from tidemark.sources.landing import filter_by_feed
from tidemark.sources.pages import parse_latest_pages
from tidemark.sources.paging import summarize_request_outcomes
from tidemark.warehouse import Warehouse


def ad_spend_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`sync_ad_spend`."""
    return warehouse.table(
        "ad_spend", split=[by_day("report_date")], order=PLACEMENT_KEY
    )


def ad_report_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`sync_ad_pages`."""
    return warehouse.per_run("ad_report", order=["account_id", "page_no", "position"])


def sync_ad_spend(
    ad_rows: DataFrame,
    warehouse: Warehouse,
    run_date: DateLike,
    *,
    keyword: str,
    threshold: float = 0.99,
    page_size: int = 100,
    history_days: int = AD_HISTORY_DAYS,
    with_history: bool = True,
) -> int:
    """Load yesterday's spend for campaigns whose name has ``keyword``; return the written row count.

    The first run backfills ``history_days`` through yesterday, unless ``with_history`` is false.
    The state that marks the backfill as complete is committed together with its rows.
    """
    table, run_date = ad_spend_table(warehouse), as_date(run_date)
    is_backfill = with_history and "last_run_date" not in table.state()
    days = [
        run_date - timedelta(days=offset + 1)
        for offset in range(history_days if is_backfill else 1)
    ]
    dated_rows = dated_ad_rows(ad_rows.filter(matches_report_dates("day", days)))
    rows = spend_report(dated_rows, keyword, threshold, page_size)
    return replace_days(table, rows, days, {"last_run_date": run_date.isoformat()})


def sync_ad_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    threshold: float = 0.99,
) -> int:
    """Load the provider's ranked report up to ``threshold`` of spend; return the written row count.

    Requests truncated by an invalid or missing page are loaded up to that page and reported.
    """
    raw_pages, days = select_runs(filter_by_feed(pages, AD_REPORT.name), run_dates)
    reports = warehouse.per_run("reports/ad_requests_cut_short")
    with (
        cached(parse_latest_pages(raw_pages, AD_REPORT).drop("body")) as parsed,
        cached(select_pages_to_threshold(parsed, threshold)) as selected,
    ):
        incomplete = summarize_request_outcomes(parsed, selected).filter(
            col("outcome") != "complete"
        )
        rows_written, _ = run_in_parallel(
            warehouse.spark,
            partial(
                replace_days,
                ad_report_table(warehouse),
                extract_report_rows(selected),
                days,
            ),
            partial(replace_days, reports, incomplete, days),
        )
    return rows_written
