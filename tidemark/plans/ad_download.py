"""Download an ad provider's daily report with as few requests as possible.

The provider is rate-limited and its reports have a long tail. For each date, the job first fetches
the short campaign-level report, then requests detail for the matching campaigns only, stopping once
most of their spend is covered. All dates are paginated together, in batches of requests.
"""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    explode,
    from_json,
    isnotnull,
    lit,
    sort_array,
    try_element_at,
)

from tidemark.functions.ads import METRIC_COLUMNS, campaign_id, has_keyword
from tidemark.functions.clock import DateLike, as_date, date_literal
from tidemark.functions.typed import read_money
from tidemark.operators.ads import (
    MONEY_SUM_TYPE,
    NAME_COLUMNS,
    PLACEMENT_KEY,
    as_total_rows,
)
from tidemark.operators.joins import join_per_date
from tidemark.operators.keyed import concat_batches, latest_by_key
from tidemark.operators.requests import AD_HISTORY_DAYS
from tidemark.session import reliable_checkpoint
from tidemark.sinks.loading import partitions_for_dates, replace_days
from tidemark.sinks.table import Table
from tidemark.sources.ad_pages import make_page_spend_transform
from tidemark.sources.feeds import AD_REPORT
from tidemark.sources.pages import parse_pages, make_page_parser, with_parsed_fields
from tidemark.sources.remote import Service, fetch
from tidemark.warehouse import Warehouse

log = logging.getLogger(__name__)

#: Adds the response ``body`` and ``error`` to each page request. A request has
#: ``run_date``, ``report_date``, ``stage``, ``page_no``, ``page_size`` and ``offset``, and the
#: comma-separated ``group_by`` and ``campaign_ids``; a null ``campaign_ids`` means all campaigns.
ReportSource = Callable[[DataFrame], DataFrame]

CAMPAIGNS, DETAIL = "campaigns", "detail"

_PAGES_SCHEMA = """
    run_date DATE, report_date DATE, stage STRING, page_no INT, page_size INT, campaign_ids STRING,
    attempt INT, state STRING, body STRING, error STRING, row_count INT, money DECIMAL(28,4),
    total_money DECIMAL(28,4)
"""
_PAGE_KEY = ["report_date", "page_no"]
# These reports contain sums, which may need more precision than a single row's amount.
_AD_REPORT_FOR_SUMS = replace(
    AD_REPORT,
    fields={**AD_REPORT.fields, "money": partial(read_money, kind=MONEY_SUM_TYPE)},
)


@dataclass(frozen=True)
class _FetchPolicy:
    page_size: int
    attempts: int
    wait_seconds: float
    max_ahead: int


@dataclass
class _PaginationState:
    """Pagination progress for one report. Without a ``threshold``, every page is fetched."""

    threshold: Fraction | None
    manners: _FetchPolicy
    pages: int = 0
    spent: Fraction = Fraction(0)
    total: Fraction = Fraction(0)
    certain: int = 1
    has_failed: bool = False

    def wanted(self) -> list[int]:
        """Return the next page numbers to fetch, none of which can be past the stopping point."""
        return list(range(self.pages + 1, self.pages + 1 + self.certain))

    def take(self, page: Row | None) -> None:
        """Update the state with the next page, which is None if its fetch failed."""
        if not self.certain:
            return
        self.certain, self.has_failed = 0, page is None
        if self.has_failed:
            return
        self.pages, self.spent = self.pages + 1, self.spent + Fraction(page.money)
        self.total = self.total or Fraction(page.total_money or 0)
        remaining_spend = (
            1 if self.threshold is None else self.threshold
        ) * self.total - self.spent
        is_covered = (page.first_money or 0) <= 0 or (
            self.total != 0 and remaining_spend <= 0
        )
        if page.has_next and not (is_covered and self.threshold is not None):
            # Rows are sorted by descending spend, which bounds the spend of any later page.
            max_page_spend = Fraction(page.last_money or 0) * self.manners.page_size
            min_pages = (
                math.ceil(remaining_spend / max_page_spend) if max_page_spend > 0 else 1
            )
            self.certain = min(max(min_pages, 1), self.manners.max_ahead)


def ad_pages_table(warehouse: Warehouse) -> Table:
    """Return the table of pages fetched by :func:`download_ad_report`, with their body and spend.

    All pages of a report are requested with the same ``campaign_ids``, stored only on page 1.
    """
    sort_cols = ["report_date", "stage", "page_no"]
    return warehouse.per_run("fetched/ad_report_pages", _PAGES_SCHEMA, order=sort_cols)


def _with_page_spend(source: ReportSource) -> ReportSource:
    """Wrap ``source`` to parse each page and replace its records with spend statistics."""
    parse = make_page_parser([AD_REPORT])
    add_spend = make_page_spend_transform(_AD_REPORT_FOR_SUMS.fields["money"])

    def fetch_with_spend(requests: DataFrame) -> DataFrame:
        # Avoid repeating the IDs on every page: both the list and the page count grow with the report.
        pages = (
            source(requests)
            .drop("campaign_ids")
            .withColumn("feed", lit(AD_REPORT.name))
        )
        return add_spend(parse(pages)).drop("records")

    return fetch_with_spend


def _fetch_pages(
    reports: DataFrame,
    page_keys: list[tuple[date, int]],
    source: ReportSource,
    attempt: int,
) -> DataFrame:
    """Make one fetch attempt for each (report date, page number) in ``page_keys``."""
    by_date = {
        str(day): [page for _, page in group]
        for day, group in groupby(page_keys, itemgetter(0))
    }
    page_map = from_json(lit(json.dumps(by_date)), "map<string, array<int>>")
    page_numbers = try_element_at(page_map, col("report_date").cast("string"))
    offset = (col("page_no") - 1).cast("bigint") * col("page_size")
    requests = reports.withColumn("page_no", explode(page_numbers)).withColumn(
        "offset", offset
    )
    return reliable_checkpoint(source(requests).withColumn("attempt", lit(attempt)))


def _paginate_reports(
    reports: DataFrame,
    source: ReportSource,
    policy: _FetchPolicy,
    threshold: Fraction | None,
) -> tuple[list[DataFrame], set[date]]:
    """Paginate one report per date; return all fetch attempts and the dates with a failed page.

    Only a few statistics per page are collected to the driver, never the response bodies.
    """
    days = [day for (day,) in reports.select("report_date").collect()]
    states = {day: _PaginationState(threshold, policy) for day in days}
    attempts = []
    stat_cols = ("has_next", "money", "first_money", "last_money", "total_money")
    while batch := [
        (day, page_no) for day, state in states.items() for page_no in state.wanted()
    ]:
        received = {}
        for attempt in range(1, policy.attempts + 1):
            if pending := [page for page in batch if page not in received]:
                time.sleep(policy.wait_seconds * (attempt - 1))
                attempts.append(_fetch_pages(reports, pending, source, attempt))
                ok_pages = (
                    attempts[-1]
                    .filter(col("state") == "ok")
                    .select(*_PAGE_KEY, *stat_cols)
                )
                received |= {
                    (page.report_date, page.page_no): page
                    for page in ok_pages.collect()
                }
        for day, page_no in batch:
            states[day].take(received.get((day, page_no)))
    return attempts, {day for day, state in states.items() if state.has_failed}


def _parse_ad_pages(pages: DataFrame) -> DataFrame:
    raw_pages = pages.select(
        *_PAGE_KEY, "page_size", "body", "error", lit(AD_REPORT.name).alias("feed")
    )
    return parse_pages(raw_pages, [AD_REPORT])


def _extract_report_rows(pages: DataFrame) -> DataFrame:
    records = _parse_ad_pages(pages).select(
        "report_date", explode("records").alias("record")
    )
    rows = with_parsed_fields(records, "record", _AD_REPORT_FOR_SUMS)
    return rows.withColumn("campaign_id", campaign_id("campaign"))


def _select_campaign_ids(pages: DataFrame, keyword: str) -> DataFrame:
    """Return each date's matching ``campaign_ids`` as the comma-separated list a request needs."""
    matching = _extract_report_rows(pages).filter(
        has_keyword("campaign", keyword) & isnotnull("campaign_id")
    )
    id_list = array_join(sort_array(collect_set("campaign_id")), ",")
    return reliable_checkpoint(
        matching.groupBy("report_date").agg(id_list.alias("campaign_ids"))
    )


def download_ad_report(
    source: ReportSource,
    warehouse: Warehouse,
    run_date: DateLike,
    *,
    keyword: str,
    threshold: float = 0.99,
    page_size: int = 100,
    attempts: int = 3,
    wait_seconds: float = 10.0,
    max_ahead: int = 256,
) -> DataFrame:
    """Fetch yesterday's report for campaigns whose name has ``keyword``; return the run's pages.

    Detail pagination stops at the first page that is not full, starts with a row that has no spend,
    or brings cumulative spend to ``threshold`` of the report total. No later page is requested:
    each batch includes only the pages certain to be needed for the remaining spend, up to
    ``max_ahead`` per date.

    Each page is tried up to ``attempts`` times. If it still fails, it is stored with its error and
    its date stays incomplete. A rerun with the same options fetches only the incomplete dates. Each
    run backfills the preceding two weeks until one run has completed all its dates.
    """
    table, run_date = ad_pages_table(warehouse), as_date(run_date)
    state = table.state()
    options = [keyword, threshold, page_size]
    is_first_run = run_date <= as_date(state.get("first_run", run_date))
    days = {
        run_date - timedelta(offset + 1)
        for offset in range(AD_HISTORY_DAYS if is_first_run else 1)
    }
    run_state = state.get(f"run:{run_date}", {})
    already_complete = (
        set(map(as_date, run_state["complete"]))
        if run_state.get("options") == options
        else set()
    )
    source = _with_page_spend(source)
    policy = _FetchPolicy(page_size, attempts, wait_seconds, max_ahead)

    def build_requests(dates: DataFrame, stage: str, *group_by: str) -> DataFrame:
        params = {
            "stage": stage,
            "group_by": ",".join(group_by),
            "page_size": page_size,
        }
        constants = {name: lit(value) for name, value in params.items()}
        return dates.withColumns({"run_date": date_literal(run_date), **constants})

    pending_date = explode(
        lit(sorted(map(str, days - already_complete))).cast("array<date>")
    ).alias("report_date")
    all_campaigns = lit(None).cast("string").alias("campaign_ids")
    dates = warehouse.spark.range(1, numPartitions=1).select(
        pending_date, all_campaigns
    )
    campaign_batches, failed = _paginate_reports(
        build_requests(dates, CAMPAIGNS, "campaign"), source, policy, None
    )
    if not campaign_batches:
        return table.read(partitions_for_dates([run_date]))
    campaign_pages = concat_batches(*campaign_batches).filter(
        ~col("report_date").isin(*failed)
    )
    detail_requests = build_requests(
        _select_campaign_ids(campaign_pages, keyword), DETAIL, *PLACEMENT_KEY
    )
    detail_batches, detail_failed = _paginate_reports(
        detail_requests, source, policy, Fraction(str(threshold))
    )
    failed |= detail_failed

    stored = table.read(partitions_for_dates([run_date]))
    all_attempts = concat_batches(*campaign_batches, *detail_batches).withColumnRenamed(
        "record_count", "row_count"
    )
    key = [*_PAGE_KEY, "stage"]
    pages = latest_by_key(
        all_attempts.select(*stored.drop("campaign_ids").columns), key, ["attempt"]
    )
    requested_ids = detail_requests.withColumn("page_no", lit(1)).select(
        *key, "campaign_ids"
    )
    pages = join_per_date(pages, requested_ids, key, "left")
    complete = sorted(map(str, (days | already_complete) - failed))
    progress = {f"run:{run_date}": {"options": options, "complete": complete}}
    if failed:
        log.warning(
            "The ad run of %s lacks %s.", run_date, ", ".join(sorted(map(str, failed)))
        )
    elif is_first_run:
        progress["first_run"] = str(run_date)
    retained_pages = stored.filter(col("report_date").isin(*already_complete))
    replace_days(table, pages.unionByName(retained_pages), [run_date], progress)
    return table.read(partitions_for_dates([run_date]))


def fetch_ad_report(
    warehouse: Warehouse,
    service: Service,
    run_date: DateLike,
    *,
    keyword: str,
    threshold: float = 0.99,
    page_size: int = 100,
) -> DataFrame:
    """Download the ad report from ``service``, whose templates may reference request columns."""

    def fetch_responses(requests: DataFrame) -> DataFrame:
        ids = requests.select("report_date", "campaign_ids").distinct()
        return fetch(
            requests.drop("campaign_ids"), replace(service, attempts=1), shared=ids
        )

    options = {"keyword": keyword, "threshold": threshold, "page_size": page_size}
    retry_options = {"attempts": service.attempts, "wait_seconds": service.wait_seconds}
    return download_ad_report(
        fetch_responses, warehouse, run_date, **options, **retry_options
    ).drop("body")


def downloaded_ad_rows(warehouse: Warehouse, run_date: DateLike) -> DataFrame:
    """Return the normalized detail rows and the provider's total for each date a run completed."""
    table = ad_pages_table(warehouse)
    run_date = as_date(run_date)
    complete = table.state().get(f"run:{run_date}", {}).get("complete", [])
    is_complete_detail = (col("stage") == DETAIL) & col("report_date").isin(
        *map(as_date, complete)
    )
    detail = table.read(partitions_for_dates([run_date])).filter(is_complete_detail)
    columns = ("report_date", *NAME_COLUMNS, *METRIC_COLUMNS)
    raw_totals = _parse_ad_pages(detail.filter(col("page_no") == 1)).select(
        "report_date", "totals"
    )
    totals = as_total_rows(
        with_parsed_fields(raw_totals, "totals", _AD_REPORT_FOR_SUMS).dropna(
            subset="money"
        ),
        NAME_COLUMNS,
    )
    return _extract_report_rows(detail).select(*columns).union(totals.select(*columns))
