"""Tests for the ad report download, using a fake provider with a dummy URL and campaigns."""

import json
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import unquote

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from tests.support import rows_of
from tidemark.plans import ad_download
from tidemark.plans.ad_download import (
    ad_pages_table,
    downloaded_ad_rows,
    fetch_ad_report,
)
from tidemark.sources.remote import Service

REQUEST_TEMPLATE = "{report_date}|{group_by}|{campaign_ids}|{offset}"
CAMPAIGNS = [("5 brand", 900), ("7 PROMO", 95), ("promo without id", 9), ("8 promo", 5)]
DETAIL_ROWS = [("7 renamed", spend) for spend in (60, 30, 5, 4, 0.5, 0.3, 0.2)]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-3, 9), max_size=40), st.integers(1, 3), st.fractions(0, 1))
def test_prefetch_never_requests_pages_past_stop_condition(
    amounts, page_size, threshold
):
    amounts, total_spend = sorted(amounts, reverse=True), sum(amounts)
    pages = [
        amounts[offset : offset + page_size]
        for offset in range(0, len(amounts) + 1, page_size)
    ]
    stop_flags = (
        len(page) < page_size
        or page[0] <= 0
        or (total_spend != 0 and cumulative_spend >= threshold * total_spend)
        for page, cumulative_spend in zip(pages, accumulate(map(sum, pages)))
    )
    for spend_share, last_page in (
        (threshold, list(stop_flags).index(True) + 1),
        (None, len(pages)),
    ):
        state = ad_download._PaginationState(
            spend_share, ad_download._FetchPolicy(page_size, 1, 0, 8)
        )
        requested_pages = []
        while next_pages := state.wanted():
            requested_pages += next_pages
            for page in (pages[page_no - 1] for page_no in next_pages):
                spend_bounds = {
                    "first_money": max(page, default=0),
                    "last_money": min(page, default=0),
                }
                page_stats = {
                    "money": sum(page),
                    "total_money": total_spend,
                    **spend_bounds,
                }
                state.take(Row(has_next=len(page) == page_size, **page_stats))
        assert requested_pages == list(range(1, last_page + 1))


def make_fake_service(request_log, failure_counts):
    """Create a service that logs requests and rate-limits each ``failure_counts[form]`` times."""
    reports = {"campaign": CAMPAIGNS, "campaign,zone,geo": DETAIL_ROWS}

    def transport(url, encoded_form, headers):
        form = unquote(encoded_form)
        with Path(request_log).open("a") as log_file:
            log_file.write(f"{form}\n")
        if Path(request_log).read_text().splitlines().count(form) <= failure_counts.get(
            form, 0
        ):
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        day, group_by, _, offset = form.split("|")
        report = reports[group_by] if day >= "2026-06-20" else []
        rows = [
            {"campaign": name, "money": spend}
            for name, spend in report[int(offset) :][:2]
        ]
        total = {"money": round(sum(spend for _, spend in report), 4)}
        return json.dumps({"rows": rows, "countRows": len(rows), "total": total})

    return Service(
        "https://ads.invalid",
        REQUEST_TEMPLATE,
        connections=1,
        wait_seconds=0,
        transport=transport,
    )


def test_initial_backfill_resumes_and_later_runs_fetch_only_previous_day(
    warehouse, tmp_path
):
    request_log = tmp_path / "requests"
    table = ad_pages_table(warehouse)
    flaky_request, failing_request = (
        f"2026-06-{day}|campaign,zone,geo|7,8|2" for day in (21, 20)
    )

    def run_and_count_requests(run_date, failure_counts=()):
        request_log.write_text("")
        service = make_fake_service(request_log, dict(failure_counts))
        fetch_ad_report(warehouse, service, run_date, keyword="promo", page_size=2)
        return Counter(request_log.read_text().splitlines())

    def expected_requests(day):
        detail_requests = [f"{day}|campaign,zone,geo|7,8|{offset}" for offset in (0, 2)]
        return Counter(
            [*(f"{day}|campaign||{offset}" for offset in (0, 2, 4)), *detail_requests]
        )

    empty_day_requests = Counter(
        f"2026-06-{day:02d}|campaign||0" for day in range(8, 20)
    )
    assert run_and_count_requests(
        "2026-06-22", {flaky_request: 2, failing_request: 3}
    ) == (
        empty_day_requests
        + expected_requests("2026-06-20")
        + expected_requests("2026-06-21")
        + Counter({flaky_request: 2, failing_request: 2})
    )
    failed_pages = rows_of(
        table.read().filter("state <> 'ok'"), "report_date", "page_no", "error"
    )
    assert failed_pages == [("2026-06-20", 2, "HTTP 429: Too Many Requests")]
    assert "first_run" not in table.state()
    downloaded_df = downloaded_ad_rows(warehouse, "2026-06-22")
    assert set(rows_of(downloaded_df, "report_date")) == {("2026-06-21",)}

    assert run_and_count_requests("2026-06-22") == expected_requests("2026-06-20")
    first_run_rows = rows_of(table.read())
    assert len(first_run_rows) == 22 and table.state()["first_run"] == "2026-06-22"
    assert run_and_count_requests("2026-06-23") == expected_requests("2026-06-22")
    assert not run_and_count_requests("2026-06-22")
    assert rows_of(table.read().filter("run_date = '2026-06-22'")) == first_run_rows
    assert rows_of(
        downloaded_ad_rows(warehouse, "2026-06-23"), "campaign_id", "money"
    ) == [
        *(("7", spend) for spend in (4, 5, 30, 60)),
        ("Total", 100),
    ]


def test_campaign_ids_are_sent_in_every_detail_request_but_stored_once(
    warehouse, tmp_path
):
    request_log = tmp_path / "requests"
    service = make_fake_service(request_log, {})
    pages_df = fetch_ad_report(
        warehouse, service, "2026-06-21", keyword="promo", page_size=2
    )
    assert request_log.read_text().count("|campaign,zone,geo|7,8|") == 2
    detail_df = pages_df.filter("stage = 'detail'")
    assert rows_of(detail_df, "page_no", "campaign_ids") == [(1, "7,8"), (2, None)]
