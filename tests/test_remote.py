"""Tests for remote fetching and batch delivery, using stub transports and fake URLs and tokens."""

import json
import subprocess
import sys
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tests import builders as b
from tests.support import create_df, write_landing_table, rows_of
from tidemark.plans import fetching
from tidemark.plans.ads import ad_report_table, sync_ad_pages
from tidemark.session import register_pickle_by_value
from tidemark.sinks.batches import (
    DeliveryReport,
    FolderSender,
    HttpSender,
    send_batches,
)
from tidemark.sources.remote import Service, fetch
from tidemark.sources.responses import get_latest_responses

register_pickle_by_value(__name__)

REQUESTS_SCHEMA = "feed STRING, account_id BIGINT, run_date DATE"


def make_http_error(code):
    return HTTPError("https://feed.invalid/?token=made-up", code, "refused", None, None)


def names(spark, *values):
    return create_df(spark, "name STRING", [(value,) for value in values])


def test_http_client_fills_url_template_from_row(spark):
    text = 'a&b +"ệ" 100%'
    responses_df = fetch(
        names(spark, text), Service("data:text/plain;charset=utf-8,{name}")
    )
    assert rows_of(responses_df, "attempt", "body", "error") == [(1, text, None)]


def test_retries_only_transient_errors_and_isolates_failures(spark):
    status_codes = {"busy": [429, 502, 200], "gone": [404, 200], "down": []}

    def transport(url, form, headers):
        if not status_codes[form]:
            raise TimeoutError("token=made-up")
        if (status := status_codes[form].pop(0)) != 200:
            raise make_http_error(status)
        return "at last"

    service = Service(
        "https://feed.invalid", "{name}", wait_seconds=0, transport=transport
    )
    assert rows_of(
        fetch(names(spark, *status_codes), service), "name", "attempt", "body", "error"
    ) == [
        ("busy", 1, None, "HTTP 429: refused"),
        ("busy", 2, None, "HTTP 502: refused"),
        ("busy", 3, "at last", None),
        *(("down", attempt, None, "TimeoutError") for attempt in (1, 2, 3)),
        ("gone", 1, None, "HTTP 404: refused"),
    ]


def test_task_authenticates_once_and_refreshes_expired_token(spark):
    tokens = ["expired", "fresh"]

    def transport(url, form, headers):
        if headers["Authorization"] == "expired":
            raise make_http_error(401)
        return headers["Authorization"]

    service = Service(
        "https://feed.invalid",
        log_in=lambda: {"Authorization": tokens.pop(0)},
        connections=1,
        wait_seconds=0,
        transport=transport,
    )
    assert rows_of(fetch(names(spark, *"abc"), service), "body") == [
        (None,),
        *[("fresh",)] * 3,
    ]


def test_requests_respect_rate_limit(spark):
    service = Service("data:,{name}", connections=1, requests_per_second=20)
    times = [
        row.fetched_at for row in fetch(names(spark, *"abcdefghijk"), service).collect()
    ]
    assert (max(times) - min(times)).total_seconds() >= 0.4


def test_later_fetch_supersedes_earlier_market_responses(spark, warehouse):
    listings = [("AAA", "hose_stock", "base_stock")]
    listings += [
        (alias, "hnx_derivative", "derivative") for alias in ("VN30F1M", "VN30F9M")
    ]
    for template in ("data:,stale", "data:,{resolved_symbol}/{from_epoch}/{to_epoch}"):
        service = Service(template, connections=2)
        fetching.fetch_market_feed(
            create_df(spark, "listings", listings), warehouse, service, "2026-06-22"
        )

    landed_df = fetching.landing_table(warehouse, "market_responses").read()
    window = f"{b.epoch('2026-06-21 23:59:59')}/{b.epoch('2026-06-22 23:59:59')}"
    assert landed_df.select("response_id").distinct().count() == 4
    assert rows_of(get_latest_responses(landed_df), "symbol", "body") == [
        ("AAA", f"AAA/{window}"),
        ("VN30F1M", f"41I1G7000/{window}"),
    ]


def conversion_feed(url, form, headers):
    """Stub a paginated feed: account n has n single-record pages; account 5 fails on page 3."""
    query = {name: int(value) for name, value in parse_qsl(urlsplit(url).query)}
    if (query["account"], query["page"]) == (5, 3):
        raise make_http_error(403)
    next_page = query["page"] + 1 if query["page"] < query["account"] else None
    return json.dumps(
        {"status": "success", "data": {"data": [{}], "nextPage": next_page}}
    )


def make_conversion_source(warehouse, **options):
    url = "https://feed.invalid/?account={account_id}&page={page_no}"
    service = Service(url, connections=2, transport=conversion_feed)
    return fetching.remote_page_source({"conversions": service}, warehouse, **options)


def test_paginates_remote_requests_to_last_page(spark, warehouse):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("conversions", n, "2026-06-23") for n in (1, 4, 5)]
    )
    outcomes_df = fetching.paginate_requests(
        requests_df, make_conversion_source(warehouse), warehouse
    )
    assert rows_of(
        outcomes_df, "account_id", "outcome", "pages_read", "records_read"
    ) == [
        (1, "complete", 1, 1),
        (4, "complete", 4, 4),
        (5, "bad_page", 2, 2),
    ]
    assert warehouse.table("pages_reached").read().count() == 8


def test_paginating_one_account_preserves_pages_of_other_accounts(spark, warehouse):
    pages_df = create_df(
        spark,
        "report_pages",
        [b.make_conversions_page([], account_id=n) for n in (1, 2)],
    )
    for account_id in (1, 2, 2):
        request_df = create_df(
            spark, REQUESTS_SCHEMA, [("conversions", account_id, "2026-06-23")]
        )
        outcomes_df = fetching.paginate_requests(
            request_df, fetching.landed_page_source(pages_df), warehouse
        )
        assert rows_of(outcomes_df, "account_id") == [(account_id,)]
    assert rows_of(warehouse.table("pages_reached").read(), "account_id") == [
        (1,),
        (2,),
    ]


def test_requests_include_date_range_and_backfill_until_complete(warehouse, landing):
    def transport(url, form, headers):
        if form == "2 2026-06-10 2026-06-10":
            raise make_http_error(403)
        return json.dumps(
            {"rows": [], "countRows": 0, "total": {"money": 1}, "asked": form}
        )

    template = "{account_id} {start_date} {end_date}"
    service = Service(
        "https://feed.invalid", template, connections=1, transport=transport
    )
    window_counts = []
    for day in ("2026-06-22", "2026-06-23"):
        outcomes_df = fetching.fetch_report_pages(
            warehouse, service, day, feed="ad_report", accounts=[1, 2]
        )
        window_counts.append(rows_of(outcomes_df.groupBy("account_id").count()))
    assert window_counts == [[(1, 14), (2, 14)], [(1, 1), (2, 14)]]
    landed_df = (
        fetching.landing_table(warehouse, "report_pages")
        .read()
        .filter("account_id = 1")
    )
    days = [f"2026-06-{day_of_month:02d}" for day_of_month in range(8, 23)]
    expected_dates = [
        ("2026-06-22" if day < days[-1] else "2026-06-23", day) for day in days
    ]
    stored_rows = rows_of(landed_df, "run_date", "start_date", "body")
    assert [
        (run_date, day, json.loads(body)["asked"])
        for run_date, day, body in stored_rows
    ] == [(run_date, day, f"1 {day} {day}") for run_date, day in expected_dates]

    # Downstream jobs must distinguish the date windows without treating each as a separate run.
    pages_df = fetching.read_landed_and_fetched(landing, warehouse, "report_pages")
    requests_by_run = fetching.plan_marketing_requests(pages_df, warehouse).groupBy(
        "account_id", "run_date"
    )
    assert [count for *_, count in rows_of(requests_by_run.count())] == [14, 1, 14, 14]
    sync_ad_pages(pages_df, warehouse)
    totals_df = ad_report_table(warehouse).read().filter("account_id = 1")
    assert rows_of(totals_df, "run_date", "report_date") == expected_dates


def test_fetched_responses_are_unioned_with_landed_responses(spark, warehouse, landing):
    responses = [
        b.make_price_response(symbol, "landed", response_id=n)
        for n, symbol in enumerate("AB")
    ]
    write_landing_table(landing, "market_responses", responses)
    listings_df = create_df(spark, "listings", [("B", "hose_stock", "base_stock")])
    fetching.fetch_market_feed(
        listings_df, warehouse, Service("data:,fetched", connections=1), "2026-06-22"
    )
    combined_df = fetching.read_landed_and_fetched(
        landing, warehouse, "market_responses"
    )
    assert rows_of(get_latest_responses(combined_df), "symbol", "body") == [
        ("A", "landed"),
        ("B", "fetched"),
    ]


def test_pagination_fails_when_max_pages_is_exceeded(spark, warehouse):
    requests_df = create_df(
        spark, REQUESTS_SCHEMA, [("conversions", 10**9, "2026-06-23")]
    )
    with pytest.raises(RuntimeError, match="still promises more"):
        make_conversion_source(warehouse, max_pages=1)(requests_df)


def test_batches_are_size_limited_and_deterministic(spark, tmp_path):
    def deliver(folder_name, num_partitions):
        df = spark.range(2_500, numPartitions=num_partitions)
        report = send_batches(
            df, FolderSender(str(tmp_path / folder_name)), ["id"], connections=2
        )
        return report, {
            path.name: json.loads(path.read_text())
            for path in (tmp_path / folder_name).iterdir()
        }

    report, batches = deliver("first", 3)
    assert report == DeliveryReport(batches=4, records=2_500)
    assert all(1 <= len(batch) <= 1_000 for batch in batches.values())
    assert sorted(row["id"] for batch in batches.values() for row in batch) == list(
        range(2_500)
    )
    assert deliver("second", 7) == (report, batches)


def test_folder_sender_handles_path_that_looks_percent_encoded(spark, tmp_path):
    df = spark.range(3)
    sender = FolderSender(f"file:{tmp_path}/a b%41")
    send_batches(df, sender, ["id"], connections=1)
    assert rows_of(sender.read(spark, df.schema), "id") == rows_of(df)


def test_http_sender_posts_json_with_batch_id():
    calls = []
    sender = HttpSender(
        "https://table.invalid", {"Token": "made-up"}, lambda *args: calls.append(args)
    )
    sender("7", "[{}]")
    headers = {
        "Content-Type": "application/json",
        "X-Batch-Id": "7",
        "Token": "made-up",
    }
    assert calls == [("https://table.invalid", "[{}]", headers)]


@pytest.mark.parametrize("failures", [4, 5])
def test_batch_is_attempted_up_to_five_times(spark, tmp_path, failures):
    attempts_path = tmp_path / "attempts"

    def sender(batch_id, payload):
        with Path(attempts_path).open("a") as attempts_file:
            attempts_file.write("x")
        if attempts_path.stat().st_size <= failures:
            raise ConnectionError

    def send():
        return send_batches(
            spark.range(3), sender, ["id"], wait_seconds=0, connections=1
        )

    if failures < 5:
        assert send() == DeliveryReport(batches=1, records=3)
    else:
        with pytest.raises(PythonException, match="failed 5 times"):
            send()
    assert attempts_path.read_text() == "x" * 5


def test_task_objects_unpickle_without_library_installed(tmp_path):
    pickled = cloudpickle.dumps((FolderSender("/batches"), Service("data:,")))
    script = "import pickle, sys; sys.modules['tidemark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
