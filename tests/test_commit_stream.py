"""Tests for exactly-once streaming of API responses fetched into the warehouse."""

from functools import partial

from tests import builders as b
from tests.support import create_df, write_landing_table, rows_of
from tidemark.plans import fetching
from tidemark.sources.landing import stream_table
from tidemark.sources.remote import Service
from tidemark.streaming import answers, market, marketing
from tidemark.streaming.commits import CommitSource


def page(number):
    return b.make_conversions_page([{"conversion_id": number}])


def ingest(warehouse, landing, **options):
    pages_df = stream_table(warehouse.spark, landing, "report_pages")
    return marketing.stream_conversion_pages(pages_df, warehouse, **options)


def get_ingested_ids(warehouse):
    conversions_df = marketing.landed_conversions_table(warehouse).read()
    return [
        conversion_id for (conversion_id,) in rows_of(conversions_df, "conversion_id")
    ]


def fetched(warehouse, *pages):
    table = fetching.landing_table(warehouse, "report_pages")
    table.append(create_df(warehouse.spark, "report_pages", pages))


def test_commits_are_ingested_exactly_once_despite_writer_or_stream_failure(
    warehouse, landing, stopping_at
):
    write_landing_table(landing, "report_pages", [page(1)])
    ingest(warehouse, landing).awaitTermination()
    fetched(warehouse, page(2), b.make_orders_page([]), b.page("conversions", "<html>"))
    with stopping_at("fetched/report_pages"):
        fetched(warehouse, page(99))
    write_landing_table(landing, "report_pages", [page(3)])
    with stopping_at("quarantine/streamed_conversion_pages"):
        ingest(warehouse, landing).awaitTermination()
    assert get_ingested_ids(warehouse) == [1, 2, 3]

    # The replayed micro-batch must not include commits made after its first attempt.
    fetched(warehouse, page(4))
    for _ in range(2):
        ingest(warehouse, landing).awaitTermination()
        assert get_ingested_ids(warehouse) == [1, 2, 3, 4]
    assert warehouse.table("quarantine/streamed_conversion_pages").read().count() == 1
    assert (
        warehouse.table("checkpoints/conversion_pages/fetched").state()["through"] == 2
    )


def test_stream_processes_backlog_in_bounded_batches_then_new_commits(
    warehouse, landing, monkeypatch
):
    monkeypatch.setattr(answers, "CommitSource", partial(CommitSource, per_batch=2))
    monkeypatch.setattr("tidemark.sinks.table._COMMITS_PER_SHELF", 2)
    for conversion_id in range(3):
        fetched(warehouse, page(conversion_id))
    query = ingest(warehouse, landing, interval="1 second")
    try:
        query.processAllAvailable()
        assert marketing.landed_conversions_table(warehouse).version() == 2
        fetched(warehouse, page(3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_ingested_ids(warehouse) == [0, 1, 2, 3]


def test_fetched_events_trigger_alerts(spark, warehouse, landing):
    listings_df = create_df(spark, "listings", [("AAA", "hose_stock", "base_stock")])
    service = Service('data:,[{{"time":{to_epoch},"text":"news"}}]', connections=1)
    fetching.fetch_market_feed(
        listings_df, warehouse, service, "2026-06-22", feed="events"
    )
    responses_df = stream_table(spark, landing, "market_responses")
    known_events_df = create_df(spark, "market_events", [])
    market.stream_event_alerts(
        responses_df, known_events_df, warehouse
    ).awaitTermination()
    assert rows_of(market.alert_outbox_table(warehouse).read(), "line") == [
        ("23:59: news",)
    ]
