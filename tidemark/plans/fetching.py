"""Ingestion jobs that fetch from the feeds and land the raw responses."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
)

from tidemark.functions.clock import DateLike, date_literal
from tidemark.functions.resolutions import resolution_label, resolution_minutes
from tidemark.operators.futures import BASE_STOCK, plan_requests
from tidemark.operators.joins import join_summary
from tidemark.operators.keyed import SymbolFilter, concat_batches, filter_symbols
from tidemark.operators.requests import request_windows
from tidemark.operators.runs import RunDates, select_runs
from tidemark.plans.price_retry import failed_entries
from tidemark.session import cached, reliable_checkpoint
from tidemark.sinks.layout import by_day, by_value
from tidemark.sinks.loading import write_report
from tidemark.sinks.table import Table
from tidemark.sources.feeds import FEEDS
from tidemark.sources.landing import SCHEMAS, table_exists, filter_by_feed, read_table
from tidemark.sources.pages import (
    REQUEST_KEY,
    get_latest_page_attempts,
    parse_pages,
    get_request_key,
)
from tidemark.sources.paging import pages_reached, summarize_request_outcomes
from tidemark.sources.remote import Service, fetch
from tidemark.sources.responses import EVENTS, PRICES
from tidemark.warehouse import Warehouse

#: Takes requests and returns their page attempts, at least through each request's final page.
PageSource = Callable[[DataFrame], DataFrame]

# Offset added to fetched response ids when they are combined with a landing folder's responses.
_FETCHED_ID_OFFSET = 1 << 62

# Fetched pages also record the date window they were requested for.
_WINDOW_SCHEMA = "window_no INT, start_date DATE, end_date DATE"
_SERIES = [*REQUEST_KEY, "window_no"]


def landing_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table of fetched ``market_responses`` or ``report_pages`` that load jobs read."""
    schema = (
        f"{SCHEMAS[name]}, {_WINDOW_SCHEMA}"
        if name == "report_pages"
        else SCHEMAS[name]
    )
    return warehouse.per_run(f"fetched/{name}", schema)


def with_offset_ids(fetched: DataFrame) -> DataFrame:
    """Offset fetched response ids so they exceed all ids in the landing folder."""
    id_column = fetched.columns[0]
    return fetched.withColumn(id_column, col(id_column) + _FETCHED_ID_OFFSET)


def _with_default_window(df: DataFrame) -> DataFrame:
    """Default a missing or null ``window_no`` to 1 on requests or pages."""
    window_no = col("window_no") if "window_no" in df.columns else lit(None)
    return df.withColumn("window_no", coalesce(window_no, lit(1)))


def read_landed_and_fetched(landing: str, warehouse: Warehouse, name: str) -> DataFrame:
    """Union a raw table from the ``landing`` folder with the rows fetched into the warehouse.

    If both contain a response to the same request, the fetched one counts as the later attempt.
    """
    table = landing_table(warehouse, name)
    if not table.exists():
        return read_table(warehouse.spark, landing, name)
    fetched = table.read()
    if not table_exists(warehouse.spark, landing, name):
        return fetched
    combined = concat_batches(
        read_table(warehouse.spark, landing, name), with_offset_ids(fetched)
    )
    return (
        _with_default_window(combined) if "window_no" in combined.columns else combined
    )


def _append_responses(responses: DataFrame, table: Table, id_column: str) -> DataFrame:
    """Append fetched responses, assigning ids that increase across batches and attempts."""
    first_id = table.state().get("next_id", 1)
    # Responses are checkpointed with each request's attempts adjacent, so these ids are stable.
    with_ids = responses.withColumn(id_column, monotonically_increasing_id() + first_id)
    (last_id,) = with_ids.agg(F.max(id_column)).first()
    if last_id is not None:
        table.append(with_ids, {"next_id": last_id + 1})
    return with_ids


def fetch_market_feed(
    listings: DataFrame,
    warehouse: Warehouse,
    service: Service,
    run_date: DateLike,
    *,
    feed: str = PRICES,
    resolution: str = "1m",
    back_days: int = 1,
    symbols: SymbolFilter = None,
) -> DataFrame:
    """Fetch prices or events for each listed symbol, then land and return every attempt.

    The service's templates may use any column of ``listings``, plus ``resolved_symbol``,
    ``resolution``, ``from_epoch`` and ``to_epoch``. Only stocks have events, and derivatives are
    requested by alias.
    """
    if feed not in (PRICES, EVENTS):
        raise ValueError(f"Unknown market feed {feed!r}; choose {PRICES} or {EVENTS}.")
    run_columns = {
        "feed": lit(feed),
        "run_date": date_literal(run_date),
        "back_days": lit(back_days),
        "resolution": lit(resolution_label(resolution_minutes(resolution))),
    }
    selected = filter_symbols(listings.withColumns(run_columns), symbols)
    if feed == EVENTS:
        selected = selected.filter(col("market_type") == BASE_STOCK)
    return _fetch_market_feed(selected, warehouse, service)


def fetch_failed_prices(
    listings: DataFrame,
    warehouse: Warehouse,
    service: Service,
    run_dates: RunDates = None,
    *,
    market_type: str = BASE_STOCK,
    base_resolution: str | Sequence[str] = "1m",
) -> DataFrame:
    """Refetch only the symbols that failed in staged price runs, and land every attempt."""
    failed, _ = failed_entries(warehouse, run_dates, market_type, base_resolution)
    retries = failed.select("run_date", "symbol", "resolution", "back_days").join(
        listings, "symbol"
    )
    return _fetch_market_feed(
        retries.withColumn("feed", lit(PRICES)), warehouse, service
    )


def _fetch_market_feed(
    listings: DataFrame, warehouse: Warehouse, service: Service
) -> DataFrame:
    requests = plan_requests(listings).filter(isnotnull("resolved_symbol"))
    table = landing_table(warehouse, "market_responses")
    return _append_responses(fetch(requests, service), table, "response_id").select(
        *table.read(()).columns
    )


def landed_page_source(pages: DataFrame) -> PageSource:
    """Create a page source that reads from previously landed pages."""

    def read_pages(requests: DataFrame) -> DataFrame:
        key = get_request_key(requests)
        return join_summary(
            _with_default_window(pages), requests.select(*key), key, "left_semi"
        )

    return read_pages


def remote_page_source(
    services: Mapping[str, Service],
    warehouse: Warehouse,
    *,
    page_size: int = 100,
    max_prefetch: int = 16,
    max_pages: int = 100_000,
) -> PageSource:
    """Create a page source that calls each feed's service and lands all attempts in ``warehouse``.

    All pending requests are paginated together in batches. The pages per request double with each
    batch, up to ``max_prefetch``, which parallelizes long requests across tasks at the cost of
    fetching a few pages past the end. Templates may use the requests' columns, ``page_no``,
    ``page_size`` and ``offset``. The job fails if a feed still has a next page after ``max_pages``.
    """
    table = landing_table(warehouse, "report_pages")

    def fetch_page_range(requests: DataFrame, start: int, end: int) -> DataFrame:
        paged = requests.withColumn("page_no", explode(sequence(lit(start), lit(end))))
        offset = (col("page_no") - 1).cast("bigint") * page_size
        paged = paged.withColumns({"page_size": lit(page_size), "offset": offset})
        responses = [
            _append_responses(
                fetch(filter_by_feed(paged, feed), service), table, "page_id"
            )
            for feed, service in services.items()
        ]
        return concat_batches(*responses)

    def fetch_pages(requests: DataFrame) -> DataFrame:
        first_id = table.state().get("next_id", 1)
        pending, start = _with_default_window(requests), 1
        while not pending.isEmpty():
            if start > max_pages:
                raise RuntimeError(
                    f"A feed still promises more after {max_pages} pages."
                )
            num_pages = min(start, max_prefetch)
            batch = parse_pages(
                get_latest_page_attempts(
                    fetch_page_range(pending, start, start + num_pages - 1)
                )
            )
            has_next_counts = batch.filter("has_next").groupBy(*_SERIES).count()
            unfinished = has_next_counts.filter(col("count") == num_pages)
            pending = reliable_checkpoint(
                pending.join(unfinished, _SERIES, "left_semi")
            )
            start += num_pages
        return table.read_like(requests).filter(col("page_id") >= first_id)

    return fetch_pages


def _parse_last_pages(pages: DataFrame) -> DataFrame:
    return (
        parse_pages(get_latest_page_attempts(pages))
        .drop("records", "totals")
        .filter(col("page_no") >= 1)
    )


def paginate_requests(
    requests: DataFrame, source: PageSource, warehouse: Warehouse
) -> DataFrame:
    """Paginate each request to its last page, store the pages reached, and return the outcomes.

    A request is keyed by ``feed``, ``account_id`` and ``run_date``, plus ``window_no`` if a run has
    several windows. Only pages previously stored for the same request are replaced.
    """
    layout = {
        "split": [by_value("feed"), by_day("run_date")],
        "order": ["account_id", "page_no"],
    }
    table = warehouse.table("pages_reached", **layout)
    key = get_request_key(requests)
    partitions = table.parts_of(requests)
    requested = requests.select(*key)
    with cached(_parse_last_pages(_with_default_window(source(requests)))) as pages:
        reached = pages_reached(pages, col("has_next"))
        if table.exists():
            retained = _with_default_window(table.read(partitions)).join(
                requested, key, "left_anti"
            )
            reached = concat_batches(reached, retained)
        table.replace(partitions, reached)
    return summarize_request_outcomes(
        requests, table.read(partitions).join(requested, key, "left_semi")
    )


def _completed_requests(outcomes: DataFrame) -> DataFrame:
    """Return the requests for which pagination completed in every window."""
    all_complete = bool_and(col("outcome") == "complete").alias("_is_whole")
    return (
        outcomes.groupBy(*REQUEST_KEY)
        .agg(all_complete)
        .filter("_is_whole")
        .drop("_is_whole")
    )


def plan_marketing_requests(
    pages: DataFrame, warehouse: Warehouse, run_dates: RunDates = None
) -> DataFrame:
    """Store and return the date windows for the landed requests of the selected runs.

    An account's history counts as downloaded once an earlier request has been fully paginated.
    """
    landed, days = select_runs(pages, run_dates)
    earlier_pages = pages.filter(
        col("run_date") < date_literal(max(days, default=date.min))
    )
    with cached(_parse_last_pages(earlier_pages).drop("body")) as parsed:
        outcomes = summarize_request_outcomes(
            parsed, pages_reached(parsed, col("has_next"))
        )
        windows = request_windows(
            landed.select(*REQUEST_KEY).distinct(), _completed_requests(outcomes)
        )
        return write_report(warehouse.per_run("reports/request_windows"), windows, days)


def fetch_report_pages(
    warehouse: Warehouse,
    service: Service,
    run_date: DateLike,
    *,
    feed: str,
    accounts: Sequence[int],
    page_size: int = 100,
) -> DataFrame:
    """Fetch and land all pages of a marketing feed for ``accounts``; return the request outcomes.

    The service's templates may use the ``start_date`` and ``end_date`` of :func:`request_windows`.
    Each page is stored under the run date, with its window. An account's history counts as
    downloaded once all windows of a single run have been fully paginated.
    """
    feed_names = [spec.name for spec in FEEDS]
    if feed not in feed_names:
        raise ValueError(
            f"Unknown marketing feed {feed!r}; choose from {', '.join(feed_names)}."
        )
    requests = warehouse.spark.range(1).select(
        lit(feed).alias("feed"),
        explode(lit(sorted(set(accounts))).cast("array<bigint>")).alias("account_id"),
        date_literal(run_date).alias("run_date"),
    )
    history = warehouse.table(
        "state/downloads", "feed STRING, account_id BIGINT, run_date DATE"
    )
    windows = request_windows(requests, history.read())
    source = remote_page_source({feed: service}, warehouse, page_size=page_size)
    outcomes = paginate_requests(windows, source, warehouse)

    completed = _completed_requests(outcomes).unionByName(history.read())
    history.overwrite(
        completed.groupBy("feed", "account_id").agg(F.min("run_date").alias("run_date"))
    )
    return outcomes
