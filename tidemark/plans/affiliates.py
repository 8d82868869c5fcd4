"""Affiliate jobs: load conversions, travel orders and payouts from landed pages into keyed tables.

Each job quarantines invalid pages and incomplete records, and returns the exported record count per
run. Rows are stored with their ``run_date``, so reloading an old run never overwrites a newer one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_date

from tidemark.functions.clock import DateLike, date_literal
from tidemark.functions.lookback import is_in_lookback_window
from tidemark.operators.joins import join_summary
from tidemark.operators.keyed import latest_by_key
from tidemark.operators.mapping import ColumnMapping, map_columns, map_records
from tidemark.operators.payouts import (
    ORDER_FIELDS,
    normalize_records,
    with_display_amounts,
)
from tidemark.operators.rejects import split_incomplete
from tidemark.operators.requests import FIRST_PAYOUT_DATE, LOOKBACK_DAYS
from tidemark.operators.runs import RunDates, select_runs
from tidemark.session import cached, run_in_parallel
from tidemark.sinks.loading import (
    insert_missing_into,
    replace_days,
    overwrite_runs,
    write_report,
    upsert_into,
    resolve_write_operation,
)
from tidemark.sinks.table import Table
from tidemark.sources.feeds import CONVERSIONS, ORDERS, PAYOUTS, Feed
from tidemark.sources.landing import filter_by_feed
from tidemark.sources.pages import (
    ARRIVAL_ORDER,
    get_invalid_pages,
    parse_latest_pages,
    explode_page_records,
)
from tidemark.warehouse import Warehouse

CONVERSION_KEY = ("account_id", "conversion_id")

ORDER_MAPPING: ColumnMapping = {
    "order_id": "orderId",
    "order_date": "orderDate",
    "order_status": "orderStatus",
    "product_name": "productName",
    "order_amount": "orderAmount",
    "settled_amount": "settledAmount",
    "commission": "commission",
    "currency": "currency",
}
PAYOUT_MAPPING: ColumnMapping = {
    "id": "id",
    **{name: name for name in ORDER_FIELDS},
    "updated_date": "fetched_at",
}


def conversions_table(warehouse: Warehouse) -> Table:
    """Return the target table of :func:`sync_conversions`."""
    return warehouse.keyed("conversions", CONVERSION_KEY, "converted_at")


def sync_conversions(
    pages: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    with_history: bool = True,
) -> DataFrame:
    """Backfill an account's full history on its first run; later runs load only the previous day.

    An account is marked as backfilled only after its rows are committed. If ``with_history`` is
    false, every account is treated as backfilled and the stored state is left unchanged.
    """
    accounts = warehouse.table(
        "state/conversion_accounts", "account_id BIGINT, first_run DATE"
    )
    with _open_feed_run(pages, CONVERSIONS, warehouse, run_dates) as run:
        ok_pages = run.pages.filter(col("state") == "ok")
        first_runs = (
            ok_pages.select("account_id", col("run_date").alias("first_run"))
            .unionByName(accounts.read())
            .groupBy("account_id")
            .agg(F.min("first_run").alias("first_run"))
        )
        records, should_load = run.records(), is_in_lookback_window(
            "converted_at", "run_date", days=0, lag=1
        )
        if with_history:
            records = join_summary(records, first_runs, ["account_id"])
            should_load |= col("run_date") == col("first_run")
        columns = ["account_id", *CONVERSIONS.fields]
        target = _WriteTarget(conversions_table(warehouse), CONVERSION_KEY, "upsert")
        project = partial(map_columns, targets=columns)
        report = run.load(
            records.filter(should_load), ["conversion_id"], project, target
        )
        if with_history:
            accounts.overwrite(first_runs)
    return report


def sync_orders(
    pages: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    mapping: ColumnMapping | None = ORDER_MAPPING,
    targets: Sequence[str] | None = None,
    keys: Sequence[str] = ("order_id",),
    mode: str = "upsert",
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Load travel orders into the ``orders`` table, looking back ``days`` from each run date."""

    def project(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        return map_records(rows, ORDERS.fields, mapping, targets, keep)

    target = _WriteTarget(warehouse.keyed("orders", keys, "run_date"), keys, mode)
    with _open_feed_run(pages, ORDERS, warehouse, run_dates) as run:
        records = run.records().filter(
            is_in_lookback_window("orderDate", "run_date", days)
        )
        return run.load(records, ["orderId"], project, target)


def sync_payouts(
    pages: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    mapping: ColumnMapping | None = PAYOUT_MAPPING,
    targets: Sequence[str] | None = None,
    keys: Sequence[str] = ("id",),
    mode: str = "upsert",
    days: int = LOOKBACK_DAYS,
    earliest: DateLike | None = FIRST_PAYOUT_DATE,
) -> DataFrame:
    """Load affiliate orders into the ledger, looking back ``days`` from the day before each run.

    In addition to any feed field, a mapping may reference ``id``, ``payout``, ``sale_text``,
    ``payout_text`` and the page's ``fetched_at``.
    """

    def project(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        formatted = with_display_amounts(rows)
        derived_cols = formatted.drop("record", *PAYOUTS.fields).columns
        return map_records(
            formatted, PAYOUTS.fields, mapping, targets, keep, derived_cols
        )

    target = _WriteTarget(warehouse.ledger(), keys, mode)
    with _open_feed_run(pages, PAYOUTS, warehouse, run_dates) as run:
        records = run.records().filter(
            is_in_lookback_window("order_time", "run_date", days, 1, earliest)
        )
        return run.load(
            normalize_records(records), ["id", "sale_amount"], project, target
        )


@dataclass(frozen=True)
class _WriteTarget:
    """The target table, key columns and write mode for a feed's records."""

    table: Table
    keys: Sequence[str]
    mode: str

    def write(self, rows: DataFrame, days: Sequence[date]) -> DataFrame:
        """Write ``rows`` and return the ``run_date`` of each record counted as exported.

        Within a run, records are deduplicated by key, keeping the latest ``_arrival``. Across runs,
        an upsert uses the latest run, while an insert uses the earliest and skips existing keys.
        Without keys, an insert overwrites the rows previously written by the same runs.
        """
        operation = resolve_write_operation(self.mode, self.keys, rows)
        rows = rows.withColumn("run_date", col("_arrival.run_date"))
        if not self.keys:
            overwrite_runs(self.table, rows.drop("_arrival"), days)
            return rows.select("run_date")
        if operation != "insert":
            latest_rows = latest_by_key(rows, self.keys, ["_arrival"]).drop("_arrival")
            upsert_into(self.table, latest_rows, self.keys, version=["run_date"])
            return (
                rows.select("run_date", struct(*self.keys))
                .distinct()
                .select("run_date")
            )
        sort_cols = ["_earliness", "_arrival"]
        prioritized = rows.withColumn("_earliness", -unix_date("run_date"))
        first_run_rows = latest_by_key(prioritized, self.keys, sort_cols).drop(
            *sort_cols
        )
        insert_missing_into(self.table, first_run_rows, self.keys)
        stored = self.table.read().select("run_date")
        return stored.filter(col("run_date").isin(*map(date_literal, days)))


@dataclass(frozen=True)
class _FeedRun:
    """The parsed pages of one feed for the selected run dates."""

    feed: Feed
    pages: DataFrame
    warehouse: Warehouse
    days: Sequence[date]

    def records(self) -> DataFrame:
        return explode_page_records(self.pages, self.feed)

    def load(
        self,
        records: DataFrame,
        required: Sequence[str],
        project: Callable[..., DataFrame],
        target: _WriteTarget,
    ) -> DataFrame:
        """Write records with all ``required`` fields and a projected key; quarantine the rest."""
        raw_record = struct("page_id", col("record").alias("record_json"))
        lineage_cols = {"_arrival": struct(*ARRIVAL_ORDER), "_sent": raw_record}
        with cached(records):
            complete, incomplete = split_incomplete(
                records.withColumns(lineage_cols), required
            )
            projected = project(complete, keep=list(lineage_cols))
            resolve_write_operation(target.mode, target.keys, projected)
            valid_rows, missing_key_rows = split_incomplete(projected, target.keys)
            quarantine_cols = ("_arrival.*", "_sent.*", "reason")
            rejected = incomplete.select(*quarantine_cols).union(
                missing_key_rows.select(*quarantine_cols)
            )
            exported, *_ = run_in_parallel(
                self.warehouse.spark,
                partial(target.write, valid_rows.drop("_sent"), self.days),
                partial(self._quarantine, "pages", get_invalid_pages(self.pages)),
                partial(self._quarantine, "records", rejected),
            )
            reports = self.warehouse.per_run(f"reports/{self.feed.name}")
            return write_report(reports, self._count(exported), self.days)

    def _quarantine(self, kind: str, rows: DataFrame) -> None:
        replace_days(
            self.warehouse.per_run(f"quarantine/{self.feed.name}_{kind}"),
            rows,
            self.days,
        )

    def _count(self, exported: DataFrame) -> DataFrame:
        flagged = exported.withColumn("_exported", lit(True))
        all_runs = flagged.unionByName(
            self.pages.select("run_date"), allowMissingColumns=True
        )
        return all_runs.groupBy("run_date").agg(
            count("_exported").alias("exported_records")
        )


@contextmanager
def _open_feed_run(
    pages: DataFrame, feed: Feed, warehouse: Warehouse, run_dates: RunDates
) -> Iterator[_FeedRun]:
    raw_pages, days = select_runs(filter_by_feed(pages, feed.name), run_dates)
    with cached(parse_latest_pages(raw_pages, feed)) as parsed:
        yield _FeedRun(feed, parsed, warehouse, days)
