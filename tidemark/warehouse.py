"""Central catalog of warehouse table names, schemas and layouts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tidemark.functions.resolutions import MINUTES_PER_DAY, resolution_minutes
from tidemark.session import new_scratch_path
from tidemark.sinks.keyed_table import AutoDetectTable, MergeOnReadTable
from tidemark.sinks.layout import TEXT, WriteDistribution, by_day, by_month, by_year
from tidemark.sinks.table import Table

# ``run_date`` and ``job`` identify the run that loaded a row; they are null for imported history.
BARS_SCHEMA = """
    symbol STRING, bar_time TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
    volume DOUBLE, run_date DATE, job STRING
"""
EVENTS_SCHEMA = """
    symbol STRING, event_epoch BIGINT, event_time TIMESTAMP_NTZ, event_date DATE, event_text STRING
"""


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory.

    ``buckets`` is the number of partitions per year in the adjusted history, and the number of files
    per write and time partition in the bar histories. Set it before the first load so that each
    bucket fits comfortably in a single task.
    """

    spark: SparkSession
    root: str
    buckets: int = 8

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str | None = None, **layout: Any) -> Table:
        """Return a table by name. A full read of a Parquet table needs no schema or layout."""
        if schema is None and not layout:
            return AutoDetectTable(self.spark, self.path(name))
        return Table(self.spark, self.path(name), schema, **layout)

    def keyed(self, name: str, keys: Sequence[str], time_col: str) -> MergeOnReadTable:
        """Return a merge-on-read table, updated by key and partitioned by month of ``time_col``.

        Updates cluster in recent months, so compaction leaves older partitions untouched. Hash
        partitioning by key would spread even a few updates across all partitions.
        """
        return MergeOnReadTable(self.spark, self.path(name), keys, time_col)

    def per_run(self, name: str, schema: str | None = None, **layout: Any) -> Table:
        """Return a table partitioned by ``run_date``, where a rerun overwrites its own partition."""
        return self.table(name, schema, split=[by_day("run_date")], **layout)

    def bars(self, market: str, resolution: str) -> Table:
        """Return a market's bars table for ``resolution``.

        Intraday bars are partitioned by day, and daily or longer bars by year.
        """
        partition_by = (
            by_day if resolution_minutes(resolution) < MINUTES_PER_DAY else by_year
        )
        name = f"{market}_bars_{resolution.lower()}"
        return self.table(
            name,
            BARS_SCHEMA,
            split=[partition_by("bar_time")],
            order=["symbol", "bar_time"],
        )

    def events(self) -> Table:
        """Return the company events table, with one row per symbol and epoch second."""
        sort_cols = ["symbol", "event_epoch"]
        return self.table(
            "events", EVENTS_SCHEMA, split=[by_month("event_time")], order=sort_cols
        )

    def digests(self) -> Table:
        """Return the table of per-run event notifications.

        A notification's text is that run's files concatenated in filename order.
        """
        layout = {
            "order": ["symbol"],
            "file_format": TEXT,
            "spread": WriteDistribution.RANGED,
        }
        return self.per_run("digests", "paragraph STRING", **layout)

    def ledger(self) -> MergeOnReadTable:
        """Return the ledger of affiliate orders, with one row per ``id``."""
        return self.keyed("payout_ledger", ["id"], "order_time")
