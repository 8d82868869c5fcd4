"""Staging area between download and load, holding CSV records and a JSON manifest per run.

All symbols in a run share its files, since one file per symbol would create millions of small
files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from tidemark.functions.clock import DateLike, as_date, date_literal
from tidemark.operators.joins import join_per_date
from tidemark.operators.keyed import SymbolFilter
from tidemark.sinks.layout import CSV, GZIPPED_CSV, JSON_LINES, WriteDistribution
from tidemark.sinks.loading import (
    partitions_for_dates,
    replace_days,
    drop_expired_partitions,
    union_other_symbols,
)
from tidemark.warehouse import Warehouse

PRICE_RECORDS_SCHEMA = """
    symbol STRING, timestamp BIGINT, datetime TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE,
    close DOUBLE, volume DOUBLE, date DATE
"""
EVENT_RECORDS_SCHEMA = (
    "symbol STRING, timestamp BIGINT, datetime TIMESTAMP_NTZ, event STRING"
)

# One row per requested symbol. The last three columns are run-level totals.
MANIFEST_SCHEMA = """
    run_date DATE, symbol STRING, staged_symbol STRING, resolution STRING, back_days INT,
    status STRING, record_count BIGINT, file_path STRING, error STRING, retried BOOLEAN,
    total_symbols BIGINT, success_count BIGINT, failed_count BIGINT
"""


class StagingArea:
    """Storage for one job's staged runs, whose records have the given ``schema``.

    With ``compress``, records are written as ``.csv.gz``. Reads always support both formats.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, compress: bool = False
    ):
        self._schema = schema
        file_format = GZIPPED_CSV if compress else CSV
        layout = {
            "order": ["symbol", "position"],
            "file_format": file_format,
            "spread": WriteDistribution.AS_IS,
        }
        self.records = warehouse.per_run(f"staging/{name}/records", schema, **layout)
        self.manifest = warehouse.per_run(
            f"staging/{name}/manifest",
            MANIFEST_SCHEMA,
            order=["symbol"],
            file_format=JSON_LINES,
        )

    def stage(
        self,
        run_dates: Sequence[date],
        entries: DataFrame,
        records: DataFrame,
        symbols: SymbolFilter = None,
        is_retry: bool = False,
    ) -> None:
        """Stage the runs, overwriting previous versions; with ``symbols``, overwrite only those.

        Entries with an ``error`` are marked as failed. Each symbol's records are written in
        ``position`` order. The manifest is written last and stores the file paths, so a load never
        reads one version's manifest with another version's records.
        """
        existing_folders = set(self.records.folders())
        self.records.replace(
            partitions_for_dates(run_dates) if symbols is None else (), records
        )
        is_failed = isnotnull("error")
        manifest_rows = entries.select(
            *(
                "run_date",
                "symbol",
                "staged_symbol",
                "resolution",
                "back_days",
                "error",
            ),
            when(is_failed, "failed").otherwise("success").alias("status"),
            when(is_failed, 0).otherwise(col("record_count")).alias("record_count"),
            when(~is_failed, self._new_folder(run_dates, existing_folders)).alias(
                "file_path"
            ),
            lit(is_retry).alias("retried"),
        )
        manifest_rows = union_other_symbols(
            self.manifest, manifest_rows, run_dates, symbols
        )
        totals = manifest_rows.groupBy("run_date").agg(
            count("*").alias("total_symbols"),
            count_if(~is_failed).alias("success_count"),
            count_if(is_failed).alias("failed_count"),
        )
        replace_days(
            self.manifest, join_per_date(manifest_rows, totals, ["run_date"]), run_dates
        )

    def _new_folder(
        self, run_dates: Sequence[date], existing_folders: set[str]
    ) -> Column:
        folder_exprs = [
            when(col("run_date") == date_literal(run_date), folder)
            for run_date in run_dates
            for folder in set(self.records.folders(partitions_for_dates([run_date])))
            - existing_folders
        ]
        # Fall back to the table path: a run with only empty responses has no folder of its own.
        return coalesce(*folder_exprs, lit(self.records.path))

    def run_dates(self) -> list[date]:
        """Return the sorted run dates that have a manifest."""
        return sorted(as_date(run_date) for (run_date,) in self.manifest.parts())

    def read_manifest(self, run_dates: Sequence[date]) -> DataFrame:
        """Read the manifest entries for ``run_dates``, skipping runs that are not staged."""
        return self.manifest.read(partitions_for_dates(run_dates))

    def read_records(self, manifest: DataFrame) -> DataFrame:
        """Read the records referenced by ``manifest``, each with its entry and ``position``.

        Stale records left in an older folder after a rerun of their symbol are skipped.
        """
        non_empty_entries = manifest.filter(col("record_count") > 0)
        folders = [
            row.file_path
            for row in non_empty_entries.select("file_path").distinct().collect()
        ]
        records = CSV.read(manifest.sparkSession, self._schema, folders)
        file_path = col("_metadata.file_path") if folders else lit("")
        # This preserves write order: a single task wrote each symbol's records to numbered files,
        # and each file is read sequentially.
        position = struct(
            substring_index(file_path, "/", -1), monotonically_increasing_id()
        )
        keyed_records = records.withColumns(
            {
                "staged_symbol": coalesce("symbol", lit("")),
                "_folder": substring_index(substring_index(file_path, "/", -3), "/", 2),
                "position": position,
            }
        )
        keyed_entries = non_empty_entries.withColumn(
            "_folder", substring_index("file_path", "/", -2)
        )
        return (
            keyed_records.drop("symbol")
            .join(keyed_entries, ["staged_symbol", "_folder"])
            .drop("_folder")
        )

    def retain(self, current_date: DateLike, keep_days: int) -> None:
        """Drop runs older than the ``keep_days`` retention window ending at ``current_date``."""
        drop_expired_partitions(self.manifest, current_date, keep_days)
        drop_expired_partitions(self.records, current_date, keep_days)


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Prepare a manifest for loading by flagging entries that have records as ``loadable``."""
    return manifest.withColumn("loadable", col("record_count") > 0)
