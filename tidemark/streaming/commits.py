"""Streaming source for an append-only table, using commit versions as offsets.

A file stream over the table's data directories would also pick up uncommitted writes. Instead, Spark
monitors only the small commit files, and each batch reads the directories added in its commit range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from tidemark.files import literal_path
from tidemark.sinks.table import Table
from tidemark.streaming.batches import Batch

#: Column that holds the commit version in a commit notification row.
COMMIT_COLUMN = "_commit"

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class CommitSource:
    """Assigns each commit of ``table`` to exactly one batch, up to ``per_batch`` commits at a time.

    A batch's commit range is saved to ``offsets_table`` before any rows are returned, so a batch
    replayed after a restart gets the same rows regardless of later commits or purges.
    """

    def __init__(self, table: Table, offsets_table: Table, per_batch: int = 64):
        self._table = table
        self._offsets = offsets_table
        self._per_batch = per_batch

    def notices(self) -> DataFrame:
        """Return a stream with one notification row per commit. The table need not exist yet."""
        options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
        reader = self._table.spark.readStream.options(
            maxFilesPerTrigger=self._per_batch, **options
        )
        files_df = reader.load(
            f"{literal_path(self._table.path)}/_commits/*",
            "binaryFile",
            _BINARY_FILE_SCHEMA,
        )
        return files_df.select(
            regexp_extract("path", r"(\d+)\.json$", 1).cast("long").alias(COMMIT_COLUMN)
        )

    def rows_of(self, batch: Batch) -> DataFrame:
        """Return rows committed after the previous end offset, through this batch's last commit."""
        offsets = self._offsets.state()
        if offsets.get("batch") != batch.number:
            start_offset = offsets.get("through", 0)
            offsets = {
                "batch": batch.number,
                "after": start_offset,
                "through": self._reach(batch, start_offset),
            }
            if offsets["through"] > start_offset:
                self._offsets.record(offsets)
        return self._table.read_at(
            self._table.added(offsets["after"], offsets["through"])
        )

    def _reach(self, batch: Batch, start_offset: int) -> int:
        if self._table.version() <= start_offset:
            return start_offset
        return max(start_offset, batch.rows.agg(F.max(COMMIT_COLUMN)).first()[0] or 0)
