"""Micro-batch processing with exactly-once table writes.

These jobs must accept arbitrarily late data, so a watermark cannot bound their state and Spark's
state store would grow indefinitely. Instead, state is stored in tables partitioned by date or key,
and each batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.sinks.loading import (
    MergeFunction,
    merge_into,
    fold_crowded_parts,
    upsert_into,
)
from tidemark.sinks.table import Table
from tidemark.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """A micro-batch with idempotent writes. Spark replays an unfinished batch after a restart.

    Each write commits the batch ID with its rows and is skipped if the table already has that ID.
    """

    stream: str
    number: int
    rows: DataFrame

    @property
    def _mark(self) -> dict[str, int]:
        return {f"batch:{self.stream}": self.number}

    def _is_in(self, table: Table) -> bool:
        return self._mark.items() <= table.state().items()

    def append(
        self,
        table: Table,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Idempotently append ``rows``, then compact fragmented partitions using ``merge``."""
        if not self._is_in(table):
            table.append(rows, self._mark)
            fold_crowded_parts(table, merge=merge)

    def combine(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str],
        merge_fn: MergeFunction,
    ) -> None:
        """Idempotently merge ``rows`` into the table.

        Partitions containing the incoming keys are overwritten with ``merge_fn(existing, rows)``.
        """
        if not self._is_in(table):
            merge_into(table, rows, keys, merge_fn, self._mark)

    def upsert(
        self, table: Table, rows: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Idempotently upsert ``rows``, preserving existing rows with a higher ``version``."""
        if not self._is_in(table):
            upsert_into(table, rows, keys, version, self._mark)


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, storing its checkpoint in the warehouse.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(Batch(name, batch_id, batch_df))
        )
        .option("checkpointLocation", warehouse.path(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )
