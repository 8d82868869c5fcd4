"""Stream feed responses from both landed files and the warehouse's raw fetch tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.keyed import concat_batches
from tidemark.plans.fetching import landing_table, with_offset_ids
from tidemark.streaming.batches import Batch, start_stream
from tidemark.streaming.commits import COMMIT_COLUMN, CommitSource
from tidemark.warehouse import Warehouse


def start_response_stream(
    name: str,
    landed_df: DataFrame,
    raw_table_name: str,
    predicate: Column,
    warehouse: Warehouse,
    process_batch: Callable[[Batch], None],
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_stream`, but read responses matching ``predicate`` from two sources.

    ``landed_df`` is a streaming DataFrame, and ``raw_table_name`` is the table that the fetch jobs
    append to. Each response is processed exactly once. One query consumes both sources, so its
    target tables have a single writer.
    """
    offsets_table = warehouse.table(f"checkpoints/{name}/fetched")
    source = CommitSource(landing_table(warehouse, raw_table_name), offsets_table)

    def process_with_fetched_rows(batch: Batch) -> None:
        fetched_df = (
            with_offset_ids(source.rows_of(batch))
            .filter(predicate)
            .select(*landed_df.columns)
        )
        process_batch(
            replace(
                batch,
                rows=batch.rows.filter(isnull(COMMIT_COLUMN))
                .drop(COMMIT_COLUMN)
                .union(fetched_df),
            )
        )

    combined_df = concat_batches(landed_df.filter(predicate), source.notices())
    return start_stream(
        name, combined_df, warehouse, process_with_fetched_rows, interval
    )
