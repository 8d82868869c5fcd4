"""Key-based table writes, each applied in a single commit.

Only affected partitions are rewritten. An upsert into a :class:`MergeOnReadTable` rewrites none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

from tidemark.functions.clock import DateLike, as_date, date_literal
from tidemark.operators import keyed
from tidemark.session import cached, reliable_checkpoint
from tidemark.sinks.key_filters import KeyFilters
from tidemark.sinks.keyed_table import MergeOnReadTable
from tidemark.sinks.table import Partition, State, Table

WRITE_MODES = ("insert", "upsert", "merge")

_MAX_BROADCAST_SLICES = 1_000_000

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class UpsertReport:
    """An upsert's exported record count, and the table's ``rows`` with an ``action`` column."""

    exported_records: int
    rows: DataFrame = field(repr=False)


def resolve_write_operation(mode: str, keys: Sequence[str], rows: DataFrame) -> str:
    """Validate ``mode`` and ``keys`` and return the effective write operation.

    'upsert' and 'merge' have the same effect. Without keys, an upsert falls back to a plain insert
    and a merge raises an error.
    """
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}."
        )
    if not keys and mode != "merge":
        return "insert"
    keyed.check_keys(keys, rows)
    return mode


def merge_into(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: MergeFunction,
    state: State | None = None,
) -> None:
    """Overwrite the partitions containing the keys of ``rows`` with ``merge_fn(existing, rows)``.

    If partitions cannot be derived from ``keys``, they are looked up, and new keys cause no rewrite.
    """
    if not table.exists():
        table.overwrite(merge_fn(rows.filter(lit(False)), rows), state)
        return
    with cached(rows):
        partitions = table.parts_of(rows.select(*keys))
        if partitions is None and table.split:
            partitions = table.parts_of(_read_matching_rows(table, rows, keys))
        table.replace(partitions, merge_fn(table.read(partitions), rows), state)
    fold_crowded_parts(table)


def _read_matching_rows(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read existing rows that match a key in ``rows``, skipping files outside the key range."""
    low, high = rows.agg(F.min(keys[-1]), F.max(keys[-1])).first()
    existing_df = table.read()
    if isinstance(low, int):
        existing_df = existing_df.filter(col(keys[-1]).between(low, high))
    return existing_df.join(rows.select(*keys), list(keys), "left_semi")


def upsert_into(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    state: State | None = None,
) -> None:
    """Upsert ``rows``, whose keys must be unique. Keep existing rows with a higher ``version``."""
    keyed.check_keys(keys, rows)
    if isinstance(table, MergeOnReadTable):
        table.upsert(rows, keys, version, state)
        fold_crowded_parts(table.deltas)
    else:
        merge_into(
            table, rows, keys, partial(keyed.upsert, keys=keys, version=version), state
        )


def upsert_with_report(
    table: Table, rows: DataFrame, keys: Sequence[str]
) -> UpsertReport:
    """Run :func:`upsert_into` and report whether each row was inserted, updated or kept."""
    keyed.check_keys(keys, rows)
    rows = reliable_checkpoint(rows)
    existing_df = table.read() if table.exists() else rows.limit(0)
    upsert_into(table, rows, keys)
    existing_keys_df = existing_df.select(*keys, lit("updated").alias("action"))
    actions_df = (
        rows.select(*keys)
        .join(existing_keys_df, list(keys), "left")
        .fillna({"action": "inserted"})
    )
    result_df = (
        table.read().join(actions_df, list(keys), "left").fillna({"action": "kept"})
    )
    return UpsertReport(rows.count(), result_df)


def insert_missing_into(table: Table, rows: DataFrame, keys: Sequence[str]) -> int:
    """Append one row for each key not yet in the table and return the number inserted.

    Only files that may contain one of the keys, according to :class:`KeyFilters`, are read.
    """
    keyed.check_keys(keys, rows)
    if not table.exists():
        return table.append(keyed.missing_rows(rows.filter(lit(False)), rows, keys))
    pending_key_dfs = []
    if isinstance(table, MergeOnReadTable):
        table, pending_key_dfs = table.settled, [table.pending_keys(keys)]
    with cached(rows):
        existing_keys_df = keyed.concat_batches(
            KeyFilters(table, keys).possible_matches(rows), *pending_key_dfs
        )
        inserted_count = table.append(keyed.missing_rows(existing_keys_df, rows, keys))
    fold_crowded_parts(table)
    return inserted_count


def overwrite_runs(table: Table, rows: DataFrame, days: Sequence[date]) -> None:
    """Replace all rows whose ``run_date`` is in ``days`` with ``rows``, across all partitions."""
    if not table.exists() or "run_date" not in table.read(()).columns:
        table.append(rows)
        return
    in_run_dates = col("run_date").isin(*map(date_literal, days))
    partitions = table.parts_of(table.read().filter(in_run_dates))
    table.replace(
        partitions,
        keyed.concat_batches(
            keyed.delete_where(table.read(partitions), in_run_dates), rows
        ),
    )


def union_other_symbols(
    table: Table, rows: DataFrame, days: Iterable[date], symbols: keyed.SymbolFilter
) -> DataFrame:
    """Union ``rows`` from a rerun of ``symbols`` with other symbols' stored rows for ``days``."""
    if symbols is None or not table.exists():
        return rows
    other_symbols_df = keyed.exclude_symbols(
        table.read(partitions_for_dates(days)), symbols
    )
    return rows.unionByName(other_symbols_df.select(*rows.columns))


def overwrite_slices(
    table: Table, rows: DataFrame, slices_df: DataFrame, time_col: str
) -> None:
    """Overwrite each (``symbol``, ``day``) slice in ``slices_df`` with its data from ``rows``.

    The slices are broadcast when small enough, to avoid shuffling the existing rows.
    """
    if not table.parts():
        table.overwrite(rows)
        return
    partitions = table.parts_of(slices_df.select("symbol", col("day").alias(time_col)))
    if slices_df.count() <= _MAX_BROADCAST_SLICES:
        slices_df = broadcast(slices_df)
    table.replace(
        partitions,
        keyed.replace_slices(table.read(partitions), rows, slices_df, time_col),
    )


def replace_days(
    table: Table, rows: DataFrame, days: Iterable[date], state: State | None = None
) -> int:
    """Overwrite the daily partitions for ``days`` with ``rows`` and return the row count."""
    return table.replace(partitions_for_dates(days), rows, state)


def write_report(table: Table, report_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Write a report to the run date partitions for ``days`` and read it back."""
    replace_days(table, report_df, days)
    return table.read(partitions_for_dates(days))


def partitions_for_dates(days: Iterable[date]) -> set[Partition]:
    """Return the partitions for ``days`` in a table partitioned by day."""
    return {(day.isoformat(),) for day in days}


def delete_from(table: Table, condition: Column | str) -> int:
    """Delete the rows matching ``condition`` and return the number deleted."""
    condition = expr(condition) if isinstance(condition, str) else condition
    to_delete_df = table.read().filter(condition)
    count = to_delete_df.count()
    if count:
        partitions = table.parts_of(to_delete_df)
        table.replace(partitions, keyed.delete_where(table.read(partitions), condition))
    return count


def delete_dates_from(
    table: Table,
    dates: Iterable[DateLike | None],
    symbols: keyed.SymbolFilter = None,
    time_col: str = "bar_time",
) -> int:
    """Delete all rows for ``symbols`` on ``dates`` and return the number of valid dates."""
    dates = keyed.valid_dates(dates)
    if dates:
        exploded_dates = explode(array(*map(date_literal, dates)))
        partitions = table.parts_of(
            table.spark.range(1).select(exploded_dates.alias(time_col))
        )
        table.replace(
            partitions,
            keyed.delete_symbol_dates(table.read(partitions), dates, symbols, time_col),
        )
    return len(dates)


def compact(
    table: Table,
    keys: Sequence[str],
    version: Sequence[str],
    history_df: DataFrame | None = None,
) -> int:
    """Compact the table, keeping the row with the highest ``version`` per key in ``history_df``.

    ``history_df`` defaults to the table's contents. Returns the number of rows retained.
    """
    history_df = table.read() if history_df is None else history_df
    return table.overwrite(keyed.latest_by_key(history_df, keys, version))


def fold_crowded_parts(
    table: Table,
    max_folders: int = 64,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact partitions spanning more than ``max_folders`` folders, applying ``merge`` if given."""
    if fragmented_partitions := table.parts(max_folders + 1):
        df = table.read(fragmented_partitions)
        table.replace(fragmented_partitions, df if merge is None else merge(df))


def drop_expired_partitions(
    table: Table, current_date: DateLike, keep_days: int = 5
) -> set[Partition]:
    """Drop partitions older than the ``keep_days`` retention window ending on ``current_date``.

    Future and undated partitions are retained, and ``keep_days`` of 0 or less retains everything.
    Returns the dropped partitions; their files are then listed by :meth:`Table.obsolete_paths`.
    """
    if keep_days <= 0:
        return set()
    cutoff = as_date(current_date) - timedelta(days=keep_days - 1)
    expired = {p for p in table.parts() if p and _is_dated_before(p[-1], cutoff)}
    table.drop(expired)
    return expired


def _is_dated_before(value: str, cutoff: date) -> bool:
    return any(
        day.isoformat() == value and day < cutoff for day in keyed.valid_dates([value])
    )
