"""Key-based deduplication, upserts and deletes, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from tidemark.functions.clock import DateLike, as_date, date_of
from tidemark.functions.columns import all_of, named, get_variant_columns

#: A list of symbols, or a DataFrame with a ``symbol`` column. None means all symbols.
#: If the DataFrame also has a ``run_date`` column, each symbol is selected for that run only.
SymbolFilter = DataFrame | Sequence[str] | None

_MAX_BROADCAST_RETRIES = 250_000


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order``; nulls sort lowest.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the
    shuffle. Ties are broken by the highest remaining column values, so retries are deterministic.
    """
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    values = {name: named(name) for name in (*order, *other_cols)}
    latest_row = F.max(struct(*values.values()))
    if variant_cols := get_variant_columns(rows):
        # VARIANT columns are not orderable, so compare their JSON representation.
        sort_keys = values | {name: to_json(values[name]) for name in variant_cols}
        latest_row = max_by(struct(*values.values()), struct(*sort_keys.values()))
    latest_df = rows.groupBy(*keys).agg(latest_row.alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(*map(named, rows.columns))


def last_attempts(rows: DataFrame, keys: Sequence[str], attempt_col: str) -> DataFrame:
    """Deduplicate large rows by ``keys``, keeping the highest of the unique ``attempt_col`` IDs.

    Retries are rare, so retried keys are found from the key and attempt columns alone. Unless there
    are too many to broadcast, their earlier attempts are dropped without shuffling the payload.
    """
    key_aliases = [f"_retried_{key}" for key in keys]
    attempts_df = rows.groupBy(*keys).agg(
        F.max(attempt_col).alias("_last"), count("*").alias("_tries")
    )
    retried_df = (
        attempts_df.filter(col("_tries") > 1)
        .select(*keys, "_last")
        .toDF(*key_aliases, "_last")
    )
    if retried_df.count() <= _MAX_BROADCAST_RETRIES:
        retried_df = broadcast(retried_df)
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, key_aliases)
    )
    return rows.join(
        retried_df, keys_match & (col(attempt_col) < col("_last")), "left_anti"
    )


def check_keys(keys: Sequence[str], *dfs: DataFrame) -> None:
    """Raise ``ValueError`` if ``keys`` is empty or a key is missing or ``VARIANT`` in any input."""
    if not keys:
        raise ValueError("A keyed write needs at least one key column.")
    for df in dfs:
        if missing_keys := [key for key in keys if key not in df.columns]:
            raise ValueError(
                f"Key columns {missing_keys} are not among the columns {df.columns}."
            )
        if variant_keys := [key for key in keys if key in get_variant_columns(df)]:
            raise ValueError(
                f"Key columns {variant_keys} need a type; give them one in the mapping."
            )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    action: str | None = None,
    version: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target``: update rows that match on ``keys`` and insert the rest.

    Source columns overwrite target values, even with null; other columns are unchanged. Null keys
    never match. Duplicate source keys fail the job because the result would be nondeterministic, so
    deduplicate with :func:`latest_by_key` first. If ``action`` is set, a column of that name records
    whether each row was 'updated', 'inserted' or 'kept'. A target row with a higher ``version`` is
    kept; missing version values sort lowest.
    """
    check_keys(keys, target, source)
    if not set(version) <= set(target.columns):
        target = concat_batches(target, source.filter(lit(False)))
    old_df = target.withColumn("_stored", lit(True)).alias("old")
    new_df = source.withColumn("_supplied", _assert_unique_key(keys)).alias("new")
    use_source, in_target = col("_supplied").isNotNull(), col("_stored").isNotNull()
    if version:
        new_version, old_version = (
            struct(*(f"{side}.`{v}`" for v in version)) for side in ("new", "old")
        )
        use_source &= new_version >= old_version

    def merge_column(name: str) -> Column:
        if name in keys or name not in source.columns or name not in target.columns:
            return col(f"`{name}`")
        return when(use_source, col(f"new.`{name}`")).otherwise(col(f"old.`{name}`"))

    column_names = dict.fromkeys([*target.columns, *source.columns])
    columns = [merge_column(name).alias(name) for name in column_names]
    if action is not None:
        merge_action = (
            when(~use_source, "kept").when(in_target, "updated").otherwise("inserted")
        )
        columns.append(merge_action.alias(action))
    return old_df.join(new_df, list(keys), "full").select(*columns)


def _assert_unique_key(keys: Sequence[str]) -> Column:
    # The window shares its shuffle and sort with the subsequent join, so it adds neither.
    is_duplicate = row_number().over(Window.partitionBy(*keys).orderBy(lit(1))) > 1
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    message = concat(lit("The source repeats the key "), to_json(struct(*keys)))
    return when(is_duplicate & keys_not_null, raise_error(message)).otherwise(True)


def with_checked_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a lazy check that fails the job on a null or duplicate key."""
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    null_key_error = raise_error(f"A row lacks its key {list(keys)}.")
    is_valid = when(keys_not_null, _assert_unique_key(keys)).otherwise(null_key_error)
    return rows.withColumn("_is_sound", is_valid).filter("_is_sound").drop("_is_sound")


def newer_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest ``source`` row per key, unless ``target`` has a higher ``version``."""
    target_versions_df = target.select(*keys, struct(*version).alias("_version"))
    is_newer = isnull("_version") | (struct(*version) >= col("_version"))
    latest_df = latest_by_key(source, keys, version)
    return (
        latest_df.join(target_versions_df, list(keys), "left")
        .filter(is_newer)
        .drop("_version")
    )


def missing_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the deduplicated ``source`` rows whose keys are not in ``target``."""
    check_keys(keys, target, source)
    has_only_keys = set(source.columns) == set(keys)
    deduplicated_df = (
        source.distinct() if has_only_keys else latest_by_key(source, keys, [])
    )
    return deduplicated_df.join(target.select(*keys), list(keys), "left_anti")


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false or null, matching SQL ``DELETE`` semantics."""
    return rows.filter(~condition.eqNullSafe(True))


def valid_dates(values: Iterable[DateLike | None]) -> list[date]:
    """Parse ``values`` into sorted, distinct dates, skipping invalid values."""
    dates = set()
    for value in values:
        with suppress(TypeError, ValueError):
            dates.add(as_date(value))
    return sorted(dates)


def _join_symbols(rows: DataFrame, symbols: DataFrame, how: str) -> DataFrame:
    keys = ["symbol", *({"run_date"} & set(rows.columns) & set(symbols.columns))]
    return rows.join(symbols.select(*keys), keys, how).select(*rows.columns)


def filter_symbols(rows: DataFrame, symbols: SymbolFilter) -> DataFrame:
    """Return the rows that match ``symbols``."""
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        return _join_symbols(rows, symbols, "left_semi")
    return rows.filter(col("symbol").isin(*symbols))


def exclude_symbols(rows: DataFrame, symbols: SymbolFilter) -> DataFrame:
    """Return the rows that do not match ``symbols``; the complement of :func:`filter_symbols`."""
    if isinstance(symbols, DataFrame):
        return _join_symbols(rows, symbols, "left_anti")
    return delete_where(
        rows, lit(True) if symbols is None else col("symbol").isin(*symbols)
    )


def delete_symbol_dates(
    rows: DataFrame,
    dates: Iterable[DateLike | None],
    symbols: SymbolFilter,
    time: str = "bar_time",
) -> DataFrame:
    """Delete the rows for ``symbols`` whose ``time`` falls on one of ``dates``.

    Invalid dates are skipped. Nothing is deleted if no date is valid or the symbol list is empty.
    """
    date_matches = date_of(time).isin(*valid_dates(dates))
    if symbols is None:
        return delete_where(rows, date_matches)
    if isinstance(symbols, DataFrame):
        symbols_df = symbols.select(col("symbol").alias("_symbol"))
        return rows.join(
            symbols_df, date_matches & (col("symbol") == col("_symbol")), "left_anti"
        )
    return delete_where(rows, date_matches & col("symbol").isin(*symbols))


def replace_slices(
    target: DataFrame, source: DataFrame, slices_df: DataFrame, time: str = "bar_time"
) -> DataFrame:
    """Delete each (``symbol``, ``day``) in ``slices_df`` from ``target``, then append ``source``.

    A slice with no rows in ``source`` is left empty.
    """
    delete_keys_df = slices_df.select(
        col("symbol").alias("_symbol"), col("day").alias("_day")
    )
    in_slice = (col("symbol") == col("_symbol")) & (date_of(time) == col("_day"))
    return concat_batches(target.join(delete_keys_df, in_slice, "left_anti"), source)


def concat_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    for batch_df in others:
        first = first.unionByName(batch_df, allowMissingColumns=True)
    return first
