"""Market job runs: run selection, cutover between overlapping runs, and download and load metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    least,
    lit,
    max_by,
    shiftleft,
    transform,
    unix_date,
    when,
)

from tidemark.functions.clock import (
    DateLike,
    as_date,
    date_literal,
    date_of,
    to_minute_index,
)
from tidemark.functions.columns import ColumnOrName, case_when, total
from tidemark.functions.lookback import first_covered_date, is_covered
from tidemark.operators.bars import has_price

#: A run date, a sequence of run dates, or None for every run in the input.
RunDates = DateLike | Sequence[DateLike] | None

RUN_SYMBOL_KEY = ("run_date", "symbol")


def normalize_run_dates(run_dates: DateLike | Sequence[DateLike]) -> list[date]:
    """Convert one or more run dates to a sorted list of distinct dates."""
    values = [run_dates] if isinstance(run_dates, DateLike) else run_dates
    return sorted({as_date(value) for value in values})


def landed_run_dates(landed_df: DataFrame) -> list[date]:
    """Return the sorted, distinct values of ``run_date``."""
    return sorted(
        row.run_date for row in landed_df.select("run_date").distinct().collect()
    )


def select_runs(
    landed_df: DataFrame, run_dates: RunDates
) -> tuple[DataFrame, list[date]]:
    """Return the rows for the selected runs, along with the sorted run dates."""
    if run_dates is None:
        return landed_df, landed_run_dates(landed_df)
    dates = normalize_run_dates(run_dates)
    return landed_df.filter(col("run_date").isin(*map(date_literal, dates))), dates


def require_runs(run_dates: RunDates, staged_dates: Sequence[date]) -> list[date]:
    """Return the selected run dates, raising ``FileNotFoundError`` if any is not staged."""
    dates = list(staged_dates) if run_dates is None else normalize_run_dates(run_dates)
    if missing_dates := [
        str(run_date) for run_date in dates if run_date not in staged_dates
    ]:
        raise FileNotFoundError(f"There is no manifest for {', '.join(missing_dates)}.")
    return dates


def with_cutover_dates(entries_df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Add a cutover date per target table, from which later runs supersede each entry.

    Entries have ``staged_symbol``, ``run_date``, ``back_days`` and the ``targets`` they write to.
    Each run's date range ends on its run date, so later runs always supersede a suffix of it. Loading
    only the rows that satisfy :func:`is_latest_covering_run` is equivalent to loading the runs
    sequentially. If two jobs run on the same date, the higher ``precedence`` counts as later.
    """
    run_order = shiftleft(unix_date("run_date").cast("bigint"), 32) + col("precedence")
    run_window = Window.partitionBy("staged_symbol").orderBy(run_order.desc())
    later_runs_window = run_window.rangeBetween(Window.unboundedPreceding, -1)

    def compute_cutover_date(target: str) -> Column:
        has_target = array_contains("targets", target)
        start_date = when(has_target, first_covered_date("run_date", "back_days"))
        superseded_from = F.min(start_date).over(later_runs_window)
        return when(has_target, least(superseded_from, date_add("run_date", 1)))

    return entries_df.withColumns(
        {f"_until_{target}": compute_cutover_date(target) for target in targets}
    )


def is_before_cutover(target: str, time_col: ColumnOrName) -> Column:
    """Check whether the row's run writes to ``target`` and ``time_col`` precedes its cutover date."""
    return (date_of(time_col) < col(f"_until_{target}")).eqNullSafe(True)


def is_latest_covering_run(target: str, time_col: ColumnOrName) -> Column:
    """Check whether the row's run is the latest to cover the date of ``time_col`` in ``target``."""
    return is_covered(time_col, "run_date", "back_days") & is_before_cutover(
        target, time_col
    )


def download_summary(responses_df: DataFrame) -> DataFrame:
    """Count records and total, successful, failed, empty and retried symbols per feed and run.

    ``responses_df`` contains every attempt. A symbol's status comes from its last attempt, and an
    empty response counts as a success.
    """
    record_count = when(isnull("problem"), col("record_count"))
    symbol_stats_df = responses_df.groupBy("feed", *RUN_SYMBOL_KEY).agg(
        max_by(record_count, "response_id").alias("_records"),
        count("*").alias("_attempts"),
    )
    return symbol_stats_df.groupBy("feed", "run_date").agg(
        count("*").alias("total_symbols"),
        count("_records").alias("success_count"),
        count_if(isnull("_records")).alias("failed_count"),
        count_if(col("_records") == 0).alias("empty_count"),
        total("_records").alias("record_count"),
        count_if(col("_attempts") > 1).alias("retried_count"),
    )


def bar_counts(bars_df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Count the ``rows`` per run, symbol and ``resolution`` without resampling the bars.

    ``bars_df`` must have one row per run, symbol and time.
    """
    minute_index = to_minute_index("bar_time")
    period_minutes = max(*widths.values(), 1440)
    # The set is bounded by the minutes in a day, or in a week if weekly bars are counted.
    priced_minutes = collect_set(
        when(has_price(), minute_index % period_minutes)
    ).alias("_minutes")
    periods_df = bars_df.groupBy(
        *RUN_SYMBOL_KEY, minute_index - minute_index % period_minutes
    ).agg(count("*").alias("_bars"), priced_minutes)

    def count_buckets(width: int) -> Column:
        bucket_starts = transform("_minutes", lambda minute: minute - minute % width)
        return col("_bars") if width == 1 else array_size(array_distinct(bucket_starts))

    row_count = case_when(
        "resolution", {label: count_buckets(width) for label, width in widths.items()}
    )
    exploded_df = periods_df.withColumn("resolution", explode(lit(list(widths))))
    return exploded_df.groupBy(*RUN_SYMBOL_KEY, "resolution").agg(
        F.sum(row_count).alias("rows")
    )


def load_summary(
    entries_df: DataFrame, counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count exported rows, loaded symbols and skipped symbols per run and ``group_cols``.

    ``entries_df`` lists every symbol in a run; ``counts_df`` has the ``rows`` per loaded symbol.
    """
    keys = ["run_date", *group_cols]
    combined_df = entries_df.select(*keys).unionByName(
        counts_df.select(*keys, "rows"), allowMissingColumns=True
    )
    loaded_count = count_if(col("rows") > 0)
    return combined_df.groupBy(*keys).agg(
        total("rows").alias("total_exported"),
        loaded_count.alias("loaded_symbols"),
        (count_if(isnull("rows")) - loaded_count).alias("skipped_symbols"),
    )


def bar_load_summary(
    entries_df: DataFrame, bars_df: DataFrame, widths: Mapping[str, int]
) -> DataFrame:
    """Return the :func:`load_summary` for ``bars_df`` at each resolution."""
    exploded_df = entries_df.withColumn("resolution", explode(lit(list(widths))))
    return load_summary(exploded_df, bar_counts(bars_df, widths), ["resolution"])
