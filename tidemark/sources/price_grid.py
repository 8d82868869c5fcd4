"""Convert parsed price responses into bars for staging, either gap-filled or as received."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from tidemark.functions.clock import (
    LOCAL_ZONE,
    Zone,
    date_of,
    epoch_to_local,
    local_to_epoch,
)
from tidemark.functions.columns import case_when, with_columns_evaluated_once
from tidemark.functions.resolutions import MINUTES_PER_DAY, resolution_minutes
from tidemark.operators.bars import OHLCV
from tidemark.operators.keyed import concat_batches
from tidemark.operators.sessions import (
    SESSIONS,
    Calendar,
    fill_gaps,
    has_sessions,
    is_on_grid,
    session_grid,
)
from tidemark.sources.responses import parse_responses, response_bars

#: The key columns shared by all bars of one response.
SERIES_KEY = ("staged_symbol", "run_date", "symbol")


@dataclass(frozen=True)
class PriceGrid:
    """Aligns bars of the intraday resolutions in ``filled`` to the session grid of ``calendar``.

    Epoch timestamps are converted to local time in ``zone``.
    """

    filled: Sequence[str] = ("1m",)
    calendar: Calendar = field(default_factory=lambda: SESSIONS)
    zone: Zone = LOCAL_ZONE

    @property
    def steps(self) -> dict[str, int]:
        """The grid interval in minutes for each gap-filled resolution."""
        intervals = {
            resolution: resolution_minutes(resolution) for resolution in self.filled
        }
        return {
            resolution: minutes
            for resolution, minutes in intervals.items()
            if minutes < MINUTES_PER_DAY
        }

    def entries(self, responses: DataFrame) -> DataFrame:
        """Parse and validate responses that have ``staged_symbol`` and ``exchange`` columns.

        Each entry has its ``bars``, an ``error`` if it cannot be staged, its ``record_count`` after
        staging, and the number of ``off_grid_bars``, whose values are ignored.
        """
        needs_gap_fill = col("resolution").isin(*self.steps) & (col("record_count") > 0)
        error = coalesce(
            when(
                isnull("staged_symbol"), "the symbol is not listed or names no contract"
            ),
            "problem",
            when(
                needs_gap_fill & ~has_sessions(self.calendar),
                "the symbol has no known exchange",
            ),
        )
        bar_times = when(
            needs_gap_fill,
            transform("bars.epoch", lambda epoch: epoch_to_local(epoch, self.zone)),
        )
        dates = array_compact(array_distinct(col("_times").cast("array<date>")))

        def count_bars(step: int) -> Column:
            slots_per_day = array_size(session_grid(self.calendar, step))
            on_grid_times = F.filter(
                "_times", lambda time: is_on_grid(time, self.calendar, step)
            )
            off_grid_count = col("record_count") - array_size(on_grid_times)
            return array(
                array_size(dates).cast("bigint") * slots_per_day, off_grid_count
            )

        counts = array("record_count", lit(0))
        if self.steps:
            counts_by_resolution = {
                resolution: count_bars(step) for resolution, step in self.steps.items()
            }
            counts = when(
                needs_gap_fill, case_when("resolution", counts_by_resolution)
            ).otherwise(counts)
        parsed_responses = with_columns_evaluated_once(
            parse_responses(responses), {"_times": bar_times}
        )
        return with_columns_evaluated_once(
            parsed_responses, {"_counts": counts}
        ).select(
            *SERIES_KEY,
            *("resolution", "back_days", "exchange", "bars", "problem"),
            error.alias("error"),
            col("_counts")[0].alias("record_count"),
            col("_counts")[1].alias("off_grid_bars"),
            (isnull(error) & (col("record_count") > 0)).alias("loadable"),
        )

    def bars(
        self,
        entries: DataFrame,
        daily_columns: Mapping[str, Column] | None = None,
        mixed: bool = False,
        hold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the bars of loadable entries, each with its ``position`` and ``daily_columns``.

        ``daily_columns`` may depend on the entry and on the date of ``bar_time``. If the entries
        are partitioned by ``staged_symbol``, no bars are shuffled. Unless ``mixed`` is set, either
        all entries or none must have a gap-filled resolution; if all do, ``minute_no`` is included.

        ``hold`` is a caching callback for callers that read the result several times. It is applied
        before gap filling if all bars share one grid, and otherwise to the result.
        """
        series_key = [*SERIES_KEY, *(daily_columns or {})]
        cache_input, cache_result = (
            (hold, None) if len(self.steps) == 1 and not mixed else (None, hold)
        )

        def extract_bars(condition: Column) -> DataFrame:
            matching_entries = entries.filter(condition)
            bars = response_bars(
                matching_entries, matching_entries.drop("bars").columns, self.zone
            )
            return bars.withColumns(dict(daily_columns or {}))

        batches = []
        if mixed or not self.steps:
            batches.append(extract_bars(~col("resolution").isin(*self.steps)))
        for resolution, step in self.steps.items():
            sparse = extract_bars(col("resolution") == resolution).filter(
                isnotnull("bar_time")
            )
            options = {
                "series": series_key,
                "calendar": self.calendar,
                "step": step,
                "hold": cache_input,
            }
            dense = fill_gaps(sparse, ["position"], numbered=True, **options)
            batches.append(dense.withColumn("position", local_to_epoch("bar_time")))
        time_columns = (
            ["bar_time", "minute_no"] if self.steps and not mixed else ["bar_time"]
        )
        bars = concat_batches(
            *(
                batch.select(*series_key, "position", *time_columns, *OHLCV)
                for batch in batches
            )
        )
        return bars if cache_result is None else cache_result(bars)

    def records(self, bars: DataFrame) -> DataFrame:
        """Project bars to the staged CSV schema, plus ``run_date`` and ``position``."""
        return bars.select(
            "run_date",
            "position",
            col("staged_symbol").alias("symbol"),
            local_to_epoch("bar_time", self.zone).alias("timestamp"),
            col("bar_time").alias("datetime"),
            *OHLCV,
            date_of("bar_time").alias("date"),
        )
