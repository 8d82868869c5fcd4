"""Shared price job logic for loading a market's responses or staged bars into its tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    shiftleft,
    when,
)

from tidemark.functions.clock import bucket_start, week_start
from tidemark.functions.columns import case_when, total
from tidemark.functions.futures import ALIASES
from tidemark.functions.lookback import date_range, is_covered
from tidemark.functions.resolutions import (
    MINUTES_PER_DAY,
    MINUTES_PER_WEEK,
    get_derivable_resolutions,
    resolution_minutes,
)
from tidemark.operators.bars import OHLCV, has_price, merge_bars, resample
from tidemark.operators.futures import BASE_STOCK, DERIVATIVE, resolved_symbol
from tidemark.operators.keyed import (
    SymbolFilter,
    concat_batches,
    latest_by_key,
    filter_symbols,
)
from tidemark.operators.runs import (
    RUN_SYMBOL_KEY,
    RunDates,
    is_before_cutover,
    select_runs,
)
from tidemark.plans.run_load import RunLoad
from tidemark.plans.staging import PRICE_RECORDS_SCHEMA, StagingArea, manifest_entries
from tidemark.session import (
    cached,
    reliable_checkpoint,
    holding,
    run_in_parallel,
    num_partitions_for_rows,
    num_partitions_for_files,
)
from tidemark.sinks.loading import overwrite_slices, write_report
from tidemark.sinks.pruning import read_slices
from tidemark.sources.landing import filter_by_feed
from tidemark.sources.price_grid import SERIES_KEY, PriceGrid
from tidemark.sources.responses import PRICES, get_latest_responses
from tidemark.sources.staged import load_entries
from tidemark.warehouse import Warehouse


@dataclass(frozen=True)
class Market:
    """A market's table name prefix and default resolutions."""

    name: str
    resolutions: tuple[str, ...]

    def job_name(self, bases: Sequence[str]) -> str:
        """Return the job name used in logs, reports and rows for the given base resolutions."""
        return "_".join([self.name, *bases])


STOCKS = Market("stock", ("1m", "5m", "30m", "1d"))
FUTURES = Market("futures", ("1m", "1d"))
MARKETS = {BASE_STOCK: STOCKS, DERIVATIVE: FUTURES}

# Parsed bars are roughly ten times the on-disk size of their responses.
_RESPONSE_BYTES_PER_TASK = 4 << 20


def deduplicate_bars(
    bars: DataFrame, series: Sequence[str] = RUN_SYMBOL_KEY
) -> DataFrame:
    """Keep the bar with the highest ``position`` for each run, symbol and bar time."""
    keys = [*series, "bar_time"]
    projected = bars.select(*keys, "position", *OHLCV)
    return latest_by_key(projected, keys, ["position"]).drop("position")


def latest_price_responses(
    responses: DataFrame, run_dates: RunDates, symbols: SymbolFilter
) -> tuple[DataFrame, list[date]]:
    landed, days = select_runs(filter_by_feed(responses, PRICES), run_dates)
    return filter_symbols(get_latest_responses(landed), symbols), days


def filter_market(
    responses: DataFrame, listings: DataFrame, market_type: str
) -> DataFrame:
    inferred_type = when(col("symbol").isin(*ALIASES), DERIVATIVE).otherwise(BASE_STOCK)
    return (
        responses.join(listings, "symbol", "left")
        .filter(coalesce("market_type", inferred_type) == market_type)
        .withColumn("staged_symbol", resolved_symbol())
    )


def repartition_for_parsing(responses: DataFrame) -> DataFrame:
    """Repartition large inputs by total file size, regardless of how the files are split."""
    num_partitions = num_partitions_for_files(responses, _RESPONSE_BYTES_PER_TASK)
    is_large = num_partitions > responses.sparkSession.sparkContext.defaultParallelism
    return (
        responses.repartition(num_partitions, *RUN_SYMBOL_KEY)
        if is_large
        else responses
    )


def tasks_to_stage(entries: DataFrame) -> int:
    """Return the number of staging partitions, based on the loadable record count.

    Spark would otherwise size the shuffle of responses by input bytes rather than output rows.
    """
    (row_count,) = entries.filter("loadable").agg(total("record_count")).first()
    return num_partitions_for_rows(entries.sparkSession, row_count)


def _row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``rows`` and sum ``volume`` per run, symbol and ``target``."""
    labelled = (
        df.select(*RUN_SYMBOL_KEY, "volume", lit(label).alias("target"))
        for label, df in tables.items()
    )
    by_target = concat_batches(*labelled).groupBy(*RUN_SYMBOL_KEY, "target")
    return reliable_checkpoint(
        by_target.agg(count("*").alias("rows"), F.sum("volume").alias("volume"))
    )


class PriceJob:
    """Loads one market's bars from one or more base resolutions into its tables.

    Ownership is resolved per response, before exploding to one row per bar. Each bar then carries
    a ``tables`` bitmask of its target tables, which is null if its run does not cover its date.
    """

    _SERIES = (*SERIES_KEY, "tables")

    def __init__(
        self,
        warehouse: Warehouse,
        market_type: str,
        bases: str | Sequence[str],
        resolutions: Sequence[str] | None,
        compress: bool = False,
    ):
        if market_type not in MARKETS:
            valid_types = ", ".join(MARKETS)
            raise ValueError(
                f"Unknown market type {market_type!r}; choose from {valid_types}."
            )
        self.warehouse = warehouse
        self.market = MARKETS[market_type]
        self.bases = [
            base.lower() for base in ([bases] if isinstance(bases, str) else bases)
        ]
        if (
            self.bases != ["1d"]
            and max(map(resolution_minutes, self.bases)) >= MINUTES_PER_DAY
        ):
            raise ValueError(
                "Runs replace whole dates, so fetch either daily bars or finer ones."
            )
        targets = resolutions or self.market.resolutions
        self.asked = {
            label
            for base in self.bases
            for label in get_derivable_resolutions(targets, base)
        }
        if not self.asked:
            raise ValueError(
                f"None of the target resolutions is a multiple of {self.bases}."
            )
        # A run covers only part of a week, so weekly bars are derived from the daily table.
        required_labels = self.asked | {"1d"} if "1w" in self.asked else self.asked
        self.labels = sorted(required_labels, key=resolution_minutes)
        self.name = self.market.job_name(self.bases)
        self.area = StagingArea(warehouse, self.name, PRICE_RECORDS_SCHEMA, compress)
        self.reports = warehouse.per_run(f"reports/{self.name}")

    def start(self, days: Sequence[date], symbols: SymbolFilter = None) -> RunLoad:
        job_options = {
            "job": self.name,
            "precedence": -min(map(resolution_minutes, self.bases)),
        }
        return RunLoad(
            self.warehouse, self.market.name, days, symbols, self.labels, **job_options
        )

    def stage_and_load(
        self, last: DataFrame, run: RunLoad, grid: PriceGrid, keep_days: int
    ) -> DataFrame:
        entries = self._entries(last, grid)
        with self._bars(run, entries, grid) as bars:
            stage = partial(
                self.area.stage, run.days, entries, grid.records(bars), run.symbols
            )
            report = self._load(
                run, entries, bars if grid.steps else self._unique(bars), stage
            )
        if run.days:
            self.area.retain(max(run.days), keep_days)
        return report

    def retry(
        self, last: DataFrame, days: Sequence[date], grid: PriceGrid
    ) -> DataFrame:
        entries = self._entries(last, grid)
        run = self.start(days, entries.select(*RUN_SYMBOL_KEY))
        with self._bars(run, entries, grid) as bars:
            report = self._load(
                run, entries, bars if grid.steps else self._unique(bars)
            )
            # Update the manifest last, because a restart reads it to determine what to retry.
            self.area.stage(
                days, entries, grid.records(bars), run.symbols, is_retry=True
            )
        return report

    def load_staged(self, run: RunLoad) -> DataFrame:
        entries = self._with_targets(
            manifest_entries(self.area.read_manifest(run.days))
        )
        bars = self.area.read_records(run.claims(entries)).withColumnRenamed(
            "datetime", "bar_time"
        )
        with cached(self._unique(bars.withColumn("tables", self._tables()))) as deduped:
            return self._load(run, entries, deduped)

    def load_files(
        self, validated_files: DataFrame, run: RunLoad, get_bars: Callable
    ) -> DataFrame:
        entries = load_entries(validated_files).withColumn("targets", lit(self.labels))
        claims = run.claims(entries)
        bars = get_bars(claims, claims.drop("lines").columns)
        with cached(
            self._unique(bars.withColumn("tables", self._tables("bar_date")))
        ) as deduped:
            return self._load(run, entries, deduped)

    def _entries(self, last: DataFrame, grid: PriceGrid) -> DataFrame:
        responses = last.filter(col("resolution").isin(*self.bases))
        return reliable_checkpoint(
            self._with_targets(grid.entries(repartition_for_parsing(responses)))
        )

    @contextmanager
    def _bars(
        self, run: RunLoad, entries: DataFrame, grid: PriceGrid
    ) -> Iterator[DataFrame]:
        claims = run.claims(entries, tasks_to_stage(entries))
        with holding() as hold:
            yield grid.bars(claims, {"tables": self._tables()}, hold=hold)

    def _with_targets(self, entries: DataFrame) -> DataFrame:
        derivable = {
            base: list(get_derivable_resolutions(self.labels, base))
            for base in self.bases
        }
        arrays = {
            base: lit(labels).cast("array<string>")
            for base, labels in derivable.items()
        }
        return entries.withColumn("targets", case_when("resolution", arrays))

    def _bit(self, label: str) -> int:
        return 1 << self.labels.index(label)

    def _tables(self, time: str = "bar_time") -> Column:
        """Build the bitmask of a bar's target tables.

        Keep this expression small: codegen fuses it with bar parsing, and the JVM does not
        JIT-compile large methods.
        """
        bits = (
            shiftleft(is_before_cutover(label, time).cast("int"), bit_index)
            for bit_index, label in enumerate(self.labels)
        )
        bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return when(is_covered(time, "run_date", "back_days"), bitmask)

    def _unique(self, received: DataFrame) -> DataFrame:
        """Deduplicate bars by time, or by date for daily bars, whose time of day may vary."""
        if self.bases == ["1d"]:
            received = received.withColumn(
                "bar_time", bucket_start("bar_time", MINUTES_PER_DAY)
            )
        return deduplicate_bars(received, self._SERIES)

    def _load(
        self,
        run: RunLoad,
        entries: DataFrame,
        bars: DataFrame,
        *parallel_steps: Callable[[], None],
    ) -> DataFrame:
        """Write all tables, aggregating each resolution from the coarsest one that divides it."""
        intervals = {label: resolution_minutes(label) for label in self.labels}
        covered = bars.filter(isnotnull("tables"))
        with holding() as hold:
            merge = partial(
                self._levels, covered, sorted(set(intervals.values()) - {1}), hold
            )
            levels, slices = run_in_parallel(
                bars.sparkSession, merge, partial(run.slices, entries)
            )
            # Minute bars are stored as is; coarser bars are stored only if they have a price.
            tables = {
                label: (
                    covered if interval == 1 else levels[interval].filter(has_price())
                )
                for label, interval in intervals.items()
            }
            reloads = [
                partial(self._reload, label, df, slices[label])
                for label, df in tables.items()
                if label != "1w"
            ]
            steps = [partial(_row_counts, tables), *parallel_steps, *reloads]
            counts, *_ = run_in_parallel(self.warehouse.spark, *steps)
        if "1w" in intervals:
            self._rebuild_weeks(slices["1d"])
        totals = run.finish(entries, counts)
        report = totals.filter(col("target").isin(*self.asked))
        return write_report(
            self.reports, report.withColumnRenamed("target", "resolution"), run.days
        )

    def _levels(
        self,
        bars: DataFrame,
        intervals: Sequence[int],
        hold: Callable[[DataFrame], DataFrame],
    ) -> dict[int, DataFrame]:
        """Return ``bars`` and their rollups to the ascending ``intervals``, each computed once."""
        levels = {1: bars}
        for interval in intervals or [MINUTES_PER_DAY]:
            finer_bars = levels[
                max(minutes for minutes in levels if interval % minutes == 0)
            ]
            has_minute_no = "minute_no" in finer_bars.columns
            levels[interval] = hold(
                merge_bars(finer_bars, interval, self._SERIES, has_minute_no)
            )
            # Materialize the caches so that concurrent writers do not race to populate them.
            levels[interval].count()
        return levels

    def _reload(self, label: str, bars: DataFrame, slices: DataFrame) -> None:
        owned = bars.filter(col("tables").bitwiseAND(self._bit(label)) > 0)
        df = owned.select(
            col("staged_symbol").alias("symbol"), "bar_time", *OHLCV, "run_date"
        )
        table = self.warehouse.bars(self.market.name, label)
        overwrite_slices(
            table, df.withColumn("job", lit(self.name)), slices, "bar_time"
        )

    def _rebuild_weeks(self, slices: DataFrame) -> None:
        week_starts = slices.select("symbol", week_start("day").alias("day")).distinct()
        week_dates = explode(date_range(col("day"), date_add("day", 6)))
        daily, weekly = (
            self.warehouse.bars(self.market.name, label) for label in ("1d", "1w")
        )
        bars = read_slices(daily, week_starts.withColumn("day", week_dates))
        overwrite_slices(
            weekly, resample(bars, MINUTES_PER_WEEK), week_starts, "bar_time"
        )
