"""Price jobs that stage landed responses and load them into one bar table per resolution.

Loads are idempotent: they overwrite whole dates for the symbols that were fetched successfully,
and failed symbols keep their existing rows. For each date, the latest run of any job that covers
it takes precedence, regardless of load order. Ties on run date go to the job that fetched the
finest resolution. Any number of runs is processed in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tidemark.functions.clock import LOCAL_ZONE, DateLike, Zone
from tidemark.functions.futures import resolve_alias
from tidemark.functions.lookback import is_covered
from tidemark.functions.resolutions import get_derivable_resolutions
from tidemark.operators.bars import OHLCV
from tidemark.operators.futures import BASE_STOCK
from tidemark.operators.keyed import SymbolFilter, concat_batches
from tidemark.operators.runs import (
    RUN_SYMBOL_KEY,
    RunDates,
    bar_load_summary,
    require_runs,
)
from tidemark.operators.sessions import SESSIONS, Calendar
from tidemark.plans.price_job import (
    STOCKS,
    Market,
    PriceJob,
    repartition_for_parsing,
    deduplicate_bars,
    latest_price_responses,
    filter_market,
    tasks_to_stage,
)
from tidemark.plans.staged_files import judged_runs
from tidemark.plans.staged_folders import read_manifests
from tidemark.plans.staging import PRICE_RECORDS_SCHEMA, StagingArea
from tidemark.session import cached, small_file_packing
from tidemark.sources.price_grid import PriceGrid
from tidemark.sources.staged import STOCK, dated_entries, judge_entries, staged_bars
from tidemark.sources.stored_files import StoredFiles
from tidemark.warehouse import Warehouse

COARSE_BASES = ("5m", "30m")


def stage_price_runs(
    responses: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    symbols: SymbolFilter = None,
    calendar: Calendar = SESSIONS,
) -> DataFrame:
    """Stage the runs' price responses for all markets and return the manifests.

    Minute bars are gap-filled; other resolutions are staged as received. Futures aliases are
    staged under their resolved contract code.
    """
    latest_responses, dates = latest_price_responses(responses, run_dates, symbols)
    staged_symbol = coalesce(resolve_alias("symbol", "run_date"), "symbol")
    with_listings = latest_responses.join(listings, "symbol", "left").withColumn(
        "staged_symbol", staged_symbol
    )
    area = StagingArea(warehouse, "prices", PRICE_RECORDS_SCHEMA)
    grid = PriceGrid(calendar=calendar)
    with cached(grid.entries(repartition_for_parsing(with_listings))) as entries:
        repartitioned = entries.filter("loadable").repartition(
            tasks_to_stage(entries), "staged_symbol"
        )
        area.stage(
            dates, entries, grid.records(grid.bars(repartitioned, mixed=True)), symbols
        )
    return area.read_manifest(dates)


def update_prices(
    responses: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    market_type: str = BASE_STOCK,
    symbols: SymbolFilter = None,
    base_resolution: str | Sequence[str] = "1m",
    resolutions: Sequence[str] | None = None,
    fill: bool = True,
    zone: Zone = LOCAL_ZONE,
    keep_days: int = 5,
    calendar: Calendar = SESSIONS,
    compress: bool = False,
) -> DataFrame:
    """Run one market's daily job: stage its runs, reload its tables and return the load report.

    Futures are requested by alias and stored under the contract the alias resolves to on the run
    date. Failed, unlisted and unresolved symbols are recorded in the manifest.
    Staged runs are retained for ``keep_days``; with ``compress``, their CSV files are gzipped.

    Responses at each ``base_resolution`` are resampled to the ``resolutions`` that are multiples
    of it; other tables are unchanged. Intraday bars are aligned to the session grid in ``zone``
    unless ``fill`` is false. Rerunning a subset of ``symbols`` does not affect the run's others.
    """
    job = PriceJob(warehouse, market_type, base_resolution, resolutions, compress)
    latest_responses, dates = latest_price_responses(responses, run_dates, symbols)
    grid = PriceGrid(job.bases if fill else (), calendar, zone)
    market_responses = filter_market(latest_responses, listings, market_type)
    return job.stage_and_load(
        market_responses, job.start(dates, symbols), grid, keep_days
    )


def update_coarse_prices(
    coarse_responses: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    symbols: SymbolFilter = None,
    resolutions: Sequence[str] | None = None,
    fill: bool = True,
    zone: Zone = LOCAL_ZONE,
    compress: bool = False,
) -> DataFrame:
    """Run the daily stock job on 5-minute or 30-minute bars.

    Grid slots are anchored at each session's open, so clock-aligned 30-minute bars do not match
    the grid of a session that opens at 09:15. The report counts them as ``off_grid_bars``.
    """
    options = {
        "symbols": symbols,
        "resolutions": resolutions,
        "fill": fill,
        "zone": zone,
    }
    inputs = (coarse_responses, listings, warehouse, run_dates)
    return update_prices(
        *inputs, base_resolution=COARSE_BASES, compress=compress, **options
    )


def reload_prices(
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    market_type: str = BASE_STOCK,
    base_resolution: str | Sequence[str] = "1m",
    resolutions: Sequence[str] | None = None,
) -> DataFrame:
    """Reload runs that are still in the staging area, e.g. to add a resolution."""
    job = PriceJob(warehouse, market_type, base_resolution, resolutions)
    return job.load_staged(job.start(require_runs(run_dates, job.area.run_dates())))


def backfill_daily_prices(
    responses: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    symbols: SymbolFilter = None,
    resolutions: Sequence[str] = STOCKS.resolutions,
    keep_days: int = 5,
    compress: bool = False,
) -> DataFrame:
    """Backfill weeks of stock history from daily responses and return the load report.

    Daily bars do not use the session grid, so no listings are needed. Intraday resolutions are
    skipped.
    """
    job = PriceJob(warehouse, BASE_STOCK, "1d", resolutions, compress)
    latest_responses, dates = latest_price_responses(responses, run_dates, symbols)
    staging_columns = {
        "staged_symbol": col("symbol"),
        "exchange": lit(None).cast("string"),
    }
    run = job.start(dates, symbols)
    return job.stage_and_load(
        latest_responses.withColumns(staging_columns), run, PriceGrid(()), keep_days
    )


def load_staged_prices(
    entries: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    resolutions: Sequence[str] = STOCKS.resolutions,
) -> DataFrame:
    """Load runs that were staged as one file of minute bars per symbol; return the load report.

    Files are validated first, so a rejected file never causes existing rows to be deleted.
    """
    job = PriceJob(warehouse, BASE_STOCK, "1m", resolutions)
    with judged_runs(entries, STOCK, warehouse, run_dates) as (validated, dates):
        return job.load_files(validated, job.start(dates), staged_bars)


def load_staged_folders(
    warehouse: Warehouse,
    staging: str,
    run_dates: RunDates = None,
    *,
    resolutions: Sequence[str] = STOCKS.resolutions,
) -> DataFrame:
    """Like :func:`load_staged_prices`, but read files and manifests from the ``staging`` path."""
    job = PriceJob(warehouse, BASE_STOCK, "1m", resolutions)
    runs = read_manifests(warehouse.spark, staging, STOCK, run_dates)
    with small_file_packing(warehouse.spark):
        files = StoredFiles(warehouse.spark, STOCK, runs.folders)
        with judged_runs(runs.entries, STOCK, warehouse, runs.days, files.judge) as (
            validated,
            dates,
        ):
            return job.load_files(validated, job.start(dates), files.bars)


def preview_staged_prices(
    entries: DataFrame, resolutions: Sequence[str] = STOCKS.resolutions
) -> DataFrame:
    """Dry-run :func:`load_staged_prices` for all runs: return its report without writing."""
    dated = dated_entries(entries, STOCK)
    bars = staged_bars(judge_entries(dated), [*RUN_SYMBOL_KEY, "back_days"])
    lookback_bars = deduplicate_bars(
        bars.filter(is_covered("bar_time", "run_date", "back_days"))
    )
    symbols = dated.select(*RUN_SYMBOL_KEY).distinct()
    return bar_load_summary(
        symbols, lookback_bars, get_derivable_resolutions(resolutions, "1m")
    )


def read_market(
    warehouse: Warehouse,
    market: Market,
    resolutions: Sequence[str] | None = None,
    date_range: tuple[DateLike, DateLike] | None = None,
) -> DataFrame:
    """Union a market's bar tables, with a ``resolution`` column identifying the source table.

    If ``date_range`` gives a first and last date, only the partitions in that range are read.
    """
    tables = {
        resolution: warehouse.bars(market.name, resolution)
        for resolution in resolutions or market.resolutions
    }
    bars_by_resolution = {
        resolution: (
            table.read() if date_range is None else table.read_between(*date_range)
        )
        for resolution, table in tables.items()
    }
    labelled = [
        df.withColumn("resolution", lit(resolution))
        for resolution, df in bars_by_resolution.items()
    ]
    return concat_batches(*labelled).select("resolution", "symbol", "bar_time", *OHLCV)
