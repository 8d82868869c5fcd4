"""Single entry point for all stock price jobs, and the daily series built from their tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.functions.clock import DateLike, date_of
from tidemark.functions.columns import case_when
from tidemark.functions.resolutions import get_derivable_resolutions
from tidemark.operators import adjustment
from tidemark.operators.keyed import concat_batches
from tidemark.operators.runs import RunDates
from tidemark.plans import prices
from tidemark.plans.price_job import STOCKS
from tidemark.sinks.pruning import read_before
from tidemark.warehouse import Warehouse

# Base resolutions fetched by each job, in the order the jobs take effect within a run date.
PRICE_JOBS = {
    "daily_price_backfill": ("1d",),
    "coarse_base_price_update": prices.COARSE_BASES,
    "stock_price_update": ("1m",),
}


def run_price_jobs(
    responses: DataFrame,
    coarse_responses: DataFrame,
    listings: DataFrame,
    actions: DataFrame,
    ticks: DataFrame,
    warehouse: Warehouse,
    today: DateLike,
    run_dates: RunDates = None,
    *,
    jobs: Sequence[str] = tuple(PRICE_JOBS),
    resolutions: Sequence[str] = STOCKS.resolutions,
    view: str = "daily_prices",
    compress: bool = True,
) -> DataFrame:
    """Load the runs of the given ``jobs`` into the stock tables and return :func:`daily_prices`.

    For each symbol and date, the latest run that covers it takes precedence regardless of job, so
    loads are idempotent and order-independent. A job skips any ``resolutions`` that it cannot
    derive. The result is also registered as the temporary SQL view ``view``.

    As plain CSV, the staged bars would take several times the space of all tables combined, so they
    are gzipped unless ``compress`` is false.
    """
    if unknown := [job for job in jobs if job not in PRICE_JOBS]:
        raise ValueError(
            f"Unknown price jobs {unknown}; choose from {', '.join(PRICE_JOBS)}."
        )
    load_daily = partial(prices.backfill_daily_prices, responses)
    load_coarse = partial(prices.update_coarse_prices, coarse_responses, listings)
    load_minute = partial(prices.update_prices, responses, listings)
    loaders = dict(zip(PRICE_JOBS, (load_daily, load_coarse, load_minute)))
    for job in jobs:
        if any(
            get_derivable_resolutions(resolutions, base) for base in PRICE_JOBS[job]
        ):
            loaders[job](
                warehouse, run_dates, resolutions=resolutions, compress=compress
            )
    series = daily_prices(actions, ticks, warehouse, today)
    series.createOrReplaceTempView(view)
    return series


def daily_prices(
    actions: DataFrame, ticks: DataFrame, warehouse: Warehouse, today: DateLike
) -> DataFrame:
    """Combine the adjusted historical daily bars before ``today`` with bars from the live feed.

    ``job`` and ``run_date`` identify a bar's source run; both are null for imported and live bars.
    """
    names = {STOCKS.job_name(bases): job for job, bases in PRICE_JOBS.items()}
    daily = read_before(warehouse.bars(STOCKS.name, "1d"), today).withColumns(
        {
            "bar_date": date_of("bar_time"),
            "job": case_when("job", names).otherwise(col("job")),
        }
    )
    rates = adjustment.stored_rates(actions)
    return adjustment.history_plus_live(
        daily, rates, ticks, today, keep=["job", "run_date"]
    )


def price_job_reports(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows and symbols loaded by each ``job``, per run and table."""
    tables = {
        job: f"reports/{STOCKS.job_name(bases)}" for job, bases in PRICE_JOBS.items()
    }
    reports = [
        warehouse.table(name).read().select(lit(job).alias("job"), "*")
        for job, name in tables.items()
        if warehouse.table(name).exists()
    ]
    if not reports:
        raise FileNotFoundError(f"No price job has run in {warehouse.root}.")
    return concat_batches(*reports)
