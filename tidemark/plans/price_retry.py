"""Retry the failed symbols of a price run without affecting the other symbols."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tidemark.functions.clock import LOCAL_ZONE, Zone
from tidemark.operators.futures import BASE_STOCK
from tidemark.operators.joins import join_per_date
from tidemark.operators.runs import RUN_SYMBOL_KEY, RunDates, require_runs
from tidemark.operators.sessions import SESSIONS, Calendar
from tidemark.plans.price_job import PriceJob, latest_price_responses, filter_market
from tidemark.plans.run_load import load_log
from tidemark.sources.price_grid import PriceGrid
from tidemark.warehouse import Warehouse


def failed_entries(
    warehouse: Warehouse,
    run_dates: RunDates = None,
    market_type: str = BASE_STOCK,
    base_resolution: str | Sequence[str] = "1m",
) -> tuple[DataFrame, list[date]]:
    """Return the staged runs' failed manifest entries and run dates. Each run needs a manifest."""
    staging_area = PriceJob(warehouse, market_type, base_resolution, None).area
    if not staging_area.manifest.exists():
        raise FileNotFoundError(
            f"There is no manifest at {staging_area.manifest.path}."
        )
    days = require_runs(run_dates, staging_area.run_dates())
    return staging_area.read_manifest(days).filter(col("status") == "failed"), days


def retry_failed_prices(
    responses: DataFrame,
    listings: DataFrame,
    warehouse: Warehouse,
    run_dates: RunDates = None,
    *,
    market_type: str = BASE_STOCK,
    base_resolution: str | Sequence[str] = "1m",
    resolutions: Sequence[str] | None = None,
    fill: bool = True,
    zone: Zone = LOCAL_ZONE,
    calendar: Calendar = SESSIONS,
) -> DataFrame:
    """Load the latest response for each failed symbol and return the full report for the runs.

    The symbol's manifest entry is replaced and marked as ``retried``, even if it fails again. Other
    symbols keep their entries, files, rows and counts, and dates now owned by a later run are not
    overwritten. See :func:`update_prices` for the options.
    """
    job = PriceJob(warehouse, market_type, base_resolution, resolutions)
    failed, days = failed_entries(warehouse, run_dates, market_type, base_resolution)
    latest_responses, _ = latest_price_responses(responses, days, failed)
    grid = PriceGrid(job.bases if fill else (), calendar, zone)
    return job.retry(filter_market(latest_responses, listings, market_type), days, grid)


def symbol_reports(
    warehouse: Warehouse,
    market_type: str = BASE_STOCK,
    base_resolution: str | Sequence[str] = "1m",
) -> DataFrame:
    """Return the status, load metrics and run totals for each staged entry and target table."""
    job = PriceJob(warehouse, market_type, base_resolution, None)
    loads = load_log(warehouse, job.market.name).read().filter(col("job") == job.name)
    loads = loads.select(
        *RUN_SYMBOL_KEY, col("target").alias("resolution"), "rows", "volume"
    )
    entries = job.area.manifest.read().select(
        *RUN_SYMBOL_KEY, "status", "retried", "failed_count"
    )
    joined = entries.join(loads, list(RUN_SYMBOL_KEY))
    return join_per_date(joined, job.reports.read(), ["run_date", "resolution"]).select(
        *RUN_SYMBOL_KEY,
        *("resolution", "status", "retried"),
        coalesce("rows", lit(0)).alias("rows_loaded"),
        coalesce("volume", lit(0.0)).alias("volume"),
        col("total_exported").alias("run_rows"),
        col("loaded_symbols").alias("run_symbols"),
        col("failed_count").alias("run_failed"),
    )
