"""Command-line interface for running a job against a warehouse or a query over a landing folder."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.models import approval, conversion, volume_profiles
from tidemark.plans import (
    ad_download,
    adjustments,
    ads,
    affiliates,
    bar_history,
    events,
    exports,
    extracts,
    fetching,
    ledger,
    live_bars,
    maintenance,
    marketing,
    price_retry,
    price_warehouse,
    prices,
    staged_files,
)
from tidemark.queries.catalog import QUERIES
from tidemark.session import build_session
from tidemark.sources.landing import BATCH_BYTES, stream_table
from tidemark.sources.remote import Service
from tidemark.streaming import market as market_streams
from tidemark.streaming import marketing as marketing_streams
from tidemark.streaming import ticks as tick_streams
from tidemark.warehouse import Warehouse

Job = Callable[..., Any]

_BATCH_JOBS = (
    fetching.fetch_market_feed,
    fetching.fetch_failed_prices,
    fetching.fetch_report_pages,
    ad_download.fetch_ad_report,
    ad_download.downloaded_ad_rows,
    fetching.plan_marketing_requests,
    prices.stage_price_runs,
    prices.update_prices,
    prices.update_coarse_prices,
    prices.reload_prices,
    prices.backfill_daily_prices,
    prices.load_staged_prices,
    prices.load_staged_folders,
    price_retry.retry_failed_prices,
    price_retry.symbol_reports,
    price_warehouse.run_price_jobs,
    price_warehouse.price_job_reports,
    events.update_events,
    events.digest_events,
    events.load_staged_events,
    events.load_staged_event_folders,
    staged_files.screen_staged_files,
    staged_files.archive_staged_files,
    staged_files.expire_staged_runs,
    adjustments.publish_adjustment_ranges,
    adjustments.build_adjusted_table,
    adjustments.refresh_adjusted_table,
    adjustments.update_adjusted_table,
    live_bars.store_partial_bars,
    live_bars.merge_live_bars,
    ads.sync_ad_spend,
    ads.sync_ad_pages,
    affiliates.sync_conversions,
    affiliates.sync_orders,
    affiliates.sync_payouts,
    marketing.run_marketing_day,
    extracts.extract_page_records,
    extracts.audit_feed_fields,
    extracts.export_conversions,
    exports.export_to_database,
    exports.export_to_rest,
    exports.export_to_csv,
    ledger.upsert_order_fields,
    ledger.register_order_ids,
    ledger.delete_orders,
    maintenance.import_minute_bars,
    maintenance.import_daily_bars,
    maintenance.import_events,
    maintenance.import_ledger,
    bar_history.append_bar_history,
    bar_history.current_bars,
    bar_history.compact_bar_history,
    maintenance.compact_keyed_table,
    maintenance.index_table_keys,
    maintenance.copy_actions_and_events,
    maintenance.list_obsolete_paths,
    approval.predict_approvals,
    conversion.predict_conversion_rates,
    volume_profiles.cluster_symbols,
)
# The first input of each of these jobs is read as a streaming DataFrame.
_STREAMING_JOBS = (
    tick_streams.stream_daily_bars,
    tick_streams.stream_minute_bars,
    tick_streams.stream_provisional_bars,
    market_streams.stream_price_reload,
    market_streams.stream_bar_rollup,
    market_streams.stream_event_alerts,
    marketing_streams.stream_conversion_pages,
    marketing_streams.stream_payouts,
    marketing_streams.stream_ad_spend,
)
JOBS: dict[str, Job] = {job.__name__: job for job in (*_BATCH_JOBS, *_STREAMING_JOBS)}

# Maps each job input parameter to the landing table it is read from.
_INPUT_TABLES = {
    "listings": "listings",
    "responses": "market_responses",
    "coarse_responses": "coarse_responses",
    "entries": "staged_files",
    "minute_bars": "minute_bars",
    "revisions": "minute_bars",
    "daily_bars": "daily_bars",
    "ticks": "live_ticks",
    "actions": "corporate_actions",
    "events": "market_events",
    "ad_rows": "ad_rows",
    "pages": "report_pages",
    "records": "payout_records",
    "ledger": "payout_ledger",
}


def run_job(
    job: Job,
    landing: str,
    warehouse: Warehouse,
    options: Mapping[str, Any],
    batch_bytes: int = BATCH_BYTES,
) -> Any:
    """Run a job with its input tables and ``options``.

    Inputs are read from ``landing``. Batch inputs also include data fetched into the warehouse.
    """
    param_names = list(inspect.signature(job).parameters)
    kwargs = {"warehouse": warehouse, **options}
    if "service" in options:
        kwargs["service"] = Service(**options["service"])
    for name in filter(_INPUT_TABLES.__contains__, param_names):
        table_name = _INPUT_TABLES[name]
        if job in _STREAMING_JOBS and name == param_names[0]:
            kwargs[name] = stream_table(
                warehouse.spark, landing, table_name, batch_bytes
            )
        else:
            kwargs[name] = fetching.read_landed_and_fetched(
                landing, warehouse, table_name
            )
    return job(**kwargs)


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--landing", default=".", help="the folder with the raw tables"
    )
    common_parser.add_argument("--config", type=Path, help="a JSON file with options")
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="an option, as JSON or plain text; it overrides the file's",
    )
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs and queries")
    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("name", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--warehouse", required=True, help="the folder with the warehouse's tables"
    )
    run_parser.add_argument(
        "--buckets",
        type=int,
        default=Warehouse.buckets,
        help="folders per adjusted year",
    )
    run_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input in a stream's batch",
    )
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a query"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="QUERY")
    query_parser.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    return parser


def _get_option_parameters(function: Job) -> list[inspect.Parameter]:
    injected_names = {"spark", "folder", "warehouse", *_INPUT_TABLES}
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in injected_names
    ]


def _print_jobs_and_queries() -> None:
    for title, functions in (("Jobs", JOBS), ("Queries", QUERIES)):
        print(f"{title}:")
        for name, function in functions.items():
            options = ", ".join(
                option.name for option in _get_option_parameters(function)
            )
            print(
                f"  {name}({options})\n      {inspect.getdoc(function).splitlines()[0]}"
            )


def _run_command(
    spark: SparkSession, args: argparse.Namespace, options: Mapping[str, Any]
) -> Any:
    if args.command == "run":
        warehouse = Warehouse(spark, args.warehouse, args.buckets)
        job = JOBS[args.name]
        return run_job(job, args.landing, warehouse, options, args.batch_bytes)
    result_df = QUERIES[args.name](spark, args.landing, **options)
    return result_df if args.output is None else result_df.write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs_and_queries()
        return

    options = json.loads(args.config.read_text("utf-8")) if args.config else {}
    options.update(args.set)
    function = (JOBS if args.command == "run" else QUERIES)[args.name]
    try:
        inspect.Signature(_get_option_parameters(function)).bind(**options)
    except TypeError as error:
        parser.error(f"{args.name}: {error}")

    logging.basicConfig()
    logging.getLogger("tidemark").setLevel(logging.INFO)
    result = _run_command(build_session(f"tidemark {args.name}"), args, options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
