"""Resumable daily marketing pipeline that syncs ads, conversions and payouts, in that order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tidemark.functions.clock import DateLike, as_date, date_literal
from tidemark.functions.columns import total
from tidemark.plans.ads import sync_ad_spend
from tidemark.plans.affiliates import sync_conversions, sync_payouts
from tidemark.sinks.layout import WriteDistribution
from tidemark.sinks.loading import partitions_for_dates
from tidemark.warehouse import Warehouse

TASKS = ("ads", "conversions", "payouts")
RUN_LOG_SCHEMA = "run_date DATE, task STRING, task_order INT, rows_written BIGINT"


def run_marketing_day(
    ad_rows: DataFrame,
    pages: DataFrame,
    warehouse: Warehouse,
    run_date: DateLike,
    *,
    keyword: str,
    with_history: bool = True,
    stop_after: str = TASKS[-1],
) -> DataFrame:
    """Run the day's pending tasks in order, through ``stop_after``, and return its run log.

    Each task is logged after it commits and before the next one starts. If the run is interrupted
    between the commit and the log write, the task reruns, which is safe because it is idempotent.
    """
    if stop_after not in TASKS:
        raise ValueError(
            f"Unknown task {stop_after!r}; choose from {', '.join(TASKS)}."
        )
    day = as_date(run_date)
    sync_options = {"with_history": with_history}
    tasks = {
        "ads": lambda: sync_ad_spend(
            ad_rows, warehouse, day, keyword=keyword, **sync_options
        ),
        "conversions": lambda: _exported(
            sync_conversions(pages, warehouse, day, **sync_options)
        ),
        "payouts": lambda: _exported(sync_payouts(pages, warehouse, day)),
    }
    run_log = warehouse.per_run(
        "marketing_run_log", RUN_LOG_SCHEMA, spread=WriteDistribution.AS_IS
    )
    completed_tasks = {
        entry.task for entry in run_log.read(partitions_for_dates([day])).collect()
    }
    for task_order, task in enumerate(TASKS[: TASKS.index(stop_after) + 1], start=1):
        if task not in completed_tasks:
            entry = {
                "run_date": date_literal(day),
                "task": lit(task),
                "task_order": lit(task_order),
                "rows_written": lit(tasks[task]()),
            }
            run_log.append(warehouse.spark.range(1, numPartitions=1).withColumns(entry))
    return (
        run_log.read(partitions_for_dates([day]))
        .groupBy("task", "task_order")
        .agg(
            F.sum("rows_written").alias("rows_written"),
            count("*").cast("int").alias("times_completed"),
        )
    )


def _exported(report: DataFrame) -> int:
    return report.agg(total("exported_records")).first()[0]
