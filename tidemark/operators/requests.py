"""Date windows to request for each run of a marketing feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, when

from tidemark.functions.columns import case_when
from tidemark.functions.lookback import lookback_window

# Orders can change for this many days, and the payout feed is not read before this date.
LOOKBACK_DAYS = 90
FIRST_PAYOUT_DATE = date(2026, 4, 1)

# Days of ad report history to backfill on the initial load.
AD_HISTORY_DAYS = 14

_ACCOUNT_KEY = ["feed", "account_id"]


def _date_windows_array(*bounds: tuple[Column, Column]) -> Column:
    return array(
        *(
            struct(start.alias("start_date"), end.alias("end_date"))
            for start, end in bounds
        )
    )


def request_windows(requests_df: DataFrame, completed_df: DataFrame) -> DataFrame:
    """Return one row per request and date window, with ``window_no`` numbered latest first.

    Both inputs have ``feed``, ``account_id`` and ``run_date``. Orders and payouts use a rolling
    window. Conversions and ads request the previous day, unless ``completed_df`` has no earlier run
    for the feed and account. That request is flagged ``is_initial`` and backfills all conversions
    (both dates null) or two weeks of ads in daily windows. Unknown feeds produce no rows.
    """
    yesterday = lookback_window("run_date", 0, 1)
    null_date = lit(None).cast("date")
    incremental_windows = {
        "conversions": _date_windows_array(yesterday),
        "ad_report": _date_windows_array(yesterday),
        "orders": _date_windows_array(lookback_window("run_date", LOOKBACK_DAYS)),
        "payouts": _date_windows_array(
            lookback_window("run_date", LOOKBACK_DAYS, 1, FIRST_PAYOUT_DATE)
        ),
    }
    ad_days = (
        lookback_window("run_date", 0, offset + 1) for offset in range(AD_HISTORY_DAYS)
    )
    initial_windows = {
        "conversions": _date_windows_array((null_date, null_date)),
        "ad_report": _date_windows_array(*ad_days),
    }

    first_runs_df = completed_df.groupBy(*_ACCOUNT_KEY).agg(
        F.min("run_date").alias("_first_completed")
    )
    has_history = (col("_first_completed") < col("run_date")).eqNullSafe(True)
    flagged_df = requests_df.join(first_runs_df, _ACCOUNT_KEY, "left").select(
        *_ACCOUNT_KEY,
        "run_date",
        (col("feed").isin(*initial_windows) & ~has_history).alias("is_initial"),
    )
    backfill = when(col("is_initial"), case_when("feed", initial_windows))
    windows = backfill.otherwise(case_when("feed", incremental_windows))
    return flagged_df.select(
        "*", posexplode(windows).alias("_index", "_window")
    ).select(
        *_ACCOUNT_KEY,
        "run_date",
        (col("_index") + 1).alias("window_no"),
        "is_initial",
        "_window.*",
    )
