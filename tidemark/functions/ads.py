"""Column expressions for ad reports."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from fractions import Fraction
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    substring_index,
    try_divide,
    when,
)

from tidemark.functions.columns import ColumnOrName, as_column

METRIC_COLUMNS = ("impressions", "clicks", "conversions", "money")

_LEADING_ID_PATTERN = r"^[ \t\r\n]*+([0-9]++)(?: |[ \t\r\n]*+\z)"
_DAY_MONTH_YEAR_PATTERN = r"^\d\d?/\d\d?/(?!0000)\d{4}\z"


def campaign_id(campaign: ColumnOrName) -> Column:
    """Extract the first word of a campaign name as a string, or null if it is not all digits."""
    return nullif(regexp_extract(campaign, _LEADING_ID_PATTERN, 1), lit(""))


def report_date(day: ColumnOrName) -> Column:
    """Parse a day/month/year date with optional zero padding. Invalid dates become null."""
    day = as_column(day)
    month = substring_index(substring_index(day, "/", 2), "/", -1)
    iso = concat_ws(
        "-", substring_index(day, "/", -1), month, substring_index(day, "/", 1)
    )
    return when(day.rlike(_DAY_MONTH_YEAR_PATTERN), iso.try_cast("date"))


def matches_report_dates(day: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether the :func:`report_date` is in ``dates``. Supports predicate pushdown."""
    date_strings = {
        f"{dt.day:0{day_width}d}/{dt.month:0{month_width}d}/{dt.year:04d}"
        for dt, day_width, month_width in product(dates, (1, 2), (1, 2))
    }
    return as_column(day).isin(*sorted(date_strings))


def has_keyword(campaign: ColumnOrName, keyword: str) -> Column:
    """Check whether a campaign name contains ``keyword`` as a case-insensitive substring."""
    return as_column(campaign).rlike(f"(?iu){re.escape(keyword)}")


def unit_costs() -> dict[str, Column]:
    """Return expressions for CPM, CPC, cost per conversion and CTR (as a percentage).

    The ratios are computed per row, so aggregate the metrics first. Division by zero returns null.
    """
    impressions, clicks, conversions, spend = (
        col(name).cast("double") for name in METRIC_COLUMNS
    )
    return {
        "cpm": try_divide(spend * 1000, impressions),
        "cpc": try_divide(spend, clicks),
        "cp": try_divide(spend, conversions),
        "ctr": try_divide(clicks * 100, impressions),
    }


def reaches_share(
    running_total: ColumnOrName, total: ColumnOrName, share: float
) -> Column:
    """Check whether ``running_total`` is at least ``share`` of ``total``, using an exact fraction.

    The result is false if ``total`` is null or zero.
    """
    running_total = as_column(running_total)
    total = as_column(total)
    share = Fraction(str(share))
    meets_threshold = running_total * share.denominator >= total * share.numerator
    return total.isNotNull() & (total != 0) & meets_threshold
