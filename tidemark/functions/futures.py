"""Index futures calendar: expiry dates, rolling aliases and contract codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    lit,
    next_day,
    pmod,
    substr,
    trunc,
    when,
    year,
)

from tidemark.functions.columns import ColumnOrName, as_column, case_when

# Rolling aliases: the front month, the month after it and the next two quarter ends.
ALIASES = ("VN30F1M", "VN30F2M", "VN30F1Q", "VN30F2Q")

# Contract code format: prefix, year letter, month as one hex digit, suffix.
CODE_PREFIX = "41I1"
CODE_SUFFIX = "000"
YEAR_LETTERS = "ABCDEFGHJKLMNPQRSTVWX"
YEAR_LETTERS_START_YEAR = 2020


def contract_expiry(day: ColumnOrName) -> Column:
    """Return the expiry date in the month of ``day``: the third Thursday (first after the 14th)."""
    return next_day(date_add(trunc(day, "month"), 13), "Thu")


def front_month(day: ColumnOrName) -> Column:
    """Return the first day of the front month. It rolls the day after expiry, not on expiry day."""
    return add_months(
        trunc(day, "month"), (as_column(day) > contract_expiry(day)).cast("int")
    )


def contract_month(alias: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the first day of the contract month of ``alias`` on ``day``, or null if not an alias."""
    front = front_month(day)
    months_to_quarter_end = 4 - (F.month(front) + 1) % 3
    month_offsets = dict(
        zip(ALIASES, (0, 1, months_to_quarter_end, months_to_quarter_end + 3))
    )
    return add_months(front, case_when(alias, month_offsets))


def contract_code(month: ColumnOrName) -> Column:
    """Return the exchange code of the contract that expires in ``month``."""
    year_index = pmod(year(month) - YEAR_LETTERS_START_YEAR, lit(len(YEAR_LETTERS)))
    year_letter = substr(lit(YEAR_LETTERS), year_index + 1, lit(1))
    return concat(
        lit(CODE_PREFIX), year_letter, F.hex(F.month(month)), lit(CODE_SUFFIX)
    )


def resolve_alias(symbol: ColumnOrName, day: ColumnOrName) -> Column:
    """Resolve ``symbol`` to its contract code on ``day``, or null if it is not an alias."""
    return when(
        as_column(symbol).isin(*ALIASES), contract_code(contract_month(symbol, day))
    )
