"""Extraction of corporate actions from company news, to detect unrecorded actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    replace,
    try_divide,
    when,
)

from tidemark.functions.columns import with_columns_evaluated_once
from tidemark.functions.typed import read_date, read_number
from tidemark.operators.adjustment import ACTION_KEY

TERM_COLUMNS = ("cash_amount", "bonus_rate", "issue_rate", "issue_price")

# Patterns for announcement text. A ratio 'a:b' means b new shares for every a shares held.
_AMOUNT_PATTERN = r"(?<![\d.,])((?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?)"
_RATIO_PATTERN = r"(\d++) ?: ?(\d++(?:\.\d++)?)"
_EX_DATE_PATTERN = r"\bex[- ]date:? (\d{4}-\d\d-\d\d)\b"
_CASH_PATTERNS = (
    rf"\bcash dividend of {_AMOUNT_PATTERN}(?![\d.,]*+%)",
    rf"\bpays {_AMOUNT_PATTERN} in cash\b",
)
_STOCK_DIVIDEND_PATTERN = rf"{_AMOUNT_PATTERN}% stock dividend\b"
_BONUS_PATTERN = rf"\bbonus shares {_RATIO_PATTERN}"
_RIGHTS_PATTERN = rf"\brights issue {_RATIO_PATTERN}(?: at {_AMOUNT_PATTERN})?"


def _extract_group(pattern: str, group: int = 1) -> Column:
    return regexp_extract("event_text", f"(?i){pattern}", group)


def _extract_amount(pattern: str, group: int = 1) -> Column:
    return read_number(replace(_extract_group(pattern, group), lit(",")))


def _extract_ratio(pattern: str) -> Column:
    return try_divide(_extract_amount(pattern, 2), _extract_amount(pattern, 1))


def announced_actions(events: DataFrame) -> DataFrame:
    """Extract one row per symbol and ex-date from current ``events`` that state at least one term.

    Each term comes from the latest announcement that states it, and is null if none does.
    ``evidence`` is the text of the latest announcement.
    """
    with_ex_date = with_columns_evaluated_once(
        events, {"ex_date": read_date(_extract_group(_EX_DATE_PATTERN))}
    )
    terms = {
        "cash_amount": coalesce(*map(_extract_amount, _CASH_PATTERNS)),
        "bonus_rate": coalesce(
            _extract_ratio(_BONUS_PATTERN),
            _extract_amount(_STOCK_DIVIDEND_PATTERN) / 100,
        ),
        "issue_rate": _extract_ratio(_RIGHTS_PATTERN),
        "issue_price": _extract_amount(_RIGHTS_PATTERN, 3),
    }
    parsed = with_columns_evaluated_once(
        with_ex_date.filter(isnotnull("ex_date")), terms
    )
    event_epoch = col("event_epoch")
    return (
        parsed.filter(coalesce(*TERM_COLUMNS).isNotNull())
        .groupBy(*ACTION_KEY)
        .agg(
            *(
                max_by(term, when(isnotnull(term), event_epoch)).alias(term)
                for term in TERM_COLUMNS
            ),
            count("*").alias("announcements"),
            F.max("event_time").alias("announced_at"),
            max_by("event_text", event_epoch).alias("evidence"),
        )
    )


def propose_actions(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the :func:`announced_actions` that have no matching row in ``actions``."""
    existing_keys = actions.select(*ACTION_KEY).distinct()
    return announced_actions(events).join(existing_keys, list(ACTION_KEY), "left_anti")
