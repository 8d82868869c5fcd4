"""Helpers for building column expressions and projections."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, nanvl, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are treated literally."""
    return col("`{}`".format(name.replace("`", "``")))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def case_when(key: ColumnOrName, cases: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in ``cases``, defaulting to null. Only the matching branch is evaluated."""
    key = as_column(key)
    (first_key, value), *other_cases = cases.items()
    case_expr = when(key == first_key, value)
    for case_key, value in other_cases:
        case_expr = case_expr.when(key == case_key, value)
    return case_expr


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN would otherwise propagate through ``max`` and ``sum``."""
    return nanvl(value, lit(None).cast("double"))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every double column."""
    double_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(double_cols) if double_cols else df


def get_variant_columns(df: DataFrame) -> list[str]:
    """Return the names of the VARIANT columns."""
    return [name for name, dtype in df.dtypes if dtype == "variant"]


def cast_variants_to_string(df: DataFrame) -> DataFrame:
    """Cast VARIANT columns to strings (JSON if nested) for systems without VARIANT support."""
    string_cols = {name: named(name).cast("string") for name in get_variant_columns(df)}
    return df.withColumns(string_cols) if string_cols else df


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a payload several times. Generator output is not inlined.
    """
    struct_col = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(struct_col)))
