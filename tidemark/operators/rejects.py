"""Quarantine records with missing required values so that a bad record does not fail the load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, isnotnull, isnull, when

from tidemark.functions.columns import all_of


def split_incomplete(
    df: DataFrame, required_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with no nulls in ``required_cols`` and rejects with a ``reason``."""
    is_complete = all_of(isnotnull(name) for name in required_cols)
    reasons = [when(isnull(name), f"no usable {name}") for name in required_cols]
    rejected_df = df.filter(~is_complete).withColumn(
        "reason", concat_ws("; ", *reasons)
    )
    return df.filter(is_complete), rejected_df
