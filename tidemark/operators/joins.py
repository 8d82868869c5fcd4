"""Joins to aggregated tables that tolerate data skew on a key or date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``summary_df``, an aggregate with one row per value of ``keys``.

    Adaptive query execution (AQE) broadcasts the summary if it is small, and otherwise splits skewed
    partitions across tasks. Skew handling requires a new shuffle on both sides of the join, but a
    plain join would reuse the aggregation's partitioning. Adding a hash of the keys to the join key
    forces that shuffle.
    """
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_hash", key_hash).join(
        summary_df.withColumn("_hash", key_hash), [*keys, "_hash"], how
    )
    return joined_df.drop("_hash")


def join_per_date(
    df: DataFrame, per_date_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a narrow table with one row per date to ``df``, avoiding a shuffle.

    ``per_date_df`` has at most 366 rows per year regardless of the size of its source, so it is
    safe to broadcast.
    """
    return df.join(broadcast(per_date_df), list(keys), how)
