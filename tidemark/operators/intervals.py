"""Binned range join between dated rows and the date ranges that contain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    sequence,
    unix_date,
    when,
)

from tidemark.functions.columns import all_of


def join_date_ranges(
    df: DataFrame,
    date_col: Column,
    ranges_df: DataFrame,
    bound_cols: tuple[str, str],
    keys: Sequence[str],
    bin_days: int = 32,
) -> DataFrame:
    """Left join ``df`` to ``ranges_df`` on ``keys`` where ``date_col`` is within ``bound_cols``.

    Both bounds are inclusive, and a null bound is open-ended. The result has the columns of ``df``
    followed by those of ``ranges_df``, excluding its keys and bounds.

    Joining on the keys alone would compare each row with every range for its key in a single task.
    Instead, dates are binned, each range is exploded into the bins it overlaps, and the bin is added
    to the join key. Each row is then compared only with nearby ranges, and a hot key is spread across
    bins. Ranges are first clipped to their key's date span in ``df`` to limit row replication.
    """

    def to_bin(value: Column) -> Column:
        return floor(unix_date(value) / bin_days)

    binned_df = df.withColumns({"_day": date_col, "_bin": to_bin(date_col)})
    bin_bounds_df = binned_df.groupBy(*keys).agg(
        F.min("_bin").alias("_low"), F.max("_bin").alias("_high")
    )
    start, end = map(col, bound_cols)
    min_bin = greatest(to_bin(start), "_low")
    max_bin = least(to_bin(end), "_high")
    bins = explode(
        when(isnotnull("_low") & (min_bin <= max_bin), sequence(min_bin, max_bin))
    )
    key_aliases = {name: f"_range_{name}" for name in [*keys, "_bin"]}
    exploded_df = (
        ranges_df.join(bin_bounds_df, list(keys))
        .withColumn("_bin", bins)
        .withColumnsRenamed(key_aliases)
    )

    row_date = col("_day")
    keys_match = all_of(col(left) == col(right) for left, right in key_aliases.items())
    in_range = row_date.between(coalesce(start, row_date), coalesce(end, row_date))
    joined_df = binned_df.join(exploded_df, keys_match & in_range, "left")
    return joined_df.drop(
        "_day", "_bin", "_low", "_high", *key_aliases.values(), *bound_cols
    )
