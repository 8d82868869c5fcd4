"""Skew-tolerant window computations over groups of any size.

A plain window sorts each group in a single task, which fails when the data is heavily skewed toward
one day, account or order. These operators split each group into *blocks* of consecutive rows,
compute within each block, and run the group-wide window over per-block summaries only.

The ``block`` expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tidemark.functions.columns import ColumnOrName, total
from tidemark.session import reliable_checkpoint


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    block: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's cumulative sum as ``running_<name>`` and group sum as ``total_<name>``."""
    block_keys = [*group_cols, "_block"]
    running_cols = {f"running_{name}": amount for name, amount in amounts.items()}
    total_cols = {f"total_{name}": f"running_{name}" for name in amounts}
    df = df.withColumns({"_block": block, "_is_row": lit(True), **running_cols})

    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums_df = df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in running_cols)
    )
    # Seed each block with an offset row that holds the sum of all preceding blocks.
    offsets_df = block_sums_df.select(
        *block_keys,
        lit(False).alias("_is_row"),
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(name)
            for name in running_cols
        ),
        *(
            coalesce(F.sum(source).over(all_blocks), lit(0)).alias(name)
            for name, source in total_cols.items()
        ),
    )

    block_window = Window.partitionBy(*block_keys).orderBy("_is_row", *order_cols)
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in [*running_cols, *total_cols]
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a 1-based row number per group as ``rank``, and :func:`running_totals` of ``amounts``.

    Range partitions are used as blocks to keep them balanced under skew. Partition boundaries are
    sampled and could change on a retry, so the data is checkpointed right after repartitioning.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    amounts = {**amounts, "rows": lit(1)}
    totals_df = running_totals(
        reliable_checkpoint(partitioned_df),
        group_cols,
        order_cols,
        col("_range"),
        amounts,
    )
    return totals_df.withColumnRenamed("running_rows", "rank").drop(
        "_range", "total_rows"
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``; null for a group's first row."""
    values = struct(*columns)
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(values).over(block_window),
            "_last": last(values).over(full_block_window),
        }
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    first_rows_df = lagged_df.filter(isnull("previous")).withColumn(
        "previous", lag("_last").over(group_window)
    )
    return (
        lagged_df.filter(isnotnull("previous"))
        .unionByName(first_rows_df)
        .drop("_block", "_last")
    )


def collapse_to_periods(
    observations_df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    value: str,
    block: Column,
) -> DataFrame:
    """Collapse consecutive observations with the same ``value`` into periods (gaps and islands).

    The input must have one row per group and time. Each period has ``valid_from``, ``valid_to``
    (the next period's start; null for the last) and its observation count in ``sightings``.
    """
    initial_periods_df = observations_df.select(
        *group_cols,
        block.alias("_block"),
        value,
        col(time_col).alias("valid_from"),
        lit(None).cast(observations_df.schema[time_col].dataType).alias("valid_to"),
        lit(1).alias("sightings"),
    )
    block_periods_df = _merge_adjacent_periods(
        initial_periods_df, [*group_cols, "_block"], value
    ).drop("_block")
    # Only a block's first and last periods can extend into another block, so only those share a
    # window partition. Every other period gets its own partition key.
    is_boundary = (col("_period") == 1) | isnull("valid_to")
    keyed_df = block_periods_df.withColumn(
        "_alone", when(~is_boundary, col("valid_from"))
    )
    return _merge_adjacent_periods(keyed_df, [*group_cols, "_alone"], value).drop(
        "_period", "_alone"
    )


def _merge_adjacent_periods(
    periods_df: DataFrame, partition_cols: Sequence[str], value: str
) -> DataFrame:
    """Merge open-ended periods with adjacent later ones of equal value, then fill ``valid_to``."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    same_value = lag(value).over(window) == col(value)
    is_continuation = same_value & lag("valid_to").over(window).isNull()
    numbered_df = periods_df.withColumn(
        "_period", F.sum(when(is_continuation, 0).otherwise(1)).over(window)
    )
    merged_df = numbered_df.groupBy(*partition_cols, "_period", value).agg(
        F.min("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
        total("sightings").alias("sightings"),
    )
    return merged_df.withColumn(
        "valid_to", coalesce("valid_to", lead("valid_from").over(window))
    )
