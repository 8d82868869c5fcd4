"""Read helpers that enable partition pruning on time-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidemark.functions.clock import DateLike, date_of, start_of_day, time_literal
from tidemark.operators.joins import join_per_date
from tidemark.sinks.table import Table


def read_before(table: Table, day: DateLike) -> DataFrame:
    """Read the rows dated before ``day``."""
    partition_field = table.split[0]
    df = table.scan()
    cutoff = time_literal(day)
    (time_col,) = partition_field.columns
    is_before_cutoff = col(time_col) < cutoff.cast(df.schema[time_col].dataType)
    filtered_df = df.filter(
        (col(partition_field.name) <= partition_field.label(cutoff)) & is_before_cutoff
    )
    return filtered_df.drop(*(field.name for field in table.split))


def read_on_dates(
    table: Table, dates_df: DataFrame, date_col: str = "day"
) -> DataFrame:
    """Read the rows whose date appears in ``date_col`` of ``dates_df``.

    The result is lazy. At execution time, Spark computes the distinct dates first and uses dynamic
    partition pruning to scan only the matching partitions.
    """
    partition_field = table.split[0]
    (time_col,) = partition_field.columns
    # Spark only plans dynamic partition pruning when the other side of the join has a filter.
    distinct_dates_df = (
        dates_df.groupBy(date_of(date_col).alias("_day")).count().filter("count > 0")
    )
    join_keys_df = distinct_dates_df.select(
        "_day", partition_field.label(start_of_day("_day")).alias(partition_field.name)
    )
    df = table.scan()
    dated_df = df.withColumn("_day", date_of(time_col))
    matched_df = join_per_date(
        dated_df, join_keys_df, [partition_field.name, "_day"], "left_semi"
    )
    return matched_df.select(*df.columns).drop(*(field.name for field in table.split))


def read_slices(table: Table, slices_df: DataFrame) -> DataFrame:
    """Read each (``symbol``, ``day``) slice in ``slices_df``, pruning as in :func:`read_on_dates`."""
    (time_col,) = table.split[0].columns
    join_keys_df = slices_df.select(
        col("symbol").alias("_symbol"), col("day").alias("_day")
    )
    join_condition = (col("symbol") == col("_symbol")) & (
        date_of(time_col) == col("_day")
    )
    return read_on_dates(table, slices_df).join(
        join_keys_df, join_condition, "left_semi"
    )
