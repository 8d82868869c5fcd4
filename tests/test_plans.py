"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col, when

from tests.support import get_physical_plan, get_sample_folder, settings
from tidemark.operators.joins import join_summary
from tidemark.queries.catalog import QUERIES
from tidemark.sources.landing import read_table

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield lambda query_name: get_physical_plan(
            QUERIES[query_name](spark, get_sample_folder("sf0.001"))
        )


def test_predicate_pushdown_and_column_pruning(plan):
    assert "LessThan(bar_date,2026-06-23)" in plan("history_plus_live")
    assert "StringStartsWith(symbol,41I1)" in plan("continuous_futures")
    assert "EqualTo(feed,orders)" in plan("map_order_columns")
    assert "body" not in plan("resolve_symbols")
    assert "volume" not in plan("adjusted_returns")


@pytest.mark.parametrize("name", ["map_order_columns"])
def test_retries_are_deduplicated_without_sorting_payloads(plan, name):
    assert "Sort" not in plan(name)


def test_top_page_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan("top_spend_page"))


def test_join_summary_splits_skewed_partitions(spark):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000)
    df = spark.range(30_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_physical_plan(joined_df)
