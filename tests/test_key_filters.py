"""Tests that Bloom filters have no false negatives and skip most files for small batches."""

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.support import create_df, rows_of
from tidemark.sinks import key_filters, loading
from tidemark.sinks.key_filters import KeyFilters
from tidemark.sinks.layout import by_value

KEY = ["account", "code"]
SCHEMA = "account INT, code STRING, shop STRING"
SHOPS = ["north", "a b+c%41/é", "south", "west"]


@pytest.fixture
def orders(spark, warehouse):
    """Create four partitions with interleaved keys, so key ranges cannot be used to prune them."""
    table = warehouse.table("orders", split=[by_value("shop")], order=KEY)
    code = concat(lit("order-"), "id")
    shop = lit(SHOPS)[(col("id") % 4).cast("int")]
    df = spark.range(20_000).select(col("id") % 3, code, shop)
    table.overwrite(df.toDF("account", "code", "shop"))
    return table


def keys(spark, *order_ids):
    return create_df(spark, SCHEMA, [(n % 3, f"order-{n}", "new") for n in order_ids])


def test_reads_only_files_containing_matching_keys(spark, orders):
    filters = KeyFilters(orders, KEY)
    absent_ids = range(20_000, 21_000)
    assert filters.possible_matches(keys(spark, *absent_ids)).inputFiles() == []
    matches_df = filters.possible_matches(keys(spark, 5, 9, *absent_ids))
    assert len(matches_df.inputFiles()) == 1
    assert matches_df.filter(col("code").isin("order-5", "order-9")).count() == 2


def test_filters_have_no_false_negatives(spark, warehouse):
    table = warehouse.table("single", split=[by_value("code")])
    table.overwrite(keys(spark, *range(30)))
    matches_df = KeyFilters(table, KEY).possible_matches(keys(spark, *range(0, 60, 2)))
    assert rows_of(matches_df) == rows_of(keys(spark, *range(0, 30, 2)), *KEY)


def test_large_batch_falls_back_to_key_scan(spark, orders, monkeypatch):
    monkeypatch.setattr(key_filters, "_FEW_TESTS", 0)
    assert (
        loading.insert_missing_into(orders, keys(spark, *range(14_000, 20_005)), KEY)
        == 5
    )
    assert key_filters.list_filter_tables(orders) == []
