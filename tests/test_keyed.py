"""Tests for pure DataFrame transformations: deduplication, upserts and required-column checks."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import create_df, rows_of
from tidemark.operators import keyed
from tidemark.operators.rejects import split_incomplete


@pytest.fixture
def target(spark):
    return create_df(
        spark, "id BIGINT, amount DOUBLE, note STRING", [(1, 10, "x"), (2, 20, "y")]
    )


def test_latest_by_key_returns_entire_row_including_nulls(spark):
    rows = [
        (1, 2, 1, None),
        (1, 1, 2, "inserted later"),
        (None, 1, 3, "a"),
        (None, 1, 4, "b"),
    ]
    versions_df = create_df(spark, "id INT, version INT, seq INT, text STRING", rows)
    latest_df = keyed.latest_by_key(versions_df, ["id"], ["version", "seq"])
    assert rows_of(latest_df) == [rows[3], rows[0]]


def test_upsert_overwrites_source_columns_even_with_null(spark, target):
    source_df = create_df(spark, "id BIGINT, amount DOUBLE", [(2, None), (3, 30)])
    assert rows_of(keyed.upsert(target, source_df, ["id"], "action")) == [
        (1, 10, "x", "kept"),
        (2, None, "y", "updated"),
        (3, 30, None, "inserted"),
    ]


def test_upsert_never_matches_null_keys(spark):
    df = create_df(
        spark, "id INT, day INT, amount INT", [(1, None, 5), (1, None, 6), (1, 1, 7)]
    )
    assert keyed.upsert(df, df, ["id", "day"]).count() == 5


def test_upsert_fails_on_duplicate_source_keys(spark, target):
    source_df = create_df(spark, "id BIGINT, amount DOUBLE", [(3, 1), (3, 2)])
    with pytest.raises(SparkRuntimeException, match='repeats the key {"id":3}'):
        keyed.upsert(target, source_df, ["id"]).collect()


def test_upsert_ignores_older_versions(spark, target):
    source_df = create_df(
        spark, "id BIGINT, amount DOUBLE", [(1, 9), (2, 25), (2, 21), (3, 1)]
    )
    latest_df = keyed.latest_by_key(source_df, ["id"], ["amount"])
    merged_df = keyed.upsert(target, latest_df, ["id"], version=["amount"])
    assert rows_of(merged_df) == [(1, 10, "x"), (2, 25, "y"), (3, 1, None)]


def test_missing_rows_are_deduplicated_by_key(spark, target):
    source_df = create_df(spark, "id BIGINT", [(2,), (3,), (3,)])
    assert rows_of(keyed.missing_rows(target, source_df, ["id"])) == [(3,)]


@pytest.mark.parametrize("most_to_broadcast", [0, 10])
def test_last_attempts_supersede_earlier_ones(spark, monkeypatch, most_to_broadcast):
    monkeypatch.setattr(keyed, "_MAX_BROADCAST_RETRIES", most_to_broadcast)
    rows = [
        (None, 1, "a"),
        (None, 5, None),
        ("x", 4, "b"),
        ("x", 2, "c"),
        ("y", 3, "d"),
    ]
    attempts_df = create_df(spark, "key STRING, id INT, body STRING", rows)
    assert rows_of(keyed.last_attempts(attempts_df, ["key"], "id")) == [
        rows[1],
        rows[2],
        rows[4],
    ]


def test_incomplete_rows_are_rejected_with_all_reasons(spark):
    complete_df, rejected_df = split_incomplete(
        create_df(spark, "a INT, b INT", [(1, 2), (None, None)]), "ab"
    )
    assert rows_of(complete_df) == [(1, 2)]
    assert rows_of(rejected_df, "reason") == [("no usable a; no usable b",)]
