"""Test the blockwise operators against pure Python references, on groups spanning many blocks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, desc, floor

from tests.support import assert_same_rows, create_df
from tidemark.operators import ordered

SCHEMA = "grp STRING, at BIGINT, value INT"


@pytest.fixture(scope="module")
def groups():
    """Return rows for a hot key, a null key and a single-row key, with many repeated values."""
    rng = random.Random(7)
    group_sizes = {"hot": 400, None: 40, "single": 1}
    return {
        key: [
            (key, position, rng.choice([1, 1, 1, 2, -3]))
            for position in sorted(rng.sample(range(-500, 500), size))
        ]
        for key, size in group_sizes.items()
    }


@pytest.fixture
def rows(spark, groups):
    return create_df(
        spark, SCHEMA, [row for group in groups.values() for row in reversed(group)]
    )


@pytest.fixture(params=[1, 16, 10_000])
def block(request):
    return floor(col("at") / request.param)


def test_running_totals(rows, groups, block):
    expected = [
        (*row, running_total, sum(value for _, _, value in group))
        for group in groups.values()
        for row, running_total in zip(group, accumulate(value for _, _, value in group))
    ]
    totals_df = ordered.running_totals(
        rows, ["grp"], ["at"], block, {"value": col("value")}
    )
    assert_same_rows(totals_df.collect(), expected)


def test_ranks_are_consecutive_across_range_partitions_with_ties(rows, groups):
    expected = [
        (*row, rank)
        for group in groups.values()
        for rank, row in enumerate(
            sorted(group, key=lambda row: (-row[2], row[1])), start=1
        )
    ]
    assert_same_rows(
        ordered.ranked(rows, ["grp"], [desc("value"), "at"], {}).collect(), expected
    )


def test_with_previous(rows, groups, block):
    expected = [
        (*row, previous_row and previous_row[1])
        for group in groups.values()
        for previous_row, row in zip([None, *group], group)
    ]
    lagged_df = ordered.with_previous(rows, ["grp"], "at", block, ["at"])
    assert_same_rows(lagged_df.select(*rows.columns, "previous.at").collect(), expected)


def test_collapse_to_periods(rows, groups, block):
    expected = []
    for key, group in groups.items():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        period_ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][2], run[0][1], end, len(run))
            for run, end in zip(runs, period_ends)
        ]
    assert_same_rows(
        ordered.collapse_to_periods(rows, ["grp"], "at", "value", block).collect(),
        expected,
    )
