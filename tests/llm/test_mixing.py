"""Tests for water-filling allocation of source targets and the resampling that meets them."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import create_documents_df, make_document
from tests.support import create_df, rows_of
from tidemark.llm import stages
from tidemark.llm.mixing import (
    assign_cyclic_weights,
    allocate_source_targets,
    mix_sources,
    plan_mix,
)

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [(40, [25, 10, 5, 0]), (200, [30, 90, 80, 0]), (10_000, [30, 90, 3000, 0])],
    ids=["no cap", "one cap leads to another", "more than there is"],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget, expected):
    rows = [("a", 10, 5.0), ("b", 30, 2.0), ("c", 1000, 1.0), ("d", 50, 0.0)]
    sources_df = create_df(
        spark, "source STRING, source_size BIGINT, weight DOUBLE", rows
    )
    targets = rows_of(
        allocate_source_targets(sources_df, budget, 3), "source", "target"
    )
    assert [target for _, target in targets] == pytest.approx(expected)


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "B", "～", "b"]
    docs_df = create_documents_df(
        spark, [make_document(i, "", source) for i, source in enumerate(sources)]
    )
    expected = {"B": 5, "b": 2, "～": 1, "😀": 5, None: 2}
    assert dict(rows_of(assign_cyclic_weights(docs_df, (5, 2, 1)))) == expected


@pytest.fixture(scope="module")
def rows():
    hot_rows = [make_document(i, "w " * (1 + i * i % 97), "hot") for i in range(5000)]
    null_source_rows = [
        make_document(5000 + i, "w " * (i * i), None) for i in range(60)
    ]
    other_rows = [
        make_document(6000, "w w", "tiny"),
        make_document(6001, "w", "unweighted"),
    ]
    return [
        *hot_rows,
        *null_source_rows,
        *other_rows,
        make_document(6002, None, "void"),
        null_source_rows[30],
    ]


@pytest.fixture(scope="module")
def weights(spark):
    return create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), (None, 1.5), ("tiny", 1.0), ("void", 1.0)]
    )


@pytest.fixture(scope="module")
def plan(spark, rows, weights):
    return sorted(plan_mix(create_documents_df(spark, rows), weights).collect())


def test_each_source_meets_target_with_balanced_copy_counts(plan, rows):
    assert len(plan) == len(rows)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-3
        )
    copies = {
        source: {row.copies for row in source_rows}
        for source, source_rows in by_source.items()
    }
    assert copies == {
        "hot": {0, 1},
        None: {2, 3},
        "tiny": {3},
        "unweighted": {0},
        "void": {0},
    }
    assert sum(row.taken for row in plan) == pytest.approx(
        sum(row.size for row in plan), rel=1e-3
    )


def test_sampling_rate_is_independent_of_document_length(plan):
    hot_rows = [row for row in plan if row.source == "hot"]
    for size_bucket in (
        [row for row in hot_rows if row.size < 49],
        [row for row in hot_rows if row.size >= 49],
    ):
        sampling_rate = sum(row.copies for row in size_bucket) / len(size_bucket)
        assert sampling_rate == pytest.approx(
            hot_rows[0].target / hot_rows[0].source_size, abs=0.03
        )


def test_plan_is_deterministic_for_given_seed(spark, rows, weights, plan, monkeypatch):
    monkeypatch.setattr(stages, "MAX_BROADCAST_BYTES", 0)
    assert (
        sorted(plan_mix(create_documents_df(spark, rows[::-1], 7), weights).collect())
        == plan
    )
    assert (
        sorted(plan_mix(create_documents_df(spark, rows), weights, seed=1).collect())
        != plan
    )


def test_mix_replicates_rows_according_to_plan(spark, rows, weights, plan):
    copies = {row.doc_id: row.copies for row in plan}
    expected = Counter()
    for row in rows:
        expected[tuple(row.values())] += copies[row["doc_id"]]
    assert (
        Counter(
            map(tuple, mix_sources(create_documents_df(spark, rows), weights).collect())
        )
        == expected
    )
