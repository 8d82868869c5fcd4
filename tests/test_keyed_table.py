"""Tests that merge-on-read deltas give the same result as applying upserts sequentially."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, make_date

from tests import builders as b
from tests.support import create_df, rows_of, side_by_side
from tidemark import Warehouse
from tidemark.sinks import keyed_table, loading
from tidemark.streaming.marketing import stream_payouts

TYPES = {"id": "BIGINT", "day": "DATE", "amount": "INT", "note": "STRING", "run": "INT"}
DAYS = [None, "2026-04-30", "2026-05-01", "2026-06-15"]


def create_typed_df(spark, columns, rows):
    return create_df(
        spark, ", ".join(f"{name} {TYPES[name]}" for name in columns), rows
    )


def rows_written(table):
    """Return the row count of every write under the table's directory, oldest first."""
    write_dirs = sorted(
        Path(table.path).rglob("write-*"), key=lambda path: path.stat().st_mtime_ns
    )
    return [
        sum(pq.read_metadata(f).num_rows for f in d.rglob("*.parquet"))
        for d in write_dirs
    ]


@pytest.fixture
def orders(spark, warehouse):
    """Create a keyed table with 1,000 orders in each of six months."""
    table = warehouse.keyed("orders", ["id"], "day")
    day = make_date(lit(2026), (col("id") / 1000).cast("int") + 1, lit(10))
    table.overwrite(spark.range(6000).withColumns({"day": day, "amount": lit(1)}))
    return table


def check_random_changes(warehouse, seed):
    spark, rng, expected_by_id = warehouse.spark, random.Random(seed), {}
    table = warehouse.keyed("orders", ["id"], "day")
    values = {
        "day": DAYS,
        "amount": [None, 1, 2],
        "note": [None, "a", "b"],
        "run": [None, 1, 2, 3],
    }

    def generate_rows(columns):
        ids = rng.sample(range(12), 6)
        return [
            {"id": n, **{name: rng.choice(values[name]) for name in columns}}
            for n in ids
        ]

    table.overwrite(
        create_typed_df(spark, TYPES, initial_rows := generate_rows(values))
    )
    expected_by_id |= {row["id"]: row for row in initial_rows}
    upsert_specs = [
        (["amount", "run"], ["run"]),
        (["day", "run"], []),
        (list(values), ["amount", "run"]),
    ]
    for step in range(7):
        columns, version_cols = rng.choice(upsert_specs)
        rows = generate_rows(columns)
        if step == 3:
            loading.insert_missing_into(
                table, create_typed_df(spark, ["id", *columns], rows), ["id"]
            )
            rows = [row for row in rows if row["id"] not in expected_by_id]
        else:
            loading.upsert_into(
                table,
                create_typed_df(spark, ["id", *columns], rows),
                ["id"],
                version_cols,
            )
        for row in rows:
            current_row = expected_by_id.setdefault(row["id"], dict.fromkeys(TYPES))
            if [row[name] or 0 for name in version_cols] >= [
                current_row[name] or 0 for name in version_cols
            ]:
                current_row.update(row)
        expected = [
            tuple(row[name] for name in TYPES)
            for _, row in sorted(expected_by_id.items())
        ]
        assert rows_of(table.read()) == expected
    may_rows = [row for row in expected if row[1] == "2026-05-01"]
    assert rows_of(table.read_between("2026-05-01", "2026-05-31")) == may_rows
    table.fold()
    assert rows_of(table.settled.read()) == rows_of(table.read()) == expected
    assert rows_of(table.read({("202605",)})) == may_rows


@pytest.fixture(scope="module")
def random_changes(spark, request, tmp_path_factory):
    root = tmp_path_factory.mktemp("keyed")

    def check_seed(seed):
        check_random_changes(Warehouse(spark, str(root / str(seed))), seed)

    with side_by_side(request, check_seed) as futures:
        yield futures


@pytest.mark.parametrize("seed", range(4))
def test_mixed_columns_and_versions_match_sequential_upserts(
    random_changes, request, seed
):
    random_changes[request.node.name].result()


def get_scan_row_counts(df):
    """Return the output row count of each file scan, after an action has run on ``df``."""

    def iter_scan_row_counts(node):
        if node.nodeName().startswith("Scan parquet"):
            yield node.metrics().apply("numOutputRows").value()
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_scan_row_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_scan_row_counts(node.children().apply(i))

    return list(
        iter_scan_row_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_filter_prunes_base_partitions_while_deltas_are_pending(spark, orders):
    updates = [(4999, "2026-06-01"), (5000, "2026-05-01"), (6000, "2026-06-02")]
    for rows in ([], updates):
        loading.upsert_into(orders, create_typed_df(spark, ["id", "day"], rows), ["id"])
        assert orders.read().count() == 6000 + bool(rows)
    june_df = orders.scan().filter("part_month = 202606")
    assert sorted(row.id for row in june_df.collect()) == [4999, *range(5001, 6001)]
    assert max(get_scan_row_counts(june_df)) == 2000


def test_deltas_are_compacted_at_size_ratio_threshold(spark, orders, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_MIN_ROWS", 1)
    for start in (5000, 5400):
        loading.upsert_into(orders, spark.range(start, start + 400), ["id"])
    assert rows_written(orders) == [6000, 400, 400, 1000]


@pytest.mark.parametrize("commit", ["orders", "orders/deltas"])
def test_compaction_interrupted_at_either_commit_preserves_rows(
    spark, orders, stopping_at, commit
):
    loading.upsert_into(
        orders, create_typed_df(spark, ["id", "amount"], [(1, 5), (-1, 6)]), ["id"]
    )
    with stopping_at(commit):
        orders.fold()
    assert loading.delete_from(orders, "id = -1") == 1
    loading.upsert_into(
        orders, create_typed_df(spark, ["id", "amount"], [(2, 7)]), ["id"]
    )
    assert rows_of(orders.read().filter("amount > 1"), "id", "amount") == [
        (1, 5),
        (2, 7),
    ]


@pytest.mark.parametrize(
    ("ids", "message"), [((1, 1), "repeats the key"), ((None,), "lacks its")]
)
def test_upsert_fails_on_duplicate_or_null_key(spark, orders, ids, message):
    with pytest.raises(Exception, match=message):
        loading.upsert_into(
            orders,
            create_typed_df(spark, ["id", "amount"], [(n, 9) for n in ids]),
            ["id"],
        )
    assert not orders.deltas.exists()


def test_upsert_supports_schema_evolution_type_coercion_and_alternate_keys(
    spark, warehouse
):
    table = warehouse.keyed("orders", ["id"], "day")
    loading.upsert_into(
        table, create_typed_df(spark, ["id", "amount"], [(1, 10), (2, 20)]), ["id"]
    )
    loading.upsert_into(
        table, create_df(spark, "id INT, `a.b` STRING", [(1, "x"), (3, "y")]), ["id"]
    )
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("amount", "int"),
        ("a.b", "string"),
    ]
    loading.upsert_into(
        table, create_typed_df(spark, ["id", "amount"], [(4, 20)]), ["amount"]
    )
    assert rows_of(table.read()) == [(1, 10, "x"), (3, None, "y"), (4, 20, None)]
    table.overwrite(create_typed_df(spark, ["id"], [(9,)]))
    assert rows_of(table.read()) == [(9,)]
