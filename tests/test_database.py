"""Tests for JDBC writes, using an in-memory Derby database embedded in the Spark JVM."""

import uuid

import duckdb
import pytest

from tests.support import NAN, create_df, rows_of
from tidemark.sinks.database import (
    Database,
    ExportReport,
    IncompleteStagingError,
    insert_statement,
)

SCHEMA = "shop STRING, id BIGINT, amount DOUBLE, note STRING"
KEYS = ["shop", "id"]
STORED_ROWS = [("a", 1, 10.0, 'it\'s "ệ"'), ("b", 1, 20.0, "y")]


@pytest.fixture
def database(spark):
    return Database.of_session(spark, batch_size=2, wait_seconds=0)


@pytest.fixture
def stored(spark):
    return create_df(spark, SCHEMA, STORED_ROWS)


@pytest.fixture
def table(database, stored):
    name = f'odd "name" {uuid.uuid4().hex}'
    database.create_table(name, stored, KEYS)
    return name


def test_inserts_and_upserts_are_idempotent(spark, database, table, stored):
    changes_df = create_df(
        spark, "shop STRING, id BIGINT, amount DOUBLE", [("b", 1, NAN), ("b", 2, 30.0)]
    )
    for _ in range(2):
        database.create_table(table, stored, KEYS)
        assert database.write(stored, table, "insert", KEYS) == ExportReport(
            table, "insert", 2
        )
        assert database.write(changes_df, table, "upsert", KEYS) == ExportReport(
            table, "upsert", 2
        )
    assert rows_of(database.read(table, "id")) == [
        STORED_ROWS[0],
        ("b", 1, None, "y"),
        ("b", 2, 30.0, None),
    ]


@pytest.mark.parametrize(("changed", "amount"), [(["amount"], None), ([], 20.0)])
def test_insert_statement_for_databases_without_merge_is_idempotent(changed, amount):
    statement = insert_statement(
        "staged", 'odd "name"', [*KEYS, "amount"], KEYS, changed
    )
    with duckdb.connect() as conn:
        conn.execute(f'CREATE TABLE "odd ""name""" ({SCHEMA}, PRIMARY KEY (shop, id))')
        conn.executemany('INSERT INTO "odd ""name""" VALUES (?, ?, ?, ?)', STORED_ROWS)
        conn.execute("CREATE TABLE staged (shop STRING, id BIGINT, amount DOUBLE)")
        conn.execute("INSERT INTO staged VALUES ('b', 1, NULL), ('b', 2, 30)")
        conn.execute(statement).execute(statement)
        actual = conn.execute('FROM "odd ""name""" ORDER BY ALL').fetchall()
    assert actual == [STORED_ROWS[0], ("b", 1, amount, "y"), ("b", 2, 30.0, None)]


def test_upsert_without_keys_is_reported_as_insert(database, table, stored):
    assert database.write(stored, table, "upsert").operation == "insert"
    assert rows_of(database.read(table)) == STORED_ROWS


@pytest.mark.parametrize("doubled_attempts", [1, 3])
def test_duplicates_from_task_retries_never_reach_target_table(
    database, table, stored, monkeypatch, doubled_attempts
):
    original_create_filled = Database._create_filled
    attempts = []

    def stage_with_duplicates(self, rows, staging, keys):
        attempts.append(staging)
        original_create_filled(
            self,
            rows.union(rows) if len(attempts) <= doubled_attempts else rows,
            staging,
            keys,
        )

    monkeypatch.setattr(Database, "_create_filled", stage_with_duplicates)
    if doubled_attempts < database.attempts:
        database.write(stored, table)
        assert rows_of(database.read(table)) == STORED_ROWS
    else:
        with pytest.raises(IncompleteStagingError):
            database.write(stored, table)
        assert database.read(table).count() == 0
