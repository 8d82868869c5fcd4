"""Tests for column mappings over typed DataFrames and semi-structured JSON records."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import schema_of_variant, struct, to_json

from tests import builders as b
from tests.support import create_df, rows_of
from tidemark.functions.typed import read_whole
from tidemark.operators.mapping import map_columns, map_records
from tidemark.plans import affiliates, exports
from tidemark.sources.feeds import ORDERS
from tidemark.sources.pages import with_parsed_fields

MAPPING = {
    "field": "c",
    "absent": "z",
    "first": ["a", "b", "c"],
    "null_stays": {"source": "a", "default": 9},
    "defaulted": {"source": "z", "default": 9},
    "text": {"default": "web"},
    "number": 5,
    "as_text": {"source": "c", "type": "text"},
    "as_date": {"source": "z", "type": "date", "default": "2026-06-23"},
}
EXPECTED_ROWS = [(7, None, 0, None, 9, "web", 5, "7", "2026-06-23")]
RECORD = {"a": None, "b": 0, "c": 7, "d.e": "extra"}


def apply_mapping(spark, records, integer_fields="", mapping=None):
    feed = replace(ORDERS, fields=dict.fromkeys(integer_fields, read_whole))
    df = create_df(
        spark, "record STRING", [(json.dumps(record),) for record in records]
    )
    return map_records(with_parsed_fields(df, "record", feed), feed.fields, mapping)


def collect_as_json(df, *columns):
    return [row[0] for row in rows_of(df.select(to_json(struct(*columns or "*"))))]


def test_map_columns_applies_mapping(spark):
    df = create_df(spark, "a INT, b INT, c INT", [(None, 0, 7)])
    assert rows_of(map_columns(df, MAPPING)) == EXPECTED_ROWS


def test_map_records_maps_declared_and_undeclared_fields(spark):
    declared_df = apply_mapping(spark, [RECORD], "abcz", MAPPING)
    assert rows_of(declared_df) == EXPECTED_ROWS
    undeclared_df = apply_mapping(spark, [RECORD], "b", MAPPING)
    assert [dtype for _, dtype in undeclared_df.dtypes[:5]] == ["variant"] * 5
    assert collect_as_json(undeclared_df) == collect_as_json(declared_df)


def test_field_names_are_preserved_without_mapping(spark):
    df = create_df(spark, "id INT, note STRING", [])
    assert map_columns(df).columns == df.columns
    mapped_df = apply_mapping(spark, [RECORD, [], None], "c")
    assert mapped_df.columns == ["c", "a", "b", "d.e"]
    assert collect_as_json(mapped_df) == ['{"c":7,"b":0,"d.e":"extra"}', "{}", "{}"]


def test_undeclared_fields_preserve_value_types(spark):
    values = [1, 2.5, "3", True, [4, "x"], {"deep": {"flag": False}}]
    mapped_df = apply_mapping(spark, [{"v": value} for value in values])
    assert [row.v.toPython() for row in mapped_df.collect()] == values
    type_prefixes = [
        row[0][:4] for row in mapped_df.select(schema_of_variant("v")).collect()
    ]
    assert type_prefixes == ["BIGI", "DECI", "STRI", "BOOL", "ARRA", "OBJE"]


def test_map_columns_selects_targets_in_order_and_rejects_invalid_config(spark):
    df = create_df(spark, "id BIGINT, amount DOUBLE, note STRING", [])
    assert map_columns(df, targets=["note", "region", "id"]).columns == ["note", "id"]
    with pytest.raises(ValueError, match="None of the targets"):
        map_columns(df, targets=["region"])
    with pytest.raises(ValueError, match="Unknown type"):
        map_columns(df, {"id": {"source": "id", "type": "huge"}})


def test_field_type_can_change_between_runs(spark, warehouse, tmp_path):
    def make_order(order_id, **extra_fields):
        return {"orderId": order_id, "orderDate": "2026-06-20", **extra_fields}

    first_batch = [
        make_order(1, extra=1),
        make_order(1, extra=2),
        make_order(2, extra=True),
        make_order(3, extra="x"),
    ]
    second_batch = [make_order(2, extra={"rooms": [1.5]}), make_order(3, extra=None)]
    pages = [
        b.make_orders_page(first_batch, run_date="2026-06-22"),
        b.make_orders_page(second_batch),
    ]
    pages_df = create_df(spark, "report_pages", pages)
    for run_date in ("2026-06-22", "2026-06-23"):
        affiliates.sync_orders(
            pages_df, warehouse, run_date, mapping=None, keys=["orderId"]
        )
    assert collect_as_json(warehouse.table("orders").read(), "orderId", "extra") == [
        '{"orderId":1,"extra":2}',
        '{"orderId":2,"extra":{"rooms":[1.5]}}',
        '{"orderId":3}',
    ]
    export_dir = exports.export_to_csv(warehouse, "orders", str(tmp_path / "export"))
    exported_df = spark.read.csv(export_dir, header=True, escape='"')
    assert rows_of(exported_df, "extra") == [(None,), ("2",), ('{"rooms":[1.5]}',)]
    assert (
        exports.export_to_rest(
            warehouse, "orders", "data:,taken", connections=1
        ).records
        == 3
    )
    with pytest.raises(ValueError, match="need a type"):
        affiliates.sync_orders(pages_df, warehouse, mapping=None, keys=["extra"])


def test_payout_mapping_reads_undeclared_fields_and_distinguishes_missing_from_null(
    spark, warehouse
):
    extra_fields = [{"clicks": [1, 2]}, {"status": None, "clicks": 3}]
    base_order = {"order_time": "2026-06-22 08:00:00", "sale_amount": 1}
    page = b.make_payouts_page(
        [
            {"adv_order_id": i, **base_order, **extra}
            for i, extra in enumerate(extra_fields)
        ]
    )
    mapping = {
        "id": {"source": "id", "default": -1},
        "status": {"source": "status", "default": "new"},
        "clicks": "clicks",
    }
    affiliates.sync_payouts(
        create_df(spark, "report_pages", [page]), warehouse, mapping=mapping
    )
    assert collect_as_json(warehouse.ledger().read(), *mapping) == [
        '{"id":0,"status":"new","clicks":[1,2]}',
        '{"id":1,"clicks":3}',
    ]
