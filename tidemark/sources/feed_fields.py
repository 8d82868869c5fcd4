"""Profile the fields and types of the marketing feeds and detect schema drift between runs.

A load silently reads a renamed or retyped field as null, so a provider's change can empty a column
unnoticed. This module parses records as schemaless ``VARIANT`` values and compares them with the
feed's declared fields and with its previous run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    map_keys,
    row_number,
    schema_of_variant,
    struct,
    substring,
    when,
    zeroifnull,
)

from tidemark.functions.columns import case_when, total, with_columns_evaluated_once
from tidemark.functions.typed import parse_json_string_map, parse_json_variant_map
from tidemark.operators.joins import join_per_date
from tidemark.session import reliable_checkpoint
from tidemark.sources.feeds import FEEDS, Feed

#: The non-null JSON value types.
JSON_TYPES = ("text", "number", "boolean", "list", "object")

_RUN_KEY = ["feed", "run_date"]
_FIELD_KEY = [*_RUN_KEY, "field"]
# Prefixes of Spark's variant type names. Any other type parsed from JSON is numeric.
_TYPE_PREFIXES = {
    "VOI": "null",
    "STR": "text",
    "BOO": "boolean",
    "ARR": "list",
    "OBJ": "object",
}


def _get_json_type(variant: Column) -> Column:
    prefix = substring(schema_of_variant(variant), 1, 3)
    type_by_prefix = create_map(
        *(lit(item) for entry in _TYPE_PREFIXES.items() for item in entry)
    )
    return coalesce(type_by_prefix[prefix], lit("number"))


def _is_unparseable(raw_value: Column, feeds: Sequence[Feed]) -> Column:
    """Return whether a declared field has a non-null value that parses to null."""
    fields_by_parser: dict = {}
    for feed in feeds:
        for name, parser in feed.fields.items():
            fields_by_parser.setdefault(parser, []).append(f"{feed.name} {name}")
    qualified_name = concat_ws(" ", "feed", "field")
    parse_failures = (
        when(qualified_name.isin(field_names), parser(raw_value).isNull())
        for parser, field_names in fields_by_parser.items()
    )
    return raw_value.isNotNull() & coalesce(*parse_failures, lit(False))


def _count_field_types(parsed_pages: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Count values (``sent``) per run, ``field`` and ``type``; the null field counts records."""
    records = parsed_pages.select(*_RUN_KEY, explode("records").alias("record"))
    parsed_maps = {
        "texts": parse_json_string_map("record"),
        "variants": parse_json_variant_map("record"),
    }
    field_names = coalesce(array_distinct(map_keys("texts")), array())
    exploded_field = explode(array_append(field_names, lit(None).cast("string")))
    field = col("field")
    values = (
        with_columns_evaluated_once(records, parsed_maps)
        .withColumn("field", exploded_field)
        .select(
            *_FIELD_KEY,
            col("texts")[field].alias("text"),
            _get_json_type(col("variants")[field]).alias("type"),
        )
    )
    unparseable_count = count_if(_is_unparseable(col("text"), feeds)).alias(
        "unreadable"
    )
    return values.groupBy(*_FIELD_KEY, "type").agg(
        count("*").alias("sent"), unparseable_count
    )


def _pivot_type_counts(type_counts: DataFrame) -> DataFrame:
    value_count = col("sent")
    json_type = col("type")
    most_common_type = F.min(
        when(json_type != "null", struct(-value_count, json_type))
    )["type"]
    return (
        type_counts.filter(isnotnull("field"))
        .groupBy(*_FIELD_KEY)
        .agg(
            F.sum(value_count).alias("present"),
            *(
                total(when(json_type == name, value_count)).alias(f"as_{name}")
                for name in ("null", *JSON_TYPES)
            ),
            F.sum("unreadable").alias("unreadable"),
            most_common_type.alias("usual_type"),
        )
    )


def profile_fields(parsed_pages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return a profile row per non-empty run and ``field``.

    A field is included if it is declared or appears in the current or previous run. Of the run's
    ``records``, ``absent`` counts those without the field, and the rest are counted under
    ``as_null`` or one of :data:`JSON_TYPES`. ``unreadable`` counts values that load as null because
    they do not match the declared type. ``usual_type`` is the most common non-null type, with ties
    broken alphabetically. ``change`` is 'new', 'gone' or 'retyped' relative to the feed's previous
    run, and otherwise null.

    A record that is not a JSON object has no fields, and a duplicate key uses its first value.
    Pages are scanned once, and only counts per field and type are shuffled.
    """
    type_counts = reliable_checkpoint(_count_field_types(parsed_pages, feeds))
    run_number = row_number().over(Window.partitionBy("feed").orderBy("run_date"))
    runs = type_counts.filter(isnull("field")).select(
        *_RUN_KEY, col("sent").alias("records"), run_number.alias("turn")
    )
    join_keys = ["feed", "turn", "field"]
    current = join_per_date(
        _pivot_type_counts(type_counts), runs.drop("records"), _RUN_KEY
    ).drop("run_date")
    previous = current.select("feed", col("turn") + 1, "field", lit(True), "usual_type")
    declared_names = case_when(
        "feed", {feed.name: lit(list(feed.fields)) for feed in feeds}
    )
    declared = runs.select("feed", "turn", explode(declared_names), lit(True))
    fields = current.join(
        previous.toDF(*join_keys, "was_sent", "earlier_type"), join_keys, "full"
    )
    fields = fields.join(declared.toDF(*join_keys, "is_declared"), join_keys, "full")
    change = (
        when(isnull("present") & col("was_sent"), "gone")
        .when(isnotnull("present") & isnull("was_sent") & (col("turn") > 1), "new")
        .when(col("usual_type") != col("earlier_type"), "retyped")
    )
    count_columns = [*(f"as_{name}" for name in ("null", *JSON_TYPES)), "unreadable"]
    return (
        join_per_date(fields, runs, ["feed", "turn"])
        .fillna(0, count_columns)
        .select(
            *_FIELD_KEY,
            isnotnull("is_declared").alias("is_declared"),
            "records",
            (col("records") - zeroifnull("present")).alias("absent"),
            *count_columns,
            "usual_type",
            change.alias("change"),
        )
    )
