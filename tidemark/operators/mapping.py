"""Declarative column mappings for use in job configuration.

A mapping defines each target column with one of these specs::

    "orderId"                                   a source field; null if it is missing
    ["settledAmount", "orderAmount"]            the first non-null field (coalesce)
    {"source": "currency", "default": "USD"}    the default applies if missing, but not if null
    {"source": "nights", "type": "whole"}       parsed with one of :data:`READERS`; null if invalid
    {"default": "web"}                          a string literal
    5                                           any other literal
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    is_variant_null,
    lit,
    map_contains_key,
    map_keys,
    when,
)

from tidemark.functions import typed
from tidemark.functions.columns import named

ColumnMapping = Mapping[str, Any]

READERS = {
    "text": typed.read_text,
    "number": typed.read_number,
    "whole": typed.read_whole,
    "money": typed.read_money,
    "date": typed.read_date,
    "time": typed.read_time,
}

# Schema inference limit: records with more distinct field names are unlikely to share a schema.
MAX_FIELDS = 2_000


class _FieldResolver(NamedTuple):
    """Callbacks that look up a source field's value, presence and type by name."""

    value: Callable[[str], Column]
    text: Callable[[str], Column]
    is_present: Callable[[str], Column]
    is_variant: Callable[[str], bool]

    def column(self, spec: Any) -> Column:
        """Build the column expression for one mapping spec."""
        match spec:
            case str():
                return self.value(spec)
            case list() | tuple():
                return coalesce(*self._alike(spec, *map(self.value, spec)), lit(None))
            case {"source": str(name), "type": type_name}:
                if type_name not in READERS:
                    raise ValueError(
                        f"Unknown type {type_name!r}; choose from {', '.join(READERS)}."
                    )
                default = lit(spec.get("default")).cast("string")
                return READERS[type_name](
                    self._unless_absent(name, self.text(name), default)
                )
            case {"source": str(name)}:
                candidates = self._alike(
                    [name], self.value(name), lit(spec.get("default"))
                )
                return self._unless_absent(name, *candidates)
            case {}:
                return lit(spec.get("default"))
        return lit(spec)

    def _unless_absent(self, name: str, value: Column, default: Column) -> Column:
        return when(self.is_present(name), value).otherwise(default)

    def _alike(self, names: Sequence[str], *candidates: Column) -> Sequence[Column]:
        """Cast all candidates to ``VARIANT`` if any named field is one, so their types match."""
        if any(map(self.is_variant, names)):
            return [candidate.cast("variant") for candidate in candidates]
        return candidates


def map_columns(
    rows: DataFrame,
    mapping: ColumnMapping | None = None,
    targets: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply a mapping to a typed DataFrame, treating fields not in its schema as missing.

    Without a mapping, every column keeps its name. ``targets`` selects and orders the output
    columns, ignoring names that are not in the mapping. The columns in ``keep`` pass through.
    """

    def get_value(name: str) -> Column:
        return named(name) if name in rows.columns else lit(None)

    resolver = _FieldResolver(
        value=get_value,
        text=lambda name: get_value(name).cast("string"),
        is_present=lambda name: lit(name in rows.columns),
        is_variant=lambda name: (name, "variant") in rows.dtypes,
    )
    mapping = mapping or {name: name for name in rows.columns if name not in keep}
    mapped_df = rows.select(*keep, *_build_projection(mapping, targets, resolver))
    # NullType (void) columns cannot be written, so cast them to string.
    void_casts = {
        name: col(name).cast("string")
        for name, dtype in mapped_df.dtypes
        if dtype == "void"
    }
    return mapped_df.withColumns(void_casts) if void_casts else mapped_df


def map_records(
    rows: DataFrame,
    declared_fields: Collection[str],
    mapping: ColumnMapping | None = None,
    targets: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    derived_cols: Collection[str] = (),
) -> DataFrame:
    """Like :func:`map_columns`, but for semi-structured JSON in the ``record`` column.

    Field presence is evaluated per record. ``declared_fields`` have already been parsed into
    columns, and ``derived_cols`` are treated as present in every record.

    Any other field becomes a ``VARIANT`` unless the mapping specifies a type. Each value keeps its
    original JSON type (number, boolean, string, array or object), even if the type differs between
    records or runs. A JSON null becomes a SQL null.
    """
    typed_cols = [*declared_fields, *derived_cols]
    string_map = col("_texts")
    variant_map = col("_values")

    def get_value(name: str) -> Column:
        if name in typed_cols:
            return named(name)
        return when(~is_variant_null(variant_map[name]), variant_map[name])

    resolver = _FieldResolver(
        value=get_value,
        text=lambda name: (
            named(name).cast("string") if name in derived_cols else string_map[name]
        ),
        is_present=lambda name: lit(name in derived_cols)
        | map_contains_key(string_map, name),
        is_variant=lambda name: name not in typed_cols,
    )
    if not mapping:
        mapping = {
            name: name for name in [*typed_cols, *field_names(rows)] if name not in keep
        }
    # Spark prunes either column if the mapping does not reference it.
    parsed_cols = {
        "_texts": typed.parse_json_string_map("record"),
        "_values": typed.parse_json_variant_map("record"),
    }
    return rows.withColumns(parsed_cols).select(
        *keep, *_build_projection(mapping, targets, resolver)
    )


def field_names(rows: DataFrame) -> list[str]:
    """Return the sorted, distinct field names in the JSON column ``record``."""
    field_name = explode(map_keys(typed.parse_json_string_map("record")))
    names = rows.select(field_name).distinct().take(MAX_FIELDS + 1)
    if len(names) > MAX_FIELDS:
        raise ValueError(
            f"The records have over {MAX_FIELDS} field names; give a mapping."
        )
    return sorted(name for (name,) in names)


def _build_projection(
    mapping: ColumnMapping, targets: Sequence[str] | None, resolver: _FieldResolver
) -> list[Column]:
    requested_cols = dict.fromkeys(mapping if targets is None else targets)
    selected_cols = [name for name in requested_cols if name in mapping]
    if not selected_cols:
        raise ValueError(
            f"None of the targets {targets} is among the columns {list(mapping)}."
        )
    return [resolver.column(mapping[name]).alias(name) for name in selected_cols]
