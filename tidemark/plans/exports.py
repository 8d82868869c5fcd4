"""Export a warehouse table to a JDBC database, a REST endpoint or CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tidemark.functions.columns import get_variant_columns, cast_variants_to_string
from tidemark.operators.mapping import ColumnMapping, map_columns
from tidemark.sinks.batches import DeliveryReport, HttpSender, send_batches
from tidemark.sinks.csv_export import export_csv
from tidemark.sinks.database import Database, ExportReport
from tidemark.sinks.loading import resolve_write_operation
from tidemark.warehouse import Warehouse


def export_to_database(
    warehouse: Warehouse,
    table: str,
    url: str,
    target: str,
    keys: Sequence[str],
    *,
    properties: Mapping[str, str] | None = None,
    mapping: ColumnMapping | None = None,
    targets: Sequence[str] | None = None,
    mode: str = "upsert",
    batch_size: int = 1_000,
) -> ExportReport:
    """Apply the column mapping to a table and write its rows to the JDBC table ``target``.

    The target is created if it does not exist. Without ``keys``, every run appends all rows again.
    """
    df = cast_variants_to_string(
        map_columns(warehouse.table(table).read(), mapping, targets)
    )
    operation = resolve_write_operation(mode, keys, df)
    database = Database(warehouse.spark, url, properties or {}, batch_size)
    database.create_table(target, df, keys)
    return database.write(df, target, operation, keys)


def export_to_rest(
    warehouse: Warehouse,
    table: str,
    url: str,
    *,
    headers: Mapping[str, str] | None = None,
    mapping: ColumnMapping | None = None,
    batch_size: int = 1_000,
    connections: int = 4,
) -> DeliveryReport:
    """POST a table's mapped rows to ``url`` as JSON arrays, with at-least-once delivery."""
    df = map_columns(warehouse.table(table).read(), mapping)
    sender = HttpSender(url, headers or {})
    sort_columns = df.drop(*get_variant_columns(df)).columns
    return send_batches(
        df, sender, sort_columns, batch_size=batch_size, connections=connections
    )


def export_to_csv(
    warehouse: Warehouse, table: str, path: str, *, mapping: ColumnMapping | None = None
) -> str:
    """Export a table's mapped rows as CSV under ``path`` and return the output directory."""
    df = cast_variants_to_string(map_columns(warehouse.table(table).read(), mapping))
    (output_dir,) = export_csv(df, path).folders()
    return output_dir
