"""CSV exports that round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import cached
from tidemark.sinks.layout import CSV, WriteDistribution
from tidemark.sinks.table import Table


def export_csv(df: DataFrame, path: str) -> Table:
    """Overwrite the export at ``path`` with UTF-8 CSV, with a header and quotes escaped by doubling.

    Empty input raises ``ValueError``, so a feed outage cannot erase the last good export.
    Returns a table for reading the files back; its ``folders()`` lists their locations.
    """
    export_table = Table(
        df.sparkSession, path, file_format=CSV, spread=WriteDistribution.AS_IS
    )
    with cached(df):
        if df.isEmpty():
            raise ValueError(f"There are no rows to export to {path}.")
        export_table.overwrite(df)
    return export_table
