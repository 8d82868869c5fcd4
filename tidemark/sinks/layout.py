"""Physical table layout: file formats and partitioning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    hour,
    lit,
    minute,
    month,
    pmod,
    url_encode,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tidemark.files import literal_path
from tidemark.functions.clock import date_of


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source, with read and write options that round-trip values unchanged."""

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str,
        paths: Sequence[str],
        base_path: str | None = None,
    ) -> DataFrame:
        """Read the given folders or files, returning an empty DataFrame if there are none.

        If ``base_path`` is set, Spark fills the partition columns of ``schema`` from folder names.
        """
        if not paths:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in fields
            ]
            return spark.range(0).select(*null_cols).filter(lit(False))
        reader = (
            spark.read.format(self.source).schema(schema).options(**self.read_options)
        )
        if base_path is None:
            reader = reader.options(recursiveFileLookup="true")
        else:
            # Each write has its own folder between the base path and the partition folders.
            reader = reader.options(
                basePath=base_path, ignoreInvalidPartitionPaths="true"
            )
        return reader.load([literal_path(path) for path in paths])


_CSV_COMMON_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Fields may contain line breaks, so files are not splittable and must stay small.
    "maxRecordsPerFile": "1000000",
}
# By default the reader treats a NUL character next to a quote as an escape and drops it.
_CSV_READ_OPTIONS = {
    **_CSV_COMMON_OPTIONS,
    "multiLine": "true",
    "charToEscapeQuoteEscaping": '"',
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})
CSV = FileFormat("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS)
GZIPPED_CSV = FileFormat(
    "csv", {**_CSV_WRITE_OPTIONS, **_FAST_GZIP_OPTIONS}, _CSV_READ_OPTIONS
)


class WriteDistribution(Enum):
    """How rows are distributed across output files."""

    #: Evenly sized files; large partitions are split across tasks and small ones are coalesced.
    BALANCED = "balanced"
    #: Files cover disjoint ranges of the sort key. Requires a sampling pass.
    RANGED = "ranged"
    #: No shuffle: each task writes its own input rows.
    AS_IS = "as_is"


@dataclass(frozen=True)
class PartitionField:
    """One level of partitioning, defined by the transform ``label`` over the source ``columns``.

    Readers see its value as the partition column ``name``, with SQL type ``kind``.
    """

    name: str
    columns: tuple[str, ...]
    label: Callable[..., Column]
    kind: str = "STRING"

    def value(self) -> Column:
        """Return each row's partition value as a string."""
        return self.label(*map(col, self.columns)).cast("string").alias(self.name)

    def key(self) -> Column:
        """Return the partition key for writes. Dates are formatted once per folder, not per row."""
        if self.kind != "DATE":
            return self.value()
        return self.label(*map(col, self.columns)).alias(self.name)


def by_day(column: str) -> PartitionField:
    """Partition by the date of a date or timestamp column."""
    return PartitionField("part_day", (column,), date_of, "DATE")


def by_time_of_day(column: str, minutes: int = 60) -> PartitionField:
    """Subpartition :func:`by_day` into intervals, identified by their starting minute of day."""

    def floor_to_interval(ts: Column) -> Column:
        return floor((hour(ts) * 60 + minute(ts)) / minutes) * minutes

    return PartitionField("part_minute", (column,), floor_to_interval, "INT")


def by_month(column: str) -> PartitionField:
    """Partition by the month of a date or timestamp column."""
    return PartitionField(
        "part_month", (column,), lambda ts: year(ts) * 100 + month(ts), "INT"
    )


def by_year(column: str) -> PartitionField:
    """Partition by the year of a date or timestamp column."""
    return PartitionField("part_year", (column,), year, "INT")


def by_value(column: str) -> PartitionField:
    """Partition by the value of a low-cardinality string column."""
    return PartitionField(f"part_{column}", (column,), url_encode)


def by_hash(columns: Sequence[str], num_buckets: int) -> PartitionField:
    """Hash-partition into fixed buckets, so updating a few keys rewrites only part of the table."""

    def compute_bucket(*keys: Column) -> Column:
        # Hash as strings so that equal INT and BIGINT values map to the same bucket.
        return pmod(xxhash64(*(key.cast("string") for key in keys)), lit(num_buckets))

    return PartitionField(f"part_of_{num_buckets}", tuple(columns), compute_bucket)
