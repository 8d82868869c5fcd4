"""A file-backed table whose partitions can be replaced atomically.

Overwriting Parquet in place deletes the old files before the new ones are written, so a job that
fails in between loses rows. Here Spark writes every change to a new folder, and a small numbered
JSON commit file then lists the folders that make up the table::

    prices/_commits/000000000002.json
    prices/write-1-5f3a.../part_day=2026-06-22/*.parquet
    prices/write-2-91c0.../part_day=2026-06-23/*.parquet

A commit also stores the job's state, so state and data are updated atomically. Nothing is ever
deleted, so a DataFrame keeps reading the snapshot it was created from. Concurrent writers are not
supported.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from itertools import chain
from math import inf
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod
from pyspark.sql.types import StructType

from tidemark.files import Folder
from tidemark.functions.clock import DateLike, as_date, time_literal
from tidemark.functions.columns import named
from tidemark.sinks.layout import PARQUET, FileFormat, PartitionField, WriteDistribution

#: The values that identify a partition, one per partition field.
Partition = tuple[str, ...]
State = Mapping[str, Any]

# The first commits are stored directly in ``_commits``; each later thousand gets a subfolder.
_COMMITS = "_commits/*.json"
_SHELVES = "_commits/from-*"
_COMMITS_PER_SHELF = 1000
# Spark's placeholder for a null or empty partition value.
NO_LABEL = "__HIVE_DEFAULT_PARTITION__"
_SHARDS_PER_PART = 8


@dataclass(frozen=True)
class Commit:
    """Metadata for one version of a table."""

    number: int = 0
    schema: dict | None = None
    split: dict[str, list[str]] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    state: dict[str, Any] = field(default_factory=dict)


def part_of(folder: str) -> Partition:
    """Parse the partition values from a folder path relative to the table root."""
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _parse_commit_version(folder: str) -> int:
    return int(folder.split("-")[1])


class Table:
    """A versioned table at ``path``. ``schema`` defaults to the schema of the rows written."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        split: Sequence[PartitionField] = (),
        order: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        spread: WriteDistribution = WriteDistribution.BALANCED,
    ):
        self.spark = spark
        self.split = tuple(split)
        self._folder = Folder(spark, path)
        self._schema = None if schema is None else StructType.fromDDL(schema)
        self._order = tuple(order)
        self._format = file_format
        self._spread = spread

    @property
    def path(self) -> str:
        """The table's root folder."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether anything has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the latest commit number."""
        return self._last_commit().number

    def state(self) -> dict[str, Any]:
        """Return the job state stored in the latest commit."""
        return self._last_commit().state

    def parts(self, min_folders: int = 1) -> set[Partition]:
        """Return the partitions that span at least ``min_folders`` folders; appends add folders."""
        folder_counts = Counter(map(part_of, self._last_commit().folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }

    def parts_of(self, rows: DataFrame) -> set[Partition] | None:
        """Return the partitions of ``rows``, or None (all) if their columns do not determine them.

        There is one partition per calendar period or hash bucket, regardless of the row count.
        """
        source_columns = {
            column for part_field in self.split for column in part_field.columns
        }
        if not self.split or not source_columns <= set(rows.columns):
            return None
        partition_rows = (
            rows.select(*(part_field.value() for part_field in self.split))
            .distinct()
            .collect()
        )
        return {tuple(value or NO_LABEL for value in row) for row in partition_rows}

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the data folder paths of the table or of ``partitions``, for external readers."""
        return self._locate(self._last_commit(), partitions)

    def added(self, after: int = 0, through: float = inf) -> list[str]:
        """Return the active folders added by a range of commits, relative to the table root."""
        return [
            folder
            for folder in self._last_commit().folders
            if after < _parse_commit_version(folder) <= through
        ]

    def obsolete_paths(self) -> list[str]:
        """Return the paths of replaced partitions, failed writes and earlier commits.

        They may be purged once the readers of earlier versions have finished. In-progress writes
        are never included.
        """
        commit = self._last_commit()
        all_folders = self._folder.find("write-*" + "/*=*" * len(commit.split))
        candidates = {
            folder
            for folder in all_folders
            if _parse_commit_version(folder) <= commit.number
        }
        commit_files = self._folder.find(_COMMITS) + self._folder.find(
            f"{_SHELVES}/*.json"
        )
        relative_paths = sorted(candidates - set(commit.folders)) + commit_files[:-1]
        return [f"{self.path}/{relative_path}" for relative_path in relative_paths]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current snapshot. Only the folders of ``partitions`` are listed and scanned."""
        commit = self._last_commit()
        return self._scan(commit, partitions).drop(*commit.split)

    def scan(self) -> DataFrame:
        """Read the table with its partition columns, so filters and joins can prune partitions."""
        return self._scan(self._last_commit(), None)

    def read_at(self, relative_paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files, relative to the table root."""
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        return self._format.read(
            self.spark, self._schema_at(self._last_commit()), paths
        )

    def read_like(self, rows: DataFrame) -> DataFrame:
        """Read the stored partitions that ``rows`` belong to."""
        return self.read(self.parts_of(rows) if self.parts() else ())

    def read_between(self, first: DateLike, last: DateLike) -> DataFrame:
        """Read the dates ``first`` through ``last``, inclusive, from a time-partitioned table.

        Only the folders of those days, months or years are listed and scanned.
        """
        (time_col,) = self.split[0].columns
        start = time_literal(first)
        end = time_literal(as_date(last) + timedelta(days=1))
        bounds = self.spark.range(1).select(
            explode(array(start, time_literal(last))).alias(time_col)
        )
        (lower,), (upper,) = bounds.select(self.split[0].value()).collect()
        rows = self.read(
            {partition for partition in self.parts() if lower <= partition[0] <= upper}
        )
        dtype = rows.schema[time_col].dataType
        return rows.filter(
            (col(time_col) >= start.cast(dtype)) & (col(time_col) < end.cast(dtype))
        )

    def overwrite(self, rows: DataFrame, state: State | None = None) -> int:
        """Overwrite the table with ``rows`` and return the number of rows written."""
        return self.replace(None, rows, state)

    def append(self, rows: DataFrame, state: State | None = None) -> int:
        """Append ``rows`` and return the number of rows written."""
        return self.replace((), rows, state)

    def replace(
        self,
        partitions: Collection[Partition] | None,
        rows: DataFrame,
        state: State | None = None,
    ) -> int:
        """Atomically drop ``partitions`` (None: all) and add ``rows``; return the count written."""
        previous = self._last_commit()
        partition_spec = self._split_columns()
        rows = rows.drop(*partition_spec)
        if (
            partitions is not None
            and previous.folders
            and previous.split != partition_spec
        ):
            raise ValueError(
                f"{self.path} is split by {previous.split}, not by {partition_spec}."
            )
        retained = (
            []
            if partitions is None
            else [f for f in previous.folders if part_of(f) not in partitions]
        )
        schema = self._schema or rows.schema
        if partitions is not None and previous.schema is not None:
            schema = _merge_schemas(StructType.fromJson(previous.schema), schema)
        new_folders, row_count = self._write(
            rows, schema, f"write-{previous.number + 1}-{uuid.uuid4().hex}"
        )
        state = {**previous.state, **(state or {})}
        self._publish(
            Commit(
                previous.number + 1,
                schema.jsonValue(),
                partition_spec,
                retained + new_folders,
                state,
            )
        )
        return row_count

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop whole partitions without reading or rewriting any rows."""
        previous = self._last_commit()
        retained = [
            folder for folder in previous.folders if part_of(folder) not in partitions
        ]
        if retained != previous.folders:
            self._publish(
                replace(previous, number=previous.number + 1, folders=retained)
            )

    def record(self, state: State) -> None:
        """Commit a state update without changing any data."""
        previous = self._last_commit()
        self._publish(
            replace(
                previous, number=previous.number + 1, state={**previous.state, **state}
            )
        )

    def _split_columns(self) -> dict[str, list[str]]:
        return {part_field.name: list(part_field.columns) for part_field in self.split}

    def _schema_at(self, commit: Commit) -> StructType:
        schema = (
            self._schema
            if commit.schema is None
            else StructType.fromJson(commit.schema)
        )
        if schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return schema

    def _scan(
        self, commit: Commit, partitions: Collection[Partition] | None
    ) -> DataFrame:
        schema = self._schema_at(commit)
        folders = self._locate(commit, partitions)
        if not commit.split:
            return self._format.read(self.spark, schema, folders)
        partition_types = {
            part_field.name: part_field.kind for part_field in self.split
        }
        partition_ddl = ", ".join(
            f"`{name}` {partition_types.get(name, 'STRING')}" for name in commit.split
        )
        schema = StructType([*schema, *StructType.fromDDL(partition_ddl)])
        return self._format.read(self.spark, schema, folders, self.path)

    def _locate(
        self, commit: Commit, partitions: Collection[Partition] | None
    ) -> list[str]:
        folders = [
            f for f in commit.folders if partitions is None or part_of(f) in partitions
        ]
        return [f"{self.path}/{folder}" for folder in folders]

    def _last_commit(self) -> Commit:
        subfolder_globs = (
            f"{subfolder}/*.json" for subfolder in self._folder.find_from_last(_SHELVES)
        )
        for pattern in chain(subfolder_globs, [_COMMITS]):
            for commit_file in self._folder.find_from_last(pattern):
                return Commit(**json.loads(self._folder.read_text(commit_file)))
        return Commit(split=self._split_columns())

    def _publish(self, commit: Commit) -> None:
        start_version = commit.number - commit.number % _COMMITS_PER_SHELF
        commit_folder = (
            f"_commits/from-{start_version:012d}" if start_version else "_commits"
        )
        self._folder.publish_text(
            f"{commit_folder}/{commit.number:012d}.json", json.dumps(asdict(commit))
        )

    def _write(
        self, rows: DataFrame, schema: StructType, name: str
    ) -> tuple[list[str], int]:
        partition_columns = [part_field.name for part_field in self.split]
        sort_columns = [*partition_columns, *self._order]
        rows = _conform_to_schema(rows, schema)
        missing_columns = {
            name for part_field in self.split for name in part_field.columns
        } - set(rows.columns)
        if missing_columns:
            rows = rows.withColumns(dict.fromkeys(missing_columns, lit(None)))
        rows = self._dealt_out(
            rows.select("*", *(part_field.key() for part_field in self.split)),
            partition_columns,
        )
        observation = Observation()
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if sort_columns:
            rows = rows.sortWithinPartitions(*sort_columns)

        writer = rows.select(
            *map(named, schema.names), *partition_columns
        ).write.partitionBy(*partition_columns)
        writer = writer.format(self._format.source).options(
            **self._format.write_options
        )
        self._save(writer, f"{self.path}/{name}")
        row_count = observation.get["rows"]
        return (
            self._folder.find(name + "/*=*" * len(partition_columns))
            if row_count
            else []
        ), row_count

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.save(folder)

    def _dealt_out(
        self, rows: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        if self._spread is WriteDistribution.RANGED:
            return rows.repartitionByRange(*partition_columns, *self._order)
        return (
            self._balanced(rows, partition_columns)
            if self._spread is WriteDistribution.BALANCED
            else rows
        )

    def _balanced(self, rows: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        """Shard each partition and rebalance; AQE coalesces small shards and splits large ones."""
        shuffle_keys = list(partition_columns)
        if partition_columns and self._order:
            shard = pmod(F.hash(self._order[0]), lit(_SHARDS_PER_PART))
            rows = rows.withColumn("_shard", shard)
            shuffle_keys.append("_shard")
        # Stateful streaming disables AQE, which the rebalance hint requires.
        if (
            shuffle_keys
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true"
        ):
            return rows.repartition(*shuffle_keys)
        return rows.hint("rebalance", *shuffle_keys)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns. Existing ones keep their types, since older files stay in the table."""
    new_columns = [column for column in incoming if column.name not in existing.names]
    return StructType([*existing, *new_columns])


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``rows`` to the table's types and fill missing columns with null."""
    input_types = dict(rows.dtypes)
    casts = {}
    for column in schema:
        if input_types.get(column.name) != column.dataType.simpleString():
            value = named(column.name) if column.name in input_types else lit(None)
            casts[column.name] = value.cast(column.dataType)
    return rows.withColumns(casts) if casts else rows
