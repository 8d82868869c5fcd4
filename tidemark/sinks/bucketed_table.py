"""A Spark bucketed table that can be grouped or joined on its key without a shuffle."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from tidemark.files import Folder
from tidemark.operators.keyed import latest_by_key
from tidemark.sinks.layout import PartitionField
from tidemark.sinks.table import NO_LABEL, Commit, Partition, State, Table, part_of

# Extra partition column that distinguishes directories from separate writes to the same partition.
_PARTITION_DIR_COLUMN = "part_folder"


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join("`{}`".format(name.replace("`", "``")) for name in columns)


def _to_sql_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if value == NO_LABEL else f"'{escaped}'"


def _short_hash(*identity: object) -> str:
    return hashlib.sha256(repr(identity).encode()).hexdigest()[:24]


class BucketedTable(Table):
    """A table whose writes are hashed and sorted by ``keys`` into ``buckets`` files per partition.

    All versions of a key share a bucket ID across writes, so a single task reads them. The hash
    covers the full key, so a high-volume symbol does not cause skew.

    Spark only gets bucketing metadata from its catalog, so a read registers an external table
    whose partitions are the committed directories. The commit log remains the source of truth:
    a session with an empty catalog reads the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        keys: Sequence[str],
        buckets: int,
        split: Sequence[PartitionField] = (),
    ):
        super().__init__(spark, path, schema, split=split, order=keys)
        self.keys, self.buckets = list(keys), buckets

    def latest(
        self, version: Sequence[str], partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the row with the highest ``version`` for each key, without a shuffle.

        Partition values must be determined by the keys. The result includes the partition columns,
        and filters on them still trigger partition pruning.
        """
        partition_columns = [field.name for field in self.split]
        return latest_by_key(
            self._scan(self._last_commit(), partitions),
            self.keys + partition_columns,
            version,
        )

    def compact(self, version: Sequence[str]) -> int:
        """Rewrite partitions with new data since the last compaction, keeping the :meth:`latest` rows.

        Requires no shuffle. Returns the number of rows written.
        """
        changed_partitions = set(
            map(part_of, self.added(self.state().get("compacted", 0)))
        )
        if not changed_partitions:
            return 0
        return self.replace(
            changed_partitions,
            self.latest(version, changed_partitions),
            {"compacted": self.version() + 1},
        )

    def replace(
        self,
        partitions: Collection[Partition] | None,
        rows: DataFrame,
        state: State | None = None,
    ) -> int:
        """Overwrite ``partitions``. Changing the keys or bucket count requires a full overwrite."""
        last_commit = self._last_commit()
        bucket_spec = [self.keys, self.buckets]
        if (
            partitions is not None
            and last_commit.folders
            and last_commit.state.get("bucketing") != bucket_spec
        ):
            raise ValueError(
                f"{self.path} does not have {self.buckets} buckets by {self.keys}."
            )
        return super().replace(
            partitions, rows, {**(state or {}), "bucketing": bucket_spec}
        )

    def _dealt_out(
        self, rows: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        # This matches the bucketing hash, so Spark skips the shuffle for rows read from the buckets.
        return rows.repartition(self.buckets, *self.keys)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        table_name = f"tidemark_write_{uuid.uuid4().hex}"
        writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
            table_name, path=folder
        )
        # The table is external, so dropping it does not delete its files.
        self.spark.sql(f"DROP TABLE {table_name}")

    def _scan(
        self, commit: Commit, partitions: Collection[Partition] | None
    ) -> DataFrame:
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or part_of(folder) in partitions
        ]
        if not folders or "bucketing" not in commit.state:
            return super()._scan(commit, partitions)
        root, (keys, buckets) = (
            Folder(self.spark, self.path).uri(),
            commit.state["bucketing"],
        )
        schema_ddl = super()._scan(commit, ()).schema.toDDL()
        table_name = f"tidemark_{_short_hash(root, schema_ddl, keys, buckets)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}, {_PARTITION_DIR_COLUMN} STRING) USING parquet"
            f" PARTITIONED BY ({_quote_columns([*commit.split, _PARTITION_DIR_COLUMN])})"
            f" CLUSTERED BY ({_quote_columns(keys)}) SORTED BY ({_quote_columns(keys)}) INTO {buckets} BUCKETS"
            f" LOCATION {_to_sql_literal(root)}"
        )

        def build_partition_clause(folder: str) -> str:
            partition_values = zip(
                [*commit.split, _PARTITION_DIR_COLUMN],
                [*part_of(folder), _short_hash(folder)],
            )
            partition_spec = ", ".join(
                f"{_quote_columns([column])} = {_to_sql_literal(value)}"
                for column, value in partition_values
            )
            return f"PARTITION ({partition_spec}) LOCATION {_to_sql_literal(f'{root}/{folder}')}"

        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(map(build_partition_clause, folders))}"
        )
        is_current = col(_PARTITION_DIR_COLUMN).isin(*map(_short_hash, folders))
        return (
            self.spark.table(table_name).filter(is_current).drop(_PARTITION_DIR_COLUMN)
        )
