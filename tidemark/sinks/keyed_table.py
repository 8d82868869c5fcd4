"""A merge-on-read table: upserts are appended as deltas and merged with the base rows at read time.

An order can be updated for months, so even a small batch touches most recent files. The cost of an
append depends only on the batch size. The trade-off is a join at read time, which
:meth:`MergeOnReadTable.fold` removes by compacting deltas once they are large enough, relative to
the table, to justify a rewrite.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tidemark.functions.columns import named
from tidemark.operators.deltas import UPSERT_NUMBER, DeltaBacklog, UpsertRange
from tidemark.operators.keyed import check_keys, concat_batches, with_checked_keys
from tidemark.session import cached
from tidemark.sinks.layout import by_month
from tidemark.sinks.table import NO_LABEL, Partition, State, Table

# Compact once the deltas reach both this row count and this fraction of the base table.
FOLD_MIN_ROWS = 100_000
FOLD_SHARE = 0.1
# Each series of upserts adds a step to the query plan of a read.
MAX_SERIES = 4


class MergeOnReadTable(Table):
    """A base table (``settled``) partitioned by the month of ``time``, plus pending ``deltas``.

    Both are plain tables. An upsert commits only to ``deltas``, recording the columns it supplies.
    Compaction commits to the base table, recording the last upsert applied. Each operation is
    therefore atomic. Any other modification compacts the deltas first.
    """

    def __init__(self, spark: SparkSession, path: str, order: Sequence[str], time: str):
        super().__init__(spark, path, split=[by_month(time)], order=order)
        self._layout = {"order": list(order), "time": time}
        self.settled = Table(spark, path, split=self.split, order=order)
        self.deltas = Table(spark, f"{self.path}/deltas", order=order)
        self._row_count: dict[int, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> MergeOnReadTable | None:
        """Open the table at ``path``, or return None if it has never had deltas."""
        layout = Table(spark, f"{path}/deltas").state().get("layout")
        return layout and cls(spark, path, **layout)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        version: Sequence[str] = (),
        state: State | None = None,
    ) -> int:
        """Upsert ``rows`` as in :func:`tidemark.operators.keyed.upsert` and return their count.

        A null or duplicate key fails the job and leaves the table unchanged.
        """
        check_keys([*keys, *version], rows)
        rows = with_checked_keys(rows, keys)
        if not self.exists():
            return self.settled.overwrite(rows, state)
        self._fold_unless_keyed_by(keys)
        base_df = self.settled.read(())
        check_keys(keys, base_df)
        types = {
            field.name: field.dataType for field in (*rows.schema, *base_df.schema)
        }
        typed_df = rows.select(
            *(named(name).cast(types[name]).alias(name) for name in rows.columns)
        )

        pending = self._backlog()
        upsert_number = self.deltas.state().get("upserts", 0) + 1
        with cached(typed_df):
            count, *key_bounds = typed_df.agg(
                F.count("*"), F.min(keys[-1]), F.max(keys[-1])
            ).first()
            upsert = UpsertRange(
                upsert_number, upsert_number, sorted(rows.columns), list(version)
            )
            backlog = (pending or DeltaBacklog(list(keys))).extended(
                upsert, count, key_bounds
            )
            delta_state = {
                "layout": self._layout,
                "upserts": upsert_number,
                "backlog": asdict(backlog),
            }
            delta_df = typed_df.withColumn(
                UPSERT_NUMBER, lit(upsert_number).cast("bigint")
            )
            self.deltas.replace(
                () if pending else None, delta_df, {**(state or {}), **delta_state}
            )
        if self._is_worth_folding(backlog):
            self.fold()
        return count

    def fold(self) -> int:
        """Compact all deltas, rewriting only months with matching keys; return the row count."""
        if not (backlog := self._backlog()):
            return 0
        delta_df = self.deltas.read()
        candidates_df = self.settled.read().filter(backlog.may_change())
        partitions = self.parts_of(
            candidates_df.join(
                delta_df.select(*backlog.keys), backlog.keys, "left_semi"
            )
        )
        return self._settle(
            partitions, backlog.applied_to(self.settled.read(partitions), delta_df)
        )

    def pending_keys(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys with pending deltas. Other keys can be appended to the base table."""
        self._fold_unless_keyed_by(keys)
        return (
            self.deltas.read() if self._backlog() else self.settled.read(())
        ).select(*keys)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the rows with all upserts applied, then filter to ``partitions`` if given."""
        if (merged_df := self._merged()) is None:
            return self.settled.read(partitions)
        month_col = self.split[0].name
        if partitions is not None:
            partition_value = coalesce(col(month_col).cast("string"), lit(NO_LABEL))
            merged_df = merged_df.filter(
                partition_value.isin(*(month for (month,) in partitions))
            )
        return merged_df.drop(month_col)

    def scan(self) -> DataFrame:
        """Read the rows with all upserts applied, including the updated month partition column."""
        merged_df = self._merged()
        return self.settled.scan() if merged_df is None else merged_df

    def parts(self, min_folders: int = 1) -> set[Partition]:
        """Return the base table's partitions, plus any that deltas may move or insert rows into."""
        base_partitions = self.settled.parts(min_folders)
        if min_folders > 1 or not self._backlog():
            return base_partitions
        return base_partitions | (self.parts_of(self.deltas.read()) or {(NO_LABEL,)})

    def state(self) -> dict[str, Any]:
        """Return the combined job state committed to the base table and the deltas."""
        return self.settled.state() | self.deltas.state()

    def obsolete_paths(self) -> list[str]:
        """Return the paths the table no longer needs, including compacted deltas."""
        return self.settled.obsolete_paths() + self.deltas.obsolete_paths()

    def replace(
        self,
        partitions: Collection[Partition] | None,
        rows: DataFrame,
        state: State | None = None,
    ) -> int:
        """Overwrite ``partitions`` with ``rows``. A full overwrite discards pending deltas."""
        if partitions is not None:
            self.fold()
        return self._settle(partitions, rows, state)

    def drop(self, partitions: Collection[Partition]) -> None:
        """Compact pending deltas, then drop ``partitions``."""
        self.fold()
        self.settled.drop(partitions)

    def _merged(self) -> DataFrame | None:
        """Return the merged rows with their month column, or None if no deltas are pending.

        Only base rows within the deltas' key range are joined. Keys mostly increase over time, so
        older files are skipped using their statistics. All other rows are read with a plain scan,
        which preserves predicate pushdown and partition pruning.
        """
        # Snapshot the deltas before the base table so a concurrent compaction cannot lose them.
        delta_state = self.deltas.state()
        delta_df = self.deltas.read() if delta_state else None
        if not (backlog := self._backlog(delta_state)):
            return None
        base_df = self.settled.scan()
        in_key_range = backlog.may_change()
        merged_df = backlog.applied_to(
            base_df.filter(in_key_range).drop(self.split[0].name), delta_df
        )
        return concat_batches(
            self._with_month(merged_df), base_df.filter(~in_key_range)
        )

    def _backlog(self, delta_state: State | None = None) -> DeltaBacklog | None:
        delta_state = self.deltas.state() if delta_state is None else delta_state
        if not delta_state or delta_state["upserts"] <= self.settled.state().get(
            "settled_upserts", 0
        ):
            return None
        return DeltaBacklog.from_json(**delta_state["backlog"])

    def _is_worth_folding(self, backlog: DeltaBacklog) -> bool:
        if len(backlog.series) > MAX_SERIES:
            return True
        return (
            backlog.rows >= FOLD_MIN_ROWS
            and backlog.rows >= FOLD_SHARE * self._settled_rows()
        )

    def _settled_rows(self) -> int:
        """Return the base row count, cached per version since streams check it after each batch."""
        version = self.settled.version()
        if version not in self._row_count:
            self._row_count = {version: self.settled.read().count()}
        return self._row_count[version]

    def _fold_unless_keyed_by(self, keys: Sequence[str]) -> None:
        if (backlog := self._backlog()) and backlog.keys != list(keys):
            self.fold()

    def _settle(
        self,
        partitions: Collection[Partition] | None,
        rows: DataFrame,
        state: State | None = None,
    ) -> int:
        high_water_mark = {"settled_upserts": self.deltas.state().get("upserts", 0)}
        count = self.settled.replace(
            partitions, rows, {**(state or {}), **high_water_mark}
        )
        self.deltas.drop(self.deltas.parts())
        return count

    def _with_month(self, rows: DataFrame) -> DataFrame:
        (month_field,), time_col = self.split, self._layout["time"]
        partition_value = (
            month_field.label(col(time_col)) if time_col in rows.columns else lit(None)
        )
        return rows.withColumn(month_field.name, partition_value.cast(month_field.kind))


class AutoDetectTable(Table):
    """A table opened without a known layout. Detects on each use whether it is merge-on-read."""

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows with any pending upserts applied."""
        return self._actual().read(partitions)

    def scan(self) -> DataFrame:
        """Read the current rows, including their partition columns."""
        return self._actual().scan()

    def obsolete_paths(self) -> list[str]:
        """Return the paths the table no longer needs, including compacted deltas."""
        return self._actual().obsolete_paths()

    def replace(
        self,
        partitions: Collection[Partition] | None,
        rows: DataFrame,
        state: State | None = None,
    ) -> int:
        """Overwrite ``partitions`` with ``rows``, leaving no upserts pending."""
        return self._actual().replace(partitions, rows, state)

    def _actual(self) -> Table:
        return MergeOnReadTable.at(self.spark, self.path) or Table(
            self.spark, self.path
        )
