"""Batch application of pending upserts for merge-on-read tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tidemark.functions.columns import named
from tidemark.operators.keyed import concat_batches

#: Column holding the sequence number of the upsert that wrote a delta row.
UPSERT_NUMBER = "_upsert"


class UpsertRange(NamedTuple):
    """Upserts ``first`` through ``last``, which share the same supplied and version columns."""

    first: int
    last: int
    columns: list[str]
    version: list[str]

    def winner(self) -> Column:
        """Return an aggregate selecting a key's latest delta in this range.

        Deltas are ordered by version, then upsert number. Applying the latest one is equivalent
        to applying the whole range.
        """
        in_range = col(UPSERT_NUMBER).between(self.first, self.last)
        sort_key = struct(*map(named, self.version), UPSERT_NUMBER)
        return max_by(struct(*map(named, self.columns)), when(in_range, sort_key))

    def applied(self, delta: Column, keys: Sequence[str]) -> dict[str, Column]:
        """Return expressions for the supplied non-key columns after applying ``delta``.

        ``delta`` is the row's :meth:`winner`, or null if it has no delta in this range.
        """
        should_update = delta.isNotNull()
        if self.version:
            delta_version = struct(*(delta[name].alias(name) for name in self.version))
            should_update &= delta_version >= struct(*map(named, self.version))
        update_cols = (name for name in self.columns if name not in keys)
        return {
            name: when(should_update, delta[name]).otherwise(named(name))
            for name in update_cols
        }


@dataclass(frozen=True)
class DeltaBacklog:
    """Metadata about the pending deltas, available without reading them.

    ``keys`` lists the key columns, ``series`` the pending upsert ranges, and ``rows`` is the total
    row count. ``ends`` holds the min and max of the last key column if it is an integer or string.
    """

    keys: list[str]
    series: Sequence[UpsertRange] = ()
    rows: int = 0
    ends: Sequence[int | str] = ()

    @classmethod
    def from_json(cls, series: Sequence[list], **fields: Any) -> DeltaBacklog:
        """Deserialize a backlog from its JSON fields."""
        return cls(series=[UpsertRange(*values) for values in series], **fields)

    def extended(
        self, upsert: UpsertRange, row_count: int, key_bounds: Sequence[Any]
    ) -> DeltaBacklog:
        """Return a new backlog with ``upsert`` appended, extending the last range if compatible."""
        *earlier, last = self.series or [upsert]
        if (last.columns, last.version) == (upsert.columns, upsert.version):
            series = [*earlier, last._replace(last=upsert.last)]
        else:
            series = [*self.series, upsert]
        bounds = sorted(
            bound for bound in (*self.ends, *key_bounds) if isinstance(bound, int | str)
        )
        return DeltaBacklog(
            self.keys, series, self.rows + row_count, bounds[:1] + bounds[-1:]
        )

    def may_change(self) -> Column:
        """Return a predicate matching at least every row that has a pending delta.

        It never evaluates to null and can be pushed down to the scan.
        """
        key = col(self.keys[-1])
        return (
            key.isNotNull() & key.between(*self.ends)
            if self.ends
            else lit(self.rows > 0)
        )

    def applied_to(self, base_df: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return ``base_df`` with all pending upserts applied in order.

        Deltas are first aggregated to one row per key. A full outer join would shuffle all base
        rows, so updates and inserts use separate joins that avoid this when the deltas are small.
        """
        keys = self.keys
        ranges_by_col = {f"_delta_{upserts.first}": upserts for upserts in self.series}
        deltas = deltas.filter(col(UPSERT_NUMBER) <= self.series[-1].last)
        latest = deltas.groupBy(*keys).agg(
            *(
                upserts.winner().alias(delta_col)
                for delta_col, upserts in ranges_by_col.items()
            )
        )
        base_df = concat_batches(base_df, deltas.drop(UPSERT_NUMBER).filter(lit(False)))
        matched_keys = base_df.select(*keys).join(
            deltas.select(*keys), keys, "left_semi"
        )
        inserts = latest.join(matched_keys, keys, "left_anti")
        merged = concat_batches(base_df.join(latest, keys, "left"), inserts)
        for delta_col, upserts in ranges_by_col.items():
            merged = merged.withColumns(upserts.applied(col(delta_col), keys))
        return merged.select(*map(named, base_df.columns))
