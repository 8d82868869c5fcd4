"""Jobs that publish back-adjusted prices as views and as a materialized table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidemark.functions.clock import DateLike, as_date
from tidemark.functions.columns import replace_nan_with_null
from tidemark.operators import adjustment
from tidemark.operators.bars import DAILY_KEY, DAILY_VERSION, OHLCV, current_daily_bars
from tidemark.operators.keyed import latest_by_key, upsert
from tidemark.session import reliable_checkpoint, run_in_parallel
from tidemark.sinks.layout import WriteDistribution, by_hash, by_value, by_year
from tidemark.sinks.loading import merge_into
from tidemark.sinks.table import Table
from tidemark.sources.landing import SCHEMAS
from tidemark.warehouse import Warehouse


def publish_adjustment_ranges(
    actions: DataFrame,
    warehouse: Warehouse,
    as_of: DateLike | None = None,
    active_only: bool = False,
) -> DataFrame:
    """Rebuild and return the lookup table of date ranges and adjustment factors.

    Actions without a usable rate are quarantined for correction.
    """
    current = adjustment.current_actions(actions)
    ranges = adjustment.adjustment_ranges(
        adjustment.usable_rates(current, as_of, active_only)
    )
    # The upstream shuffle already leaves both results in suitably sized partitions.
    table = warehouse.table(
        "adjustment_ranges",
        order=["symbol", "max_date"],
        spread=WriteDistribution.AS_IS,
    )
    quarantine = warehouse.table(
        "quarantine/corporate_actions", spread=WriteDistribution.AS_IS
    )
    write_quarantine = partial(quarantine.overwrite, current.filter(~col("is_valid")))
    run_in_parallel(warehouse.spark, partial(table.overwrite, ranges), write_quarantine)
    return table.read()


def publish_adjusted_history(
    daily_bars: DataFrame,
    actions: DataFrame,
    warehouse: Warehouse,
    view: str = "adjusted_daily_history",
) -> DataFrame:
    """Register and return a temp view with both raw and adjusted daily prices."""
    ranges = publish_adjustment_ranges(actions, warehouse)
    history = adjustment.adjusted_history(current_daily_bars(daily_bars), ranges)
    history.createOrReplaceTempView(view)
    return history


def publish_history_plus_live(
    daily_bars: DataFrame,
    actions: DataFrame,
    ticks: DataFrame,
    today: DateLike,
    view: str = "history_plus_live",
) -> DataFrame:
    """Register and return a temp view of the adjusted history followed by today's live bar."""
    rates = adjustment.stored_rates(actions)
    series = adjustment.history_plus_live(
        current_daily_bars(daily_bars), rates, ticks, today
    )
    series.createOrReplaceTempView(view)
    return series


def adjusted_table(warehouse: Warehouse) -> Table:
    """Return the adjusted history table, partitioned by symbol bucket and year.

    New bars affect only their year, and a restated symbol only its bucket. The table state holds
    the ``as_of`` cutoff date for actions and the version (``edition``) of the applied snapshot.
    """
    partitioning = [by_hash(["symbol"], warehouse.buckets), by_year("bar_date")]
    return warehouse.table("adjusted_history", split=partitioning, order=DAILY_KEY)


def _applied_actions_table(warehouse: Warehouse) -> Table:
    """Return the table of action snapshots, each written before the history using it commits."""
    layout = {"split": [by_value("edition")], "order": adjustment.ACTION_KEY}
    return warehouse.table(
        "state/applied_actions", SCHEMAS["corporate_actions"], **layout
    )


def _write_next_snapshot(
    actions: DataFrame, warehouse: Warehouse, as_of: DateLike | None
) -> dict:
    """Snapshot each action's latest row, keep the active snapshot, and return the new history state."""
    snapshots = _applied_actions_table(warehouse)
    active_version = adjusted_table(warehouse).state().get("edition", 0)
    latest = latest_by_key(actions, adjustment.ACTION_KEY, ["insert_seq"])
    rows = latest.withColumn("edition", lit(str(active_version + 1)))
    snapshots.replace(snapshots.parts() - {(str(active_version),)}, rows)
    return {
        "as_of": as_of and as_date(as_of).isoformat(),
        "edition": active_version + 1,
    }


def _read_snapshot(warehouse: Warehouse, state: dict) -> DataFrame:
    return _applied_actions_table(warehouse).read({(str(state["edition"]),)})


def _read_snapshot_rates(warehouse: Warehouse, state: dict) -> DataFrame:
    current = adjustment.current_actions(_read_snapshot(warehouse, state))
    return adjustment.usable_rates(current, state["as_of"])


def _adjust_latest_bars(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Adjust the latest version of each bar, preserving its ``insert_seq``."""
    current = replace_nan_with_null(latest_by_key(bars, DAILY_KEY, DAILY_VERSION))
    return adjustment.with_adjusted_prices(
        adjustment.with_factor(current, rates), DAILY_VERSION
    )


def build_adjusted_table(
    daily_bars: DataFrame,
    actions: DataFrame,
    warehouse: Warehouse,
    as_of: DateLike | None = None,
) -> int:
    """Write all daily bars, adjusted for actions with an ex-date up to ``as_of`` (default: all)."""
    state = _write_next_snapshot(actions, warehouse, as_of)
    rows = _adjust_latest_bars(daily_bars, _read_snapshot_rates(warehouse, state))
    return adjusted_table(warehouse).overwrite(rows, state)


def update_adjusted_table(
    daily_bars: DataFrame,
    actions: DataFrame,
    warehouse: Warehouse,
    as_of: DateLike | None = None,
) -> DataFrame:
    """Merge new and corrected bars and actions into the stored history and update its ``as_of``.

    The inputs may be full append-only tables or only their new rows. A bar is restated if it is
    new, or if any later rate for its symbol differs from the one that was applied. Factors are
    recomputed and applied to raw prices, so no action is ever applied twice. Returns the restated
    rows with ``old_factor``, ``new_factor`` and the new ``adjusted_close``.
    """
    table = adjusted_table(warehouse)
    if "edition" not in (old_state := table.state()):
        raise FileNotFoundError(
            f"Build the adjusted history at {table.path} before updating it."
        )
    all_actions = _read_snapshot(warehouse, old_state).unionByName(actions)
    new_state = _write_next_snapshot(
        all_actions, warehouse, as_of or old_state["as_of"]
    )
    rates = _read_snapshot_rates(warehouse, new_state)
    affected_symbols = reliable_checkpoint(
        adjustment.changed_rates(_read_snapshot_rates(warehouse, old_state), rates)
    )

    buckets = {
        bucket
        for (bucket,) in affected_symbols.select(table.split[0].value())
        .distinct()
        .collect()
    }
    raw_cols = [*DAILY_KEY, *DAILY_VERSION, *OHLCV]
    stale_bars = table.read(
        {partition for partition in table.parts() if partition[0] in buckets}
    )
    stale_bars = (
        stale_bars.join(affected_symbols, "symbol")
        .filter("bar_date < last_ex_date")
        .select(*raw_cols)
    )
    stored_versions = table.read_like(daily_bars).select(
        *DAILY_KEY, col("insert_seq").alias("_known")
    )
    is_loaded = (col("insert_seq") <= col("_known")).eqNullSafe(True)
    new_bars = (
        daily_bars.join(stored_versions, list(DAILY_KEY), "left")
        .filter(~is_loaded)
        .select(*raw_cols)
    )

    restated = reliable_checkpoint(
        _adjust_latest_bars(stale_bars.unionByName(new_bars), rates)
    )
    old_factors = table.read_like(restated).select(
        *DAILY_KEY, col("factor").alias("old_factor")
    )
    merge_into(table, restated, DAILY_KEY, partial(upsert, keys=DAILY_KEY), new_state)
    return restated.join(old_factors, list(DAILY_KEY), "left").select(
        *DAILY_KEY, "old_factor", col("factor").alias("new_factor"), "adjusted_close"
    )


def refresh_adjusted_table(
    actions: DataFrame, warehouse: Warehouse, as_of: DateLike
) -> DataFrame:
    """Run :func:`update_adjusted_table` when only actions have changed or reached their ex-date."""
    empty_bars = warehouse.spark.createDataFrame([], SCHEMAS["daily_bars"]).limit(0)
    return update_adjusted_table(empty_bars, actions, warehouse, as_of)
