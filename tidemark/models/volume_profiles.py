"""K-means clustering of symbols by their intraday volume profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    element_at,
    lit,
    transform,
    when,
    zip_with,
)

from tidemark.functions.columns import total, with_columns_evaluated_once
from tidemark.operators.bars import MINUTE_KEY, MINUTE_VERSION, current_minute_bars
from tidemark.session import reliable_checkpoint
from tidemark.warehouse import Warehouse

Centroids = Sequence[Sequence[float]]

# Boundaries of the intraday periods, as hours of the day.
PERIOD_BOUNDS = (0, 10, 11, 13, 14, 24)
_NUM_PERIODS = len(PERIOD_BOUNDS) - 1

# Each initial centroid is weighted towards one period. Fixed values make the result reproducible.
_INITIAL_CENTROIDS = [
    [0.6 if i == j else 0.1 for j in range(_NUM_PERIODS)] for i in range(_NUM_PERIODS)
]
_TIE_TOLERANCE = 1e-12


def volume_profiles(minute_bars: DataFrame) -> DataFrame:
    """Return each symbol's ``total_volume`` and its volume ``shares`` by intraday period."""
    current_bars = current_minute_bars(
        minute_bars.select(*MINUTE_KEY, *MINUTE_VERSION, "volume")
    )
    volume, hour = col("volume"), F.hour("bar_time")
    shares = [
        total(when((hour >= start) & (hour < end), volume)) / F.sum(volume)
        for start, end in zip(PERIOD_BOUNDS, PERIOD_BOUNDS[1:])
    ]
    by_symbol = current_bars.filter(volume > 0).groupBy("symbol")
    return by_symbol.agg(
        F.sum(volume).alias("total_volume"), array(*shares).alias("shares")
    )


def with_cluster(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the 1-based index of the nearest centroid as ``cluster``; the lowest index wins ties."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("shares", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    with_distances = with_columns_evaluated_once(
        profiles, {"_distances": transform(lit(centroids), squared_distance)}
    )
    is_nearest = transform(
        "_distances", lambda dist: dist <= array_min("_distances") + _TIE_TOLERANCE
    )
    cluster = array_position(is_nearest, True).cast("int")
    return with_distances.withColumn("cluster", cluster).drop("_distances")


def fit_centroids(profiles: DataFrame, iterations: int = 20) -> Centroids:
    """Fit k-means centroids with Lloyd's algorithm.

    Each iteration runs one aggregation and collects one row per cluster. MLlib's k-means is not
    used because its Python API does not accept initial centroids.
    """
    centroids = _INITIAL_CENTROIDS
    means = array(*(avg(col("shares")[period]) for period in range(_NUM_PERIODS)))
    for _ in range(iterations):
        cluster_means = dict(
            with_cluster(profiles, centroids).groupBy("cluster").agg(means).collect()
        )
        updated = [
            cluster_means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]
        if updated == centroids:
            break
        centroids = updated
    return centroids


def cluster_symbols(
    minute_bars: DataFrame, warehouse: Warehouse, iterations: int = 20
) -> DataFrame:
    """Fit and save the centroids, and return each symbol's ``cluster`` and ``cluster_size``."""
    profiles = reliable_checkpoint(volume_profiles(minute_bars))
    centroids = fit_centroids(profiles, iterations)
    cluster_id = col("id").cast("int")
    curves = warehouse.spark.range(1, len(centroids) + 1, numPartitions=1).select(
        cluster_id.alias("cluster"),
        element_at(lit(centroids), cluster_id).alias("shares"),
    )
    warehouse.table("models/volume_curves").overwrite(curves)
    assignments = with_cluster(profiles, centroids).select(
        "symbol", "total_volume", "cluster"
    )
    # One row per cluster, so it is safe to broadcast.
    sizes = assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return assignments.join(broadcast(sizes), "cluster").select(
        *assignments.columns, "cluster_size"
    )
