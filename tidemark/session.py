"""Spark session configuration and execution helpers: scratch space, caching and concurrency."""

from __future__ import annotations

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemark.files import temporary_folder

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# These settings only affect performance; results are the same in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PERSIST_LOCK = threading.Lock()

_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000
_MIN_TASK_BYTES = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20
_SMALL_FILE_COST_BYTES = 64 << 10
_MAX_FOLDERS_LISTED_BY_DRIVER = 7
# The sizeInBytes that Spark reports for an input without statistics.
_UNKNOWN_SIZE = (1 << 63) - 1


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors can access and that survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tidemark-{uuid.uuid4().hex}"


def temporary_shared_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return temporary_folder(spark, get_shared_dir(spark))


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value != settings[name]:
                spark.conf.set(name, value)


def _enable_conf(spark: SparkSession, setting: str) -> AbstractContextManager[None]:
    return _override_conf(spark, {setting: "true"})


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that packs many small files into each listing or read task.

    Otherwise Spark starts a task for every directory it lists and every few files it reads.
    """
    discovery_prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {
        "spark.sql.files.openCostInBytes": _SMALL_FILE_COST_BYTES,
        f"{discovery_prefix}.threshold": _MAX_FOLDERS_LISTED_BY_DRIVER,
        f"{discovery_prefix}.parallelism": 2 * spark.sparkContext.defaultParallelism,
    }
    return _override_conf(spark, {name: str(value) for name, value in settings.items()})


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes shuffle files as soon as each action ends."""
    return _enable_conf(spark, _SHUFFLE_CLEANUP_SETTING)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that executor loss cannot change the result."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, keep_partitions: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage.

    Set ``keep_partitions`` to preserve the partitioning for actions that depend on it.
    """
    if rows.is_cached:
        yield rows
        return
    if keep_partitions:
        rows.persist()
    else:
        _persist_with_aqe(rows)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that keeps DataFrames :func:`cached` until exit, preserving partitioning."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(cached(rows, keep_partitions=True))


def _persist_with_aqe(rows: DataFrame) -> None:
    """Persist ``rows``, letting AQE coalesce shuffle partitions to fit the data.

    Spark only reads the setting when ``persist`` is called, so it is restored immediately after.
    """
    with _PERSIST_LOCK, _enable_conf(rows.sparkSession, _ADAPTIVE_CACHE_SETTING):
        rows.persist()


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses the available cores within the per-task row limits."""
    min_partitions, max_partitions = (
        math.ceil(rows / rows_per_task)
        for rows_per_task in (_MAX_TASK_ROWS, _MIN_TASK_ROWS)
    )
    return max(
        1, min_partitions, min(max_partitions, spark.sparkContext.defaultParallelism)
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition the input only if it is too small to give every core a file split."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def num_partitions_for_files(rows: DataFrame, bytes_per_task: int) -> int:
    """Return the partition count that limits each task to ``bytes_per_task`` of source files.

    Returns 0 if the size is unknown. Intended for stages whose memory use or output is many times
    their input size, which Spark cannot estimate.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(index) for index in range(leaves.size()))
    relation_sizes = (
        leaf.stats().sizeInBytes()
        for leaf in leaf_nodes
        if leaf.nodeName() == "LogicalRelation"
    )
    return math.ceil(
        sum(size for size in map(int, relation_sizes) if size < _UNKNOWN_SIZE)
        / bytes_per_task
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, raising any failure after all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module's top-level package to be pickled by value and shipped with tasks.

    Executors then do not need the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name.partition(".")[0]])
