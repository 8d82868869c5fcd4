"""Execution helpers for corpus jobs: materialization, lookup joins and Arrow-based Python tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.files import literal_path
from tidemark.functions.columns import total
from tidemark.llm.arrays import CHUNK_BYTES, chunks
from tidemark.session import (
    eager_shuffle_cleanup,
    new_scratch_path,
    register_pickle_by_value,
    temporary_shared_dir,
)

Built = TypeVar("Built")
#: Materializes a DataFrame as a temporary table and returns it; see :func:`workspace`.
Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 << 20

_FILE_BYTES_PER_PARTITION = 32 << 20
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# The size Spark reports for an input with no statistics.
_UNKNOWN_SIZE = (1 << 63) - 1

# Small row groups limit reader and writer memory when individual rows are megabytes in size.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

register_pickle_by_value(__name__)


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to suit the input file size of ``rows``.

    Adaptive query execution (AQE) coalesces small partitions but never adds any, and a hash join
    cannot spill. The session is left unchanged if it already has enough partitions.
    """
    conf = rows.sparkSession.conf
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    file_sizes = (
        leaf.stats().sizeInBytes()
        for leaf in leaf_nodes
        if leaf.nodeName() == "LogicalRelation"
    )
    known_bytes = sum(size for size in map(int, file_sizes) if size < _UNKNOWN_SIZE)
    required_partitions = math.ceil(known_bytes / _FILE_BYTES_PER_PARTITION)
    previous = conf.get(_PARTITIONS_SETTING, None)
    with ExitStack() as stack:
        if required_partitions > int(
            previous or conf.get("spark.sql.shuffle.partitions")
        ):
            restore = partial(conf.set, value=previous) if previous else conf.unset
            stack.callback(restore, _PARTITIONS_SETTING)
            conf.set(_PARTITIONS_SETTING, required_partitions)
        yield


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, so the result survives executor loss.

    Upstream shuffle files are released immediately, so a job needs only as much local disk as its
    largest step. The number of tasks scales with the input, while task size stays bounded.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark)
    with eager_shuffle_cleanup(spark), shuffles_sized_for(rows):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(literal_path(folder))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    with temporary_shared_dir(spark) as folder:
        tables: list[DataFrame] = []

        def materialize(rows: DataFrame) -> DataFrame:
            tables.append(stored(rows, f"{folder}/{len(tables)}"))
            return tables[-1]

        yield materialize


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``rows`` to a materialized ``lookup`` table of numeric and string columns.

    The lookup is broadcast if its estimated size is at most :data:`MAX_BROADCAST_BYTES`. Otherwise
    both sides are shuffled, and AQE splits skewed keys across tasks.
    """
    string_cols = [name for name, dtype in lookup.dtypes if dtype == "string"]
    row_bytes = 16 * len(lookup.columns) + octet_length(
        concat_ws("", lit(""), *string_cols)
    )
    can_broadcast = lookup.agg(total(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.withColumnsRenamed(key_aliases)
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(
        F.broadcast(lookup) if can_broadcast else lookup, conditions, how
    ).drop(*key_aliases.values())


def bucket_count(spark: SparkSession, amount: int, per_bucket: int) -> int:
    """Return the number of buckets needed for ``amount``, at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(amount / per_bucket),
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the input size of ``rows`` from plan statistics; unknown sizes count as 0."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def group_by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Group by the integer column ``bucket``, with exactly one bucket per partition."""
    return rows.repartitionById(buckets, "bucket").groupBy("bucket")


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict[str, Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to chunks of about ``chunk_bytes``.

    Chunks contain whole rows and are sized by bytes rather than row count, so task memory is
    bounded by the chunk size or the largest row, whichever is greater.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            yield pa.record_batch(func(chunk))
        # Python workers are reused across tasks, so release unused Arrow memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_records(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict[str, Any]]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` yields a small number of rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_columns(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        records = list(func(chunk))
        return {
            f.name: pa.array([record[f.name] for record in records], f.type)
            for f in arrow_schema
        }

    return map_chunks(rows, build_columns, schema)


def cache_per_worker(
    spark: SparkSession, data: Any, build: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter for use in tasks that computes ``build(data)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        # Each worker retains its copy of a broadcast value across tasks.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
