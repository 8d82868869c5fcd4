"""Send a DataFrame in size-limited batches of JSON arrays, as REST table endpoints expect."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, substring_index, to_json
from pyspark.sql.types import StructType

from tidemark.files import Folder, literal_path
from tidemark.functions.columns import total, replace_nan_with_null
from tidemark.session import register_pickle_by_value
from tidemark.sources.remote import Transport, http_transport

register_pickle_by_value(__name__)

#: Called on executors with a batch ID and JSON payload. Raises if the batch was not accepted.
Sender = Callable[[str, str], object]

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class DeliveryReport:
    """Counts of the batches and records delivered by an export."""

    batches: int
    records: int


@dataclass(frozen=True)
class HttpSender:
    """POSTs each batch to a REST table endpoint, with the batch ID in the ``X-Batch-Id`` header."""

    url: str = field(repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = http_transport

    def __call__(self, batch_id: str, payload: str) -> None:
        headers = {
            "Content-Type": "application/json",
            "X-Batch-Id": batch_id,
            **self.headers,
        }
        self.transport(self.url, payload, headers)


@dataclass(frozen=True)
class FolderSender:
    """Writes each batch to a file in a shared directory, given as an absolute URI."""

    folder: str

    def __call__(self, batch_id: str, payload: str) -> None:
        # Spark treats the URI literally, but PyArrow would percent-decode it.
        uri = self.folder if self.folder.startswith("/") else quote(self.folder, "/:@")
        filesystem, folder = FileSystem.from_uri(uri)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(payload.encode())
        filesystem.move(temp_path, f"{folder}/{batch_id}.json")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the delivered records, adding a ``batch_id`` column."""
        Folder(spark, self.folder).create()
        records = spark.read.schema(schema).json(literal_path(self.folder))
        return records.withColumn(
            "batch_id", substring_index("_metadata.file_name", ".", 1)
        )


def send_batches(
    df: DataFrame,
    sender: Sender,
    keys: Sequence[str],
    *,
    batch_size: int = 1_000,
    attempts: int = 5,
    wait_seconds: float = 1.0,
    connections: int | None = None,
) -> DeliveryReport:
    """Send ``df`` through ``sender`` from ``connections`` parallel tasks; NaN is sent as null.

    Each batch is tried up to ``attempts`` times with exponential backoff before its task fails.
    Delivery is at-least-once. Rows are partitioned and sorted by ``keys``, so a retried task sends
    the same batches with the same IDs and the receiver can deduplicate them.
    """
    if batch_size < 1 or attempts < 1:
        raise ValueError("Batch size and attempts must be at least 1.")

    def send_with_retry(batch_id: str, payload: str) -> None:
        for attempt in range(attempts):
            try:
                sender(batch_id, payload)
                return
            except Exception as error:
                if attempt + 1 == attempts:
                    raise RuntimeError(
                        f"Batch {batch_id} failed {attempts} times."
                    ) from error
                time.sleep(wait_seconds * 2**attempt)

    def send_partition(
        arrow_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for arrow_batch in arrow_batches
            for record in arrow_batch.column(0).to_pylist()
        )
        for batch_index in count():
            batch = list(islice(records, batch_size))
            if not batch:
                return
            send_with_retry(
                f"{TaskContext.get().partitionId():05d}-{batch_index:07d}",
                f"[{','.join(batch)}]",
            )
            yield pa.RecordBatch.from_pydict({"records": [len(batch)]})

    num_partitions = connections or df.sparkSession.sparkContext.defaultParallelism
    record_counts = (
        replace_nan_with_null(df)
        .repartition(num_partitions, *keys)
        .withColumn("_json", to_json(struct("*"), _JSON_OPTIONS))
        .sortWithinPartitions(*keys, "_json")
        .select("_json")
        .mapInArrow(send_partition, "records BIGINT")
    )
    return DeliveryReport(*record_counts.agg(F.count("*"), total("records")).first())
