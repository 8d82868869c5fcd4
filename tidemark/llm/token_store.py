"""Store a tokenised corpus as wavelet matrices that support access, count and locate queries.

A store is a folder with two tables. ``shards`` has one compressed Parquet file per shard, with a
single row holding the bit-planes, their rank counts, and the shard's document ids and lengths.
Spark writes the files, so any file system is supported and task retries leave no partial output.
``starts`` maps each shard to its file and its position range in the corpus; it is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, monotonically_increasing_id, shiftright

from tidemark.files import literal_path
from tidemark.llm.arrays import (
    CHUNK_BYTES,
    chunks,
    from_byte_buffer,
    lengths_to_offsets,
)
from tidemark.llm.corpus import select_texts
from tidemark.llm.stages import (
    PARQUET_OPTIONS,
    join_lookup,
    map_chunks,
    cache_per_worker,
    shuffles_sized_for,
)
from tidemark.llm.tokenizer import library_encoder, read_tokenizer
from tidemark.llm.wavelet import BitPlane, WaveletMatrix
from tidemark.operators.ordered import running_totals

_SHARD_SCHEMA = """
    n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, planes ARRAY<BINARY>,
    ranks ARRAY<BINARY>
"""


class _Shard(NamedTuple):
    """A shard at corpus position ``start``, with shard-relative document ``offsets``."""

    matrix: WaveletMatrix
    start: int
    doc_ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, row: dict[str, Any]) -> _Shard:
        planes = list(map(BitPlane, row["planes"], row["ranks"]))
        matrix = WaveletMatrix(planes, row["n_tokens"])
        return cls(
            matrix,
            row["start"],
            np.array(row["doc_ids"]),
            lengths_to_offsets(row["doc_lengths"]),
        )

    def describe(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map shard-relative positions to corpus positions, document ids and document positions."""
        doc_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids[doc_indices],
            "doc_position": positions - self.offsets[doc_indices],
        }


class TokenStore:
    """The token ids of all documents in ascending ``doc_id`` order, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._shards, self._starts = (
            f"{folder.rstrip('/')}/{t}" for t in ("shards", "starts")
        )

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        shard_text_bytes: int = 8 << 20,
    ) -> TokenStore:
        """Encode ``docs`` with the tokenizers library into a new store, appending ``eos_id`` to each.

        Documents are never split: a shard holds about ``shard_text_bytes`` of text, or a single
        larger document.

        A null or empty text is encoded as just the EOS token. Duplicate rows are kept, and rows with
        the same ``doc_id`` are ordered by text. Rows with a null ``doc_id`` are dropped, other columns
        are ignored, and empty input produces an empty store. An existing store is never overwritten.
        """
        if not 0 <= eos_id < 1 << 31:
            raise ValueError("The end id must be at least 0 and fit in 31 bits.")
        get_encoder = cache_per_worker(
            self._spark, read_tokenizer(tokenizer_file), library_encoder
        )

        def build_shard(batch: pa.RecordBatch) -> dict:
            encoded = [
                get_encoder().encode(chunk["text"])
                for chunk in chunks([batch], CHUNK_BYTES)
            ]
            token_lists = pa.concat_arrays(encoded)
            doc_ends = token_lists.offsets.to_numpy()[1:]
            matrix = WaveletMatrix.of(
                np.insert(token_lists.values.to_numpy(), doc_ends, eos_id)
            )
            return {
                "n_tokens": [matrix.length],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "doc_lengths": [
                    token_lists.value_lengths().to_numpy().astype(np.int64) + 1
                ],
                "planes": [[plane.words.tobytes() for plane in matrix.planes]],
                "ranks": [[plane.ones.tobytes() for plane in matrix.planes]],
            }

        with shuffles_sized_for(docs):
            partitioned_docs = select_texts(docs).repartitionByRange("doc_id")
            sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
            shards = map_chunks(
                sorted_docs, build_shard, _SHARD_SCHEMA, shard_text_bytes
            )
            shards_with_id = shards.withColumn("shard", monotonically_increasing_id())
            shards_with_id.write.options(
                **PARQUET_OPTIONS, maxRecordsPerFile=1
            ).parquet(self._shards)

        file = col("_metadata.file_name").alias("file")
        corpus_key = isnull("shard").alias("corpus")
        sizes = self._shard_rows().select("shard", "n_tokens", file, corpus_key)
        partition_id = shiftright("shard", 33)
        totals = running_totals(
            sizes, ["corpus"], ["shard"], partition_id, {"tokens": col("n_tokens")}
        )
        end = col("running_tokens")
        range_columns = [(end - col("n_tokens")).alias("start"), end.alias("end")]
        totals.select("shard", "file", *range_columns).write.parquet(self._starts)
        return self

    def _shard_rows(self, files: Sequence[str] | None = None) -> DataFrame:
        paths = (
            [self._shards]
            if files is None
            else [f"{self._shards}/{file}" for file in files]
        )
        schema = f"{_SHARD_SCHEMA}, shard BIGINT"
        return self._spark.read.schema(schema).parquet(*map(literal_path, paths))

    def _ranges(self) -> DataFrame:
        return self._spark.read.parquet(literal_path(self._starts))

    def _each_shard(
        self,
        func: Callable[[_Shard], dict],
        schema: str,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield pa.record_batch(
                        func(_Shard.of(batch.slice(i, 1).to_pylist()[0]))
                    )

        starts = self._ranges().select("shard", "start")
        return join_lookup(self._shard_rows(files), starts, ["shard"]).mapInArrow(
            process_partition, schema
        )

    def documents(self, counted_id: int | None = None) -> DataFrame:
        """Return each document's ``start`` in the corpus, ``n_tokens`` and ``token_bytes``.

        ``token_bytes`` holds the ids, including EOS, as little-endian unsigned 32-bit integers. If
        ``counted_id`` is given, ``n_counted`` is its count in the document according to the index.
        """

        def unpack_documents(shard: _Shard) -> dict:
            data = shard.matrix.unpack().astype("<u4").view(np.uint8)
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "token_bytes": from_byte_buffer(data, 4 * shard.offsets),
            }
            if counted_id is not None:
                cumulative_counts = np.searchsorted(
                    shard.matrix.locate(counted_id), shard.offsets
                )
                columns["n_counted"] = np.diff(cumulative_counts)
            return columns

        schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, token_bytes BINARY"
        return self._each_shard(
            unpack_documents,
            schema + ("" if counted_id is None else ", n_counted BIGINT"),
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` and document at each ``position`` in ``[start, end)``.

        Only shard files that overlap the range are read.
        """

        def read_tokens(shard: _Shard) -> dict:
            lower = max(start - shard.start, 0)
            upper = min(end - shard.start, shard.matrix.length)
            positions = np.arange(lower, upper)
            return shard.describe(positions) | {
                "token_id": shard.matrix.access(positions)
            }

        schema = "position BIGINT, doc_id BIGINT, doc_position BIGINT, token_id BIGINT"
        overlapping = self._ranges().filter((col("start") < end) & (col("end") > start))
        return self._each_shard(
            read_tokens, schema, [row.file for row in overlapping.collect()]
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each requested ``token_id``."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> dict:
            counts = np.array(
                [shard.matrix.count(token_id) for token_id in distinct_ids], np.int64
            )
            return {"token_id": np.array(distinct_ids, np.int64), "found": counts}

        shard_counts = self._each_shard(count_tokens, "token_id BIGINT, found BIGINT")
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every corpus ``position`` of a token, with its ``doc_id`` and ``doc_position``."""
        return self._each_shard(
            lambda shard: shard.describe(shard.matrix.locate(token_id)),
            "position BIGINT, doc_id BIGINT, doc_position BIGINT",
        )
