"""Computes, for every token in a corpus, the corpus-wide counts of the n-grams that end at it.

Documents are packed into *blocks*. Each block shuffles its distinct n-grams and their local counts
to hash buckets; each bucket sums the counts and returns the totals to every block in request order.
An n-gram is therefore shuffled once per block regardless of its frequency, and no count is pruned,
broadcast or collected. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, monotonically_increasing_id, row_number

from tidemark.functions.columns import total
from tidemark.llm.arrays import (
    bucket_hashes,
    factorize_hashes,
    lengths_to_offsets,
    pack_hashes,
    encode_varints,
    to_byte_buffer,
    unpack_hashes,
    decode_varints,
)
from tidemark.llm.stages import bucket_count, group_by_bucket, join_lookup, map_chunks
from tidemark.llm.words import extend_hashes, split_words

# Counts are tracked for all training documents, and for the subset of them used for tuning.
SPLITS = ("train", "tune")

_BLOCK_TEXT_BYTES = 6 << 20
_TOKENS_PER_BUCKET = 1_500_000

# Arbitrary sentinel hashes for the start-of-text padding and the end-of-text token.
_START = np.uint64(0x5BD1E9955BD1E995)
_END = np.uint64(0xC6A4A7935BD1E997)

_TOTAL_COLUMNS = [
    "tokens",
    *(f"{split}_{unit}" for split in SPLITS for unit in ("tokens", "documents")),
]
_PACKED_COLUMNS = ["doc_ids", "lengths", *SPLITS, "vocabulary", "codes"]


class Block(NamedTuple):
    """Dictionary-encoded documents, stored as one flat array of ``codes``.

    ``codes`` index the token hashes in ``vocabulary``. ``member`` holds a document mask per split.
    """

    doc_ids: np.ndarray
    offsets: np.ndarray
    member: dict[str, np.ndarray]
    vocabulary: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Block:
        """Deserialise a block from a single-row table."""
        return cls(
            decode_varints(row["doc_ids"]),
            lengths_to_offsets(decode_varints(row["lengths"])),
            {split: decode_varints(row[split]) > 0 for split in SPLITS},
            unpack_hashes(row["vocabulary"]),
            decode_varints(row["codes"]),
        )

    def tokens_in(self, split: str) -> np.ndarray:
        """Return a boolean mask of the tokens whose document is in ``split``."""
        return np.repeat(self.member[split], np.diff(self.offsets))

    def only(self, split: str) -> Block:
        """Return a block with only the documents in ``split``."""
        in_split = self.member[split]
        member = {name: mask[in_split] for name, mask in self.member.items()}
        offsets = lengths_to_offsets(np.diff(self.offsets)[in_split])
        codes = self.codes[self.tokens_in(split)]
        return Block(self.doc_ids[in_split], offsets, member, self.vocabulary, codes)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram that ends at each token."""
        hashes = tokens = self.vocabulary[self.codes]
        for _ in range(1, n):
            hashes = extend_hashes(self.previous(hashes, _START), tokens)
        return hashes

    def distinct(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an unfiltered block's sorted distinct n-grams and each token's index into them."""
        if n > 1:
            return factorize_hashes(self.ngrams(n))
        words, inverse = factorize_hashes(self.vocabulary)
        return words, inverse[self.codes]


def _pack_block(chunk: pa.RecordBatch) -> dict:
    words = split_words(pc.ascii_lower(chunk["text"]))
    vocabulary = np.concatenate([[_END], words.vocabulary_hashes()])
    lengths = np.diff(words.offsets) + 1
    split_masks = {
        split: chunk[split].to_numpy(zero_copy_only=False) for split in SPLITS
    }
    int_arrays = {
        "doc_ids": chunk["doc_id"].to_numpy(),
        "lengths": lengths,
        "codes": np.insert(words.codes + 1, words.offsets[1:], 0),
        **split_masks,
    }
    row = {
        name: encode_varints(values, np.array([0, len(values)]))
        for name, values in int_arrays.items()
    }
    row["vocabulary"] = pack_hashes(vocabulary, np.array([0, len(vocabulary)]))
    row["tokens"] = [lengths.sum()]
    for split, mask in split_masks.items():
        row |= {
            f"{split}_tokens": [lengths[mask].sum()],
            f"{split}_documents": [mask.sum()],
        }
    return {name: row[name] for name in _PACKED_COLUMNS + _TOTAL_COLUMNS}


def _lookup_ngram_counts(blocks: DataFrame, n: int, num_buckets: int) -> DataFrame:
    """Return the corpus-wide counts of each block's distinct n-grams, per bucket, in hash order."""

    def build_requests(row: pa.RecordBatch) -> dict:
        block = Block.of(row)
        distinct, inverse = block.distinct(n)
        _, bucket_ids, offsets = bucket_hashes(distinct, num_buckets)
        columns = {
            "block": np.full(len(bucket_ids), row["block"][0].as_py(), np.int32),
            "bucket": bucket_ids,
            "hashes": pack_hashes(distinct, offsets),
        }
        for split in SPLITS:
            counts = np.bincount(
                inverse[block.tokens_in(split)], minlength=len(distinct)
            )
            columns[split] = encode_varints(counts, offsets)
        return columns

    def sum_bucket_counts(bucket: pa.Table) -> pa.Table:
        data, offsets = to_byte_buffer(bucket["hashes"])
        _, inverse = factorize_hashes(data.view("<u8"))
        sums = {
            split: np.bincount(inverse, decode_varints(bucket[split]))
            for split in SPLITS
        }
        n_train_ngrams = np.zeros(bucket.num_rows, np.int64)
        n_train_ngrams[0] = np.count_nonzero(sums["train"])
        counts = {
            split: encode_varints(sums[split][inverse], offsets // 8)
            for split in SPLITS
        }
        return pa.table(
            {
                "block": bucket["block"],
                "bucket": bucket["bucket"],
                "learned": n_train_ngrams,
            }
            | counts
        )

    key_schema = "block INT, bucket INT"
    count_schema = "train BINARY, tune BINARY"
    requests = map_chunks(
        blocks,
        build_requests,
        f"{key_schema}, hashes BINARY, {count_schema}",
        chunk_bytes=1,
    )
    responses = group_by_bucket(requests, num_buckets).applyInArrow(
        sum_bucket_counts, f"{key_schema}, learned BIGINT, {count_schema}"
    )
    return responses.withColumn("n", lit(n))


def _group_by_ngram_order(responses: pa.Table) -> Iterator[pa.Table]:
    """Yield a block's lookup responses for n = 1, 2, ..., each in n-gram hash order."""
    for n in range(1, pc.max(responses["n"]).as_py() + 1):
        yield responses.filter(pc.equal(responses["n"], n)).sort_by("bucket")


BlockFunction = Callable[[Block, list[np.ndarray]], pa.Table]


class CountedCorpus:
    """N-gram counts of ``texts`` for every n up to ``order``.

    The boolean columns named in :data:`SPLITS` select the documents counted in each split.
    ``totals`` holds the token and document counts per split, and ``vocabulary_size`` the number of
    distinct training tokens.
    """

    def __init__(
        self,
        texts: DataFrame,
        order: int,
        materialize: Callable[[DataFrame], DataFrame],
    ):
        fields = [
            *(f"{name} BINARY" for name in _PACKED_COLUMNS),
            *(f"{name} BIGINT" for name in _TOTAL_COLUMNS),
        ]
        packed = map_chunks(texts, _pack_block, ", ".join(fields), _BLOCK_TEXT_BYTES)
        self.order = order
        blocks = materialize(packed.withColumn("block", monotonically_increasing_id()))
        # There are only about as many blocks as tasks, so a single-partition window is fine.
        block_index = row_number().over(Window.orderBy("block")) - 1
        block_indices = materialize(blocks.select("block", block_index.alias("number")))
        indexed = join_lookup(blocks, block_indices, ["block"]).drop("block")
        self._blocks = indexed.withColumnRenamed("number", "block")
        self._tasks = max(block_indices.count(), 1)
        self.totals = (
            self._blocks.agg(*(total(n).alias(n) for n in _TOTAL_COLUMNS))
            .first()
            .asDict()
        )
        num_buckets = bucket_count(
            texts.sparkSession, self.totals["tokens"], _TOKENS_PER_BUCKET
        )
        responses = [
            materialize(_lookup_ngram_counts(self._blocks, n, num_buckets))
            for n in range(order, 0, -1)
        ]
        self.vocabulary_size = responses[-1].agg(total("learned")).first()[0]
        self._replies = reduce(DataFrame.unionByName, responses).drop("learned")

    def map_blocks(self, func: BlockFunction, schema: str) -> DataFrame:
        """Apply ``func`` to each block and its per-token training counts, one array for each n."""

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block.of(row), []
            for n, response in enumerate(_group_by_ngram_order(responses), 1):
                counts.append(decode_varints(response["train"])[block.distinct(n)[1]])
            return func(block, counts)

        return self._apply(self._replies.drop("tune"), process_block, schema)

    def map_tuning_blocks(self, func: BlockFunction, schema: str) -> DataFrame:
        """Like :meth:`map_blocks`, but for the tuning documents, held out from the counts."""

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = Block.of(row), []
            is_tuning = block.tokens_in("tune")
            for n, response in enumerate(_group_by_ngram_order(responses), 1):
                remaining = decode_varints(response["train"]) - decode_varints(
                    response["tune"]
                )
                counts.append(remaining[block.distinct(n)[1][is_tuning]])
            return func(block.only("tune"), counts)

        return self._apply(self._replies, process_block, schema)

    def _apply(self, responses: DataFrame, func: Callable, schema: str) -> DataFrame:
        partitioned = (
            df.repartitionById(self._tasks, "block") for df in (self._blocks, responses)
        )
        grouped_blocks, grouped_responses = (df.groupBy("block") for df in partitioned)
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(func, schema)
