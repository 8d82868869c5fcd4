"""Candidate generation for substring deduplication: find word ranges that may be duplicated.

Matching every document against the automaton of every corpus shard would take quadratic time.
Hashing all word windows (n-grams) identifies which ranges to index, and which ranges of later
documents to match against them. The hashes only route candidates; they never decide a removal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from tidemark.functions.columns import total
from tidemark.llm.arrays import (
    bucket_hashes,
    pack_hashes,
    encode_varints,
    run_start_mask,
    unpack_hashes,
    decode_varints,
)
from tidemark.llm.stages import bucket_count, group_by_bucket, map_chunks
from tidemark.llm.words import extend_hashes, split_words

# All windows of a range start within one tile of a document, and all windows of an origin within
# one section, so both stay bounded regardless of document length.
_TILE_WORDS = 256
_SECTION_WORDS = 64 * _TILE_WORDS

_TEXT_BYTES_PER_BUCKET = 8 << 20

# A range spans window positions ``first`` to ``last`` of a document and contains windows that occur
# in one section of the ``owner`` document. The owner's own ranges are the reference ranges.
_RANGE_FIELDS = ["doc_id", "owner", "section", "first", "last"]


def _merge_ranges(ranges: np.ndarray) -> np.ndarray:
    """Merge ranges (rows of ``_RANGE_FIELDS``) with the same document, tile and origin."""
    columns = dict(zip(_RANGE_FIELDS, ranges.T))
    tiled = pa.table(columns | {"tile": columns["first"] // _TILE_WORDS})
    grouped = tiled.group_by([*_RANGE_FIELDS[:3], "tile"], use_threads=False)
    merged = grouped.aggregate([("first", "min"), ("last", "max")])
    names = [*_RANGE_FIELDS[:3], "first_min", "last_max"]
    return np.stack([merged[name].to_numpy() for name in names], axis=1)


def _boundary_windows(
    windows: np.ndarray, run_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the first and last of the ``windows`` per run and tile. ``run_ids`` must be sorted.

    A range that includes those two windows also covers every window between them.
    """
    is_start = run_start_mask(run_ids)
    is_single = is_start & np.roll(is_start, -1)
    repeated = windows[~is_single]
    run_ids = run_ids[~is_single]
    repeated = repeated[np.lexsort((positions[repeated], run_ids))]
    is_start = run_start_mask(run_ids) | run_start_mask(
        positions[repeated] // _TILE_WORDS
    )
    return np.concatenate(
        [windows[is_single], repeated[is_start | np.roll(is_start, -1)]]
    )


def _match_to_earliest(
    hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match each window of a later document to the earliest document with the same hash.

    Returns the indices of the unresolved windows and one ``_RANGE_FIELDS`` row per range. The
    unresolved windows cover every occurrence in the earliest document, because an even earlier
    document in another chunk may turn them all into duplicates.
    """
    order = np.argsort(hashes)
    is_start = run_start_mask(hashes[order])
    sorted_doc_ids = doc_ids[order]
    starts = np.flatnonzero(is_start)
    run_ids = np.cumsum(is_start) - 1
    is_later = sorted_doc_ids > np.minimum.reduceat(sorted_doc_ids, starts)[run_ids]
    earliest = np.minimum.reduceat(np.where(is_later, len(order), order), starts)

    duplicates = order[is_later]
    originals = earliest[run_ids[is_later]]
    origins = doc_ids[originals], positions[originals] // _SECTION_WORDS
    ranges = [
        _merge_ranges(
            np.stack(
                [doc_ids[indices], *origins, positions[indices], positions[indices]]
            ).T
        )
        for indices in (duplicates, originals)
    ]
    return np.sort(
        _boundary_windows(order[~is_later], run_ids[~is_later], positions)
    ), np.concatenate(ranges)


def _hash_windows(
    chunk: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document ID and start position of every window of ``width`` words."""
    words = split_words(chunk["text"])
    hashes = word_hashes = words.vocabulary_hashes()[words.codes]
    for length in range(1, width):
        hashes = extend_hashes(hashes[:-1], word_hashes[length:])
    row_indices = words.owners()
    starts = np.flatnonzero(row_indices[: len(hashes)] == row_indices[width - 1 :])
    row_indices = row_indices[starts]
    return (
        hashes[starts],
        chunk["doc_id"].to_numpy()[row_indices],
        starts - words.offsets[row_indices],
    )


def find_candidate_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate ranges of ``size`` words from ``start``, with ``doc_id`` and ``origin``.

    Every window of ``width`` words that occurs in an earlier document is covered by a range, and an
    earlier occurrence is covered by an ``is_reference`` range with the same origin. Only a 64-bit
    hash collision can cause a window to be missed. Duplicates are resolved within each chunk first,
    so a passage shared by many documents is shuffled for only one of them per chunk.
    """
    text_bytes = texts.agg(total(octet_length("text"))).first()[0]
    num_buckets = bucket_count(texts.sparkSession, text_bytes, _TEXT_BYTES_PER_BUCKET)

    def match_within_chunk(chunk: pa.RecordBatch) -> dict:
        hashes, doc_ids, positions = _hash_windows(chunk, width)
        unresolved, ranges = _match_to_earliest(hashes, doc_ids, positions)
        order, bucket_ids, offsets = bucket_hashes(hashes[unresolved], num_buckets)
        indices = unresolved[order]
        range_offsets = np.linspace(0, len(ranges), len(offsets)).astype(np.int64)
        return {
            "bucket": bucket_ids,
            "hashes": pack_hashes(hashes[indices], offsets),
            "doc_ids": encode_varints(doc_ids[indices], offsets),
            "places": encode_varints(positions[indices], offsets),
            "found": encode_varints(ranges.ravel(), len(_RANGE_FIELDS) * range_offsets),
        }

    def decode_ranges(bucket: pa.Table) -> np.ndarray:
        return decode_varints(bucket["found"]).reshape(-1, len(_RANGE_FIELDS))

    def match_across_chunks(bucket: pa.Table) -> pa.Table:
        doc_ids = decode_varints(bucket["doc_ids"])
        positions = decode_varints(bucket["places"])
        _, ranges = _match_to_earliest(
            unpack_hashes(bucket["hashes"]), doc_ids, positions
        )
        merged_ranges = _merge_ranges(np.concatenate([ranges, decode_ranges(bucket)]))
        doc_ids, _, _, starts, _ = merged_ranges.astype(np.uint64).T
        tile_hashes = extend_hashes(
            extend_hashes(doc_ids, starts // _TILE_WORDS), doc_ids
        )
        order, bucket_ids, offsets = bucket_hashes(tile_hashes, num_buckets)
        packed = encode_varints(
            merged_ranges[order].ravel(), len(_RANGE_FIELDS) * offsets
        )
        return pa.table({"bucket": bucket_ids, "found": packed})

    def merge_across_buckets(bucket: pa.Table) -> pa.Table:
        # A duplicate passage's windows hash to many buckets, each of which yields a partial range.
        return pa.table(
            dict(zip(_RANGE_FIELDS, _merge_ranges(decode_ranges(bucket)).T))
        )

    schema = "bucket INT, hashes BINARY, doc_ids BINARY, places BINARY, found BINARY"
    # Sort so that a retried task produces the same chunks regardless of input row order.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    windows = map_chunks(sorted_texts, match_within_chunk, schema)
    partial_ranges = group_by_bucket(windows, num_buckets).applyInArrow(
        match_across_chunks, "bucket INT, found BINARY"
    )
    range_schema = ", ".join(f"{name} BIGINT" for name in _RANGE_FIELDS)
    merged = group_by_bucket(partial_ranges, num_buckets).applyInArrow(
        merge_across_buckets, range_schema
    )
    return merged.select(
        "doc_id",
        xxhash64("owner", "section").alias("origin"),
        (col("doc_id") == col("owner")).alias("is_reference"),
        col("first").cast("int").alias("start"),
        (col("last") - col("first") + width).cast("int").alias("size"),
    )
