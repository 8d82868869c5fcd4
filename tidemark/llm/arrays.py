"""Conversions between Arrow columns and NumPy arrays, for use inside Spark tasks.

Jobs that shuffle one or two numbers per word of a corpus pack many numbers into one binary value,
because a Spark row per number would be several times larger than the number itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

ArrowColumn = pa.Array | pa.ChunkedArray


def _row_sizes_in_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 16 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that reaches ``target_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        cum_bytes = pending_bytes + np.cumsum(_row_sizes_in_bytes(batch))
        start = 0
        while (last := int(np.searchsorted(cum_bytes, target_bytes))) < batch.num_rows:
            yield pa.concat_batches([*pending, batch[start : last + 1]])
            pending = []
            start = last + 1
            cum_bytes = cum_bytes - cum_bytes[last]
        if start < batch.num_rows:
            pending.append(batch[start:])
        pending_bytes = cum_bytes[-1] if batch.num_rows else pending_bytes
    if pending:
        yield pa.concat_batches(pending)


def to_python_list(column: ArrowColumn) -> list:
    """Convert a string or binary column to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique uint64 hashes and the index of each input hash among them.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second sort corrects the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return np.compress(is_run_start, sorted_hashes), inverse


def to_byte_buffer(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column that has no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def pack_hashes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the 64-bit hashes between each pair of consecutive offsets into one binary value."""
    return from_byte_buffer(hashes.astype("<u8").view(np.uint8), 8 * offsets)


def unpack_hashes(column: ArrowColumn) -> np.ndarray:
    """Unpack a column produced by :func:`pack_hashes` into a flat array of hashes."""
    return to_byte_buffer(column)[0].view("<u8")


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the integers between consecutive offsets as one binary value of base-128 varints."""
    remaining = values.astype(np.uint64)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = np.compress(has_more, positions) + 1
        remaining = np.compress(has_more, remaining) >> 7
    return from_byte_buffer(data, byte_offsets[offsets])


def decode_varints(column: ArrowColumn) -> np.ndarray:
    """Decode a column produced by :func:`encode_varints` into a flat array of integers."""
    data = to_byte_buffer(column)[0]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    # Decode each varint backwards from its last byte. For the first varint, index -1 wraps around
    # to the final byte of the buffer, which never has its continuation bit set.
    while len(continued := np.flatnonzero(data[positions - 1] > 127)):
        positions = positions[continued] - 1
        pending = pending[continued]
        values[pending] = values[pending] << 7 | data[positions] & 127
    return values


def bucket_hashes(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition hashes into buckets.

    Return the stable sort order by bucket, the IDs of the non-empty buckets, and their offsets.
    """
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    return (
        order,
        bucket_ids[order[starts]].astype(np.int32),
        np.append(starts, len(order)),
    )
