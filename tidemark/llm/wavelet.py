"""A wavelet matrix, which stores a sequence of ids as one bit-plane per bit.

Each plane holds one bit of every id, most significant bit first. After each plane the ids are stably
partitioned by that bit, zeros before ones. *Rank* (counting bits) maps a position to the next plane
and *select* (finding the n-th bit) maps it back, so access, count and locate queries take one step
per plane and never unpack the sequence.
"""

from __future__ import annotations

import numpy as np

# Each block of a plane stores one cumulative count, a space overhead of 1/16.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS


class BitPlane:
    """A bit vector in little-endian 64-bit ``words``, with the count of ``ones`` before each block."""

    def __init__(self, words: bytes, block_ranks: bytes):
        self.words = np.frombuffer(words, "<u8")
        self.ones = np.frombuffer(block_ranks, "<u4")

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack a boolean array into a bit-plane."""
        num_blocks = len(bits) // _BLOCK_BITS + 1
        packed = np.packbits(bits, bitorder="little").tobytes()
        words = packed.ljust(num_blocks * _BLOCK_BITS // 8, b"\0")
        counts = (
            np.bitwise_count(np.frombuffer(words, "<u8"))
            .reshape(num_blocks, -1)
            .sum(axis=1)
        )
        return cls(words, (np.cumsum(counts) - counts).astype("<u4").tobytes())

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.words.view(np.uint8)[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        # Shift out the bits at or after each position so the popcount covers only the prefix.
        words = self.words.reshape(-1, _BLOCK_WORDS)[blocks] << 64 - prefix_bits
        return self.ones[blocks] + np.bitwise_count(words).sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        block_ranks = (
            self.ones if bit else _BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        positions = _BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of ``length`` ids, each less than ``2 ** len(planes)``."""

    def __init__(self, planes: list[BitPlane], length: int):
        self.planes, self.length = planes, length
        zero_counts = [
            length - int(plane.rank(np.array([length]))[0]) for plane in planes
        ]
        self._levels = list(zip(planes, zero_counts, reversed(range(len(planes)))))

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from fewer than 2**32 ids, with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([np.compress(~bits, ids), np.compress(bits, ids)])
        return cls(planes, len(ids))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane, num_zeros, shift in self._levels:
            bits = plane.get(positions)
            ones = plane.rank(positions)
            ids |= bits << shift
            positions = np.where(bits, num_zeros + ones, positions - ones)
        return ids

    def _bottom_range(self, token_id: int) -> np.ndarray:
        """Return the ``[start, end)`` range of ``token_id`` in the ordering after the last plane."""
        bounds = np.array(
            [0, self.length if 0 <= token_id < 1 << len(self.planes) else 0]
        )
        for plane, num_zeros, shift in self._levels:
            ones = plane.rank(bounds)
            bounds = num_zeros + ones if token_id >> shift & 1 else bounds - ones
        return bounds

    def count(self, token_id: int) -> int:
        """Return the number of occurrences of ``token_id``."""
        start, end = self._bottom_range(token_id)
        return int(end - start)

    def locate(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        positions = np.arange(*self._bottom_range(token_id))
        for plane, num_zeros, shift in reversed(self._levels):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def unpack(self) -> np.ndarray:
        """Decode the whole sequence; much faster than calling :meth:`access` on every position."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for plane, num_zeros, shift in reversed(self._levels):
            packed = plane.words.view(np.uint8)
            bits = np.unpackbits(packed, count=self.length, bitorder="little").view(
                bool
            )
            partitioned_ids, ids = ids, np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[:num_zeros]
            ids[np.flatnonzero(bits)] = partitioned_ids[num_zeros:] | 1 << shift
        return ids
