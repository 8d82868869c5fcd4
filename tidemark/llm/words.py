"""Vectorised splitting of a batch of texts into words, terms or segments."""

from __future__ import annotations

import unicodedata
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import (
    to_python_list,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)

# Matches the seed of Spark's xxhash64.
HASH_SEED = 42

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Excludes punctuation that joins words (' - _) or appears in added tokens (< | > [ ] / :).
CLOSING_PUNCTUATION = '!"#$%&()*+,.;=?'


class Words(NamedTuple):
    """The concatenated words of several texts, dictionary-encoded as indices into ``vocabulary``.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def vocabulary_hashes(self) -> np.ndarray:
        """Hash each vocabulary entry, matching Spark's ``xxhash64`` but unsigned."""
        word_bytes = to_python_list(self.vocabulary.cast(pa.binary()))
        hashes = map(xxhash.xxh64_intdigest, word_bytes, repeat(HASH_SEED))
        return np.fromiter(hashes, np.uint64, len(word_bytes))


class Terms(NamedTuple):
    """Lower-cased runs of letters and digits, with their byte ranges in ``data``."""

    words: Words
    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def code_point_ranges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's start and end offsets within its text, in code points."""
        char_offsets = lengths_to_offsets(self.data & 0xC0 != 0x80)
        text_starts = char_offsets[self.text_offsets][self.words.owners()]
        return (
            char_offsets[self.starts] - text_starts,
            char_offsets[self.ends] - text_starts,
        )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> Words:
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def word_lists(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), parts.values.filter(is_non_empty)
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts with :func:`word_lists` and dictionary-encode the words."""
    lists = word_lists(texts)
    return _dictionary_encode(lists.values, lists.offsets.to_numpy().astype(np.int64))


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters, digits and combining marks."""
    mask = _is_ascii_letter(data) | (data - ord("0") < 10)
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    is_term_char = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts):
        is_term_char[code_point] = unicodedata.category(chr(code_point))[0] in "LMN"
    mask[non_ascii] = np.repeat(
        is_term_char[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return mask


def split_terms(texts: pa.Array) -> Terms:
    """Split each text into lower-cased terms, dropping punctuation."""
    data, text_offsets = to_byte_buffer(texts)
    in_term = _is_term_byte(data)
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[:-1] & in_term[1:]
    continues_term[text_offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    raw_terms = from_byte_buffer(
        np.compress(in_term, data), lengths_to_offsets(ends - starts), pa.string()
    )
    cased = _dictionary_encode(raw_terms, np.searchsorted(starts, text_offsets))
    lowered = _dictionary_encode(pc.utf8_lower(cased.vocabulary), cased.offsets)
    words = lowered._replace(codes=lowered.codes[cased.codes])
    return Terms(words, data, text_offsets, starts, ends)


def split_letter_runs(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters and non-ASCII characters, lower-casing only A to Z."""
    data, text_offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = _is_ascii_letter(data) | (data > 127)
    return split_words(
        from_byte_buffer((data - 32) * in_word + 32, text_offsets, pa.string())
    )


def split_segments(texts: pa.Array) -> Words:
    """Split each text at the start of whitespace runs and between a letter and closing punctuation.

    Concatenating a text's segments reproduces the text.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_space = (data == 32) | (data - 9 < 5)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    maybe_inside_run = (data[space_starts - 1] > 127) & np.isin(
        data[space_starts - 2], _UNICODE_SPACE_PENULTIMATE_BYTES
    )
    punct_bytes = list(CLOSING_PUNCTUATION.encode())
    punct_indices = np.flatnonzero(
        (data >= min(punct_bytes)) & (data <= max(punct_bytes))
    )
    punct_indices = punct_indices[np.isin(data[punct_indices], punct_bytes)]
    is_boundary = np.zeros(len(data) + 1, bool)
    for indices in (
        space_starts[~maybe_inside_run],
        punct_indices[_is_ascii_letter(data[punct_indices - 1])],
        text_offsets,
    ):
        is_boundary[indices] = True
    boundaries = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        from_byte_buffer(data, boundaries, pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more element to it."""
    mixed = hashes ^ hashes >> 29
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed += next_values
    return mixed
