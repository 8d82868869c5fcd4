"""Load tokenizer files and encode texts, caching the encoding of each distinct word."""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.arrays import to_python_list, to_byte_buffer
from tidemark.llm.words import CLOSING_PUNCTUATION, split_segments

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Approximate size limit of each worker's encoding cache.
_MAX_CACHE_BYTES = 40 << 20

# Batch size for uncached segments, which are sorted so that consecutive ones share prefixes.
_SEGMENT_BATCH_SIZE = 1 << 14

_ENCODINGS_SCHEMA = pa.schema({"segment": pa.string(), "ids": pa.binary()})

_PROBE_TEXT = (
    "It's a test:  two\tspaces,\n\n 12 34 líNes   and (more) . Etc., etc.\n"
    + "Long" * 80
)

# Hangul vowels and final consonants are letters, but normalisation composes them with the preceding one.
_COMBINING_LETTERS = range(0x1160, 0x1200)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(directory, name)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON definition, with truncation and padding disabled.

    The file is read on the driver and tasks receive its content. Raises ``ValueError`` if encoding
    a probe text segment by segment gives different ids than encoding it whole.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(f"a{piece}a {piece}" for piece in [*added_tokens, *CLOSING_PUNCTUATION]),
        ]
    )
    segmented_ids = TextEncoder(_make_segment_encoder(tokenizer)).encode(
        pa.array([probe])
    )
    if (
        segmented_ids[0].as_py()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"The tokenizer in {path} cannot encode a text word by word.")
    return tokenizer.to_str()


class WordSplitter(dict):
    """Normalises and pre-tokenises text into the words passed to a tokenizer's model.

    Most segments contain only letters, and running the normaliser and pre-tokenizer on each costs
    more than encoding it. This dict is a lazily filled ``str.translate`` table that maps a letter's
    code point to its normalised form inside a word. Unsupported characters map to a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        words_by_prefix = {space: self.words(f"{space}a") for space in " \n"}
        self._leads = {
            space: words[0][:-1]
            for space, words in words_by_prefix.items()
            if len(words) == 1
        }

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        is_standalone = (
            ord(unicodedata.normalize("NFKD", char)[0]) not in _COMBINING_LETTERS
        )
        words = self.words(f"a{char}a") if char.isalpha() and is_standalone else []
        is_word_char = len(words) == 1 and words[0][0] == words[0][-1] == "a"
        return self.setdefault(code_point, words[0][1:-1] if is_word_char else " ")

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text that contains no added tokens."""
        return [word for word, _ in self._split(self._normalise(text))]

    def plain_word(self, segment: str) -> str | None:
        """Return the word for a letters-only segment with an optional leading space, else None."""
        prefix = self._leads.get(segment[0])
        word = (segment if prefix is None else segment[1:]).translate(self)
        return (prefix or "") + word if word and " " not in word else None


class TextEncoder:
    """Encodes texts by splitting them into segments, typically a word with its leading space.

    ``encode_segments`` is called only with distinct, uncached segments. Frequent segments appear
    early, so a full cache stops accepting entries rather than evicting any.
    """

    def __init__(self, encode_segments: Callable[[list[str]], Iterable[Sequence[int]]]):
        self._encode_segments = encode_segments
        # The cache is an Arrow table, which uses a sixth of the memory of a dict.
        self._known = _ENCODINGS_SCHEMA.empty_table()

    def _learn(self, segments: pa.Array) -> pa.Array:
        """Encode uncached segments and add them to the cache unless it is full."""
        packed_ids = []
        for start in range(0, len(segments), _SEGMENT_BATCH_SIZE):
            id_lists = self._encode_segments(
                to_python_list(segments[start : start + _SEGMENT_BATCH_SIZE])
            )
            packed_ids += [array("i", ids).tobytes() for ids in id_lists]
        ids = pa.array(packed_ids, pa.binary())
        if packed_ids and self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table([segments, ids], _ENCODINGS_SCHEMA.names)]
            )
        return ids

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``segments``, packed as 32-bit integers."""
        match_indices = pc.index_in(self._known["segment"], segments)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(segments)), hits)
        misses = misses[pc.sort_indices(segments.take(misses)).to_numpy()]
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        ids = pa.concat_arrays([*cached_ids.chunks, self._learn(segments.take(misses))])
        inverse_order = np.empty(len(segments), np.int32)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(segments))
        return ids.take(inverse_order)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        segments = split_segments(texts)
        data, byte_offsets = to_byte_buffer(
            self._look_up(segments.vocabulary).take(segments.codes)
        )
        token_offsets = (byte_offsets[segments.offsets] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(token_offsets, data.view(np.int32))


def _make_segment_encoder(
    tokenizer: Tokenizer,
) -> Callable[[list[str]], Iterable[list[int]]]:
    plain_word = WordSplitter(tokenizer).plain_word
    tokenize = tokenizer.model.tokenize

    def encode(segments: list[str]) -> Iterable[list[int]]:
        for segment in segments:
            if word := plain_word(segment):
                yield [token.id for token in tokenize(word)]
            else:
                yield tokenizer.encode(segment, add_special_tokens=False).ids

    return encode


def library_encoder(definition: str) -> TextEncoder:
    """Build a worker-side encoder that delegates each segment to the tokenizers library."""
    return TextEncoder(_make_segment_encoder(Tokenizer.from_str(definition)))
