"""Encode and decode documents with a byte-level BPE vocabulary.

The tokenizers library is used only for normalisation and pre-tokenization, so Unicode handling
matches the tokenizer file exactly. BPE merges are applied by :mod:`tidemark.llm.merge_trie`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tidemark.llm.arrays import to_python_list, lengths_to_offsets
from tidemark.llm.corpus import drop_null_doc_ids, select_texts
from tidemark.llm.merge_trie import MergeTable
from tidemark.llm.stages import map_chunks, cache_per_worker
from tidemark.llm.tokenizer import TextEncoder, WordSplitter, read_tokenizer

_ENCODED_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded STRING"

# Token IDs and decoded text are several times larger than the input, so use smaller chunks.
_CHUNK_BYTES = 2 << 20

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    return char_to_byte | {chr(256 + i): byte for i, byte in enumerate(non_printable)}


def _load_tokenizer_definition(path: str) -> str:
    """Load a tokenizer's JSON definition and validate that it uses only supported features."""
    definition = read_tokenizer(path)
    config = json.loads(definition)
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        or any(token["normalized"] and config["normalizer"] for token in added_tokens)
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


def trie_encoder(definition: str) -> TextEncoder:
    """Build an encoder that tokenizes the new words in each chunk using a single trie."""
    config = json.loads(definition)
    splitter = WordSplitter(Tokenizer.from_str(definition))
    model = config["model"]
    merge_table = MergeTable(
        model["vocab"],
        model["merges"],
        _build_char_to_byte_map(),
        model["end_of_word_suffix"] or "",
    )
    added_token_ids = {
        token["content"]: [token["id"]] for token in config["added_tokens"]
    }
    added_token_pattern = "|".join(
        map(re.escape, sorted(added_token_ids, key=len, reverse=True))
    )
    split_on_added_tokens = re.compile(f"({added_token_pattern or '(?!)'})").split

    def pre_tokenize(segment: str) -> list[str | list[int]]:
        """Split a segment into words, interleaved with the IDs of any added tokens."""
        if word := splitter.plain_word(segment):
            return [word]
        pieces: list[str | list[int]] = []
        for i, part in enumerate(split_on_added_tokens(segment)):
            pieces += [added_token_ids[part]] if i % 2 else splitter.words(part)
        return pieces

    def encode_segments(segments: list[str]) -> Iterator[list[int]]:
        pre_tokenized = list(map(pre_tokenize, segments))
        ids_by_word = merge_table.encode(
            {p for pieces in pre_tokenized for p in pieces if isinstance(p, str)}
        )
        for pieces in pre_tokenized:
            yield [
                token_id
                for p in pieces
                for token_id in (ids_by_word[p] if isinstance(p, str) else p)
            ]

    return TextEncoder(encode_segments)


def text_decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    """Build a function that decodes lists of token IDs to strings."""
    config = json.loads(definition)
    id_to_token = {
        token_id: token for token, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    char_to_byte = _build_char_to_byte_map() if config["decoder"] else {}

    def token_to_bytes(token: str) -> bytes:
        is_byte_level = all(char in char_to_byte for char in token)
        return bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()

    unknown_id = max(id_to_token) + 1
    is_known = np.array([token_id in id_to_token for token_id in range(unknown_id + 1)])
    token_bytes = pa.array(
        [token_to_bytes(id_to_token.get(i, "")) for i in range(unknown_id)], pa.binary()
    )

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        is_valid = is_known[ids]
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), token_bytes.take(ids[is_valid])
        )
        if not char_to_byte:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = to_python_list(pc.binary_join(tokens, b""))
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    return decode_batch


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``, matching the tokenizers library.

    Special tokens are not added, but any that appear in the text are encoded. No shuffle is needed.

    Null or empty text produces no token IDs. Ties between equally ranked merges go to the leftmost.
    Duplicate rows each get the same result, rows with a null ``doc_id`` are dropped, and other
    columns are ignored. Text is never truncated, and empty input produces an empty result.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _load_tokenizer_definition(tokenizer_file), trie_encoder
    )

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        return {
            "doc_id": chunk["doc_id"],
            "token_ids": get_encoder().encode(chunk["text"]),
        }

    return map_chunks(select_texts(docs), encode_chunk, _ENCODED_SCHEMA, _CHUNK_BYTES)


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode token IDs, returning ``doc_id``, ``token_ids`` and the ``decoded`` text.

    Special tokens are kept in the output. If the tokenizer file defines no decoder, tokens are
    joined with spaces. A null list decodes to an empty string, and null or unknown IDs are skipped.
    Rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    get_decoder = cache_per_worker(
        encoded_df.sparkSession,
        _load_tokenizer_definition(tokenizer_file),
        text_decoder,
    )

    def decode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = chunk["token_ids"]
        return {
            "doc_id": chunk["doc_id"],
            "token_ids": ids,
            "decoded": get_decoder()(ids),
        }

    input_cols = [col("doc_id").cast("long"), col("token_ids").cast("array<int>")]
    return map_chunks(
        drop_null_doc_ids(encoded_df).select(*input_cols),
        decode_chunk,
        _DECODED_SCHEMA,
        _CHUNK_BYTES,
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    definition = _load_tokenizer_definition(tokenizer_file)
    spark = docs.sparkSession
    get_encoder, get_decoder = (
        cache_per_worker(spark, definition, factory)
        for factory in (trie_encoder, text_decoder)
    )

    def round_trip_chunk(chunk: pa.RecordBatch) -> dict:
        ids = get_encoder().encode(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "token_ids": ids,
            "decoded": get_decoder()(ids),
        }

    return map_chunks(
        select_texts(docs), round_trip_chunk, _DECODED_SCHEMA, _CHUNK_BYTES
    )
