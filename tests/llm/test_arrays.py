"""Property-based tests comparing the array helpers with pure Python equivalents."""

import re
import unicodedata
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import extract_words
from tidemark.llm.arrays import (
    chunks,
    bucket_hashes,
    factorize_hashes,
    encode_varints,
    decode_varints,
)
from tidemark.llm.words import (
    CLOSING_PUNCTUATION,
    split_segments,
    split_terms,
    split_words,
)

property_test_settings = settings(deadline=None, database=None)
text_lists = st.lists(
    st.text(st.sampled_from(" \n\taB1.é ́語😀") | st.characters(codec="utf-8"))
)
int64_values = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


def group_words_by_text(words):
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    return [decoded_words[start:end] for start, end in pairwise(words.offsets)]


def make_sliced_array(texts):
    return pa.array(["skipped ", *texts], pa.string())[1:]


@property_test_settings
@given(st.lists(st.lists(int64_values)))
def test_varints_round_trip_for_full_and_sliced_arrays(lists):
    values = np.array(sum(lists, []), np.int64)
    encoded = encode_varints(values, np.cumsum([0, *map(len, lists)]))
    assert decode_varints(encoded).tolist() == values.tolist()
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(lists))
    ] == lists


@property_test_settings
@given(st.lists(st.lists(st.text("ab", max_size=90))), st.integers(1, 200))
def test_chunks_preserve_rows_and_split_at_size_limit(batches, size):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    chunked_texts = [
        chunk["text"].to_pylist() for chunk in chunks(record_batches, size)
    ]
    assert sum(chunked_texts, []) == sum(batches, [])
    assert all(texts and len("".join(texts[:-1])) < size for texts in chunked_texts)


@property_test_settings
@given(
    st.lists(
        st.integers(0, 2**64 - 1)
        | st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
    )
)
def test_factorize_hashes_distinguishes_low_order_bits(hashes):
    uniques, codes = factorize_hashes(np.array(hashes, np.uint64))
    assert uniques.tolist() == sorted(set(hashes))
    assert uniques[codes].tolist() == hashes


def test_bucket_hashes_partitions_by_hash_range():
    order, bucket_ids, offsets = bucket_hashes(
        np.array([2**64 - 1, 7, 2**63, 0], np.uint64), 1000
    )
    assert (order.tolist(), bucket_ids.tolist()) == ([1, 3, 2, 0], [0, 500, 999])
    assert offsets.tolist() == [0, 2, 3, 4]


@property_test_settings
@given(text_lists)
def test_split_words_splits_on_ascii_whitespace(texts):
    assert group_words_by_text(split_words(make_sliced_array(texts))) == [
        extract_words(text) for text in texts
    ]


@property_test_settings
@given(text_lists | st.lists(st.text(" \naé1.!'")))
def test_split_segments_is_lossless_and_preserves_whitespace_runs(texts):
    for text, segments in zip(
        texts,
        group_words_by_text(split_segments(make_sliced_array(texts))),
        strict=True,
    ):
        assert "".join(segments) == text
        for left, right in pairwise(segments):
            is_punctuation_boundary = (
                re.fullmatch("[A-Za-z]", left[-1]) and right[0] in CLOSING_PUNCTUATION
            )
            assert is_punctuation_boundary or (
                re.match(r"\s", right) and left[-1] not in " \n\t "
            )


def test_split_segments_separates_words_from_closing_punctuation():
    text = "so so, so?! so*** it's 3.5 <|so|>"
    expected = ["so", " so", ",", " so", "?!", " so", "***", " it's", " 3.5", " <|so|>"]
    assert group_words_by_text(split_segments(make_sliced_array([text]))) == [expected]


@property_test_settings
@given(text_lists)
def test_split_terms_returns_code_point_ranges(texts):
    terms = split_terms(make_sliced_array(texts))
    ranges = zip(terms.words.owners(), *terms.code_point_ranges())
    expected = [
        "".join(run)
        for text in texts
        for is_term, run in groupby(text, lambda c: unicodedata.category(c)[0] in "LMN")
        if is_term
    ]
    assert [texts[row][start:end] for row, start, end in ranges] == expected
