"""Tests for wavelet matrices and the token store built on them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_corpus,
    filter_rows_with_id,
)
from tests.support import rows_of
from tidemark.llm.token_store import TokenStore
from tidemark.llm.tokenizer import tokenizer_path
from tidemark.llm.wavelet import WaveletMatrix

END = 70_000


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 3, 256, 50_000, 2**31])
def test_access_count_and_locate_match_raw_sequence(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.choice(rng.integers(0, alphabet, 40), length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:3].tolist(), 0, alphabet - 1, 4 * alphabet, -1]:
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == np.count_nonzero(ids == token)


def test_wavelet_matrix_has_low_space_overhead():
    matrix = WaveletMatrix.of(np.arange(1 << 16))
    assert sum(
        plane.words.nbytes + plane.ones.nbytes for plane in matrix.planes
    ) < 2.2 * (1 << 16)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens")


@pytest.fixture(scope="module")
def store(spark, folder):
    docs_df = create_documents_df(spark, make_edge_case_corpus())
    path = tokenizer_path("byte_bpe_50k.json")
    TokenStore(spark, str(folder)).write(docs_df, path, END, shard_text_bytes=4000)
    return TokenStore(spark, str(folder))


@pytest.fixture(scope="module")
def expected():
    """Return (global position, document ID, offset in document, token ID) for every token."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = sorted(
        (row["doc_id"], row["text"] or "")
        for row in filter_rows_with_id(make_edge_case_corpus())
    )
    tokens = [
        (doc_id, *indexed_token)
        for doc_id, text in texts
        for indexed_token in enumerate(
            [*tokenizer.encode(text, add_special_tokens=False).ids, END]
        )
    ]
    return [(position, *token) for position, token in enumerate(tokens)]


def test_documents_round_trip_in_order_with_one_file_per_shard(
    spark, store, folder, expected
):
    rows = rows_of(store.documents(), "start", "token_bytes")
    assert [start for start, _ in rows] == [
        token[0] for token in expected if token[2] == 0
    ]
    ids = np.frombuffer(b"".join(data for _, data in rows), "<u4")
    assert ids.tolist() == [token[3] for token in expected]
    files = list((folder / "shards").glob("*.zstd.parquet"))
    assert len(files) == spark.read.parquet(str(folder / "shards")).count() > 5


def test_reads_counts_and_locates_tokens_across_shards(store, expected):
    assert rows_of(store.tokens(700, 9000)) == expected[700:9000]
    common_token = expected[3][3]
    assert rows_of(store.occurrences(common_token)) == [
        t[:3] for t in expected if t[3] == common_token
    ]
    token_ids = [common_token, END, 123_456]
    assert rows_of(store.counts(token_ids)) == [
        (n, sum(t[3] == n for t in expected)) for n in token_ids
    ]


def test_range_read_prunes_non_overlapping_shard_files(spark, store, folder, expected):
    shard_boundary = rows_of(spark.read.parquet(str(folder / "starts")), "start")[2][0]
    n_tokens = len(expected)
    for start, end, n_files in [
        (-5, 1, 1),
        (shard_boundary - 1, shard_boundary, 1),
        (shard_boundary, shard_boundary + 1, 1),
        (shard_boundary - 1, shard_boundary + 1, 2),
        (n_tokens - 1, n_tokens + 5, 1),
        (n_tokens, n_tokens + 5, 0),
    ]:
        tokens_df = store.tokens(start, end)
        assert sum("/shards/" in path for path in tokens_df.inputFiles()) == n_files
        assert rows_of(tokens_df) == expected[max(start, 0) : end]


def test_write_fails_if_store_exists(spark, store):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(
            create_documents_df(spark, []), tokenizer_path("byte_bpe_50k.json"), END
        )


def test_counts_token_occurrences_per_document(store, expected):
    token = Counter(row[-1] for row in expected).most_common(1)[0][0]
    counts_by_doc = Counter()
    for doc_id, count in rows_of(store.documents(token), "doc_id", "n_counted"):
        counts_by_doc[doc_id] += count
    assert counts_by_doc == Counter(row[1] for row in expected if row[-1] == token)
