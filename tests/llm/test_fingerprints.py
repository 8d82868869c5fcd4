"""Tests for SimHash fingerprints and Hamming-radius search with permuted tables."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    documents,
    make_edge_case_corpus,
    generate_text,
    filter_rows_with_id,
    extract_words,
)
from tests.llm.test_near_dedup import generate_fingerprint_clusters, signed
from tests.support import create_df, get_physical_plan, rows_of
from tidemark.llm import fingerprints
from tidemark.llm.fingerprints import (
    fingerprint_to_hex,
    hamming_similarity,
    search_within_radius,
    simhash,
    build_table_layouts,
)


def reference_simhash(text):
    words, votes = [word.encode() for word in extract_words((text or "").lower())], [
        0
    ] * 64
    for i in range(len(words)):
        shingle, digest = words[i : i + 2], 42
        for word in shingle:
            digest = xxhash.xxh64_intdigest(word, digest)
        weight = sum(map(len, shingle))
        votes = [
            vote + (weight if digest >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


@pytest.mark.parametrize("rows", [make_edge_case_corpus(), []], ids=["odd", "empty"])
def test_simhash_matches_reference_without_python_udfs(spark, rows):
    result = simhash(create_documents_df(spark, rows))
    assert rows_of(result) == sorted(
        {(r["doc_id"], reference_simhash(r["text"])) for r in filter_rows_with_id(rows)}
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "InArrow" not in get_physical_plan(result)


def test_hamming_distance_increases_with_fraction_of_changed_text(spark):
    words = extract_words(generate_text(0, 2000))
    replacements = extract_words(generate_text(1, 2000))
    texts = [
        " ".join(replacements[:n_changed] + words[n_changed:])
        for n_changed in (0, 10, 600, 2000)
    ]
    hashes = [
        value % 2**64
        for _, value in rows_of(simhash(create_documents_df(spark, documents(texts))))
    ]
    small_edit_dist, large_edit_dist, unrelated_dist = (
        (hashes[0] ^ value).bit_count() for value in hashes[1:]
    )
    assert small_edit_dist <= 5 < large_edit_dist < unrelated_dist


def test_hamming_similarity_and_hex_formatting(spark):
    all_ones = lit(-1).cast("long")
    result = spark.range(1).select(
        hamming_similarity(all_ones, lit(2**48 - 1)),
        fingerprint_to_hex(all_ones - 1),
        fingerprint_to_hex("id"),
    )
    assert rows_of(result) == [(0.75, "fffffffffffffffe", "0" * 16)]


@pytest.mark.parametrize("size", [0, 10**8, 10**12])
@pytest.mark.parametrize("radius", [0, 3, 4])
def test_at_least_one_table_key_excludes_all_differing_bits(radius, size):
    keys = [
        {bit for block in key for bit in block}
        for key, _ in build_table_layouts(radius, size)
    ]
    for seed in range(200):
        differing_bits = random.Random(seed).sample(range(64), radius)
        assert any(key.isdisjoint(differing_bits) for key in keys)


@pytest.mark.parametrize(("radius", "per_key"), [(0, 256), (3, 256), (6, 256), (4, 0)])
@pytest.mark.parametrize("per_slice", [4096, 5])
def test_search_finds_all_pairs_within_radius(
    spark, monkeypatch, radius, per_key, per_slice
):
    monkeypatch.setattr(fingerprints, "_FINGERPRINTS_PER_SLICE", per_slice)
    monkeypatch.setattr(fingerprints, "_FINGERPRINTS_PER_KEY", per_key)
    monkeypatch.setattr(fingerprints, "_MAX_TABLES", 15)
    values = generate_fingerprint_clusters(5, 20, 40, (0, 4))
    query_df, index_df = (
        create_df(
            spark,
            "fingerprint BIGINT",
            [(None,), *((signed(value),) for value in subset)],
        )
        for subset in (values[::10], values)
    )
    pairs = {
        (signed(a), signed(b), (a ^ b).bit_count())
        for a in values[::10]
        for b in values
    }
    result = search_within_radius(query_df, index_df, radius)
    assert rows_of(result) == sorted(pair for pair in pairs if pair[2] <= radius)
    assert "NestedLoop" not in get_physical_plan(
        result
    ) and "Cartesian" not in get_physical_plan(result)


def test_count_neighbours_includes_duplicates(spark):
    rows = list(enumerate([0, 0, 0b111, 0b111, 0b1111, -1]))
    fingerprints_df = create_df(spark, "doc_id INT, fingerprint BIGINT", rows)
    counts_df = fingerprints.count_neighbours(fingerprints_df, col("doc_id").isin(0, 5))
    assert rows_of(counts_df) == [(-1, 0), (0, 3)]
