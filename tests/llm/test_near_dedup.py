"""Tests for near-duplicate search with the Gray-order index and for connected components."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    documents,
    generate_text,
)
from tests.support import create_df, rows_of
from tidemark.llm.components import connected_components
from tidemark.llm.gray_index import GrayIndex, gray_rank
from tidemark.llm.near_dedup import drop_near_duplicates, fingerprint_components


def signed(value):
    return value - (value >> 63 << 64)


def generate_fingerprint_clusters(seed, n_clusters, cluster_size, bit_flip_range):
    """Generate unsigned fingerprints clustered around random centres."""
    rng = random.Random(seed)
    return [
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(*bit_flip_range)))
        for centre in [rng.getrandbits(64) for _ in range(n_clusters)]
        for _ in range(cluster_size)
    ]


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_index_finds_each_near_pair_within_group_exactly_once(radius):
    fingerprints = generate_fingerprint_clusters(radius, 12, 60, (0, 5))
    groups = [i % 3 if i % 50 else i for i in range(len(fingerprints))]
    index = GrayIndex(np.array(fingerprints, np.uint64), np.array(groups))
    actual = [
        sorted(pair)
        for left, right in index.near_pairs(radius)
        for pair in zip(left, right)
    ]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(range(len(fingerprints)), 2)
        if groups[a] == groups[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_splitting_oversized_groups_preserves_components(spark):
    fingerprints = (
        generate_fingerprint_clusters(1, 1, 500, (3, 4))
        + generate_fingerprint_clusters(2, 60, 5, (0, 4))
        + [2**64 - 1] * 300
    )
    random.Random(3).shuffle(fingerprints)
    fingerprints_df = create_df(
        spark,
        "doc_id BIGINT, fingerprint BIGINT",
        list(enumerate(map(signed, fingerprints))),
    )
    result_df = fingerprint_components(fingerprints_df, part_size=16)
    expected = brute_force.find_components(dict(enumerate(fingerprints)), 4)
    assert dict(rows_of(result_df, "doc_id", "component_id")) == expected


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(4).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_df(spark, "left BIGINT, right BIGINT", edges)
    )
    expected = [(node, 0) for node in range(1, 200)]
    assert rows_of(components_df) == expected + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(0, 3000)
    rows = documents(
        [
            generate_text(1, 50),
            text,
            text + " more",
            text.replace("\n", "  "),
            None,
            " ",
        ]
    )
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, rows[1], make_document(None, "no id")])
    )
    assert rows_of(deduplicated_df) == [tuple(rows[i].values()) for i in (0, 1, 4)]
