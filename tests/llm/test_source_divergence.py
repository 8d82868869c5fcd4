"""Tests that sparse divergence accumulation matches a dense computation over all terms."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    make_document,
    documents,
    write_documents,
    make_edge_case_corpus,
    generate_text,
    read_document_rows,
)
from tests.support import rows_of, get_sample_folder, side_by_side
from tidemark.llm import queries, source_divergence
from tidemark.llm.queries_sql import SOURCE_DIVERGENCE
from tidemark.llm.row_accumulation import (
    Postings,
    divergence_rows,
    triangular_discrimination,
)
from tidemark.llm.source_divergence import audit_sources


def reference_divergence_audit(rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_freqs[row["lang"] or ""].update(set(terms))

    def smoothed_distribution(term_counts, vocab):
        total = sum(term_counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocab}

    for lang, counts_by_source in counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 10]
        lang_dist = smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocab
        )
        source_dists = {
            source: smoothed_distribution(term_counts, vocab)
            for source, term_counts in counts_by_source.items()
        }
        for source, p in source_dists.items():
            pair_scores = {
                other: sum(triangular_discrimination(p[t], q[t]) for t in vocab)
                for other, q in source_dists.items()
                if other != source
            }
            overrepresented = [
                term
                for term in vocab
                if counts_by_source[source][term] and p[term] > lang_dist[term]
            ]
            term_scores = {
                term: triangular_discrimination(p[term], lang_dist[term])
                for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, 10),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                for rank, item in enumerate(ranked[:limit], 1):
                    yield lang, source, part, *item, rank


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(0, 12),
    st.integers(1, 3),
    st.sampled_from([4, 10**9]),
)
def test_shard_partial_sums_match_dense_divergence(
    seed, n_terms, n_shards, upper_bound
):
    rng = np.random.default_rng(seed)

    def random_distributions(n_groups):
        baselines = rng.integers(1, upper_bound, n_groups)
        shares = rng.integers(1, upper_bound, (n_groups, n_terms))
        term_mask = rng.random((n_groups, n_terms)) < rng.random()
        shard_indices = [
            np.nonzero(term_mask & (np.arange(n_terms) % n_shards == shard))
            for shard in range(n_shards)
        ]
        dense = np.where(term_mask, shares, baselines[:, None])
        return dense, [
            Postings(*indices, shares[indices], baselines) for indices in shard_indices
        ]

    (left_dense, left_postings), (right_dense, right_postings) = random_distributions(
        3
    ), random_distributions(4)
    partial_sums = [
        list(divergence_rows(*tile))
        for tile in zip(left_postings, right_postings, [n_terms, 0, 0])
    ]
    assert (
        np.sum(partial_sums, axis=0)
        == triangular_discrimination(left_dense[:, None], right_dense).sum(axis=2)
    ).all()


def make_edge_case_rows():
    """Build edge-case rows for the divergence audit.

    Covers a language with an empty vocabulary, a null language, sources without terms, tied
    scores and non-ASCII characters.
    """
    rows = make_edge_case_corpus() + [
        make_document(None, text, "odd") for text in EDGE_CASE_TEXTS * 10
    ]
    rows += [
        make_document(1, "123", "digits"),
        make_document(2, None, "silent"),
        make_document(3, "ka lo", ""),
    ]
    rows += [{**make_document(4, "too rare", source), "lang": "yy"} for source in "ba"]
    tied_text = "z 😀 ｚ é É a_b C1d e f g h i"
    rows += [
        {**make_document(5, tied_text, "tied"), "lang": lang} for lang in (None, "") * 5
    ]
    return rows + [{**make_document(6, "other " * 9, "plain"), "lang": None}] * 10


@pytest.fixture(scope="module")
def audits(request, spark, tmp_path_factory):
    corpora = {
        "odd": make_edge_case_rows(),
        "blank": documents([None, "", " \n"]),
        "empty": [],
    }
    folders = {
        name: write_documents(tmp_path_factory.mktemp(name), corpora[name])
        for name in corpora
    }
    folders["sample"] = get_sample_folder("sf0.01")

    def run_audit(corpus):
        return folders[corpus], queries.source_divergence(spark, folders[corpus])

    with side_by_side(request, run_audit) as futures:
        yield futures


@pytest.mark.parametrize("corpus", ["sample", "odd", "blank", "empty"])
def test_audit_matches_dense_reference_and_sql(request, audits, corpus):
    folder, result_df = audits[request.node.name].result()
    assert [dtype for _, dtype in result_df.dtypes] == [
        *["string"] * 4,
        "bigint",
        "int",
    ]
    assert rows_of(result_df) == sorted(
        reference_divergence_audit(read_document_rows(folder))
    )
    with duckdb.connect() as conn:
        table = pq.read_table(Path(folder) / "documents.parquet")
        sql_result = conn.register("documents", table).sql(SOURCE_DIVERGENCE)
        assert (sql_result.columns, sorted(sql_result.fetchall())) == (
            result_df.columns,
            rows_of(result_df),
        )


def test_audit_is_unaffected_by_tiling_salting_skew_and_column_conflicts(
    spark, monkeypatch
):
    monkeypatch.setattr(source_divergence, "_GROUPS_PER_BLOCK", 3)
    monkeypatch.setattr(source_divergence, "_POSTINGS_PER_TILE", 300)
    monkeypatch.setattr(source_divergence, "_CHUNK_BYTES", 5_000)
    monkeypatch.setattr(source_divergence, "_TASKS_PER_SALT", 3)
    sources = [f"site {i % 17}" if i % 3 else "hot" for i in range(120)]
    rows = make_edge_case_rows() + [
        make_document(i, generate_text(i, 80), source)
        for i, source in enumerate(sources)
    ]
    conflicting_columns = dict.fromkeys(
        ["group", "term", "count", "item", "value", "rank"], lit("x")
    )
    result_df = audit_sources(
        create_documents_df(spark, rows).withColumns(conflicting_columns)
    )
    assert rows_of(result_df) == sorted(reference_divergence_audit(rows))
