"""Tests that pipeline stages chain correctly and tolerate extra input columns."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    documents,
    write_documents,
    make_edge_case_corpus,
    generate_text,
)
from tests.support import assert_same_rows, side_by_side
from tidemark.llm import bpe
from tidemark.llm.fingerprints import simhash
from tidemark.llm.language_model import fold, score_documents
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.queries import TOKENIZER
from tidemark.llm.stages import workspace
from tidemark.llm.substring_dedup import remove_repeated_passages
from tidemark.llm.token_store import TokenStore
from tidemark.llm.tokenizer import tokenizer_path
from tidemark.session import new_scratch_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    text_hash _text_hash _details __details _place _epoch spans size weight copies host line words
    fingerprint component_id token_ids kept train bucket shard start key_0
""".split()


def stored_tokens(spark, docs, _):
    store = TokenStore(spark, new_scratch_path(spark))
    return store.write(docs, tokenizer_path(TOKENIZER), 2).documents()


STEPS = dict(corpus_pipeline.STAGES) | {
    "passages": lambda spark, docs, _: remove_repeated_passages(docs),
    "scores": lambda spark, docs, _: score_documents(
        docs, fold(4) > 0, fold(4) == 1, 2, 1
    ),
    "licences": lambda spark, docs, _: scan_licenses(docs),
    "simhash": lambda spark, docs, _: simhash(docs),
    "tokens": stored_tokens,
}
COLUMN_PRESERVING_STEPS = [
    "quality_rules",
    "near_dedup",
    "personal_data",
    "source_mix",
    "passages",
]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def run_step(name):
        edge_case_df = create_documents_df(spark, make_edge_case_corpus())
        conflicting_df = edge_case_df.withColumns(
            {column: lit(column) for column in CONFLICTING_COLUMN_NAMES}
        )
        return [
            STEPS[name](spark, docs, "").toArrow()
            for docs in (edge_case_df, conflicting_df, edge_case_df.limit(0))
        ]

    with side_by_side(request, run_step) as futures:
        yield futures


@pytest.mark.parametrize("name", STEPS)
def test_step_handles_edge_cases_column_conflicts_and_empty_input(
    request, outcomes, name
):
    baseline, conflicting, empty = outcomes[request.node.name].result()
    assert baseline.num_rows and not baseline["doc_id"].null_count
    assert (empty.num_rows, empty.column_names) == (0, baseline.column_names)
    projected_rows = (
        map(dict.values, t.select(baseline.column_names).to_pylist())
        for t in (conflicting, baseline)
    )
    assert_same_rows(*projected_rows)
    if name in COLUMN_PRESERVING_STEPS:
        assert baseline.column_names[:5] == list(make_document(0, ""))
        assert all(
            set(conflicting[column].to_pylist()) == {column}
            for column in CONFLICTING_COLUMN_NAMES
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    bodies = [generate_text(seed, 60) for seed in range(6)]
    # The email address below is fictitious.
    texts = [f"{body}\nThanks for reading" for body in [*bodies, f"{bodies[0]} "]]
    rows = documents([*texts, "too short", None], "a")
    rows += [
        make_document(20 + i, "write to me " + generate_text(20 + i, 57), "b")
        for i in range(28)
    ]
    rows += [
        make_document(
            50, f"{generate_text(50, 54)}\nwrite to me write to ann@example.org", "a"
        )
    ]
    corpus_pipeline.main([write_documents(tmp_path, rows), str(tmp_path / "result")])
    result = spark.read.parquet(str(tmp_path / "result")).collect()

    # The first source would get 5/7 of 35 equal-sized documents, but is capped at 3 copies of its 7.
    copies = Counter(row.doc_id for row in result)
    first_source_copies = {
        doc_id: n for doc_id, n in copies.items() if not 20 <= doc_id < 50
    }
    assert first_source_copies == dict.fromkeys([*range(6), 50], 3)
    assert (copies.total(), len(copies)) == (35, 21)
    body = f"{generate_text(50, 54)} write to me write to [EMAIL]"
    cleaned_rows = [make_document(0, bodies[0]), make_document(50, body)]
    for expected in brute_force.bpe_round_trip(cleaned_rows):
        row = next(row for row in result if row.doc_id == expected["doc_id"])
        assert row.n_tokens == expected["n_tokens"]
        assert brute_force.sha256(row.decoded) == expected["decoded_sha256"]


def test_replaces_invalid_utf8_bytes(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    path = tokenizer_path("byte_bpe_50k.json")
    assert bpe.decode(bpe.encode(docs, path), path).first().decoded == "a�b"


def test_workspace_deletes_files_on_exit(spark):
    with workspace(spark) as materialize:
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.parent.exists() for file in files)
