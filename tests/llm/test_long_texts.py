"""Tests that texts larger than any operator's chunk size are processed in full.

The email address is fictitious.
"""

import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    make_document,
    write_documents,
    generate_text,
    extract_words,
)
from tests.llm.test_fingerprints import reference_simhash
from tests.llm.test_queries import QUERY_NAMES
from tests.llm.test_source_divergence import reference_divergence_audit
from tests.support import assert_same_rows, side_by_side
from tidemark.llm import queries
from tidemark.llm.corpus import read_documents
from tidemark.llm.fingerprints import simhash

NOTICE = "Licensed under the MIT License"
PASSAGE = generate_text("passage", 60)


def make_long_text_rows():
    """Build one document over 8 MiB plus a few short ones. Long words keep the word count low."""
    words = [word * 20 for word in extract_words(generate_text("long", 300))]
    body = " ".join(random.Random(0).choices(words, k=110_000))
    text = f"{body}\n{PASSAGE}\nann@example.org\n{NOTICE}"
    assert len(text.encode()) > 8 << 20
    return [
        make_document(0, PASSAGE),
        make_document(1, text, "books"),
        *[make_document(2, PASSAGE[:90])] * 9,
    ]


def assert_matches_brute_force(name, result, rows):
    expected = list(getattr(brute_force, name)(rows))
    actual = result.select(list(expected[0])).to_pylist()
    assert_same_rows(map(dict.values, actual), map(dict.values, expected))


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    rows = make_long_text_rows()
    folder = write_documents(tmp_path_factory.mktemp("long"), rows)

    def run_query(name):
        if name == "simhash":
            return simhash(read_documents(spark, folder)).toArrow(), rows
        return getattr(queries, name)(spark, folder).toArrow(), rows

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", [*QUERY_NAMES, "source_divergence"])
def test_query_matches_brute_force(request, results, name):
    result, rows = results[request.node.name].result()
    if name in QUERY_NAMES:
        assert_matches_brute_force(name, result, rows)
    else:
        assert_same_rows(
            map(dict.values, result.to_pylist()), reference_divergence_audit(rows)
        )


@pytest.mark.parametrize("name", ["license_scan"])
def test_detects_license_at_end_of_text(request, results, name):
    result, rows = results[request.node.name].result()
    end = rows[1]["n_chars"]
    assert max(result["spans"].to_pylist()) == f"MIT:{end - len(NOTICE)}:{end}"


@pytest.mark.parametrize("name", ["simhash"])
def test_simhash_includes_all_terms(request, results, name):
    result, rows = results[request.node.name].result()
    assert {
        "doc_id": 1,
        "fingerprint": reference_simhash(rows[1]["text"]),
    } in result.to_pylist()
