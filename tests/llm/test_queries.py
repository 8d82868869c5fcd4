"""Tests corpus queries against brute-force and SQL references on sample, edge-case and empty tables."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    write_documents,
    make_edge_case_corpus,
    read_document_rows,
    filter_rows_with_id,
)
from tests.support import assert_same_rows, get_sample_folder, side_by_side
from tidemark.llm import queries, queries_sql

QUERY_NAMES = [
    "personal_data_spans",
    "bpe_round_trip",
    "source_mix",
    "repeated_passages",
    "language_model_scores",
    "token_shards",
    "near_duplicates",
    "quality_verdicts",
]

_ARROW_TYPES = {int: "int64", float: "double", str: "string", bool: "bool"}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    return {
        "sample": get_sample_folder("sf0.01"),
        "odd": write_documents(tmp_path_factory.mktemp("odd"), make_edge_case_corpus()),
        "blank": write_documents(
            tmp_path_factory.mktemp("blank"), documents([None, "", " \n"])
        ),
        "empty": write_documents(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name, corpus):
        return getattr(queries, name)(spark, folders[corpus]).toArrow()

    with side_by_side(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERY_NAMES)
@pytest.mark.parametrize("corpus", ["sample", "odd", "blank", "empty"])
def test_query_matches_brute_force_and_sql(request, results, folders, name, corpus):
    result = results[request.node.name].result()
    expected = list(
        getattr(brute_force, name)(
            filter_rows_with_id(read_document_rows(folders[corpus]))
        )
    )
    assert result.num_rows == len(expected)
    if expected:
        leading_fields = [(field.name, str(field.type)) for field in result.schema][
            : len(expected[0])
        ]
        assert leading_fields == [
            (key, _ARROW_TYPES[type(value)]) for key, value in expected[0].items()
        ]
        actual = result.select(list(expected[0])).to_pylist()
        assert_same_rows(map(dict.values, actual), map(dict.values, expected))

    if sql := getattr(queries_sql, name.upper(), None):
        with duckdb.connect() as conn:
            table = pq.read_table(Path(folders[corpus]) / "documents.parquet")
            sql_result = conn.register("documents", table).sql(sql)
            assert sql_result.columns == result.column_names
            assert_same_rows(
                map(dict.values, result.to_pylist()), sql_result.fetchall()
            )
