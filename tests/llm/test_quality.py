"""Tests for per-host boilerplate detection and removal, and the resulting document filtering."""

import duckdb
import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_document,
    documents,
    generate_text,
)
from tests.support import rows_of
from tidemark.llm import stages
from tidemark.llm.quality import QualityRules, assess_quality, filter_quality
from tidemark.llm.queries_sql import QUALITY_VERDICTS

MENU = generate_text("menu", 40, line_words=40)


def test_computes_expected_quality_signals(spark):
    texts = ["a b c <é>\n\n \na b c <é>\na  b c <é>\nx #", "a a a a", "a b a b", None]
    assert [
        row[:7]
        for row in rows_of(assess_quality(create_documents_df(spark, documents(texts))))
    ] == [
        (0, 14, 20, 7, 1, 12, True),
        (1, 4, 4, 0, 0, 4, True),
        (2, 4, 4, 0, 0, 0, True),
        (3, 0, 0, 0, 0, 0, True),
    ]


@pytest.fixture(scope="module")
def rows():
    footers = [
        "Page 1 of 9",
        "page 22  of 9",
        " PAGE 3 of 10\r",
        "Page 4 of 9",
        "Page 5 of 9",
    ]
    same_host_texts = [
        f"{generate_text(i, 60)}\n\n{footer}\n{MENU}"
        for i, footer in enumerate(footers)
    ]
    same_host_texts += [
        f"{MENU}\n{generate_text(5, 39)}",
        f"{MENU}\n{generate_text(6, 40)}",
    ]
    rows = documents(same_host_texts, None)
    # A line shared by four documents, or by any number of exact duplicates, is not boilerplate.
    rows += [
        make_document(10 + i, f"{generate_text(i, 60)}\n{MENU}", "few")
        for i in range(4)
    ]
    rows += [make_document(20 + i, generate_text(9, 50), "copies") for i in range(9)]
    return [*rows, rows[0], make_document(30, generate_text(9, 49), "short")]


def test_flags_frequent_lines_and_rejects_mostly_boilerplate_documents(spark, rows):
    columns = [
        "doc_id",
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    ]
    assert rows_of(assess_quality(create_documents_df(spark, rows)), *columns) == [
        *((doc_id, False, True, 2, 44) for doc_id in (0, 0, 1, 2, 3, 4)),
        (5, False, False, 1, 40),
        (6, False, True, 1, 40),
        *((doc_id, False, True, 0, 0) for doc_id in [*range(10, 14), *range(20, 29)]),
        (30, True, False, 0, 0),
    ]


def test_removes_only_boilerplate_from_kept_documents(spark, rows, monkeypatch):
    monkeypatch.setattr(stages, "MAX_BROADCAST_BYTES", 0)
    cleaned_texts = {
        doc_id: f"{generate_text(doc_id, 60)}\n" for doc_id in range(5)
    } | {6: generate_text(6, 40)}
    expected = [
        make_document(
            row["doc_id"], cleaned_texts.get(row["doc_id"], row["text"]), row["source"]
        )
        for row in sorted(rows, key=lambda row: row["doc_id"])
        if row["doc_id"] not in (5, 30)
    ]
    assert rows_of(filter_quality(create_documents_df(spark, rows))) == [
        tuple(r.values()) for r in expected
    ]


def test_boilerplate_must_also_exceed_host_percent_threshold(spark, rows):
    result_df = assess_quality(
        create_documents_df(spark, rows), QualityRules(max_line_percent=80)
    )
    assert rows_of(result_df.filter("doc_id = 1"), "n_boilerplate_words") == [(40,)]


def make_near_duplicates(seed, count):
    words = generate_text(seed, 120, line_words=30).split(" ")
    return [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(count)]


def test_large_host_drops_boilerplate_and_keeps_first_near_duplicate(spark):
    footer = "Thanks for reading"
    thin_pages = [
        f"{generate_text('sidebar', 72)}\n{generate_text(f'thin {i}', 30)}"
        for i in range(5)
    ]
    small_cluster = make_near_duplicates("few", 6)
    large_cluster = [f"{text}\n{footer}" for text in make_near_duplicates("many", 20)]
    # Each case is (texts, expected kept flag, expected boilerplate words per text).
    cases = [
        ([generate_text(i, 50, line_words=25) for i in range(1000)], True, 0),
        (
            [f"{generate_text(f'full {i}', 60)}\n{MENU}\n{footer}" for i in range(5)],
            True,
            43,
        ),
        (thin_pages[:1], True, 0),
        (thin_pages[1:], False, 72),
        (small_cluster[:1], True, 0),
        (small_cluster, False, 90),
        (large_cluster[:1], True, 3),
        (large_cluster[1:], False, 93),
    ]
    docs_df = create_documents_df(
        spark, documents([text for texts, _, _ in cases for text in texts])
    )
    result_df = assess_quality(docs_df)
    verdicts = [
        row[1:] for row in rows_of(result_df, "doc_id", "kept", "n_boilerplate_words")
    ]
    assert verdicts == [
        (is_kept, n_removed) for texts, is_kept, n_removed in cases for _ in texts
    ]
    with duckdb.connect() as conn:
        sql_result = conn.register("documents", docs_df.toArrow()).sql(QUALITY_VERDICTS)
        assert sorted(sql_result.fetchall()) == rows_of(result_df)


def test_keeps_one_page_per_template_regardless_of_boilerplate_ratio(spark):
    rows = [
        make_document(
            200 * n_template_words + i,
            f"{generate_text(0, n_template_words, 10)}\n{generate_text(i + 1, 200 - n_template_words)}",
            n_template_words,
        )
        for n_template_words in (120, 150, 170, 180)
        for i in range(200)
    ]
    docs_df = create_documents_df(
        spark, [{**row, "source": str(row["source"])} for row in rows]
    )
    kept_rows = rows_of(
        assess_quality(docs_df).filter("kept"), "doc_id", "n_boilerplate_words"
    )
    assert kept_rows == [(row["doc_id"], 0) for row in rows[::200]]
