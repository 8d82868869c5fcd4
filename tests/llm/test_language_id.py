"""Tests for cross-parsing against naive substring search, and for held-out language predictions."""

import math
import re
import zlib

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_document,
    documents,
    write_documents,
    make_edge_case_corpus,
    generate_text,
    read_document_rows,
    filter_rows_with_id,
)
from tests.support import assert_same_rows, rows_of, get_sample_folder
from tidemark.llm import cross_parsing, queries
from tidemark.llm.cross_parsing import (
    MOVE,
    ByteLanes,
    NormalizedTexts,
    PhraseParser,
    build_suffix_automaton,
)
from tidemark.llm.language_id import (
    LanguageReference,
    identify_languages,
    fit_language_references,
)

SENTENCES = {
    "el": "η γρήγορη καφέ αλεπού πηδάει πάνω από τον τεμπέλη σκύλο και τρέχει στο δάσος",
    "en": "the quick brown fox jumps over the lazy dog and then runs into the forest with them",
    "hi": "तेज़ भूरी लोमड़ी आलसी कुत्ते के ऊपर कूदती है",
    "zh": "敏捷的棕色狐狸跳过了懒狗然后跑进森林",
}


def normalised(text):
    lowered = "".join(char.lower()[0] for char in text or "")
    return " ".join(["", *regex.findall(r"[\p{L}\p{M}]+", lowered), ""]).encode()


def reference_phrase_count(data, passages):
    count = start = 0
    while start < len(data):
        end = start + 1
        while end < len(data) and any(
            data[start : end + 1] in passage for passage in passages
        ):
            end += 1
        count, start = count + 1, end
    return count


def phrases(texts, passages):
    parser = PhraseParser(build_suffix_automaton(passages))
    return parser.phrases(ByteLanes(NormalizedTexts.of(pa.array(texts)))).tolist()


TEXT_LISTS = st.lists(st.text("aaabB é1\x00́日", max_size=60), min_size=1, max_size=5)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXT_LISTS, TEXT_LISTS, st.integers(1, 9), st.integers(1, 4))
def test_phrase_counts_match_reference_for_any_lane_size(
    reference_texts, texts, lane_bytes, warmup_bytes
):
    passages = list(map(normalised, reference_texts))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cross_parsing, "_LANE_BYTES", lane_bytes)
        patch.setattr(cross_parsing, "_RUN_UP_BYTES", warmup_bytes)
        assert phrases(texts, passages) == [
            reference_phrase_count(normalised(t), passages) for t in texts
        ]


def test_phrase_count_is_exact_for_periodic_text_when_parses_never_converge():
    assert phrases(["a" * 700_000, "b"], [b"a" * 7]) == [100_002, 3]


def test_automaton_has_at_most_three_transitions_per_byte():
    passages = [normalised(generate_text(seed, 50)) for seed in range(40)]
    assert len(build_suffix_automaton(passages)) <= MOVE.itemsize * (
        3 * sum(map(len, passages)) + 256
    )


def test_predictions_and_scores_match_reference(spark):
    passages = {lang: [normalised(text)] for lang, text in SENTENCES.items()}
    passages["zz"] = passages["en"]
    references = [
        LanguageReference(k, len(v[0]), build_suffix_automaton(v))
        for k, v in passages.items()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "THE DOG",
        "ο σκύλος",
        "狐狸",
        "लोमड़ी",
        "12 ½ !",
        "́",
        "q",
    ]

    def compute_expected_row(doc_id, text):
        if not regex.search(r"\p{L}", text or ""):
            return doc_id, "und", 0.0, None
        data = normalised(text)
        bits = {
            k: reference_phrase_count(data, v) * math.log2(len(v[0]) + 256)
            for k, v in passages.items()
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        return doc_id, best_lang, score, bits[best_lang] / len(data)

    result = rows_of(
        identify_languages(create_documents_df(spark, documents(texts)), references)
    )
    assert_same_rows(result, [compute_expected_row(*doc) for doc in enumerate(texts)])
    assert [row[1] for row in result[-7:-1]] == ["en", "el", "zh", "hi", "und", "und"]


def test_references_are_size_bounded_and_independent_of_partitioning(spark):
    rows = [make_document(i, generate_text(i, 400)) for i in range(60)]
    rows += [
        {**make_document(100 + i, SENTENCES["en"]), "lang": "en"} for i in range(50)
    ]
    rows += [
        {**make_document(200, "1234"), "lang": "none"},
        {**make_document(201, "word"), "lang": None},
    ]
    references, repartitioned_references = (
        fit_language_references(
            create_documents_df(spark, rows, num_partitions),
            sample_documents=20,
            total_bytes=3 * 4096,
        )
        for num_partitions in (1, 4)
    )
    assert references == repartitioned_references and [
        reference.lang for reference in references
    ] == ["en", "xx"]
    assert (
        references[0].size == len(SENTENCES["en"]) + 2
        and 3_000 < references[1].size <= 4096
    )
    # A small reference costs fewer bits per phrase, but needs too many phrases to score best.
    unseen_df = create_documents_df(spark, documents([generate_text("unseen", 30)]))
    assert rows_of(identify_languages(unseen_df, references), "lang_pred") == [("xx",)]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_document_rows(get_sample_folder("sf0.01"))
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    masked_rows = [
        {**row, "lang": "leak"} if row["doc_id"] in true_labels else row for row in rows
    ]
    result = queries.language_predictions(spark, write_documents(tmp_path, masked_rows))
    assert result.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    result = result.collect()
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    predictions = {row.doc_id: row.lang_pred for row in result if row.held_out}
    assert predictions.keys() == true_labels.keys()
    assert len(predictions.items() & true_labels.items()) >= 0.99 * len(true_labels)


def test_handles_edge_case_rows_column_name_collisions_and_no_labels(spark):
    rows = [
        *make_edge_case_corpus(),
        make_document(999, generate_text("beyond a chunk", 1000) * 1000),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["score", "documents"], lit("x"))
    )
    expected = [
        (row["doc_id"], "xx" if re.search("[a-zA-Z]", row["text"] or "") else "und")
        for row in filter_rows_with_id(rows)
    ]
    trained_result = identify_languages(docs, fit_language_references(docs))
    assert rows_of(trained_result, "doc_id", "lang_pred") == sorted(expected)
    untrained_result = identify_languages(docs, fit_language_references(docs.limit(0)))
    assert rows_of(untrained_result, "lang_pred", "score") == [("und", 0)] * len(
        expected
    )
    assert untrained_result.dtypes == trained_result.dtypes


def test_empty_table_returns_no_predictions(spark, tmp_path):
    assert (
        queries.language_predictions(spark, write_documents(tmp_path, [])).count() == 0
    )
