"""Tests for detecting and redacting PII and quasi-identifiers. All names and numbers are fictitious."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, documents, generate_text
from tests.support import rows_of
from tidemark.llm import disclosure
from tidemark.llm.identifiers import PREFILTER_PATTERN, find_identifiers
from tidemark.llm.personal_data import DisclosurePolicy, find_personal_data, sanitise

TEXT_FRAGMENTS = [
    *"@.+- ()a0129é",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "4111111111111111",
    "+1 555 010 0199",
]
COMMON_TEXT = "please write to or call the doctor at home quite soon about it"


def find_sorted_spans(text):
    return sorted(
        (match[:3] for match in find_identifiers(text)), key=lambda span: span[1]
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_scans_match_reference_regexes(text):
    assert find_sorted_spans(text) == brute_force.find_identifier_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not find_sorted_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 a@b.co@c.de", [("email", 3, 9)]),
        ("@a.b@c.d", [("email", 1, 8)]),
        ("1.2.3.256 then 001.2.3.4.5", [("ip", 15, 24)]),
        ("4111 1111-1111 1111, not 4111111111111112", [("card", 0, 19)]),
        ("+3 0569309025904", [("phone", 0, 16), ("card", 1, 16)]),
    ],
)
def test_finds_expected_identifier_spans(text, expected):
    assert find_sorted_spans(text) == expected


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} {'7' * 500_000} {'9' * 9000}.1.1.1 {'@x' * 100_000} me@example.org"
    assert find_sorted_spans(text) == [("email", len(text) - 14, len(text))]


@pytest.fixture(scope="module")
def corpus(spark):
    filler_words = COMMON_TEXT.split()
    texts = [f"{word} Quillon at q@example.org" for word in filler_words[:12]]
    texts += ["call Quillon soon"]
    texts += ["Zyx, write to z@example.org about it or the doctor at home, Zyx"]
    texts += ["Wabe at 10.0.0.1"] * 30 + ["the Wabe"]
    texts += [f"{word} doctor Kestrel about Gloomrot" for word in ("the", "or", "to")]
    texts += [
        "+3 0569309025904",
        None,
        *(f"{COMMON_TEXT} {number}" for number in range(500)),
    ]
    return create_documents_df(spark, documents(texts))


def collect_texts_by_id(docs_df):
    return {row.doc_id: row.text for row in docs_df.collect()}


def test_generalises_or_redacts_quasi_identifiers(corpus):
    result = sanitise(corpus).collect()
    assert all(row.n_chars == (row.text and len(row.text)) for row in result)
    texts = {row.doc_id: row.text for row in result}
    assert texts[0] == "please q* at [EMAIL]"
    # The name co-occurs with the email address in many documents, so it is masked everywhere.
    assert texts[12] == "call q* soon"
    # Co-occurrence in a single text is not enough evidence, even with thirty duplicates of it.
    assert texts[13] == "Zyx, write to [EMAIL] about it or the doctor at home, Zyx"
    assert (texts[14], texts[44]) == ("Wabe at [IP]", "the Wabe")
    assert (texts[45], texts[48]) == ("the doctor Kestrel about Gloomrot", "[PHONE]")
    assert (texts[49], texts[50], len(texts)) == (None, f"{COMMON_TEXT} 0", 550)


def test_policy_configures_protected_terms_taxonomy_and_threshold(corpus):
    policy = DisclosurePolicy(
        0.5, protected_terms=["gloomrot"], taxonomy={"kestrel": "doctor"}
    )
    assert (
        collect_texts_by_id(sanitise(corpus, policy))[45]
        == "the doctor doctor about [PROTECTED]"
    )
    # No other document has a term with this initial, so the term is fully redacted.
    texts = collect_texts_by_id(
        sanitise(corpus, DisclosurePolicy(0.5, protected_terms=["gloomrot"]))
    )
    assert (texts[45], texts[50]) == (
        "the doctor [REDACTED] about [PROTECTED]",
        f"{COMMON_TEXT} 0",
    )


def test_spans_are_sorted_and_empty_for_clean_documents(corpus):
    spans = {
        row.doc_id: list(map(tuple, row.spans))
        for row in find_personal_data(corpus).collect()
    }
    assert spans[0] == [("term", 7, 14, "q*"), ("email", 18, 31, "[EMAIL]")]
    assert spans[49] == spans[50] == []


def test_entity_in_every_document_has_no_quasi_identifiers(spark):
    docs_df = create_documents_df(
        spark, documents(f"Quillon at q@example.org {n}" for n in range(30))
    )
    assert collect_texts_by_id(sanitise(docs_df))[0] == "Quillon at [EMAIL] 0"


def test_links_name_to_email_via_signature_or_distant_cooccurrence(spark):
    cases = {"call Quillon soon": "call q* soon"}
    for n in range(100):
        cases[f"{n} {COMMON_TEXT}\nQuillon, q@example.org"] = (
            f"{n} {COMMON_TEXT}\nq*, [EMAIL]"
        )
    for n in range(10):
        cases[f"t@example.org {COMMON_TEXT} {n} Tove"] = f"[EMAIL] {COMMON_TEXT} {n} t*"
        # This name occurs equally often with and without the email address.
        cases[f"Wabe {n} w@example.org"] = f"Wabe {n} [EMAIL]"
        cases[f"the Wabe {n}"] = f"the Wabe {n}"
    clean_texts = [f"{COMMON_TEXT} {n}" for n in range(200)]
    texts = collect_texts_by_id(
        sanitise(create_documents_df(spark, documents([*cases, *clean_texts])))
    )
    assert [texts[doc_id] for doc_id in sorted(texts)] == [
        *cases.values(),
        *clean_texts,
    ]


@pytest.mark.parametrize("max_disclosure", [0.6, 0.85])
def test_disclosure_search_matches_brute_force(spark, max_disclosure):
    rng = random.Random(3)

    def random_page():
        person_ids = rng.sample(range(60), rng.choice([1, 1, 1, 1, 2, 3, 9, 40]))
        words = [f"name{n}" for n in person_ids] + [
            f"10.0.{n // 30}.{n}" for n in person_ids
        ]
        return " ".join(word for word in words if rng.random() < 0.85)

    rows = documents(
        [
            *(random_page() for _ in range(70)),
            *(generate_text(n, 3) for n in range(400)),
        ]
        * 2
    )
    expected = [
        row["spans"] for row in brute_force.personal_data_spans(rows, max_disclosure)
    ]
    result_df = find_personal_data(
        create_documents_df(spark, rows), DisclosurePolicy(max_disclosure)
    )
    actual = [
        [":".join(map(str, span[:3])) for span in spans]
        for _, spans in rows_of(result_df)
    ]
    assert list(map(",".join, actual)) == expected and "term" in "".join(expected)


def test_email_directory_does_not_cause_candidate_pair_explosion(spark, monkeypatch):
    entries = [f"name{n} user{n}@example.org" for n in range(20_000)]
    directory_text = "\n".join(entries)
    docs_df = create_documents_df(
        spark,
        documents([*entries, *(f"{directory_text}\nIssue {n}" for n in range(5))]),
    )
    candidate_counts = []
    original_confirmed = disclosure._confirmed

    def spy_confirmed(pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(disclosure, "_confirmed", spy_confirmed)
    assert sanitise(docs_df).filter("doc_id = 7").first().text == "n* [EMAIL]"
    assert sum(candidate_counts) < 20 * len(entries)
