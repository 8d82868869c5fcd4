"""Tests for detecting license texts and notices in any layout. Author names are fictitious."""

import random
import re
import textwrap
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    documents,
    write_documents,
    make_edge_case_corpus,
    generate_text,
    read_document_rows,
    filter_rows_with_id,
)
from tests.support import get_physical_plan, rows_of, get_sample_folder
from tidemark.llm.license_templates import standard_templates
from tidemark.llm.licenses import TemplateSet, scan_licenses
from tidemark.llm.queries import license_scan
from tidemark.llm.words import split_terms

FULL_TEXTS = dict(reversed(standard_templates()))
template_texts = st.lists(st.sampled_from("abcd"), min_size=2, max_size=12).map(
    " ".join
)


def dice(first, second):
    first_bigrams, second_bigrams = (
        Counter(zip(text.split(), text.split()[1:])) for text in (first, second)
    )
    return (
        2
        * (first_bigrams & second_bigrams).total()
        / (first_bigrams.total() + second_bigrams.total())
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(template_texts, min_size=1, max_size=8),
    template_texts,
    st.sampled_from([0.4, 0.5, 0.8, 1]),
)
def test_size_bound_pruning_preserves_best_match(texts, passage, threshold):
    templates = TemplateSet([(str(i), text) for i, text in enumerate(texts)])
    bigrams = templates.bigrams(split_terms(pa.array([passage])).words)[:-1].tolist()
    best = max(
        ((str(i), dice(text, passage)) for i, text in enumerate(texts)),
        key=lambda m: m[1],
    )
    assert templates.best(bigrams, threshold) == (
        best if best[1] >= threshold else None
    )


def format_as_comment(text):
    return textwrap.fill(text, 60, initial_indent=" * ", subsequent_indent=" * ")


def test_detects_full_texts_and_notices_in_surrounding_text(spark):
    reworded_bsd = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Ltd"
    )
    curly_quoted_mit = FULL_TEXTS["MIT"].replace('"AS IS"', "“AS IS”")
    cases = {
        f"{generate_text(1, 500)}\nCopyright 2020 Ann Example\n{format_as_comment(curly_quoted_mit)}\n{generate_text(2, 9)}": [
            "MIT"
        ],
        format_as_comment(reworded_bsd): ["BSD-3-Clause"],
        FULL_TEXTS["BSD-2-Clause"].upper(): ["BSD-2-Clause"],
        f"All rights reserved.\n{generate_text(3, 40)}\n{FULL_TEXTS['GPL-2.0']}": [
            "GPL-2.0",
            "All-Rights-Reserved",
        ],
        "😀 Été 2020. RELEASED under the MIT licence. Enjoy your day": ["MIT"],
        f"{generate_text(4, 30_000)}\n// SPDX-License-Identifier: Apache-2.0": [
            "Apache-2.0"
        ],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "She was released under the terms of a deal, and all her rights were reserved.": [],
        "Released under": [],
        "the MIT License": [],
    }
    actual = sorted(
        scan_licenses(create_documents_df(spark, documents(cases), 1)).collect()
    )
    assert [[match.license for match in row.matches] for row in actual] == list(
        cases.values()
    )
    assert 0.95 < actual[1].matches[0].dice < 1
    assert tuple(actual[4].matches[0]) == ("MIT", 1.0, 12, 42)


def test_detects_notices_inside_longer_sentences(spark):
    cases = {
        "This software is released under the MIT License.": [("MIT", 1.0, 17, 47)],
        "Copyright 2020 Acme Inc, all rights reserved": [
            ("All-Rights-Reserved", 1.0, 25, 44)
        ],
        # Every bigram in this sentence appears in at least one template.
        "This software is licensed under the\nMIT License.": [("MIT", 1.0, 17, 47)],
        "This work is licensed under CC BY 3.0 for now": [("CC-BY-3.0", 8 / 9, 0, 45)],
        # The sliding window must not cross document boundaries.
        "We keep all rights": [],
        "reserved seats": [],
    }
    result_df = scan_licenses(
        create_documents_df(spark, documents(cases), 1).sortWithinPartitions("doc_id")
    )
    assert rows_of(result_df) == list(enumerate(cases.values()))


def test_detects_every_quoted_template(spark):
    quotes = [(key, template.strip("\n./«»")) for key, template in standard_templates()]
    docs_df = create_documents_df(
        spark, documents([f"It says {quote} in small print" for _, quote in quotes])
    )
    for (key, quote), (_, [match]) in zip(
        quotes, rows_of(scan_licenses(docs_df)), strict=True
    ):
        assert match.license == key
        assert match.start <= 8 and match.end >= 8 + len(quote)


def test_does_not_infer_unstated_version_or_variant(spark):
    header = FULL_TEXTS["GPL-2.0"]
    cases = {
        header.replace("version 2", "version 1"): "GPL-1.0",
        header.replace("version 2", "version 7"): "GPL",
        header.replace("GNU General", "GNU Library General"): "LGPL-2.0",
        header.replace("GNU General", "GNU Lesser General"): "LGPL",
        "This work is licensed under the GNU General Public License, version 1.": "GPL-1.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        "GNU LESSER GENERAL PUBLIC LICENSE\n    Version 3, 29 June 2007": "LGPL-3.0",
        "Photo licensed under CC BY-NC 2.0": "CC-BY-NC-2.0",
        "Photo licensed under CC BY-NC 3.0": "CC-BY-NC-3.0",
        "This work is licensed under CC BY-NC-ND 5.0": "CC-BY-NC-ND",
        "Licensed under the Apache License, Version 1.1": "Apache",
    }
    actual = rows_of(scan_licenses(create_documents_df(spark, documents(cases), 1)))
    assert [[match.license for match in row[1]] for row in actual] == [
        [k] for k in cases.values()
    ]


def reference_scan(text, templates, threshold):
    """Score every passage and window against every template.

    Overlapping matches are resolved by Dice score weighted by span length.
    """
    words = list(re.finditer(r"\w+", text))
    bigrams = list(pairwise(word[0] for word in words))
    template_bags = [Counter(pairwise(template.split())) for _, template in templates]

    def split_spans(separator):
        gaps = (text[before.end() : after.start()] for before, after in pairwise(words))
        boundaries = [i for i, gap in enumerate(gaps, 1) if re.search(separator, gap)]
        return list(pairwise([0, *boundaries, len(words)]))

    def is_license_like(sentence):
        sentence_bigrams = bigrams[sentence[0] : sentence[1] - 1]
        return 2 * sum(
            any(bigram in bag for bag in template_bags) for bigram in sentence_bigrams
        ) >= len(sentence_bigrams)

    sentences = split_spans(r"\n|\. ")
    runs = [list(run) for _, run in groupby(sentences, is_license_like)]
    passages = {
        (0, len(words)),
        *split_spans("\n"),
        *sentences,
        *((r[0][0], r[-1][1]) for r in runs),
    }
    for bag in template_bags:
        for start in range(len(bigrams)):
            hits = [
                i
                for i in range(len(bigrams))[start:][: bag.total()]
                if bigrams[i] in bag
            ]
            if start in hits and len(hits) >= threshold * bag.total():
                passages.add((start, hits[-1] + 2))

    candidates, covered_positions = [], set()
    for start, end in passages:
        passage = " ".join(word[0] for word in words[start:end])
        neg_score, key = min(
            (-dice(passage, template), key) for key, template in templates
        )
        if -neg_score >= threshold:
            candidates.append((neg_score * (end - start), start, end, key, -neg_score))
    for _, start, end, *match in sorted(candidates):
        if covered_positions.isdisjoint(range(start, end)):
            covered_positions.update(range(start, end))
            yield *match, words[start].start(), words[end - 1].end()


def test_scan_matches_brute_force(spark):
    rng = random.Random(4)

    def random_text(n_words, separators):
        return "".join(
            rng.choice("abcd") + rng.choice(separators) for _ in range(n_words)
        )

    templates = [
        (f"L{n_words}", random_text(n_words, " ")) for n_words in (3, 5, 8, 13)
    ]
    texts = [random_text(i % 40, [*"     \n", ". "]) for i in range(400)]
    expected = [list(reference_scan(text, templates, 0.75)) for text in texts]
    actual = rows_of(
        scan_licenses(create_documents_df(spark, documents(texts)), templates, 0.75)
    )
    assert actual == list(enumerate(expected)) and sum(map(len, expected)) > 100


def test_custom_templates_break_ties_by_key(spark):
    templates = [("Z", "free for all friends"), ("A", "free for all cats")]
    result_df = scan_licenses(
        create_documents_df(spark, documents(["Free for all!"])), templates, 0.8
    )
    assert rows_of(result_df) == [(0, [("A", 0.8, 0, 12)])]


@pytest.mark.parametrize("rows", [make_edge_case_corpus(), []], ids=["odd", "empty"])
def test_returns_null_license_for_documents_without_matches(spark, tmp_path, rows):
    result_df = license_scan(spark, write_documents(tmp_path, rows))
    assert rows_of(result_df) == sorted(
        (row["doc_id"], None, None, 0, "") for row in filter_rows_with_id(rows)
    )


def test_detects_sample_notices_without_shuffle(spark):
    license_by_marker = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "rights reserved": "All-Rights-Reserved",
    }
    folder = get_sample_folder("sf0.01")
    result_df = license_scan(spark, folder)
    rows = read_document_rows(folder)
    expected = [
        (r["doc_id"], key)
        for r in rows
        for marker, key in license_by_marker.items()
        if marker in r["text"]
    ]
    assert rows_of(result_df.dropna(), "doc_id", "license") == sorted(expected)
    assert "Exchange" not in get_physical_plan(result_df)
