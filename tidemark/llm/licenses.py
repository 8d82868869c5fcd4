"""Detects licence texts and notices by word-bigram Dice similarity to templates."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import lengths_to_offsets, run_start_mask
from tidemark.llm.corpus import select_texts
from tidemark.llm.license_templates import standard_templates
from tidemark.llm.stages import map_records, cache_per_worker
from tidemark.llm.words import Terms, Words, split_terms

# Maps spelling variants to the canonical form used for matching.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}

_SCAN_RESULT_SCHEMA = """
    doc_id BIGINT, matches ARRAY<STRUCT<license: STRING, dice: DOUBLE, start: INT, end: INT>>
"""

# Floating-point tolerance, so that rounding does not reject a value exactly on a bound.
_EPSILON = 1e-9


def _normalize_spelling(terms: pa.Array) -> pa.Array:
    variant_indices = pc.index_in(terms, pa.array(list(_SPELLING_VARIANTS)))
    return pc.coalesce(
        pa.array(list(_SPELLING_VARIANTS.values())).take(variant_indices), terms
    )


class TemplateSet:
    """Licence templates stored as bags (multisets) of bigram ids, sorted by size."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        words = split_terms(
            pa.array([text for _, text in templates], pa.string())
        ).words
        self._terms = _normalize_spelling(words.vocabulary).unique()
        pair_codes = self._pairs(words)
        template_pairs = [
            pair_codes[start : max(start, end - 1)]
            for start, end in pairwise(words.offsets)
        ]
        if not template_pairs or not all(map(len, template_pairs)):
            raise ValueError("There must be templates, each of at least two words.")
        self._bigrams = np.unique(np.concatenate(template_pairs))
        size_order = sorted(
            range(len(template_pairs)), key=lambda i: len(template_pairs[i])
        )
        self._sizes = [len(template_pairs[i]) for i in size_order]
        self._licenses = [templates[i][0] for i in size_order]
        self._bags = [
            Counter(np.searchsorted(self._bigrams, template_pairs[i]).tolist())
            for i in size_order
        ]
        self._required = [self._required_bigrams(templates[i][1]) for i in size_order]

    def _required_bigrams(self, template_text: str) -> set[int]:
        words = split_terms(
            pa.array(re.findall("«([^»]*)»", template_text), pa.string())
        ).words
        positions = [
            i for start, end in pairwise(words.offsets) for i in range(start, end - 1)
        ]
        return set(self.bigrams(words)[positions].tolist())

    def _pairs(self, words: Words) -> np.ndarray:
        """Encode each adjacent word pair as an integer, or -1 if either word is in no template."""
        vocab_term_ids = pc.index_in(
            _normalize_spelling(words.vocabulary), self._terms
        ).fill_null(-1)
        term_ids = vocab_term_ids.to_numpy().astype(np.int64)[words.codes]
        first = term_ids
        second = np.append(term_ids[1:], -1)[: len(term_ids)]
        return np.where(
            (first < 0) | (second < 0), -1, first * len(self._terms) + second
        )

    def bigrams(self, words: Words) -> np.ndarray:
        """Return the id of the bigram starting at each word, or -1 if no template contains it."""
        ids = self._pairs(words)
        candidates = np.flatnonzero(ids >= 0)
        indices = np.searchsorted(self._bigrams, ids[candidates]) % len(self._bigrams)
        ids[candidates] = np.where(
            self._bigrams[indices] == ids[candidates], indices, -1
        )
        return ids

    def windows(
        self, bigrams: np.ndarray, offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the word ranges of template-sized sliding windows that could reach the threshold.

        Windows never cross text boundaries and are trimmed to start and end on a template bigram.
        """
        known_positions = np.flatnonzero(bigrams >= 0)
        text_ends = offsets[np.searchsorted(offsets, known_positions, "right")]
        bigram_ids = bigrams[known_positions]
        is_within_text = known_positions + 1 < text_ends
        for size, bag in zip(self._sizes, self._bags):
            in_bag = np.zeros(len(self._bigrams), bool)
            in_bag[list(bag)] = True
            hits = np.flatnonzero(in_bag[bigram_ids] & is_within_text)
            starts = known_positions[hits]
            end_indices = np.searchsorted(
                starts, np.minimum(starts + size, text_ends[hits])
            )
            is_candidate = (
                end_indices - np.arange(len(hits)) + _EPSILON >= threshold * size
            )
            yield from zip(
                starts[is_candidate].tolist(),
                (starts[end_indices[is_candidate] - 1] + 2).tolist(),
            )

    def best(
        self, bigrams: Sequence[int], threshold: float
    ) -> tuple[str, float] | None:
        """Return the best licence and its Dice coefficient, or None if none reaches the threshold.

        The intersection of two bags is no larger than the smaller bag, so only templates whose size
        is within a factor of ``(2 - threshold) / threshold`` are compared.
        """
        size = len(bigrams)
        bag = Counter(bigrams)
        max_size_ratio = (2 - threshold) / threshold + _EPSILON
        candidate_indices = range(
            bisect_left(self._sizes, size / max_size_ratio),
            bisect_right(self._sizes, size * max_size_ratio),
        )
        scored = (
            (
                self._licenses[i],
                2 * (bag & self._bags[i]).total() / (size + self._sizes[i]),
            )
            for i in candidate_indices
            if self._required[i] <= bag.keys()
        )
        matches = [match for match in scored if match[1] >= threshold]
        return min(matches, key=lambda match: (-match[1], match[0]), default=None)


def _find_candidate_passages(
    terms: Terms, known_prefix_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ranges of every text, line, sentence and run of licence-like sentences.

    Sentences never span lines. A sentence is licence-like if at least half of its bigrams occur in
    the templates.
    """
    data = terms.data
    text_bounds = terms.words.offsets
    newlines = np.flatnonzero(data == ord("\n"))
    periods = np.flatnonzero((data[:-1] == ord(".")) & (data[1:] == ord(" ")))
    line_bounds = np.union1d(text_bounds, np.searchsorted(terms.starts, newlines))
    sentence_bounds = np.union1d(line_bounds, np.searchsorted(terms.starts, periods))
    first_words = sentence_bounds[:-1]
    last_words = sentence_bounds[1:] - 1
    is_license_like = (
        2 * (known_prefix_sums[last_words] - known_prefix_sums[first_words])
        >= last_words - first_words
    )
    run_bounds = np.union1d(text_bounds, first_words[run_start_mask(is_license_like)])
    all_bounds = (np.unique(text_bounds), line_bounds, sentence_bounds, run_bounds)
    return np.concatenate([bounds[:-1] for bounds in all_bounds]), np.concatenate(
        [bounds[1:] for bounds in all_bounds]
    )


def _scan(
    texts: pa.Array, templates: TemplateSet, threshold: float
) -> dict[int, list[tuple]]:
    """Return licence matches keyed by text index, omitting texts with no matches."""
    terms = split_terms(texts)
    bigrams = templates.bigrams(terms.words)
    known_prefix_sums = lengths_to_offsets(bigrams >= 0)
    starts, ends = _find_candidate_passages(terms, known_prefix_sums)
    # Prune by an upper bound: the Dice score of a template with only the passage's known bigrams.
    sizes = ends - 1 - starts
    known_counts = known_prefix_sums[ends - 1] - known_prefix_sums[starts]
    is_candidate = (known_counts > 0) & (
        2 * known_counts + _EPSILON >= threshold * (sizes + known_counts)
    )
    ranges = set(zip(starts[is_candidate].tolist(), ends[is_candidate].tolist()))
    ranges.update(templates.windows(bigrams, terms.words.offsets, threshold))

    find_best_match = cache(lambda bag: templates.best(bag, threshold))
    candidates = []
    for start, end in ranges:
        if match := find_best_match(tuple(bigrams[start : end - 1].tolist())):
            candidates.append((-match[1] * (end - start), start, end, match))

    matches_by_text = defaultdict(list)
    is_covered = np.zeros(len(bigrams), bool)
    text_indices, (char_starts, char_ends) = (
        terms.words.owners(),
        terms.code_point_ranges(),
    )
    for _, start, end, match in sorted(candidates):
        if not is_covered[start:end].any():
            is_covered[start:end] = True
            matches_by_text[text_indices[start]].append(
                (*match, char_starts[start], char_ends[end - 1])
            )
    return matches_by_text


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return each document's ``doc_id`` and its licence ``matches``.

    ``templates`` are ``(license_id, text)`` pairs and default to common public licences. Template
    phrases of two or more words in «guillemets» are required and must appear in the passage. Case,
    punctuation, whitespace and British spellings are normalised before matching. Candidate passages
    are the whole text, each line, each sentence, each run of licence-like sentences and each
    template-sized window. A match has the ``license``, a ``dice`` coefficient of at least
    ``threshold``, and ``start`` and ``end`` offsets in code points. Matches are sorted by word
    count times Dice coefficient, descending, and the highest-ranked of any overlapping matches is
    kept. No shuffle is required.

    A null or empty text has no matches. Ties between licences are broken by name. Duplicate rows
    each get the same result; rows with a null ``doc_id`` are dropped, and other columns are
    ignored. Texts are never truncated, and empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    template_list = standard_templates() if templates is None else list(templates)
    get_template_set = cache_per_worker(docs.sparkSession, template_list, TemplateSet)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        matches_by_row = _scan(batch["text"], get_template_set(), threshold)
        for row_index, doc_id in enumerate(batch["doc_id"].to_numpy().tolist()):
            yield {"doc_id": doc_id, "matches": matches_by_row.get(row_index, [])}

    return map_records(select_texts(docs), scan_batch, _SCAN_RESULT_SCHEMA)
