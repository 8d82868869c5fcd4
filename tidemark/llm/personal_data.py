"""Detects and redacts personal data (PII) using information-theoretic sanitisation.

The *protected entities* are the identifiers of :mod:`tidemark.llm.identifiers` and any terms that
the caller specifies. Masking them is not enough, as a rare name that co-occurs with an address can
still disclose it. A term that reveals an entity, as measured by :mod:`tidemark.llm.disclosure`, is
therefore replaced by its generalisation, or redacted if the generalisation is revealing too.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tidemark.llm.arrays import to_python_list, lengths_to_offsets, run_start_mask
from tidemark.llm.corpus import (
    text_hash,
    select_texts,
    refresh_n_chars,
    join_document_details,
)
from tidemark.llm.disclosure import (
    DisclosureThreshold,
    find_recurring_entities,
    find_revealing_terms,
)
from tidemark.llm.identifiers import (
    PREFILTER_PATTERN,
    IDENTIFIER_KINDS,
    Identifier,
    find_identifiers,
)
from tidemark.llm.stages import (
    Materializer,
    join_lookup,
    map_chunks,
    map_records,
    stored,
    workspace,
)
from tidemark.llm.words import Words, split_terms
from tidemark.operators.joins import join_summary

SPAN_KINDS = (*IDENTIFIER_KINDS, "protected", "term")
REDACTION_PLACEHOLDER = "[REDACTED]"

_SPAN_SCHEMA = "kind STRING, start INT, end INT, replacement STRING"
_OCCURRENCES_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, places ARRAY<STRUCT<term: STRING, start: INT, end: INT>>
"""
_MENTIONS_SCHEMA = f"""
    doc_id BIGINT, text_hash BIGINT, spans ARRAY<STRUCT<{_SPAN_SCHEMA}>>, entities ARRAY<BIGINT>,
    terms ARRAY<STRING>
"""

# Size of the single-hash Bloom filter for revealing terms: 4 MB, regardless of the term count.
_HASH_FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configures what to protect and how strictly.

    A term must disclose less than the fraction ``max_disclosure`` of any entity's information. A
    term that discloses more is sanitised in all documents, including those without the entity.

    ``taxonomy`` maps lower-case terms to broader ones; any other term is generalised to its
    initial.
    """

    max_disclosure: float = 0.95
    protected_terms: Collection[str] = ()
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def generalise(self, terms: pa.Array) -> pa.Array:
        """Return the generalisation of each term."""
        taxonomy_keys = pa.array(list(self.taxonomy), pa.string())
        taxonomy_values = pa.array(list(self.taxonomy.values()), pa.string())
        initials = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, 1), "*", ""
        )
        return pc.coalesce(
            taxonomy_values.take(pc.index_in(terms, taxonomy_keys)), initials
        )


class _ParsedDocument(NamedTuple):
    """One document's entities, and its terms with their generalisations and offsets."""

    key: dict[str, int]
    entities: list[Identifier]
    terms: list[str]
    broader: list[str]
    starts: np.ndarray
    ends: np.ndarray

    def terms_under(self, entity: Identifier) -> tuple[int, int]:
        """Return the index range of the terms that overlap ``entity``."""
        return self.ends.searchsorted(entity.start, "right"), self.starts.searchsorted(
            entity.end
        )

    def places(self, target_terms: Collection[str]) -> list[tuple[str, int, int]]:
        """Return the occurrences of ``target_terms`` that do not overlap any entity."""
        mask = np.array([term in target_terms for term in self.terms], bool)
        for entity in self.entities:
            mask[slice(*self.terms_under(entity))] = False
        return [
            (self.terms[i], self.starts[i], self.ends[i]) for i in np.flatnonzero(mask)
        ]


def _parse_documents(
    chunk: pa.RecordBatch, policy: DisclosurePolicy
) -> Iterator[_ParsedDocument]:
    protected = {term.lower() for term in policy.protected_terms}
    tokenised = split_terms(chunk["text"])
    vocabulary, codes, offsets = tokenised.words
    vocab_terms = vocabulary.to_numpy(zero_copy_only=False)
    generalised_vocab = policy.generalise(vocabulary).to_numpy(zero_copy_only=False)
    all_starts, all_ends = tokenised.code_point_ranges()
    keys = chunk.select(["doc_id", "text_hash"]).to_pylist()
    for row, text in enumerate(to_python_list(chunk["text"])):
        doc_slice = slice(offsets[row], offsets[row + 1])
        terms, starts, ends = (
            vocab_terms[codes[doc_slice]].tolist(),
            all_starts[doc_slice],
            all_ends[doc_slice],
        )
        entities = find_identifiers(text) + [
            Identifier("protected", starts[i], ends[i], term)
            for i, term in enumerate(terms)
            if term in protected
        ]
        generalised_terms = generalised_vocab[codes[doc_slice]].tolist()
        yield _ParsedDocument(
            keys[row], entities, terms, generalised_terms, starts, ends
        )


def _contains_words_mask(words: Words, vocab_mask: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the texts that contain a word selected by ``vocab_mask``."""
    return np.diff(lengths_to_offsets(vocab_mask[words.codes])[words.offsets]) > 0


def _hash_parts(*parts: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(parts).encode()) >> 1


def _extract_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the entity spans and co-occurring terms of each document that contains entities."""
    protected = [term.lower() for term in policy.protected_terms]

    def extract_from_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        is_candidate = pc.match_substring_regex(
            chunk["text"], PREFILTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        if protected:
            words = split_terms(chunk["text"]).words
            is_candidate |= _contains_words_mask(
                words, np.array(pc.is_in(words.vocabulary, pa.array(protected)))
            )
        for doc in _parse_documents(chunk.filter(is_candidate), policy):
            if not doc.entities:
                continue
            yield doc.key | {
                "spans": [
                    (*entity[:3], f"[{entity.kind.upper()}]") for entity in doc.entities
                ],
                "entities": list(
                    {_hash_parts(entity.kind, entity.value) for entity in doc.entities}
                ),
                "terms": list({*doc.terms, *doc.broader}),
            }

    return map_records(texts, extract_from_chunk, _MENTIONS_SCHEMA)


def _document_frequencies(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Count the distinct texts that contain each term, or a term that generalises to it.

    Each row is weighted by ``1 / copies``, which avoids a shuffle to deduplicate the texts.
    """

    def count_terms(chunk: pa.RecordBatch) -> dict:
        words = split_terms(chunk["text"]).words
        all_terms = pa.concat_arrays(
            [words.vocabulary, policy.generalise(words.vocabulary)]
        )
        encoded = all_terms.dictionary_encode()
        codes = (
            encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)[:, words.codes]
        )
        term_row_keys = np.sort(codes * chunk.num_rows + words.owners(), axis=None)
        terms, rows = np.divmod(
            term_row_keys[run_start_mask(term_row_keys)], chunk.num_rows
        )
        weights = 1 / chunk["copies"].fill_null(1).to_numpy()
        return {
            "term": encoded.dictionary,
            "texts": np.bincount(terms, weights[rows]).astype(float),
        }

    partial_counts = map_chunks(
        texts.select("text", "copies"), count_terms, "term STRING, texts DOUBLE"
    )
    return partial_counts.groupBy("term").agg(
        F.round(F.sum("texts")).cast("bigint").alias("with_term")
    )


def _terms_to_replace(
    texts: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
    materialize: Materializer,
) -> DataFrame | None:
    """Return each revealing ``term`` and its ``replacement``, or ``None`` if there are none."""
    entities = materialize(find_recurring_entities(mentions))
    if entities.isEmpty():
        return None
    text_counts = materialize(
        texts.groupBy("text_hash").agg(count("*").alias("copies"))
    )
    weighted = join_lookup(
        texts, text_counts.filter("copies > 1"), ["text_hash"], "left"
    )
    threshold = DisclosureThreshold(policy.max_disclosure, text_counts.count())
    frequencies = _document_frequencies(weighted, policy)
    revealing = find_revealing_terms(
        mentions, entities, frequencies, threshold, materialize
    )
    return (
        None
        if revealing.isEmpty()
        else materialize(_add_replacements(revealing, policy))
    )


def _add_replacements(revealing: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Add each term's ``replacement``: its generalisation, or a placeholder if that reveals too."""

    @arrow_udf("string")
    def generalise(terms: pa.Array) -> pa.Array:
        return policy.generalise(terms)

    redactions = revealing.select(
        col("term").alias("broader"), lit(REDACTION_PLACEHOLDER).alias("removal")
    )
    joined = revealing.withColumn("broader", generalise("term")).join(
        redactions, "broader", "left"
    )
    replacement = coalesce("removal", "broader").alias("replacement")
    return joined.select("term", replacement)


def _find_term_occurrences(
    texts: DataFrame, terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Find all occurrences of ``terms``, plus a few false positives from the Bloom filter."""
    slots = terms.select(pmod(xxhash64("term"), lit(_HASH_FILTER_BITS)).alias("slot"))
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(_HASH_FILTER_BITS // 64, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def find_in_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        words = split_terms(chunk["text"]).words
        slot = (words.vocabulary_hashes() % _HASH_FILTER_BITS).astype(np.int64)
        is_candidate = broadcast_filter.value[slot >> 6] >> (slot & 63) & 1 == 1
        candidate_terms = set(to_python_list(words.vocabulary.filter(is_candidate)))
        for doc in _parse_documents(
            chunk.filter(_contains_words_mask(words, is_candidate)), policy
        ):
            yield doc.key | {"places": doc.places(candidate_terms)}

    return map_records(texts, find_in_chunk, _OCCURRENCES_SCHEMA)


def _spans_by_document(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the sorted ``spans`` of each (``doc_id``, ``text_hash``) that has any."""
    texts = select_texts(docs, text_hash=text_hash())
    key_cols = ["doc_id", "text_hash"]
    with workspace(docs.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(texts, policy))
        spans = mentions.select(*key_cols, inline("spans"))
        if (
            terms := _terms_to_replace(texts, mentions, policy, materialize)
        ) is not None:
            occurrences = _find_term_occurrences(texts, terms, policy).select(
                *key_cols, inline("places")
            )
            term_spans = join_summary(occurrences, terms, ["term"]).withColumn(
                "kind", lit("term")
            )
            spans = spans.unionByName(term_spans.drop("term"))

        precedence = array_position(lit(list(SPAN_KINDS)), col("kind"))
        span = struct("kind", "start", "end", "replacement").alias("span")
        sorted_spans = sort_array(collect_set(struct("start", precedence, span)))[
            "span"
        ]
        return stored(spans.groupBy(*key_cols).agg(sorted_spans.alias("spans")))


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``spans`` of personal data, which may overlap.

    A span has a ``kind`` from :data:`SPAN_KINDS`, a ``start`` and an exclusive ``end`` in code
    points, and a ``replacement``. Spans are sorted by start, then by kind.

    A null or empty text has no spans. An entity that occurs in every document has no information to
    disclose, but is still reported as a span. Duplicate rows and identical texts are counted once,
    and each gets the same result. Rows with a null ``doc_id`` are dropped, and other columns are
    ignored. Texts are never truncated, and empty input gives an empty result.
    """

    def build_span_columns(details: Column) -> dict[str, Column]:
        return {"spans": coalesce(details["spans"], array())}

    return join_document_details(
        select_texts(docs), _spans_by_document(docs, policy), build_span_columns
    ).drop("text")


def _replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = to_python_list(texts)
    for row in np.flatnonzero(spans.is_valid()):
        text, segments, cursor = results[row], [], 0
        for span in spans[row].as_py():
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        results[row] = "".join([*segments, text[cursor:]])
    return pa.array(results, pa.string())


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Replace the spans of :func:`find_personal_data` in each text, keeping all rows and columns.

    Overlapping spans are merged and use the first span's replacement. A null text stays null.
    """
    replace_spans_udf = arrow_udf(_replace_spans, "string")

    def sanitise_text(details: Column) -> dict[str, Column]:
        return {"text": replace_spans_udf(make_valid_utf8("text"), details["spans"])}

    return refresh_n_chars(
        join_document_details(docs, _spans_by_document(docs, policy), sanitise_text)
    )
