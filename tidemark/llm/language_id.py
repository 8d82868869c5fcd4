"""Language identification by cross-parsing.

Each language has a reference of labelled text, stored as a suffix automaton. A document is greedily
parsed into the longest phrases that occur in a reference. Encoding a phrase, as an offset into the
reference or as one of 256 literal bytes, costs ``log2(size + 256)`` bits, which makes references of
different sizes comparable. The language with the shortest total code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, row_number, xxhash64

from tidemark.llm.corpus import select_texts
from tidemark.llm.cross_parsing import (
    ByteLanes,
    NormalizedTexts,
    PhraseParser,
    build_suffix_automaton,
)
from tidemark.llm.stages import (
    join_lookup,
    map_chunks,
    map_records,
    cache_per_worker,
    workspace,
)

UNDETERMINED = "und"

_PASSAGE_BYTES = 256
_PREDICTIONS_SCHEMA = (
    "doc_id BIGINT, lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE"
)


class LanguageReference(NamedTuple):
    """The model for one language: its reference text's ``size`` in bytes and ``automaton``."""

    lang: str
    size: int
    automaton: bytes


def _sample_passages(sample: DataFrame, max_passages: int) -> DataFrame:
    """Sample up to ``max_passages`` passages from across each text, ranked by hash in ``turn``."""

    def extract_passages(batch: pa.RecordBatch) -> Iterator[dict]:
        normalized = NormalizedTexts.of(batch["text"])
        langs = batch["lang"].to_pylist()
        texts = np.split(normalized.data, normalized.openings[1:])
        for row in np.flatnonzero(normalized.has_letter):
            text = texts[row][1:].tobytes()
            passages = [
                text[i : i + _PASSAGE_BYTES]
                for i in range(0, len(text), _PASSAGE_BYTES)
            ]
            for rank, passage in enumerate(
                sorted(passages, key=xxhash.xxh64_intdigest)[:max_passages]
            ):
                yield {"lang": langs[row], "turn": rank, "passage": passage}

    return map_records(
        sample, extract_passages, "lang STRING, turn INT, passage BINARY"
    )


def _build_reference(passages: pa.Table) -> pa.Table:
    texts = sorted(passages["passage"].to_pylist())
    lang = passages["lang"][0].as_py()
    size = sum(map(len, texts))
    return pa.Table.from_pylist(
        [LanguageReference(lang, size, build_suffix_automaton(texts))._asdict()]
    )


def fit_language_references(
    docs: DataFrame,
    label: str = "lang",
    sample_documents: int = 1_000,
    reference_bytes: int = 128 << 10,
    total_bytes: int = 2 << 20,
) -> list[LanguageReference]:
    """Fit a reference for each value of the ``label`` column from a bounded sample of documents.

    About ``sample_documents`` documents are sampled per language by hashing their ids. Passages are
    deduplicated and taken from them round-robin, up to ``reference_bytes``. Each language is also
    capped at an equal share of ``total_bytes``, so the result, which is broadcast, never exceeds
    about 27 times that size. Rows with no label, no id or no letters are ignored.
    """
    labelled = select_texts(docs, lang=col(label).cast("string")).filter(
        isnotnull("lang")
    )
    with workspace(docs.sparkSession) as materialize:
        doc_counts = materialize(
            labelled.groupBy("lang").agg(count("*").alias("documents"))
        )
        max_passages = (
            min(reference_bytes, total_bytes // max(doc_counts.count(), 1))
            // _PASSAGE_BYTES
        )
        if not max_passages:
            raise ValueError(
                f"Allow at least {_PASSAGE_BYTES} bytes for each language."
            )
        is_sampled = pmod(xxhash64("doc_id"), col("documents")) < sample_documents
        sample = (
            join_lookup(labelled, doc_counts, ["lang"])
            .filter(is_sampled)
            .select("lang", "text")
        )
        round_robin_window = Window.partitionBy("lang").orderBy(
            "turn", xxhash64("passage"), "passage"
        )
        passages = (
            _sample_passages(sample, max_passages)
            .groupBy("lang", "passage")
            .agg(F.min("turn").alias("turn"))
            .withColumn("place", row_number().over(round_robin_window))
            .filter(col("place") <= max_passages)
        )
        schema = "lang STRING, size BIGINT, automaton BINARY"
        references = (
            passages.groupBy("lang").applyInArrow(_build_reference, schema).toArrow()
        )
    return sorted(LanguageReference(**row) for row in references.to_pylist())


def identify_languages(
    docs: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Predict each document's language, ``lang_pred``, using only its full text.

    ``score`` is the predicted language's probability, derived from the code lengths and normalized
    over all languages. ``bits_per_byte`` is the cross-entropy, which is high for a text that
    resembles no reference. Ties go to the earliest entry in ``references``.

    A text that is null or has no letters is :data:`UNDETERMINED` with score 0, as is every text if
    ``references`` is empty. Duplicate rows each get the same result, rows with a null ``doc_id``
    are dropped, and other columns are ignored. Empty input gives an empty result.
    """
    if not references:
        defaults = [lit(UNDETERMINED), lit(0.0), lit(None).cast("double")]
        output_cols = ("doc_id", "lang_pred", "score", "bits_per_byte")
        return select_texts(docs).select("doc_id", *defaults).toDF(*output_cols)
    langs = [*(reference.lang for reference in references), UNDETERMINED]
    bits_per_phrase = np.log2([reference.size + 256 for reference in references])
    automata = [reference.automaton for reference in references]
    get_parsers = cache_per_worker(
        docs.sparkSession, automata, lambda data: list(map(PhraseParser, data))
    )

    def predict_batch(batch: pa.RecordBatch) -> dict:
        normalized = NormalizedTexts.of(batch["text"])
        lanes = ByteLanes(normalized)
        has_letter = normalized.has_letter
        bits = (
            np.stack([parser.phrases(lanes) for parser in get_parsers()], axis=1)
            * bits_per_phrase
        )
        min_bits = bits.min(axis=1)
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array(langs).take(
                np.where(has_letter, bits.argmin(axis=1), len(langs) - 1)
            ),
            "score": has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / normalized.lengths(), mask=~has_letter
            ),
        }

    return map_chunks(select_texts(docs), predict_batch, _PREDICTIONS_SCHEMA)
