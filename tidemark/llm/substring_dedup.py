"""Substring deduplication: remove long passages that already occur in an earlier document.

Passages that recur in later documents form the *reference*, which is split into shards, each
indexed by a suffix automaton. Documents are streamed through the automata of their candidate
shards, and every maximal match that meets the minimum length is removed.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.columns import total
from tidemark.llm.arrays import to_python_list
from tidemark.llm.corpus import (
    bind_once,
    hint_shuffle_hash,
    text_hash,
    select_texts,
    refresh_n_chars,
    join_document_details,
    words_of,
)
from tidemark.llm.repeat_candidates import find_candidate_ranges
from tidemark.llm.stages import bucket_count, join_lookup, stored, workspace
from tidemark.llm.suffix_automaton import SuffixAutomaton

_MATCHES_SCHEMA = "doc_id BIGINT, text_hash BIGINT, start BIGINT, end BIGINT"

# Words streamed through each automaton replica, as a multiple of the words indexed per shard.
_STREAMED_PER_INDEXED = 8

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


class _Passage(NamedTuple):
    shard: int
    is_reference: bool
    doc_id: int
    text_hash: int
    start: int
    words: str


def _extract_passages(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Extract the words of each candidate range, returning the columns of :class:`_Passage`."""
    range_struct = struct("shard", "is_reference", "start", "size")
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        collect_set(range_struct).alias("stretches")
    )

    def slice_ranges(words: Column) -> Column:
        def with_words(word_range: Column) -> Column:
            range_words = F.slice(words, word_range["start"] + 1, word_range["size"])
            return word_range.withField("words", array_join(range_words, " "))

        return transform("stretches", with_words)

    joined = texts.join(hint_shuffle_hash(ranges_by_doc), "doc_id")
    passages = inline(bind_once(words_of(col("text")), slice_ranges))
    return joined.select("*", passages).select(*_Passage._fields)


def _iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Passage]:
    for batch in batches:
        yield from map(
            _Passage, *(to_python_list(batch[name]) for name in _Passage._fields)
        )


def _index(passages: Iterable[_Passage]) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        (passage.doc_id, passage.words.split(" ")) for passage in passages
    )


def _matches(
    automaton: SuffixAutomaton, passage: _Passage, min_words: int
) -> Iterator[tuple[int, int, int, int]]:
    words = passage.words.split(" ")
    for start, end in automaton.maximal_matches(words, passage.doc_id, min_words):
        yield passage.doc_id, passage.text_hash, passage.start + start, passage.start + end


def _map_passages(
    passages: DataFrame, match_func: Callable[[Iterator[_Passage]], Iterator]
) -> DataFrame:
    """Apply ``match_func`` to the passages of each partition and return the matches."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matches = match_func(_iter_passages(batches))
        while match_batch := list(islice(matches, 10_000)):
            columns = np.array(match_batch, np.int64).T
            yield pa.record_batch(
                list(columns), ["doc_id", "text_hash", "start", "end"]
            )

    return passages.mapInArrow(process_partition, _MATCHES_SCHEMA)


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Find matches by building each shard's automaton on an executor and broadcasting them all."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = _index(_iter_passages(shard.sort_by("doc_id").to_batches()))
        return pa.table(
            {"shard": shard["shard"][:1], "states": [pickle.dumps(tuple(automaton))]}
        )

    shards = passages.filter("is_reference").groupBy("shard")
    serialized_automata = shards.applyInArrow(
        build_automaton, "shard BIGINT, states BINARY"
    ).collect()
    broadcast = passages.sparkSession.sparkContext.broadcast(
        dict(map(tuple, serialized_automata))
    )

    def match_partition(partition: Iterator[_Passage]) -> Iterator:
        for shard, shard_passages in groupby(partition, attrgetter("shard")):
            automaton = SuffixAutomaton(*pickle.loads(broadcast.value[shard]))
            for passage in shard_passages:
                yield from _matches(automaton, passage, min_words)

    return _map_passages(
        passages.filter("NOT is_reference").sortWithinPartitions("shard"),
        match_partition,
    )


def _match_by_shuffle(
    passages: DataFrame, replica_counts: DataFrame, min_words: int
) -> DataFrame:
    """Find matches by shuffling each shard only to the tasks that need it, replicated by load."""

    def match_partition(partition: Iterator[_Passage]) -> Iterator:
        automaton = _index([])
        for (_, is_reference), shard_passages in groupby(
            partition, attrgetter("shard", "is_reference")
        ):
            if is_reference:
                automaton = _index(shard_passages)
            else:
                for passage in shard_passages:
                    yield from _matches(automaton, passage, min_words)

    all_salts = sequence(lit(0), col("copies") - 1)
    hashed_salt = array(pmod(xxhash64("doc_id", "start"), "copies"))
    salt = explode(when(col("is_reference"), all_salts).otherwise(hashed_salt))
    salted = join_lookup(passages, replica_counts, ["shard"]).withColumn("copy", salt)
    salted = salted.withColumn("shard", xxhash64("shard", "copy")).select(
        *_Passage._fields
    )
    num_partitions = bucket_count(
        passages.sparkSession, replica_counts.agg(total("copies")).first()[0], 16
    )
    partitioned = salted.repartition(num_partitions, "shard")
    return _map_passages(
        partitioned.sortWithinPartitions("shard", desc("is_reference"), "doc_id"),
        match_partition,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a gap is a start greater than the previous end.
        def follows_gap(i: Column) -> Column:
            return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

        return arrays_zip(
            F.filter(starts, lambda _, i: follows_gap(i)).alias("start"),
            F.filter(ends, lambda _, i: follows_gap(i + 1)).alias("end"),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        starts,
        lambda bound_starts: bind_once(
            ends, lambda bound_ends: merge_sorted(bound_starts, bound_ends)
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Return the ``spans`` to remove for each ``doc_id`` and ``text_hash`` that has a match."""
    spark = texts.sparkSession
    with workspace(spark) as materialize:
        ranges = materialize(find_candidate_ranges(texts, min_words))
        indexed_words = ranges.filter("is_reference").agg(total("size")).first()[0]
        can_broadcast = indexed_words <= broadcast_words
        # Use many small shards per task to reduce shuffle skew.
        min_shards = 1 if can_broadcast else 8 * bucket_count(spark, 0, 1)
        num_shards = max(min_shards, math.ceil(indexed_words / shard_words))
        ranges = ranges.withColumn("shard", pmod("origin", lit(num_shards)))
        passages = _extract_passages(texts, ranges)
        if can_broadcast:
            matches = _match_by_broadcast(materialize(passages), min_words)
        else:
            num_replicas = ceil(
                F.sum("size")
                / (_STREAMED_PER_INDEXED * math.ceil(indexed_words / num_shards))
            )
            replica_counts = materialize(
                ranges.groupBy("shard").agg(num_replicas.alias("copies"))
            )
            matches = _match_by_shuffle(passages, replica_counts, min_words)
        spans = _merge_spans(collect_set(struct("start", "end")))
        return stored(matches.groupBy("doc_id", "text_hash").agg(spans.alias("spans")))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = to_python_list(texts)
    for row in np.flatnonzero(spans.is_valid()):
        text = results[row]
        words = _WORD_AND_SPACE.findall(text)
        leading_whitespace = text[: len(text) - sum(map(len, words))]
        for span in reversed(spans[row].as_py()):
            del words[span["start"] : span["end"]]
        results[row] = leading_whitespace + "".join(words)
    return pa.array(results, pa.string())


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 100_000,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller ID.

    Rows and columns are preserved. Each word is removed together with its trailing whitespace.
    ``removed_spans`` lists the removed word ranges of the original text, and ``n_removed`` is their
    total word count. Matches are computed against the input, not the deduplicated output.

    Each automaton indexes about ``shard_words`` words. The automata are broadcast if the whole
    reference has at most ``broadcast_words`` words; otherwise shards are co-partitioned with their
    documents by a shuffle. Neither setting affects the result.

    Null and empty texts are unchanged. Rows with the same ``doc_id`` are never deduplicated against
    each other, nor is a text against itself. Rows with a null ``doc_id`` are dropped. Existing
    ``removed_spans`` and ``n_removed`` columns are overwritten. Texts are never truncated, and
    empty input returns an empty result.
    """
    if min_words < 2:
        raise ValueError("A passage needs at least two words.")
    texts = select_texts(docs, text_hash=text_hash())
    spans = _find_repeated_spans(texts, min_words, shard_words, broadcast_words)
    remove_spans_udf = arrow_udf(_remove_spans, "string")

    def build_output_columns(details: Column) -> dict[str, Column]:
        removed_spans = coalesce(details["spans"], array())
        zero = lit(0).cast("long")
        return {
            "text": remove_spans_udf(make_valid_utf8("text"), details["spans"]),
            "removed_spans": removed_spans,
            "n_removed": aggregate(
                removed_spans, zero, lambda acc, span: acc + span["end"] - span["start"]
            ),
        }

    return refresh_n_chars(join_document_details(docs, spans, build_output_columns))
