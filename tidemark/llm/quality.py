"""Quality filtering: per-document signals, and boilerplate detection by per-host line frequency.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.columns import total
from tidemark.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    text_hash,
    select_texts,
    valid_text_or_empty,
    refresh_n_chars,
    join_document_details,
    words_of,
)
from tidemark.llm.stages import Materializer, join_lookup, stored, workspace

SYMBOL_PATTERN = r"[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    A line is boilerplate if it occurs in more than ``max_line_documents`` documents of a host,
    regardless of the host's size. If ``max_line_percent`` is set, the line must also occur in more
    than that percentage of the host's documents. A document is rejected if boilerplate removal
    drops more than ``max_boilerplate_percent`` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_percent: float = 0
    max_boilerplate_percent: int = 50
    host_column: str = "source"


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is not unique. Items must sort by that key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def trigram_at(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << 32) - 1).cast("int")
        return struct(
            concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    # Longs sort much faster than strings, so trigrams are matched by hash first. Each long packs
    # the hash into its high 32 bits and the start index into its low 32 bits.
    starts = sequence(lit(0), size(words) - 3)
    hashed = transform(
        starts, lambda start: shiftleft(xxhash64(*trigram_at(start)), 32) + start
    )
    candidates = _filter_duplicates_by_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    positions = transform(
        repeated, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
    )
    return when(size(words) > 3, size(array_distinct(flatten(positions)))).otherwise(0)


def _line_hash(words: Column) -> Column:
    """Hash a line after normalising its case, whitespace and numbers."""
    return xxhash64(regexp_replace(lower(array_join(words, " ")), "[0-9]+", "0"))


def _profile_text(text: Column) -> Column:
    """Return a struct of a text's signals, plus the hash and word count of each non-blank line."""

    def summarise_line(words: Column) -> Column:
        return struct(_line_hash(words).alias("line"), size(words).alias("size"))

    def build_profile(lines: Column, line_words: Column, words: Column) -> Column:
        signals = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
        )
        line_summaries = transform(line_words, summarise_line)
        signal_cols = (
            value.cast("long").alias(name) for name, value in zip(SIGNALS, signals)
        )
        return struct(*signal_cols, line_summaries.alias("lines"))

    def profile_lines(lines: Column) -> Column:
        return bind_once(
            transform(lines, words_of),
            lambda line_words: bind_once(
                flatten(line_words),
                lambda words: build_profile(lines, line_words, words),
            ),
        )

    return bind_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        profile_lines,
    )


def _find_boilerplate_lines(
    profiles: DataFrame,
    lines: DataFrame,
    rules: QualityRules,
    materialize: Materializer,
) -> DataFrame:
    """Return each (``host``, ``line``) that occurs in too many distinct texts.

    ``first`` is the smallest ``doc_id`` of the host that contains the line.
    """
    counts = lines.groupBy("host", "line").agg(
        count_distinct("text_hash").alias("documents"), F.min("doc_id").alias("first")
    )
    frequent = counts.filter(col("documents") > rules.max_line_documents)
    if rules.max_line_percent:
        host_counts = profiles.groupBy("host").agg(
            count_distinct("text_hash").alias("host_documents")
        )
        frequent = join_lookup(frequent, materialize(host_counts), ["host"]).filter(
            100 * col("documents") > rules.max_line_percent * col("host_documents")
        )
    return frequent.select("host", "line", "first")


def _exceeds_boilerplate_limit(removed_words: Column, rules: QualityRules) -> Column:
    return 100 * removed_words > rules.max_boilerplate_percent * col("n_words")


def _boilerplate_removal_agg(rules: QualityRules) -> Column:
    """Aggregate a document's boilerplate lines into the counts and hashes of those to remove."""

    def aggregate_lines(condition: Column) -> Column:
        return struct(
            count_if(condition).alias("n_boilerplate_lines"),
            total(when(condition, col("size"))).alias("n_boilerplate_words"),
            collect_set(when(condition, col("line"))).alias("boilerplate"),
        )

    all_lines = aggregate_lines(lit(True))
    previously_seen = aggregate_lines(col("first") < col("doc_id"))
    exceeds_limit = _exceeds_boilerplate_limit(all_lines["n_boilerplate_words"], rules)
    return when(exceeds_limit, previously_seen).otherwise(all_lines)


def _host_text_hash(rules: QualityRules) -> Column:
    return xxhash64(text_hash(), rules.host_column)


def _assess_with_hashes(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Like :func:`assess_quality`, but also return ``text_hash`` and the ``boilerplate`` hashes."""
    texts = select_texts(
        docs, host=col(rules.host_column), text_hash=_host_text_hash(rules)
    )
    key_cols = ["doc_id", "text_hash"]
    with workspace(docs.sparkSession) as materialize:
        profiles = materialize(
            texts.select(*key_cols, "host", inline(array(_profile_text(col("text")))))
        )
        lines = profiles.select(*key_cols, "host", "n_words", posexplode("lines"))
        lines = lines.select(*key_cols, "host", "n_words", "pos", "col.*")
        boilerplate = materialize(
            _find_boilerplate_lines(profiles, lines, rules, materialize)
        )
        removals = (
            join_lookup(lines, boilerplate, ["host", "line"])
            .distinct()
            .groupBy(*key_cols, "n_words")
            .agg(_boilerplate_removal_agg(rules).alias("removal"))
            .select(*key_cols, "removal.*")
        )
        n_words = col("n_words")
        removal_cols = ["n_boilerplate_lines", "n_boilerplate_words"]
        is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
        base_failed = (n_words < rules.min_words) | is_repetitive
        exceeds_limit = _exceeds_boilerplate_limit(col("n_boilerplate_words"), rules)
        flag_cols = [
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_limit).alias("kept"),
        ]
        joined = profiles.join(removals, key_cols, "left").fillna(0, removal_cols)
        return stored(
            joined.select(*key_cols, *SIGNALS, *flag_cols, *removal_cols, "boilerplate")
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute each document's quality signals and decide whether it is ``kept``.

    The signals count words, code points in words, markup symbols, lines that duplicate an earlier
    line, and words in repeated trigrams. A document is ``base_failed`` if it is too short or too
    repetitive. It is kept if it is neither, and the ``n_boilerplate_words`` in its
    ``n_boilerplate_lines`` do not exceed the boilerplate limit.

    Identical texts count as one document per host, so exact duplicates do not turn a text into
    boilerplate. All other texts count separately, however similar. To avoid dropping every member
    of a set of near duplicates, a document that would exceed the boilerplate limit keeps the lines
    that occur in no smaller ``doc_id`` of its host.

    A null host is treated like any other host. A null or empty text has all signals 0 and fails. A
    value exactly at a threshold passes. Duplicate rows each get the same result, rows with a null
    ``doc_id`` are dropped, and other columns are ignored. Texts are never truncated, and empty
    input gives an empty result.
    """
    return _assess_with_hashes(docs, rules).drop("text_hash", "boilerplate")


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns but no boilerplate."""
    passing = (
        _assess_with_hashes(docs, rules)
        .filter("kept")
        .select("doc_id", "text_hash", "boilerplate")
    )

    def remove_boilerplate(details: Column) -> dict[str, Column]:
        boilerplate_hashes = details["boilerplate"]
        lines = F.filter(
            split(valid_text_or_empty(), "\n"),
            lambda line: ~array_contains(
                boilerplate_hashes, _line_hash(words_of(line))
            ),
        )
        text = when(boilerplate_hashes.isNull(), valid_text_or_empty()).otherwise(
            array_join(lines, "\n")
        )
        return {"text": text}

    deduplicated = passing.dropDuplicates(["doc_id", "text_hash"])
    cleaned = join_document_details(
        docs,
        deduplicated,
        remove_boilerplate,
        digest=_host_text_hash(rules),
        how="inner",
    )
    return refresh_n_chars(cleaned)
