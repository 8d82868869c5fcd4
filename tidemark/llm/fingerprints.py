"""SimHash document fingerprints and near-duplicate search within a Hamming radius.

Uses only native Spark expressions. The fingerprints follow Charikar (2002); the permuted tables
follow Manku, Jain and Das Sarma (2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tidemark.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from tidemark.llm.corpus import drop_null_doc_ids, valid_text_or_empty, words_of
from tidemark.operators.joins import join_summary

BITS = 64

# Keys are lengthened until each has about this many fingerprints, subject to _MAX_TABLES.
_FINGERPRINTS_PER_KEY = 256
_MAX_TABLES = 128
# Near-duplicates cause skew on a few hot keys, which are salted into slices of about this size.
_FINGERPRINTS_PER_SLICE = 4096

_HALF = BITS // 2


def simhash(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = 2
) -> DataFrame:
    """Return the ``keys`` columns and the 64-bit SimHash ``fingerprint`` of each document.

    Terms are lowercase shingles of ``term_words`` words, one starting at each word. Every term
    occurrence votes for the bits set in its hash and against the others. Votes are weighted by term
    length in bytes, which favours rare terms without making a fingerprint depend on the corpus.

    Ties resolve to 0, so a null or empty text has fingerprint 0. Rows with equal keys are
    aggregated into one fingerprint, and duplicating a document's row does not change it. Rows with
    a null ``doc_id`` are dropped, and other columns are ignored. Texts are never truncated, and
    empty input gives an empty result.
    """
    key_cols = [f"key_{index}" for index in range(len(keys))]
    word_cols = [f"word_{index}" for index in range(term_words)]
    texts = (
        drop_null_doc_ids(docs)
        .select(*keys, valid_text_or_empty())
        .toDF(*key_cols, "text")
    )
    tokenized = with_columns_evaluated_once(texts, {"words": words_of(lower("text"))})
    shifted_words = (
        F.slice("words", start, size("words")).alias(name)
        for start, name in enumerate(word_cols, 1)
    )
    term_length = sum(coalesce(octet_length(name), lit(0)) for name in word_cols)
    terms = tokenized.select(
        *key_cols, inline_outer(arrays_zip(*shifted_words))
    ).select(*key_cols, xxhash64(*word_cols).alias("hash"), term_length.alias("weight"))

    # Each sum packs the vote counts for two bits, one in each 32-bit half of a long.
    pair_mask = 1 << _HALF | 1
    vote_sums = (
        expr(
            f"sum(weight * (shiftrightunsigned(hash, {bit}) & {pair_mask})) AS votes_{bit}"
        )
        for bit in range(_HALF)
    )
    vote_counts = terms.groupBy(*key_cols).agg(
        F.sum("weight").alias("all_votes"), *vote_sums
    )
    bit_votes = [f"(votes_{bit} & {(1 << _HALF) - 1})" for bit in range(_HALF)]
    bit_votes += [f"shiftrightunsigned(votes_{bit}, {_HALF})" for bit in range(_HALF)]
    fingerprint = " | ".join(
        f"shiftleft(bigint(2 * {votes} > all_votes), {bit})"
        for bit, votes in enumerate(bit_votes)
    )
    return vote_counts.select(*key_cols, expr(fingerprint)).toDF(*keys, "fingerprint")


def distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(as_column(first).bitwiseXOR(as_column(second)))


def hamming_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(first, second) / BITS


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), BITS // 4, "0"))


def build_table_layouts(
    radius: int, num_fingerprints: int
) -> list[tuple[list[range], list[range]]]:
    """Return the key bit blocks and the remaining bit blocks for each permuted table.

    Each table excludes a different combination of ``radius`` blocks from its key. Fingerprints that
    differ in at most ``radius`` bits therefore share a key in at least one table.
    """
    if not 0 <= radius < _HALF:
        raise ValueError(f"The radius must be at least 0 and below {_HALF}.")
    num_blocks = radius + 1
    while (
        num_fingerprints
        > _FINGERPRINTS_PER_KEY << BITS * (num_blocks - radius) // num_blocks
        and comb(num_blocks + 1, radius) <= _MAX_TABLES
    ):
        num_blocks += 1
    blocks = [
        range(*bounds)
        for bounds in pairwise(BITS * i // num_blocks for i in range(num_blocks + 1))
    ]
    return [
        (list(key_blocks), [block for block in blocks if block not in key_blocks])
        for key_blocks in combinations(blocks, num_blocks - radius)
    ]


def _permute_blocks(fingerprint: Column, blocks: Sequence[range]) -> Column:
    """Reorder the fingerprint's bit blocks, with the first of ``blocks`` in the highest bits."""
    shifted_blocks, offset = [], BITS
    for block in blocks:
        offset -= len(block)
        block_bits = shiftrightunsigned(
            shiftleft(fingerprint, BITS - block.stop), BITS - len(block)
        )
        shifted_blocks.append(shiftleft(block_bits, offset))
    return reduce(lambda acc, x: acc.bitwiseOR(x), shifted_blocks)


def _tables(
    fingerprints: DataFrame, layouts: list[tuple[list[range], list[range]]]
) -> DataFrame:
    entries = []
    for table, (key_blocks, other_blocks) in enumerate(layouts):
        permuted = _permute_blocks(col("fingerprint"), key_blocks + other_blocks)
        prefix = shiftrightunsigned(permuted, sum(map(len, other_blocks)))
        entries.append(struct(lit(table).alias("table"), prefix.alias("prefix")))
    distinct_fingerprints = fingerprints.select("fingerprint").dropna().distinct()
    return distinct_fingerprints.select("fingerprint", inline(array(*entries)))


def _with_slice_counts(entries: DataFrame, hot_keys: DataFrame) -> DataFrame:
    return join_summary(entries, hot_keys, ["table", "prefix"], "left").fillna(
        1, ["slices"]
    )


def search_within_radius(
    queries: DataFrame, fingerprints: DataFrame, radius: int = 3
) -> DataFrame:
    """Find every ``fingerprint`` in ``fingerprints`` within ``radius`` bits of one in ``queries``.

    The result has one row per distinct (``query``, ``fingerprint``) pair, with its ``distance``, so
    duplicates never cause fan-out; join it back to get documents. Null fingerprints match nothing.
    Hot keys are salted into slices to spread the join across tasks.
    """
    layouts = build_table_layouts(radius, fingerprints.count())
    query_entries = _tables(queries, layouts).withColumnRenamed("fingerprint", "query")
    index_entries = _tables(fingerprints, layouts)
    num_slices = ceil(count("*") / _FINGERPRINTS_PER_SLICE)
    hot_keys = (
        index_entries.groupBy("table", "prefix")
        .agg(num_slices.alias("slices"))
        .filter("slices > 1")
    )
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    salt = pmod(xxhash64("fingerprint"), "slices")
    query_entries = _with_slice_counts(query_entries, hot_keys).withColumn(
        "slice", all_salts
    )
    index_entries = _with_slice_counts(index_entries, hot_keys).withColumn(
        "slice", salt
    )
    return (
        query_entries.join(index_entries, ["table", "prefix", "slice"])
        .select(
            "query", "fingerprint", distance("query", "fingerprint").alias("distance")
        )
        .filter(col("distance") <= radius)
        .distinct()
    )


def count_neighbours(
    fingerprints: DataFrame, is_query: Column, radius: int = 3
) -> DataFrame:
    """Count the other rows within ``radius`` bits of each query ``fingerprint``, as ``n_near``."""
    row_counts = fingerprints.groupBy("fingerprint").count()
    matches = join_summary(
        search_within_radius(fingerprints.filter(is_query), fingerprints, radius),
        row_counts,
        ["fingerprint"],
    )
    by_query = matches.groupBy(col("query").alias("fingerprint"))
    return by_query.agg((F.sum("count") - 1).alias("n_near"))
