"""Audit how term distributions differ between the sources of each language.

A *group* is a (language, source) pair. A language's vocabulary is the ``V`` terms that meet the
minimum document frequency. A group with ``N`` occurrences of these terms assigns each the smoothed
integer *share* ``1 + SCALE * (count + 2) // (N + 2 * V)``, as does the language as a whole. Shares
are compared by triangular discrimination, ``(p - q) ** 2 // (p + q)``. All arithmetic is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    stack,
    when,
    xxhash64,
)

from tidemark.functions.columns import total
from tidemark.llm.arrays import run_start_mask
from tidemark.llm.corpus import valid_text_or_empty
from tidemark.llm.row_accumulation import Postings, divergence_rows
from tidemark.llm.stages import (
    bucket_count,
    input_bytes,
    join_lookup,
    map_chunks,
    stored,
    workspace,
)
from tidemark.llm.words import split_letter_runs
from tidemark.operators.joins import join_summary

SCALE = 1_000_000_000
PSEUDO_COUNT = 2

_CHUNK_BYTES = 8 << 20
_INPUT_BYTES_PER_TASK = 6 << 20
_TASKS_PER_SALT = 10_000
# A tile compares two blocks of a language's groups on one shard of its terms.
_TILE = ("lang", "row_block", "peer_block", "shard")
_GROUPS_PER_BLOCK = 256
_POSTINGS_PER_TILE = 100_000

_TALLIES = (
    "lang STRING, term STRING, documents INT, groups ARRAY<BIGINT>, counts ARRAY<INT>"
)


def _smoothed_share(count: Column, total_col: str) -> Column:
    scaled = (count + PSEUDO_COUNT).cast("decimal(20)") * SCALE
    return 1 + call_function("div", scaled, col(total_col))


def _triangular_discrimination(p: Column, q: Column) -> Column:
    return call_function("div", (p - q) * (p - q), p + q)


def _count_terms(chunk: pa.RecordBatch) -> dict:
    """Aggregate a chunk to one row per language and term, with per-group term counts."""
    chunk = chunk.sort_by([("lang", "ascending"), ("group", "ascending")])
    langs = chunk["lang"].dictionary_encode().indices.to_numpy()
    groups = chunk["group"].to_numpy()
    words = split_letter_runs(chunk["text"])
    occurrences = np.sort(words.codes.astype(np.int64) << 32 | words.owners())
    # Run starts per term by document, group and language; each level indexes into the previous one.
    doc_starts = np.flatnonzero(run_start_mask(occurrences))
    terms = occurrences[doc_starts] >> 32
    docs = occurrences[doc_starts] & 0xFFFFFFFF
    group_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(groups[docs]))
    terms = terms[group_starts]
    docs = docs[group_starts]
    lang_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(langs[docs]))

    def run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
        return np.diff(starts, append=end).astype(np.int32)

    offsets = np.append(lang_starts, len(group_starts)).astype(np.int32)
    return {
        "lang": chunk["lang"].take(docs[lang_starts]),
        "term": words.vocabulary.take(terms[lang_starts]),
        "documents": run_lengths(group_starts[lang_starts], len(doc_starts)),
        "groups": pa.ListArray.from_arrays(offsets, groups[docs]),
        "counts": pa.ListArray.from_arrays(
            offsets, run_lengths(doc_starts[group_starts], len(occurrences))
        ),
    }


def _frequent_term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``count`` per ``group`` and vocabulary ``term``, plus the term's ``lang_count``.

    Map-side aggregation shuffles one row per language, term and chunk, regardless of term frequency
    or source size. For very large inputs, these rows are salted and aggregated in two stages.
    """
    num_partitions = bucket_count(
        texts.sparkSession, input_bytes(texts), _INPUT_BYTES_PER_TASK
    )
    num_salts = math.ceil(num_partitions / _TASKS_PER_SALT)
    partial_counts = map_chunks(texts, _count_terms, _TALLIES, _CHUNK_BYTES)
    salted = partial_counts.withColumn("salt", spark_partition_id() % num_salts)
    doc_count_once = when(col("pos") == 0, col("documents"))
    term_window = Window.partitionBy("term", "lang")
    lang_totals = {
        f"lang_{name}": F.sum(name).over(term_window) for name in ("count", "documents")
    }
    return (
        salted.repartition(
            num_partitions, "term", "lang", *(["salt"] if num_salts > 1 else [])
        )
        .select("lang", "term", "documents", posexplode(arrays_zip("groups", "counts")))
        .groupBy("lang", "term", col("col.groups").alias("group"))
        .agg(
            F.sum("col.counts").alias("count"), F.sum(doc_count_once).alias("documents")
        )
        .withColumns(lang_totals)
        .filter(col("lang_documents") >= min_documents)
        .drop("documents", "lang_documents")
    )


def _with_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add smoothed group and language totals, and the block and shard columns used for tiling."""
    group_stats = counts.groupBy("group").agg(
        F.sum("count").alias("uses"), F.count("*").alias("terms")
    )
    groups = groups.join(group_stats, "group", "left").fillna(0, ["uses", "terms"])
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("vocabulary"))
    num_blocks = ceil(F.count("*") / _GROUPS_PER_BLOCK)
    postings_per_block_pair = F.sum("terms") * least(num_blocks, lit(2)) / num_blocks
    lang_stats = groups.groupBy("lang").agg(
        F.sum("uses").alias("lang_uses"),
        num_blocks.alias("blocks"),
        (floor(postings_per_block_pair / _POSTINGS_PER_TILE) + 1).alias("shards"),
    )
    lang_stats = lang_stats.join(vocab_sizes, "lang", "left").fillna(0, ["vocabulary"])
    smoothing = PSEUDO_COUNT * col("vocabulary")
    return join_summary(groups, lang_stats, ["lang"]).withColumns(
        {
            # Avoid division by zero: with an empty vocabulary, shares are unused but still computed.
            "group_total": greatest(col("uses") + smoothing, lit(PSEUDO_COUNT)),
            "lang_total": col("lang_uses") + smoothing,
            "block": pmod(xxhash64("source"), "blocks"),
        }
    )


def _compute_tile_divergence(
    tile: tuple[pa.Scalar, ...], groups: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute the partial divergence for each pair of groups in one tile."""
    lang, row_block, peer_block, shard = tile
    terms = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    posting_groups = postings["group"].to_numpy()
    shares = postings["share"].to_numpy()

    def select_block(block: pa.Scalar) -> tuple[pa.ChunkedArray, Postings]:
        block_groups = groups.filter(pc.equal(groups["block"], block)).sort_by("group")
        group_ids = block_groups["group"].to_numpy()
        baselines = block_groups["baseline"].to_numpy()
        in_block = np.isin(posting_groups, group_ids)
        group_indices = np.searchsorted(group_ids, posting_groups[in_block])
        return block_groups["source"], Postings(
            group_indices, terms[in_block], shares[in_block], baselines
        )

    (row_sources, row_postings), (peer_sources, peer_postings) = select_block(
        row_block
    ), select_block(peer_block)
    vocab_size = 0 if shard.as_py() else groups["vocabulary"][0].as_py()
    values = np.array(
        list(divergence_rows(row_postings, peer_postings, vocab_size)), np.int64
    ).ravel()
    row_indices, peer_indices = np.indices(
        (len(row_sources), len(peer_sources))
    ).reshape(2, -1)
    is_unique_pair = (row_indices < peer_indices) | (row_block != peer_block)
    columns = {
        "source": row_sources.take(row_indices),
        "item": peer_sources.take(peer_indices),
        "value": values,
    }
    return pa.table({"lang": pa.repeat(lang, len(values)), **columns}).filter(
        is_unique_pair
    )


def _pairwise_divergences(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the divergence between each ``source`` and every other (``item``) in its language."""
    (num_replicated_postings,) = groups.agg(total(col("terms") * col("blocks"))).first()
    num_partitions = bucket_count(
        groups.sparkSession, num_replicated_postings, _POSTINGS_PER_TILE
    )

    def group_by_tile(df: DataFrame, shard: Column, *columns: str) -> GroupedData:
        other_block = explode(sequence(lit(0), col("blocks") - 1))
        replicated = df.withColumn("shard", shard).withColumn("facing", other_block)
        block_pair = least("block", "facing"), greatest("block", "facing")
        tiled = replicated.select("lang", *block_pair, "shard", *columns).toDF(
            *_TILE, *columns
        )
        return tiled.repartition(num_partitions, *_TILE).groupBy(*_TILE)

    groups = groups.withColumn("baseline", _smoothed_share(lit(0), "group_total"))
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    tile_groups = group_by_tile(
        groups, all_shards, "group", "source", "block", "vocabulary", "baseline"
    )
    tile_postings = group_by_tile(
        shares, pmod(xxhash64("term"), "shards"), "group", "term", "share"
    )
    schema = "lang STRING, source STRING, item STRING, value BIGINT"
    partial_sums = tile_groups.cogroup(tile_postings).applyInArrow(
        _compute_tile_divergence, schema
    )
    pairs = partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs = stack(lit(2), "source", "item", "item", "source").alias(
        "source", "item"
    )
    return pairs.select("lang", symmetric_pairs, "value")


def _term_divergences(shares: DataFrame) -> DataFrame:
    """Score each term (``item``) that is overrepresented in a ``source`` versus its language."""
    source_share = col("share")
    lang_share = col("lang_share")
    return (
        shares.withColumn(
            "lang_share", _smoothed_share(col("lang_count"), "lang_total")
        )
        .filter(source_share > lang_share)
        .select(
            "lang",
            "source",
            col("term").alias("item"),
            _triangular_discrimination(source_share, lang_share).alias("value"),
        )
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window).alias("rank")
    return df.select("lang", "source", lit(part).alias("part"), "item", "value", rank)


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    top_terms: int = 10,
    language: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return pairwise divergences and the most distinctive terms per ``lang`` and ``source``.

    Where ``part`` is 'pair', ``item`` is another source in the same language and ``value`` is the
    triangular discrimination summed over the vocabulary. Where ``part`` is 'term', the rows are the
    source's ``top_terms`` overrepresented terms, scored against the language-wide share. ``rank``
    orders by descending value, with ties broken by ``item`` in UTF-8 order.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
    vocabulary is the terms in at least ``min_documents`` documents; if empty, all its values are 0.

    A null text, language or source is treated as an empty string, and sources without terms are
    still included. Every row counts as a document, including duplicates, and no ID is required;
    other columns are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    key_cols = [
        coalesce(col(name).cast("string"), lit("")) for name in (language, source)
    ]
    texts = docs.select(*map(make_valid_utf8, key_cols), valid_text_or_empty()).toDF(
        "lang", "source", "text"
    )
    with workspace(docs.sparkSession) as materialize:
        group_keys = texts.select("lang", "source").distinct()
        groups = materialize(
            group_keys.withColumn("group", monotonically_increasing_id())
        )
        texts_with_group = join_lookup(texts, groups, ["lang", "source"]).drop("source")
        counts = materialize(_frequent_term_counts(texts_with_group, min_documents))
        groups = materialize(_with_totals(groups, counts))
        shares = join_lookup(counts.drop("lang"), groups, ["group"])
        shares = shares.withColumn(
            "share", _smoothed_share(col("count"), "group_total")
        )
        distinctive_terms = _rank_values(_term_divergences(shares), "term").filter(
            col("rank") <= top_terms
        )
        return stored(
            _rank_values(_pairwise_divergences(groups, shares), "pair").union(
                distinctive_terms
            )
        )
