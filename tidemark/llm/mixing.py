"""Mixes sources to target weights using capped water-filling and seeded resampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemark.functions.columns import total
from tidemark.llm.corpus import (
    WORD_PATTERN,
    drop_null_doc_ids,
    unique_column_name,
    text_hash,
    select_texts,
    valid_text_or_empty,
    join_document_details,
)
from tidemark.llm.stages import join_lookup, stored, workspace
from tidemark.operators.ordered import ranked

# Approximate size of the hash buckets within which a source's fractional epoch is sampled.
_DOCUMENTS_PER_BUCKET = 1024


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` in round-robin order.

    Sources are sorted by code point, with nulls last.
    """
    sources_df = (
        drop_null_doc_ids(docs).select("source").distinct().withColumn("corpus", lit(0))
    )
    ranked_df = ranked(stored(sources_df), ["corpus"], [asc_nulls_last("source")], {})
    weights = lit([float(weight) for weight in weight_cycle])
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked_df.select("source", weights[weight_index].alias("weight"))


def allocate_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column with each source's share of ``budget`` by ``weight``, up to its cap.

    The cap is ``max_epochs`` times ``source_size``. The excess from capped sources is iteratively
    redistributed to the others by weight until no source exceeds its cap. If every source is
    capped, the remaining budget is left unallocated.
    """
    cap = float(max_epochs) * col("source_size")
    weight = col("weight")
    water_level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * water_level > cap
        num_capped, capped_total, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(weight * water_level, cap))
        water_level = max(water_level, (budget - capped_total) / uncapped_weight)
        prev_num_capped = num_capped


def _sample_bucket(
    bucket_docs: Column, words_to_take: Column, words_to_skip: Column
) -> Column:
    """Return a boolean mask that samples about ``words_to_take`` words from a bucket.

    ``bucket_docs`` must be sorted longest first. Each document is selected with probability equal
    to the fraction of the remaining words still needed. A document that exceeds the remaining take
    or skip quota is assigned to the larger of the two. The short documents at the end then offset
    the sampling error from the long ones.
    """

    def make_state(to_take: Column, to_skip: Column, mask: Column) -> Column:
        return struct(
            to_take.alias("to_take"), to_skip.alias("to_leave"), mask.alias("drawn")
        )

    def update_state(acc: Column, doc: Column) -> Column:
        to_take = acc["to_take"]
        to_skip = acc["to_leave"]
        word_count = doc["words"]
        is_sampled = doc["luck"] * (to_take + to_skip) < to_take
        is_selected = when(word_count <= least(to_take, to_skip), is_sampled).otherwise(
            to_take > to_skip
        )
        return make_state(
            to_take - when(is_selected, word_count).otherwise(0),
            to_skip - when(is_selected, 0).otherwise(word_count),
            concat(acc["drawn"], array(is_selected)),
        )

    initial_state = make_state(
        words_to_take, words_to_skip, array().cast("array<boolean>")
    )
    return aggregate(bucket_docs, initial_state, update_state)["drawn"]


def _text_and_source_hash() -> Column:
    return xxhash64(text_hash(), "source")


def _add_copy_counts(
    doc_sizes_df: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Add ``copies``: the source's full epochs, plus one if sampled for its fractional epoch."""
    num_buckets = ceil(col("documents") / _DOCUMENTS_PER_BUCKET)
    random_value = shiftrightunsigned(
        xxhash64("doc_id", lit(seed), lit("luck")), 11
    ) / float(2**53)
    doc_cols = ["doc_id", "text_hash", "size", "rows"]
    # The random value is the last struct field because sorting by it would bias the sample.
    word_count = col("size") * col("rows")
    doc_struct = struct(
        word_count.alias("words"), *doc_cols, random_value.alias("luck")
    )
    source_cols = ["source", "source_size", "target"]
    buckets_df = (
        join_lookup(doc_sizes_df, targets, ["source"])
        .groupBy(
            *source_cols, pmod(xxhash64("doc_id", lit(seed)), num_buckets).alias("lot")
        )
        .agg(
            sort_array(collect_list(doc_struct), asc=False).alias("members"),
            F.sum(doc_struct["words"]).alias("words"),
        )
    )
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    words_to_take = (epochs - floor(epochs)) * col("words")
    sample_mask = _sample_bucket(
        col("members"), words_to_take, col("words") - words_to_take
    )
    copies = floor(epochs) + col("drawn").cast("long")
    return buckets_df.select(
        *source_cols, inline(arrays_zip("members", sample_mask.alias("drawn")))
    ).select(
        *(f"members.{name}" for name in doc_cols), *source_cols, copies.alias("copies")
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Build the mix plan, collapsing duplicate rows into one with their count in ``rows``."""
    if max_epochs < 0 or (budget or 0) < 0:
        raise ValueError("Neither the budget nor the number of epochs may be negative.")
    row_sizes_df = select_texts(
        docs,
        text_hash=_text_and_source_hash(),
        source=col("source"),
        size=regexp_count(valid_text_or_empty(), lit(WORD_PATTERN)).cast("long"),
    )
    is_valid_weight = (col("weight") > 0) & (col("weight") < float("inf"))
    valid_weights_df = weights.filter(is_valid_weight).select(
        "source", col("weight").cast("double")
    )
    with workspace(docs.sparkSession) as materialize:
        grouped = row_sizes_df.groupBy("doc_id", "text_hash", "source", "size")
        doc_sizes_df = materialize(grouped.agg(count("*").alias("rows")))
        sources_df = materialize(
            doc_sizes_df.unionByName(valid_weights_df, allowMissingColumns=True)
            .groupBy("source")
            .agg(
                total(col("size") * col("rows")).alias("source_size"),
                count("doc_id").alias("documents"),
                total("weight").alias("weight"),
            )
        )
        if budget is None:
            budget = sources_df.agg(total("source_size")).first()[0]
        return stored(
            _add_copy_counts(
                doc_sizes_df,
                allocate_source_targets(sources_df, budget, max_epochs),
                seed,
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a mix of ``budget`` words.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight get zero copies.
    The budget defaults to the corpus size. Each result row has the document's ``size`` in words,
    its source's ``source_size`` and ``target`` (see :func:`allocate_source_targets`), and the
    number of words ``taken``. Documents are never split, and copy counts within a source differ by
    at most one. The plan is deterministic for a given seed, regardless of partitioning.

    A null source is treated as a regular source. A null or empty text has size 0. The seed
    determines which of several equal-sized documents are sampled. Duplicate rows are each counted
    and get the same number of copies; rows with a null ``doc_id`` are dropped, and other columns
    are ignored. Texts are never truncated, and empty input returns an empty result.
    """
    plan_df = _build_mix_plan(docs, weights, budget, max_epochs, seed)
    exploded_df = plan_df.select("*", explode(sequence(lit(1), "rows")))
    words_taken = (col("size") * col("copies")).alias("taken")
    return exploded_df.select(
        "doc_id", "size", "source_size", "target", words_taken, "source", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row by its copy count from :func:`plan_mix`, leaving all columns unchanged."""
    plan_df = _build_mix_plan(docs, weights, budget, max_epochs, seed).filter(
        col("copies") > 0
    )
    epoch_col = unique_column_name(docs, "epoch")
    return join_document_details(
        docs,
        plan_df.select("doc_id", "text_hash", "copies"),
        lambda details: {epoch_col: explode(sequence(lit(1), details["copies"]))},
        digest=_text_and_source_hash(),
        how="inner",
    ).drop(epoch_col)
