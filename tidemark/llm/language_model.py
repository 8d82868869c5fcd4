"""Scores documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. The mixture weights depend on a *bucket*, defined by the longest context seen in
training and the log2 magnitude of its count. The weights are fitted by holding the tuning documents
out of the counts and maximising their likelihood with expectation-maximisation (EM). Scoring then
uses the full training counts.
"""

from __future__ import annotations

import json
import logging
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, from_json, lit

from tidemark.llm.corpus import select_texts
from tidemark.llm.ngram_counts import Block, CountedCorpus
from tidemark.llm.stages import Materializer, stored, workspace

log = logging.getLogger(__name__)

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_NUM_MAGNITUDE_BUCKETS = 64

_SCORES_SCHEMA = """
    doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
    base_score DOUBLE, score DOUBLE
"""


def fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: CRC-32 of its id string modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _compute_ngram_estimates(
    block: Block, counts: list[np.ndarray], num_tokens: int, num_docs: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for each n-gram order.

    Every word is followed by a token, so a context's count equals the count of the n-gram ending at
    the previous token.
    """
    context_counts = [np.full(len(block.codes), num_tokens)]
    context_counts += [
        block.previous(lower_order, num_docs) for lower_order in counts[:-1]
    ]
    buckets = np.zeros(len(block.codes), np.int32)
    estimates = []
    for context_len, (count, context_count) in enumerate(zip(counts, context_counts)):
        buckets = np.where(
            context_count > 0,
            context_len * _NUM_MAGNITUDE_BUCKETS + np.frexp(context_count)[1],
            buckets,
        )
        estimates.append(count / np.maximum(context_count, 1))
    return buckets, estimates


def _count_held_out_events(
    corpus: CountedCorpus, materialize: Materializer
) -> DataFrame:
    """Count the tokens in the tuning documents, grouped by bucket and estimates."""
    num_tokens, num_docs = (
        corpus.totals[f"train_{unit}"] - corpus.totals[f"tune_{unit}"]
        for unit in ("tokens", "documents")
    )
    estimate_cols = [f"estimate_{n}" for n in range(1, corpus.order + 1)]

    def count_block_events(block: Block, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _compute_ngram_estimates(
            block, counts, num_tokens, num_docs
        )
        events = pa.table([buckets, *estimates], ["bucket", *estimate_cols])
        grouped = events.group_by(events.column_names, use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "events"}
        )

    schema = ", ".join(
        ["bucket INT", *(f"{name} DOUBLE" for name in estimate_cols), "events BIGINT"]
    )
    block_counts_df = materialize(corpus.map_tuning_blocks(count_block_events, schema))
    return materialize(
        block_counts_df.groupBy("bucket", *estimate_cols).agg(
            F.sum("events").alias("events")
        )
    )


def fit_interpolation_weights(
    held_out_df: DataFrame,
    order: int,
    uniform_prob: float,
    max_passes: int | None,
    tolerance: float,
) -> np.ndarray:
    """Fit per-bucket mixture weights for ``uniform_prob`` and each order's estimate using EM.

    ``held_out_df`` holds the ``events`` count per ``bucket`` and ``estimate_<n>``. Each EM pass
    aggregates it to one row per bucket. Iteration stops when the log-likelihood per event improves
    by less than ``tolerance``; a warning is logged if ``max_passes`` is reached first. Each
    estimate available to a bucket gets a pseudocount of one, so unseen buckets get equal weights
    and no token has zero probability.
    """
    max_orders = -(-np.arange(order * _NUM_MAGNITUDE_BUCKETS) // _NUM_MAGNITUDE_BUCKETS)
    prior = (np.arange(order + 1) <= max_orders[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    prev_log_likelihood = -np.inf
    estimates = [
        lit(uniform_prob),
        *(col(f"estimate_{n}") for n in range(1, order + 1)),
    ]
    for _ in repeat(None) if max_passes is None else range(max_passes):
        weight_lookup = from_json(
            lit(json.dumps(weights.tolist())), "array<array<double>>"
        )
        components = [
            weight_lookup[col("bucket")][n] * estimate
            for n, estimate in enumerate(estimates)
        ]
        mixture_prob, events = sum(components), col("events")
        sum_exprs = [
            events,
            events * F.log(mixture_prob),
            *(events * component / mixture_prob for component in components),
        ]
        bucket_stats = np.array(
            held_out_df.groupBy("bucket").agg(*map(F.sum, sum_exprs)).collect()
        )
        if not len(bucket_stats):
            break
        expected_counts = prior.copy()
        expected_counts[bucket_stats[:, 0].astype(int)] += bucket_stats[:, 3:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        log_likelihood = bucket_stats[:, 2].sum() / bucket_stats[:, 1].sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    else:
        log.warning(
            "The mixture weights have not converged after %d passes.", max_passes
        )
    return weights


def _compute_scores(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    num_tokens = corpus.totals["train_tokens"]
    num_docs = corpus.totals["train_documents"]
    num_outcomes = corpus.vocabulary_size + 1

    def score_block(block: Block, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _compute_ngram_estimates(
            block, counts, num_tokens, num_docs
        )
        mixture_probs = sum(
            weights[buckets, n] * p
            for n, p in enumerate([1 / num_outcomes, *estimates])
        )
        baseline_probs = (counts[0] + BASE_SMOOTHING) / (
            num_tokens + BASE_SMOOTHING * num_outcomes
        )
        doc_starts = block.offsets[:-1]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.member["train"],
                "n_tokens": np.diff(block.offsets),
                "n_known": np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(doc_starts), num_tokens),
                "base_score": np.add.reduceat(np.log10(baseline_probs), doc_starts),
                "score": np.add.reduceat(np.log10(mixture_probs), doc_starts),
            }
        )

    return corpus.map_blocks(score_block, _SCORES_SCHEMA)


def score_documents(
    docs: DataFrame,
    train: Column,
    tune: Column,
    order: int = 3,
    max_passes: int | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Score all documents with an n-gram model trained on the rows where ``train`` is true.

    Interpolation weights are fitted on the training documents where ``tune`` is also true. Each
    text is tokenised into words, with A-Z lower-cased, followed by an end token. Out-of-vocabulary
    tokens all map to one extra vocabulary entry. ``score`` is the log10 probability of the text,
    ``perplexity`` is its per-token perplexity, and ``base_score`` is its log10 probability under an
    additively smoothed unigram model. The result also includes ``held_out`` (not used in training),
    ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (training set size).

    A null or empty text yields only the end token, and a null condition is treated as false. With
    no tuning documents the orders are weighted equally; with no training documents every score is
    0. Duplicate rows are each counted and get the same result; rows with a null ``doc_id`` are
    dropped. Other columns are used only by the two conditions. Texts are never truncated, and empty
    input returns an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    texts_df = select_texts(
        docs, train=train.eqNullSafe(True), tune=(train & tune).eqNullSafe(True)
    )
    with workspace(docs.sparkSession) as materialize:
        corpus = CountedCorpus(texts_df, order, materialize)
        held_out_df = _count_held_out_events(corpus, materialize)
        uniform_prob = 1 / (corpus.vocabulary_size + 1)
        scores_df = _compute_scores(
            corpus,
            fit_interpolation_weights(
                held_out_df, order, uniform_prob, max_passes, tolerance
            ),
        )
        perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
        return stored(scores_df.withColumn("perplexity", perplexity))
