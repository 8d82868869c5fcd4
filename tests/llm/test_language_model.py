"""Tests that the distributed language model matches a reference and generalises to unseen text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.brute_force import tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, documents
from tests.support import create_df, rows_of
from tidemark.llm.language_model import fit_interpolation_weights, score_documents

NUM_PASSES = 6


def trigrams(text):
    padded = [None, None, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


class ReferenceModel:
    def __init__(self, texts, vocab_size):
        self.uniform = 1 / vocab_size
        self.seen = Counter()
        self.contexts = Counter()
        for trigram in (trigram for text in texts for trigram in trigrams(text)):
            self.seen.update(trigram[start:] for start in range(3))
            self.contexts.update(trigram[start:2] for start in range(3))

    def event(self, trigram):
        """Return the weight bucket and the estimates for each order with an observed context."""
        ngrams = [
            trigram[start:] for start in (2, 1, 0) if self.contexts[trigram[start:2]]
        ]
        estimates = [self.seen[ngram] / self.contexts[ngram[:-1]] for ngram in ngrams]
        bucket = len(ngrams), self.contexts[ngrams[-1][:-1]].bit_length()
        return bucket, np.array([self.uniform, *estimates])


def build_reference_probability_fn(train_texts, retained_texts, tuning_texts):
    vocab_size = len({token for text in train_texts for token in tokenize(text)}) + 1
    retained_model, full_model, weights = (
        ReferenceModel(retained_texts, vocab_size),
        ReferenceModel(train_texts, vocab_size),
        {},
    )

    def apply_weights(bucket, estimates):
        return weights.get(bucket, 1 / len(estimates)) * estimates

    events = [
        retained_model.event(trigram)
        for text in tuning_texts
        for trigram in trigrams(text)
    ]
    for _ in range(NUM_PASSES):
        expected_counts = defaultdict(lambda: 1.0)
        for event in events:
            expected_counts[event[0]] += (
                apply_weights(*event) / apply_weights(*event).sum()
            )
        weights = {
            bucket: counts / counts.sum() for bucket, counts in expected_counts.items()
        }
    return lambda trigram: apply_weights(*full_model.event(trigram)).sum()


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(20), rng.randrange(20)]
    for _ in range(rng.randrange(80)):
        next_id = (word_ids[-1] + 3 * word_ids[-2] + 1) % 20
        word_ids.append(next_id if rng.random() < 0.8 else rng.randrange(24))
    return " ".join(f"W{word_id}" for word_id in word_ids)


TEXTS = [generate_markov_text(seed) for seed in range(300)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def scores(spark):
    docs = create_documents_df(spark, documents(TEXTS), 4)
    fold = col("doc_id") % 5
    scored_df = score_documents(
        docs, fold != 0, fold <= 1, max_passes=NUM_PASSES, tolerance=-1
    )
    return sorted(scored_df.collect())


def test_scores_match_reference_model_and_probabilities_sum_to_one(scores):
    splits = [
        [t for i, t in enumerate(TEXTS) if i % 5 in fold_ids]
        for fold_ids in ({2, 3, 4}, {1})
    ]
    probability = build_reference_probability_fn(sum(splits, []), *splits)
    expected = [
        sum(math.log10(probability(trigram)) for trigram in trigrams(text))
        for text in TEXTS
    ]
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-9)

    vocabulary = {token for text in sum(splits, []) for token in tokenize(text)} | {
        "never seen"
    }
    for context in [
        (None, None),
        (None, "w1"),
        ("w1", "w2"),
        ("new", "w2"),
        ("w2", "new"),
    ]:
        assert sum(
            probability((*context, token)) for token in vocabulary
        ) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_text(scores):
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_recovers_known_mixture_weights(spark):
    # Four-token vocabulary: 20% of samples are uniform, 80% come from a point mass on one token.
    rows = [(3, 1.0, 850_000), (3, 0.0, 150_000)]
    held_out_df = create_df(spark, "bucket INT, estimate_1 DOUBLE, events BIGINT", rows)
    weights = fit_interpolation_weights(
        held_out_df, 1, 0.25, max_passes=20, tolerance=1e-9
    )
    assert weights[3] == pytest.approx([0.2, 0.8], abs=1e-3)
    assert (weights[0].tolist(), weights[4].tolist()) == ([1, 0], [0.5, 0.5])


def test_scores_are_zero_without_training_documents(spark):
    null_flag = lit(None).cast("boolean")
    scored_df = score_documents(
        create_documents_df(spark, documents(["a b", None])),
        null_flag,
        null_flag,
        order=2,
    )
    expected = [(0, True, 3, 0, 0, 0.0, 0.0, 1.0), (1, True, 1, 0, 0, 0.0, 0.0, 1.0)]
    assert rows_of(scored_df) == expected
