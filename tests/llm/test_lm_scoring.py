"""Test automaton-based scoring against the recursive definition of an interpolated n-gram model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from linkloom.llm import lm_scoring, ngram_counts
from linkloom.llm.lm_scoring import score_documents
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text, split_words

INTERPOLATION_WEIGHTS = np.random.default_rng(0).uniform(
    0.1, 0.9, (4, lm_scoring.FREQUENCY_CLASSES)
)


def make_markov_text(seed, num_words):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state = random.Random(seed), 0
    return " ".join(
        f"W{(state := (state * 7 + rng.randrange(3)) % 40)}" for _ in range(num_words)
    )


def extract_ngrams(text, order):
    tokens = (" start", *split_words(text, lower=True), " end")
    return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]


def fit_reference_weights(rows, order):
    """Fit interpolation weights by leave-one-out grid search for each order and history frequency class."""
    ngrams = [
        g
        for n, text in rows
        if n is not None and n % 4
        for g in extract_ngrams(text, order)
    ]
    counts = Counter(ngram[n:] for ngram in ngrams for n in range(len(ngram)))
    history_counts = Counter(ngram[:-1] for ngram in counts.elements())
    ratios = defaultdict(list)
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    for ngram in ngrams:
        lower_order_prob = (counts[ngram[-1:]] - 1 + 0.1) / (
            len(ngrams) + 0.1 * (vocab_size + 1)
        )
        for suffix in (ngram[-n:] for n in range(2, len(ngram) + 1)):
            if remaining_count := history_counts[suffix[:-1]] - 1:
                observed_prob = (counts[suffix] - 1) / remaining_count
                log_ratio_bin = round(
                    4 * math.log2(max(observed_prob / lower_order_prob, 2**-40))
                )
                ratios[len(suffix) - 1, remaining_count.bit_length()].append(
                    2 ** (log_ratio_bin / 4)
                )
                lower_order_prob = (lower_order_prob + observed_prob) / 2
    weights = np.full_like(INTERPOLATION_WEIGHTS, 0.01)
    for bucket, bucket_ratios in ratios.items():
        gains = {
            w: np.log(1 - w + w * np.array(bucket_ratios)).sum()
            for w in np.arange(1, 100) / 100
        }
        weights[bucket] = max(gains, key=gains.get)
    return weights


def reference_scores(rows, order, weights=INTERPOLATION_WEIGHTS):
    ngrams = [
        g
        for n, text in rows
        if n is not None and n % 4
        for g in extract_ngrams(text, order)
    ]
    counts = Counter(ngram[n:] for ngram in ngrams for n in range(len(ngram)))
    history_counts = Counter(ngram[:-1] for ngram in counts.elements())
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(ngrams) + 0.1 * (vocab_size + 1))
        history_count = history_counts[ngram[:-1]]
        weight = (
            weights[len(ngram) - 1, history_count.bit_length()] if history_count else 0
        )
        return weight * counts[ngram] / max(history_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    for doc_id, text in rows:
        doc_ngrams = extract_ngrams(text, order)
        num_in_vocab = sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams)
        scores = (
            sum(math.log10(probability(ngram[-n:])) for ngram in doc_ngrams)
            for n in (1, order)
        )
        yield (doc_id or 0, len(doc_ngrams), num_in_vocab, len(ngrams), *scores)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "_fit_trust", lambda *_: INTERPOLATION_WEIGHTS)
    monkeypatch.setattr(ngram_counts, "KEYS_PER_SHARD", 3000)
    rows = (
        [(n, make_markov_text(n, n * 3)) for n in range(90)]
        + EDGE_CASE_ROWS
        + [(96, "w0 new w1 w7 w3")]
    )
    scored = score_documents(documents(spark, rows), expr("doc_id % 4 > 0"), order)
    actual = sorted(map(tuple, scored.drop("held_out").fillna(0).collect()))
    np.testing.assert_allclose(
        actual, sorted(reference_scores(rows, order)), rtol=1e-10
    )


def test_fitted_trigrams_match_brute_force_with_multilevel_exchange(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "KEYS_PER_SHARD", 1000)
    monkeypatch.setattr(ngram_counts, "KEYS_PER_REQUEST", 200)
    rows = [
        (n, f"{make_markov_text(n, n)} {make_random_text(n, 100, 'ab')}")
        for n in range(90)
    ]
    weights = fit_reference_weights(rows, 3)
    scored = score_documents(documents(spark, rows), expr("doc_id % 4 > 0"))
    actual = sorted(map(tuple, scored.drop("held_out").collect()))
    np.testing.assert_allclose(
        actual, sorted(reference_scores(rows, 3, weights)), rtol=1e-10
    )
    assert len(np.unique(weights)) > 5


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    shuffled_text = " ".join(
        random.Random(0).sample(make_markov_text(-1, 200).split(), 200)
    )
    rows = [(n, make_markov_text(n, 200)) for n in range(-1, 60) if n != 1] + [
        (-2, shuffled_text)
    ]
    scored = score_documents(documents(spark, rows), expr("doc_id >= 0"))
    shuffled, original = scored.filter("held_out").orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score
    assert 10 ** (-original.score / original.n_tokens) == pytest.approx(3, rel=0.1)


def test_scores_are_zero_without_training_data(spark):
    scored = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert sorted(scored.collect()) == [
        (1, True, 3, 0, 0, 0, 0),
        (2, True, 1, 0, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(True)).collect() == []
