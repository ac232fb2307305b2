"""Test quality metrics against a brute-force reference, and the risk bound on unseen documents."""

import math
import random
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from linkloom.llm import quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    sample_rows,
    split_words,
)
from tests.support import to_multiset, frame

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_reference_and_only_base_rules_apply_without_labels(
    spark, data_dir
):
    rows = (
        sample_rows(data_dir)
        + EDGE_CASE_ROWS
        + [(-1, "a " * 9), (-2, "<x>\n \n<x>\n \n<x> \n" * 9)]
    )
    docs_df = documents(spark, [(*row, None) for row in rows], DOCS_SCHEMA)
    result_df = quality.evaluate_quality(docs_df, frame(spark, [], LABELS_SCHEMA))
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    assert to_multiset(result_df.select(columns)) == Counter(
        (n, *reference_text_stats(text)) for n, text in rows
    )
    assert result_df.where("kept <=> base_failed").isEmpty()
    assert (
        quality.evaluate_quality(
            docs_df.limit(0), frame(spark, [(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )


def test_echo_count_only_includes_consecutive_duplicates_within_a_document():
    counts = quality._count_block(pa.array(["a a a b a", "", "a b\nb"]))
    assert counts.field("n_echo_words").to_pylist() == [2, 0, 1]


@pytest.mark.parametrize("failures, trials", [(0, 1), (0, 90), (3, 200), (40, 1000)])
def test_p_values_are_exact(failures, trials):
    terms = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(failures + 1)
    )
    assert quality.binomial_p_value(failures, trials, 0.05) == pytest.approx(sum(terms))


def test_selected_cutoff_rarely_exceeds_risk_bound():
    rng = np.random.default_rng(0)
    grid_indices = np.arange(len(quality.CUTOFF_GRID) + 1)
    probabilities = np.append(
        np.full(len(quality.CUTOFF_GRID), 0.004), 1 - 0.004 * len(quality.CUTOFF_GRID)
    )
    risks = []
    for good_counts in rng.multinomial(500, probabilities, size=400):
        counts = pd.DataFrame(
            {
                "stratum": "",
                "rungs_passed": grid_indices,
                "good": good_counts,
                "bad": 50,
            }
        )
        selected_levels = quality._select_cutoff_level(
            counts, risk=0.05, level=0.05
        ).rung
        risks += [
            0.004 * (quality.CUTOFF_GRID.index(cutoff_level) + 1)
            for cutoff_level in selected_levels
        ]
    assert np.mean(np.array(risks) > 0.05) <= 0.05 and np.mean(risks) > 0.025


def test_cutoffs_are_calibrated_per_stratum(spark, as_if_large):
    rng = random.Random(0)
    rows = []
    labels = [(None, 1), (0, None), (5, 1), (7, 1)]
    symbol_rates = {"prose": (0.3, 0.0), None: (0.95, 0.3), "rare": (0.9, 0.0)}
    for doc_id in range(3000):
        lang = "rare" if doc_id >= 2960 else ("prose", None)[doc_id % 2]
        is_good = doc_id % 5 > 0
        symbol_rate = symbol_rates[lang][is_good]
        words = [
            word + "##" * (rng.random() < symbol_rate)
            for word in make_random_text(doc_id, 80).split()
        ]
        rows.append((doc_id, " ".join(words), lang))
        labels += [(doc_id, int(is_good))] * (doc_id % 3 > 0)
    result_df = quality.evaluate_quality(
        documents(spark, rows, DOCS_SCHEMA), frame(spark, labels, LABELS_SCHEMA)
    )
    unseen = result_df.where("doc_id % 3 = 0").toPandas()
    pass_rates = unseen.groupby(["stratum", unseen.doc_id % 5 > 0]).kept.mean()
    assert min(pass_rates["prose", True], pass_rates["", True]) >= 0.95
    assert max(pass_rates["prose", False], pass_rates["", False]) <= 0.05
    assert pass_rates["rare", False] == 1
    assert set(unseen[unseen.certified].stratum) == {"prose", ""}


def rule_scores_per_mille(row):
    ratios = {
        "symbols": (row.n_symbols, row.word_chars),
        "repeated_lines": (row.n_dup_lines, row.n_lines),
        "repeated_words": (row.n_repeat_words, row.n_words),
        "echoes": (row.n_echo_words, row.n_words),
        "upper_case": (row.n_upper_words, row.n_words),
        "letterless": (row.n_letterless_words, row.n_words),
        "long_words": (row.word_chars - row.n_words, row.word_chars),
        "short_words": (row.n_words, row.word_chars),
    }
    return np.array(
        [1000 * ratios[rule][0] // ratios[rule][1] for rule in quality.RULES]
    )


def best_certified_cutoffs(rows, level):
    """Return the best certified cutoffs from an exhaustive grid search on the holdout set."""
    tuning_scores = np.array(
        [rule_scores_per_mille(row) for row in rows if row.tuning and row.quality]
    )
    holdout = [row for row in rows if not row.tuning]
    trials = sum(row.quality for row in holdout)
    errors = {}
    for cutoff_level in quality.CUTOFF_GRID:
        cutoffs = tuning_scores.mean(axis=0) + cutoff_level * tuning_scores.std(
            axis=0
        ).clip(quality.MIN_SPREAD)
        rejected = Counter(
            row.quality
            for row in holdout
            if (rule_scores_per_mille(row) > cutoffs).any()
        )
        terms = (
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k) for k in range(trials)
        )
        if sum(islice(terms, rejected[1] + 1)) <= level:
            errors[tuple(cutoffs)] = rejected[1] - rejected[0]
    best = [
        cutoffs for cutoffs, count in errors.items() if count == min(errors.values())
    ]
    return best[len(best) // 2]


def test_cutoffs_and_filter_results_match_exhaustive_grid_search(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(2000):
        symbol_rate = rng.expovariate(20 if doc_id % 5 else 3) + doc_id % 2 / 10
        words = [
            word + "#" * (rng.random() < symbol_rate)
            for word in make_random_text(doc_id, 60).split()
        ]
        rows.append((doc_id, " ".join(words), "ab"[doc_id % 2]))
    metrics_df = quality.measure_quality(
        documents(spark, rows, DOCS_SCHEMA)
    ).selectExpr(
        "*",
        "int(doc_id % 5 > 0) AS quality",
        "pmod(xxhash64(doc_id), 100) < 30 AS tuning",
    )
    cutoffs_df = quality.calibrate_cutoffs(
        metrics_df.drop("quality", "tuning"), metrics_df
    )
    results = quality.apply_cutoffs(metrics_df, cutoffs_df).collect()
    for lang, actual in zip("ab", cutoffs_df.orderBy("stratum").collect(), strict=True):
        lang_rows = [row for row in results if row.stratum == lang]
        expected = best_certified_cutoffs(lang_rows, level=0.05 / 2)
        assert tuple(actual.cutoffs) == pytest.approx(expected)
        assert [row.kept for row in lang_rows] == [
            (rule_scores_per_mille(row) <= expected).all() for row in lang_rows
        ]
        assert 50 < sum(not row.kept for row in lang_rows) < 300


def test_cutoff_is_inclusive_and_existing_cutoffs_column_is_preserved(spark):
    rows = [
        (n, "#" * n + " ".join(f"w{k:03}" for k in range(25))[n:], "en") for n in (2, 3)
    ]
    metrics_df = quality.measure_quality(
        documents(spark, rows, DOCS_SCHEMA)
    ).selectExpr("*", "7 AS cutoffs")
    cutoff_fields = ", ".join(
        f"{20 if rule == 'symbols' else 1000}D AS {rule}" for rule in quality.RULES
    )
    cutoffs_df = spark.sql(
        f"SELECT 'en' AS stratum, struct({cutoff_fields}) AS cutoffs"
    )
    result_df = quality.apply_cutoffs(metrics_df, cutoffs_df).select(
        "doc_id", "broken_rules", "cutoffs"
    )
    assert to_multiset(result_df) == Counter([(2, "", 7), (3, "symbols", 7)])
