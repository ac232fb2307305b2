"""Test Viterbi decoding against brute force, and language identification on synthetic languages."""

import math
import random
from collections import Counter
from itertools import groupby, pairwise, product

import numpy as np
import pytest

from linkloom.llm import language
from linkloom.llm.arrays import lengths_to_offsets
from linkloom.llm.language import identify_languages, learn_languages, viterbi
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text

SCHEMA = "text STRING, lang STRING"
ALPHABETS = {"aa": "abcdefghé", "bb": "ghijklmnoü", "ru": "абвгдеж"}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (make_random_text(n, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(20)
    ]
    edge_cases = [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    return learn_languages(documents(spark, rows + edge_cases, SCHEMA))


def predict_languages(spark, profiles, texts):
    result = identify_languages(documents(spark, list(enumerate(texts))), profiles)
    return [row.language for row in result.orderBy("doc_id").collect()]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = rng.normal(size=(offsets[-1], 3))
    labels = viterbi(scores, offsets, 0.8)
    for start, stop in pairwise(offsets):
        path_scores = {
            path: sum(scores[start + n, label] for n, label in enumerate(path))
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert tuple(labels[start:stop]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("scale", [0, 0.01, 1])
def test_chunked_viterbi_matches_sequential_decoding(monkeypatch, scale):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(np.array([0, 900, 1, 7, 0, 300]))
    scores = (scale * rng.normal(size=(offsets[-1], 3))).astype(np.float32)
    scores[[0, 500], [1, 2]] = 2
    monkeypatch.setattr(language, "WORDS_PER_LANE", 10_000)
    expected = viterbi(scores, offsets, 1.5)
    monkeypatch.setattr(language, "WORDS_PER_LANE", 7)
    assert viterbi(scores, offsets, 1.5).tolist() == expected.tolist()


def test_labels_spans_and_scores_match_brute_force(spark, monkeypatch):
    # Use enough buckets to avoid hash collisions, since the reference below counts n-grams exactly.
    monkeypatch.setattr(language, "BUCKET_BITS", 21)
    monkeypatch.setattr(language, "BUCKETS", 1 << 21)
    alphabets = {"aa": "aabc", "bb": "bccd", "ru": "бв"}
    rng = random.Random(0)
    training_texts = {
        lang: make_random_text(1, 300, alphabet) for lang, alphabet in alphabets.items()
    }

    def extract_ngrams(word):
        padded = f" {word}  "
        for n in range(1, len(word) + 1):
            yield from (
                padded[n],
                *(padded[n - 1 : n + end_offset] for end_offset in (1, 2, 3)),
            )

    def log_likelihood(word, lang):
        counts = Counter(
            ngram
            for token in training_texts[lang].split()
            for ngram in extract_ngrams(token)
        )
        return sum(
            math.log(0.98 * counts[g] / counts.total() + 0.02 / 2**21)
            for g in extract_ngrams(word)
        )

    def score_word(word):
        same_script_langs = [
            lang for lang in alphabets if alphabets[lang].isascii() == word.isascii()
        ]
        raw_scores = {
            lang: log_likelihood(word, lang) / 4 for lang in same_script_langs
        }
        clipped = {
            lang: max(score - max(raw_scores.values()), -8)
            for lang, score in raw_scores.items()
        }
        return dict.fromkeys(alphabets, -math.inf) | clipped

    alphabet_samples = [
        rng.choices([*alphabets.values(), "bc"], k=6) for _ in range(30)
    ]
    texts = [
        " ".join(make_random_text(rng.random(), 1, alphabet) for alphabet in sample)
        for sample in alphabet_samples
    ]
    trained_profiles = learn_languages(
        documents(spark, [row[::-1] for row in training_texts.items()], SCHEMA)
    )
    result = identify_languages(
        documents(spark, list(enumerate(texts))), trained_profiles, math.pi
    )
    for row in result.collect():
        words = row.text.split()
        scores = list(map(score_word, words))
        best_path = max(
            product(alphabets, repeat=6),
            key=lambda path: sum(map(dict.get, scores, path))
            - math.pi * len(list(groupby(path))),
        )
        runs = groupby(zip(best_path, words), lambda pair: pair[0])
        spans = [(lang, " ".join(word for _, word in run)) for lang, run in runs]
        char_counts = {
            lang: sum(len(w) for label, w in zip(best_path, words) if label == lang)
            for lang in alphabets
        }
        top_lang = max(char_counts, key=char_counts.get)
        top_lang_scores = [
            score for lang, score in zip(best_path, scores) if lang == top_lang
        ]
        likelihoods = {
            lang: math.exp(sum(score[lang] for score in top_lang_scores))
            for lang in alphabets
        }
        score = (
            likelihoods[top_lang]
            / sum(likelihoods.values())
            * char_counts[top_lang]
            / sum(char_counts.values())
        )
        assert row.language[:2] == (top_lang, pytest.approx(score, rel=1e-4))
        assert [
            (s.lang, row.text[s.start : s.end]) for s in row.language.spans
        ] == spans


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(
    spark, profiles, monkeypatch
):
    tied_results = predict_languages(spark, profiles, ["абвгд abcde", "abcde абвгд"])
    assert [result.lang for result in tied_results] == ["aa", "aa"]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="languages"):
        learn_languages(documents(spark, [("a", "aa"), ("b", "bb")], SCHEMA))


def test_mixed_text_is_split_into_spans(spark, profiles):
    segments = [
        (lang, make_random_text(77, n, ALPHABETS[lang]))
        for lang, n in [("bb", 9), ("aa", 40), ("ru", 1)]
    ]
    segments.append(("und", "ελληνικά"))
    text = "1. \N{GRINNING FACE} " + " 42\n".join(segment for _, segment in segments)
    noisy_text = f"{segments[1][1]} kim {segments[1][1]}"
    mixed, monolingual = predict_languages(spark, profiles, [text, noisy_text])
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed.spans
    ] == segments
    assert mixed.lang == "aa" and 0.7 < mixed.score < 0.85
    assert monolingual == ("aa", pytest.approx(1), [("aa", 0, len(noisy_text))])


def test_handles_edge_case_rows(spark, profiles):
    assert profiles.languages == list(ALPHABETS)
    texts = [text for _, text in EDGE_CASE_ROWS] + ["12 + 3 ́", "漢字"]
    results = predict_languages(spark, profiles, texts)
    for text, result in zip(texts, results, strict=True):
        assert (result.lang in ALPHABETS) == any(map(str.isalpha, text or ""))
        assert 0 <= result.score <= 1
    assert results[0] == ("und", 0, []) and results[-1].score == 0


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = learn_languages(documents(spark, [], SCHEMA))
    assert [
        result[:2] for result in predict_languages(spark, empty_profiles, ["abc", None])
    ] == [("und", 0)] * 2
    assert predict_languages(spark, empty_profiles, []) == []
