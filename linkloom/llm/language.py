"""Span-level language identification.

Each word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding then labels every word in the text, with a penalty for each language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from linkloom.llm.arrays import (
    as_lists,
    as_numpy,
    as_structs,
    lengths_to_offsets,
    row_indices,
    row_sums,
    run_starts,
    unpack,
)
from linkloom.llm.corpus import repartition_if_small, text_or_empty
from linkloom.llm.words import (
    BLOCK_BYTES,
    Words,
    extend_hashes,
    split_words,
    text_blocks,
)

UNDETERMINED = "und"
# Unicode ranges by script. Letters outside these ranges share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = len(SCRIPT_RANGES) + 1
MIN_SCRIPT_SHARE = 0.02
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
UNSEEN_SHARE = 0.02
# Caps a word's evidence against a language, so a single name or loanword cannot start a span.
MAX_WORD_EVIDENCE = 8.0
# Limits the broadcast model to 64 MB.
MAX_LANGUAGES = 256
LANGUAGES_PER_FULL_BLOCK = 8
WORDS_PER_LANE = 500
RESULT_TYPE = "lang STRING, score DOUBLE, spans ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>"


class LanguageProfiles(NamedTuple):
    """Script usage flags and hashed n-gram log-probabilities, with one column per language."""

    languages: list[str]
    uses_script: np.ndarray
    weights: np.ndarray


class _Letters(NamedTuple):
    """The script and surrounding n-grams of each letter in a vocabulary, grouped by word."""

    offsets: np.ndarray
    scripts: np.ndarray
    grams: list[np.ndarray]


def learn_languages(examples: DataFrame) -> LanguageProfiles:
    """Train script and n-gram profiles on the full `text` of every row with a non-null `lang`.

    Duplicate rows are counted each time, and languages whose examples have no letters are skipped.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    labelled = examples.filter("lang IS NOT NULL").select(
        "lang", text_or_empty().alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"cannot learn more than {MAX_LANGUAGES} languages")
    partial_counts = repartition_if_small(labelled).mapInArrow(
        _count_features, "lang STRING, feature INT, n DOUBLE"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist())
    lang_idx = as_numpy(pc.index_in(totals["lang"], pa.array(languages, pa.string())))
    counts = np.zeros((BUCKETS + SCRIPTS, len(languages)))
    counts[as_numpy(totals["feature"]), lang_idx] = as_numpy(totals["n"])
    ngram_freqs, script_freqs = (
        part / part.sum(axis=0) for part in np.split(counts, [BUCKETS])
    )
    weights = np.log((1 - UNSEEN_SHARE) * ngram_freqs + UNSEEN_SHARE / BUCKETS)
    return LanguageProfiles(
        languages, script_freqs >= MIN_SCRIPT_SHARE, weights.astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 10.0
) -> DataFrame:
    """Add a `language` struct of `lang`, `score` and `spans`, based only on each row's full `text`.

    `spans` labels runs of words using end-exclusive code point offsets. Words in a script that no
    trained language uses are labelled `und`. `lang` is the trained language with the most letters,
    with ties broken alphabetically. `score` is that language's share of all letters multiplied by
    its probability over the words assigned to it. The result is `und` with score 0 if the text is
    null or has no letters, or if `profiles` contains no languages.

    All rows, including duplicates, and all other columns are preserved. An existing `language`
    column is overwritten. Empty input returns an empty DataFrame.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(tuple(profiles))
    block_bytes = BLOCK_BYTES // (
        1 + len(profiles.languages) // LANGUAGES_PER_FULL_BLOCK
    )

    @arrow_udf(RESULT_TYPE)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_blocks(batches, block_bytes):
            yield _identify_block(
                texts, LanguageProfiles(*profiles_bc.value), switch_penalty
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when the result is filtered.
    return docs.withColumn("language", identify.asNondeterministic()(text_or_empty()))


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's label on the best path, given a word-by-label score matrix."""

    def forward_step(idx: np.ndarray, prev_state: np.ndarray) -> np.ndarray:
        state = np.maximum(prev_state, -switch_penalty) + scores[idx]
        return state - state.max(axis=1, keepdims=True)

    path_scores = _scan(
        scores - scores.max(axis=1, keepdims=True), offsets, forward_step
    )[::-1]
    best_labels = path_scores.argmax(axis=1)
    keeps_label = path_scores >= -switch_penalty

    def backtrack_step(idx: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        return np.where(keeps_label[idx, next_labels], next_labels, best_labels[idx])

    return _scan(best_labels.copy(), len(scores) - offsets, backtrack_step)[::-1]


def _scan(states: np.ndarray, offsets: np.ndarray, step_fn: Callable) -> np.ndarray:
    """Set `states[i] = step_fn(i, states[i - 1])` for every word except the first of each text.

    Words are split into lanes that advance in lockstep, avoiding one iteration per word on long
    texts. Each lane is first computed as if it started a text. A second pass propagates corrections
    from lane boundaries until states stop changing, so the result exactly matches a sequential scan.
    """
    is_text_start = np.zeros(len(states) + 1, bool)
    is_text_start[offsets] = True
    is_lane_start = is_text_start | (
        np.arange(len(is_text_start)) % WORDS_PER_LANE == 0
    )
    idx = np.flatnonzero(is_lane_start[:-1]) + 1
    while len(idx := idx[~is_lane_start[idx]]):
        states[idx] = step_fn(idx, states[idx - 1])
        idx += 1
    idx = np.flatnonzero(is_lane_start)
    while len(idx := idx[~is_text_start[idx]]):
        old_states, states[idx] = states[idx], step_fn(idx, states[idx - 1])
        idx = idx[(states[idx] != old_states).reshape(len(idx), -1).any(axis=1)] + 1
    return states


def _script_of(code_point: int) -> int:
    """Return the script index of a letter or combining mark, or -1 for any other character."""
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return -1
    scripts = enumerate(SCRIPT_RANGES.values())
    return next(
        (
            i
            for i, ranges in scripts
            if any(lo <= code_point <= hi for lo, hi in ranges)
        ),
        SCRIPTS - 1,
    )


def _extract_letters(vocabulary: pa.Array) -> _Letters:
    lowercased = pc.utf8_lower(vocabulary)
    # Combining marks count as part of a word, but only if it contains at least one letter.
    words = pc.if_else(pc.match_substring_regex(lowercased, r"\pL"), lowercased, "")
    code_points = np.frombuffer(
        f" {' '.join(as_numpy(words))}  ".encode("utf-32-le"), np.uint32
    )
    script_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(script_lookup)
    script_lookup[unique_code_points] = [
        _script_of(cp) for cp in unique_code_points.tolist()
    ]
    scripts = script_lookup[code_points]
    idx = np.flatnonzero(scripts >= 0)
    letters = np.where(scripts >= 0, code_points, 0).astype(np.uint64)
    lookahead = np.where(letters[idx + 1] > 0, letters[idx + 2], 0)
    hashes, ngrams = np.ones(len(idx), np.uint64), []
    for chars in (letters[idx], letters[idx - 1], letters[idx + 1], lookahead):
        hashes = extend_hashes(hashes, chars)
        ngrams.append((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    word_starts = lengths_to_offsets(as_numpy(pc.utf8_length(words)) + 1)
    return _Letters(np.searchsorted(idx, word_starts), scripts[idx], ngrams)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(BUCKETS + SCRIPTS))
    for block in text_blocks(batches):
        for lang in block["lang"].unique().to_pylist():
            words = split_words(block["text"].filter(pc.equal(block["lang"], lang)))
            letters = _extract_letters(words.vocabulary)
            weights = np.repeat(
                np.bincount(words.codes).astype(float), np.diff(letters.offsets)
            )
            for features in (*letters.grams, BUCKETS + letters.scripts):
                counts[lang] += np.bincount(features, weights, BUCKETS + SCRIPTS)
    for lang, totals in counts.items():
        feature_ids = np.flatnonzero(totals).astype(np.int32)
        langs = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "n": totals[feature_ids]}
        )


def _score_words(
    letters: _Letters, profiles: LanguageProfiles
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's language scores and whether any language uses its main script."""
    n_words = len(letters.offsets) - 1
    if not profiles.languages:
        return np.zeros((n_words, 1), np.float32), np.zeros(n_words, bool)
    bins = row_indices(letters.offsets) * SCRIPTS + letters.scripts
    main_script = (
        np.bincount(bins, minlength=n_words * SCRIPTS)
        .reshape(n_words, SCRIPTS)
        .argmax(1)
    )
    is_candidate = profiles.uses_script[main_script]
    letter_scores = sum(
        profiles.weights.take(ngrams, axis=0) for ngrams in letters.grams
    )
    scores = row_sums(letter_scores, letters.offsets) / len(letters.grams)
    best_scores = np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE), -np.inf
    )
    is_known = is_candidate.any(axis=1)
    scores[~is_known] = 0
    return scores.astype(np.float32), is_known


def _identify_block(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.Array:
    words = split_words(texts)
    letters = _extract_letters(words.vocabulary)
    scores, is_known = _score_words(letters, profiles)
    lengths = np.diff(letters.offsets)
    scorable_idx = np.flatnonzero(lengths[words.codes])
    codes = words.codes[scorable_idx]
    offsets = np.searchsorted(scorable_idx, words.offsets)
    scores = scores.take(codes, axis=0)
    is_known = is_known[codes]
    lengths = lengths[codes]
    labels = viterbi(scores, offsets, penalty)
    text_idx = row_indices(offsets)
    n_langs = scores.shape[1]

    letter_counts = np.bincount(
        text_idx * n_langs + labels, lengths * is_known, len(texts) * n_langs
    )
    letter_counts = letter_counts.reshape(len(texts), n_langs)
    top_lang = letter_counts.argmax(axis=1)
    total_letters = row_sums(lengths, offsets)
    top_lang_words = np.flatnonzero(labels == top_lang[text_idx])
    log_scores = row_sums(
        scores.take(top_lang_words, axis=0), np.searchsorted(top_lang_words, offsets)
    )
    likelihoods = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), top_lang] / likelihoods.sum(axis=1)

    names = pa.array([*profiles.languages, UNDETERMINED])
    und_label = len(profiles.languages)
    labelled_words = Words(
        words.vocabulary, codes, offsets, words.byte_starts[scorable_idx]
    )
    return as_structs(
        lang=names.take(np.where(total_letters > 0, top_lang, und_label)),
        score=confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        spans=_build_spans(
            texts, labelled_words, np.where(is_known, labels, und_label), names
        ),
    )


def _build_spans(
    texts: pa.Array, words: Words, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    data, text_offsets = unpack(texts, np.uint8)
    continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
    text_idx = row_indices(words.offsets)
    first = np.flatnonzero(run_starts(labels) | run_starts(text_idx))
    last = np.append(first, len(labels))[1:] - 1

    def get_char_offset(word_idx: np.ndarray) -> np.ndarray:
        byte_offsets = np.stack(
            [text_offsets[text_idx[word_idx]], words.byte_starts[word_idx]]
        )
        return np.diff(
            byte_offsets - np.searchsorted(continuation_idx, byte_offsets), axis=0
        )[0]

    last_lengths = as_numpy(pc.utf8_length(words.vocabulary.take(words.codes[last])))
    spans = as_structs(
        lang=names.take(labels[first]),
        start=get_char_offset(first),
        end=get_char_offset(last) + last_lengths,
    )
    return as_lists(spans, np.searchsorted(first, words.offsets))
