"""Test the least-squares packing plan and the lossless round trip through packed sequences."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linkloom.llm.corpus import tokenizer_file
from linkloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from linkloom.llm.packing_plan import fit_repeats, full_combinations, plan_layouts
from linkloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from linkloom.llm.tokenizing import WORD_SEPARATOR
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text
from tests.support import frame

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**12)
)


def total_length(histogram):
    return sum(length * count for length, count in histogram.items())


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([(1, 40), (1, 64), (25, 1001), (51, 2048)]))
def test_plan_assigns_every_chunk_exactly_once(histogram, scale_and_window):
    scale, window = scale_and_window
    histogram, assigned = {
        length * scale: n for length, n in histogram.items()
    }, Counter()
    for layout, repeats in plan_layouts(histogram, window):
        assert repeats > 0 and 0 < total_length(layout) <= window
        assigned.update({length: count * repeats for length, count in layout.items()})
    assert assigned == histogram


@settings(deadline=None)
@given(HISTOGRAMS)
def test_fitted_repeats_satisfy_least_squares_optimality_conditions(histogram):
    demand = np.array([histogram.get(length, 0) for length in range(41)], float)
    combinations = full_combinations(np.flatnonzero(demand), 40)
    repeats = fit_repeats(combinations, demand)
    residual = demand - np.bincount(combinations.ravel(), repeats.repeat(3), 41)
    neg_gradient = (residual[combinations] * (combinations > 0)).sum(1)
    tolerance = 1e-6 * demand.max()
    assert (repeats >= 0).all() and (neg_gradient <= tolerance).all()
    assert (neg_gradient[repeats > 0] >= -tolerance).all()


def test_least_squares_outperforms_greedy_longest_first_packing():
    layouts = plan_layouts({51: 600, 27: 600, 26: 600, 23: 600, 22: 600, 49: 600}, 100)
    assert sum(repeats for _, repeats in layouts) <= 1250
    layouts = plan_layouts({40: 1000, 30: 2000}, 100)
    assert layouts == [(Counter({40: 1, 30: 2}), 1000)]


def min_window_count(lengths, window, loads=()):
    """Return the minimum number of windows needed, using exhaustive bin packing."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:n], load + lengths[0], *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
        if load + lengths[0] <= window
    }
    return min(
        min_window_count(lengths[1:], window, candidate) for candidate in candidates
    )


def test_plans_are_near_optimal():
    rng, extra_windows = random.Random(0), []
    for _ in range(200):
        lengths = sorted(rng.choices(range(4, 30), k=9), reverse=True)
        num_windows = sum(repeats for _, repeats in plan_layouts(Counter(lengths), 40))
        extra_windows.append(num_windows - min_window_count(lengths, 40))
    assert set(extra_windows) <= {0, 1} and sum(extra_windows) <= 20


def test_padding_overhead_is_low_for_typical_lengths():
    rng = random.Random(0)
    histogram = Counter(
        int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(100_000)
    )
    num_windows = sum(repeats for _, repeats in plan_layouts(histogram, 2048))
    assert total_length(histogram) / (num_windows * 2048) > 0.99


@pytest.mark.parametrize(
    "name, by_word", [(WORD_VOCABULARY, True), (BYTE_VOCABULARY, False)]
)
def test_sequences_contain_every_token_exactly_once(spark, name, by_word):
    path, window = tokenizer_file(name), 64
    rows = (
        [(n, make_random_text(n, n % 40)) for n in range(150)]
        + EDGE_CASE_ROWS
        + [(-1, "")] * 200
    )
    rows.append((-2, "It's J̌  ́e<|endoftext|>x　ΟΔΟΣ 12"))
    rows.append((-3, f"2 {WORD_SEPARATOR} 3{WORD_SEPARATOR}"))
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, n, token_ids[n : n + window])
            for n in range(0, len(token_ids), window)
        )
    chunks = chunk_documents(documents(spark, rows), path, 1, window, by_word)
    with_conflicting_cols = chunks.withColumns(
        dict.fromkeys(["piece", "offset", "number"], lit("extra"))
    )
    sequences = assemble_sequences(
        pack_pieces(with_conflicting_cols, window), -1, window
    ).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    actual = Counter()
    for row in sequences:
        end = 0
        for offset, length, doc_id, start in row.pieces:
            assert offset == end
            end += length
            actual[doc_id, start, tuple(row.input_ids[offset:end])] += 1
        assert row.input_ids[end:] == [-1] * (window - end)
    assert actual == expected


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    chunks = chunk_documents(documents(spark, []), tokenizer_file(WORD_VOCABULARY), 1)
    assert pack_pieces(chunks).collect() == []
    assert assemble_sequences(pack_pieces(chunks), pad_id=0).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            frame(spark, [(1, 0, 9)], "doc_id BIGINT, start BIGINT, length BIGINT"), 8
        )
