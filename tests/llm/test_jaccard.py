"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkloom.llm import jaccard, overlaps
from linkloom.llm.arrays import lengths_to_offsets
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_random_text,
    split_words,
)
from tests.support import to_multiset


def extract_shingles(text, width):
    words = split_words(text, lower=True)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]


def reference_clusters(rows, width, percent):
    sets = [extract_shingles(text, width) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for i, j in find_similar_pairs(sets, percent):
        for n in (merged := clusters[i] | clusters[j]):
            clusters[n] = merged
    min_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return Counter(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def make_near_duplicates():
    """Generate star and chain clusters of edited copies near the threshold, plus small-vocabulary texts."""
    rng, texts = random.Random(0), []
    for seed, num_copies in enumerate([90, 25, 25, 6, 3, 2, 2]):
        variants = [make_random_text(seed, 70 + 15 * seed).split()]
        for _ in range(num_copies):
            words = list(variants[-1] if seed % 2 else variants[0])
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = rng.choices(
                    "XYZ", k=rng.randrange(2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("aAb", k=rng.randrange(1, 25))) for _ in range(80)]
    return list(zip(rng.sample(range(900), len(texts)), texts))


@pytest.fixture
def small_blocks(monkeypatch, as_if_large):
    monkeypatch.setattr(jaccard, "ROWS_PER_BLOCK", 8)


@pytest.mark.parametrize("speedup", [0, 10**9])
def test_sparse_and_dense_products_count_overlaps(monkeypatch, speedup):
    monkeypatch.setattr(overlaps, "DENSE_SPEEDUP", speedup)
    monkeypatch.setattr(overlaps, "COLUMNS_PER_SLAB", 16)
    a, b = (
        np.random.default_rng(num_rows).random((num_rows, 90)) < 0.1
        for num_rows in (7, 12)
    )
    left, right = (
        overlaps.SparseRows(
            np.arange(len(m)), m.sum(1), m.nonzero()[1], lengths_to_offsets(m.sum(1))
        )
        for m in (a, b)
    )
    assert (overlaps.overlap_counts(left, right) == a.astype(int) @ b.T).all()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_clusters_match_brute_force(spark, small_blocks, width, percent):
    rows = (
        make_near_duplicates()
        + EDGE_CASE_ROWS
        + [(907, LONG_TEXT[50:]), (None, LONG_TEXT), (908, "")]
    )
    clusters = jaccard.similar_groups(documents(spark, rows), width, percent)
    assert to_multiset(clusters) == reference_clusters(rows, width, percent)


def test_similar_pairs_match_brute_force(spark, small_blocks):
    ids, texts = zip(*(rows := make_near_duplicates()))
    sets = [extract_shingles(text, 3) for text in texts]
    edges = find_similar_pairs(sets, 85)
    canonical_ids = [min(n for n, b in zip(ids, sets) if a == b) for a in sets]
    members, pairs = jaccard.similar_pairs(documents(spark, rows), 3, 85)
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (ids[n], len(sets[n]), canonical_ids[n], degrees[n]) for n in range(len(rows))
    ]
    assert to_multiset(members) == Counter(expected)
    assert to_multiset(pairs) == {
        (
            *sorted((canonical_ids[i], canonical_ids[j])),
            len(sets[i] & sets[j]) / len(sets[i] | sets[j]),
        ): 1
        for i, j in edges
        if canonical_ids[i] != canonical_ids[j]
    }


def test_similar_pairs_handles_edge_case_rows(spark):
    text = make_random_text(0, 104)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (4, None),
        (5, " "),
    ]
    members, pairs = jaccard.similar_pairs(documents(spark, rows))
    matched_members = [
        (None, 100, 2, 3),
        (2, 100, 2, 3),
        (2, 100, 2, 3),
        (3, 101, 3, 3),
    ]
    assert to_multiset(members) == Counter(
        [*matched_members, (4, 0, 4, 0), (5, 0, 5, 0)]
    )
    assert to_multiset(pairs) == Counter([(2, 3, 100 / 101)])
    assert [df.count() for df in jaccard.similar_pairs(documents(spark, []))] == [0, 0]


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of tiles in each matrix multiplication."""
    tile_counts = []
    original_multiply = jaccard._multiply

    def spy_multiply(rows, *args, **kwargs):
        tile_counts.append(rows.count())
        return original_multiply(rows, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_multiply", spy_multiply)
    return tile_counts


def test_tile_count_is_bounded_by_block_count_for_near_duplicates_and_templates(
    spark, small_blocks, tiles
):
    words = make_random_text(0, 100).split()
    template = make_random_text(1, 100)
    near_duplicates = [
        " ".join([*words[: n % 100], f"x{n}", *words[n % 100 + 1 :]])
        for n in range(400)
    ]
    # Most of these pages fall just below the similarity threshold with every other page.
    pages = [
        f"{template} {make_random_text(n + 2, (4, 6, 7, 8, 9)[n % 5])}"
        for n in range(400)
    ]
    rows = list(enumerate([*near_duplicates, " ".join(words), *pages]))
    assert to_multiset(
        jaccard.similar_groups(documents(spark, rows), 3, 90)
    ) == reference_clusters(rows, 3, 90)
    assert sum(tiles) <= 101


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (907, LONG_TEXT.upper()[50:]), (908, None)]
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(
        {*EDGE_CASE_ROWS, (908, None)}
    )
    assert jaccard.similar_groups(documents(spark, [])).collect() == []
