"""Test approximate nearest neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from linkloom.llm import neighbours, router
from linkloom.llm.neighbours import build_index, nearest_neighbours, route_queries
from tests.llm.texts import documents

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def make_clustered_vectors(num_rows, num_clusters=16):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, 24))[np.arange(num_rows) % num_clusters]
    return (centres + 0.4 * rng.normal(size=centres.shape)) * rng.uniform(
        0.7, 1.3, (num_rows, 1)
    )


def compute_recall(result, vectors, k):
    """Return recall@k, asserting that each query has k matches, ranked by exact score."""
    matches_by_query = defaultdict(list)
    for row in result.orderBy("query_id", "rank").collect():
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
        matches_by_query[row.query_id].append((-row.score, row.vec_id))
    hits = 0
    for query_id, matches in matches_by_query.items():
        assert matches == sorted(matches) and len(matches) == k
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in matches}
        )
    return hits / (k * len(matches_by_query))


def test_graph_partition_is_balanced_with_low_edge_cut():
    graph = router._build_knn_graph(
        router._normalize_vectors(make_clustered_vectors(1600))
    )
    labels = router.partition_graph(
        graph, np.random.default_rng(0).permutation(1600) % 8, 8
    )
    assert np.bincount(labels).max() <= math.ceil(200 * router.ALLOWED_IMBALANCE)
    assert (labels[graph] == labels[:, None]).mean() > 0.85


def test_splits_oversized_partitions_and_probes_few_per_query(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "VECTORS_PER_TILE", 30)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 100)
    vectors = make_clustered_vectors(3000)
    vectors[2000:] = vectors[5]
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, sample_rows=400, max_part_rows=150)
    queries = df.filter("vec_id % 15 = 0")
    partition_sizes = index.rows.groupBy("part").count()
    assert sorted(row.vec_id for row in index.rows.collect()) == list(range(3000))
    assert len(index.routers) > 1 and partition_sizes.filter("count > 150").count() == 1
    assert (
        route_queries(index, queries, 10, 0.95).count()
        < 200 * partition_sizes.count() / 4
    )
    assert compute_recall(nearest_neighbours(index, queries, 10), vectors, 10) >= 0.9
    assert (
        compute_recall(nearest_neighbours(index, queries, 10, recall=1), vectors, 10)
        == 1
    )


def test_vectors_with_same_direction_share_one_partition(spark):
    vectors = np.outer(2.0 ** np.arange(60), [1, 2, 3])
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, max_part_rows=10)
    assert len(index.routers) == 1
    assert compute_recall(nearest_neighbours(index, df, 3), vectors, 3) == 1


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(0)
    vectors_8d = rng.normal(size=(60, 8))
    vectors_4d = rng.normal(size=(40, 4))
    df = documents(
        spark, list(enumerate(vectors_8d.tolist() + vectors_4d.tolist())), SCHEMA
    )
    result = nearest_neighbours(build_index(df), df.filter("vec_id % 20 = 0"), 20)
    assert {row.query_id for row in result.collect()} == {0, 20, 40, 60, 80}
    shifted_ids = {name: result[name] - 60 for name in ("query_id", "vec_id")}
    assert compute_recall(result.filter("query_id < 60"), vectors_8d, 20) >= 0.9
    assert (
        compute_recall(
            result.filter("query_id >= 60").withColumns(shifted_ids), vectors_4d, 20
        )
        >= 0.9
    )


def test_maintains_recall_with_widely_varying_norms(spark):
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, 1, (3000, 1)
    )
    df = documents(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df)
    queries = df.filter("vec_id % 15 = 0")
    assert compute_recall(nearest_neighbours(index, queries, 10), vectors, 10) >= 0.9
    candidate_pairs = route_queries(index, queries, 10, 0.95).join(
        index.rows.select("part"), "part"
    )
    assert candidate_pairs.count() < 200 * 3000 / 2


def test_handles_edge_case_rows(spark):
    unusable_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -9.0]),
        (3, [2.0, -1.0]),
    ]
    df = documents(
        spark, [*rows, (None, [5.0, 5.0]), *enumerate(unusable_vectors, 10)], SCHEMA
    )
    assert sorted(
        map(tuple, nearest_neighbours(build_index(df), df, 20).collect())
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_matches_without_candidates(spark, rows):
    df = documents(spark, rows, SCHEMA)
    assert nearest_neighbours(build_index(df), df, 5).collect() == []
