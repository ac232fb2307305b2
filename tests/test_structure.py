"""Test components, distances, k-cores, communities and link-set similarity against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import lit

from linkloom.operators import cohesion, components, similarity, topics
from linkloom.plans import skew
from tests import brute_force
from tests.support import to_multiset, collect_by_id, make_edges_df, frame


def make_cycle_edges(vertices):
    return list(pairwise([*vertices, vertices[0]]))


def make_mixed_random_graph():
    """Build a sparse random graph with a hub, chained cycles, disconnected components,
    duplicate edges and self-loops."""
    rng = random.Random(3)
    pairs = [(rng.randrange(-10, 50), rng.randrange(-10, 50)) for _ in range(50)]
    pairs += [(0, n) for n in range(1, 30, 2)] + [(n, 0) for n in range(1, 40, 3)] * 2
    pairs += [
        (1, 100),
        *make_cycle_edges([100, 101, 102]),
        (102, 110),
        *make_cycle_edges([110, 111]),
        (110, 111),
    ]
    return pairs + [
        (200, 200),
        (300, 301),
        *make_cycle_edges([400, 401, 402, 403]),
        (2**62, 400),
    ]


def to_component_rows(component_by_vertex):
    return Counter(
        (vertex, min(members), len(members))
        for vertex, members in component_by_vertex.items()
    )


def test_weak_components_with_a_very_long_path(spark, as_if_large):
    pairs = make_mixed_random_graph() + list(pairwise(range(1000, 1300)))
    expected = to_component_rows(brute_force.weak_components(pairs))
    assert (
        to_multiset(components.weak_components(make_edges_df(spark, pairs))) == expected
    )


def test_strong_components_with_string_ids(spark, as_if_large):
    pairs = [(str(src), str(dst)) for src, dst in make_mixed_random_graph()]
    expected = to_component_rows(brute_force.strong_components(pairs))
    assert (
        to_multiset(components.strong_components(make_edges_df(spark, pairs)))
        == expected
    )


def test_rank_traps_have_internal_edges_and_no_outgoing_edges(spark):
    traps = components.rank_traps(make_edges_df(spark, "AB BA BC BC CD DC DC AE FF"))
    assert to_multiset(traps) == Counter([("C", 2, 3, 2), ("F", 1, 1, 0)])


def test_bow_tie_core_is_first_largest_component_regardless_of_degree(spark):
    pairs = (
        [(9, 9)] * 5
        + make_cycle_edges([5, 6])
        + make_cycle_edges([1, 2])
        + [(9, 1), (2, 3), (4, 3)]
    )
    regions = collect_by_id(components.bow_tie(make_edges_df(spark, pairs)), "region")
    assert regions == brute_force.bow_tie(pairs)
    assert set(regions.values()) == {"core", "in", "out", "tendril", "island"}


def test_topic_distances_across_multiple_batches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(topics, "TOPICS_PER_LOOP", 2)
    pairs = make_mixed_random_graph()
    members = [
        ("a", 1),
        ("a", 4),
        ("a", 4),
        ("a", 999),
        ("b", 301),
        ("c", 400),
        ("d", 999),
    ]
    members_df = frame(
        spark, [*members, (None, 0), ("a", None)], "topic STRING, id BIGINT"
    )
    nearest = {}
    for topic, member in members:
        if member in brute_force.endpoints(pairs):
            for vertex, hops in brute_force.distances(
                brute_force.targets(pairs), member
            ).items():
                nearest[topic, vertex] = min(
                    nearest.get((topic, vertex), (hops, member)), (hops, member)
                )
    expected = Counter((*key, *value) for key, value in nearest.items())
    assert (
        to_multiset(
            topics.compute_topic_distances(make_edges_df(spark, pairs), members_df)
        )
        == expected
    )


@pytest.mark.parametrize("minimum", [2, 9])
def test_k_core_ignores_duplicate_edges_and_may_be_empty(spark, as_if_large, minimum):
    core = cohesion.dense_core(make_edges_df(spark, make_mixed_random_graph()), minimum)
    assert collect_by_id(core, "core_neighbours") == brute_force.k_core(
        make_mixed_random_graph(), minimum
    )


def compute_similar_pairs(link_sets, threshold, min_links):
    return Counter(
        (a, b, overlap, jaccard)
        for a, b in combinations(
            [src for src in link_sets if len(link_sets[src]) >= min_links], 2
        )
        if (overlap := len(link_sets[a] & link_sets[b]))
        >= threshold * len(link_sets[a])
        and (jaccard := overlap / len(link_sets[a] | link_sets[b])) >= threshold
    )


@pytest.mark.parametrize(
    "block, threshold, min_links", [(1000, 0.8, 5), (3, 0.8, 5), (3, 0.3, 1)]
)
def test_similar_link_sets_with_few_distinct_targets(
    spark, monkeypatch, block, threshold, min_links
):
    monkeypatch.setattr(skew, "ROWS_PER_BLOCK", block)
    rng = random.Random(5)
    link_sets = {
        src: set(rng.sample(range(11), rng.randint(1, 10))) for src in range(100, 190)
    }
    link_sets |= {src: set(range(5)) for src in range(200, 210)}
    link_sets |= {
        src: set(rng.sample(range(72), rng.randint(56, 70))) for src in range(300, 330)
    }
    pairs = [
        (src, dst)
        for src in link_sets
        for dst in [*link_sets[src], src, min(link_sets[src])]
    ]
    actual = similarity.similar_link_sets(
        make_edges_df(spark, pairs), threshold, min_links
    )
    assert to_multiset(actual) == compute_similar_pairs(link_sets, threshold, min_links)


def test_similar_link_sets_finds_all_near_duplicates_with_hot_targets(spark):
    rng = random.Random(1)
    random_sets = list(
        dict.fromkeys(frozenset(rng.sample(range(20), 9)) for _ in range(4000))
    )
    near_duplicates = [{0, 1, 2, 6, 8, dst, 15, 16, 19} for dst in (10, 11)] * 49
    link_sets = dict(enumerate(random_sets + near_duplicates, 100))
    edges = make_edges_df(
        spark, [(src, dst) for src in link_sets for dst in link_sets[src]]
    )
    assert to_multiset(similarity.similar_link_sets(edges)) == compute_similar_pairs(
        link_sets, 0.8, 5
    )


def test_similar_link_sets_handles_fingerprint_collisions(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_fingerprint", lambda: lit(0))
    link_sets = {
        100: {*range(9)},
        101: {*range(9)},
        102: {*range(1, 10)},
        103: {*range(1, 10)},
    }
    link_sets[104] = {*range(20, 29)}
    edges = make_edges_df(
        spark, [(src, dst) for src in link_sets for dst in link_sets[src]]
    )
    assert to_multiset(similarity.similar_link_sets(edges)) == compute_similar_pairs(
        link_sets, 0.8, 5
    )
