"""Tests for fixed-point loops on long paths: correctness, iteration count and edges scanned."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from linkloom.operators import cohesion, components, pruning, topics
from linkloom.plans import contraction
from tests import brute_force
from tests.support import (
    to_multiset,
    collect_by_id,
    read_crawl_pairs,
    make_edges_df,
    frame,
)


@pytest.fixture
def levels(monkeypatch):
    """Return a list that records one entry per graph contraction level."""
    calls, original_bypass = [], contraction._bypass
    monkeypatch.setattr(
        contraction, "_bypass", lambda *args: calls.append(1) or original_bypass(*args)
    )
    return calls


def make_banded_graph(length, offsets):
    """Return edges from each vertex to the vertices at the given offsets."""
    return [
        (n, n + offset)
        for n in range(length)
        for offset in offsets
        if 0 <= n + offset < length
    ]


def count_removal_rounds(pairs):
    current_edges = pairs
    removal_rounds = {}
    current_round = 1
    while len(remaining_edges := brute_force.prune(current_edges, 1)) < len(
        current_edges
    ):
        removed_vertices = set(brute_force.endpoints(current_edges)) - set(
            brute_force.endpoints(remaining_edges)
        )
        removal_rounds |= dict.fromkeys(removed_vertices, current_round)
        current_edges = remaining_edges
        current_round = current_round + 1
    return removal_rounds


def assert_distances(spark, pairs, members):
    nearest = {}
    for topic, member in members:
        for vertex, hops in brute_force.distances(
            brute_force.targets(pairs), member
        ).items():
            nearest[topic, vertex] = min(
                nearest.get((topic, vertex), (hops, member)), (hops, member)
            )
    members_df = frame(spark, members, "topic STRING, id BIGINT")
    distances_df = topics.compute_topic_distances(
        make_edges_df(spark, pairs), members_df
    )
    assert to_multiset(distances_df) == Counter(
        (*key, *value) for key, value in nearest.items()
    )


def make_path_with_shortcuts(length):
    """Return the edges of a path graph with a few random forward shortcuts."""
    rng = random.Random(length)
    shortcuts = [
        (start, start + rng.randint(2, 9)) for start in rng.sample(range(length - 9), 5)
    ]
    return [*pairwise(range(length + 1)), *shortcuts, *shortcuts]


def test_pruning_removes_long_tail_from_sample_graph(spark, data_dir, scans):
    pairs = read_crawl_pairs(data_dir)
    pairs += [
        (pairs[0][0], -1),
        *((-1 - src, -1 - dst) for src, dst in make_path_with_shortcuts(1000)),
    ]
    expected = count_removal_rounds(pairs)
    assert (
        collect_by_id(
            pruning.explain_pruned_vertices(make_edges_df(spark, pairs)), "removed_in"
        )
        == expected
    )
    assert (
        max(expected.values()) >= 1000
        and len(scans) < 30
        and sum(scans) < 8 * len(pairs)
    )


def test_topic_distances_on_long_path(spark, data_dir, scans):
    pairs = read_crawl_pairs(data_dir)
    pairs += [
        (pairs[0][0], -1),
        *((-1 - src, -1 - dst) for src, dst in make_path_with_shortcuts(500)),
    ]
    assert_distances(spark, pairs, [("a", pairs[0][0]), ("a", -40), ("b", -300)])
    assert len(scans) < 50


def test_strong_components_on_long_cycles(spark, scans):
    pairs = [
        *make_path_with_shortcuts(500),
        (500, 0),
        *pairwise([*range(1000, 1200), 1000]),
        (7, 1000),
        (1100, 2000),
    ]
    expected = {
        v: min(component)
        for v, component in brute_force.strong_components(pairs).items()
    }
    assert (
        collect_by_id(
            components.strong_components(make_edges_df(spark, pairs)), "component"
        )
        == expected
    )
    assert len(scans) < 120


def test_k_core_on_long_path(spark, scans):
    pairs = [*pairwise(range(500)), (0, 2), *pairwise([*range(1000, 1020), 1000])]
    core = collect_by_id(
        cohesion.dense_core(make_edges_df(spark, pairs), 2), "core_neighbours"
    )
    assert core == brute_force.k_core(pairs, 2) and len(scans) < 10


def test_pruning_on_banded_graph(spark, scans, levels):
    pairs = make_banded_graph(1000, [1, 2])
    report_df = pruning.explain_pruned_vertices(make_edges_df(spark, pairs))
    assert collect_by_id(report_df, "removed_in") == count_removal_rounds(pairs)
    assert (
        dict(report_df.dtypes)["removed_in"] == "int" and len(scans) + len(levels) < 60
    )


def test_pruning_on_irregular_banded_graph_with_cycles_and_tails(spark, scans, levels):
    rng = random.Random(0)
    pairs = [
        *make_banded_graph(600, [1]),
        *rng.sample(make_banded_graph(600, [2, 3]), 600),
        (140, 137),
        (60, 60),
    ]
    # All of these tails finish being pruned just as contraction begins.
    pairs += [edge for n in range(600) for edge in pairwise(range(n, 6000, 1000))]
    pairs = [(f"page {src}", f"page {dst}") for src, dst in pairs]
    report_df = pruning.explain_pruned_vertices(make_edges_df(spark, pairs))
    assert (
        collect_by_id(report_df, "removed_in") == count_removal_rounds(pairs)
        and len(scans) + len(levels) < 60
    )


@pytest.mark.parametrize("strides", [[-1, 1], [1, 2], [-2, -1, 1, 3]])
def test_topic_distances_on_pagination_graph(spark, scans, levels, strides):
    homepage_edges = [(page, 0) for page in range(1000)]
    assert_distances(
        spark,
        make_banded_graph(1000, strides) + homepage_edges,
        [("a", 0), ("b", 300), ("b", 702)],
    )
    assert len(scans) + len(levels) < 70


def test_topic_distances_exclude_unreachable_components_from_later_scans(
    spark, data_dir, scans
):
    pairs = [
        *read_crawl_pairs(data_dir),
        *((-1 - src, -1 - dst) for src, dst in make_banded_graph(60, [-1, 1])),
    ]
    assert_distances(spark, pairs, [("a", -1)])
    assert max(scans[4:]) < 300


def test_strong_components_on_bidirectional_path(spark, scans, levels):
    pairs = [*make_banded_graph(1000, [-1, 1]), (2000, 0), (999, 3000)]
    expected = dict.fromkeys(range(1000), 0) | {2000: 2000, 3000: 3000}
    assert (
        collect_by_id(
            components.strong_components(make_edges_df(spark, pairs)), "component"
        )
        == expected
    )
    assert len(scans) + len(levels) < 100
