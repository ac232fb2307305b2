"""Tests for pruning dangling vertices."""

from collections import Counter
from itertools import pairwise

import pytest

import linkloom
from linkloom.operators.pruning import explain_pruned_vertices
from tests import brute_force
from tests.support import to_multiset, make_edges_df, frame, parse_edge_pairs

CASCADE_GRAPH = "AB BA BC CD ED"
# The extra vertices make the tail a relatively small frontier, so pruning rounds are batched.
LONG_TAIL_EDGES = [(0, 0), *pairwise(range(24)), *((n, 0) for n in range(100, 200))]


def test_dangling_vertices_does_not_cascade_and_counts_self_loops_as_out_edges(spark):
    dangling_df = linkloom.dangling_vertices(
        make_edges_df(spark, f"{CASCADE_GRAPH} AF FF")
    )
    assert to_multiset(dangling_df) == Counter([("D", 2)])


def test_prune_history_includes_no_op_rounds(spark):
    edges_by_round = [CASCADE_GRAPH, "AB BA BC", "AB BA", "AB BA"]
    expected = [
        (round_num, *pair)
        for round_num, edges in enumerate(edges_by_round)
        for pair in parse_edge_pairs(edges)
    ]
    assert to_multiset(
        linkloom.prune_history(make_edges_df(spark, CASCADE_GRAPH), 3)
    ) == Counter(expected)


@pytest.mark.parametrize("rounds", [0, 1, 5, 10, None])
def test_each_round_removes_exactly_one_tail_edge(spark, rounds):
    remaining_df = linkloom.prune_dangling(
        make_edges_df(spark, LONG_TAIL_EDGES), rounds
    )
    assert to_multiset(remaining_df) == Counter(
        brute_force.prune(LONG_TAIL_EDGES, rounds)
    )


def test_pruning_preserves_duplicate_edges_and_extra_columns(spark):
    rows = [(0.5, 1, 1), (0.5, 1, 1), (None, 2, 1), (7.0, 1, 3)]
    edges_df = frame(spark, rows, "weight DOUBLE, src INT, dst INT")
    assert to_multiset(linkloom.prune_dangling(edges_df)) == Counter(rows[:3])


def test_source_vertex_is_removed_in_same_round_as_its_last_target(spark):
    report_df = explain_pruned_vertices(make_edges_df(spark, [(1, 2), (2, 3)]))
    assert to_multiset(report_df) == Counter(
        [(3, 1, 1, True), (2, 2, 1, True), (1, 2, 0, True)]
    )
