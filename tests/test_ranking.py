"""Tests for the PageRank update and related operators on graphs small enough to verify by hand."""

from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

import linkloom
from linkloom.operators.rank_variants import rank_until_converged
from linkloom.operators.ranking import compute_state_rank_history
from tests import brute_force
from tests.support import (
    to_multiset,
    collect_by_id,
    make_edges_df,
    frame,
    parse_edge_pairs,
    override_rows_per_task,
)

BASIC_GRAPH = "AB AC BC CA DC"
STATE_SCHEMA = "id STRING, rank DOUBLE, links ARRAY<STRING>"


def approx_ranks(ranks):
    return pytest.approx(ranks, rel=0, abs=1e-12)


@pytest.mark.parametrize(
    ("edges", "damping", "iterations", "expected"),
    [
        pytest.param(BASIC_GRAPH, 0.15, 0, [1, 1, 1, 1], id="no update"),
        pytest.param(
            BASIC_GRAPH, 0.15, 1, [1, 0.925, 1.225, 0.85], id="unlinked vertex"
        ),
        pytest.param(
            BASIC_GRAPH, 0.15, 2, [1.03375, 0.925, 1.19125, 0.85], id="simultaneous"
        ),
        pytest.param(
            BASIC_GRAPH, 0.85, 2, [2.08375, 0.575, 1.19125, 0.15], id="textbook damping"
        ),
        pytest.param(
            "AB AB AA AC BA CA", 0.15, 1, [1.1875, 0.925, 0.8875], id="repeat and loop"
        ),
        pytest.param("AB BA AC", 0.15, 2, [0.98875, 0.925, 0.925], id="dead end leaks"),
    ],
)
def test_ranks_match_hand_computed_values(spark, edges, damping, iterations, expected):
    ranks_df = linkloom.rank_vertices(make_edges_df(spark, edges), iterations, damping)
    assert collect_by_id(ranks_df) == approx_ranks(dict(zip("ABCD", expected)))


def test_resuming_from_saved_ranks_matches_uninterrupted_run(spark):
    edges_df = make_edges_df(spark, BASIC_GRAPH)
    resumed_df = linkloom.rank_vertices(
        edges_df, 3, 0.85, ranks=linkloom.rank_vertices(edges_df, 4, 0.85)
    )
    assert collect_by_id(resumed_df) == approx_ranks(
        brute_force.ranks(parse_edge_pairs(BASIC_GRAPH), 7, 0.85)
    )


def test_rank_step_on_state_matches_edge_based_updates(spark):
    state_df = linkloom.init_graph_state(make_edges_df(spark, f"{BASIC_GRAPH} AE AB"))
    updated_df = linkloom.rank_step(linkloom.rank_step(state_df))
    assert collect_by_id(updated_df) == approx_ranks(
        brute_force.ranks(parse_edge_pairs(f"{BASIC_GRAPH} AE AB"), 2)
    )
    assert collect_by_id(updated_df, "links") == collect_by_id(state_df, "links")
    assert collect_by_id(state_df, "links")["A"] == ["B", "B", "C", "E"]


def test_state_history_keeps_isolated_vertex_and_adds_missing_target(spark):
    state_df = frame(spark, [("A", 3.0, ["B"]), ("lonely", 9.0, [])], STATE_SCHEMA)
    history_df = compute_state_rank_history(state_df, 1)
    assert collect_by_id(history_df.filter("iteration = 0")) == {
        "A": 3.0,
        "B": 1.0,
        "lonely": 9.0,
    }
    assert collect_by_id(history_df.filter("iteration = 1")) == approx_ranks(
        {"A": 0.85, "B": 1.3, "lonely": 0.85}
    )


def test_contributions_sum_to_inbound_rank(spark):
    edges_df = make_edges_df(spark, "AB AB AC AA DA")
    contributions_df = linkloom.rank_contributions(
        edges_df, frame(spark, [("A", 2.0)], "id STRING, rank DOUBLE")
    )
    assert to_multiset(contributions_df)["A", "B", 0.5] == 2
    inbound_df = linkloom.inbound_rank(contributions_df, linkloom.vertices(edges_df))
    assert collect_by_id(inbound_df, "inbound") == {
        "A": 1.5,
        "B": 1.0,
        "C": 0.5,
        "D": 0.0,
    }
    assert collect_by_id(linkloom.out_degrees(edges_df), "out_degree") == {
        "A": 4,
        "B": 0,
        "C": 0,
        "D": 1,
    }


@pytest.mark.parametrize(("as_text", "order"), [(False, "ABGH"), (True, "ABHG")])
def test_sort_by_rank_orders_numerically_or_lexicographically(spark, as_text, order):
    rows = [("H", 11.5, []), ("B", 0.85, []), ("G", 2.5, []), ("A", 0.85, [])]
    ranking_df = linkloom.sort_by_rank(frame(spark, rows, STATE_SCHEMA), as_text)
    assert ranking_df.columns == ["rank", "id"]
    assert "".join(row.id for row in ranking_df.collect()) == order


def test_acyclic_graph_has_empty_ranking(spark):
    ranking_df = linkloom.rank_graph(make_edges_df(spark, "AB BC"), iterations=2)
    assert ranking_df.dtypes == [("rank", "double"), ("id", "string")]
    assert ranking_df.isEmpty()


@pytest.mark.parametrize(
    "wrong",
    [
        {"iterations": -1},
        {"prune_rounds": -1},
        {"damping": 1.01},
        {"damping": float("nan")},
    ],
    ids=str,
)
def test_invalid_parameters_are_rejected(spark, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        linkloom.rank_graph(make_edges_df(spark, BASIC_GRAPH), **wrong)


def test_ranks_converge_within_tolerance_on_cycle_with_high_in_degree(spark):
    pairs = [(leaf, 0) for leaf in range(10, 200)] + [(0, 1), (1, 2), (2, 0), (10, 5)]
    ranks = collect_by_id(rank_until_converged(make_edges_df(spark, pairs)))
    assert ranks == pytest.approx(brute_force.converged_ranks(pairs), rel=0.001)
    assert ranks[10] == 0.15


def test_rank_history_on_large_graph_avoids_edge_joins(spark, scans):
    pairs = parse_edge_pairs(f"{BASIC_GRAPH} AE AB BB")
    with override_rows_per_task(spark, 50):
        history_df = linkloom.rank_history(make_edges_df(spark, pairs), 2)
        ranks_df = linkloom.rank_vertices(make_edges_df(spark, pairs), 6)
    assert history_df.dtypes == [
        ("iteration", "int"),
        ("id", "string"),
        ("rank", "double"),
    ]
    for k in range(3):
        assert collect_by_id(history_df.filter(f"iteration = {k}")) == approx_ranks(
            brute_force.ranks(pairs, k)
        )
    assert (
        collect_by_id(ranks_df) == approx_ranks(brute_force.ranks(pairs, 6))
        and not scans
    )


small_graphs = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=14
)


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    graphs=st.lists(small_graphs, min_size=20, max_size=40),
    rounds=st.none() | st.integers(0, 4),
    iterations=st.integers(1, 7),
    damping=st.floats(0, 1),
)
def test_random_multigraph_ranks_match_brute_force(
    spark, graphs, rounds, iterations, damping
):
    pairs = [
        (10 * n + src, 10 * n + dst)
        for n, graph in enumerate(graphs)
        for src, dst in graph
    ]
    remaining_edges = brute_force.prune(pairs, rounds)
    ranks = collect_by_id(
        linkloom.rank_graph(make_edges_df(spark, pairs), iterations, damping, rounds)
    )
    assert ranks == approx_ranks(
        brute_force.ranks(remaining_edges, iterations, damping)
    )
    if Counter(brute_force.prune(remaining_edges)) == Counter(remaining_edges):
        assert sum(ranks.values()) == pytest.approx(len(ranks))
