"""Test cut vertices against brute-force vertex removal, and the underlying spanning forests."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

from linkloom.operators.cuts import cut_vertices
from linkloom.operators.forests import rooted_forest, subtree_extremes
from linkloom.operators.graph import to_undirected_edges
from linkloom.plans import paths
from tests import brute_force
from tests.support import to_multiset, make_edges_df


def make_sparse_graph():
    """Generate trees, small cycles and isolated components, with duplicate edges and self-loops."""
    rng = random.Random(0)
    return [(n, n + rng.randint(-6, 6)) for n in rng.choices(range(400), k=600)]


def test_cut_vertices_match_reference_on_long_paths_cycles_and_hub(spark, as_if_large):
    pairs = [
        *make_sparse_graph(),
        *pairwise([7, *range(1000, 1500), 7]),
        *pairwise(range(1499, 2000)),
    ]
    pairs += [(-1, -n) for n in range(2, 300)] + [
        (-n, -n - 1) for n in range(2, 200, 3)
    ]
    pairs = [(f"v{src}", f"v{dst}") for src, dst in pairs]
    assert to_multiset(
        cut_vertices(make_edges_df(spark, pairs))
    ) == brute_force.cut_vertices(pairs)


def test_euler_tour_intervals_contain_exactly_the_descendants(spark):
    pairs = make_sparse_graph()
    forest_df = rooted_forest(to_undirected_edges(make_edges_df(spark, pairs)))
    rows = forest_df.collect()
    adjacency = brute_force.neighbours(pairs)
    subtrees = defaultdict(set)
    parents = {row.id: row.parent for row in rows}
    components = brute_force.weak_components(pairs)
    assert len(rows) == len(parents) == len(components) - len(set(components.values()))
    for row in rows:
        assert row.parent in adjacency[ancestor := row.id]
        while ancestor in parents:
            subtrees[ancestor].add(row.id)
            ancestor = parents[ancestor]
    for root in rows:
        interval_ids = {
            r.id
            for r in rows
            if r.tree == root.tree and root.first <= r.first <= root.last
        }
        assert interval_ids == subtrees[
            root.id
        ] and root.last - root.first + 1 == 2 * len(interval_ids)
    extremes_df = subtree_extremes(forest_df.selectExpr("*", "id AS low", "id AS high"))
    assert to_multiset(extremes_df) == Counter(
        (v, min(ids), max(ids)) for v, ids in subtrees.items()
    )


def test_long_path_is_contracted_before_pointer_jumping(spark, monkeypatch):
    pointer_counts = []
    original_path_ends = paths.path_ends

    def path_ends_spy(pointers_df):
        pointer_counts.append(pointers_df.count())
        return original_path_ends(pointers_df)

    monkeypatch.setattr(paths, "MIN_ROWS_PER_TASK", 30)
    monkeypatch.setattr(paths, "path_ends", path_ends_spy)
    pointers_df = (
        spark.range(100).filter("id != 40").selectExpr("id", "id + 1 next", "2L length")
    )
    endpoints = {n: 40 if n < 40 else 100 for n in range(100) if n != 40}
    expected = Counter((n, end, 2 * (end - n)) for n, end in endpoints.items())
    assert (
        to_multiset(paths.long_path_ends(pointers_df)) == expected
        and max(pointer_counts) <= 30
    )


def test_self_loop_only_graph_has_no_cut_vertices(spark):
    assert cut_vertices(make_edges_df(spark, [(1, 1)])).collect() == []
