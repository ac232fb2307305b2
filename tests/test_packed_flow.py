"""Tests comparing packed-array rank updates with the row-based implementation."""

import pytest
from linkloom.operators.rank_variants import rank_until_converged
from tests.support import collect_by_id, make_edges_df, frame, override_rows_per_task


def test_large_graph_converges_to_same_ranks_without_edge_joins(spark, scans):
    edges_df = make_edges_df(
        spark, [(n, n % 3) for n in range(3, 20)] + [(0, 1), (1, 0), (1, 1), (1, 0)]
    )
    row_based_ranks = collect_by_id(rank_until_converged(edges_df, damping=0.4))
    scans.clear()
    with override_rows_per_task(spark, 100):
        assert collect_by_id(
            rank_until_converged(edges_df, damping=0.4)
        ) == pytest.approx(row_based_ranks, rel=1e-12)
    assert not scans
