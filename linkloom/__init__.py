"""Link analysis for large directed graphs, on Spark DataFrames.

This module exports the core ranking API. The subpackages provide additional `operators`, ML
`models`, batch `jobs`, `streaming` jobs and predefined `queries`.
"""

from linkloom.operators.adjacency import (
    adjacency,
    adjacency_to_edges,
    filter_adjacency,
    init_graph_state,
)
from linkloom.operators.graph import (
    dangling_vertices,
    degrees,
    exclude_vertices,
    out_degrees,
    screen_edges,
    vertices,
)
from linkloom.operators.pruning import prune_dangling, prune_history
from linkloom.operators.ranking import (
    inbound_rank,
    project_ranks,
    rank_contributions,
    rank_graph,
    rank_history,
    rank_step,
    rank_vertices,
    sort_by_rank,
)
from linkloom.plans.scratch import scratch_scope
from linkloom.session import build_session
from linkloom.sources.edge_lists import read_edge_list, write_edge_list
from linkloom.sources.graph_states import read_graph_state, write_graph_state
from linkloom.sources.outputs import Output
from linkloom.sources.rankings import read_ranking, write_ranking

__all__ = [
    "Output",
    "adjacency",
    "adjacency_to_edges",
    "build_session",
    "dangling_vertices",
    "degrees",
    "exclude_vertices",
    "filter_adjacency",
    "inbound_rank",
    "init_graph_state",
    "out_degrees",
    "project_ranks",
    "prune_dangling",
    "prune_history",
    "rank_contributions",
    "rank_graph",
    "rank_history",
    "rank_step",
    "rank_vertices",
    "read_edge_list",
    "read_graph_state",
    "read_ranking",
    "scratch_scope",
    "screen_edges",
    "sort_by_rank",
    "vertices",
    "write_edge_list",
    "write_graph_state",
    "write_ranking",
]
