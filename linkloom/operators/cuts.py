"""Cut vertices (articulation points) via biconnected components (Tarjan and Vishkin, 1985).

The algorithm works on any spanning tree, so it needs no depth-first search. Each non-root vertex
represents the tree edge to its parent. Two tree edges share a cycle, and therefore a block
(biconnected component), if a cross edge joins their subtrees, or if one leads to a child whose
subtree has an edge leaving the parent's subtree. Blocks are the connected components of this
relation. Removing a vertex disconnects every block below it except the one with its parent edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from linkloom.operators.forests import rooted_forest, subtree_extremes
from linkloom.operators.graph import to_undirected_edges
from linkloom.operators.labels import relabel, label_weak_components
from linkloom.plans.loops import bounded_tasks
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup, lookup_endpoints


@keeps_only_result
def cut_vertices(edges: DataFrame) -> DataFrame:
    """Find the vertices whose removal disconnects their component, ignoring edge direction.

    Returns `id`, `pieces` (the number of resulting components), `cut_off` (the number of vertices
    outside the largest one) and `component_size` (the size before removal). Self-loops and
    duplicate edges have no effect, and paths and cycles of any length are supported.
    """
    with bounded_tasks(edges.sparkSession, edges.count()):
        undirected_edges = save(to_undirected_edges(edges))
    forest = rooted_forest(undirected_edges)
    tree_edges = forest.selectExpr(
        "*", "id AS src", "parent AS dst", "(last - first + 1) div 2 AS size"
    )
    child_block_stats = (
        relabel(tree_edges, _blocks(undirected_edges, forest))
        .filter("src != dst")
        .groupBy("tree", "parent", "src")
        .agg(F.sum("size").alias("size"))
        .groupBy("tree", "parent")
        .agg(
            *map(
                expr, ("count(*) AS blocks", "sum(size) AS total", "max(size) AS most")
            )
        )
    )
    non_root_counts = save(forest.groupBy("tree").agg(count("*").alias("others")))
    return (
        lookup(save(child_block_stats), non_root_counts, "tree")
        .selectExpr(
            "parent AS id",
            "blocks + int(others > total) AS pieces",
            "others - greatest(most, others - total) AS cut_off",
            "others + 1 AS component_size",
        )
        .filter("pieces > 1")
    )


def _blocks(edges: DataFrame, forest: DataFrame) -> DataFrame:
    """Return a `label` for each vertex whose parent edge shares a block with another tree edge."""
    # Roots have no row in the forest, so their position defaults to -1, outside every subtree.
    with bounded_tasks(edges.sparkSession, edges.count()):
        edge_intervals = save(
            lookup_endpoints(edges, forest.select("id", "first", "last"), "left")
        )
    neighbour_positions = edge_intervals.selectExpr(
        "stack(2, src, dst_first, dst, src_first) AS (id, place)"
    )
    neighbour_bounds = (
        neighbour_positions.fillna(-1, "place")
        .groupBy("id")
        .agg(F.min("place"), F.max("place"))
    )
    subtree_bounds = subtree_extremes(
        save(forest.join(neighbour_bounds.toDF("id", "low", "high"), "id"))
    )
    children = forest.select("id", "parent").join(subtree_bounds, "id")
    parents = forest.selectExpr("id AS parent", "first", "last")
    parent_child_pairs = lookup(children, parents, "parent", keys_like=forest)
    same_block_pairs = parent_child_pairs.filter("low < first OR high > last")
    cross_edges = edge_intervals.filter(
        "src_last < dst_first OR dst_last < src_first"
    ).select("src", "dst")
    return label_weak_components(
        save(cross_edges.union(same_block_pairs.select("id", "parent")))
    )
