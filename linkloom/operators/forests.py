"""Rooted spanning forests in a logarithmic number of steps, regardless of tree depth.

An Euler tour traverses each tree edge once in each direction. List ranking the tour by pointer
jumping gives every vertex its parent and an interval that contains exactly its descendants, which
turns subtree queries into range queries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, greatest, least, lit

from linkloom.operators.graph import ENDPOINT_COLUMNS, symmetrize_edges
from linkloom.operators.labels import relabel
from linkloom.plans.loops import bounded_tasks
from linkloom.plans.ordering import number_rows, union_all
from linkloom.plans.paths import long_path_ends, path_ends
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup

# Number of child ranges merged into one range at each level of `subtree_extremes`.
RANGE_FAN_OUT = 4
# Number of consecutive tour positions aggregated in the same task.
POSITIONS_PER_BLOCK = RANGE_FAN_OUT**6


@keeps_only_result
def rooted_forest(pairs: DataFrame) -> DataFrame:
    """Build a rooted spanning tree for each connected component.

    `pairs` must contain distinct undirected edges without self-loops. Returns one row per non-root
    vertex with its `id`, `parent`, `tree` and Euler tour positions `first` and `last`. Each of its
    descendants occupies two positions within that interval.
    """
    tree_edges, non_roots = _build_spanning_forest(pairs)
    arcs = save(number_rows(symmetrize_edges(save(tree_edges)), ["src", "dst"], "arc"))
    adjacency_bounds = arcs.groupBy("src").agg(
        F.min("arc").alias("head"), F.max("arc").alias("tail")
    )
    # Adjacency lists are circular except at the root, where the tour ends.
    adjacency_bounds = adjacency_bounds.join(
        non_roots.selectExpr("id AS src", "true AS wraps"), "src", "left"
    )
    successors = lookup(arcs, save(adjacency_bounds), "src").selectExpr(
        "dst AS src",
        "src AS dst",
        "if(arc < tail, arc + 1, if(wraps, head, NULL)) AS next",
    )
    tour_steps = arcs.join(successors.dropna(), ["src", "dst"]).selectExpr(
        "arc AS id", "next", "1L length"
    )
    positions = long_path_ends(tour_steps).toDF("arc", "end", "place")
    ranked_arcs = arcs.join(positions, "arc", "left").fillna(0, "place")
    forest = ranked_arcs.groupBy(least("src", "dst"), greatest("src", "dst")).agg(
        expr("max_by(dst, place) AS id"),
        expr("max_by(src, place) AS parent"),
        expr("max(end) AS tree"),
        expr("min(place) AS first"),
        expr("max(place) AS last"),
    )
    return forest.select("id", "parent", "tree", "first", "last")


@keeps_only_result
def subtree_extremes(forest: DataFrame) -> DataFrame:
    """Return each `id` with the minimum `low` and maximum `high` in its subtree.

    As in a segment tree, aligned ranges of 1, 4, 16, ... positions are aggregated once. A vertex's
    descendants are then covered by the largest ranges that fit, which takes at most three ranges
    of each size at either end of its interval.
    """
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    max_span = forest.agg(F.max(expr("last - first + 1"))).first()[0] or 1
    range_sizes = (RANGE_FAN_OUT**level for level in range(max_span.bit_length()))
    size_array = array(
        *(lit(size).cast("long") for size in range_sizes if size <= max_span)
    )
    size = explode(size_array).alias("size")
    range_keys = ["tree", "size", "range"]
    exploded = forest.repartition(
        "tree", expr(f"first div {POSITIONS_PER_BLOCK}")
    ).select("*", size)
    range_bounds = save(
        exploded.withColumn("range", expr("first div size"))
        .groupBy(range_keys)
        .agg(*min_max_aggs)
    )
    aligned_start = f"least(stop, start + pmod(-start, {RANGE_FAN_OUT}))"
    aligned_stop = f"greatest({aligned_start}, stop - stop % {RANGE_FAN_OUT})"
    left_range = f"if(start + step <= {aligned_start}, start + step - 1, NULL)"
    right_range = f"if(stop - step >= {aligned_stop}, stop - step, NULL)"
    covering_ranges = (
        forest.select("*", size)
        .selectExpr(
            "*", "(first + size) div size AS start", "(last - 1) div size AS stop"
        )
        .filter("start < stop")
        .selectExpr("*", f"explode(sequence(1, {RANGE_FAN_OUT - 1})) AS step")
        .selectExpr(
            "id",
            "tree",
            "size",
            f"explode(array({left_range}, {right_range})) AS range",
        )
        .filter("range IS NOT NULL")
    )
    vertex_bounds = forest.select("id", "low", "high")
    return (
        lookup(covering_ranges, range_bounds, range_keys)
        .select(vertex_bounds.columns)
        .union(vertex_bounds)
        .groupBy("id")
        .agg(*min_max_aggs)
    )


def _build_spanning_forest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges of a spanning forest and the `id` of every non-root vertex.

    Each Borůvka-style round orders the components randomly and hooks each one to its lowest-ranked
    neighbour, provided that neighbour ranks lower than itself. This never creates a cycle and
    removes at least half of the components on average.
    """
    remaining_edges = pairs.selectExpr("src", "dst", "struct(src, dst) AS link")
    levels = []
    while (edge_count := remaining_edges.count()) or not levels:
        with bounded_tasks(pairs.sparkSession, edge_count):
            hooks, remaining_edges = _hook_components(remaining_edges, seed=len(levels))
        levels.append(hooks)
    hooks = union_all(levels)
    return hooks.select("link.*"), hooks.select("id")


def _hook_components(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one hooking round. Return the hooks and one `link` per pair of adjacent components."""
    endpoint_keys = ", ".join(
        f"(xxhash64({column}, {seed}) AS draw, {column} AS id)"
        for column in ENDPOINT_COLUMNS
    )
    min_neighbour = expr(f"min(struct(least({endpoint_keys}) AS near, link)) AS hook")
    merge_targets = edges.groupBy(expr(f"greatest({endpoint_keys}).id AS id")).agg(
        min_neighbour
    )
    hooks = save(
        merge_targets.selectExpr("id", "hook.near.id next", "1 length", "hook.link")
    )
    contracted_edges = relabel(
        edges, path_ends(hooks).withColumnRenamed("end", "label")
    )
    by_component_pair = contracted_edges.filter("src != dst").groupBy(
        least("src", "dst"), greatest("src", "dst")
    )
    return hooks, save(by_component_pair.agg(F.min("link")).toDF("src", "dst", "link"))
