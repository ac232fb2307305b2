"""Graph cohesion measures: reciprocal links, triangle counts and the k-core."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from linkloom.operators.components import weak_components
from linkloom.operators.graph import (
    symmetrize_edges,
    explode_endpoints,
    to_undirected_edges,
    with_unit_weights,
)
from linkloom.operators.sites import with_sites
from linkloom.plans.loops import LoopState, indexed, get_steps_per_index
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup, lookup_endpoints


def count_edges_by_direction(edges: DataFrame) -> DataFrame:
    """Count `forward_edges` and `backward_edges` per pair `src <= dst`. Self-loops are forward."""
    is_forward = col("src") <= col("dst")
    return (
        edges.groupBy(
            least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
        )
        .agg(count_if(is_forward), count_if(~is_forward))
        .toDF("src", "dst", "forward_edges", "backward_edges")
    )


def find_reciprocal_links(edges: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the pairs `low_id < high_id` that are linked in both directions.

    `cross_site` is null unless the sites of both vertices are known.
    """
    reciprocal = save(
        count_edges_by_direction(edges).filter(
            "forward_edges > 0 AND backward_edges > 0"
        )
    )
    return with_sites(reciprocal, catalogue, "left").selectExpr(
        "src AS low_id",
        "dst AS high_id",
        "forward_edges",
        "backward_edges",
        "src_site != dst_site AS cross_site",
    )


@keeps_only_result
def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return `id`, `neighbours`, `triangles` and the `clustering` coefficient, ignoring direction.

    Each edge is oriented from its lower-degree to its higher-degree endpoint. With m distinct
    edges, this caps adjacency lists at sqrt(2m) entries and keeps those of hubs especially short.
    Intersecting the lists of each edge's endpoints then finds every triangle exactly once.
    """
    pairs = save(count_edges_by_direction(edges).select("src", "dst"))
    not_self_loop = col("src") != col("dst")
    degrees = save(
        explode_endpoints(pairs)
        .groupBy("id")
        .agg(count_if(not_self_loop).alias("neighbours"))
    )
    oriented_edges = lookup_endpoints(pairs.filter(not_self_loop), degrees).selectExpr(
        "if(src_neighbours <= dst_neighbours, src, dst) AS first",
        "if(src_neighbours <= dst_neighbours, dst, src) AS second",
        "greatest(src_neighbours, dst_neighbours) AS degree",
    )
    sorted_neighbours = sort_array(collect_list(struct("degree", "second")))["second"]
    adjacency_lists = save(
        oriented_edges.groupBy("first").agg(sorted_neighbours.alias("above"))
    )
    # The third vertex sorts after the second, so only the list's tail is shuffled with each edge.
    candidates = adjacency_lists.selectExpr(
        "*", "posexplode(slice(above, 1, size(above) - 1)) AS (place, second)"
    )
    candidates = candidates.selectExpr(
        "first", "second", "slice(above, place + 2, size(above)) above_first"
    )
    common_neighbour = explode(array_intersect("above_first", "above_second"))
    triangle_vertices = (
        lookup(candidates, adjacency_lists.toDF("second", "above_second"), "second")
        .select("first", "second", common_neighbour.alias("third"))
        .select(explode(array("first", "second", "third")).alias("id"))
    )
    triangles = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))
    max_triangles = col("neighbours") / 2 * (col("neighbours") - 1)
    return (
        degrees.join(triangles, "id", "left")
        .fillna(0, "triangles")
        .withColumn(
            "clustering",
            when(max_triangles > 0, col("triangles") / max_triangles).otherwise(0),
        )
    )


@keeps_only_result
def dense_core(edges: DataFrame, min_neighbours: int = 5) -> DataFrame:
    """Return `id` and `core_neighbours` for each vertex in the k-core, with k = `min_neighbours`.

    Vertices with degree below k are pruned iteratively, and only they send messages to their
    neighbours. If convergence is slow, whole chains of vertices are pruned at once, and iteration
    resumes on the remaining edges.
    """
    should_prune = col("core_neighbours") < min_neighbours
    degree_decrement = expr("sum(weight) AS lost")
    updated_degree = expr("core_neighbours - coalesce(lost, 0) AS core_neighbours")
    prune_count = count_if(should_prune)
    pairs = save(to_undirected_edges(edges))
    while True:
        with indexed(with_unit_weights(symmetrize_edges(pairs))) as index:
            degrees = index.links.groupBy("id").agg(
                F.sum("weight").alias("core_neighbours")
            )
            state = LoopState(degrees, leavers=prune_count)
            while state.figures["leavers"] and state.steps < get_steps_per_index(
                edges.sparkSession
            ):
                retained = state.frame.filter(~should_prune)
                aggregated = index.gather(
                    state.frame.filter(should_prune), degree_decrement, into=retained
                )
                state.advance(
                    aggregated.select("id", updated_degree), leavers=prune_count
                )
        if not state.figures["leavers"]:
            return state.frame
        degree_slack = (col("core_neighbours") - min_neighbours).alias("spare")
        pairs = _prune_cascading_chains(pairs, state.frame.select("id", degree_slack))


@keeps_only_result
def _prune_cascading_chains(pairs: DataFrame, remaining: DataFrame) -> DataFrame:
    """Drop the edges of vertices that cascading removals would eliminate from the k-core.

    In a connected component of vertices with `spare <= 0`, removing one vertex removes them all.
    """
    pairs = save(lookup_endpoints(pairs, remaining))
    components = weak_components(pairs.filter("src_spare <= 0 AND dst_spare <= 0"))
    pruned_components = (
        components.join(remaining.filter("spare < 0"), "id")
        .select("component")
        .distinct()
    )
    pruned_ids = save(
        lookup(components, pruned_components, "component", "left_semi").select("id")
    )
    return lookup_endpoints(pairs.select("src", "dst"), pruned_ids, "left_anti")
