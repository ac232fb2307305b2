"""Graph connectivity: weakly and strongly connected components, rank traps and bow-tie regions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from linkloom.operators.graph import (
    degrees,
    reverse_edges,
    simplify_edges,
    with_unit_weights,
)
from linkloom.operators.labels import (
    canonicalize_labels,
    relabel,
    label_weak_components,
)
from linkloom.operators.search import breadth_first_search, spread_minima
from linkloom.plans.loops import LoopState, indexed, get_steps_per_index
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup, lookup_endpoints


@keeps_only_result
def weak_components(edges: DataFrame) -> DataFrame:
    """Compute the weakly connected components, ignoring edge direction.

    Returns `id`, `component` (the smallest id in the component) and `component_size`.
    """
    return canonicalize_labels(label_weak_components(edges), "component")


@keeps_only_result
def strong_components(edges: DataFrame) -> DataFrame:
    """Compute the strongly connected components (SCCs).

    Returns `id`, `component` (the smallest id in the component) and `component_size`.
    """
    return _strong_components(
        edges, _classify_by_reachability(edges, _select_pivot_vertex(edges))
    )


@keeps_only_result
def rank_traps(edges: DataFrame) -> DataFrame:
    """Find the SCCs with at least one internal edge and no outgoing edges.

    Returns `trap` (the smallest id in the SCC), `vertex_count`, `inner_edges` and `entering_edges`.
    """
    components = strong_components(edges).toDF("id", "trap", "size")
    endpoints = lookup_endpoints(edges.select("src", "dst"), components).selectExpr(
        "stack(2, src_trap, src_size, true, dst_trap, dst_size, false) AS (trap, size, outgoing)",
        "src_trap = dst_trap AS inside",
    )
    component_stats = endpoints.groupBy("trap").agg(
        expr("max(size) AS vertex_count"),
        expr("count_if(outgoing AND inside) AS inner_edges"),
        expr("count_if(NOT outgoing AND NOT inside) AS entering_edges"),
        expr("count_if(outgoing AND NOT inside) AS leaving_edges"),
    )
    return component_stats.filter("inner_edges > 0 AND leaving_edges = 0").drop(
        "leaving_edges"
    )


@keeps_only_result
def bow_tie(edges: DataFrame) -> DataFrame:
    """Assign each `id` a bow-tie `region` relative to the largest SCC (Broder et al., 2000).

    The regions are `core` (the SCC itself), `in` (can reach the core), `out` (reachable from the
    core), `tendril` (otherwise weakly connected to the core) and `island` (disconnected from it).
    """
    pivot = _select_pivot_vertex(edges)
    reachability = _classify_by_reachability(edges, pivot)
    side_counts = dict(reachability.groupBy("side").count().collect())
    # An SCC never spans two sides, so a core larger than every other side is the largest SCC.
    if side_counts and side_counts.pop("core") <= max(side_counts.values(), default=0):
        components = _strong_components(edges, reachability)
        pivot = (
            components.orderBy(desc("component_size"), "component").first().component
        )
        reachability = _classify_by_reachability(edges, pivot)
    pivot_id = lit(pivot).cast(reachability.schema["id"].dataType)
    pivot_labels = reachability.filter("side != 'apart'").select(
        "id", pivot_id.alias("label")
    )
    weak_labels = label_weak_components(
        save(relabel(edges.select("src", "dst"), pivot_labels).distinct())
    )
    core_label = weak_labels.filter(col("id") == pivot_id).select("label")
    tendrils = lookup(weak_labels, core_label, "label", "left_semi")
    region = (
        when(col("side") != "apart", col("side"))
        .when(isnull("label"), "island")
        .otherwise("tendril")
    )
    return reachability.join(tendrils, "id", "left").select(
        "id", region.alias("region")
    )


def _select_pivot_vertex(edges: DataFrame):
    """Return the id that maximizes min(in-degree, out-degree), as it is likely in the giant SCC."""
    pivot_id = max_by("id", least("in_degree", "out_degree"))
    return degrees(edges).agg(pivot_id).first()[0]


def _classify_by_reachability(edges: DataFrame, pivot) -> DataFrame:
    """Assign each `id` a `side` using forward and backward BFS from the pivot.

    The side is `in` (reaches the pivot), `out` (reachable from the pivot), `core` (both) or
    `apart` (neither).
    """
    distances = {}
    for direction, directed_edges in (
        ("from_pivot", edges),
        ("to_pivot", reverse_edges(edges)),
    ):
        with indexed(with_unit_weights(directed_edges)) as index:
            initial_state = index.vertices().select(
                "id", when(col("id") == pivot, 0).alias(direction)
            )
            distances[direction] = breadth_first_search(index, initial_state)
    side = (
        when(isnotnull("from_pivot") & isnotnull("to_pivot"), "core")
        .when(isnotnull("to_pivot"), "in")
        .when(isnotnull("from_pivot"), "out")
        .otherwise("apart")
    )
    return save(
        distances["from_pivot"]
        .join(distances["to_pivot"], "id")
        .select("id", side.alias("side"))
    )


def _strong_components(edges: DataFrame, reachability: DataFrame) -> DataFrame:
    """Complete the SCC decomposition from a single-pivot split using multi-pivot colouring.

    Vertices in the same SCC have the same ancestors and descendants, so an edge can be dropped if
    its endpoints differ in their minimum ancestor or descendant colour. A vertex whose two minima
    are equal belongs to the SCC of the vertex originally assigned that colour. Unlabelled vertices
    with no remaining edges are singleton components.
    """

    def assign_labels(members: DataFrame, split_index: int, colour) -> DataFrame:
        label = struct(
            lit(split_index).alias("split"), colour.cast("long").alias("colour")
        )
        return members.select("id", label.alias("label"))

    label_dfs = [assign_labels(reachability.filter("side = 'core'"), 0, lit(0))]
    remaining_edges = _filter_intra_partition_links(
        edges, reachability.filter("side != 'core'").toDF("id", "part")
    )
    while not remaining_edges.isEmpty():
        colours = _propagate_min_colours(remaining_edges)
        label_dfs.append(
            assign_labels(colours.filter("above = below"), len(label_dfs), col("above"))
        )
        vertex_partitions = colours.filter("above != below").selectExpr(
            "id", "(above, below) AS part"
        )
        remaining_edges = _filter_intra_partition_links(
            remaining_edges, vertex_partitions
        )
    components = canonicalize_labels(save(union_all(label_dfs)), "component")
    singleton_defaults = {
        "component": coalesce("component", "id"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return (
        reachability.select("id")
        .join(components, "id", "left")
        .withColumns(singleton_defaults)
    )


def _filter_intra_partition_links(
    edges: DataFrame, vertex_partitions: DataFrame
) -> DataFrame:
    edges_with_partitions = lookup_endpoints(
        edges.select("src", "dst"), vertex_partitions
    )
    return save(simplify_edges(edges_with_partitions.filter("src_part = dst_part")))


def _propagate_min_colours(edges: DataFrame) -> DataFrame:
    """Assign unique random colours and propagate the minimum in both directions.

    Returns each `id` with its minimum ancestor colour (`above`) and descendant colour (`below`).
    Vertices with no in-edges or no out-edges cannot be on a cycle and are excluded.
    """
    forward_edges = edges.withColumn("along", lit(1))
    backward_edges = reverse_edges(edges).withColumn("against", lit(1))
    message_aggs = [
        expr("min(above) FILTER (WHERE along > 0) AS from_above"),
        expr("min(below) FILTER (WHERE against > 0) AS from_below"),
    ]
    update_exprs = [
        "id",
        expr("least(above, from_above) AS above"),
        expr("least(below, from_below) AS below"),
        expr("from_above < above OR from_below < below AS changed"),
    ]
    changed_count = count_if("changed")
    # Hashing a single 64-bit integer is a bijection, so colours cannot collide.
    colour = xxhash64(monotonically_increasing_id()).alias("above")
    with indexed(
        forward_edges.unionByName(backward_edges, allowMissingColumns=True)
    ) as index:
        candidates = (
            index.vertices()
            .filter("in_along > 0 AND out_along > 0")
            .select("id", colour)
        )
        initial_state = candidates.selectExpr("*", "above AS below", "true AS changed")
        state = LoopState(initial_state, changes=changed_count)
        while state.figures["changes"]:
            if state.steps >= get_steps_per_index(edges.sparkSession):
                ancestor_minima = spread_minima(
                    edges, state.frame.drop("below"), per_hop=0
                )
                descendant_minima = spread_minima(
                    reverse_edges(edges), state.frame.drop("above"), per_hop=0
                )
                return save(ancestor_minima.join(descendant_minima, "id"))
            gathered = index.gather(
                state.frame.filter("changed"), *message_aggs, into=state.frame
            )
            state.advance(gathered.select(update_exprs), changes=changed_count)
        return save(state.frame.drop("changed"))
