"""Breadth-first search (BFS) with no depth limit."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
)

from linkloom.operators.graph import simplify_edges, vertices
from linkloom.operators.labels import label_weak_components
from linkloom.plans.contraction import max_traversal_steps, with_shortcuts
from linkloom.plans.loops import (
    LinkIndex,
    LoopState,
    choose_frontier_steps,
    indexed,
    get_steps_per_index,
)
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup, lookup_endpoints


def breadth_first_search(
    index: LinkIndex, initial: DataFrame, origin_count: int = 1
) -> DataFrame:
    """Run one BFS for each column of `initial` other than `id`.

    `initial` has one row per vertex. Each column holds an origin number below `origin_count` at its
    source vertices and null elsewhere. In the result it holds `hops * origin_count + origin` for
    the shortest path, with ties broken by smallest origin, or null if the vertex is unreachable.
    """
    search_cols = [name for name in initial.columns if name != "id"]
    max_distance = greatest(*search_cols, lit(-1))
    min_aggs = [F.min(name).alias(f"via_{name}") for name in search_cols]
    distances = [
        coalesce(name, col(f"via_{name}") + origin_count).alias(name)
        for name in search_cols
    ]
    state = LoopState(
        initial, vertices=count("*"), frontier=count_if(max_distance >= 0)
    )
    vertex_count = state.figures["vertices"]
    while state.figures["frontier"]:
        steps = choose_frontier_steps(state.figures["frontier"], vertex_count)
        current = state.frame
        in_frontier = max_distance >= state.steps * origin_count
        if state.steps >= get_steps_per_index(initial.sparkSession):
            partial_result = current.withColumn("changed", in_frontier)
            return spread_minima(index.edges(), partial_result, origin_count)
        for _ in range(steps):
            gathered = index.gather(
                current.filter(in_frontier), *min_aggs, into=state.frame
            )
            current = gathered.select("id", *distances)
        frontier_size = count_if(max_distance >= (state.steps + steps) * origin_count)
        state.advance(current, steps, frontier=frontier_size)
    return state.frame


@keeps_only_result
def spread_minima(links: DataFrame, rows: DataFrame, per_hop: int) -> DataFrame:
    """Relax edges until convergence, so no value exceeds an in-neighbour's value plus `per_hop`.

    `rows` has `id`, value columns, and `changed`, which flags vertices with values yet to propagate.
    No value can drop below the minimum pending value, so vertices already at or below it are
    periodically removed from the working set with their edges, as are components with no changed
    vertex. Shortcut edges speed up traversal of the narrow parts of the remaining graph.
    """
    value_cols = [name for name in rows.columns if name not in ("id", "changed")]
    min_aggs = [
        expr(f"min({name} + length * {per_hop}) AS via_{name}") for name in value_cols
    ]
    relaxed = [least(name, f"via_{name}").alias(name) for name in value_cols]
    has_changed = reduce(
        or_, (~value.eqNullSafe(col(name)) for name, value in zip(value_cols, relaxed))
    )
    finalized = []
    changed_count = count_if("changed")
    while True:
        lower_bounds = rows.filter("changed").agg(*map(F.min, value_cols)).first()
        above_bounds = [
            f"({name} > {bound}) IS NOT false"
            for name, bound in zip(value_cols, lower_bounds)
            if bound is not None
        ]
        is_active = expr(" OR ".join(["changed IS true", *above_bounds]))
        links = _filter_active_links(
            links, rows.filter(is_active).select("id", "changed")
        )
        if not (link_count := links.count()):
            return union_all([*finalized, rows]).drop("changed")
        active_ids = save(vertices(links))
        finalized.append(rows.join(active_ids, "id", "left_anti"))
        max_steps = get_steps_per_index(rows.sparkSession) + max_traversal_steps(
            link_count
        )
        with indexed(with_shortcuts(links.withColumn("length", lit(1)))) as index:
            state = LoopState(
                rows.join(active_ids, "id").repartition("id"), changes=changed_count
            )
            while state.figures["changes"] and state.steps < max_steps:
                gathered = index.gather(
                    state.frame.filter("changed"), *min_aggs, into=state.frame
                )
                updated = gathered.select("id", *relaxed, has_changed.alias("changed"))
                state.advance(updated, changes=changed_count)
        rows = state.frame
        if not state.figures["changes"]:
            return union_all([*finalized, rows]).drop("changed")


@keeps_only_result
def _filter_active_links(links: DataFrame, active: DataFrame) -> DataFrame:
    """Return the edges between `active` vertices in weak components with a `changed` vertex."""
    links = save(
        simplify_edges(lookup_endpoints(links, save(active.select("id")), "left_semi"))
    )
    components = label_weak_components(links)
    changed_components = (
        components.join(active.filter("changed"), "id").select("label").distinct()
    )
    sources = lookup(
        components, save(changed_components), "label", "left_semi"
    ).selectExpr("id AS src")
    return lookup(links, save(sources), "src", "left_semi")
