"""Graph contraction to reduce the depth of chains, ladders, bands and trees, directed or not.

Each level removes an independent set of low-degree vertices and adds shortcuts from their
predecessors to their successors (as in the contraction hierarchies of Geisberger et al., 2008).
Contracting the lowest degrees first keeps narrow subgraphs narrow, so they lose a constant fraction
of their vertices per level. Each contracted vertex adds a bounded number of links.

Links are distinct (`src`, `dst`) pairs with a `length`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from linkloom.plans.loops import LoopState, loop_partitions
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import keeps_only_result

# These three only affect performance: anything left uncontracted is traversed one link at a time.
MAX_LINKS = 16
LEVELS_PER_DOUBLING = 3
MIN_TAKEN = 3


def max_traversal_steps(link_count: int) -> int:
    """Return the maximum steps needed to traverse a subgraph contracted by `with_shortcuts`."""
    return 2 * LEVELS_PER_DOUBLING * link_count.bit_length()


@keeps_only_result
def with_shortcuts(links: DataFrame) -> DataFrame:
    """Add shortcut links that preserve shortest-path distances while reducing hop counts."""
    levels, remaining_links = _contract(links.filter("src != dst"), longest=False)
    return union_all(
        [
            remaining_links,
            *(level.selectExpr("inline(ins || outs)") for level in levels),
        ]
    )


@keeps_only_result
def shallow_dependencies(links: DataFrame) -> DataFrame:
    """Reduce the depth of a dependency graph in which each vertex depends on all its predecessors.

    Longest-path lengths from each root (a vertex with no predecessors) are preserved, and any
    vertex downstream of a cycle still depends on a cycle.
    """
    levels, remaining_links = _contract(links, longest=True)
    return union_all(
        [remaining_links, *(level.selectExpr("inline(ins)") for level in levels)]
    )


def _contract(links: DataFrame, longest: bool) -> tuple[list[DataFrame], DataFrame]:
    """Return the vertices contracted at each level and the remaining links."""
    links = links.selectExpr("src", "dst", "bigint(length) AS length")
    link_count, levels = links.count(), []
    with loop_partitions(links.sparkSession, link_count):
        state = LoopState(links)
        for level in range(LEVELS_PER_DOUBLING * link_count.bit_length()):
            independent_set = LoopState(
                _find_independent_set(state.frame, level, longest), n=count("*")
            )
            if independent_set.figures["n"] < MIN_TAKEN:
                break
            levels.append(independent_set.frame)
            state.advance(_bypass(state.frame, independent_set.frame, longest))
    return levels, state.frame


def _find_independent_set(links: DataFrame, seed: int, longest: bool) -> DataFrame:
    """Return the `ins` and `outs` of each low-degree vertex with priority over its neighbours."""
    endpoints = links.selectExpr(
        "explode(array(src, dst)) AS id", "struct(src, dst, length) AS link"
    )
    # Spark applies this limit before the shuffle, so only a few of a hub's links are shuffled.
    row_number = F.row_number().over(Window.partitionBy("id").orderBy("link.length"))
    candidates = (
        endpoints.withColumn("place", row_number)
        .filter(col("place") <= MAX_LINKS + 1)
        .groupBy("id")
        .agg(
            expr("collect_list(link) FILTER (WHERE link.dst = id) AS ins"),
            expr("collect_list(link) FILTER (WHERE link.src = id) AS outs"),
            expr(f"count(*) + xxhash64(id, {seed}) / 1e20 AS turn"),
        )
        .filter(f"round(turn) <= {MAX_LINKS}")
    )
    if longest:
        candidates = candidates.filter(
            "size(ins) > 0 AND NOT array_contains(ins.src, id)"
        )
    neighbours = candidates.selectExpr("explode(ins.src || outs.dst) AS id", "turn")
    neighbour_priority = (
        neighbours.groupBy("id").agg(F.min("turn").alias("rival")).hint("shuffle_hash")
    )
    return (
        candidates.join(neighbour_priority, "id", "left")
        .filter("turn < rival IS NOT false")
        .select("ins", "outs")
    )


def _bypass(links: DataFrame, taken: DataFrame, longest: bool) -> DataFrame:
    """Replace the links of the contracted vertices in `taken` with shortcuts."""
    shortcuts = (
        taken.selectExpr("explode(ins) AS first", "outs")
        .selectExpr("first", "explode(outs) AS second")
        .selectExpr("first.src", "second.dst", "first.length + second.length AS length")
    )
    tombstones = taken.selectExpr("inline(ins || outs)").withColumn("length", lit(None))
    best_length = F.max("length") if longest else F.min("length")
    return (
        union_all(
            [
                links,
                shortcuts if longest else shortcuts.filter("src != dst"),
                tombstones,
            ]
        )
        .groupBy("src", "dst")
        .agg(when(count("length") == count("*"), best_length).alias("length"))
        .filter("length IS NOT NULL")
    )
