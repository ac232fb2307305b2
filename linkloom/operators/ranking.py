"""PageRank operators.

Ranks are initialized to 1. Each iteration synchronously updates every rank to

    (1 - damping) + damping * sum of rank(u) / out_degree(u) over the in-edges u -> v

Ranks are not normalized, and the rank of dangling vertices is not redistributed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    try_divide,
)

from linkloom.functions.values import INITIAL_RANK, clean_links, rank_or_default
from linkloom.operators.adjacency import adjacency_to_edges
from linkloom.operators.flow import ScoreSpec, run_updates_with_history, run_updates
from linkloom.operators.graph import with_unit_weights
from linkloom.operators.packed_flow import packed, packed_ranks, unpacked, worth_packing
from linkloom.operators.pruning import prune_dangling
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_ranking_parameters,
)
from linkloom.plans.loops import indexed
from linkloom.plans.ordering import number_rows, sort_balanced, union_all
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup


def with_start_ranks(vertices: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Add `rank` from `ranks` (unique `id`, `rank`), using `INITIAL_RANK` if missing or invalid."""
    if ranks is None:
        return vertices.withColumn("rank", lit(INITIAL_RANK))
    joined = vertices.join(ranks.select("id", "rank"), "id", "left")
    return joined.withColumn("rank", rank_or_default(col("rank")))


def rank_vertices(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Return `id` and `rank` after `iterations` updates, optionally warm-started from `ranks`."""
    check_ranking_parameters(None, iterations, damping)
    if ranks is None and worth_packing(edges):
        return packed_ranks(edges, iterations, damping)
    with indexed(with_unit_weights(edges)) as index:
        initial = with_start_ranks(index.vertices().drop("in_weight"), ranks)
        return run_updates(
            index, initial, [ScoreSpec(damping=damping)], iterations
        ).select("id", "rank")


def rank_history(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Like `rank_vertices`, but return `iteration`, `id` and `rank` for every iteration from 0."""
    check_ranking_parameters(None, iterations, damping)
    if worth_packing(edges):
        with packed(edges) as flow:
            history = [flow.start(INITIAL_RANK)]
            for _ in range(iterations):
                history.append(flow.update(history[-1], damping))
        return _union_iterations([unpacked(ranks.frame) for ranks in history])
    with indexed(with_unit_weights(edges)) as index:
        initial = with_start_ranks(index.vertices().drop("in_weight"))
        return _union_iterations(
            run_updates_with_history(
                index, initial, [ScoreSpec(damping=damping)], iterations
            )
        )


def compute_state_rank_history(
    state: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Like `rank_history`, but use a graph state's links and ranks. Isolated vertices are kept."""
    check_ranking_parameters(None, iterations, damping)
    with indexed(with_unit_weights(adjacency_to_edges(state))) as index:
        vertices = (
            index.vertices()
            .drop("in_weight")
            .join(state.select("id", "rank"), "id", "full")
        )
        initial = vertices.withColumn("rank", rank_or_default(col("rank"))).repartition(
            "id"
        )
        return _union_iterations(
            run_updates_with_history(
                index, initial, [ScoreSpec(damping=damping)], iterations
            )
        )


def rank_pruned(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
) -> DataFrame:
    """Prune dangling vertices and return `id` and `rank` for the remaining vertices only."""
    check_ranking_parameters(prune_rounds, iterations, damping)
    remaining_edges = prune_dangling(edges.select("src", "dst"), prune_rounds)
    return rank_vertices(remaining_edges, iterations, damping)


def rank_graph(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
) -> DataFrame:
    """Prune and rank the graph, returning `rank` and `id` in ascending rank order."""
    return sort_by_rank(rank_pruned(edges, iterations, damping, prune_rounds))


def project_ranks(state: DataFrame) -> DataFrame:
    """Select `rank` and `id` from a graph state."""
    return state.select("rank", "id")


def sort_by_rank(ranks: DataFrame, as_text: bool = False) -> DataFrame:
    """Return `rank` and `id` sorted ascending. `as_text` sorts ranks as strings (11.5 before 2.5)."""
    sort_key = col("rank").cast("string") if as_text else col("rank")
    return sort_balanced(project_ranks(ranks), sort_key, "id")


def with_positions(ranks: DataFrame) -> DataFrame:
    """Return each vertex's 1-based `position` in `sort_by_rank` order, with `id` and `rank`."""
    numbered = number_rows(ranks.select("id", "rank"), ["rank", "id"], "index")
    return numbered.select((col("index") + 1).alias("position"), "id", "rank")


def compute_edge_contributions(
    edges: DataFrame, ranks: DataFrame | None = None
) -> DataFrame:
    """Return each `src` with its per-edge `contribution` (rank divided by out-degree)."""
    sources = edges.groupBy(col("src").alias("id")).agg(count("*").alias("out_degree"))
    source_ranks = with_start_ranks(sources, ranks)
    return save(
        source_ranks.selectExpr("id AS src", "rank / out_degree AS contribution")
    )


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Return each edge's `src`, `dst` and `contribution` (its share of the source's rank)."""
    contributions = lookup(
        edges.select("src", "dst"), compute_edge_contributions(edges, ranks), "src"
    )
    return contributions.select("src", "dst", "contribution")


def inbound_rank(contributions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Sum contributions per target `id` as `inbound`, with 0 for `vertices` that receive none."""
    received = contributions.select(col("dst").alias("id"), "contribution")
    zero_rows = vertices.select("id", lit(0.0))
    return (
        received.union(zero_rows)
        .groupBy("id")
        .agg(F.sum("contribution").alias("inbound"))
    )


def rank_step(state: DataFrame, damping: float = DEFAULT_DAMPING) -> DataFrame:
    """Apply one update to a graph state, preserving links and adding rows for missing targets."""
    score = ScoreSpec(damping=damping)
    rank = rank_or_default(col("rank"))
    links = clean_links(col("links"))
    state = state.select("id", rank.alias("rank"), links.alias("links"))
    outgoing = state.select(
        "links", try_divide("rank", size("links")).alias("contribution")
    )
    contributions = outgoing.select(explode("links").alias("dst"), "contribution")
    return (
        inbound_rank(contributions, state)
        .withColumnRenamed("inbound", "inbound_rank")
        .join(state.drop("rank"), "id", "left")
        .select("id", score.updated(), coalesce("links", array()).alias("links"))
    )


def _union_iterations(history: list[DataFrame]) -> DataFrame:
    return union_all(
        scored.selectExpr(f"{iteration} AS iteration", "id", "rank")
        for iteration, scored in enumerate(history)
    )
