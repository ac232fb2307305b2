"""HITS and PageRank variants with different edge weights, teleportation or stopping criteria."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from linkloom.functions.values import (
    ROUNDING_TOLERANCE,
    INITIAL_RANK,
    has_endpoints,
    is_finite,
)
from linkloom.operators.flow import (
    UPDATES_PER_CHECKPOINT,
    ScorePropagator,
    ScoreSpec,
    run_updates_with_history,
    run_updates,
)
from linkloom.operators.graph import degrees, reverse_edges, with_unit_weights
from linkloom.operators.packed_flow import packed, unpacked, worth_packing
from linkloom.operators.ranking import rank_pruned, with_start_ranks
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    TEXTBOOK_DAMPING,
    check_count,
    check_convergent_damping,
)
from linkloom.plans.loops import LoopState, cached, indexed
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup

HITS_ITERATIONS_PER_CHECKPOINT = 3


def rank_weighted(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute weighted PageRank (`id`, `rank`), splitting each rank in proportion to edge `weight`.

    Null weights default to 1. Only edges with both endpoints and a finite, positive weight are used.
    """
    weight = col("weight")
    links = edges.select("src", "dst", coalesce(weight, lit(1.0)).alias("weight"))
    links = links.filter(has_endpoints() & is_finite(weight) & (weight > 0))
    # Only ratios matter, so rescale to avoid overflow from summing huge weights or dividing by tiny ones.
    max_weights = links.groupBy("src").agg(F.max(weight).alias("unit"))
    with_scale = lookup(
        links,
        save(max_weights.filter("unit NOT BETWEEN 1e-100 AND 1e100")),
        "src",
        "left",
    )
    with indexed(
        with_scale.selectExpr("src", "dst", "weight / coalesce(unit, 1) AS weight")
    ) as index:
        initial = with_start_ranks(index.vertices().drop("in_weight"))
        return run_updates(
            index, initial, [ScoreSpec(damping=damping)], iterations
        ).select("id", "rank")


def rank_at_dampings(
    edges: DataFrame,
    dampings: Mapping[str, float],
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return `id` and one rank column per named damping factor, all computed in a single loop."""
    scores = [ScoreSpec(name, damping) for name, damping in dampings.items()]
    with indexed(with_unit_weights(edges)) as index:
        vertices = index.vertices().drop("in_weight")
        initial = vertices.withColumns(dict.fromkeys(dampings, lit(INITIAL_RANK)))
        return run_updates(index, initial, scores, iterations).select("id", *dampings)


def rank_with_backfill(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
) -> DataFrame:
    """Rank the pruned graph, then backfill the pruned vertices; return `id`, `rank`, `backfilled`.

    Ranks from the first pass stay fixed, so the backfill only needs the edges into pruned vertices.
    """
    fixed_ranks = rank_pruned(edges, iterations, damping, prune_rounds).toDF(
        "id", "frozen"
    )
    ranked_ids = fixed_ranks.select(col("id").alias("dst"))
    backfill_edges = save(
        lookup(edges.select("src", "dst"), ranked_ids, "dst", "left_anti")
    )
    vertices = save(
        degrees(edges)
        .join(fixed_ranks, "id", "left")
        .select("id", col("out_degree").alias("out_weight"), "frozen")
    )
    sources = backfill_edges.select(
        col("src").alias("id"), lit(True).alias("feeds")
    ).distinct()
    initial = vertices.join(sources, "id", "left").filter(
        isnull("frozen") | col("feeds")
    )
    initial = save(initial.withColumn("rank", coalesce("frozen", lit(INITIAL_RANK))))
    with indexed(with_unit_weights(backfill_edges)) as index:
        score = ScoreSpec(damping=damping, fixed=col("frozen"))
        scored = run_updates(index, initial.repartition("id"), [score], iterations)
    backfilled = scored.filter(isnull("frozen")).select(
        "id", "rank", lit(True).alias("backfilled")
    )
    return backfilled.union(fixed_ranks.select("id", "frozen", lit(False)))


def rank_until_converged(
    edges: DataFrame, damping: float = TEXTBOOK_DAMPING, tolerance: float = 0.001
) -> DataFrame:
    """Return `id` and `rank` once every rank is within a relative `tolerance` of its limit.

    Ranks start at 0 and grow over fixed-size batches of updates. Each batch's delta is a
    non-negative linear function of the previous one. So once no vertex's delta exceeds `tolerance`
    times its first delta, that batch and all later ones add at most `tolerance` times the limit.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    score = ScoreSpec(damping=check_convergent_damping(damping))
    delta = col("rank") * (1 - ROUNDING_TOLERANCE) - col("earlier")
    unconverged_count = count_if(delta > tolerance * col("first_gain"))
    if worth_packing(edges):
        return _converge_packed(edges, damping, unconverged_count)
    with indexed(with_unit_weights(edges)) as index:
        with cached(
            index.vertices().select("id", "out_weight", lit(0.0).alias("rank"))
        ) as initial:
            first_batch = ScorePropagator(index, initial, [score]).update(
                initial, UPDATES_PER_CHECKPOINT
            )
            state = LoopState(first_batch.withColumn("first_gain", col("rank")))
        while True:
            previous = state.frame.withColumn("earlier", col("rank"))
            current = ScorePropagator(index, previous, [score]).update(
                previous, UPDATES_PER_CHECKPOINT
            )
            state.advance(current, UPDATES_PER_CHECKPOINT, unsettled=unconverged_count)
            if not state.figures["unsettled"]:
                return state.frame.select("id", "rank")


def rank_as_probability(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = TEXTBOOK_DAMPING,
) -> DataFrame:
    """Return `id` and `rank` summing to 1, redistributing dangling mass over all vertices."""
    score = ScoreSpec(damping=damping)
    dangling_mass = F.sum(when(isnull("out_weight"), col("rank")).otherwise(0.0))
    # Iterate on probabilities scaled by the vertex count so that the standard update applies.
    with indexed(with_unit_weights(edges)) as index:
        initial = with_start_ranks(index.vertices().drop("in_weight"))
        state = LoopState(initial, vertices=count("*"), stranded=dangling_mass)
        vertex_count = max(1, state.figures["vertices"])
        for _ in range(check_count("iterations", iterations)):
            dangling_share = damping * (state.figures["stranded"] or 0.0) / vertex_count
            updated = ScorePropagator(index, state.frame, [score]).update(state.frame)
            state.advance(
                updated.withColumn("rank", col("rank") + dangling_share),
                stranded=dangling_mass,
            )
    return state.frame.select("id", (col("rank") / vertex_count).alias("rank"))


def trusted_rank_share(
    edges: DataFrame,
    trusted: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = TEXTBOOK_DAMPING,
) -> DataFrame:
    """Compute each `rank`, the `trusted_rank` originating from `trusted` ids, and their ratio."""
    seeds = trusted.select("id", lit(1.0).alias("trust")).distinct()
    trust = coalesce("trust", lit(0.0))
    scores = [
        ScoreSpec("rank", damping),
        ScoreSpec("trusted_rank", damping, base=trust),
    ]
    with indexed(with_unit_weights(edges)) as index:
        vertices = index.vertices().drop("in_weight").join(seeds, "id", "left")
        initial = with_start_ranks(vertices).withColumn("trusted_rank", trust)
        scored = run_updates(index, initial, scores, iterations)
    trusted_share = try_divide("trusted_rank", "rank").alias("trusted_share")
    return scored.select("id", "rank", "trusted_rank", trusted_share)


def build_convergence_report(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = TEXTBOOK_DAMPING,
) -> DataFrame:
    """Report the total rank, dangling rank, and total and maximum rank change per `iteration`."""
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    abs_change = F.abs(col("rank") - col("earlier"))
    dangling_rank = when(isnull("out_weight"), col("rank")).otherwise(0.0)
    with indexed(with_unit_weights(edges)) as index:
        initial = with_start_ranks(index.vertices().drop("in_weight"))
        history = run_updates_with_history(
            index, initial, [ScoreSpec(damping=damping)], iterations
        )
        updates = union_all(
            current.withColumn("iteration", lit(iteration)).join(
                previous.select("id", col("rank").alias("earlier")).hint(
                    "shuffle_hash"
                ),
                "id",
            )
            for iteration, (previous, current) in enumerate(pairwise(history), start=1)
        )
        report = updates.groupBy("iteration").agg(
            F.sum("rank").alias("total_rank"),
            F.sum(dangling_rank).alias("dangling_rank"),
            F.sum(abs_change).alias("total_change"),
            F.max(abs_change).alias("max_change"),
        )
        return save(report)


def hubs_and_authorities(
    edges: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Compute HITS (Kleinberg, 1999): `id`, `hub` and `authority`, each score summing to 1.

    A vertex's authority sums its sources' hub scores, and its hub sums its targets' authorities.
    Normalization commutes with these sums, so it is only applied periodically to prevent overflow.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, not {iterations}")
    weighted_edges = with_unit_weights(edges)
    authority_agg = expr("sum(hub * weight) AS authority")
    hub_agg = expr("sum(authority * weight) AS hub")
    total_authority = F.sum("authority")
    with indexed(weighted_edges) as forward, indexed(
        reverse_edges(weighted_edges)
    ) as backward:
        in_degrees = backward.links.groupBy("id").agg(
            expr("double(sum(weight)) AS authority")
        )
        state = LoopState(in_degrees, total=total_authority)
        while steps := min(
            iterations - 1 - state.steps, HITS_ITERATIONS_PER_CHECKPOINT
        ):
            authorities = _normalize_score(state, "authority")
            for _ in range(steps):
                authorities = forward.receive(
                    backward.receive(authorities, hub_agg), authority_agg
                )
            state.advance(authorities, steps, total=total_authority)
        authorities = _normalize_score(state, "authority")
        hub_state = LoopState(
            backward.receive(authorities, hub_agg), total=F.sum("hub")
        )
    scores = _normalize_score(hub_state, "hub").join(authorities, "id", "full")
    return scores.fillna(0.0, ["hub", "authority"])


def _converge_packed(
    edges: DataFrame, damping: float, unconverged_count: Column
) -> DataFrame:
    with packed(edges) as flow:
        initial = flow.start(0.0)
        first_batch = previous = flow.update(initial, damping, UPDATES_PER_CHECKPOINT)
        initial.discard()
        while True:
            current = flow.update(previous, damping, UPDATES_PER_CHECKPOINT)
            comparison = flow.side_by_side(
                rank=current, earlier=previous, first_gain=first_batch
            )
            remaining_count = comparison.agg(unconverged_count).first()[0]
            if previous is not first_batch:
                previous.discard()
            if not remaining_count:
                first_batch.discard()
                return unpacked(current.frame)
            previous = current


def _normalize_score(state: LoopState, score_col: str) -> DataFrame:
    return state.frame.withColumn(
        score_col, col(score_col) / (state.figures["total"] or 1.0)
    )
