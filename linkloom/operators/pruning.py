"""Pruning of dead ends (dangling vertices), which would otherwise leak rank from the graph.

Each round drops every edge whose target has no out-edges, which can create new dead ends. To avoid
rewriting the edges every round, each vertex tracks its remaining out-degree and only new dead ends
send messages to their predecessors. A single final join applies all rounds to the edges.

When full pruning takes many rounds, it switches to a reduced graph: vertices that are known never
to be pruned are excluded, chains of vertices with a single successor are collapsed into one edge,
and the narrow parts of the remaining graph are contracted.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from linkloom.operators.graph import reverse_edges, with_unit_weights
from linkloom.parameters import DEFAULT_PRUNE_ROUNDS, check_count
from linkloom.plans.contraction import shallow_dependencies
from linkloom.plans.loops import (
    LinkIndex,
    LoopState,
    choose_frontier_steps,
    indexed,
    get_steps_per_index,
)
from linkloom.plans.ordering import with_prefix_sum
from linkloom.plans.paths import path_ends
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import fits_broadcast, lookup, repartition_if_small


def find_dead_ends(
    edges: DataFrame, rounds: int | None = DEFAULT_PRUNE_ROUNDS
) -> DataFrame:
    """Find the vertices that have no out-edges at the start of some pruning round.

    Returns `id`, `dead_in` (the first such round, 1-based) and the original `in_degree`. With
    `rounds=None`, pruning continues until no dead ends remain.
    """
    last_round = math.inf if rounds is None else check_count("rounds", rounds)
    with indexed(with_unit_weights(reverse_edges(edges))) as backlinks:
        vertex_rounds = _compute_dead_end_rounds(backlinks, last_round)
        dead_ends = vertex_rounds.filter(col("dead_in") <= last_round)
        return save(dead_ends.select("id", "dead_in", "in_degree"))


def prune_dangling(
    edges: DataFrame, rounds: int | None = DEFAULT_PRUNE_ROUNDS
) -> DataFrame:
    """Return the edges that remain after pruning, preserving all columns and duplicates."""
    return drop_dead_ends(edges, find_dead_ends(edges, rounds))


def drop_dead_ends(edges: DataFrame, dead_ends: DataFrame) -> DataFrame:
    """Drop edges that point to `dead_ends`, the result of `find_dead_ends` on the same edges."""
    targets = dead_ends.select(col("id").alias("dst"))
    remaining_edges = lookup(edges, targets, "dst", "left_anti").select(edges.columns)
    # The result is usually read several times. A filtered scan is cheap to repeat, so materialize
    # it only if the join needs a shuffle.
    return remaining_edges if fits_broadcast(targets) else save(remaining_edges)


def prune_history(edges: DataFrame, rounds: int = DEFAULT_PRUNE_ROUNDS) -> DataFrame:
    """Return `round`, `src` and `dst` for the edges left after each round. Round 0 is the input."""
    edges = edges.select("src", "dst")
    return edges_by_round(edges, find_dead_ends(edges, rounds), range(rounds + 1))


def edges_by_round(edges: DataFrame, dead_ends: DataFrame, rounds: range) -> DataFrame:
    """Explode each edge into one row per round it survives, with `round` as the first column."""
    removal_rounds = dead_ends.select(col("id").alias("dst"), "dead_in")
    return (
        lookup(repartition_if_small(edges), removal_rounds, "dst", "left")
        .withColumn("round", explode(sequence(lit(rounds[0]), lit(rounds[-1]))))
        .filter(isnull("dead_in") | (col("round") < col("dead_in")))
        .select("round", *edges.columns)
    )


def explain_pruned_vertices(edges: DataFrame) -> DataFrame:
    """Report the round in which full pruning removes each vertex and how many in-edges it loses.

    A vertex with no in-edges is removed with its last out-edge, one round before it would become
    a dead end.
    """
    removal_round = col("dead_in") - (col("in_degree") == 0).cast("int")
    return find_dead_ends(edges, rounds=None).select(
        "id",
        removal_round.alias("removed_in"),
        col("in_degree").alias("lost_in_edges"),
        (removal_round <= DEFAULT_PRUNE_ROUNDS).alias("within_default"),
    )


def summarize_pruning(edges: DataFrame) -> DataFrame:
    """Count `dead_ends`, `dropped_edges` and `remaining_edges` per `round` of full pruning."""
    round_stats = (
        find_dead_ends(edges, rounds=None)
        .filter("in_degree > 0")
        .groupBy(col("dead_in").alias("round"))
        .agg(count("*").alias("dead_ends"), F.sum("in_degree").alias("dropped_edges"))
    )
    remaining = edges.count() - col("dropped_before") - col("dropped_edges")
    cumulative_stats = with_prefix_sum(
        round_stats, ["round"], "dropped_edges", "dropped_before"
    )
    return cumulative_stats.select(
        *round_stats.columns, remaining.alias("remaining_edges")
    )


def _compute_dead_end_rounds(backlinks: LinkIndex, last_round: float) -> DataFrame:
    """Compute `dead_in` for every vertex, or null if it still has out-edges in the last round."""
    dead_in = col("dead_in")
    initial_state = backlinks.vertices().selectExpr(
        "id",
        "coalesce(out_weight, 0) AS in_degree",
        "in_weight AS out_edges",
        "if(in_weight IS NULL, 1, NULL) AS dead_in",
    )
    message_aggs = [expr("sum(weight) AS lost"), expr("max(dead_in) AS last_lost_in")]
    update_exprs = [
        "id",
        "in_degree",
        expr("out_edges - coalesce(lost, 0) AS out_edges"),
        expr("if(out_edges = lost, last_lost_in + 1, dead_in) AS dead_in"),
    ]
    state = LoopState(initial_state, vertices=count("*"), frontier=count(dead_in))
    vertex_count = state.figures["vertices"]
    while state.figures["frontier"] and (current_round := state.steps + 1) < last_round:
        steps = choose_frontier_steps(state.figures["frontier"], vertex_count)
        steps = min(steps, last_round - current_round)
        current_df = state.frame
        is_frontier = dead_in >= current_round
        if last_round == math.inf and state.steps >= get_steps_per_index(
            current_df.sparkSession
        ):
            resolved_rounds = _resolve_remaining_dead_ends(
                backlinks, current_df.filter(dead_in.isNull() | is_frontier)
            )
            merged = current_df.join(resolved_rounds, "id", "left")
            return merged.withColumn("dead_in", coalesce("dead_in", "late"))
        for _ in range(steps):
            gathered = backlinks.gather(
                current_df.filter(is_frontier), *message_aggs, into=state.frame
            )
            current_df = gathered.select(update_exprs)
        if current_round + steps == last_round:
            return current_df
        state.advance(
            current_df, steps, frontier=count_if(dead_in == current_round + steps)
        )
    return state.frame


@keeps_only_result
def _resolve_remaining_dead_ends(
    backlinks: LinkIndex, remaining: DataFrame
) -> DataFrame:
    """Finish pruning on a reduced graph and return each dead end's `id` and round (`late`).

    `remaining` contains the vertices that still have out-edges and the frontier of new dead ends.
    """
    edges = save(
        backlinks.follow(remaining).selectExpr("dst AS src", "id AS dst").distinct()
    )
    random_successor = expr("min_by(dst, xxhash64(src, dst)) AS next")
    successors = edges.groupBy(col("src").alias("id")).agg(
        random_successor, count("*").alias("ways")
    )
    successors = save(successors.withColumn("length", lit(1)))
    # A vertex is never pruned if any path from it, or from one of its successors, reaches a cycle.
    cycle_reaching_ids = successors.join(
        path_ends(successors), "id", "left_anti"
    ).selectExpr("id AS dst")
    retained_ids = (
        lookup(edges, save(cycle_reaching_ids), "dst", "left_semi")
        .selectExpr("src AS id")
        .distinct()
    )
    candidates = save(successors.join(retained_ids, "id", "left_anti"))
    chains = path_ends(candidates.filter("ways = 1"))
    branch_edges = lookup(
        edges, candidates.filter("ways > 1").selectExpr("id AS src"), "src", "left_semi"
    )
    frontier = remaining.selectExpr("id", "dead_in AS late").dropna()
    # All frontier vertices share the same round, so one representative can send all their messages.
    representative_id = lit(frontier.agg(F.min("id")).first()[0]).cast(
        remaining.schema["id"].dataType
    )
    branch_paths = lookup(
        branch_edges, chains.withColumnRenamed("id", "dst"), "dst", "left"
    ).selectExpr(
        "coalesce(end, dst) AS id", "src AS fork", "1 + coalesce(length, 0) AS length"
    )
    dependencies = (
        lookup(save(branch_paths), save(frontier), "id", "left")
        .groupBy(when(isnull("late"), col("id")).otherwise(representative_id), "fork")
        .agg(F.max("length"))
        .toDF("src", "dst", "length")
    )
    dead_ends = _propagate_dead_ends(shallow_dependencies(save(dependencies)), frontier)
    chain_dead_ends = lookup(chains, dead_ends.toDF("end", "late"), "end").selectExpr(
        "id", "late + length"
    )
    return dead_ends.union(chain_dead_ends)


def _propagate_dead_ends(dependencies: DataFrame, dead_ends: DataFrame) -> DataFrame:
    """Propagate dead-end rounds through the dependency graph in topological order.

    A vertex becomes a dead end once all of its dependencies have. Its round is the maximum, over
    those dependencies, of the source's round plus `length`.
    """
    pending_counts = dependencies.groupBy(col("dst").alias("id")).agg(
        count("*").alias("awaited")
    )
    initial_state = dead_ends.selectExpr(
        "*", "0L AS awaited", "true AS fresh"
    ).unionByName(pending_counts, True)
    message_aggs = [count("*").alias("arrived"), expr("int(max(late + length)) AS due")]
    update_exprs = [
        "greatest(late, due) AS late",
        "awaited - coalesce(arrived, 0) AS awaited",
        "awaited = arrived AS fresh",
    ]
    with indexed(dependencies) as index:
        state = LoopState(initial_state.repartition("id"), fresh=count_if("fresh"))
        while state.figures["fresh"]:
            gathered = index.gather(
                state.frame.filter("fresh"), *message_aggs, into=state.frame
            )
            state.advance(
                gathered.selectExpr("id", *update_exprs), fresh=count_if("fresh")
            )
        return save(state.frame.filter("awaited = 0").select("id", "late"))
