"""Graph partitioning by balanced label propagation (Ugander and Backstrom, 2013).

The goal is evenly loaded shards with a small edge cut. Vertices are first ordered randomly and
split into equal loads. In each round, they propose moving to the shard with most of their
neighbours, and each shard accepts the moves with the highest gain per unit of load, up to its
capacity. Freed capacity only becomes available in the next round, so moves never overload a shard.

Few vertices move per round, so each vertex stores its affinity (total edge weight) to every shard,
and only those that moved send updates along their edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from linkloom.operators.graph import symmetrize_edges, out_degrees
from linkloom.plans.loops import LinkIndex, LoopState, indexed
from linkloom.plans.ordering import with_prefix_sum
from linkloom.plans.scratch import keeps_only_result, save, store_table
from linkloom.plans.skew import lookup, lookup_endpoints

# Limit the vertices that may move per round, or neighbours would oscillate between shards.
MOVING_PERCENT = 70
# Moves are bucketed by priority: this many per doubling of the gain, each split into hash buckets.
CLASSES_PER_DOUBLING = 4
LOTS = 256
# Each shard needs an affinity column. Above this many shards, affinities are recomputed every round.
MAX_TALLIES = 32
# Number of affinity columns that use as much task memory as a plain vertex row.
TALLIES_PER_WIDTH = 4


@keeps_only_result
def assign_shards(
    edges: DataFrame, shards: int = 16, imbalance: float = 0.1, min_gain: float = 0.002
) -> DataFrame:
    """Assign vertices to shards, returning `id`, `shard` (0-based), `vertex_load` and `cut_edges`.

    `vertex_load` is 1 plus the out-degree, and `cut_edges` counts out-edges into other shards. A
    shard's load is at most the greater of `1 + imbalance` times the mean and the mean plus the
    largest vertex load. Stops when a round raises the intra-shard edge fraction by under `min_gain`.
    """
    if shards < 1 or imbalance < 0 or min_gain <= 0:
        raise ValueError(
            "shards and min_gain must be positive, and imbalance not negative"
        )
    loads = save(
        out_degrees(edges).selectExpr(
            "id", "1 + out_degree AS load", "xxhash64(id) dice"
        )
    )
    total_load = loads.agg(F.sum("load")).first()[0] or 1
    initial = with_prefix_sum(loads, ["dice", "id"], "load", "before").selectExpr(
        "id", "load", "dice", f"int(before * {shards} div {total_load}) AS shard"
    )
    edge_weights = (
        symmetrize_edges(edges.filter("src != dst")).groupBy("src", "dst").count()
    )
    affinity_cols = (
        [f"ties_{shard}" for shard in range(shards)] if shards <= MAX_TALLIES else []
    )
    row_width = 1 + len(affinity_cols) // TALLIES_PER_WIDTH
    with indexed(save(edge_weights.toDF("src", "dst", "weight")), row_width) as index:
        assignments = _refine_shards(
            index,
            initial,
            affinity_cols,
            (1 + imbalance) * total_load / shards,
            min_gain,
        )
    edge_shards = lookup_endpoints(
        edges.select("src", "dst"), assignments.select("id", "shard")
    )
    cut_counts = (
        edge_shards.filter("src_shard != dst_shard")
        .groupBy("src")
        .count()
        .toDF("id", "cut_edges")
    )
    return assignments.join(cut_counts, "id", "left").selectExpr(
        "id", "shard", "load AS vertex_load", "coalesce(cut_edges, 0) AS cut_edges"
    )


def _refine_shards(
    index: LinkIndex,
    start: DataFrame,
    affinity_cols: list[str],
    capacity: float,
    min_gain: float,
) -> DataFrame:
    locality = expr("coalesce(try_divide(sum(held), sum(strength)), 1D)")
    initial = save(start).selectExpr(
        "*", "-1 AS former", *(f"0L AS {name}" for name in affinity_cols)
    )
    state = LoopState(
        _with_proposed_moves(index, initial, affinity_cols), inside=locality
    )
    previous_locality = -min_gain
    while state.figures["inside"] >= previous_locality + min_gain:
        previous_locality = state.figures["inside"]
        thresholds = store_table(_compute_move_thresholds(state.frame, capacity))
        reassigned = lookup(state.frame, thresholds.frame, "wish", "left").selectExpr(
            *("id", "load", "xxhash64(dice) AS dice", *affinity_cols),
            "if(claim >= bar, wish, shard) AS shard",
            "shard AS former",
        )
        state.advance(
            _with_proposed_moves(index, reassigned, affinity_cols), inside=locality
        )
        thresholds.discard()
    return save(state.frame.select("id", "shard", "load"))


def _with_proposed_moves(
    index: LinkIndex, assignments: DataFrame, affinity_cols: list[str]
) -> DataFrame:
    """Add each vertex's current and total affinity, target shard (`wish`) and priority (`claim`)."""
    affinities = (
        _update_affinities(index, assignments, affinity_cols)
        if affinity_cols
        else _recompute_affinities(index, assignments)
    )
    gain_bucket = (
        f"floor({CLASSES_PER_DOUBLING} * log2((offered - held + 0.01D) / load))"
    )
    can_move = f"wish != shard AND pmod(dice, 100) < {MOVING_PERCENT}"
    priority = expr(
        f"if({can_move}, {gain_bucket} * {LOTS} + pmod(hash(dice), {LOTS}), NULL)"
    )
    return affinities.withColumn("claim", priority).drop("offered", "former")


def _update_affinities(
    index: LinkIndex, assignments: DataFrame, affinity_cols: list[str]
) -> DataFrame:
    """Like `_recompute_affinities`, but incremental: only use edges of vertices that changed shard."""
    deltas = [
        expr(
            f"sum(if(shard = {shard}, weight, if(former = {shard}, -weight, 0))) AS new_{name}"
        )
        for shard, name in enumerate(affinity_cols)
    ]
    updated_cols = [
        f"{c} + coalesce(new_{c}, 0) AS {c}" if c in affinity_cols else c
        for c in assignments.columns
    ]
    jittered_affinities = ", ".join(
        f"{name} + hash({shard}, dice) / 1e10"
        for shard, name in enumerate(affinity_cols)
    )
    return (
        index.gather(assignments.filter("shard != former"), *deltas, into=assignments)
        .selectExpr(updated_cols)
        .selectExpr(
            "*",
            f"array({', '.join(affinity_cols)}) AS ties",
            f"array({jittered_affinities}) AS appeals",
        )
        .selectExpr(
            "*", "int(array_position(appeals, array_max(appeals))) - 1 AS favourite"
        )
        .selectExpr(
            *assignments.columns,
            "if(ties[favourite] > 0, favourite, NULL) AS wish",
            "ties[favourite] AS offered",
            "ties[shard] AS held",
            f"{' + '.join(affinity_cols)} AS strength",
        )
    )


def _recompute_affinities(index: LinkIndex, assignments: DataFrame) -> DataFrame:
    """Add the target shard (`wish`) and target (`offered`), current (`held`), total (`strength`) affinity."""
    target_shard = expr("max_by(near, ties + hash(near, dice) / 1e10) AS wish")
    affinities = (
        index.follow(assignments.select("id", "shard"))
        .groupBy("dst", "shard")
        .sum("weight")
    )
    return (
        affinities.toDF("id", "near", "ties")
        .join(assignments.hint("shuffle_hash"), "id", "right")
        .groupBy(assignments.columns)
        .agg(
            target_shard,
            expr("max(ties) AS offered"),
            expr("sum(if(near = shard, ties, 0)) AS held"),
            expr("sum(ties) AS strength"),
        )
    )


def _compute_move_thresholds(proposals: DataFrame, capacity: float) -> DataFrame:
    """For each target shard (`wish`), return the lowest priority (`bar`) that fits in `capacity`."""
    # Vertices already in the shard sort first. The window sees one row per bucket, not per vertex.
    stack_expr = "stack(2, shard, double('inf'), wish, double(claim)) AS (wish, claim)"
    requests = proposals.selectExpr(stack_expr, "load")
    cumulative_load = F.sum("load").over(
        Window.partitionBy("wish").orderBy(desc("claim"))
    )
    bucket_loads = (
        requests.dropna().groupBy("wish", "claim").agg(F.sum("load").alias("load"))
    )
    accepted = bucket_loads.withColumn("ahead", cumulative_load).filter(
        col("ahead") <= capacity
    )
    return accepted.groupBy("wish").agg(F.min("claim").alias("bar"))
