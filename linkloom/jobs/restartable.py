"""A checkpointed ranking job that can be stopped at any time and resumed without repeating work.

Each stage is published separately, so partial output from an interrupted stage is never read::

    <output>/graph       the pruned graph and the run parameters
    <output>/snapshots   one version per iteration, numbered by iteration
    <output>             the final ranking
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from linkloom.jobs.publishing import admit, job_output
from linkloom.operators.flow import ScorePropagator, ScoreSpec
from linkloom.operators.graph import screen_edges, with_unit_weights
from linkloom.operators.pruning import prune_dangling
from linkloom.operators.ranking import with_start_ranks
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_count,
    check_ranking_parameters,
)
from linkloom.plans.loops import cached, indexed
from linkloom.sources.outputs import Output, Version


def rank_restartably(
    table: DataFrame,
    output: str,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    stop_after: int | None = None,
) -> Version | None:
    """Rank an edge table, resuming from the latest complete snapshot under `output`.

    Writes `ranking` and a `run` JSON file, where `resumed_from` is the iteration this run resumed
    from. Snapshots created with different parameters or edges are rejected. If `stop_after` is
    less than `iterations`, the run pauses after that iteration and returns None.
    """
    check_ranking_parameters(prune_rounds, iterations, damping)
    last_iteration = iterations
    if stop_after is not None:
        last_iteration = min(iterations, check_count("stop_after", stop_after))
    spark = table.sparkSession
    parameters = {
        "prune_rounds": prune_rounds,
        "iterations": iterations,
        "damping": damping,
        "edges": _fingerprint(screen_edges(table).accepted),
    }
    graph = _pruned_graph(table, f"{output}/graph", parameters)
    if published := Output(spark, output).latest():
        return published
    snapshots = Output(spark, f"{output}/snapshots")
    checkpoint = snapshots.latest()
    if checkpoint is None or checkpoint.number < last_iteration:
        _add_snapshots(graph.read("edges"), snapshots, last_iteration, damping)
    if last_iteration < iterations:
        return None
    with job_output(spark, output) as version:
        version.write("ranking", snapshots.current().read("ranks").select("id", "rank"))
        version.write_json(
            "run", {**parameters, "resumed_from": checkpoint and checkpoint.number}
        )
    return version


def _fingerprint(edges: DataFrame) -> str:
    """Return a `count:checksum` fingerprint of the edges, independent of row order or file layout."""
    edge_hash = xxhash64("src", "dst").cast("decimal(38)")
    count, checksum = edges.agg(F.count("*"), F.sum(edge_hash)).first()
    return f"{count}:{checksum}"


def _pruned_graph(table: DataFrame, graph_dir: str, parameters: dict) -> Version:
    if graph := Output(table.sparkSession, graph_dir).latest():
        if (saved_parameters := graph.read_json("parameters")) != parameters:
            raise ValueError(
                f"{graph_dir} belongs to a run with {saved_parameters}, not {parameters}"
            )
        return graph
    with job_output(table.sparkSession, graph_dir) as graph:
        edges = admit(screen_edges(table), graph)
        graph.write("edges", prune_dangling(edges, parameters["prune_rounds"]))
        graph.write_json("parameters", parameters)
    return graph


def _add_snapshots(
    edges: DataFrame, snapshots: Output, last_iteration: int, damping: float
) -> None:
    with (
        indexed(with_unit_weights(edges)) as index,
        cached(index.vertices().drop("in_weight")) as vertices,
    ):
        propagator = ScorePropagator(index, vertices, [ScoreSpec(damping=damping)])
        snapshot = snapshots.latest()
        for iteration in range(
            snapshot.number + 1 if snapshot else 0, last_iteration + 1
        ):
            ranks = (
                propagator.update(snapshot.read("ranks"))
                if snapshot
                else with_start_ranks(vertices)
            )
            with snapshots.publish(iteration) as snapshot:
                snapshot.write("ranks", ranks)
