"""Ranking jobs that read and write text files: the full pipeline and its four standalone stages.

edge lists --clean--> edge lists --build--> state --iterate--> state --export--> ranking
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from linkloom.functions.lines import (
    format_edge_line,
    format_links,
    parse_state_id,
    format_state_line,
    parse_state_rank_text,
)
from linkloom.jobs.publishing import admit, job_output
from linkloom.operators.adjacency import adjacency, adjacency_to_edges, init_graph_state
from linkloom.operators.pruning import find_dead_ends, drop_dead_ends, edges_by_round
from linkloom.operators.ranking import rank_history, compute_state_rank_history
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_count,
    check_ranking_parameters,
)
from linkloom.plans.scratch import save
from linkloom.plans.skew import PIECE, find_hot_keys, lookup
from linkloom.sources.edge_lists import split_valid_edge_lines
from linkloom.sources.graph_states import (
    parse_state_lines,
    split_valid_state_lines,
    write_graph_state,
)
from linkloom.sources.outputs import Version
from linkloom.sources.rankings import write_ranking
from linkloom.sources.text import ValidationSplit, read_lines, write_line_snapshots


def rank_edge_list(
    spark: SparkSession,
    edge_lists: str,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int = DEFAULT_PRUNE_ROUNDS,
) -> Version:
    """Compute a sorted ranking from raw edge lists, saving snapshots of every stage.

    Writes text files to the `edges/round=<k>`, `state/iteration=<k>` and `ranking` folders.
    """
    check_ranking_parameters(prune_rounds, iterations, damping)
    with job_output(spark, output) as version:
        write_run(
            edge_lists,
            version,
            iterations,
            damping,
            prune_rounds,
            _snapshot_rounds(prune_rounds),
        )
    return version


def write_run(
    edge_lists: str,
    version: Version,
    iterations: int,
    damping: float,
    rounds: int,
    snapshot_rounds: range,
) -> None:
    """Write the `rank_edge_list` outputs to `version`, with edge snapshots for `snapshot_rounds`."""
    lines = read_lines(version.spark, edge_lists)
    edges = save(admit(split_valid_edge_lines(lines, for_state=True), version))
    edges = drop_dead_ends(
        edges, _write_pruned_edges(edges, version, rounds, snapshot_rounds)
    )
    history = rank_history(edges, iterations, damping)
    _write_states(history, adjacency(edges), edges, version, range(iterations + 1))
    write_ranking(
        history.filter(col("iteration") == iterations), version.folder("ranking")
    )


def clean_edge_list(
    spark: SparkSession,
    edge_lists: str,
    output: str,
    prune_rounds: int = DEFAULT_PRUNE_ROUNDS,
) -> Version:
    """Prune dead ends from raw edge lists.

    Writes the edges remaining after each round as edge lists in `edges/round=<k>`.
    """
    check_count("prune_rounds", prune_rounds)
    with job_output(spark, output) as version:
        edges = save(
            admit(split_valid_edge_lines(read_lines(spark, edge_lists)), version)
        )
        _write_pruned_edges(
            edges, version, prune_rounds, _snapshot_rounds(prune_rounds)
        )
    return version


def build_graph_state(spark: SparkSession, edge_lists: str, output: str) -> Version:
    """Build each vertex's adjacency list and initial rank from edge lists.

    Writes graph-state files to the `state` folder.
    """
    with job_output(spark, output) as version:
        edges = admit(
            split_valid_edge_lines(read_lines(spark, edge_lists), for_state=True),
            version,
        )
        write_graph_state(init_graph_state(edges), version.folder("state"))
    return version


def resume_ranking(
    spark: SparkSession,
    state_files: str,
    output: str,
    saved_iteration: int = 0,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Resume ranking from saved graph-state files up to a later iteration.

    Writes a resumable `state/iteration=<k>` snapshot for each new iteration. Duplicate ids keep the
    lexicographically greatest line, and a link target without a line starts at the initial rank.
    """
    remaining_iterations = iterations - check_count("saved_iteration", saved_iteration)
    if remaining_iterations < 1:
        raise ValueError(
            f"iteration {iterations} does not come after {saved_iteration}"
        )
    check_ranking_parameters(None, remaining_iterations, damping)
    with job_output(spark, output) as version:
        state = parse_state_lines(
            admit(deduplicate_state_lines(read_lines(spark, state_files)), version)
        )
        history = compute_state_rank_history(state, remaining_iterations, damping)
        iteration = col("iteration")
        new_history = history.filter(iteration > 0).withColumn(
            "iteration", iteration + saved_iteration
        )
        snapshot_iterations = range(saved_iteration + 1, iterations + 1)
        _write_states(
            new_history, state, adjacency_to_edges(state), version, snapshot_iterations
        )
    return version


def export_ranking(
    spark: SparkSession, state_files: str, output: str, as_text: bool = False
) -> Version:
    """Export graph-state files as a single human-readable ranking in ascending rank order.

    Writes the `ranking` folder. With `as_text`, ranks are kept verbatim and sorted as strings.
    """
    with job_output(spark, output) as version:
        lines = admit(split_valid_state_lines(read_lines(spark, state_files)), version)
        rank = parse_state_rank_text(col("line")).cast(
            "string" if as_text else "double"
        )
        ranks = lines.select(
            rank.alias("rank"), parse_state_id(col("line")).alias("id")
        )
        write_ranking(ranks, version.folder("ranking"), as_text)
    return version


def deduplicate_state_lines(lines: DataFrame) -> ValidationSplit:
    """Keep the lexicographically greatest valid line per id; reject the rest with a `copies` count."""
    line_counts = save(lines.groupBy("line").agg(count("*").alias("copies")))
    valid, invalid = split_valid_state_lines(line_counts)
    lines_with_id = valid.withColumn("id", parse_state_id(col("line")))
    max_lines = save(lines_with_id.groupBy("id").agg(F.max("line").alias("winner")))
    superseded = lookup(lines_with_id, max_lines, "id").selectExpr(
        "line", "copies - int(line = winner) AS copies", "'superseded' AS problem"
    )
    rejected = invalid.unionByName(superseded.filter("copies > 0"))
    return ValidationSplit(max_lines.selectExpr("winner AS line"), rejected)


def _snapshot_rounds(rounds: int) -> range:
    """Return rounds 1 through `rounds`, or only round 0 if `rounds` is 0."""
    return range(min(1, rounds), rounds + 1)


def _write_pruned_edges(
    edges: DataFrame, version: Version, rounds: int, snapshot_rounds: range
) -> DataFrame:
    """Write the edges remaining after each of `snapshot_rounds`; return dead ends from all rounds."""
    dead_ends = find_dead_ends(edges, rounds)
    lines = edges.select("dst", format_edge_line(col("src"), col("dst")).alias("line"))
    snapshots = edges_by_round(lines, dead_ends, snapshot_rounds)
    write_line_snapshots(snapshots, version.folder("edges"), "round", snapshot_rounds)
    return dead_ends


def _write_states(
    history: DataFrame,
    adjacency_lists: DataFrame,
    edges: DataFrame,
    version: Version,
    snapshot_iterations: range,
) -> None:
    formatted_links = adjacency_lists.select(
        "id", format_links(col("links")).alias("links")
    )
    join_keys = ["id"]
    if hot_keys := find_hot_keys(edges, "src"):
        # Salt hot keys by iteration to spread a high-degree vertex's snapshots across tasks.
        is_hot_key = hot_keys.pieces("id") > 1
        salts = when(is_hot_key, lit(list(snapshot_iterations))).otherwise(lit([0]))
        formatted_links = formatted_links.withColumn(PIECE, explode(salts))
        join_keys = ["id", PIECE]
        history = history.withColumn(
            PIECE, when(is_hot_key, col("iteration")).otherwise(0)
        )
    line = format_state_line(col("id"), col("rank"), coalesce("links", lit("")))
    snapshots = history.join(formatted_links, join_keys, "left").withColumn(
        "line", line
    )
    write_line_snapshots(
        snapshots, version.folder("state"), "iteration", snapshot_iterations
    )
