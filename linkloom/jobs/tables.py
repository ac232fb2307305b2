"""Jobs that derive tables from an edge table."""

from pyspark.sql import DataFrame

from linkloom.jobs.publishing import admit, job_output
from linkloom.operators.adjacency import LINKS_PER_PAGE, paginate_adjacency_lists
from linkloom.operators.changes import compute_weekly_ranks
from linkloom.operators.encoding import encode_edges, build_id_dictionary
from linkloom.operators.graph import reverse_edges, screen_edges
from linkloom.operators.pruning import prune_history
from linkloom.operators.ranking import rank_history, rank_pruned, with_positions
from linkloom.operators.sampling import sample_edges
from linkloom.operators.shards import assign_shards
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_ranking_parameters,
)
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup
from linkloom.sources.outputs import Version


def rank_edge_table(
    table: DataFrame,
    output: str,
    src: str = "src",
    dst: str = "dst",
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Prune, rank and sort the vertices of any table with source and destination id columns.

    Writes `ranking` with `position`, `id` and `rank` in ascending order. The id type is preserved.
    """
    check_ranking_parameters(prune_rounds, iterations, damping)
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(table, src, dst), version)
        ranks = rank_pruned(edges, iterations, damping, prune_rounds)
        version.write("ranking", with_positions(ranks))
    return version


def snapshot_pruning(
    table: DataFrame, output: str, prune_rounds: int = DEFAULT_PRUNE_ROUNDS
) -> Version:
    """Write the edges of every pruning round to the `history` table, partitioned by `round`."""
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(table), version)
        version.write("history", prune_history(edges, prune_rounds), "round")
    return version


def snapshot_ranks(
    table: DataFrame,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Write the ranks after every iteration to the `history` table, partitioned by `iteration`."""
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(table), version)
        version.write("history", rank_history(edges, iterations, damping), "iteration")
    return version


def backfill_weekly_ranks(
    table: DataFrame,
    changes: DataFrame,
    output: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Write the ranks for each week of a change log to `series`, partitioned by `week_start`."""
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(table), version)
        version.write(
            "series",
            compute_weekly_ranks(edges, changes, iterations, damping),
            "week_start",
        )
    return version


def index_backlinks(
    table: DataFrame, output: str, page_size: int = LINKS_PER_PAGE
) -> Version:
    """Write paginated backlinks to the `index` table, with columns `id`, `page` and `sources`."""
    with job_output(table.sparkSession, output) as version:
        pages = paginate_adjacency_lists(
            reverse_edges(admit(screen_edges(table), version)), page_size
        )
        # Sort each file so that a lookup by id can skip nearly all row groups.
        sorted_pages = pages.sortWithinPartitions("id", "page")
        version.write("index", sorted_pages.withColumnRenamed("links", "sources"))
    return version


def encode_vertex_ids(table: DataFrame, output: str) -> Version:
    """Encode vertex ids as dense integers and write the `dictionary` and `edges` tables."""
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(save(table)), version)
        version.write("dictionary", build_id_dictionary(edges))
        version.write("edges", encode_edges(edges, version.read("dictionary")))
    return version


def partition_graph(
    table: DataFrame, output: str, shards: int = 16, imbalance: float = 0.1
) -> Version:
    """Partition a graph into balanced shards with few cross-shard edges.

    Writes the `assignment` and `edges` tables. Edges are partitioned by their source's `shard`.
    """
    with job_output(table.sparkSession, output) as version:
        edges = admit(screen_edges(table), version)
        version.write("assignment", assign_shards(edges, shards, imbalance))
        src_shards = version.read("assignment").selectExpr("id AS src", "shard")
        version.write("edges", lookup(edges, src_shards, "src"), "shard")
    return version


def sample_graph(
    table: DataFrame, output: str, share: float = 0.1, seed: int = 0
) -> Version:
    """Write a representative sample of the graph to the `edges` table."""
    with job_output(table.sparkSession, output) as version:
        version.write(
            "edges", sample_edges(admit(screen_edges(table), version), share, seed)
        )
    return version
