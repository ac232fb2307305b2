"""Jobs that upsert into a stored table.

Each job reads the table's current version, or `initial` if none exists, and publishes a new one.
Publishing is atomic, so readers never see a partial update, and the jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions.values import has_endpoints
from linkloom.jobs.publishing import admit, job_output
from linkloom.operators.adjacency import upsert_crawled_edges
from linkloom.operators.changes import apply_changes, split_valid_changes
from linkloom.operators.graph import screen_edges
from linkloom.operators.rank_reports import upsert_ranks
from linkloom.operators.ranking import rank_pruned
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
)
from linkloom.sources.edge_lists import split_valid_edge_lines
from linkloom.sources.outputs import Output, Version


def merge_link_changes(
    changes: DataFrame, output: str, initial: DataFrame | None = None
) -> Version:
    """Merge a change log of link additions and removals into the stored `edges` table."""
    spark = changes.sparkSession
    edges = _stored(spark, output, "edges", initial).filter(has_endpoints())
    with job_output(spark, output) as version:
        version.write(
            "edges", apply_changes(edges, admit(split_valid_changes(changes), version))
        )
    return version


def upsert_published_ranks(
    table: DataFrame,
    output: str,
    initial: DataFrame | None = None,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> Version:
    """Rank an edge table and upsert the result into the stored `ranking` table."""
    spark = table.sparkSession
    published_ranks = _stored(spark, output, "ranking", initial)
    with job_output(spark, output) as version:
        ranks = rank_pruned(
            admit(screen_edges(table), version), iterations, damping, prune_rounds
        )
        version.write("ranking", upsert_ranks(published_ranks, ranks))
    return version


def refresh_graph_state(
    lines: DataFrame, output: str, initial: DataFrame | None = None
) -> Version:
    """Upsert the edge-list lines of a new crawl into the stored `state` table."""
    spark = lines.sparkSession
    state = _stored(spark, output, "state", initial)
    with job_output(spark, output) as version:
        version.write(
            "state",
            upsert_crawled_edges(state, admit(split_valid_edge_lines(lines), version)),
        )
    return version


def _stored(
    spark: SparkSession, output: str, name: str, initial: DataFrame | None
) -> DataFrame:
    store = Output(spark, output)
    if initial is not None and store.latest() is None:
        return initial
    return store.current().read(name)
