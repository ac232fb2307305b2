"""Streaming jobs that keep the graph and its ranking in sync with a link change log."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.changes import (
    LINK,
    apply_latest_changes,
    get_latest_changes,
    split_valid_changes,
)
from linkloom.operators.graph import screen_edges
from linkloom.operators.ranking import rank_vertices
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    check_ranking_parameters,
)
from linkloom.plans.loops import bounded_tasks, cached
from linkloom.plans.scratch import save
from linkloom.streaming.running import start_stream
from linkloom.streaming.sinks import OverwriteTable, UpsertTable, quarantine_table


def track_links(
    changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest change for each link and quarantine invalid changes.

    The sink keeps the latest change per key, so the stream is stateless and needs no watermark.
    """
    return start_stream(
        changes, folder, _make_link_writer(changes.sparkSession, folder), every
    )


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read each changed link with its `present` flag and latest `change_id` and `changed_at`."""
    return _link_table(spark, folder).read()


def refresh_ranks(
    changes: DataFrame,
    table: DataFrame,
    folder: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    every: str | None = None,
) -> StreamingQuery:
    """After each batch, publish the ranking of an edge table with all changes so far applied."""
    check_ranking_parameters(None, iterations, damping)
    spark = changes.sparkSession
    write_links = _make_link_writer(spark, folder)
    ranking_sink = OverwriteTable(spark, f"{folder}/ranking")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_links(batch, batch_id)
        if not ranking_sink.has(batch_id):
            merged = apply_latest_changes(
                screen_edges(table).accepted, read_links(spark, folder)
            )
            # Bind the edges to the stream's session so loop settings don't affect other queries.
            edges = batch.select(LINK).limit(0).union(merged.select(LINK))
            with bounded_tasks(edges.sparkSession, table.count()):
                edges = save(edges)
            ranking_sink.write(rank_vertices(edges, iterations, damping), batch_id)

    return start_stream(changes, folder, write_batch, every)


def read_refreshed_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Read `id` and `rank` from the latest ranking published by `refresh_ranks`."""
    return OverwriteTable(spark, f"{folder}/ranking").read()


def _link_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/links", LINK, newest=["changed_at", "change_id"]
    )


def _make_link_writer(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame, int], None]:
    link_sink = _link_table(spark, folder)
    quarantine = quarantine_table(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine.write(split_valid_changes(batch).rejected, batch_id)
            link_sink.write(get_latest_changes(batch), batch_id)

    return write_batch
