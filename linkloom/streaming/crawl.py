"""Streaming jobs that process edges from a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.operators.graph import degrees, screen_edges
from linkloom.plans.loops import cached
from linkloom.sources.edge_lists import split_valid_edge_lines
from linkloom.sources.tables import FILES_PER_BATCH
from linkloom.streaming.running import start_stream
from linkloom.streaming.sinks import AppendTable, UpsertTable, quarantine_table


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream `file_name` and `line` from the text files that arrive in a folder."""
    reader = spark.readStream.schema("value STRING").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(folder).selectExpr(
        "_metadata.file_name AS file_name", "value AS line"
    )


def ingest_edges(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Parse each `line`, append valid edges to a table and quarantine malformed lines."""
    edge_sink = AppendTable(lines.sparkSession, f"{folder}/edges")
    quarantine = quarantine_table(lines.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            accepted, rejected = split_valid_edge_lines(batch)
            quarantine.write(rejected, batch_id)
            edge_sink.write(accepted, batch_id)

    return start_stream(lines, folder, write_batch, every)


def read_ingested_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Read the edges appended by `ingest_edges`."""
    return AppendTable(spark, f"{folder}/edges").read()


def track_dangling(
    edges: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert running degree counts for all vertices to track which ones are dangling."""
    vertex_degrees = degrees(screen_edges(edges).accepted)
    return start_stream(
        vertex_degrees, folder, _degree_table(edges.sparkSession, folder).write, every
    )


def read_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Read `id` and `in_degree` for vertices with no out-edges yet (the crawl frontier)."""
    return (
        _degree_table(spark, folder)
        .read()
        .filter("out_degree = 0")
        .select("id", "in_degree")
    )


def _degree_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/degrees", ["id"])
