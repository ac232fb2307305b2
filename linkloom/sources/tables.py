"""Schemas and readers for a crawl's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "link_edges": "src BIGINT, dst BIGINT, weight DOUBLE",
    "link_changes": (
        "change_id BIGINT, src BIGINT, dst BIGINT, op STRING,"
        " changed_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "vertex_info": "id BIGINT, site STRING, url STRING",
    "published_ranks": "id BIGINT, rank DOUBLE",
    "blocked_vertices": "id BIGINT, reason STRING",
    "spam_labels": "id BIGINT, is_spam BOOLEAN, fold INT",
    "topic_members": "topic STRING, id BIGINT",
    "edge_lines": "file_name STRING, line_no BIGINT, line STRING",
    "saved_state": "id STRING, rank DOUBLE, links ARRAY<STRING>",
    "retired_ids": "id STRING",
    "state_lines": "file_name STRING, line_no BIGINT, line STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, with the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the same table as `read_table`, as a stream."""
    # The streaming file source needs a folder or a glob; a glob also matches a single file.
    return stream_folder(spark, f"{data_dir}/{{{table_name}.parquet}}", table_name)
