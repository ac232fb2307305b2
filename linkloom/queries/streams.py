"""Queries that run a stream over all available input and return its sink table."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import count_parallel_edges
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.sql_parts import (
    DEGREES_CTE,
    EDGE_LIST_CTE,
    MERGED_EDGES_CTE,
    VALID_CHANGES_CTE,
    build_ranking_cte,
)
from linkloom.sources.tables import read_table, stream_table
from linkloom.streaming import crawl, links, monitors


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest edge-list lines exactly once and count the occurrences of each stored edge."""
    folder = new_scratch_path(spark, "ingest")
    crawl.ingest_edges(
        stream_table(spark, data_dir, "edge_lines"), folder
    ).awaitTermination()
    return count_parallel_edges(crawl.read_ingested_edges(spark, folder))


STREAM_EDGE_INGEST_SQL = f"""
WITH {EDGE_LIST_CTE} SELECT src, dst, count(*) AS copies FROM listed GROUP BY ALL"""


def stream_dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dangling vertices of a streamed crawl, which form the crawl frontier."""
    folder = new_scratch_path(spark, "dangling")
    crawl.track_dangling(
        stream_table(spark, data_dir, "link_edges"), folder
    ).awaitTermination()
    return crawl.read_dangling(spark, folder)


STREAM_DANGLING_VERTICES_SQL = f"""
WITH {DEGREES_CTE} SELECT id, in_degree FROM degrees WHERE out_degree = 0"""


def stream_current_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every changed link, handling out-of-order changes."""
    folder = new_scratch_path(spark, "links")
    links.track_links(_read_change_stream(spark, data_dir), folder).awaitTermination()
    return links.read_links(spark, folder)


STREAM_CURRENT_LINKS_SQL = f"""
WITH {VALID_CHANGES_CTE} SELECT src, dst, op = 'add' AS present, change_id, changed_at FROM latest"""


def stream_rank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ranking from streamed link changes and return the latest ranks."""
    folder = new_scratch_path(spark, "refresh")
    base_edges = read_table(spark, data_dir, "link_edges")
    links.refresh_ranks(
        _read_change_stream(spark, data_dir), base_edges, folder
    ).awaitTermination()
    return links.read_refreshed_ranks(spark, folder)


STREAM_RANK_REFRESH_SQL = f"""
WITH RECURSIVE {MERGED_EDGES_CTE}, {build_ranking_cte("ranks", "merged")} SELECT * FROM ranks"""


def stream_hourly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count additions, removals and late arrivals per hour to show when ranks need a refresh."""
    folder = new_scratch_path(spark, "churn")
    monitors.track_churn(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitors.read_churn(spark, folder)


STREAM_HOURLY_CHURN_SQL = f"""
WITH {VALID_CHANGES_CTE}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 600000000) AS late
FROM changes GROUP BY hour_start"""


def stream_link_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices that gain links from many sources within an hour, a sign of manipulation."""
    folder = new_scratch_path(spark, "bursts")
    monitors.track_bursts(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitors.read_bursts(spark, folder)


STREAM_LINK_BURSTS_SQL = f"""
WITH {VALID_CHANGES_CTE},
windowed AS (
  SELECT to_timestamp((floor(epoch(changed_at) / 900) - unnest(range(4))) * 900) AS window_start, *
  FROM changes WHERE op = 'add' AND src <> dst)
SELECT window_start, dst, count(DISTINCT src) AS source_count
FROM windowed GROUP BY ALL HAVING source_count >= 20"""


def stream_short_lived_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links removed within an hour of being added, so they can be excluded from ranking."""
    folder = new_scratch_path(spark, "short-lived")
    monitors.track_short_lived_links(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitors.read_short_lived_links(spark, folder)


STREAM_SHORT_LIVED_LINKS_SQL = f"""
WITH {VALID_CHANGES_CTE}
SELECT a.change_id, src, dst, a.changed_at AS added_at, min(r.changed_at) AS removed_at
FROM changes a JOIN changes r USING (src, dst)
WHERE a.op = 'add' AND r.op = 'remove'
  AND epoch_us(r.changed_at) - epoch_us(a.changed_at) BETWEEN 1 AND 3600000000
GROUP BY ALL"""


def stream_blocked_link_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for every new link to or from a blocked vertex."""
    folder = new_scratch_path(spark, "alerts")
    blocked = read_table(spark, data_dir, "blocked_vertices")
    monitors.alert_blocked_links(
        _read_change_stream(spark, data_dir), blocked, folder
    ).awaitTermination()
    return monitors.read_blocked_link_alerts(spark, folder)


STREAM_BLOCKED_LINK_ALERTS_SQL = f"""
WITH {VALID_CHANGES_CTE}, blocked AS (SELECT id FROM blocked_vertices WHERE id IS NOT NULL)
SELECT change_id, src, dst, changed_at,
       CASE WHEN src NOT IN (FROM blocked) THEN 'dst' WHEN dst NOT IN (FROM blocked) THEN 'src'
            ELSE 'both' END AS blocked_end
FROM changes WHERE op = 'add' AND (src IN (FROM blocked) OR dst IN (FROM blocked))"""


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "link_changes")
