"""Batch queries that apply the link change log."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables, upserts
from linkloom.operators import changes
from linkloom.operators.graph import count_parallel_edges
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.inputs import read_crawl_edges
from linkloom.queries.sql_parts import (
    EDGES_CTE,
    MERGED_EDGES_CTE,
    PUBLISHED_START_RANK_EXPR,
    VALID_CHANGES_CTE,
    build_ranking_cte,
)
from linkloom.sources.tables import read_table


def merge_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a copy of the edge table and count edges per `(src, dst)` pair."""
    version = upserts.merge_link_changes(
        read_table(spark, data_dir, "link_changes"),
        new_scratch_path(spark, "edges"),
        initial=read_table(spark, data_dir, "link_edges"),
    )
    return count_parallel_edges(version.read("edges"))


MERGE_LINK_CHANGES_SQL = f"""
WITH {MERGED_EDGES_CTE} SELECT src, dst, count(*) AS copies FROM merged GROUP BY ALL"""


def rerank_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the updated graph cheaply with three iterations, warm-started from published ranks."""
    return changes.rerank_after_changes(
        read_crawl_edges(spark, data_dir),
        read_table(spark, data_dir, "link_changes"),
        read_table(spark, data_dir, "published_ranks"),
    )


RERANK_AFTER_CHANGES_SQL = f"""
WITH RECURSIVE {MERGED_EDGES_CTE}, {build_ranking_cte("ranks", "merged", updates=3, start=PUBLISHED_START_RANK_EXPR)}
SELECT id, ranks_steps.rank AS start_rank, ranks.rank
FROM ranks JOIN ranks_steps USING (id) WHERE iteration = 0"""


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's validity intervals, for point-in-time reconstruction of the graph."""
    return changes.link_lifetimes(read_table(spark, data_dir, "link_changes"))


LINK_LIFETIMES_SQL = f"""
WITH {VALID_CHANGES_CTE},
instants AS (SELECT src, dst, changed_at, arg_max(op, change_id) AS op FROM changes GROUP BY ALL),
turns AS (
  FROM instants QUALIFY op <> lag(op, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY changed_at))
SELECT src, dst, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY src, dst ORDER BY changed_at) AS valid_to
FROM turns QUALIFY op = 'add'"""


def weekly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rank time series from end-of-week snapshots of the graph."""
    version = tables.backfill_weekly_ranks(
        read_table(spark, data_dir, "link_edges"),
        read_table(spark, data_dir, "link_changes"),
        new_scratch_path(spark, "weeks"),
    )
    return version.read("series")


WEEKLY_RANKS_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {VALID_CHANGES_CTE},
dated AS (
  SELECT *, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS monday FROM changes),
weeks AS (SELECT DISTINCT monday AS week FROM dated),
crawled AS (SELECT unnest((SELECT list(week) FROM weeks)) AS week, src, dst FROM edges),
decided AS (
  SELECT week, src, dst, arg_max(op, (changed_at, change_id)) AS op
  FROM weeks JOIN dated ON monday <= week GROUP BY ALL),
graphs AS (
  SELECT {{'week': week, 'id': src}} AS src, {{'week': week, 'id': dst}} AS dst
  FROM (
    FROM crawled ANTI JOIN (FROM decided WHERE op = 'remove') USING (week, src, dst)
    UNION ALL
    SELECT week, src, dst FROM decided ANTI JOIN edges USING (src, dst) WHERE op = 'add')),
{build_ranking_cte("ranks", "graphs")}
SELECT ranks.id.week AS week_start, ranks.id.id AS id, rank FROM ranks"""
