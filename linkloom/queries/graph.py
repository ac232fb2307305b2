"""Queries on the edges, degrees and dangling vertices of the crawl graph."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import conversions, tables
from linkloom.operators import audits, graph, pruning
from linkloom.operators.adjacency import adjacency
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.inputs import as_text, read_crawl_edges, array_length
from linkloom.queries.sql_parts import (
    DEGREES_CTE,
    EDGES_CTE,
    build_full_pruning_cte,
    build_pruning_cte,
)
from linkloom.sources.tables import read_table
from linkloom.sources.text import read_lines


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge table's size, data quality and skew before ranking."""
    return audits.profile_edge_table(read_table(spark, data_dir, "link_edges"))


GRAPH_PROFILE_SQL = f"""
WITH {DEGREES_CTE}
SELECT (SELECT count(*) FROM link_edges) AS input_rows,
       (SELECT count(*) FROM link_edges WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM edges)) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) AS vertex_count,
       count(*) FILTER (out_degree = 0) AS dangling,
       count(*) FILTER (in_degree = 0) AS unlinked,
       coalesce(max(out_degree), 0) AS max_out_degree,
       coalesce(max(in_degree), 0) AS max_in_degree
FROM degrees"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree and in-degree, with and without duplicate edges."""
    return graph.compute_distinct_degrees(read_crawl_edges(spark, data_dir))


VERTEX_DEGREES_SQL = f"WITH {DEGREES_CTE} SELECT * FROM degrees"


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-degree and out-degree, count vertices with exactly and at least that degree."""
    return graph.compute_degree_distribution(read_crawl_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {DEGREES_CTE},
sides AS (
  SELECT 'in' AS direction, in_degree AS degree FROM degrees
  UNION ALL SELECT 'out', out_degree FROM degrees)
SELECT direction, degree, count(*) AS vertex_count,
       (sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC))::BIGINT AS at_least
FROM sides GROUP BY direction, degree"""


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that have in-links but no out-links."""
    return graph.dangling_vertices(read_crawl_edges(spark, data_dir))


DANGLING_VERTICES_SQL = (
    f"WITH {DEGREES_CTE} SELECT id, in_degree FROM degrees WHERE out_degree = 0"
)


def exclude_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges where neither endpoint is blocked."""
    blocked_vertices = read_table(spark, data_dir, "blocked_vertices")
    return graph.exclude_vertices(read_crawl_edges(spark, data_dir), blocked_vertices)


EXCLUDE_VERTICES_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst FROM edges
ANTI JOIN blocked_vertices a ON a.id = src ANTI JOIN blocked_vertices b ON b.id = dst"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted adjacency list as a delimited string, with its link count."""
    return adjacency(read_crawl_edges(spark, data_dir)).select(
        "id", as_text(), array_length()
    )


ADJACENCY_LISTS_SQL = f"""
WITH {DEGREES_CTE}
SELECT id, coalesce(string_agg(dst::VARCHAR, '#' ORDER BY dst), '') AS links,
       count(dst) AS link_count
FROM degrees LEFT JOIN edges ON src = id GROUP BY id"""


def backlink_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a backlink index, paginated to support lookups of high in-degree vertices."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    index = tables.index_backlinks(
        raw_edges, new_scratch_path(spark, "backlinks")
    ).read("index")
    return index.select(
        "id", "page", array_length("sources", "source_count"), as_text("sources")
    )


BACKLINK_INDEX_SQL = f"""
WITH {EDGES_CTE},
paged AS (
  SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS page
  FROM (SELECT DISTINCT * FROM edges))
SELECT dst AS id, page, count(*) AS source_count,
       string_agg(src::VARCHAR, '#' ORDER BY src) AS sources
FROM paged GROUP BY dst, page"""


def export_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edge table as edge-list files and return the written lines."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    version = conversions.export_edge_list(
        raw_edges, new_scratch_path(spark, "edge-list")
    )
    return read_lines(spark, version.folder("edges"))


EXPORT_EDGE_LIST_SQL = (
    f"WITH {EDGES_CTE} SELECT concat(src, chr(9), dst) AS line FROM edges"
)


def prune_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune dangling vertices until none are left and return the remaining edges."""
    return pruning.prune_dangling(read_crawl_edges(spark, data_dir), rounds=None)


PRUNE_TO_FIXPOINT_SQL = (
    f"WITH RECURSIVE {EDGES_CTE}, {build_full_pruning_cte('kept')} SELECT * FROM kept"
)


def prune_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separately readable edge snapshot per pruning round and return the full history."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    return tables.snapshot_pruning(raw_edges, new_scratch_path(spark, "pruning")).read(
        "history"
    )


PRUNE_HISTORY_SQL = (
    f"WITH RECURSIVE {EDGES_CTE}, {build_pruning_cte('kept')} SELECT * FROM kept_rounds"
)


def prune_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges removed per pruning round, to help tune the number of rounds."""
    return pruning.summarize_pruning(read_crawl_edges(spark, data_dir))


PRUNE_SUMMARY_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {build_full_pruning_cte("kept")},
marked AS (
  SELECT round, dst, (round, dst) IN (SELECT (round, src) FROM kept_rounds) AS stays
  FROM kept_rounds)
SELECT marked.round + 1 AS round, count(DISTINCT dst) FILTER (NOT stays) AS dead_ends,
       count(*) FILTER (NOT stays) AS dropped_edges, count(*) FILTER (stays) AS remaining_edges
FROM marked GROUP BY marked.round HAVING dropped_edges > 0"""


def pruned_vertex_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the round that removed each pruned vertex, to explain its absence from the ranking."""
    return pruning.explain_pruned_vertices(read_crawl_edges(spark, data_dir))


PRUNED_VERTEX_REPORT_SQL = f"""
WITH RECURSIVE {DEGREES_CTE}, {build_full_pruning_cte("kept")},
seen AS (SELECT round, unnest([src, dst]) AS id FROM kept_rounds)
SELECT id, max(round) + 1 AS removed_in, in_degree AS lost_in_edges,
       removed_in <= 10 AS within_default
FROM seen JOIN degrees USING (id)
WHERE id NOT IN (SELECT src FROM kept) GROUP BY id, in_degree"""


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled page's distinct link targets, also writing them as an edge list."""
    pages = read_table(spark, data_dir, "pages")
    return conversions.extract_page_links(
        pages, new_scratch_path(spark, "page-links")
    ).read("links")


def partition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as 16 balanced shards and return each vertex's shard assignment."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    return tables.partition_graph(raw_edges, new_scratch_path(spark, "shards")).read(
        "assignment"
    )


def sample_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the graph to 10% of its size with similar density and degrees, for cheap test runs."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    return graph.count_parallel_edges(
        tables.sample_graph(raw_edges, new_scratch_path(spark, "sample")).read("edges")
    )
