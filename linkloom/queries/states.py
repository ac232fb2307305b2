"""Queries on raw edge lists and saved graph states with string vertex ids."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import conversions, tables, upserts
from linkloom.operators import adjacency, audits, graph, ranking
from linkloom.operators.encoding import decode_edges
from linkloom.plans.scratch import new_scratch_path
from linkloom.queries.inputs import as_text, array_length, read_edge_list_edges
from linkloom.queries.sql_parts import EDGE_LIST_CTE, SAVED_STATE_CTE, STATE_LINES_CTE
from linkloom.sources.graph_states import parse_state_lines
from linkloom.sources.tables import read_table
from linkloom.sources.text import read_lines


def validate_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per edge-list file that would fail a strict load or corrupt a graph state."""
    return audits.validate_edge_lines(read_table(spark, data_dir, "edge_lines"))


VALIDATE_EDGE_LIST_SQL = f"""
WITH {EDGE_LIST_CTE},
judged AS (SELECT *, coalesce(field[1] <> '' AND field[2] <> '', false) AS ok FROM fields)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (ok) AS well_formed,
       count(*) FILTER (line = '') AS blank,
       count(*) FILTER (line <> '' AND len(field) = 1) AS one_field,
       count(*) FILTER (NOT ok AND len(field) > 1) AS empty_id,
       count(*) FILTER (ok AND regexp_matches(field[1] || field[2], '[ #]')) AS unsafe_ids,
       min(line_no) FILTER (NOT ok) AS first_bad_line,
       bool_and(ok) AS accepted
FROM judged GROUP BY file_name"""


def vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source and target vertices of the raw edge lists."""
    return graph.vertices(read_edge_list_edges(spark, data_dir))


VERTEX_SET_SQL = (
    f"WITH {EDGE_LIST_CTE} SELECT src AS id FROM listed UNION SELECT dst FROM listed"
)


def encode_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw edges with dense integer ids, then read them back and decode them."""
    version = tables.encode_vertex_ids(
        read_edge_list_edges(spark, data_dir), new_scratch_path(spark, "encoded")
    )
    return decode_edges(version.read("edges"), version.read("dictionary"))


ENCODE_VERTEX_IDS_SQL = f"""
WITH {EDGE_LIST_CTE},
numbers AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS number
  FROM (SELECT src AS id FROM listed UNION SELECT dst FROM listed))
SELECT src, dst, a.number AS src_no, b.number AS dst_no
FROM listed JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst"""


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that differ between the saved state and the new crawl's edge lists."""
    return graph.compare_edges(
        adjacency_to_edges(spark, data_dir), read_edge_list_edges(spark, data_dir)
    )


CRAWL_DIFF_SQL = f"""
WITH {EDGE_LIST_CTE}, {SAVED_STATE_CTE}
SELECT src, dst, coalesce(a.n, 0) AS old_copies, coalesce(b.n, 0) AS new_copies,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'recounted' END
         AS change
FROM (SELECT src, dst, count(*) AS n FROM saved_edges GROUP BY ALL) a
FULL JOIN (SELECT src, dst, count(*) AS n FROM listed GROUP BY ALL) b USING (src, dst)
WHERE a.n IS DISTINCT FROM b.n"""


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the saved state's adjacency lists into an edge table."""
    return adjacency.adjacency_to_edges(read_table(spark, data_dir, "saved_state"))


ADJACENCY_TO_EDGES_SQL = f"WITH {SAVED_STATE_CTE} SELECT * FROM saved_edges"


def filter_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved state with retired ids removed from every adjacency list."""
    state = read_table(spark, data_dir, "saved_state")
    filtered = adjacency.filter_adjacency(
        state, read_table(spark, data_dir, "retired_ids")
    )
    return filtered.select("id", "rank", as_text(), array_length(), "removed")


FILTER_ADJACENCY_SQL = f"""
WITH {SAVED_STATE_CTE},
items AS (SELECT id, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM saved),
kept AS (
  SELECT items.id, string_agg(link, '#' ORDER BY place) AS joined, count(*) AS n
  FROM items ANTI JOIN retired_ids r ON r.id = link GROUP BY items.id)
SELECT id, stored_rank AS rank, coalesce(joined, '') AS links, coalesce(n, 0) AS link_count,
       len(saved.links) - link_count AS removed
FROM saved LEFT JOIN kept USING (id)"""


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ranking iteration on the saved state, preserving its adjacency lists."""
    updated_state = ranking.rank_step(read_table(spark, data_dir, "saved_state"))
    return updated_state.select("id", "rank", as_text())


RANK_STEP_SQL = f"""
WITH {SAVED_STATE_CTE},
inbound AS (
  SELECT id, sum(share) AS total
  FROM (SELECT unnest(links) AS id, rank / len(links) AS share FROM saved) GROUP BY id)
SELECT id, 0.85 + 0.15 * coalesce(total, 0) AS rank,
       coalesce(array_to_string(links, '#'), '') AS links
FROM saved FULL JOIN inbound USING (id)"""


def save_graph_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved state as text files and read it back."""
    state = read_table(spark, data_dir, "saved_state")
    version = conversions.save_graph_state(state, new_scratch_path(spark, "state"))
    reloaded_state = parse_state_lines(read_lines(spark, version.folder("state")))
    return reloaded_state.select("id", "rank", as_text())


SAVE_GRAPH_STATE_SQL = rf"""
WITH {SAVED_STATE_CTE}
SELECT id, rank, coalesce(array_to_string(links, '#'), '') AS links FROM saved
WHERE id <> '' AND NOT regexp_matches(concat(id, array_to_string(links, '')), '[ \t#\r\n]')"""


def refresh_graph_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new crawl into a stored copy of the saved state and return the result."""
    version = upserts.refresh_graph_state(
        read_table(spark, data_dir, "edge_lines"),
        new_scratch_path(spark, "state"),
        initial=read_table(spark, data_dir, "saved_state"),
    )
    return version.read("state").select(
        "id", "rank", as_text(), array_length(), "action"
    )


REFRESH_GRAPH_STATE_SQL = f"""
WITH {EDGE_LIST_CTE}, {SAVED_STATE_CTE},
ids AS (SELECT id FROM saved UNION SELECT src FROM listed UNION SELECT dst FROM listed),
crawled AS (SELECT src AS id, list(dst) AS targets FROM listed GROUP BY src),
joined AS (
  SELECT id, coalesce(rank, 1) AS rank, list_sort(coalesce(targets, links, [])) AS items,
         CASE WHEN links IS NULL THEN 'inserted' WHEN targets IS NULL THEN 'kept'
              ELSE 'replaced' END AS action
  FROM ids LEFT JOIN saved USING (id) LEFT JOIN crawled USING (id))
SELECT id, rank, coalesce(array_to_string(items, '#'), '') AS links,
       len(items) AS link_count, action
FROM joined"""


def audit_graph_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in a stopped run's graph-state files before it is resumed."""
    return audits.audit_state_lines(read_table(spark, data_dir, "state_lines"))


AUDIT_GRAPH_STATE_SQL = f"""
WITH {STATE_LINES_CTE}
SELECT 'malformed' AS problem, line AS subject, count(*) AS occurrences
FROM checked WHERE NOT ok GROUP BY line
UNION ALL
SELECT 'repeated_id', id, count(*) FROM parsed GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'missing_target', link, count(*) FROM (SELECT unnest(links) AS link FROM parsed)
WHERE link NOT IN (SELECT id FROM parsed) GROUP BY link
UNION ALL
SELECT 'dead_end', id, count(*) FROM parsed GROUP BY id HAVING max(len(links)) = 0"""
