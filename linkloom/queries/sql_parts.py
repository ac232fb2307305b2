"""Shared common table expressions (CTEs) used to build the reference SQL queries."""

EDGES_CTE = "edges AS (SELECT src, dst FROM link_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

EDGE_LIST_CTE = """
fields AS (
  SELECT *, string_split(line, if(contains(line, chr(9)), chr(9), ' ')) AS field FROM edge_lines),
listed AS (SELECT field[1] AS src, field[2] AS dst FROM fields WHERE src <> '' AND dst <> '')"""

SAVED_STATE_CTE = """
saved AS (
  SELECT id, rank AS stored_rank, if(isfinite(rank), rank, 1.0) AS rank,
         [link FOR link IN coalesce(links, []) IF link <> ''] AS links
  FROM saved_state),
saved_edges AS (SELECT id AS src, unnest(links) AS dst FROM saved)"""

STATE_LINES_CTE = r"""
checked AS (
  SELECT line, regexp_full_match(line, '[^ \t#]+ [0-9]+[.][0-9]+(E-?[0-9]{1,2})?\t[^ \t]*') AS ok
  FROM state_lines),
parsed AS (
  SELECT line, split_part(line, ' ', 1) AS id,
         split_part(split_part(line, chr(9), 1), ' ', 2) AS rank_text,
         try_cast(rank_text AS DOUBLE) AS rank,
         [link FOR link IN string_split(split_part(line, chr(9), 2), '#') IF link <> ''] AS links
  FROM checked WHERE ok)"""

VALID_CHANGES_CTE = """
changes AS (
  SELECT DISTINCT * FROM link_changes
  WHERE op IN ('add', 'remove')
    AND src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL),
latest AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_EDGES_CTE = f"""{EDGES_CTE}, {VALID_CHANGES_CTE},
merged AS (
  SELECT src, dst FROM edges ANTI JOIN (FROM latest WHERE op = 'remove') USING (src, dst)
  UNION ALL
  SELECT src, dst FROM latest ANTI JOIN edges USING (src, dst) WHERE op = 'add')"""

SITE_EDGES_CTE = f"""{EDGES_CTE},
site_edges AS (
  SELECT src, dst, a.site AS src_site, b.site AS dst_site
  FROM edges JOIN vertex_info a ON a.id = src JOIN vertex_info b ON b.id = dst
  WHERE a.site IS NOT NULL AND b.site IS NOT NULL)"""

DEGREES_CTE = f"""{EDGES_CTE},
degrees AS (
  SELECT id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
         coalesce(o.others, 0) AS distinct_targets, coalesce(i.others, 0) AS distinct_sources
  FROM (SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS others FROM edges GROUP BY 1) o
  FULL JOIN (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS others FROM edges GROUP BY 1) i
  USING (id))"""

PUBLISHED_START_RANK_EXPR = "coalesce((SELECT rank FROM published_ranks p WHERE p.id = v.id AND isfinite(rank)), 1)"


def build_pruning_cte(name: str, edges: str = "edges") -> str:
    """Build CTEs for ten pruning rounds: `<name>_rounds` (edges per round) and `<name>` (final)."""
    return f"""
{name}_rounds(round, src, dst) AS (
  SELECT 0, src, dst FROM {edges}
  UNION ALL
  SELECT round + 1, src, dst FROM {name}_rounds
  WHERE round < 10 AND dst IN (SELECT src FROM {name}_rounds)),
{name} AS (SELECT src, dst FROM {name}_rounds WHERE round = 10)"""


def build_full_pruning_cte(name: str) -> str:
    """Build CTEs like `build_pruning_cte`, but prune until no dangling vertices remain."""
    return f"""
{name}_rounds(round, src, dst) AS (
  SELECT 0, src, dst FROM edges
  UNION ALL
  SELECT round + 1, src, dst FROM {name}_rounds
  WHERE dst IN (SELECT src FROM {name}_rounds)
    AND EXISTS (SELECT dst FROM {name}_rounds EXCEPT SELECT src FROM {name}_rounds)),
{name} AS (
  SELECT src, dst FROM {name}_rounds WHERE round NOT IN (
    SELECT round FROM (
      SELECT round, dst FROM {name}_rounds EXCEPT SELECT round, src FROM {name}_rounds)))"""


def build_ranking_cte(
    name: str,
    edges: str,
    damping: float = 0.15,
    updates: int = 10,
    *,
    weight: str = "1",
    base: str = "1",
    start: str | None = None,
) -> str:
    """Build PageRank CTEs: `<name>_steps(iteration, id, rank)` and the final `<name>(id, rank)`.

    `weight` is a SQL expression evaluated per edge. `base` (teleport weight) and `start` (initial
    rank) are SQL expressions evaluated per vertex and may reference `v.id`.
    """
    return f"""
{name}_vertices AS (SELECT src AS id FROM {edges} UNION SELECT dst FROM {edges}),
{name}_links AS (
  SELECT src, dst, {weight} / sum({weight}) OVER (PARTITION BY src) AS share, 0::DOUBLE AS base
  FROM {edges}
  UNION ALL
  SELECT id, id, 0, {base} FROM {name}_vertices v),
{name}_steps(iteration, id, rank) AS (
  SELECT 0, id, ({start or base})::DOUBLE FROM {name}_vertices v
  UNION ALL
  SELECT iteration + 1, dst, (1 - {damping}) * sum(base) + {damping} * sum(rank * share)
  FROM {name}_steps JOIN {name}_links ON src = id
  WHERE iteration < {updates} GROUP BY iteration, dst),
{name} AS (SELECT id, rank FROM {name}_steps WHERE iteration = {updates})"""


PRUNED_RANKS_CTE = (
    f"{EDGES_CTE}, {build_pruning_cte('kept')}, {build_ranking_cte('ranks', 'kept')}"
)
