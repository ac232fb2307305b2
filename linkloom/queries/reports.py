"""Reporting queries for rankings and sites."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators import rank_reports, sites
from linkloom.operators.pruning import prune_dangling
from linkloom.operators.ranking import rank_pruned, rank_vertices
from linkloom.queries.inputs import read_crawl_edges
from linkloom.queries.rankings import INBOUND_RANK_SQL, RANK_CONTRIBUTIONS_SQL
from linkloom.queries.sql_parts import (
    DEGREES_CTE,
    PRUNED_RANKS_CTE,
    SITE_EDGES_CTE,
    build_pruning_cte,
    build_ranking_cte,
)
from linkloom.sources.tables import read_table


def top_ranked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned graph's top 100 vertices by rank, with their URLs and in-degrees."""
    edges = prune_dangling(read_crawl_edges(spark, data_dir))
    vertex_info = read_table(spark, data_dir, "vertex_info")
    return rank_reports.get_top_vertices(rank_vertices(edges), edges, vertex_info)


TOP_RANKED_VERTICES_SQL = f"""
WITH RECURSIVE {PRUNED_RANKS_CTE}
SELECT (row_number() OVER (ORDER BY rank DESC, id))::INT AS position, id, rank,
       (SELECT count(*) FROM kept WHERE dst = ranks.id) AS in_degree, url
FROM ranks LEFT JOIN vertex_info USING (id) ORDER BY position LIMIT 100"""


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vertices that rose or fell most relative to their published rank, for manual review."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return rank_reports.find_rank_movers(
        rank_pruned(read_crawl_edges(spark, data_dir)), published_ranks
    )


RANK_MOVERS_SQL = f"""
WITH RECURSIVE {PRUNED_RANKS_CTE},
ratios AS (
  SELECT id, p.rank AS old_rank, ranks.rank AS new_rank, new_rank / old_rank AS ratio
  FROM ranks JOIN published_ranks p USING (id) WHERE isfinite(p.rank) AND p.rank > 0)
(SELECT 'top' AS direction, * FROM ratios ORDER BY ratio DESC, id LIMIT 100)
UNION ALL
(SELECT 'bottom', * FROM ratios ORDER BY ratio, id LIMIT 100)"""


def blocking_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vertex's rank before and after removing the blocked vertices."""
    blocked_vertices = read_table(spark, data_dir, "blocked_vertices")
    return rank_reports.blocking_impact(
        read_crawl_edges(spark, data_dir), blocked_vertices
    )


BLOCKING_IMPACT_SQL = f"""
WITH RECURSIVE {PRUNED_RANKS_CTE},
blocked AS (SELECT id FROM blocked_vertices WHERE id IS NOT NULL),
unblocked AS (FROM edges WHERE src NOT IN (FROM blocked) AND dst NOT IN (FROM blocked)),
{build_pruning_cte("rest", "unblocked")}, {build_ranking_cte("later", "rest")}
SELECT id, ranks.rank AS rank_before, later.rank AS rank_after,
       CASE WHEN id IN (FROM blocked) THEN 'blocked' WHEN later.rank IS NULL THEN 'dropped'
            ELSE 'ranked' END AS status
FROM ranks LEFT JOIN later USING (id)"""


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top three sources by published rank contribution."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return rank_reports.get_top_contributors(
        read_crawl_edges(spark, data_dir), published_ranks
    )


TOP_CONTRIBUTORS_SQL = f"""
WITH {DEGREES_CTE},
sent AS (
  SELECT dst, src, if(isfinite(rank), rank, 1) / out_degree * count(*) AS contribution
  FROM edges JOIN degrees ON degrees.id = src LEFT JOIN published_ranks p ON p.id = src
  GROUP BY dst, src, rank, out_degree)
SELECT dst AS id,
       (row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src))::INT AS place,
       src, contribution
FROM sent QUALIFY place <= 3"""


def stale_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published ranks that one iteration on the current graph would change by over 10%."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return rank_reports.stale_ranks(published_ranks, read_crawl_edges(spark, data_dir))


STALE_RANKS_SQL = f"""
SELECT id, rank, 0.85 + 0.15 * inbound AS expected_rank
FROM published_ranks JOIN ({INBOUND_RANK_SQL}) USING (id)
WHERE isfinite(rank) AND abs(rank - expected_rank) > 0.1 * abs(rank) + 1e-12"""


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unblocked dangling vertices to crawl next, with the published rank lost to each."""
    return rank_reports.crawl_frontier(
        read_crawl_edges(spark, data_dir),
        read_table(spark, data_dir, "published_ranks"),
        read_table(spark, data_dir, "blocked_vertices"),
    )


CRAWL_FRONTIER_SQL = f"""
WITH {DEGREES_CTE}
SELECT id, in_degree, inbound
FROM degrees JOIN ({INBOUND_RANK_SQL}) USING (id) ANTI JOIN blocked_vertices USING (id)
WHERE out_degree = 0"""


def rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact position, percentile and decile (0 to 9) of each published rank."""
    return rank_reports.compute_rank_percentiles(
        read_table(spark, data_dir, "published_ranks")
    )


RANK_PERCENTILES_SQL = """
SELECT id, rank, place, 100 * below / n AS percentile, (10 * below // n)::INT AS grade
FROM (
  SELECT *, rank() OVER (ORDER BY rank DESC) AS place, rank() OVER (ORDER BY rank) - 1 AS below,
         count(*) OVER () AS n
  FROM published_ranks WHERE isfinite(rank))"""


def rank_degree_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between published rank and in-degree."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return rank_reports.compute_rank_degree_correlation(
        published_ranks, read_crawl_edges(spark, data_dir)
    )


RANK_DEGREE_AGREEMENT_SQL = f"""
WITH {DEGREES_CTE},
points AS (
  SELECT rank AS x, coalesce(in_degree, 0) AS y
  FROM published_ranks LEFT JOIN degrees USING (id) WHERE isfinite(rank)),
placed AS (
  SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_at,
               rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_at
  FROM points)
SELECT count(*) AS vertex_count,
       if(isfinite(corr(x, y)), corr(x, y), NULL) AS pearson,
       if(isfinite(corr(x_at, y_at)), corr(x_at, y_at), NULL) AS spearman
FROM placed"""


def site_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the vertex graph into a weighted site-level graph."""
    vertex_info = read_table(spark, data_dir, "vertex_info")
    return sites.aggregate_site_links(read_crawl_edges(spark, data_dir), vertex_info)


SITE_LINKS_SQL = f"""
WITH {SITE_EDGES_CTE}
SELECT src_site, dst_site, count(*) AS edge_count, count(DISTINCT src) AS linking_vertices,
       count(*) / sum(count(*)) OVER (PARTITION BY src_site) AS share
FROM site_edges GROUP BY src_site, dst_site"""


def site_rank_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each site's internal, outbound and inbound published rank to help identify rank sinks."""
    return sites.site_rank_balance(
        read_crawl_edges(spark, data_dir),
        read_table(spark, data_dir, "published_ranks"),
        read_table(spark, data_dir, "vertex_info"),
    )


SITE_RANK_BALANCE_SQL = f"""
WITH flows AS (
  SELECT a.site AS giver, b.site AS taker, contribution
  FROM ({RANK_CONTRIBUTIONS_SQL})
  LEFT JOIN vertex_info a ON a.id = src LEFT JOIN vertex_info b ON b.id = dst),
entries(site, kept, exported, imported) AS (
  SELECT giver, contribution, 0, 0 FROM flows WHERE giver = taker
  UNION ALL SELECT giver, 0, contribution, 0 FROM flows WHERE giver IS DISTINCT FROM taker
  UNION ALL SELECT taker, 0, 0, contribution FROM flows WHERE giver IS DISTINCT FROM taker)
SELECT site, sum(kept) AS kept, sum(exported) AS exported, sum(imported) AS imported
FROM entries WHERE site IS NOT NULL GROUP BY site"""


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites using only cross-site links, so that internal links cannot inflate ranks."""
    vertex_info = read_table(spark, data_dir, "vertex_info")
    return sites.rank_sites(read_crawl_edges(spark, data_dir), vertex_info)


SITE_RANK_SQL = f"""
WITH RECURSIVE {SITE_EDGES_CTE},
crossing AS (SELECT src_site AS src, dst_site AS dst FROM site_edges WHERE src_site <> dst_site),
{build_pruning_cte("kept", "crossing")}, {build_ranking_cte("ranks", "kept")}
SELECT id AS site, rank FROM ranks"""


def site_top_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's top three vertices by published rank, with the site's total rank."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return sites.get_top_vertices_per_site(
        published_ranks, read_table(spark, data_dir, "vertex_info")
    )


SITE_TOP_VERTICES_SQL = """
SELECT site, (row_number() OVER (PARTITION BY site ORDER BY rank DESC, id))::INT AS place, id, rank,
       count(*) OVER (PARTITION BY site) AS site_vertices,
       sum(rank) OVER (PARTITION BY site) AS site_rank
FROM published_ranks JOIN vertex_info USING (id)
WHERE isfinite(rank) AND site IS NOT NULL QUALIFY place <= 3"""


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spam counts and non-spam vs. spam AUC at top-k cutoffs of the published ranking."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return rank_reports.evaluate_ranking(
        published_ranks, read_table(spark, data_dir, "spam_labels")
    )


EVALUATE_RANKING_SQL = """
WITH placed AS (
  SELECT rank, is_spam, row_number() OVER (ORDER BY rank DESC, id) AS place
  FROM published_ranks LEFT JOIN spam_labels USING (id) WHERE isfinite(rank)),
cutoffs AS (
  SELECT (10 ** k)::BIGINT AS cutoff FROM range(1, 16) t(k)
  WHERE k = 1 OR 10 ** (k - 1) < (SELECT count(*) FROM placed)),
tops AS (SELECT * FROM cutoffs JOIN placed ON place <= cutoff),
duels AS (
  SELECT cutoff, avg((h.rank > s.rank)::INT + (h.rank >= s.rank)::INT) / 2 AS honest_above
  FROM tops h JOIN tops s USING (cutoff) WHERE NOT h.is_spam AND s.is_spam GROUP BY cutoff)
SELECT cutoff, count(*) AS vertex_count, count(*) FILTER (is_spam) AS spam_count,
       count(*) FILTER (NOT is_spam) AS honest_count, honest_above
FROM tops LEFT JOIN duels USING (cutoff) GROUP BY ALL"""
