"""Queries that rank the crawl graph."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import tables, upserts
from linkloom.operators import rank_variants, ranking, topics
from linkloom.operators.graph import simplify_edges
from linkloom.operators.pruning import prune_dangling
from linkloom.plans.scratch import new_scratch_path, save
from linkloom.queries.inputs import read_crawl_edges
from linkloom.queries.sql_parts import (
    DEGREES_CTE,
    EDGES_CTE,
    PRUNED_RANKS_CTE,
    build_full_pruning_cte,
    build_pruning_cte,
    build_ranking_cte,
)
from linkloom.sources.tables import read_table

SWEPT_DAMPINGS = {"rank_15": 0.15, "rank_50": 0.5, "rank_85": 0.85}


def rank_edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main table-to-table job: prune, rank, and sort by ascending rank."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    return tables.rank_edge_table(raw_edges, new_scratch_path(spark, "ranking")).read(
        "ranking"
    )


# Positions are omitted because floating-point error can reorder mathematically equal ranks.
PRUNED_RANKS_SQL = f"WITH RECURSIVE {PRUNED_RANKS_CTE} SELECT * FROM ranks"


def rank_fully_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job, pruning until no dangling vertices remain so that no rank mass is lost."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    version = tables.rank_edge_table(
        raw_edges, new_scratch_path(spark, "ranking"), prune_rounds=None
    )
    return version.read("ranking").select("id", "rank")


RANK_FULLY_PRUNED_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {build_full_pruning_cte("kept")}, {build_ranking_cte("ranks", "kept")} SELECT * FROM ranks"""


def rank_unpruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every vertex, including dangling vertices."""
    return ranking.rank_vertices(read_crawl_edges(spark, data_dir))


RANK_UNPRUNED_SQL = f"WITH RECURSIVE {EDGES_CTE}, {build_ranking_cte('ranks', 'edges')} SELECT * FROM ranks"


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separately readable rank snapshot per iteration and return the full history."""
    raw_edges = read_table(spark, data_dir, "link_edges")
    return tables.snapshot_ranks(raw_edges, new_scratch_path(spark, "ranks")).read(
        "history"
    )


RANK_HISTORY_SQL = f"WITH RECURSIVE {EDGES_CTE}, {build_ranking_cte('ranks', 'edges')} SELECT * FROM ranks_steps"


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's share of its source vertex's published rank."""
    published_ranks = read_table(spark, data_dir, "published_ranks")
    return ranking.rank_contributions(
        read_crawl_edges(spark, data_dir), published_ranks
    )


RANK_CONTRIBUTIONS_SQL = f"""
WITH {EDGES_CTE}
SELECT src, dst, if(isfinite(rank), rank, 1) / count(*) OVER (PARTITION BY src) AS contribution
FROM edges LEFT JOIN published_ranks ON id = src"""


def inbound_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vertex's inbound contributions from the published ranks, defaulting to 0."""
    sources = read_crawl_edges(spark, data_dir).selectExpr("src AS id")
    return ranking.inbound_rank(rank_contributions(spark, data_dir), sources)


INBOUND_RANK_SQL = f"""
WITH {DEGREES_CTE}
SELECT id, coalesce(sum(contribution), 0) AS inbound
FROM degrees LEFT JOIN ({RANK_CONTRIBUTIONS_SQL}) ON dst = id GROUP BY id"""


def rank_simple_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank without duplicate edges or self-loops, so that neither inflates ranks."""
    return ranking.rank_pruned(save(simplify_edges(read_crawl_edges(spark, data_dir))))


RANK_SIMPLE_GRAPH_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM link_edges WHERE src <> dst),
{build_pruning_cte("kept")}, {build_ranking_cte("ranks", "kept")} SELECT * FROM ranks"""


def rank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank, distributing each vertex's rank in proportion to edge weight."""
    return rank_variants.rank_weighted(read_table(spark, data_dir, "link_edges"))


RANK_WEIGHTED_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT src, dst, coalesce(weight, 1) AS w FROM link_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(w) AND w > 0),
{build_ranking_cte("ranks", "edges", weight="w")} SELECT * FROM ranks"""


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pruned graph at three damping factors for sensitivity analysis."""
    edges = prune_dangling(read_crawl_edges(spark, data_dir))
    return rank_variants.rank_at_dampings(edges, SWEPT_DAMPINGS)


DAMPING_SWEEP_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {build_pruning_cte("kept")},
{build_ranking_cte("low", "kept", 0.15)}, {build_ranking_cte("middle", "kept", 0.5)}, {build_ranking_cte("high", "kept", 0.85)}
SELECT id, low.rank AS rank_15, middle.rank AS rank_50, high.rank AS rank_85
FROM low JOIN middle USING (id) JOIN high USING (id)"""


def rank_pruned_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the pruned graph, then backfill the removed vertices so that every vertex has a rank."""
    return rank_variants.rank_with_backfill(read_crawl_edges(spark, data_dir))


RANK_PRUNED_BACKFILL_SQL = f"""
WITH RECURSIVE {PRUNED_RANKS_CTE}, {build_ranking_cte("whole", "edges")},
filled(iteration, id, rank) AS (
  SELECT 0, id, coalesce(rank, 1) FROM whole_vertices LEFT JOIN ranks USING (id)
  UNION ALL
  SELECT iteration + 1, dst, coalesce(ranks.rank, 0.85 + 0.15 * sum(filled.rank * share))
  FROM filled JOIN whole_links ON src = filled.id LEFT JOIN ranks ON ranks.id = dst
  WHERE iteration < 10 GROUP BY iteration, dst, ranks.rank)
SELECT id, rank, id NOT IN (SELECT id FROM ranks) AS backfilled FROM filled WHERE iteration = 10"""


def rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks at the textbook damping, updated until each is within 0.1% of its limit."""
    return rank_variants.rank_until_converged(read_crawl_edges(spark, data_dir))


def rank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranks as probabilities, redistributing dangling rank mass across all vertices."""
    return rank_variants.rank_as_probability(read_crawl_edges(spark, data_dir))


RANK_NORMALIZED_SQL = f"""
WITH RECURSIVE {DEGREES_CTE}, {build_ranking_cte("whole", "edges")},
steps(iteration, id, rank) AS (
  SELECT 0, id, 1 / count(*) OVER () FROM degrees
  UNION ALL
  SELECT iteration + 1, dst,
         0.85 * sum(rank * share) + (0.15 + 0.85 * (
           SELECT coalesce(sum(rank), 0) FROM steps JOIN degrees USING (id) WHERE out_degree = 0
         )) / (SELECT count(*) FROM degrees)
  FROM steps JOIN whole_links ON src = id WHERE iteration < 10 GROUP BY iteration, dst)
SELECT id, rank FROM steps WHERE iteration = 10"""


def rank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report convergence and rank lost to dangling vertices, to help tune the iteration count."""
    return rank_variants.build_convergence_report(read_crawl_edges(spark, data_dir))


RANK_CONVERGENCE_SQL = f"""
WITH RECURSIVE {DEGREES_CTE}, {build_ranking_cte("ranks", "edges", 0.85)},
moved AS (
  SELECT *, abs(rank - lag(rank) OVER (PARTITION BY id ORDER BY iteration)) AS change
  FROM ranks_steps JOIN degrees USING (id))
SELECT iteration, sum(rank) AS total_rank, sum(if(out_degree = 0, rank, 0)) AS dangling_rank,
       sum(change) AS total_change, max(change) AS max_change
FROM moved WHERE iteration > 0 GROUP BY iteration"""


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, using each topic's members as its teleport set."""
    members = read_table(spark, data_dir, "topic_members")
    return topics.topic_rank(read_crawl_edges(spark, data_dir), members)


TOPIC_BASE = "coalesce((SELECT share FROM members WHERE members.member = v.id), 0)"
TOPIC_RANK_SQL = f"""
WITH RECURSIVE {DEGREES_CTE},
members AS (
  SELECT topic, {{'topic': topic, 'id': id}} AS member,
         1 / count(*) OVER (PARTITION BY topic) AS share
  FROM (SELECT DISTINCT topic, id FROM topic_members JOIN degrees USING (id))
  WHERE topic IS NOT NULL),
copies AS (
  SELECT {{'topic': topic, 'id': src}} AS src, {{'topic': topic, 'id': dst}} AS dst
  FROM (SELECT *, unnest((SELECT list(DISTINCT topic) FROM members)) AS topic FROM edges)),
{build_ranking_cte("ranks", "copies", 0.85, base=TOPIC_BASE)}
SELECT ranks.id.topic AS topic, ranks.id.id AS id, rank FROM ranks WHERE rank > 0"""


def trusted_rank_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rank's share from vertices labeled non-spam; a low share suggests link spam."""
    trusted_seeds = read_table(spark, data_dir, "spam_labels").filter("NOT is_spam")
    return rank_variants.trusted_rank_share(
        read_crawl_edges(spark, data_dir), trusted_seeds
    )


TRUSTED_BASE = "(v.id IN (SELECT id FROM spam_labels WHERE NOT is_spam))::INT"
TRUSTED_RANK_SHARE_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
{build_ranking_cte("plain", "edges", 0.85)}, {build_ranking_cte("honest", "edges", 0.85, base=TRUSTED_BASE)}
SELECT id, plain.rank, honest.rank AS trusted_rank, honest.rank / plain.rank AS trusted_share
FROM plain JOIN honest USING (id)"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for every vertex."""
    return rank_variants.hubs_and_authorities(read_crawl_edges(spark, data_dir))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {DEGREES_CTE},
turns AS (SELECT 0 AS turn, src, dst FROM edges UNION ALL SELECT 1, dst, src FROM edges),
steps(step, id, score) AS (
  SELECT 0, id, 1::DOUBLE FROM degrees
  UNION ALL
  SELECT step + 1, dst, sum(score) / sum(sum(score)) OVER ()
  FROM steps JOIN turns ON src = id AND turn = step % 2 WHERE step < 20 GROUP BY step, dst)
SELECT id, sum(if(step = 20, score, 0)) AS hub, sum(if(step = 19, score, 0)) AS authority
FROM steps GROUP BY id"""


def upsert_published_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current graph's ranks into a copy of the published ranks and return the result."""
    version = upserts.upsert_published_ranks(
        read_table(spark, data_dir, "link_edges"),
        new_scratch_path(spark, "published"),
        initial=read_table(spark, data_dir, "published_ranks"),
    )
    return version.read("ranking")


UPSERT_PUBLISHED_RANKS_SQL = f"""
WITH RECURSIVE {PRUNED_RANKS_CTE}
SELECT id, coalesce(ranks.rank, p.rank) AS rank, p.rank AS previous_rank,
       CASE WHEN p.id IS NULL THEN 'inserted' WHEN ranks.id IS NULL THEN 'kept' ELSE 'updated' END
         AS action
FROM ranks FULL JOIN published_ranks p USING (id)"""
