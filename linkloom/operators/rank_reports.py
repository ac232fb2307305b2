"""Reports for analyzing, comparing and evaluating rankings (unique `id`, `rank`)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    isnull,
    lit,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from linkloom.functions.values import ROUNDING_TOLERANCE, INITIAL_RANK, is_finite
from linkloom.operators.flow import ScoreSpec, run_updates
from linkloom.operators.graph import count_parallel_edges, exclude_vertices
from linkloom.operators.pruning import find_dead_ends, prune_dangling
from linkloom.operators.ranking import (
    inbound_rank,
    rank_contributions,
    compute_edge_contributions,
)
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
    check_ranking_parameters,
)
from linkloom.plans.loops import indexed
from linkloom.plans.ordering import number_rows, with_prefix_sum
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup, lookup_endpoints


def filter_finite_ranks(ranks: DataFrame) -> DataFrame:
    """Return `id` and `rank` for the rows whose rank is finite."""
    return ranks.select("id", "rank").filter(is_finite(col("rank")))


def get_top_vertices(
    ranks: DataFrame, edges: DataFrame, catalogue: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top `count` vertices by rank with their `position`, `in_degree` and `url`."""
    sort_order = [desc("rank"), "id"]
    top_ranks = ranks.select("id", "rank").orderBy(*sort_order).limit(count)
    # The broadcasts and the unpartitioned window are safe: each has at most `count` rows.
    top_ids = broadcast(top_ranks.select("id"))
    targets = edges.select(col("dst").alias("id")).join(top_ids, "id", "left_semi")
    in_degrees = targets.groupBy("id").agg(F.count("*").alias("in_degree"))
    urls = catalogue.select("id", "url").join(top_ids, "id", "left_semi")
    return (
        top_ranks.join(broadcast(in_degrees), "id", "left")
        .join(broadcast(urls), "id", "left")
        .select(row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
        .fillna(0, "in_degree")
    )


def find_rank_movers(
    new_ranks: DataFrame, old_ranks: DataFrame, count: int = 100
) -> DataFrame:
    """Return the vertices with the highest (`top`) and lowest (`bottom`) new-to-old rank ratio."""
    baseline = (
        filter_finite_ranks(old_ranks).filter(col("rank") > 0).toDF("id", "old_rank")
    )
    joined = baseline.join(new_ranks.select("id", col("rank").alias("new_rank")), "id")
    ratios = joined.withColumn("ratio", col("new_rank") / col("old_rank"))

    def select_movers(direction: str, sort_order: Column) -> DataFrame:
        movers = ratios.orderBy(sort_order, "id").limit(count)
        return movers.select(lit(direction).alias("direction"), "*")

    return select_movers("top", desc("ratio")).union(
        select_movers("bottom", asc("ratio"))
    )


def get_top_contributors(
    edges: DataFrame, ranks: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top `count` contributors to each target `id`: `place`, `src`, `contribution`."""
    contributions = lookup(
        count_parallel_edges(edges),
        compute_edge_contributions(edges, ranks),
        "src",
        keys_like=edges,
    )
    contributions = contributions.selectExpr(
        "dst AS id", "src", "contribution * copies AS contribution"
    )
    # Spark also applies the row_number limit before the shuffle, so hot keys shuffle few rows.
    row_num = row_number().over(
        Window.partitionBy("id").orderBy(desc("contribution"), "src")
    )
    numbered = contributions.select("id", row_num.alias("place"), "src", "contribution")
    return numbered.filter(col("place") <= count)


def compute_rank_percentiles(ranks: DataFrame) -> DataFrame:
    """Compute each finite rank's exact `place` (1 is highest), `percentile` and `grade` (0-9)."""
    finite_ranks = filter_finite_ranks(ranks)
    total = max(1, finite_ranks.count())
    return lookup(
        finite_ranks, _compute_cumulative_counts(finite_ranks, "rank"), "rank"
    ).selectExpr(
        "id",
        "rank",
        f"{total}L - below - ties + 1 AS place",
        f"100 * below / {total}L AS percentile",
        f"int(10 * below div {total}L) AS grade",
    )


def compute_rank_degree_correlation(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the `pearson` and `spearman` correlation of rank and in-degree; null if undefined."""
    in_degrees = edges.groupBy(col("dst").alias("id")).agg(
        F.count("*").alias("in_degree")
    )
    points = save(
        filter_finite_ranks(ranks).join(in_degrees, "id", "left").fillna(0, "in_degree")
    )
    ranked_points = points
    for col_name in ("rank", "in_degree"):
        midrank = (col("below") + (col("ties") + 1) / 2).alias(f"{col_name}_position")
        positions = _compute_cumulative_counts(points, col_name).select(
            col_name, midrank
        )
        ranked_points = lookup(ranked_points, positions, col_name, keys_like=points)
    has_variance = (F.min("rank") < F.max("rank")) & (
        F.min("in_degree") < F.max("in_degree")
    )

    def safe_corr(x: str, y: str) -> Column:
        return when(
            has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        )

    return ranked_points.agg(
        F.count("*").alias("vertex_count"),
        safe_corr("rank", "in_degree").alias("pearson"),
        safe_corr("rank_position", "in_degree_position").alias("spearman"),
    )


def stale_ranks(
    ranks: DataFrame,
    edges: DataFrame,
    damping: float = DEFAULT_DAMPING,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find vertices whose `rank` and `expected_rank` differ by more than a relative `tolerance`.

    The expected rank is the result of one update over `edges`. A ranking that has converged on the
    same edges has no such vertices, so a single pass is enough to detect stale ranks.
    """
    sources = edges.selectExpr("src AS id")
    inbound = inbound_rank(rank_contributions(edges, ranks), sources).toDF(
        "id", "inbound_rank"
    )
    expected = inbound.select(
        "id", ScoreSpec(damping=damping).updated().alias("expected_rank")
    )
    drift = F.abs(col("rank") - col("expected_rank")) - ROUNDING_TOLERANCE
    return (
        filter_finite_ranks(ranks)
        .join(expected, "id")
        .filter(drift > tolerance * F.abs("rank"))
    )


def crawl_frontier(edges: DataFrame, ranks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return the unblocked dangling vertices with their `in_degree` and `inbound` rank.

    Crawling those with the highest inbound rank first reduces rank leakage the most.
    """
    by_target = rank_contributions(edges, ranks).groupBy(col("dst").alias("id"))
    totals = by_target.agg(
        F.count("*").alias("in_degree"), F.sum("contribution").alias("inbound")
    )
    excluded_ids = edges.selectExpr("src AS id").union(blocked.select("id")).distinct()
    return totals.join(excluded_ids, "id", "left_anti")


def blocking_impact(
    edges: DataFrame,
    blocked: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
) -> DataFrame:
    """Compute each vertex's rank with (`rank_before`) and without (`rank_after`) the `blocked` ids.

    `status` is `blocked`, `dropped` if the vertex is pruned after blocking, or `ranked` otherwise.
    The graph after blocking is a subgraph of the original, so both are ranked in a single loop.
    """
    check_ranking_parameters(prune_rounds, iterations, damping)
    edges = edges.select("src", "dst")
    blocked_status = (
        blocked.select("id", lit("blocked").alias("status")).dropna().distinct()
    )
    dangling = find_dead_ends(save(exclude_vertices(edges, blocked)), prune_rounds)
    removed = blocked_status.union(dangling.select("id", lit("dropped")))
    weighted_edges = lookup_endpoints(
        prune_dangling(edges, prune_rounds), removed, "left"
    ).selectExpr(
        "src",
        "dst",
        "1 AS before",
        "if(src_status IS NULL AND dst_status IS NULL, 1, NULL) AS after",
    )
    scores = [
        ScoreSpec(f"rank_{phase}", damping, weight=phase)
        for phase in ("before", "after")
    ]
    with indexed(save(weighted_edges)) as index:
        initial = index.vertices().withColumns(
            {score.name: lit(INITIAL_RANK) for score in scores}
        )
        scored = run_updates(index, initial, scores, iterations)
    is_retained = coalesce("out_after", "in_after").isNotNull()
    return scored.join(blocked_status, "id", "left").select(
        "id",
        "rank_before",
        when(is_retained, col("rank_after")).alias("rank_after"),
        coalesce("status", when(is_retained, "ranked").otherwise("dropped")).alias(
            "status"
        ),
    )


def upsert_ranks(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `published`, returning `id`, `rank`, `previous_rank` and `action`."""
    existing = published.selectExpr(
        "id", "rank AS previous_rank", "true AS was_published"
    )
    action = (
        when(isnull("was_published"), "inserted")
        .when(isnull("rank"), "kept")
        .otherwise("updated")
    )
    rank = coalesce("rank", "previous_rank").alias("rank")
    merged = existing.join(updates.select("id", "rank"), "id", "full")
    return merged.select("id", rank, "previous_rank", action.alias("action"))


def _compute_cumulative_counts(df: DataFrame, value_col: str) -> DataFrame:
    """For each distinct value, count the rows equal to it (`ties`) and less than it (`below`)."""
    counts = df.groupBy(value_col).agg(F.count("*").alias("ties"))
    return with_prefix_sum(counts, [value_col], "ties", "below")


def evaluate_ranking(ranks: DataFrame, spam_labels: DataFrame) -> DataFrame:
    """Compute spam metrics for the top 10, 100, 1000, ... finite ranks, breaking ties by id.

    `spam_labels` has a unique `id` and `is_spam`. Returns one row per `cutoff`, up to and including
    the first that covers all vertices, with `vertex_count`, `spam_count`, `honest_count` and
    `honest_above`. The last is the exact AUC: the fraction of (honest, spam) pairs in which the
    honest vertex ranks higher, with ties counting half. Pairs are never materialized: running
    totals attribute each pair to the vertex that sorts later.
    """
    numbered = number_rows(
        filter_finite_ranks(ranks).selectExpr("id", "-rank AS key"), ["key", "id"], "n"
    )
    # 10^band is the smallest cutoff that includes the vertex.
    tie_counts = save(
        numbered.join(spam_labels.select("id", "is_spam"), "id", "left")
        .groupBy("key", F.expr("length(string(n)) AS band"))
        .agg(F.count("*"), count_if("is_spam"), count_if(~col("is_spam")))
        .toDF("key", "band", "vertex", "spam", "honest")
    )
    tie_window = "OVER (PARTITION BY key ORDER BY band)"
    cumulative = with_prefix_sum(
        tie_counts, ["key", "band"], "honest", "honest_before"
    ).selectExpr(
        "*",
        f"sum(honest) {tie_window} AS tied_honest",
        f"sum(spam) {tie_window} AS tied_spam",
    )
    doubled_u_statistic = """CAST(spam AS DECIMAL(18, 0)) * (2 * honest_before + honest - tied_honest)
        + CAST(honest AS DECIMAL(18, 0)) * tied_spam"""
    metrics = {f"{name}_count": name for name in ("vertex", "spam", "honest")} | {
        "won": doubled_u_statistic
    }
    # The unpartitioned window is safe: there are at most 18 bands.
    totals = [
        F.expr(f"sum(sum({expr})) OVER (ORDER BY band) AS {name}")
        for name, expr in metrics.items()
    ]
    band_totals = cumulative.groupBy("band").agg(*totals)
    return band_totals.selectExpr(
        "bigint('1' || repeat('0', band)) AS cutoff",
        "vertex_count",
        "spam_count",
        "honest_count",
        "try_divide(double(won), 2D * spam_count * honest_count) AS honest_above",
    )
