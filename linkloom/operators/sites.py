"""Site-level graph operators. A `catalogue` maps each unique `id` to its `site`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, explode, expr, lit

from linkloom.operators.pruning import prune_dangling
from linkloom.operators.rank_reports import filter_finite_ranks
from linkloom.operators.rank_variants import rank_weighted
from linkloom.operators.ranking import compute_edge_contributions
from linkloom.parameters import (
    DEFAULT_DAMPING,
    DEFAULT_ITERATIONS,
    DEFAULT_PRUNE_ROUNDS,
)
from linkloom.plans.loops import bounded_tasks
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup, lookup_endpoints


def with_sites(edges: DataFrame, catalogue: DataFrame, how: str = "inner") -> DataFrame:
    """Add `src_site` and `dst_site`. Edges missing either are kept only with a `left` join."""
    return lookup_endpoints(edges, catalogue.select("id", "site").dropna(), how)


def aggregate_site_links(edges: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute `edge_count`, `linking_vertices` and `share` of source-site edges per site pair."""
    site_pairs = save(
        with_sites(edges, catalogue)
        .groupBy("src_site", "dst_site")
        .agg(
            F.count("*").alias("edge_count"),
            count_distinct("src").alias("linking_vertices"),
        )
    )
    totals = site_pairs.groupBy("src_site").agg(F.sum("edge_count").alias("site_edges"))
    share = (col("edge_count") / col("site_edges")).alias("share")
    return lookup(site_pairs, totals, "src_site").select(*site_pairs.columns, share)


def site_rank_balance(
    edges: DataFrame, ranks: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Sum internal (`kept`), outbound (`exported`) and inbound (`imported`) rank per `site`.

    Vertices with no known site are treated as external to every site. The source site is joined to
    the contributions first, so the edges are shuffled only once per endpoint.
    """
    sites = catalogue.select("id", "site").dropna()
    with bounded_tasks(edges.sparkSession, edges.count()):
        src_contributions = compute_edge_contributions(edges, ranks).join(
            sites.toDF("src", "src_site"), "src", "left"
        )
        edge_contributions = lookup(
            edges.select("src", "dst"), save(src_contributions), "src"
        ).drop("src")
        flows = lookup(
            edge_contributions,
            sites.toDF("dst", "dst_site"),
            "dst",
            "left",
            keys_like=edges,
        )
        return save(_aggregate_site_flows(flows))


def _aggregate_site_flows(flows: DataFrame) -> DataFrame:
    flows_by_direction = flows.withColumn(
        "outgoing", explode(lit([True, False]))
    ).selectExpr(
        "if(outgoing, src_site, dst_site) AS site",
        "src_site <=> dst_site AS inside",
        "outgoing",
        "contribution",
    )
    return (
        flows_by_direction.filter("site IS NOT NULL")
        .groupBy("site")
        .agg(
            expr("sum(if(inside AND outgoing, contribution, 0)) AS kept"),
            expr("sum(if(NOT inside AND outgoing, contribution, 0)) AS exported"),
            expr("sum(if(NOT inside AND NOT outgoing, contribution, 0)) AS imported"),
        )
    )


def rank_sites(
    edges: DataFrame,
    catalogue: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
    prune_rounds: int | None = DEFAULT_PRUNE_ROUNDS,
) -> DataFrame:
    """Compute the `rank` of each `site` on the pruned graph of cross-site edges."""
    cross_site_edges = with_sites(edges, catalogue).filter(
        col("src_site") != col("dst_site")
    )
    links = save(
        cross_site_edges.groupBy("src_site", "dst_site")
        .count()
        .toDF("src", "dst", "weight")
    )
    ranks = rank_weighted(prune_dangling(links, prune_rounds), iterations, damping)
    return ranks.withColumnRenamed("id", "site")


def get_top_vertices_per_site(
    ranks: DataFrame, catalogue: DataFrame, count: int = 3
) -> DataFrame:
    """Return each site's top vertices with their `place`, `site_vertices` and total `site_rank`."""
    vertex_ranks = filter_finite_ranks(ranks).join(
        catalogue.select("id", "site").dropna(), "id"
    )
    totals = vertex_ranks.groupBy("site").agg(
        F.count("*").alias("site_vertices"), F.sum("rank").alias("site_rank")
    )
    # Spark also applies the row_number limit before the shuffle, so large sites shuffle few rows.
    row_number = F.row_number().over(
        Window.partitionBy("site").orderBy(desc("rank"), "id")
    )
    numbered = vertex_ranks.select("site", row_number.alias("place"), "id", "rank")
    return numbered.filter(col("place") <= count).join(totals, "site")
