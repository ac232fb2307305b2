"""Graph state as adjacency lists: one row per vertex with `id`, `rank` and a `links` array.

This is an interchange format. Computations use flat edge lists, so a vertex's links never have to
fit in a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from linkloom.functions.values import INITIAL_RANK, clean_links, rank_or_default
from linkloom.operators.graph import explode_endpoints
from linkloom.plans.ordering import number_rows_within_group, collect_sorted_lists
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup

LINKS_PER_PAGE = 1000


def adjacency(edges: DataFrame) -> DataFrame:
    """Return each vertex `id` with its sorted outgoing `links`, empty for dangling vertices."""
    link = when(col("outgoing"), col("dst")).alias("link")
    endpoints = explode_endpoints(edges.select("src", "dst")).select("id", link)
    return collect_sorted_lists(endpoints, "id", "link", "links")


def paginate_adjacency_lists(
    edges: DataFrame, page_size: int = LINKS_PER_PAGE
) -> DataFrame:
    """Paginate each source's sorted, distinct targets as `id`, `page` (zero-based) and `links`.

    Each row holds at most `page_size` links, so this format supports vertices of any degree.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive, not {page_size}")
    links = save(edges.select(col("src").alias("id"), "dst").distinct())
    return (
        number_rows_within_group(links, "id", "dst", "index")
        .groupBy("id", expr(f"index div {page_size}").alias("page"))
        .agg(sort_array(collect_list("dst")).alias("links"))
    )


def init_graph_state(edges: DataFrame) -> DataFrame:
    """Build the initial graph state: every vertex with its links and `INITIAL_RANK`."""
    return adjacency(edges).select("id", lit(INITIAL_RANK).alias("rank"), "links")


def adjacency_to_edges(state: DataFrame) -> DataFrame:
    """Explode adjacency lists into edges, dropping null and empty links."""
    edges = state.select(col("id").alias("src"), explode("links").alias("dst"))
    return edges.filter(col("dst").cast("string") != "")


def filter_adjacency(state: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Remove links to any `id` in `excluded_ids`, and count them per row as `removed`.

    All rows are retained, and the remaining links keep their order and duplicates. Only the array
    positions of the removed links are shuffled back to their rows.
    """
    state = state.withColumn("links", clean_links(col("links")))
    exploded_links = state.select("id", posexplode("links").alias("place", "link"))
    excluded_links = excluded_ids.select(col("id").alias("link")).dropna().distinct()
    removed_positions = (
        lookup(exploded_links, excluded_links, "link", "left_semi")
        .groupBy("id")
        .agg(collect_set("place").alias("struck"))
    )
    links = col("links")
    remaining_positions = array_except(sequence(lit(0), size(links) - 1), "struck")
    remaining_links = transform(remaining_positions, lambda pos: links[pos])
    updated_cols = {
        "links": when(isnull("struck"), links).otherwise(remaining_links),
        "removed": coalesce(array_size("struck"), lit(0)).cast("long"),
    }
    return (
        state.join(removed_positions, "id", "left")
        .withColumns(updated_cols)
        .drop("struck")
    )


def upsert_crawled_edges(state: DataFrame, crawled_edges: DataFrame) -> DataFrame:
    """Upsert newly crawled edges into the graph state, recording each row's `action`.

    A recrawled source has its links `replaced`, a new vertex is `inserted` with the initial rank,
    and every other row is `kept`. Existing ranks are preserved, and all output lists are sorted.
    """
    existing = state.select(
        "id", "rank", clean_links(col("links")).alias("saved_links")
    )
    is_recrawled = array_size("links") > 0
    links = when(is_recrawled, col("links")).otherwise(sort_array("saved_links"))
    action = when(isnull("saved_links"), "inserted").when(is_recrawled, "replaced")
    return existing.join(adjacency(crawled_edges), "id", "full").select(
        "id",
        rank_or_default(col("rank")).alias("rank"),
        coalesce(links, array()).alias("links"),
        action.otherwise("kept").alias("action"),
    )
