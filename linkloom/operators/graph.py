"""Basic operations on edges, vertices and degrees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from linkloom.functions.values import has_endpoints
from linkloom.plans.loops import bounded_tasks
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup_endpoints
from linkloom.sources.text import ValidationSplit

ENDPOINT_COLUMNS = ("src", "dst")


def screen_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> ValidationSplit:
    """Split a DataFrame into valid edges and rejected rows with a null endpoint."""
    edges = df.select(col(src).alias("src"), col(dst).alias("dst")).filter(
        has_endpoints()
    )
    rejected = df.filter(isnull(src) | isnull(dst))
    return ValidationSplit(edges, rejected.withColumn("problem", lit("null_endpoint")))


def with_unit_weights(edges: DataFrame) -> DataFrame:
    """Return `src` and `dst` with a constant `weight` of 1."""
    return edges.select("src", "dst", lit(1).alias("weight"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst`, preserving all other columns."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    return edges.unionByName(reverse_edges(edges))


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and remove self-loops."""
    return edges.select("src", "dst").filter(col("src") != col("dst")).distinct()


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges without self-loops, normalized so that `src < dst`."""
    min_id = least("src", "dst")
    max_id = greatest("src", "dst")
    return simplify_edges(edges.select(min_id.alias("src"), max_id.alias("dst")))


def count_parallel_edges(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each (`src`, `dst`) pair as `copies`."""
    return edges.groupBy("src", "dst").agg(count("*").alias("copies"))


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint `id`, with `outgoing` true for the source."""
    endpoints = edges.withColumn("outgoing", explode(lit([True, False])))
    return endpoints.withColumn(
        "id", when(col("outgoing"), col("src")).otherwise(col("dst"))
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as `id`."""
    return edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return `id`, `out_degree` and `in_degree` for every vertex."""
    outgoing = col("outgoing")
    degree_aggs = count_if(outgoing).alias("out_degree"), count_if(~outgoing).alias(
        "in_degree"
    )
    return (
        explode_endpoints(edges.select(*ENDPOINT_COLUMNS))
        .groupBy("id")
        .agg(*degree_aggs)
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return `id` and `out_degree` for every vertex, including dead ends (out-degree 0)."""
    return degrees(edges).select("id", "out_degree")


def compute_distinct_degrees(edges: DataFrame) -> DataFrame:
    """Return `degrees` plus the deduplicated counts `distinct_targets` and `distinct_sources`."""
    outgoing = col("outgoing")
    copies = col("copies")
    counts = (
        explode_endpoints(count_parallel_edges(edges))
        .groupBy("id")
        .agg(
            F.sum(when(outgoing, copies).otherwise(0)).alias("out_degree"),
            F.sum(when(~outgoing, copies).otherwise(0)).alias("in_degree"),
            count_if(outgoing).alias("distinct_targets"),
            count_if(~outgoing).alias("distinct_sources"),
        )
    )
    with bounded_tasks(edges.sparkSession, edges.count()):
        return save(counts)


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Return `id` and `in_degree` for dead ends: vertices with in-edges but no out-edges."""
    return degrees(edges).filter(col("out_degree") == 0).select("id", "in_degree")


def exclude_vertices(edges: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop edges with either endpoint in the `id` column of `excluded`."""
    excluded_ids = excluded.select("id").dropna().distinct()
    return lookup_endpoints(edges, excluded_ids, "left_anti").select(edges.columns)


def compute_degree_distribution(edges: DataFrame) -> DataFrame:
    """Count the vertices per `direction` and `degree`.

    `vertex_count` is the number with exactly that degree; `at_least` also includes higher degrees.
    """
    counts = (
        degrees(edges)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(count("*").alias("vertex_count"))
    )
    # m edges yield at most about sqrt(2m) distinct degrees, so the window partitions stay small.
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return counts.withColumn("at_least", F.sum("vertex_count").over(cumulative_window))


def compare_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the edges whose counts differ, marked as `added`, `removed` or `recounted`."""
    is_new = col("is_new")
    tagged_edges = old.select(*ENDPOINT_COLUMNS, lit(False).alias("is_new")).union(
        new.select(*ENDPOINT_COLUMNS, lit(True))
    )
    change_type = (
        when(col("old_copies") == 0, "added")
        .when(col("new_copies") == 0, "removed")
        .otherwise("recounted")
    )
    return (
        tagged_edges.groupBy(*ENDPOINT_COLUMNS)
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .filter(col("old_copies") != col("new_copies"))
        .withColumn("change", change_type)
    )
