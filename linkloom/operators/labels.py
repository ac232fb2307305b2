"""Vertex groupings, represented as DataFrames that map each `id` to a `label`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from linkloom.operators.graph import explode_endpoints, to_undirected_edges
from linkloom.plans.scratch import save, store_table
from linkloom.plans.skew import lookup, lookup_endpoints


def canonicalize_labels(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace each `label` with the smallest id in its group.

    Returns `id`, `<output_col>` (the new label) and `<output_col>_size` (the group size).
    """
    size_col = f"{output_col}_size"
    groups = labels.groupBy("label").agg(
        F.min("id").alias(output_col), count("*").alias(size_col)
    )
    return lookup(labels, groups, "label").select("id", output_col, size_col)


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its `label`, leaving unlabelled endpoints unchanged."""
    endpoint_exprs = {
        column: coalesce(f"{column}_label", column) for column in ("src", "dst")
    }
    labelled_edges = lookup_endpoints(edges, labels.select("id", "label"), "left")
    return labelled_edges.withColumns(endpoint_exprs).select(edges.columns)


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each id to its final label. Each level's ids are the previous level's labels."""
    labels = levels[-1].select("id", "label")
    for level in reversed(levels[:-1]):
        joined = lookup(level, labels.toDF("label", "final"), "label", "left")
        labels = joined.select("id", coalesce("final", "label").alias("label"))
    return save(labels)


def label_weak_components(edges: DataFrame) -> DataFrame:
    """Label weak components by randomized contraction (Łącki, Mirrokni and Włodarczyk, 2018).

    Each round orders the vertices randomly. Every vertex merges into its lowest-ranked neighbour
    or that neighbour's lowest-ranked neighbour, whichever ranks lower. This removes a constant
    fraction of the vertices, so the graph shrinks each round and the number of rounds is
    logarithmic even for a long path.
    """
    levels: list[DataFrame] = []
    remaining_edges = edges.select("src", "dst")
    checkpoint = None
    while True:
        levels.append(_find_merge_targets(remaining_edges, seed=len(levels)))
        previous_checkpoint = checkpoint
        checkpoint = store_table(
            to_undirected_edges(relabel(remaining_edges, levels[-1]))
        )
        remaining_edges = checkpoint.frame
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        if remaining_edges.isEmpty():
            return compose_labels(levels)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = explode_endpoints(edges).selectExpr(
        "id", "if(outgoing, dst, src) AS near"
    )
    min_neighbour_agg = expr(f"min_by(near, xxhash64(near, {seed})) AS near")
    min_neighbours = save(neighbours.groupBy("id").agg(min_neighbour_agg))
    label_expr = (
        f"if(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far) AS label"
    )
    return save(
        lookup(min_neighbours, min_neighbours.toDF("near", "far"), "near").selectExpr(
            "id", label_expr
        )
    )
