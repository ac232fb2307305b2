"""Features that describe a vertex by its links and by those of its neighbours."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.models.training import with_roles
from linkloom.operators.cohesion import count_edges_by_direction
from linkloom.plans.loops import LoopState, bounded_tasks, indexed
from linkloom.plans.scratch import save

# What a vertex shows to its neighbours, who average it.
BASE_FEATURES = {
    "log_in_links": "log1p(in_links)",
    "log_out_links": "log1p(out_links)",
    "mutual_in_share": "mutual_links / greatest(in_links, 1)",
    "mutual_out_share": "mutual_links / greatest(out_links, 1)",
    "repeat_share": "1 - greatest(out_links, 1) / greatest(out_degree, 1)",
}
OWN_FEATURES = {
    "log_mutual_links": "log1p(mutual_links)",
    "dead_end": "double(out_degree = 0)",
    "unlinked": "double(in_links = 0)",
    "log_inflow": "log1p(inflow)",
    "log_damped_inflow": "ln(0.85 + 0.15 * inflow)",
    "log_second_inflow": "log1p(second_inflow)",
    "log_damped_second_inflow": "ln(0.85 + 0.15 * (0.85 * inflow + 0.15 * second_inflow))",
}
FEATURES = [
    *OWN_FEATURES,
    *(
        f"{whose}{trait}"
        for whose in ("", "sources_", "targets_")
        for trait in BASE_FEATURES
    ),
]
# Sums differ in their last bits from run to run. Rounding keeps that noise out of the models.
FEATURE_TYPE = "float"
# A row of features is this many times as large as a few numbers.
FEATURE_WIDTH = 3


def link_counts(edges: DataFrame) -> DataFrame:
    """Each `id` with its `in_links`, `out_links` and `mutual_links` to different other vertices."""
    with bounded_tasks(edges.sparkSession, edges.count()):
        return save(
            _count_links(_symmetrize_pairs(count_edges_by_direction(edges))).drop(
                "out_degree"
            )
        )


def vertex_features(edges: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """`id` and the `FEATURES` of every vertex, from two passes over its contacts.

    `inflow` is the rank that reaches a vertex if all hold 1, and `second_inflow` what reaches it
    over two edges. Any `labels` are added as by `with_roles`, without moving the wide rows.
    """
    averages = [
        expr(f"avg({trait}) FILTER (WHERE {count} > 0 AND other) AS {whose}_{trait}")
        for whose, count in (("sources", "sent"), ("targets", "received"))
        for trait in BASE_FEATURES
    ]
    inflow = expr("sum(try_divide(sent, out_degree)) AS inflow")
    second_inflow = expr("sum(inflow * try_divide(sent, out_degree)) AS second_inflow")
    with bounded_tasks(edges.sparkSession, edges.count()):
        contacts = _symmetrize_pairs(save(count_edges_by_direction(edges)))
    with indexed(contacts, FEATURE_WIDTH) as index:
        state = LoopState(_count_links(index.edges()))
        # Small counts take less room on the way than the traits that are made of them.
        counts = [*state.frame.drop("id").columns, *index.weights]
        told = index.deliver(
            index.follow(state.frame), *counts, expr("id != dst AS other")
        )
        heard = (
            told.withColumns(_parse_expressions(BASE_FEATURES))
            .groupBy("id")
            .agg(inflow, *averages)
        )
        own = state.frame.withColumns(_parse_expressions(BASE_FEATURES))
        state.advance(own.join(heard.hint("shuffle_hash"), "id", "left"))
        sending = index.follow(state.frame).filter("sent > 0")
        twice = sending.groupBy(col("dst").alias("id")).agg(second_inflow)
        known = state.frame.join(twice.hint("shuffle_hash"), "id", "left")
        # Filling the ids too would hide how the rows are partitioned.
        known = known.fillna(0.0, known.drop("id").columns).withColumns(
            _parse_expressions(OWN_FEATURES)
        )
        features = known.select(
            "id", *(col(name).cast(FEATURE_TYPE) for name in FEATURES)
        )
        if labels is not None:
            features = with_roles(features, labels.hint("shuffle_hash"))
        return save(features)


def build_feature_assembler() -> VectorAssembler:
    """The first stage of a model on `vertex_features`."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Each linked pair from both sides, with the edges that `src` has `sent` and `received`."""
    sides = pairs.selectExpr("""stack(2,
            src, dst, forward_edges, backward_edges,
            nullif(dst, src), src, backward_edges, forward_edges
        ) AS (src, dst, sent, received)""")
    return sides.filter("src IS NOT NULL")


def _count_links(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy(col("src").alias("id")).agg(
        expr("count_if(src != dst AND received > 0) AS in_links"),
        expr("count_if(src != dst AND sent > 0) AS out_links"),
        expr("count_if(sent > 0 AND received > 0) AS mutual_links"),
        expr("sum(sent) AS out_degree"),
    )


def _parse_expressions(definitions: dict[str, str]) -> dict:
    return {name: expr(definition) for name, definition in definitions.items()}
