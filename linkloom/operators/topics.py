"""Per-topic graph operators. `members` maps each `topic` to the `id` of its vertices.

Topics are processed in batches, one column per topic. Null topics and ids not in the graph are
ignored. Each topic adds a score to every vertex, and exceeding `MAX_TOPICS` raises an error.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from linkloom.operators.flow import ScoreSpec, run_updates
from linkloom.operators.graph import with_unit_weights
from linkloom.operators.search import breadth_first_search
from linkloom.parameters import DEFAULT_ITERATIONS, TEXTBOOK_DAMPING
from linkloom.plans.loops import LinkIndex, LoopState, indexed
from linkloom.plans.ordering import collect_distinct_values, number_rows, union_all
from linkloom.plans.skew import lookup

TOPICS_PER_LOOP = 16
MAX_TOPICS = 10_000


def topic_rank(
    edges: DataFrame,
    members: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = TEXTBOOK_DAMPING,
) -> DataFrame:
    """Return `topic`, `id` and positive `rank` from PageRank that teleports to topic members."""
    results = []
    with indexed(with_unit_weights(edges)) as index:
        for topics in _topic_batches(members):
            marked = _mark_members(index, members.withColumn("mark", lit(1.0)), topics)
            state = LoopState(marked, **{name: count(name) for name in topics})
            base_scores = {
                f"rank_{name}": coalesce(name, lit(0.0)) / max(1, member_count)
                for name, member_count in state.figures.items()
            }
            score_specs = [
                ScoreSpec(name, damping, base) for name, base in base_scores.items()
            ]
            scored = run_updates(
                index, state.frame.withColumns(base_scores), score_specs, iterations
            )
            results.append(
                _unpivot_topics(
                    scored, topics, [f"rank_{name}" for name in topics], "rank"
                )
            )
    return union_all(results).filter(col("rank") > 0)


def compute_topic_distances(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return `topic`, `id` and `hops` from the `nearest` member, breaking ties by smallest id."""
    seeds = number_rows(members.select("id").dropna().distinct(), ["id"], "mark")
    seed_count = max(1, seeds.count())
    numbered_members = lookup(members, seeds, "id")
    results = []
    with indexed(with_unit_weights(edges)) as index:
        for topics in _topic_batches(members):
            initial_state = _mark_members(index, numbered_members, topics).select(
                "id", *topics
            )
            bfs_result = breadth_first_search(index, initial_state, seed_count)
            results.append(_unpivot_topics(bfs_result, topics, list(topics), "path"))
    paths = union_all(results).dropna().withColumn("mark", col("path") % seed_count)
    return lookup(paths, seeds.withColumnRenamed("id", "nearest"), "mark").selectExpr(
        "topic", "id", f"int(path div {seed_count}) AS hops", "nearest"
    )


def _topic_batches(members: DataFrame) -> Iterator[dict[str, str | None]]:
    """Yield topic batches keyed by column name. If empty, a placeholder preserves the schema."""
    topics = collect_distinct_values(members, "topic", MAX_TOPICS)
    for batch in batched(topics or [None], TOPICS_PER_LOOP):
        yield {f"topic_{i}": topic for i, topic in enumerate(batch)}


def _mark_members(index: LinkIndex, members: DataFrame, topics: dict) -> DataFrame:
    """Return all vertices with one column per topic: `mark` for members, null otherwise."""
    topic_cols = [
        F.min(when(col("topic") == topic, col("mark"))).alias(name)
        for name, topic in topics.items()
    ]
    return (
        index.vertices()
        .drop("in_weight")
        .join(members.groupBy("id").agg(*topic_cols), "id", "left")
    )


def _unpivot_topics(
    vertices: DataFrame, topics: dict, columns: Sequence[str], value: str
) -> DataFrame:
    entries = [
        struct(lit(topic).cast("string").alias("topic"), "id", col(column).alias(value))
        for topic, column in zip(topics.values(), columns)
    ]
    return vertices.select(inline(array(*entries)))
