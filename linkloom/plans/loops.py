"""Building blocks for iterative algorithms with static links and changing vertex state.

Links are partitioned and cached once, and vertex state is co-partitioned with them, so each step
shuffles only its pre-aggregated messages. Vertex state is materialized every few steps, which keeps
query plans short and limits recomputation after an executor failure to those steps.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from linkloom.plans.scratch import (
    FREE_SHUFFLES,
    MaterializedFrame,
    store_checkpoint,
    store_table,
)
from linkloom.plans.skew import PIECE, HotKeys, explode_salts, profile_keys
from linkloom.session import scoped_settings

ROWS_PER_TASK_SETTING = "spark.linkloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 10_000_000
STEPS_PER_INDEX_SETTING = "spark.linkloom.stepsPerIndex"
DEFAULT_STEPS_PER_INDEX = 40
MIN_ROWS_PER_TASK = 30_000
# Tasks that group or sort edges hold every edge in memory, whereas loops hold only the vertices.
HELD_EDGE_WIDTH = 10
MAX_ESTIMATE_POWER = 1000
CHAINED_FRONTIER_STEPS = 4
SMALL_FRONTIER_SHARE = 0.05
LOOP_SETTINGS = {
    # With AQE, checkpoints lose their partitioning info and every step would reshuffle the vertex
    # state. Loops handle partition sizing and hot-key salting themselves.
    "spark.sql.adaptive.enabled": "false",
    # Identical steps then generate identical code, which is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Ids are never null, so propagating that constraint through joins only adds planning time.
    "spark.sql.constraintPropagation.enabled": "false",
    **FREE_SHUFFLES,
}


@contextmanager
def loop_partitions(spark: SparkSession, rows: int) -> Iterator[int]:
    """Set and yield the shuffle partition count for a loop over the given number of rows.

    The count scales with the row count, which bounds the size of each task's join hash table.
    """
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(rows / get_rows_per_task(spark))
    partitions = max(2, min_partitions, min(cores, rows // MIN_ROWS_PER_TASK))
    if partitions > cores:
        partitions = cores * math.ceil(partitions / cores)
    with scoped_settings(
        spark, {**LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    ):
        yield partitions


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size scan and shuffle partitions within the context to bound the number of rows per task.

    Spark sizes tasks by compressed bytes, but edges are many times larger in a hash table. Results
    must be materialized inside the context.
    """
    cores = spark.sparkContext.defaultParallelism
    num_tasks = cores * math.ceil(
        rows * HELD_EDGE_WIDTH / get_rows_per_task(spark) / cores
    )
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings if num_tasks > cores else {}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class LinkIndex:
    """Links partitioned by source, with each hub's links salted across several partitions."""

    def __init__(self, links: DataFrame, hubs: HotKeys, partitions: int):
        self.partitions = partitions
        self.weights = [name for name in links.columns if name not in ("src", "dst")]
        self.key = ["id", PIECE] if hubs else ["id"]
        self._hubs = hubs
        self._every_piece = explode_salts(hubs.pieces("id")) if hubs else None
        self._target = col("dst").alias("id")
        if hubs:
            links = self._split_hubs(links, hubs.pieces("src"))
        self.links = links.withColumnRenamed("src", "id").repartition(
            partitions, *self.key
        )

    def _split_hubs(self, links: DataFrame, num_salts: Column) -> DataFrame:
        # Duplicate links would get the same salt, so sum them into one row.
        salt = pmod(F.hash("dst"), num_salts).alias(PIECE)
        totals = [F.sum(name).alias(name) for name in self.weights]
        hub_links = links.filter(num_salts > 1).groupBy("src", "dst").agg(*totals, salt)
        return (
            links.filter(num_salts == 1)
            .withColumn(PIECE, lit(0))
            .unionByName(hub_links)
        )

    def vertices(self) -> DataFrame:
        """Return each vertex with its `out_<weight>` and `in_<weight>` totals (null if no links)."""
        totals = [
            expr(f"sum(if({condition}, {weight}, NULL)) AS {prefix}_{weight}")
            for prefix, condition in (("out", "outgoing"), ("in", "NOT outgoing"))
            for weight in self.weights
        ]
        endpoints = self.links.selectExpr(
            "*", "explode(array(true, false)) AS outgoing"
        )
        return endpoints.groupBy(expr("if(outgoing, id, dst) AS id")).agg(*totals)

    def edges(self) -> DataFrame:
        """Return the links as `src`, `dst` and their weight columns."""
        return self.links.select(col("id").alias("src"), "dst", *self.weights)

    def follow(self, senders: DataFrame, many_per_vertex: bool = False) -> DataFrame:
        """Join each row of `senders` to the outgoing links of its `id`.

        Partitions are sized to hash one row per vertex, so `many_per_vertex` uses a sort-merge join.
        """
        return self.meet(
            self.links, senders, "merge" if many_per_vertex else "shuffle_hash"
        )

    def deliver(
        self, messages: DataFrame, *columns: Column | str, salt_by: str = "id"
    ) -> DataFrame:
        """Send columns of a `follow` result to each target as its `id`. Links must be symmetric.

        Use this for messages that pre-aggregation would not reduce. The output is partitioned by
        `key`, like the links, and messages to a hub are salted by the `salt_by` column.
        """
        if self._hubs:
            columns = (
                *columns,
                pmod(F.hash(salt_by), self._hubs.pieces("dst")).alias(PIECE),
            )
        return messages.select(self._target, *columns).repartition(
            self.partitions, *self.key
        )

    def meet(
        self, rows: DataFrame, vertices: DataFrame, join_hint: str = "shuffle_hash"
    ) -> DataFrame:
        """Join `rows`, already partitioned by `key`, to `vertices` without reshuffling `rows`."""
        if self._every_piece is not None:
            vertices = vertices.withColumn(PIECE, self._every_piece)
        return rows.join(vertices.hint(join_hint), self.key)

    def gather(
        self, senders: DataFrame, *aggregates: Column, into: DataFrame
    ) -> DataFrame:
        """Aggregate messages from `senders` by target vertex and left-join them onto `into`.

        Aggregates can use link weights and sender columns. They are null for unreached vertices.
        """
        received = self.receive(senders, *aggregates)
        return into.join(received.hint("shuffle_hash"), "id", "left")

    def receive(self, senders: DataFrame, *aggregates: Column) -> DataFrame:
        """Like `gather`, but return only `id` and the aggregates for each vertex reached."""
        return self.follow(senders).groupBy(self._target).agg(*aggregates)


@contextmanager
def indexed(links: DataFrame, width: int = 1) -> Iterator[LinkIndex]:
    """Yield a cached `LinkIndex` for `links`: `src`, `dst` and one or more additive weights.

    `width` is the size of a vertex row relative to a row of a few numeric columns. The partition
    count is scaled by this factor.
    """
    profile = profile_keys(links, "src")
    with loop_partitions(links.sparkSession, profile.rows * width) as partitions:
        index = LinkIndex(links, profile.hot_keys(partitions), partitions)
        with cached(index.links):
            yield index


class LoopState:
    """Materialized state of an iterative computation.

    `figures` holds the aggregate metrics requested with the latest state. Where possible they are
    computed during the write, so convergence checks need no extra pass.
    """

    def __init__(
        self, rows: DataFrame, *, keep_history: bool = False, **metrics: Column
    ):
        self._keep_history = keep_history
        self._stored: MaterializedFrame | None = None
        self._estimate_power = 1
        self.steps = 0
        self.figures: dict = {}
        self.advance(rows, steps=0, **metrics)

    @property
    def frame(self) -> DataFrame:
        """The current state. Valid only until the next `advance`, unless `keep_history` is set."""
        return self._stored.frame

    def advance(self, rows: DataFrame, steps: int = 1, **metrics: Column) -> None:
        """Materialize the state after `steps` more steps and release the previous state."""
        self.steps += steps
        previous = self._stored
        # Checkpoints inherit the optimizer's size estimate, which self-joins compound until
        # planning stalls. Periodically writing a table resets the estimate to the actual size.
        self._estimate_power *= steps + 1
        if self._estimate_power > MAX_ESTIMATE_POWER:
            self._stored, self._estimate_power = store_table(rows), 1
            values = self.frame.agg(*metrics.values()).first() if metrics else ()
        elif metrics:
            self._stored, values = checkpoint_and_measure(rows, list(metrics.values()))
        else:
            self._stored, values = store_checkpoint(rows), ()
        self.figures = dict(zip(metrics, values))
        if previous is not None and not self._keep_history:
            previous.discard()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of links per loop partition."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_steps_per_index(spark: SparkSession) -> int:
    """Return how many steps an open-ended loop runs before reindexing only its active links."""
    return max(
        1, int(spark.conf.get(STEPS_PER_INDEX_SETTING, str(DEFAULT_STEPS_PER_INDEX)))
    )


def choose_frontier_steps(frontier_size: int, vertex_count: int) -> int:
    """Return how many frontier expansion steps to run before materializing the result.

    Until then, each step resends the messages of the preceding steps. That is cheaper than
    materializing the full vertex state only while the frontier is small.
    """
    return (
        CHAINED_FRONTIER_STEPS
        if frontier_size <= SMALL_FRONTIER_SHARE * vertex_count
        else 1
    )


def checkpoint_and_measure(
    rows: DataFrame, metrics: list[Column]
) -> tuple[MaterializedFrame, list]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observed = rows.observe("figures", *metrics)
    checkpoint = store_checkpoint(observed)
    # Avoid `Observation`: it blocks on a listener event that a busy cluster may drop, and it makes
    # the session unserializable, which breaks fitted models.
    metrics_row = observed._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpoint, [metrics_row.get(i) for i in range(len(metrics))]
