"""The score update rule shared by all ranking algorithms.

    score(v) = (1 - damping) * base(v) + damping * sum of score(u) * share(u, v) over edges u -> v

An edge's share is its weight divided by the total outgoing weight of its source. Multiple scores
are propagated as columns of the same message, so one pass over the edges updates all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from linkloom.parameters import (
    DEFAULT_DAMPING,
    check_count,
    check_damping,
    teleport_probability,
)
from linkloom.plans.loops import LinkIndex, cached
from linkloom.plans.scratch import store_checkpoint, store_table

UPDATES_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class ScoreSpec:
    """The column name and update parameters of a score.

    `base` and `fixed` may reference vertex columns. A non-null `fixed` overrides the update.
    """

    name: str = "rank"
    damping: float = DEFAULT_DAMPING
    base: Column | float = 1.0
    weight: str = "weight"
    fixed: Column | None = None

    def __post_init__(self):
        check_damping(self.damping)

    def inbound(self) -> Column:
        """Return the aggregate expression that sums a vertex's incoming contributions."""
        contribution = f"{self.name} / (out_{self.weight} / {self.weight})"
        return expr(f"sum({contribution}) AS inbound_{self.name}")

    def updated(self) -> Column:
        """Return the expression for the new score. Requires the column produced by `inbound`."""
        inbound = coalesce(f"inbound_{self.name}", lit(0.0))
        score = teleport_probability(self.damping) * self.base + self.damping * inbound
        return (score if self.fixed is None else coalesce(self.fixed, score)).alias(
            self.name
        )


class ScorePropagator:
    """Updates multiple scores simultaneously over indexed edges.

    `vertices` must be `index.vertices()` plus the columns that the scores reference.
    """

    def __init__(
        self, index: LinkIndex, vertices: DataFrame, score_specs: Sequence[ScoreSpec]
    ):
        update_exprs = {spec.name: spec.updated() for spec in score_specs}
        self._index = index
        self._vertices = vertices
        self._inbound = [spec.inbound() for spec in score_specs]
        self._columns = [name for name in vertices.columns if name not in update_exprs]
        self._columns += update_exprs.values()

    def update(self, scores: DataFrame, iterations: int = 1) -> DataFrame:
        """Build the query plan that applies `iterations` updates to `scores`."""
        for _ in range(iterations):
            gathered = self._index.gather(scores, *self._inbound, into=self._vertices)
            scores = gathered.select(self._columns)
        return scores


def run_updates(
    index: LinkIndex,
    initial_scores: DataFrame,
    score_specs: Sequence[ScoreSpec],
    iterations: int,
) -> DataFrame:
    """Apply `iterations` updates to `initial_scores` and materialize the result as a table."""
    remaining_steps = check_count("iterations", iterations)
    with cached(initial_scores):
        propagator, scores, checkpoint = (
            ScorePropagator(index, initial_scores, score_specs),
            initial_scores,
            None,
        )
        while True:
            steps = min(remaining_steps, UPDATES_PER_CHECKPOINT)
            remaining_steps -= steps
            store = store_checkpoint if remaining_steps else store_table
            previous_checkpoint, checkpoint = checkpoint, store(
                propagator.update(scores, steps)
            )
            scores = checkpoint.frame
            if previous_checkpoint is not None:
                previous_checkpoint.discard()
            if not remaining_steps:
                return scores


def run_updates_with_history(
    index: LinkIndex,
    initial_scores: DataFrame,
    score_specs: Sequence[ScoreSpec],
    iterations: int,
) -> list[DataFrame]:
    """Return checkpoints of the vertex scores after 0, 1, ... `iterations` updates."""
    history = [store_checkpoint(initial_scores).frame]
    propagator = ScorePropagator(index, history[0], score_specs)
    for _ in range(check_count("iterations", iterations)):
        history.append(store_checkpoint(propagator.update(history[-1])).frame)
    return history
