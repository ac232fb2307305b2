"""Process a link change log: `change_id`, `src`, `dst`, `op` (`add` or `remove`), `changed_at`.

The log may contain out-of-order and duplicate rows. Changes to a link are ordered by `changed_at`,
then `change_id`, and the latest one takes effect: a removal deletes all copies of the link, and an
addition inserts it if it does not already exist.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    lit,
    make_dt_interval,
    max_by,
    struct,
    when,
)

from linkloom.functions.values import (
    INITIAL_RANK,
    has_endpoints,
    period_number,
    week_start,
)
from linkloom.operators.flow import ScoreSpec, run_updates
from linkloom.operators.graph import with_unit_weights
from linkloom.operators.packed_flow import packed_ranks, worth_packing
from linkloom.operators.ranking import with_start_ranks
from linkloom.parameters import DEFAULT_DAMPING, DEFAULT_ITERATIONS, check_count
from linkloom.plans.loops import bounded_tasks, indexed
from linkloom.plans.ordering import collect_distinct_values, union_all
from linkloom.plans.scratch import save
from linkloom.plans.skew import lookup
from linkloom.sources.text import ValidationSplit

LINK = ["src", "dst"]
SLICE_SECONDS = 60
WEEKS_PER_LOOP = 8
MAX_WEEKS = 10_000


def is_valid_change() -> Column:
    """Check that a row has a valid `op`, both endpoints and a timestamp. Never null."""
    is_valid_op = coalesce(col("op").isin("add", "remove"), lit(False))
    return is_valid_op & has_endpoints() & col("changed_at").isNotNull()


def split_valid_changes(changes: DataFrame) -> ValidationSplit:
    """Split a change log into valid and invalid rows."""
    invalid = changes.filter(~is_valid_change()).withColumn(
        "problem", lit("invalid_change")
    )
    return ValidationSplit(changes.filter(is_valid_change()), invalid)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per link: a `present` flag, `change_id` and `changed_at`."""
    latest_change = F.max(_sortable_change_struct()).alias("last")
    latest = changes.filter(is_valid_change()).groupBy(*LINK).agg(latest_change)
    return latest.select(*LINK, "last.present", "last.change_id", "last.changed_at")


def apply_latest_changes(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the output of `get_latest_changes` into `edges`.

    Non-key columns are null in inserted edges. The edges are not shuffled as long as the changed
    links are few enough to broadcast.
    """
    latest = save(latest.select(*LINK, "present"))
    added = latest.filter("present").select(LINK)
    retained = lookup(
        edges, latest.filter("NOT present").select(LINK), LINK, "left_anti"
    )
    existing = lookup(edges.select(LINK), added, LINK, "left_semi").distinct()
    inserted = added.join(existing, LINK, "left_anti")
    return retained.unionByName(inserted, allowMissingColumns=True).select(
        edges.columns
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log to `edges`. This operation is idempotent."""
    return apply_latest_changes(edges, get_latest_changes(changes))


def rerank_after_changes(
    edges: DataFrame,
    changes: DataFrame,
    ranks: DataFrame,
    iterations: int = 3,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Apply `changes` and rerank, warm-starting from `ranks`. Return `id`, `start_rank`, `rank`."""
    with indexed(
        with_unit_weights(save(apply_changes(edges.select(LINK), changes)))
    ) as index:
        vertices = with_start_ranks(index.vertices().drop("in_weight"), ranks)
        initial_state = vertices.withColumn("start_rank", col("rank"))
        scored = run_updates(
            index, initial_state, [ScoreSpec(damping=damping)], iterations
        )
    return scored.select("id", "start_rank", "rank")


def find_next_removals(changes: DataFrame) -> DataFrame:
    """Match each distinct addition time of a link to the first strictly later removal, if any.

    Expects valid changes and returns `src`, `dst`, `added_at` and `removed_at`. To limit skew, each
    link's history is split into one-minute buckets, so no window partition holds all changes of a
    hot key. A window over one row per bucket finds the first removal after each bucket.
    """
    changed_at = col("changed_at")
    events = (
        changes.groupBy(*LINK, "changed_at")
        .agg(
            bool_or(col("op") == "add").alias("added"),
            F.min(when(col("op") == "remove", changed_at)).alias("removal"),
        )
        .withColumn("slice", period_number(changed_at, SLICE_SECONDS))
    )
    buckets = events.groupBy(*LINK, "slice").agg(F.min("removal").alias("removal"))
    next_removals = buckets.withColumn(
        "removal", _first_removal_after(LINK, "slice")
    ).dropna()
    combined = events.unionByName(
        next_removals.withColumns({"changed_at": col("removal"), "added": lit(False)})
    )
    matched = combined.withColumn(
        "removed_at", _first_removal_after([*LINK, "slice"], "changed_at")
    )
    return matched.filter("added").select(
        *LINK, changed_at.alias("added_at"), "removed_at"
    )


def link_lifetimes(changes: DataFrame) -> DataFrame:
    """Return each link's validity intervals as `valid_from` and `valid_to` (null if still open)."""
    deduplicated = (
        changes.filter(is_valid_change())
        .groupBy(*LINK, "changed_at")
        .agg(max_by(col("op") == "add", "change_id").alias("added"))
        .withColumn("op", when(col("added"), "add").otherwise("remove"))
    )
    # Additions that share the same next removal form one interval, starting at the earliest.
    return (
        find_next_removals(deduplicated)
        .groupBy(*LINK, col("removed_at").alias("valid_to"))
        .agg(F.min("added_at").alias("valid_from"))
        .select(*LINK, "valid_from", "valid_to")
    )


def short_lived_links(changes: DataFrame, seconds: int = 3600) -> DataFrame:
    """Return the additions followed by a removal within `seconds`, with the first such removal."""
    valid = changes.filter(is_valid_change())
    cutoff = col("added_at") + make_dt_interval(secs=lit(seconds))
    short_lived = find_next_removals(valid).filter(col("removed_at") <= cutoff)
    additions = valid.filter(col("op") == "add")
    additions = additions.select(
        "change_id", *LINK, col("changed_at").alias("added_at")
    )
    matched = lookup(additions, short_lived, [*LINK, "added_at"])
    return matched.select("change_id", *LINK, "added_at", "removed_at").distinct()


def compute_weekly_ranks(
    edges: DataFrame,
    changes: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Return `week_start`, `id` and `rank` as of the end of every week that has a change.

    Weekly snapshots share nearly all their links, so several are ranked in one loop, with a column
    per week. Raises an error if the log has more than `MAX_WEEKS` weeks (nearly two centuries),
    which indicates corrupt timestamps.
    """
    weekly_changes = changes.filter(is_valid_change()).withColumn(
        "week", week_start(col("changed_at"))
    )
    weeks = collect_distinct_values(weekly_changes, "week", MAX_WEEKS)
    if not weeks:
        return weekly_changes.selectExpr(
            "week AS week_start", "src AS id", "double(NULL) AS rank"
        )
    return union_all(
        _rank_weeks(
            _count_edges_by_week(edges, weekly_changes, batch),
            batch,
            iterations,
            damping,
        )
        for batch in batched(weeks, WEEKS_PER_LOOP)
    )


def _sortable_change_struct() -> Column:
    return struct("changed_at", "change_id", (col("op") == "add").alias("present"))


def _first_removal_after(partition_cols: list[str], order_col: str) -> Column:
    # Descending order makes this a running minimum, which needs only one pass over the window.
    window = Window.partitionBy(*partition_cols).orderBy(desc(order_col))
    return F.min("removal").over(window.rowsBetween(Window.unboundedPreceding, -1))


def _count_edges_by_week(
    edges: DataFrame, weekly_changes: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Count each link's edges at the end of `weeks[n]` as `copies_<n>`, null if it is absent."""
    presence_cols = [f"present_{n}" for n in range(len(weeks))]
    presence_exprs = [
        F.max(when(col("week") <= week, _sortable_change_struct()))["present"].alias(
            name
        )
        for name, week in zip(presence_cols, weeks)
    ]
    count_exprs = [
        f"""CASE WHEN {name} THEN greatest(crawled, 1) WHEN {name} IS NULL THEN crawled END
            AS copies_{n}"""
        for n, name in enumerate(presence_cols)
    ]
    links = (
        edges.select(*LINK, lit(1).alias("crawled"))
        .unionByName(
            weekly_changes.groupBy(*LINK).agg(*presence_exprs), allowMissingColumns=True
        )
        .groupBy(*LINK)
        .agg(
            F.sum("crawled").alias("crawled"),
            *(F.max(name).alias(name) for name in presence_cols),
        )
        .selectExpr(*LINK, *count_exprs)
    )
    with bounded_tasks(edges.sparkSession, edges.count()):
        return save(links)


def _rank_weeks(
    links: DataFrame, weeks: Sequence[date], iterations: int, damping: float
) -> DataFrame:
    specs = [
        ScoreSpec(f"rank_{n}", damping, weight=f"copies_{n}") for n in range(len(weeks))
    ]
    if worth_packing(links):
        weight_cols = {spec.name: spec.weight for spec in specs}
        scored = packed_ranks(
            links, check_count("iterations", iterations), damping, weight_cols
        )
        presence_markers = [col(spec.name) for spec in specs]
    else:
        with indexed(links) as index:
            ranks = {spec.name: lit(INITIAL_RANK) for spec in specs}
            scored = run_updates(
                index, index.vertices().withColumns(ranks), specs, iterations
            )
        presence_markers = [
            coalesce(f"out_{spec.weight}", f"in_{spec.weight}") for spec in specs
        ]
    return union_all(
        scored.filter(marker.isNotNull()).select(
            lit(week).alias("week_start"), "id", col(spec.name).alias("rank")
        )
        for week, spec, marker in zip(weeks, specs, presence_markers)
    )
