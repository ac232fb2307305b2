"""Traverse long paths in a logarithmic number of steps using pointer jumping (Wyllie, 1979).

`pointers` has at most one row per `id`, holding the `next` vertex and the path `length` to it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from linkloom.plans.loops import MIN_ROWS_PER_TASK
from linkloom.plans.scratch import keeps_only_result, save, store_table
from linkloom.plans.skew import lookup


@keeps_only_result
def path_ends(pointers: DataFrame) -> DataFrame:
    """Return each `id`, its terminal vertex `end` and path `length`, omitting paths into cycles."""
    materialized = store_table(
        pointers.select("id", "next", "length", lit(False).alias("ended"))
    )
    paths = materialized.frame
    previous_count = None
    active_count = materialized.frame.count()
    while active_count not in (0, previous_count):
        successors = paths.toDF("next", "beyond", "further", "ends_there")
        extended_paths = lookup(paths, successors, "next", "left").selectExpr(
            "id",
            "coalesce(beyond, next) AS next",
            "length + coalesce(further, 0) AS length",
            "coalesce(ends_there, true) AS ended",
        )
        previous = materialized
        materialized = store_table(extended_paths)
        previous.discard()
        paths = materialized.frame
        previous_count = active_count
        active_count = materialized.frame.filter("NOT ended").count()
    return paths.filter("ended").selectExpr("id", "next AS end", "length")


@keeps_only_result
def long_path_ends(pointers: DataFrame) -> DataFrame:
    """Compute `path_ends` with linear total work. The pointers must be acyclic.

    Each jump rewrites every row, so paths are first contracted by coin flips: a heads vertex with a
    tails successor is spliced out, until all jumps over the remainder cost about one pass. Removed
    vertices then get their terminal vertex from the remaining ones (Anderson and Miller, 1990).
    """
    paths = save(pointers.select("id", "next", "length"))
    removed_by_round = []
    remaining_count = paths.count()
    id_type = paths.schema["id"].dataType
    target_count = max(
        MIN_ROWS_PER_TASK, remaining_count // max(1, remaining_count.bit_length())
    )

    def is_heads(vertex_col: str) -> Column:
        return (
            xxhash64(col(vertex_col).try_cast(id_type), lit(len(removed_by_round))) < 0
        )

    while remaining_count > target_count:
        removed = paths.filter(is_heads("id") & ~is_heads("next"))
        unchanged = paths.filter(~is_heads("id") & ~is_heads("next"))
        paths = save(
            _jump_pointers(paths.filter(is_heads("next")), removed).union(unchanged)
        )
        remaining_count = paths.count()
        removed_by_round.append(removed)
    resolved = path_ends(paths)
    while removed_by_round:
        removed = removed_by_round.pop()
        resolved = resolved.union(
            save(_jump_pointers(removed, resolved.filter(~is_heads("id"))))
        )
    return resolved


def _jump_pointers(pointers: DataFrame, successors: DataFrame) -> DataFrame:
    """Extend each pointer by the one in `successors` that starts at its `next` vertex, if any."""
    return lookup(
        pointers, successors.toDF("next", "beyond", "further"), "next", "left"
    ).selectExpr(
        "id",
        "coalesce(beyond, next) AS next",
        "length + coalesce(further, 0) AS length",
    )
