"""Row numbering and ordered aggregation without sorting a table or hot group in a single task."""

from collections.abc import Iterable
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from linkloom.plans.scratch import save
from linkloom.plans.skew import find_hot_keys

ITEMS_PER_RUN = 10_000
# `monotonically_increasing_id` stores a row's index within its partition in these bits.
ROW_INDEX_MASK = 2**33 - 1


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by name, optionally filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def collect_distinct_values(df: DataFrame, column: str, limit: int) -> list:
    """Collect sorted distinct non-null values. Raise without fetching them all if over `limit`."""
    values = [
        value for (value,) in df.select(column).dropna().distinct().take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(values)


def sort_balanced(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort globally, with a tiebreaker that lets rows with equal keys span range partitions."""
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.orderBy(*order_cols, "_origin").drop("_origin")


def number_rows(df: DataFrame, order_cols: list[str], output_col: str) -> DataFrame:
    """Add a zero-based global row index in ascending order of `order_cols`."""
    partitioned = save(
        sort_balanced(df, *order_cols)
        .withColumn("_slice", spark_partition_id())
        .withColumn(
            output_col, monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
        )
    )
    return partitioned.withColumn(
        output_col, col(output_col) + _slice_offset(partitioned, lit(1))
    ).drop("_slice")


def with_prefix_sum(
    df: DataFrame, order_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer `value_col` in ascending order of `order_cols`."""
    partitioned = save(
        df.repartitionByRange(*order_cols).withColumn("_slice", spark_partition_id())
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sum = F.sum(value_col).over(window) - col(value_col)
    return partitioned.withColumn(
        output_col, local_sum + _slice_offset(partitioned, col(value_col))
    ).drop("_slice")


def number_rows_within_group(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each group in ascending order of `order_col`."""
    index = (
        row_number().over(Window.partitionBy(group_col).orderBy(order_col)).cast("long")
        - 1
    )
    hot_keys = find_hot_keys(df, group_col)
    if not hot_keys:
        return df.withColumn(output_col, index)
    is_hot = hot_keys.pieces(group_col) > 1
    numbered = _number_hot_groups(df.filter(is_hot), group_col, order_col, output_col)
    return df.filter(~is_hot).withColumn(output_col, index).unionByName(numbered)


def collect_sorted_lists(
    df: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Collect each group's non-null items into an ascending array, keeping duplicates.

    Hot groups are sorted across many tasks, in runs that are only concatenated at the end. Each
    array must still fit in a single row.
    """
    sorted_items = sort_array(collect_list(item_col)).alias(output_col)
    hot_keys = find_hot_keys(df.filter(col(item_col).isNotNull()), group_col)
    if not hot_keys:
        return df.groupBy(group_col).agg(sorted_items)
    is_hot = hot_keys.pieces(group_col) > 1
    occurrences = count(item_col).cast("int").alias("_copies")
    item_counts = df.filter(is_hot).groupBy(group_col, item_col).agg(occurrences)
    runs = (
        _number_hot_groups(item_counts, group_col, item_col, "_index")
        .groupBy(group_col, expr(f"_index div {ITEMS_PER_RUN}").alias("_run"))
        .agg(
            _concat_sorted_runs(array_repeat(item_col, "_copies"), by="_index").alias(
                output_col
            )
        )
    )
    hot_lists = runs.groupBy(group_col).agg(
        _concat_sorted_runs(col(output_col), by="_run").alias(output_col)
    )
    return (
        df.filter(~is_hot).groupBy(group_col).agg(sorted_items).unionByName(hot_lists)
    )


def _slice_offset(partitioned: DataFrame, value: Column) -> Column:
    """Return the sum of `value` over all preceding slices. Each slice is one shuffle partition."""
    totals = dict(partitioned.groupBy("_slice").agg(F.sum(value)).collect())
    ordered_totals = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_totals, initial=0)
    )
    return expr(f"array({offsets})[_slice]")


def _number_hot_groups(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    numbered = number_rows(df, [group_col, order_col], output_col)
    # Safe to broadcast: one row per hot group, bounded by MAX_HOT_KEYS.
    group_offsets = broadcast(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    )
    renumbered = numbered.join(group_offsets, group_col).withColumn(
        output_col, col(output_col) - col("_start")
    )
    return renumbered.drop("_start")


def _concat_sorted_runs(items: Column, by: str) -> Column:
    return flatten(sort_array(collect_list(struct(by, items.alias("items"))))["items"])
