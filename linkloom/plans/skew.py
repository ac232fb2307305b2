"""Detect skewed (hot) keys and salt them to spread their rows across multiple tasks.

Key frequencies are estimated from a sample. Sampling only affects the query plan: results are the
same regardless of which keys are classified as hot.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from linkloom.plans.scratch import save

MIN_HOT_ROWS_SETTING = "spark.linkloom.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000
SAMPLED_ROWS_PER_HOT_KEY = 200
# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Streams cannot be sampled, so every key gets this fixed number of salt buckets.
STREAM_PIECES = 32
ROWS_PER_BLOCK = 1000
PIECE = "_piece"


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by their number of salt buckets."""

    hashes_by_pieces: dict[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self, *key: str) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        key_hash = xxhash64(*key)
        bucket_exprs = [
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in self.hashes_by_pieces.items()
        ]
        return coalesce(*bucket_exprs, lit(1))


@dataclass(frozen=True)
class KeyProfile:
    """Estimated row counts for a table and for its most frequent keys, indexed by key hash."""

    rows: int
    large_keys: dict[int, int]

    def hot_keys(self, num_partitions: int) -> HotKeys:
        """Return the keys whose row count exceeds half the average partition size."""
        skew_threshold = self.rows / num_partitions / 2
        tiers = defaultdict(list)
        for key_hash, row_count in self.large_keys.items():
            if row_count > skew_threshold:
                tiers[4 * 2 ** math.ceil(math.log2(row_count / skew_threshold))].append(
                    key_hash
                )
        return HotKeys(dict(tiers))


def profile_keys(rows: DataFrame, *key: str) -> KeyProfile:
    """Estimate the row count and most frequent keys in one scan, shuffling only a sample."""
    min_hot_rows = int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    top_keys = (
        rows.select(xxhash64(*key).alias("key_hash"))
        .sample(fraction=fraction, seed=0)
        .rollup("key_hash")
        .agg((count("*") / fraction).cast("long").alias("rows"))
        .filter(col("key_hash").isNull() | (col("rows") >= min_hot_rows))
        .orderBy(desc("rows"))
        .limit(MAX_HOT_KEYS + 1)
    )
    row_counts = dict(top_keys.collect())
    return KeyProfile(rows=row_counts.pop(None, 0), large_keys=row_counts)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, *key: str) -> HotKeys:
    """Find the keys that would skew a shuffle at the session's partition count."""
    return profile_keys(rows, *key).hot_keys(get_shuffle_partitions(rows.sparkSession))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return fits_size_limit(table, threshold)


def fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Return whether the optimizer's size estimate for the table is at most `max_bytes`."""
    statistics = table._jdf.queryExecution().optimizedPlan().stats()
    try:
        return statistics.sizeInBytes() <= max_bytes
    except ValueError:
        # Size estimates for iterative plans can exceed Python's digit limit for parsing integers.
        return False


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before a step that multiplies its rows."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if fits_broadcast(rows) else rows


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a lookup table with few rows per key.

    Spark broadcasts a small table automatically. Otherwise, rows with hot keys are salted and the
    matching lookup rows are replicated for every salt. `how` is `inner`, `left`, `left_semi` or
    `left_anti`. If `rows` is expensive to recompute, pass a cheaper upstream DataFrame as
    `keys_like` to use for hot key detection.
    """
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(table):
        return rows.join(table, join_keys, how)
    if rows.isStreaming:
        num_buckets = lit(STREAM_PIECES)
    elif hot_keys := find_hot_keys(
        rows if keys_like is None else keys_like, *join_keys
    ):
        num_buckets = hot_keys.pieces(*join_keys)
    else:
        return rows.join(table, join_keys, how)
    # Align key types: hot keys match by hash, and the same number hashes differently across types.
    table = table.withColumns(
        {k: col(k).try_cast(dtype) for k, dtype in rows.select(join_keys).dtypes}
    )
    # The partition id spreads duplicate rows. Unlike a random salt, it is stable on task retries.
    salt = pmod(F.hash(*rows.columns, spark_partition_id()), num_buckets)
    replicated = table.withColumn(PIECE, explode_salts(num_buckets))
    return (
        rows.withColumn(PIECE, salt)
        .join(replicated, [*join_keys, PIECE], how)
        .drop(PIECE)
    )


def choose_lookup_strategy(
    table: DataFrame,
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Return an inner join function for use in a loop: a broadcast join or `lookup`.

    Optimizer size estimates are unreliable in iterative plans, so the size is checked once up
    front. The loop's lookup tables must be no larger than the materialized `table`.
    """
    if fits_broadcast(table):
        return lambda rows, lookup_table, on: rows.join(broadcast(lookup_table), on)
    return lookup


def lookup_endpoints(
    edges: DataFrame, vertices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join both endpoints to `vertices` on `id`. Vertex column `x` becomes `src_x` and `dst_x`."""
    joined = edges
    for endpoint in ("dst", "src"):
        columns = [
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        joined = lookup(joined, vertices.toDF(*columns), endpoint, how, keys_like=edges)
    return joined


def block_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Inner join two DataFrames whose join keys are skewed on both sides.

    Each key's left rows are salted into blocks and its right rows are replicated per block, so
    that the blocks can be joined in parallel.
    """
    block_count = ceil(count("*") / ROWS_PER_BLOCK).cast("int").alias("_blocks")
    hot_keys = save(left.groupBy(*key).agg(block_count).filter(col("_blocks") > 1))
    if hot_keys.isEmpty():
        return lookup(right, left, key)
    num_buckets = coalesce("_blocks", lit(1))
    salted = lookup(left, hot_keys, key, "left").withColumn(
        PIECE, pmod(F.hash(*left.columns), num_buckets)
    )
    replicated = lookup(right, hot_keys, key, "left").withColumn(
        PIECE, explode_salts(num_buckets)
    )
    # The inputs are much smaller than the output, so AQE must not coalesce their partitions.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted, replicated = (
        df.drop("_blocks").repartition(num_partitions, *key, PIECE)
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*key, PIECE]).drop(PIECE)


def explode_salts(num_buckets: Column) -> Column:
    """Generate one row for each salt value from 0 to `num_buckets - 1`."""
    return explode(sequence(lit(0), num_buckets - 1))
