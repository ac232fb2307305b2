"""Approximate nearest neighbour search by inner product, over learned partitions.

A classifier (router) assigns each vector to one partition. Oversized partitions are split
recursively by their own routers, so the number of partitions grows with the table. A query probes
the partitions whose predicted probability meets a threshold, and is scored exactly against their
vectors. The threshold is calibrated against brute-force search.

The `part` column identifies a partition by its path in the routing tree. The first element is the
vector dimension, since the inner product is only defined for vectors of equal dimension.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from linkloom.llm.arrays import as_numpy, lengths_to_offsets, positions_in_row, row_sums
from linkloom.llm.corpus import freeing_shuffles
from linkloom.llm.router import fit_router, predict_log_probabilities
from linkloom.plans.ordering import number_rows_within_group
from linkloom.plans.scratch import keeps_only_result, save, store_table
from linkloom.plans.skew import explode_salts, lookup

VECTORS_PER_TILE = 4096
QUERIES_PER_TILE = 512
# A partition holding more than this fraction of its parent is treated as unsplittable.
MAX_SHARE_OF_PARENT = 0.9
THRESHOLDS_TRIED = 200
MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, part ARRAY<BIGINT>"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their partition (`part`), and the routers for each tree level.

    `copy` numbers the rows with identical vectors in id order. Each router row holds its `part`,
    its `weights`, and the `sizes` of its child partitions, counted in distinct vectors.
    """

    rows: DataFrame
    routers: list[DataFrame]


def build_index(
    vectors: DataFrame, sample_rows: int = 10_000, max_part_rows: int = 16_384
) -> VectorIndex:
    """Index (`vec_id`, `embedding`) rows, recursively splitting partitions above `max_part_rows`.

    Each split is trained on n <= `sample_rows` distinct vectors and creates sqrt(n) / 2 partitions.
    Rows are dropped if their id is null, or if their vector is null, all zeros or contains a null
    or non-finite value. Vectors of any dimension are indexed. Duplicate ids keep the greatest
    vector. Other columns are ignored, and empty input produces an empty index.
    """
    with freeing_shuffles(vectors.sparkSession):
        stored = store_table(
            _clean_vectors(vectors).withColumn("content", xxhash64("vector"))
        )
        rows = _init_routing(stored.frame, needed=1)
        rows = number_rows_within_group(rows, "content", "vec_id", "copy").drop(
            "content"
        )
        previous, stored = stored, store_table(rows)
        parts_to_split, levels = save(_part_sizes(stored.frame)), []
        while not parts_to_split.isEmpty():
            previous.discard()
            routers = save(_fit_routers(stored.frame, parts_to_split, sample_rows))
            previous, stored = stored, store_table(
                _route_to_children(stored.frame, routers, math.inf)
            )
            children = save(
                _join_child_parts(parts_to_split, _part_sizes(stored.frame))
            )
            sizes = map_from_entries(collect_list(struct("child", "child_size")))
            sizes_by_router = children.groupBy("part").agg(sizes.alias("sizes"))
            levels.append(save(routers.join(sizes_by_router, "part")))
            should_split = col("child_size").between(
                max_part_rows + 1, MAX_SHARE_OF_PARENT * col("size")
            )
            parts_to_split = children.filter(should_split).selectExpr(
                "child_part AS part", "child_size AS size"
            )
        previous.discard()
    return VectorIndex(stored.frame.select("vec_id", "vector", "copy", "part"), levels)


@keeps_only_result
def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Queries have the same columns and validation as the indexed rows. A query's candidates are all
    other ids with vectors of the same dimension. Ties are broken by the smaller id. With fewer than
    `k` candidates, all are returned; an empty index or query set returns no rows. The number of
    partitions probed is calibrated on a query sample to reach `recall`; a recall of 1 probes all.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    matches = _map_tiles(
        route_queries(index, queries, k, recall).select("vec_id", "vector", "part"),
        _limit_duplicate_vectors(index, k),
        QUERIES_PER_TILE,
        lambda query_block, candidates: _best_matches(query_block, candidates, k),
        MATCH_SCHEMA,
    )
    return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


@keeps_only_result
def route_queries(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> DataFrame:
    """Return one row per query and probed `part`, covering at least `k` candidates if available."""
    probes = save(_init_routing(_clean_vectors(queries), needed=k + 1))
    threshold = _choose_threshold(index, probes, k, recall) if recall < 1 else -math.inf
    for routers in index.routers:
        probes = save(_route_to_children(probes, routers, threshold))
    return probes


def _choose_threshold(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> float:
    """Return the highest log-probability threshold that reaches `recall` on a query sample.

    Two standard errors are subtracted from the measured recall as a safety margin.
    """
    sampled = queries.filter(_is_sampled(QUERIES_PER_TILE, lit(queries.count())))
    probes = save(sampled.orderBy(_sampling_key(), "vec_id").limit(QUERIES_PER_TILE))
    samples = _group_by_length(probes.select("vec_id", "vector").toArrow())

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _group_by_length(pa.table(batch))
            for length in candidates.keys() & samples.keys():
                for rows in candidates[length].to_batches(VECTORS_PER_TILE):
                    yield from _best_matches(samples[length], rows, k).to_batches()

    nearest = _top_k_matches(
        _limit_duplicate_vectors(index, k).mapInArrow(brute_force_search, MATCH_SCHEMA),
        k,
    )
    targets = save(nearest.selectExpr("query_id AS vec_id", "part"))
    for depth, routers in enumerate(index.routers, 2):
        target_prefixes = targets.withColumn("part", F.slice("part", 1, depth))
        probes = save(
            _route_to_children(probes, routers, -math.inf).join(
                target_prefixes, targets.columns, "semi"
            )
        )
    target_probes = (
        targets.join(probes, targets.columns).select("vec_id", "log_chance").toArrow()
    )
    if not len(target_probes):
        return -math.inf
    query_ids, log_probs = map(as_numpy, target_probes.sort_by("vec_id").columns)
    counts = np.unique_counts(query_ids).counts
    thresholds = (
        np.quantile(log_probs, np.linspace(1, 0, THRESHOLDS_TRIED), method="lower")
        - 1e-9
    )
    recalls = (
        row_sums(log_probs[:, None] >= thresholds, lengths_to_offsets(counts))
        / counts[:, None]
    )
    lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(
        len(counts)
    )
    return float(thresholds[np.argmax(lower_bounds >= recall)])


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )


def _init_routing(rows: DataFrame, needed: int) -> DataFrame:
    """Add the initial state for routing rows to partitions totalling at least `needed` vectors."""
    root = "array(bigint(size(vector))) AS part"
    return rows.selectExpr("*", root, "0D AS log_chance", f"{needed}L AS needed")


def _group_by_length(rows: pa.Table) -> dict[int, pa.Table]:
    lengths = as_numpy(pc.list_value_length(rows["vector"]))
    return {
        length: rows.filter(lengths == length) for length in np.unique(lengths).tolist()
    }


def _limit_duplicate_vectors(index: VectorIndex, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct vector; the rest can never rank in the top `k`."""
    return index.rows.filter(col("copy") <= k).drop("copy")


def _part_sizes(rows: DataFrame) -> DataFrame:
    return rows.filter("copy = 0").groupBy("part").agg(count("*").alias("size"))


def _join_child_parts(parents: DataFrame, child_sizes: DataFrame) -> DataFrame:
    return child_sizes.selectExpr(
        "part AS child_part",
        "element_at(part, -1) AS child",
        "size AS child_size",
        "slice(part, 1, size(part) - 1) AS part",
    ).join(parents, "part")


def _sampling_key() -> Column:
    return xxhash64("vec_id") / 2.0**64 + 0.5


def _is_sampled(limit: int, size: Column) -> Column:
    """Return a filter for about `2 * limit` of `size` rows, those with the lowest sampling keys."""
    return _sampling_key() * size <= 2 * limit + 100


def _fit_routers(
    rows: DataFrame, parts_to_split: DataFrame, sample_rows: int
) -> DataFrame:
    def fit(sampled: pa.Table) -> pa.Table:
        sample = _to_matrix(sampled.sort_by("draw").slice(0, sample_rows))
        weights = fit_router(sample, math.ceil(math.sqrt(len(sample)) / 2))
        return pa.table({"part": sampled["part"][:1], "weights": [weights.tolist()]})

    return (
        lookup(rows.filter("copy = 0"), parts_to_split, "part")
        .filter(_is_sampled(sample_rows, col("size")))
        .select("part", "vector", _sampling_key().alias("draw"))
        .groupBy("part")
        .applyInArrow(fit, "part ARRAY<BIGINT>, weights ARRAY<ARRAY<DOUBLE>>")
    )


def _route_to_children(
    rows: DataFrame, routers: DataFrame, threshold: float
) -> DataFrame:
    """Route rows to the child partitions that meet `threshold` or are required to cover `needed`.

    Rows whose partition has no router pass through unchanged.
    """

    def select_children(block: pa.Table, router_table: pa.Table) -> pa.Table:
        (router,) = router_table.to_pylist()
        weights = np.array(router["weights"])
        log_probs = predict_log_probabilities(
            _to_matrix(block).reshape(len(block), len(weights) - 1), weights
        )
        order = np.argsort(-log_probs, axis=1, kind="stable")
        sizes = np.ones(log_probs.shape[1], int)
        if "sizes" in router:
            sizes = np.bincount(*zip(*router["sizes"]), len(sizes)).astype(int)
        log_probs = (
            np.take_along_axis(log_probs, order, 1)
            + as_numpy(block["log_chance"])[:, None]
        )
        needed = (
            as_numpy(block["needed"])[:, None]
            - sizes[order].cumsum(axis=1)
            + sizes[order]
        )
        selected = ((log_probs >= threshold) | (needed > 0)) & (sizes[order] > 0)
        columns = dict(
            zip(block.column_names, block.take(np.nonzero(selected)[0]).columns)
        )
        updates = {
            "log_chance": log_probs[selected],
            "needed": needed[selected],
            "child": order[selected],
        }
        return pa.table(columns | updates)

    schema = rows.withColumn("child", lit(None).cast("long")).schema
    routed = _map_tiles(rows, routers, VECTORS_PER_TILE, select_children, schema)
    leaf_rows = lookup(rows, routers.select("part"), "part", "left_anti")
    child_rows = routed.withColumn("part", array_append("part", col("child")))
    return child_rows.drop("child").unionByName(leaf_rows)


def _map_tiles(
    left: DataFrame,
    right: DataFrame,
    left_per_tile: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to every tile (pair of left and right row blocks) within each partition."""

    def count_blocks(rows: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return rows.groupBy("part").agg(
            ceil(count("*") / block_size).cast("int").alias(output_col)
        )

    def assign_tiles(rows: DataFrame, block_col: str, replica_col: str) -> DataFrame:
        block_id = pmod(
            F.hash("vec_id" if "vec_id" in rows.columns else "part"), col(block_col)
        )
        assigned = lookup(rows, block_counts, "part").withColumn(block_col, block_id)
        return assigned.withColumn(replica_col, explode_salts(col(replica_col)))

    block_counts = count_blocks(left, left_per_tile, "i").join(
        count_blocks(right, VECTORS_PER_TILE, "j"), "part"
    )
    block_counts, tile_keys = save(block_counts), ["part", "i", "j"]
    sides = assign_tiles(left, "i", "j").groupBy(tile_keys), assign_tiles(
        right, "j", "i"
    ).groupBy(tile_keys)
    return (
        sides[0]
        .cogroup(sides[1])
        .applyInArrow(
            lambda left_block, right_block: func(
                left_block.drop(["i", "j"]), right_block
            ),
            schema,
        )
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = as_numpy(pc.list_flatten(rows["vector"])).astype(float)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _best_matches(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    left = _to_matrix(queries)
    right = _to_matrix(rows)
    query_ids = as_numpy(queries["vec_id"])
    vec_ids = as_numpy(rows["vec_id"])
    is_candidate = query_ids[:, None] != vec_ids
    if len(query_ids) and len(vec_ids) > k:
        approx_scores = np.where(is_candidate, left @ right.T, -np.inf)
        tolerance = 1e-12 * np.abs(left).sum(axis=1) * np.abs(right).max()
        is_candidate &= ~(
            approx_scores
            < (np.partition(approx_scores, -k)[:, -k] - tolerance)[:, None]
        )
    query_idx, row_idx = np.nonzero(is_candidate)
    # Matmul rounding varies by position. Sum in a fixed order so identical vectors tie exactly.
    scores = np.zeros(len(query_idx))
    for left_col, right_col in zip(left.T.copy(), right.T.copy()):
        scores += left_col[query_idx] * right_col[row_idx]
    top_k = np.lexsort((vec_ids[row_idx], -scores, query_idx))[
        positions_in_row(lengths_to_offsets(is_candidate.sum(axis=1))) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": vec_ids[row_idx[top_k]],
            "score": scores[top_k],
            "part": rows["part"].take(row_idx[top_k]),
        }
    )
