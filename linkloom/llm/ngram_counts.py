"""Compute corpus-wide counts for the n-grams in each block of documents.

A block sends its distinct n-gram hashes and local counts to the shards that own them, and receives
the totals in the same order (the batched requests of Brants et al., 2007). Shards own equal hash
ranges, and their number scales with the corpus.

If every block wrote to every shard, the number of requests would be quadratic in corpus size, so a
sender's fan-out is capped at the number of requests it can fill. Beyond that, requests pass through
levels of relays: each relay aggregates one key range for a bounded group of senders and splits it
into finer ranges. Totals return along the same route. The row count at each level is then linear in
corpus size, and rows per task stay bounded, even for the task that owns the most frequent n-gram.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from linkloom.llm.arrays import (
    as_lists,
    as_numpy,
    lengths_to_offsets,
    pack,
    row_sums,
    run_starts,
    unpack,
)
from linkloom.llm.corpus import repartition_if_small
from linkloom.llm.words import hash_words, split_words, text_blocks
from linkloom.plans.ordering import union_all
from linkloom.plans.scratch import MaterializedFrame, store_table

KEYS_PER_SHARD = 1_000_000
# Keeps per-row overhead at about 10%, far less than the cost of an extra relay level. One level
# supports 10,000 shards, and two support 100 million.
KEYS_PER_REQUEST = 100
# Nearly all counts fit in one byte. Counts at or above this value are also stored at full width.
LARGE_COUNT = 255
COUNT_COLUMNS = "small BINARY, large BINARY"
REQUEST_SCHEMA = f"sender BIGINT, node BIGINT, keys BINARY, {COUNT_COLUMNS}"
ANSWER_SCHEMA = f"sender BIGINT, node BIGINT, distinct BIGINT, {COUNT_COLUMNS}"
ROUTE_COLUMNS = "senders BINARY, offsets BINARY, slots BINARY"
# A row can hold megabytes, so the writer must check the row group size after every row.
WIDE_ROWS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of documents, numbered from `first_row`, with their words as 64-bit hashes."""

    first_row: int
    tags: pa.StructArray
    words: np.ndarray
    offsets: np.ndarray


def store_blocks(docs: DataFrame) -> DataFrame:
    """Materialize each row's non-null `text` as ASCII-lowercased word hashes, with its `tag` struct."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(pc.ascii_lower(block["text"]))
            block_offsets = np.array([0, len(block)])
            yield pa.record_batch(
                {
                    "block": block["row"][:1],
                    "n_words": [len(words.codes)],
                    "tags": as_lists(block["tag"], block_offsets),
                    "lengths": as_lists(np.diff(words.offsets), block_offsets),
                    "vocabulary": [hash_words(words.vocabulary).tobytes()],
                    "codes": [words.codes.tobytes()],
                }
            )

    tag_type = docs.schema["tag"].dataType.simpleString()
    rows = repartition_if_small(docs).select(
        monotonically_increasing_id().alias("row"), col("tag").cast(tag_type), "text"
    )
    schema = (
        f"block BIGINT, n_words BIGINT, tags ARRAY<{tag_type}>, lengths ARRAY<BIGINT>,"
        " vocabulary BINARY, codes BINARY"
    )
    return store_table(rows.mapInArrow(hash_blocks, schema), WIDE_ROWS).frame


def count_keys(
    blocks: DataFrame,
    count_block_keys: Callable[[Block], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Sum the counts that `count_block_keys` returns for each block's distinct, ascending keys.

    Pass the result to `map_counted`. Its `distinct` column sums to the number of keys with a
    positive total.
    """
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    level = _Level.first(
        shards=max(parallelism, math.ceil(total_words / KEYS_PER_SHARD))
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _read_block(batch, row)
                group = xxhash.xxh64_intdigest(block.first_row.to_bytes(8))
                yield level.requests(block.first_row, group, *count_block_keys(block))

    return _exchange(blocks.mapInArrow(build_requests, REQUEST_SCHEMA), level).frame


def map_counted(
    blocks: DataFrame,
    count_dfs: list[DataFrame],
    func: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and its key totals from each `count_keys` result."""
    part_ids = range(len(count_dfs))

    def apply_to_block(stored: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("node")
        parts = (answers.filter(pc.field("part") == part) for part in part_ids)
        return func(_read_block(stored, 0), list(map(_unpack_counts, parts)))

    answers = union_all(
        totals.drop("distinct").withColumn("part", lit(part))
        for part, totals in enumerate(count_dfs)
    )
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(apply_to_block, schema)
    )


def _read_block(stored: pa.Table | pa.RecordBatch, row: int) -> Block:
    vocabulary = np.frombuffer(stored["vocabulary"][row].as_buffer(), np.uint64)
    codes = np.frombuffer(stored["codes"][row].as_buffer(), np.int32)
    offsets = lengths_to_offsets(as_numpy(stored["lengths"][row].values))
    tags = stored["tags"][row].values
    return Block(stored["block"][row].as_py(), tags, vocabulary[codes], offsets)


@dataclass(frozen=True)
class _Level:
    """An aggregation level with one node per (key range, sender group) pair."""

    fan_out: int
    ranges: int
    groups: int

    @classmethod
    def first(cls, shards: int) -> "_Level":
        """Return the first level of the shallowest hierarchy with at least `shards` shards."""
        max_fan_out = max(2, KEYS_PER_SHARD // KEYS_PER_REQUEST)
        num_levels = next(n for n in count(1) if max_fan_out**n >= shards)
        fan_out = next(n for n in count(1) if n**num_levels >= shards)
        return cls(fan_out, fan_out, fan_out ** (num_levels - 1))

    def following(self) -> "_Level":
        """Return the next level, with finer ranges and larger groups. The last has one group."""
        return _Level(
            self.fan_out, self.ranges * self.fan_out, self.groups // self.fan_out
        )

    def requests(
        self, sender: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Range-partition a sender's ascending keys into one request per node in its group."""
        range_ids = (keys >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        starts = np.flatnonzero(run_starts(range_ids))
        offsets = np.append(starts, len(keys))
        return pa.record_batch(
            {
                "sender": np.full(len(starts), sender),
                "node": range_ids[starts].astype(np.int64) * self.groups
                + group % self.groups,
                "keys": pack(keys, offsets),
                **_pack_counts(counts, offsets),
            }
        )


def _exchange(requests: DataFrame, level: _Level) -> MaterializedFrame:
    """Return the global key totals for each request sent to this level's nodes."""
    requests_by_node = requests.groupBy("node")
    if level.groups == 1:
        return store_table(
            requests_by_node.applyInArrow(_aggregate_requests, ANSWER_SCHEMA), WIDE_ROWS
        )
    schema = f"node BIGINT, keys BINARY, {COUNT_COLUMNS}"
    next_level = level.following()
    relays = store_table(
        requests_by_node.applyInArrow(
            _aggregate_relay_counts, f"{schema}, {ROUTE_COLUMNS}"
        ),
        WIDE_ROWS,
    )

    def forward_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, node in enumerate(batch["node"].to_pylist()):
                relay = batch.slice(row, 1)
                keys = unpack(relay["keys"], np.uint64)[0]
                yield next_level.requests(node, node, keys, _unpack_counts(relay))

    partial_sums = relays.frame.select("node", "keys", "small", "large")
    totals = _exchange(
        partial_sums.mapInArrow(forward_requests, REQUEST_SCHEMA), next_level
    )
    routes = relays.frame.select("node", "senders", "offsets", "slots").groupBy("node")
    routes_with_totals = routes.cogroup(totals.frame.groupBy("sender"))
    answers = store_table(
        routes_with_totals.applyInArrow(_relay_responses, ANSWER_SCHEMA), WIDE_ROWS
    )
    relays.discard()
    totals.discard()
    return answers


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    keys, offsets = unpack(requests["keys"], np.uint64)
    key_indices, _ = pd.factorize(keys)
    totals = np.bincount(key_indices, _unpack_counts(requests)).astype(np.int64)
    node = requests["node"][0]
    senders = as_numpy(requests["sender"])
    return _build_responses(
        node, senders, totals[key_indices], offsets, np.count_nonzero(totals)
    )


def _aggregate_relay_counts(requests: pa.Table) -> pa.Table:
    """Sum a relay's counts by key, recording each requested key's index into the distinct keys."""
    keys, offsets = unpack(requests["keys"], np.uint64)
    keys, key_indices = np.unique_inverse(keys)
    partial_sums = np.bincount(key_indices, _unpack_counts(requests)).astype(np.int64)
    return pa.table(
        {
            "node": requests["node"][:1],
            "keys": [keys.tobytes()],
            **_pack_counts(partial_sums, np.array([0, len(keys)])),
            "senders": [as_numpy(requests["sender"]).tobytes()],
            "offsets": [offsets.tobytes()],
            "slots": [key_indices.astype(np.int32).tobytes()],
        }
    )


def _relay_responses(route: pa.Table, answers: pa.Table) -> pa.Table:
    totals = _unpack_counts(answers.sort_by("node"))[
        unpack(route["slots"], np.int32)[0]
    ]
    senders, offsets = (
        unpack(route[name], np.int64)[0] for name in ("senders", "offsets")
    )
    return _build_responses(
        route["node"][0], senders, totals, offsets, pc.sum(answers["distinct"]).as_py()
    )


def _build_responses(
    node: pa.Scalar,
    senders: np.ndarray,
    totals: np.ndarray,
    offsets: np.ndarray,
    distinct: int,
) -> pa.Table:
    """Build one response per sender. Only the first holds `distinct`, to avoid double counting."""
    return pa.table(
        {
            "sender": senders,
            "node": pa.repeat(node, len(senders)),
            "distinct": np.where(np.arange(len(senders)) == 0, distinct, 0),
            **_pack_counts(totals, offsets),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    is_large = counts >= LARGE_COUNT
    return {
        "small": pack(np.minimum(counts, LARGE_COUNT).astype(np.uint8), offsets),
        "large": pack(
            counts[is_large].astype(np.int64),
            lengths_to_offsets(row_sums(is_large, offsets)),
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack(rows["small"], np.uint8)[0].astype(np.int64)
    counts[counts == LARGE_COUNT] = unpack(rows["large"], np.int64)[0]
    return counts
