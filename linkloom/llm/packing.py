"""Pack tokenized documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. Pieces are numbered in length order,
and a packing plan, whose size depends only on the window, maps each number to a sequence and offset.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from linkloom.llm.arrays import (
    as_lists,
    as_numpy,
    lengths_to_offsets,
    row_indices,
    pack,
    positions_in_row,
    unpack,
)
from linkloom.llm.corpus import repartition_if_small, text_or_empty, unused_name
from linkloom.llm.packing_plan import plan_layouts
from linkloom.llm.tokenizing import shared_encoder
from linkloom.llm.words import text_blocks
from linkloom.plans.ordering import number_rows
from linkloom.plans.scratch import keeps_only_result, save

DEFAULT_WINDOW = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = DEFAULT_WINDOW,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split into pieces every `window` tokens.

    Returns only `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers)
    for each piece. A null or empty text produces one piece containing `eos_id`. Rows are chunked
    independently, including those with null or duplicate ids. Empty input returns no rows.

    Set `by_word` if the tokenizer drops whitespace; each worker then encodes a word only once.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer_path, by_word)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield _split_into_pieces(
                block["doc_id"], encoder()(block["text"]), eos_id, window
            )

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    schema = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece, given its `doc_id`, `start` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in (`doc_id`, `start`) order, and duplicates each get their own slot. Other columns are
    preserved. A length outside [1, `window`] raises ValueError. Empty input returns no rows.
    """
    join_key = unused_name(pieces, "piece")
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        join_key, monotonically_increasing_id()
    )
    stored = save(keyed)
    assignments = _assign_pieces_to_slots(
        stored.select(col(join_key).alias("piece"), "length", "doc_id", "start"), window
    )
    return stored.join(assignments.withColumnRenamed("piece", join_key), join_key).drop(
        join_key
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return one row per `sequence_id` with its padded `input_ids`.

    The `pieces` column lists each piece's `offset`, `length`, `doc_id` and `start`, for attention
    masks. `packed_pieces` is the output of `pack_pieces`; null and duplicate ids get no special
    handling. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("array<int>")
    def pad_sequences(packed_ids: pa.Array) -> pa.Array:
        token_ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        padded = np.full((len(packed_ids), window), pad_id, np.int32)
        padded[np.arange(window) < np.diff(offsets)[:, None]] = token_ids
        return as_lists(padded.ravel(), np.arange(len(packed_ids) + 1) * window)

    piece = struct(struct("offset", "length", "doc_id", "start").alias("place"), "ids")
    grouped = packed_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts")
    )
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        col("parts.place").alias("pieces"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, window: int
) -> pa.RecordBatch:
    token_offsets = as_numpy(token_ids.offsets).astype(np.int64)
    tokens = np.insert(as_numpy(token_ids.values), token_offsets[1:], eos_id).astype(
        TOKEN_ID_DTYPE
    )
    doc_lengths = np.diff(token_offsets) + 1
    piece_offsets = lengths_to_offsets(-(-doc_lengths // window))
    doc_idx = row_indices(piece_offsets)
    starts = positions_in_row(piece_offsets) * window
    lengths = np.minimum(doc_lengths[doc_idx] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": pack(tokens, lengths_to_offsets(lengths)),
        }
    )


@keeps_only_result
def _assign_pieces_to_slots(pieces: DataFrame, window: int) -> DataFrame:
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {window}")
    numbered = number_rows(pieces, ["length", "doc_id", "start"], "number")
    slots = broadcast(_build_slots(pieces.sparkSession, histogram, window))
    return (
        numbered.join(slots, "length")
        .filter("number >= first_number AND number < first_number + copies * repeats")
        .selectExpr(
            "piece",
            "first_sequence + (number - first_number) div copies AS sequence_id",
            "first_offset + (number - first_number) % copies * length AS offset",
        )
    )


def _build_slots(
    spark: SparkSession, histogram: dict[int, int], window: int
) -> DataFrame:
    """Build a lookup table of the piece number range assigned to each length in each layout."""
    lengths = sorted(histogram)
    next_number = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    slots, sequence_id = [], 0
    for pieces, repeats in plan_layouts(histogram, window):
        offset = 0
        for length, copies in pieces.items():
            slots.append(
                (length, copies, repeats, next_number[length], sequence_id, offset)
            )
            next_number[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    column_names = [
        "length",
        "copies",
        "repeats",
        "first_number",
        "first_sequence",
        "first_offset",
    ]
    columns = np.array(slots, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
