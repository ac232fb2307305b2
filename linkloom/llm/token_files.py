"""Store a corpus as compressed token files with random access to individual documents.

A single range shuffle sorts the texts, and each task streams its partition into files of bounded
size. Each file is renamed to its final path once complete, and task retries write identical bytes.
The `catalogue` table lists the files, and the `_complete` marker is written last.

Tasks access files through `pyarrow.fs`, on a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, collect_list, explode, xxhash64
from tokenizers import Tokenizer

from linkloom.llm.arrays import as_numpy, lengths_to_offsets, pack, run_starts
from linkloom.llm.corpus import text_or_empty
from linkloom.llm.token_format import CorruptTokenFile, TokenFileReader, TokenFileWriter
from linkloom.llm.tokenizing import shared_encoder
from linkloom.llm.words import text_blocks
from linkloom.plans.ordering import sort_balanced, with_prefix_sum
from linkloom.plans.scratch import save, scratch_scope
from linkloom.sources.folders import (
    is_file,
    list_names,
    make_folder,
    qualified_uri,
    write_text_file,
)

CATALOGUE = "catalogue"
COMPLETION_MARKER = "_complete"
FILE_SCHEMA = "file STRING, n_documents BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>"
DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
DOCUMENTS_PER_FILE = 100_000
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    frame_tokens: int = 1 << 15,
    file_tokens: int = 1 << 26,
) -> None:
    """Write each text's token IDs plus `end_id` to a new folder, sorted by `doc_id` across files.

    A frame holds at most `frame_tokens` tokens from a single document. A file is closed after the
    document that brings it to `file_tokens`. Token IDs use two bytes if they all fit, otherwise
    four. Set `by_word` if the tokenizer drops whitespace.

    Null or empty text is written as just `end_id`. All rows are written, including duplicates. Null
    document IDs sort last, and ties are broken by text hash. Other columns are ignored. Empty input
    produces an empty catalogue, and a non-empty output folder raises `FileExistsError`.
    """
    if min(frame_tokens, file_tokens) < 1 or not 0 <= end_id < 2**32:
        raise ValueError(
            "frames and files must hold an id, and end_id must fit 32 unsigned bits"
        )
    spark = docs.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4
    layout = _TokenFileLayout(
        qualified_uri(spark, folder), id_bytes, frame_tokens, file_tokens
    )
    encoder = shared_encoder(spark, tokenizer_path, by_word)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id, np.append(as_numpy(token_ids.values), end_id))
            for block in text_blocks(batches)
            for doc_id, token_ids in zip(
                block["doc_id"].to_pylist(), encoder()(block["text"])
            )
        )
        for file_index, first_doc in enumerate(documents):
            file_name = f"part-{TaskContext.get().partitionId():07}-{file_index:07}.zst"
            yield layout.fill_file(file_name, chain([first_doc], documents))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    hashed_texts = texts.withColumn("text_hash", xxhash64("text"))
    sorted_texts = sort_balanced(hashed_texts, asc_nulls_last("doc_id"), "text_hash")
    with scratch_scope():
        files = save(sorted_texts.mapInArrow(write_partition, FILE_SCHEMA))
        offsets = with_prefix_sum(
            files.select("file", "n_tokens"), ["file"], "n_tokens", "start"
        )
        files.join(offsets.drop("n_tokens"), "file").write.parquet(
            f"{folder}/{CATALOGUE}"
        )
    write_text_file(spark, f"{folder}/{COMPLETION_MARKER}")


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """List each `file` with `n_documents`, `n_tokens`, distinct `doc_ids` and `start` token offset."""
    if not is_file(spark, f"{folder}/{COMPLETION_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no finished set of token files")
    return spark.read.schema(f"{FILE_SCHEMA}, start BIGINT").parquet(
        f"{folder}/{CATALOGUE}"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_filter: DataFrame | None = None
) -> DataFrame:
    """Read each document's `doc_id`, corpus offset `start`, `n_tokens` and `ids`.

    `ids` is packed as little-endian uint32. If `doc_filter` is given, only documents matching its
    `doc_id` values are read: no other files are opened and no other frames are decompressed. Null,
    unknown and duplicate filter IDs are ignored. A frame checksum mismatch raises `CorruptTokenFile`.
    """
    files = read_catalogue(spark, folder)
    uri = qualified_uri(spark, folder)
    n_partitions = max(1, files.count())
    file_cols = ["file", "start", "n_tokens"]
    if doc_filter is None:
        requests = files.select(file_cols)
    else:
        file_docs = files.select(*file_cols, explode("doc_ids").alias("doc_id"))
        matched_docs = file_docs.join(
            doc_filter.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        requests = matched_docs.groupBy(file_cols).agg(
            collect_list("doc_id").alias("doc_ids")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_struct_array():
                yield from _read_file(uri, **request.as_py())

    return requests.repartition(n_partitions).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


@dataclass(frozen=True)
class _TokenFileLayout:
    uri: str
    id_bytes: int
    frame_tokens: int
    file_tokens: int

    def fill_file(self, file_name: str, documents: Iterable[tuple]) -> pa.RecordBatch:
        """Write documents until the file is full and return its catalogue entry."""
        fs, folder = FileSystem.from_uri(self.uri)
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
        doc_ids = []
        n_tokens = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            writer = TokenFileWriter(stream, self.id_bytes, self.frame_tokens)
            for doc_id, token_ids in documents:
                writer.add(doc_id, token_ids)
                doc_ids.append(doc_id)
                n_tokens += len(token_ids)
                if n_tokens >= self.file_tokens or len(doc_ids) >= DOCUMENTS_PER_FILE:
                    break
            writer.finish()
        fs.move(temp_path, f"{folder}/{file_name}")
        return pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
                "doc_ids": pa.array(
                    [list(dict.fromkeys(doc_ids))], pa.list_(pa.int64())
                ),
            }
        )


def _read_file(
    uri: str, file: str, start: int, n_tokens: int, doc_ids: list[int] | None = None
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{folder}/{file}") as stream:
        try:
            reader = TokenFileReader(stream)
            if reader.starts[-1] != n_tokens:
                raise CorruptTokenFile("another length than in the catalogue")
            yield from _read_documents(reader, start, doc_ids)
        except CorruptTokenFile as error:
            raise CorruptTokenFile(f"{file}: {error}") from error


def _read_documents(
    reader: TokenFileReader, start: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    entries = reader.documents
    indices = np.arange(len(entries))
    if doc_ids is not None:
        indices = indices[np.isin(entries["doc_id"], doc_ids) & ~entries["unnamed"]]
    batch_ids = entries["n_tokens"][indices].cumsum() // TOKENS_PER_BATCH
    for batch_indices in np.split(indices, np.flatnonzero(run_starts(batch_ids)))[1:]:
        token_ids = np.concatenate([reader.document(i) for i in batch_indices])
        lengths = entries["n_tokens"][batch_indices]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    entries["doc_id"][batch_indices],
                    mask=entries["unnamed"][batch_indices],
                ),
                "start": start + reader.starts[batch_indices],
                "n_tokens": lengths,
                "ids": pack(token_ids.astype("<u4"), lengths_to_offsets(lengths)),
            }
        )
