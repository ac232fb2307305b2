"""Test token files against `tokenizers` and a reference decoder. All corruption is synthetic."""

import io
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import xxhash
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from linkloom.llm.corpus import tokenizer_file
from linkloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from linkloom.llm.token_files import read_catalogue, read_token_files, write_token_files
from linkloom.llm.token_format import CorruptTokenFile, TokenFileReader, TokenFileWriter
from linkloom.session import scoped_settings
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text
from tests.support import frame

WORD_TOKENIZER_FILE = tokenizer_file(WORD_VOCABULARY)


def encode_token_file(token_lists, id_bytes=2, frame_tokens=4):
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes, frame_tokens)
    for doc_id, ids in enumerate(token_lists):
        writer.add(doc_id, np.array(ids, np.int64))
    writer.finish()
    return stream.getvalue()


def decode_documents(content):
    reader = TokenFileReader(io.BytesIO(content))
    return [reader.document(n).tolist() for n in range(len(reader.documents))]


def reference_decode(content, dtype):
    decoder = zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    )
    return np.frombuffer(decoder.readall(), dtype).tolist()


def read_back(spark, directory, doc_ids_df=None):
    rows = (
        read_token_files(spark, str(directory), doc_ids_df).orderBy("start").collect()
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in rows
    ]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=12)), st.data())
def test_documents_and_token_ranges_round_trip(token_lists, data):
    content = encode_token_file(token_lists, id_bytes=4)
    all_tokens = [token for ids in token_lists for token in ids]
    assert (
        decode_documents(content) == token_lists
        and reference_decode(content, "<u4") == all_tokens
    )
    start, stop = sorted(data.draw(st.integers(0, len(all_tokens))) for _ in range(2))
    assert (
        TokenFileReader(io.BytesIO(content)).tokens(start, stop).tolist()
        == all_tokens[start:stop]
    )


def test_seek_table_follows_zstd_seekable_format():
    content = encode_token_file([[1, 2, 3, 4, 5], [6]])
    assert content[-9:] == struct.pack("<IBI", 4, 0x80, 0x8F92EAB1)
    assert content[-65:-57] == struct.pack("<II", 0x184D2A5E, 57)
    offset = 0
    entries = struct.iter_unpack("<III", content[-57:-9])
    for ids, (compressed_size, raw_size, checksum) in zip(
        [[1, 2, 3, 4], [5], [6]], entries
    ):
        raw = zstandard.decompress(content[offset : offset + compressed_size])
        assert raw == np.array(ids, "<u2").tobytes()
        assert (raw_size, checksum) == (len(raw), xxhash.xxh64_intdigest(raw) % 2**32)
        offset += compressed_size


def test_corruption_never_yields_wrong_token_ids():
    token_lists = [[7, 8, 9, 10, 11], [], [65535]]
    content = encode_token_file(token_lists)
    detected_count = 0
    for offset in range(len(content)):
        with pytest.raises(CorruptTokenFile):
            decode_documents(content[:offset])
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x41]) + content[offset + 1 :]
        )
        try:
            assert decode_documents(corrupted) == token_lists
        except CorruptTokenFile:
            detected_count += 1
    # The directory frame holds no token IDs, so its checksum in the seek table is never needed.
    assert detected_count == len(content) - 4


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "kind"),
    [(WORD_VOCABULARY, True, 1, "<u2"), (BYTE_VOCABULARY, False, 2**32 - 1, "<u4")],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, name, by_word, end_id, kind
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 101 - 50, make_random_text(n, n)) for n in range(60)),
    ]
    output_dir = tmp_path / "with space ü"
    tokenizer_path = tokenizer_file(name)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            documents(spark, rows),
            str(output_dir),
            tokenizer_path,
            end_id,
            by_word,
            100,
            500,
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    actual = read_back(spark, output_dir)
    expected = Counter(
        (n, (*tokenizer.encode(text or "").ids, end_id)) for n, text in rows
    )
    assert Counter((n, ids) for n, _, ids in actual) == expected
    assert [n for n, *_ in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    lengths = [len(ids) for *_, ids in actual]
    assert [start for _, start, _ in actual] == list(
        accumulate(lengths[:-1], initial=0)
    )
    files = sorted(output_dir.glob("*.zst"))
    concatenated = b"".join(file.read_bytes() for file in files)
    assert reference_decode(concatenated, kind) == [
        token for *_, ids in actual for token in ids
    ]
    assert len(files) == read_catalogue(spark, str(output_dir)).count() > 8


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    rows = [(n, make_random_text(n, 30)) for n in range(20)] + [
        (3, "again"),
        (None, "no id"),
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path), WORD_TOKENIZER_FILE, 1, file_tokens=1000
    )
    all_rows = read_back(spark, tmp_path)
    files = sorted(tmp_path.glob("*.zst"))
    content = bytearray(files[0].read_bytes())
    content[30] ^= 1
    files[0].write_bytes(content)
    files[-1].write_bytes(b"")
    doc_ids_df = frame(spark, [(1,), (3,), (3,), (None,), (99,)], "doc_id BIGINT")
    assert read_back(spark, tmp_path, doc_ids_df) == [
        row for row in all_rows if row[0] in (1, 3)
    ]
    with pytest.raises(PythonException, match=f"{files[0].name}: damaged frame 0"):
        read_back(spark, tmp_path, frame(spark, [(0,)], "doc_id BIGINT"))


def test_duplicate_rows_are_distributed_across_partitions(spark, tmp_path):
    duplicates_df = spark.range(0, 400, 1, 8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(duplicates_df, str(tmp_path), WORD_TOKENIZER_FILE, 1)
    doc_counts = [
        row.n_documents for row in read_catalogue(spark, str(tmp_path)).collect()
    ]
    assert sum(doc_counts) == 400 and max(doc_counts) <= 150


def test_handles_empty_incomplete_and_existing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER_FILE, 1)
    assert read_back(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), WORD_TOKENIZER_FILE, 1)
