"""Read and write token id files in the Zstandard seekable format. All numbers are little-endian.

    frames      independent frames, each with tokens of one document; long documents span several
    directory   a skippable frame: bytes per token id, and each document's id and token count
    seek table  a skippable frame: per-frame compressed size, raw size and checksum, then a footer

Any Zstandard decoder can decompress a file into its raw token ids. The seek table, located through
the fixed-size footer, gives random access to a document without reading unrelated frames.
"""

import io
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from linkloom.llm.arrays import lengths_to_offsets

# Magic numbers and checksum flag defined by the seekable format specification.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
# Another of the sixteen magic numbers reserved for skippable frames.
DIRECTORY_MAGIC = 0x184D2A50

SKIPPABLE_HEADER = "<II"
DIRECTORY_HEADER = "<IB"
FOOTER = "<IBI"
FRAME_ENTRY = np.dtype([("stored", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails a checksum or size check."""


class TokenFileWriter:
    """Appends documents to a stream, buffering only the directory and seek table entries."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_tokens: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor()
        self._frames: list[tuple] = []
        self._documents: list[tuple] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write a document's token ids as compressed frames."""
        cast_ids = token_ids.astype(f"<u{self._id_bytes}")
        for start in range(0, len(cast_ids), self._frame_tokens):
            raw = cast_ids[start : start + self._frame_tokens].tobytes()
            self._write_frame(self._compressor.compress(raw), raw)
        self._documents.append((doc_id or 0, doc_id is None, len(token_ids)))

    def finish(self) -> None:
        """Write the directory and the seek table."""
        directory = self._compressor.compress(
            np.array(self._documents, DOCUMENT_ENTRY).tobytes()
        )
        header = struct.pack(DIRECTORY_HEADER, _checksum(directory), self._id_bytes)
        self._write_frame(
            _build_skippable_frame(DIRECTORY_MAGIC, header + directory), b""
        )
        footer = struct.pack(FOOTER, len(self._frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        entries = np.array(self._frames, FRAME_ENTRY).tobytes()
        self._stream.write(_build_skippable_frame(SEEK_TABLE_MAGIC, entries + footer))

    def _write_frame(self, frame: bytes, raw: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(raw), _checksum(raw)))


class TokenFileReader:
    """Reads a token file from any seekable stream. Does not require Spark.

    `documents` holds the directory entries. Document `n` spans the token offsets from `starts[n]`
    (inclusive) to `starts[n + 1]` (exclusive).
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        self._frames = self._read_seek_table()
        self._byte_starts = lengths_to_offsets(self._frames["stored"])
        id_bytes, self.documents = self._read_directory()
        self.starts = lengths_to_offsets(self.documents["n_tokens"])
        raw_offsets = lengths_to_offsets(self._frames["raw"])
        _check_integrity(
            id_bytes in (2, 4) and raw_offsets[-1] == self.starts[-1] * id_bytes,
            "directory",
        )
        self._id_type = f"<u{id_bytes}"
        self._frame_starts = raw_offsets // id_bytes

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index` in the directory."""
        return self.tokens(self.starts[index], self.starts[index + 1])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading and verifying only overlapping frames."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        if start == stop:
            return np.empty(0, self._id_type)
        first_frame = self._frame_starts.searchsorted(start, "right") - 1
        raw = b"".join(
            map(self._frame, range(first_frame, self._frame_starts.searchsorted(stop)))
        )
        base_offset = self._frame_starts[first_frame]
        return np.frombuffer(raw, self._id_type)[
            start - base_offset : stop - base_offset
        ]

    def _frame(self, index: int) -> bytes:
        _, raw_size, checksum = self._frames[index].item()
        compressed = self._read(self._byte_starts[index], self._byte_starts[index + 1])
        try:
            _check_integrity(
                zstandard.frame_content_size(compressed) == raw_size, f"frame {index}"
            )
            raw = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(f"damaged frame {index}") from error
        _check_integrity(_checksum(raw) == checksum, f"frame {index}")
        return raw

    def _read_seek_table(self) -> np.ndarray:
        file_size = self._stream.seek(0, io.SEEK_END)
        footer_start = file_size - struct.calcsize(FOOTER)
        num_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_start, file_size)
        )
        _check_integrity(
            num_frames > 0 and (flags, magic) == (HAS_CHECKSUMS, FOOTER_MAGIC), "footer"
        )
        start = (
            footer_start
            - num_frames * FRAME_ENTRY.itemsize
            - struct.calcsize(SKIPPABLE_HEADER)
        )
        table = self._read_skippable(SEEK_TABLE_MAGIC, start, file_size)
        frames = np.frombuffer(table, FRAME_ENTRY, num_frames)
        _check_integrity(frames["stored"].sum() == start, "seek table")
        return frames

    def _read_directory(self) -> tuple[int, np.ndarray]:
        payload = self._read_skippable(DIRECTORY_MAGIC, *self._byte_starts[-2:])
        checksum, id_bytes = struct.unpack_from(DIRECTORY_HEADER, payload)
        directory = payload[struct.calcsize(DIRECTORY_HEADER) :]
        _check_integrity(_checksum(directory) == checksum, "directory")
        return id_bytes, np.frombuffer(
            self._decompressor.decompress(directory), DOCUMENT_ENTRY
        )

    def _read_skippable(self, magic: int, start: int, stop: int) -> bytes:
        frame = self._read(start, stop)
        payload = frame[struct.calcsize(SKIPPABLE_HEADER) :]
        _check_integrity(
            frame == _build_skippable_frame(magic, payload), "table header"
        )
        return payload

    def _read(self, start: int, stop: int) -> bytes:
        _check_integrity(start >= 0, "footer")
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(payload)) + payload


def _check_integrity(is_valid: bool, section: str) -> None:
    if not is_valid:
        raise CorruptTokenFile(f"damaged {section}")
