"""Split text into dictionary-encoded words, so a task processes each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.arrays import as_lists, as_numpy, pack, run_starts, unpack

BLOCK_BYTES = 4 << 20
WORD_CACHE_BYTES = 48 << 20
# An odd multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text block. Text `i` is `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray


def text_blocks[T: (pa.Array, pa.RecordBatch)](
    batches: Iterable[T], size: int = BLOCK_BYTES
) -> Iterator[T]:
    """Slice string arrays, or batches with a `text` column, into blocks of about `size` bytes.

    A single text is never split across blocks.
    """
    for batch in batches:
        texts = batch if isinstance(batch, pa.Array) else batch["text"]
        end_offsets = np.cumsum(as_numpy(pc.binary_length(texts)), dtype=np.int64)
        for start, stop in pairwise(
            [*np.flatnonzero(run_starts(end_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(
    texts: pa.Array, is_separator: Callable[[np.ndarray], np.ndarray] = is_space
) -> Words:
    """Split texts into words on the ASCII bytes matched by `is_separator`."""
    data, offsets = unpack(texts, np.uint8)
    in_word = ~is_separator(data)
    is_start = run_starts(in_word)
    is_start[offsets[offsets < len(data)]] = True
    is_start &= in_word
    return slice_words(
        data[in_word],
        np.flatnonzero(is_start[in_word]),
        np.flatnonzero(is_start),
        offsets,
    )


def slice_words(
    data: np.ndarray,
    word_starts: np.ndarray,
    byte_starts: np.ndarray,
    text_offsets: np.ndarray,
) -> Words:
    """Slice `data` at `word_starts` and dictionary-encode the resulting words.

    `byte_starts` holds the offsets of the same words in the original texts.
    """
    encoded = (
        pack(data, np.append(word_starts, len(data)))
        .view(pa.string())
        .dictionary_encode()
    )
    offsets = np.searchsorted(byte_starts, text_offsets)
    return Words(encoded.dictionary, as_numpy(encoded.indices), offsets, byte_starts)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = as_numpy(vocabulary.view(pa.binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next item."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return (mixed + next_hashes) * HASH_MULTIPLIER


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the window of `window_size` items that begins at each offset in `starts`."""
    combined = hashes[starts]
    for offset in range(1, window_size):
        combined = extend_hashes(combined, hashes[starts + offset])
    return combined


class WordTokenCache:
    """Tokenizes texts word by word, caching up to `WORD_CACHE_BYTES` of words and token ids."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids of each text, encoding only the words not yet cached."""
        codes = as_numpy(pc.index_in(self._words, words.vocabulary).fill_null(-1))
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        cache_misses = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = pa.array(
            self._encode_words(as_numpy(cache_misses).tolist()), self._ids.type
        )
        token_ids = pa.concat_arrays([self._ids, encoded])
        if (
            self._words.nbytes + cache_misses.nbytes + token_ids.nbytes
            <= WORD_CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, cache_misses]),
                token_ids,
            )
        ids_per_word = token_ids.take(cache_indices[words.codes])
        return as_lists(
            ids_per_word.values, as_numpy(ids_per_word.offsets)[words.offsets]
        )
