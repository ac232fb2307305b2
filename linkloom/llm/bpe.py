"""Byte-level BPE encoding and decoding that reuses work across shared word prefixes.

Removing the last token of an encoding leaves the encoding of the remaining prefix. The only state a
prefix needs is therefore its last token, which can be derived from the states of shorter prefixes.
Each worker inserts its uncached words into a trie and propagates these states depth-first. The trie
is path-compressed (a radix trie), so text without spaces does not need one node per byte.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from linkloom.llm.arrays import as_numpy, as_structs, lengths_to_offsets, pack, unpack
from linkloom.llm.corpus import cache_per_worker, text_or_empty
from linkloom.llm.words import WordTokenCache, Words, is_space, slice_words, text_blocks

WORDS_PER_TRIE = 20_000
TEXTS_PER_DECODE = 1000
WORD_END = -1
# The pre-tokenizer uses dozens of bytes of memory per input byte, so limit its input per call.
CHARS_PER_SPLIT = 1 << 16
# Lookahead limit: a word boundary never depends on text this many characters after it.
SPLIT_MARGIN = 8
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode(
    df: DataFrame,
    vocabulary_path: str,
    text_col: Column | str = "text",
    output_col: str = "ids",
) -> DataFrame:
    """Add the token ids of each full text, using a byte-level BPE file in `tokenizers` format.

    Null or empty text yields no ids. Special tokens found in the text map to their ids, but none
    are inserted. All rows (including duplicates) and other columns are preserved, with no shuffle.
    An existing `output_col` is overwritten, and empty input produces empty output.
    """
    get_block_encoder = cache_per_worker(
        df.sparkSession, _read_vocabulary(vocabulary_path), _build_block_encoder
    )

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_block_encoder(), text_blocks(batches))

    return df.withColumn(output_col, encode_texts(text_or_empty(text_col)))


def decode(
    df: DataFrame,
    vocabulary_path: str,
    ids_col: Column | str = "ids",
    output_col: str = "text",
) -> DataFrame:
    """Add the decoded text for each list of token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. All rows (including duplicates) and other columns are preserved. An existing
    `output_col` is overwritten, and empty input produces empty output.
    """
    get_token_bytes = cache_per_worker(
        df.sparkSession, _read_vocabulary(vocabulary_path), _token_bytes
    )

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_DECODE):
                yield _decode_token_ids(
                    batch.slice(start, TEXTS_PER_DECODE), get_token_bytes()
                )

    return df.withColumn(output_col, decode_ids(ids_col))


def round_trip(
    df: DataFrame, vocabulary_path: str, output_col: str = "round_trip"
) -> DataFrame:
    """Add a struct holding the encoded `ids` and the `text` decoded from them.

    Uses one Python worker per task, whereas chaining `encode` and `decode` would use two.
    """
    definition = _read_vocabulary(vocabulary_path)
    get_block_encoder = cache_per_worker(
        df.sparkSession, definition, _build_block_encoder
    )
    get_token_bytes = cache_per_worker(df.sparkSession, definition, _token_bytes)

    @arrow_udf("ids ARRAY<INT>, text STRING")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(get_block_encoder(), text_blocks(batches)):
            yield as_structs(ids=ids, text=_decode_token_ids(ids, get_token_bytes()))

    return df.withColumn(output_col, encode_and_decode(text_or_empty()))


def token_counter(spark: SparkSession, vocabulary_path: str) -> Callable[[str], int]:
    """Return a function that tasks can call to count the tokens in a single text."""
    definition = _read_vocabulary(vocabulary_path)
    get_encoder = cache_per_worker(
        spark, definition, lambda content: TrieEncoder(json.loads(content))
    )
    return lambda text: len(get_encoder().encode_chunks([text])[0])


class TrieEncoder:
    """BPE encoder for distinct words. Tokens are indexed by rank: bytes, then merges in order."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = _byte_alphabet()
        token_strings = [*alphabet, *(left + right for left, right in merges)]
        ranks = {token_string: rank for rank, token_string in enumerate(token_strings)}
        self._bytes = {byte: ranks[char] for char, byte in alphabet.items()}
        self._ids = [model["vocab"][token_string] for token_string in token_strings]
        self._lengths = [len(token_string) for token_string in token_strings]
        self._right_parts = [-1] * len(alphabet) + [ranks[right] for _, right in merges]
        self._merges_by_right: dict[int, dict[int, int]] = {}
        for rank, (left, right) in enumerate(merges, len(alphabet)):
            if max(ranks[left], ranks[right]) > rank or ranks[left + right] != rank:
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            self._merges_by_right.setdefault(ranks[right], {})[ranks[left]] = rank
        self._special = {
            token["content"]: token["id"] for token in vocabulary["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def split_chunks(self, texts: pa.Array) -> Words:
        """Split texts before the last whitespace preceding a word, a boundary no token can span."""
        data, offsets = unpack(texts, np.uint8)
        space_indices = np.flatnonzero(is_space(data[:-1]) & ~is_space(data[1:]))
        ambiguous_lead_bytes = [
            *SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._special),
        ]
        is_chunk_start = np.zeros(len(data), bool)
        is_chunk_start[
            space_indices[~np.isin(data[space_indices + 1], ambiguous_lead_bytes)]
        ] = True
        is_chunk_start[offsets[offsets < len(data)]] = True
        boundaries = np.flatnonzero(is_chunk_start)
        return slice_words(data, boundaries, boundaries, offsets)

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Return the token ids of each chunk, building one trie per batch of sorted chunks."""
        ids_by_chunk = {}
        for batch in batched(sorted(chunks), WORDS_PER_TRIE):
            chunk_words = [self._words_of(chunk) for chunk in batch]
            ids_by_word = {token_id: [token_id] for token_id in self._special.values()}
            ids_by_word.update(
                self._traverse(_trie_of(set().union(*chunk_words) - ids_by_word.keys()))
            )
            for chunk, words in zip(batch, chunk_words):
                ids_by_chunk[chunk] = [
                    token_id for word in words for token_id in ids_by_word[word]
                ]
        return [ids_by_chunk[chunk] for chunk in chunks]

    def _words_of(self, chunk: str) -> list[bytes | int]:
        """Pre-tokenize a chunk into words (as bytes) and special tokens (as ids)."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(self._special[part])
            else:
                words += [
                    part[start:end].encode()
                    for start, end in pairwise(self._cuts(part))
                ]
        return words

    def _cuts(self, text: str) -> list[int]:
        """Return the word boundary offsets of a text.

        Long texts are pre-tokenized in slices, each resuming at the last confirmed boundary. If that
        boundary is far back, a long run of one character class follows it, so the next slice starts
        inside the run.
        """
        boundaries, start, safe_limit = [0], 0, CHARS_PER_SPLIT - SPLIT_MARGIN
        while len(text) - start > CHARS_PER_SPLIT:
            words = self._split(text[start : start + CHARS_PER_SPLIT])
            boundaries += [start + end for _, (_, end) in words if end <= safe_limit]
            offset_in_run = start + safe_limit - SPLIT_MARGIN
            start = (
                offset_in_run
                if boundaries[-1] < offset_in_run - SPLIT_MARGIN
                else boundaries[-1]
            )
        return boundaries + [start + end for _, (_, end) in self._split(text[start:])]

    def _traverse(self, trie: dict) -> Iterator[tuple[bytes, array]]:
        """Yield each word and its ids. `last_tokens[n]` is the last token of the `n`-byte prefix."""
        last_tokens = [-1]
        stack = [(0, *edge) for edge in trie.values()]
        while stack:
            depth, label, node = stack.pop()
            del last_tokens[depth + 1 :]
            for depth, byte in enumerate(label, len(last_tokens)):
                last_tokens.append(
                    self._last_token(last_tokens, depth, self._bytes[byte])
                )
            for byte, edge in node.items():
                if byte == WORD_END:
                    yield edge, self._read_ids(last_tokens, depth)
                else:
                    stack.append((depth, *edge))

    def _last_token(self, last_tokens: list[int], depth: int, token: int) -> int:
        """Compute a prefix's last token by applying BPE merges leftwards from its final byte.

        The candidate left neighbours are the shorter prefix's last token and, recursively, its right
        parts. Each step picks the lowest-ranked candidate whose merge applies before another merge
        consumes that candidate.
        """
        lengths = self._lengths
        right_parts = self._right_parts
        while merges := self._merges_by_right.get(token):
            left = last_tokens[depth - lengths[token]]
            consumed_at_rank = len(lengths)
            merged_token = token
            while left >= 0:
                if left in merges and merges[left] < consumed_at_rank:
                    merged_token = merges[left]
                consumed_at_rank, left = left, right_parts[left]
            if merged_token == token:
                break
            token = merged_token
        return token

    def _read_ids(self, last_tokens: list[int], depth: int) -> array:
        ids = array("i")
        while depth:
            ids.append(self._ids[last_tokens[depth]])
            depth -= self._lengths[last_tokens[depth]]
        return ids[::-1]


def _trie_of(words: Iterable[bytes]) -> dict:
    """Build a radix trie whose nodes map each edge's first byte to its label and child node."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            first_byte = word[depth]
            label, child = node.get(first_byte) or node.setdefault(
                first_byte, (word[depth:], {})
            )
            if not word.startswith(label, depth):
                prefix_len = 1
                while (
                    depth + prefix_len < len(word)
                    and label[prefix_len] == word[depth + prefix_len]
                ):
                    prefix_len += 1
                label, child = label[:prefix_len], {
                    label[prefix_len]: (label[prefix_len:], child)
                }
                node[first_byte] = label, child
            node, depth = child, depth + len(label)
        node[WORD_END] = word
    return root


def _read_vocabulary(path: str) -> str:
    content = Path(path).read_text(encoding="utf-8")
    vocabulary = json.loads(content)
    model = vocabulary["model"]
    pre_tokenizer = vocabulary.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or vocabulary.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return content


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible bytes keep their code point; the rest use U+0100 onwards."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(b): b for b in visible_bytes} | {
        chr(256 + n): b for n, b in enumerate(remapped_bytes)
    }


def _build_block_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    encoder = TrieEncoder(json.loads(definition))
    cache = WordTokenCache(encoder.encode_chunks)
    return lambda texts: cache.encode(encoder.split_chunks(texts))


def _token_bytes(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry."""
    vocabulary = json.loads(definition)
    alphabet = _byte_alphabet()
    token_to_id = vocabulary["model"]["vocab"]
    bytes_by_id = {
        token_id: bytes(map(alphabet.get, token))
        for token, token_id in token_to_id.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in vocabulary["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _decode_token_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = as_numpy(id_lists.flatten().fill_null(-1))
    empty_id = len(token_bytes) - 1
    data, offsets = unpack(
        token_bytes.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids)),
        np.uint8,
    )
    texts = pack(
        data,
        offsets[
            lengths_to_offsets(as_numpy(pc.list_value_length(id_lists).fill_null(0)))
        ],
    )
    return pa.array(
        [text.decode(errors="replace") for text in as_numpy(texts)], pa.string()
    )
