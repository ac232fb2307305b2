"""Tokenize blocks of text inside Spark tasks with a Hugging Face tokenizer."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkloom.llm.arrays import as_numpy
from linkloom.llm.corpus import cache_per_worker
from linkloom.llm.words import WordTokenCache, split_words

TEXTS_PER_CALL = 200
WORD_SEPARATOR = "^"


def shared_encoder(
    spark: SparkSession, tokenizer_path: str, by_word: bool
) -> Callable[[], Callable[[pa.Array], pa.ListArray]]:
    """Return a function that tasks call to get their worker's cached encoder.

    The encoder adds no special tokens. Set `by_word` if the tokenizer discards whitespace; each
    worker then caches token ids per word to avoid re-encoding.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return cache_per_worker(
        spark, definition, partial(_build_block_encoder, by_word=by_word)
    )


def _build_block_encoder(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Each task has one core, so extra threads would only add redundant per-thread caches.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not by_word:
        return lambda texts: pa.array(
            _token_ids(tokenizer, as_numpy(texts)), pa.list_(pa.int32())
        )
    cache = WordTokenCache(lambda words: list(_word_ids(tokenizer, words)))
    return lambda texts: cache.encode(split_words(texts))


def _token_ids(tokenizer: Tokenizer, texts: Sequence[str]) -> list[list[int]]:
    return [
        encoding.ids
        for batch in batched(texts, TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _word_ids(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Yield the token ids of each word.

    Each batch is encoded as one delimited string, which is faster. If a word contains the
    separator, the words in its batch are encoded individually instead.
    """
    (separator_ids,) = _token_ids(tokenizer, [WORD_SEPARATOR])
    for batch in batched(words, TEXTS_PER_CALL):
        (token_ids,) = _token_ids(tokenizer, [f" {WORD_SEPARATOR} ".join([*batch, ""])])
        ends = [
            pos for pos, token_id in enumerate(token_ids) if token_id in separator_ids
        ]
        if len(ends) == len(batch):
            yield from (
                token_ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends])
            )
        else:
            yield from _token_ids(tokenizer, batch)
