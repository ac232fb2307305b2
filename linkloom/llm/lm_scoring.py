"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Every history seen in training is a state, with an arc for each word that followed it and a failure
arc to the next shorter history (Allauzen, Mohri and Roark, 2003). The model is not pruned, so the
full automaton does not fit in memory. Instead, each block of documents fetches the counts for its
own n-grams, builds the reachable part of the automaton, and traverses it from left to right.

Smoothing uses deleted interpolation (Jelinek and Mercer, 1980). A state's interpolation weight
(`trust`) depends on its order and frequency, and is fitted by leave-one-out estimation over the
training tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit, struct

from linkloom.llm.arrays import as_numpy, lengths_to_offsets, positions_in_row, row_sums
from linkloom.llm.corpus import freeing_shuffles, text_or_empty
from linkloom.llm.ngram_counts import Block, count_keys, map_counted, store_blocks
from linkloom.llm.words import window_hashes
from linkloom.plans.scratch import keeps_only_result

START, END = np.uint64(1), np.uint64(2)
FREQUENCY_CLASSES = 64
RATIO_STEPS_PER_DOUBLING = 4
MAX_RATIO_STEP = 160
TRUST_CHOICES = np.linspace(0.01, 0.99, 99)
TOKENS_PER_LANE = 128
SCORE_SCHEMA = (
    "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,"
    " base_score DOUBLE, score DOUBLE"
)


@keeps_only_result
def score_documents(
    docs: DataFrame, learn_from: Column, order: int = 3, pseudo_count: float = 0.1
) -> DataFrame:
    """Train on the rows where `learn_from` is true, then score the full text of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    empty text has only the end token. Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens
    seen in training), `train_tokens`, and two log10 probabilities: `base_score` from the unigram
    model, which adds `pseudo_count` to every token count, and `score` from the full model.

    There is one output row per input row. Duplicate rows are counted each time, IDs may be null,
    and other columns are ignored. All scores are 0 if there are no training rows. Empty input
    returns an empty DataFrame.
    """
    if order < 1 or pseudo_count <= 0:
        raise ValueError("order and pseudo_count must be positive")
    is_train = coalesce(learn_from, lit(False)).alias("learns")
    tag = struct(col("doc_id").cast("long").alias("doc_id"), is_train)
    with freeing_shuffles(docs.sparkSession):
        blocks = store_blocks(
            docs.select(tag.alias("tag"), text_or_empty().alias("text"))
        )
        count_dfs = [
            count_keys(blocks, partial(_count_block, n=n)) for n in range(1, order + 1)
        ]
        root = _build_unigram_model(blocks, count_dfs[0], pseudo_count)
        trust = _fit_trust(blocks, count_dfs, root)
    return map_counted(
        blocks, count_dfs, partial(_score_block, root, trust), SCORE_SCHEMA
    )


@dataclass(frozen=True)
class _UnigramModel:
    """A unigram distribution with additive smoothing."""

    tokens: int
    distinct: int
    pseudo_count: float

    def chance(self, counts: np.ndarray) -> np.ndarray:
        total = self.tokens + self.pseudo_count * (self.distinct + 1)
        return (counts + self.pseudo_count) / total


class _TokenStream:
    """The concatenated tokens of a block, with start and end tokens around each text."""

    def __init__(self, block: Block):
        self.offsets = lengths_to_offsets(np.diff(block.offsets) + 2)
        self.place = positions_in_row(self.offsets)
        self.learns = np.repeat(
            as_numpy(block.tags.field("learns")), np.diff(self.offsets)
        )
        boundary_tokens = np.tile([START, END], len(block.tags))
        self.tokens = np.insert(
            block.words, np.repeat(block.offsets, 2)[1:-1], boundary_tokens
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct n-gram hashes and the index of the n-gram ending at each token, or -1."""
        ends = np.flatnonzero(self.place >= n - 1)
        ngram_ids = np.full(len(self.tokens), -1)
        hashes = window_hashes(self.tokens, ends - (n - 1), n)
        keys, ngram_ids[ends] = np.unique(hashes, return_inverse=True)
        return keys, ngram_ids


class _Automaton:
    """The part of the automaton reachable from one block. State 0 is the root (empty history)."""

    def __init__(
        self, ngram_ids: list, counts: list, root: _UnigramModel, trust: np.ndarray
    ):
        self.order = len(counts)
        self._words = len(counts[0])
        first_state = 1 + lengths_to_offsets([len(totals) for totals in counts[:-1]])
        self._failure = np.zeros(first_state[-1], np.int64)
        self._failure_weight = np.zeros(first_state[-1])
        words = np.arange(self._words)
        probs = root.chance(counts[0])
        target = np.where(counts[0] > 0, words + 1, 0) * (self.order > 1)
        arcs = [(words, np.log10(probs), target)]
        for n in range(1, self.order):
            ends = np.flatnonzero(ngram_ids[n] >= 0)
            idx = np.empty(len(counts[n]), np.int64)
            idx[ngram_ids[n][ends]] = ends
            history = ngram_ids[n - 1][idx - 1]
            suffix = ngram_ids[n - 1][idx]
            interp_weights = trust[n, _frequency_class(counts[n - 1])]
            self._failure_weight[first_state[n - 1] : first_state[n]] = np.log10(
                1 - interp_weights
            )
            mle_probs = counts[n] / np.maximum(counts[n - 1][history], 1)
            probs = (
                interp_weights[history] * mle_probs
                + (1 - interp_weights[history]) * probs[suffix]
            )
            target = first_state[n - 1] + suffix
            if n + 1 < self.order:
                self._failure[first_state[n] : first_state[n + 1]] = target
                target = first_state[n] + np.arange(len(idx))
            key = (first_state[n - 1] + history) * self._words + ngram_ids[0][idx]
            is_seen = counts[n] > 0
            arcs.append((key[is_seen], np.log10(probs[is_seen]), target[is_seen]))
        keys, self._weight, self._target = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word given its history.

        Words are split into lanes that advance in lockstep. A state depends only on the previous
        `order - 1` words, so each lane starts that many words early to recover its initial state.
        """
        starts = np.arange(0, len(words), TOKENS_PER_LANE)
        states = np.zeros(len(starts), np.int64)
        steps = range(1 - self.order, min(TOKENS_PER_LANE, len(words)))
        weights = [
            self._advance(states, words.take(starts + step, mode="wrap"))
            for step in steps
        ]
        return np.stack(weights[self.order - 1 :], axis=1).ravel()[: len(words)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one word each and return the log10 probabilities.

        Backs off along failure arcs until an arc matches. The root has an arc for every word.
        """
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs = self._arcs.get_indexer(states[lanes] * self._words + words[lanes])
            matched, arcs, lanes = lanes[arcs >= 0], arcs[arcs >= 0], lanes[arcs < 0]
            weights[matched] += self._weight[arcs]
            states[matched] = self._target[arcs]
            weights[lanes] += self._failure_weight[states[lanes]]
            states[lanes] = self._failure[states[lanes]]
        return weights


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _count_block(block: Block, n: int) -> tuple[np.ndarray, np.ndarray]:
    stream = _TokenStream(block)
    keys, ngram_ids = stream.grams(n)
    return keys, np.bincount(
        ngram_ids[stream.learns & (ngram_ids >= 0)], minlength=len(keys)
    )


def _build_unigram_model(
    blocks: DataFrame, unigrams: DataFrame, pseudo_count: float
) -> _UnigramModel:
    train_docs = blocks.select(inline(arrays_zip("tags", "lengths"))).where(
        "tags.learns"
    )
    n_tokens = train_docs.agg(F.sum(col("lengths") + 1)).first()[0] or 0
    # Exclude the start token, which is counted as a history but never predicted.
    vocab_size = unigrams.agg(F.sum("distinct")).first()[0] - 1 if n_tokens else 0
    return _UnigramModel(n_tokens, vocab_size, pseudo_count)


def _fit_trust(
    blocks: DataFrame, count_dfs: list[DataFrame], root: _UnigramModel
) -> np.ndarray:
    """Fit an interpolation weight for each history length and frequency class."""
    schema = "history BIGINT, frequency BIGINT, step BIGINT, tokens BIGINT"
    histogram = (
        map_counted(blocks, count_dfs, partial(_leave_one_out_ratios, root), schema)
        .groupBy("history", "frequency", "step")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .to_pandas()
    )
    interp_weights = np.full((len(count_dfs), FREQUENCY_CLASSES), TRUST_CHOICES[0])
    for group_key, rows in histogram.sort_values("step").groupby(
        ["history", "frequency"]
    ):
        ratios = 2 ** (rows.step.to_numpy() / RATIO_STEPS_PER_DOUBLING)
        gains = np.log1p(np.outer(TRUST_CHOICES, ratios - 1)) * rows.tokens.to_numpy()
        interp_weights[group_key] = TRUST_CHOICES[gains.sum(axis=1).argmax()]
    return interp_weights


def _leave_one_out_ratios(
    root: _UnigramModel, block: Block, counts: list[np.ndarray]
) -> pa.Table:
    """Build a histogram of leave-one-out likelihood ratios between each order and lower orders."""
    shape = (len(counts), FREQUENCY_CLASSES, 2 * MAX_RATIO_STEP + 1)
    histogram = np.zeros(shape, np.int64)
    max_ratio = 2.0 ** (MAX_RATIO_STEP / RATIO_STEPS_PER_DOUBLING)
    for n, (history_counts, ratio) in enumerate(
        _leave_one_out(_TokenStream(block), counts, root), 1
    ):
        steps = np.rint(
            np.log2(ratio.clip(1 / max_ratio, max_ratio)) * RATIO_STEPS_PER_DOUBLING
        )
        bins = (
            _frequency_class(history_counts) * shape[2]
            + steps.astype(int)
            + MAX_RATIO_STEP
        )
        histogram[n] = np.bincount(bins, minlength=histogram[n].size).reshape(shape[1:])
    history, frequency, step = bins = np.nonzero(histogram)
    columns = [history, frequency, step - MAX_RATIO_STEP, histogram[bins]]
    return pa.table(columns, ["history", "frequency", "step", "tokens"])


def _leave_one_out(
    stream: _TokenStream, counts: list[np.ndarray], root: _UnigramModel
) -> Iterator[tuple]:
    lower_order_ids = stream.grams(1)[1]
    backoff_probs = root.chance(counts[0][lower_order_ids] - stream.learns)
    for n in range(1, len(counts)):
        ngram_ids = stream.grams(n + 1)[1]
        idx = np.flatnonzero(stream.learns & (ngram_ids >= 0))
        history_counts = counts[n - 1][lower_order_ids[idx - 1]] - 1
        idx = idx[history_counts > 0]
        history_counts = history_counts[history_counts > 0]
        mle_probs = (counts[n][ngram_ids[idx]] - 1) / history_counts
        yield history_counts, mle_probs / backoff_probs[idx]
        # Approximate the lower orders with an equal-weight mixture so one pass can fit all orders.
        backoff_probs[idx] = (backoff_probs[idx] + mle_probs) / 2
        lower_order_ids = ngram_ids


def _score_block(
    root: _UnigramModel, trust: np.ndarray, block: Block, counts: list
) -> pa.Table:
    stream = _TokenStream(block)
    ngram_ids = [stream.grams(n)[1] for n in range(1, len(counts) + 1)]
    words = ngram_ids[0]
    is_predicted = stream.place > 0

    def sum_by_doc(token_values: np.ndarray) -> np.ndarray:
        return row_sums(token_values * is_predicted, stream.offsets)

    return pa.table(
        {
            "doc_id": block.tags.field("doc_id"),
            "held_out": ~as_numpy(block.tags.field("learns")),
            "n_tokens": sum_by_doc(is_predicted),
            "n_known": sum_by_doc(counts[0][words] > 0),
            "train_tokens": np.full(len(block.tags), root.tokens),
            "base_score": sum_by_doc(np.log10(root.chance(counts[0]))[words]),
            "score": sum_by_doc(_Automaton(ngram_ids, counts, root, trust).walk(words)),
        }
    )
