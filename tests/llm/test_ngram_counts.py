"""Test that the count exchange is exact for any number of levels and scales linearly with corpus size."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkloom.llm import ngram_counts, words
from tests.llm.texts import make_random_text
from tests.support import frame


@pytest.fixture
def exchange(spark, monkeypatch):
    """Provide a function that runs and verifies a word count using tiny blocks and shards.

    The function returns the row count of each node at each exchange level.
    """
    monkeypatch.setattr(ngram_counts, "text_blocks", partial(words.text_blocks, size=1))
    monkeypatch.setattr(ngram_counts, "KEYS_PER_SHARD", 600)
    row_counts_by_level = []
    original_exchange = ngram_counts._exchange

    def spy_exchange(requests, level):
        row_counts_by_level.append(
            [row["count"] for row in requests.groupBy("node").count().collect()]
        )
        return original_exchange(requests, level)

    def lookup_totals(block, counts):
        word_totals = counts[0][np.unique_inverse(block.words).inverse_indices]
        return pa.table({"n": block.tags.field("n"), "totals": [word_totals]})

    def run_word_count(num_blocks, fan_out):
        monkeypatch.setattr(ngram_counts, "KEYS_PER_REQUEST", 600 // fan_out)
        row_counts_by_level.clear()
        texts = [
            "the " * 300 + make_random_text(n, 300, "abc") for n in range(num_blocks)
        ]
        docs = frame(spark, enumerate(texts), "n INT, text STRING")
        blocks_df = ngram_counts.store_blocks(
            docs.selectExpr("struct(n) AS tag", "text")
        )
        counts_df = ngram_counts.count_keys(
            blocks_df, lambda block: np.unique_counts(block.words)
        )
        result = ngram_counts.map_counted(
            blocks_df, [counts_df], lookup_totals, "n INT, totals ARRAY<BIGINT>"
        )
        reference_counts = Counter(" ".join(texts).split())
        expected = {
            n: [reference_counts[word] for word in text.split()]
            for n, text in enumerate(texts)
        }
        assert dict(result.collect()) == expected
        assert counts_df.agg(F.sum("distinct")).first()[0] == len(reference_counts)
        return list(row_counts_by_level)

    monkeypatch.setattr(ngram_counts, "_exchange", spy_exchange)
    return run_word_count


@pytest.mark.parametrize(("fan_out", "levels"), [(100, 1), (6, 2), (3, 3)])
def test_totals_are_exact_for_any_number_of_exchange_levels(exchange, fan_out, levels):
    assert len(exchange(27, fan_out)) == levels


def test_total_rows_scale_linearly_and_rows_per_node_stay_bounded(exchange):
    for num_blocks in (16, 64, 256):
        for rows_per_node in exchange(num_blocks, fan_out=4):
            assert sum(rows_per_node) <= 4 * num_blocks and max(rows_per_node) <= 12
