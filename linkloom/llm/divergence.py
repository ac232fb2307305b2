"""Audit how term distributions differ between the sources of a language.

A source that is far from all others, or that overuses a few terms, is often spam, boilerplate or
mislabelled. Texts are read once and never shuffled; later steps use exact integer math on counts.

A group is a (language, source) pair. A `share` is a term's smoothed frequency in parts per billion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline_outer,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from linkloom.llm.arrays import (
    as_lists,
    as_numpy,
    as_structs,
    lengths_to_offsets,
    row_indices,
    run_starts,
)
from linkloom.llm.corpus import freeing_shuffles, repartition_if_small, text_or_empty
from linkloom.llm.skyband import partition_skybands
from linkloom.llm.words import split_words, text_blocks
from linkloom.plans.ordering import number_rows_within_group
from linkloom.plans.scratch import keeps_only_result, save, store_table
from linkloom.plans.skew import explode_salts, lookup

GROUP = ["lang", "source"]
WHOLE_SHARE = 1_000_000_000
TERMS_PER_MERGE = 1_000_000
TERMS_PER_TILE = 8192
SOURCES_PER_BLOCK = 128


@dataclass(frozen=True)
class TermCounts:
    """Occurrence counts of each language's vocabulary terms, per language and per source.

    `terms` has one row per group and `term` that occurs in it, with a `term_id`, the group's
    `count` and the `lang_count`. `groups` has one row per group, with the `total` of its counts and
    its language's `lang_total` and vocabulary size `n_terms`.
    """

    terms: DataFrame
    groups: DataFrame


@keeps_only_result
def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Return two rankings per `lang` and `source`, each a `part` with `item`, `value` and `rank`.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the V terms found in at least `min_documents` of its rows. Given N occurrences of
    these, a term's share is `1 + floor(10^9 * (count + smoothing) / (N + smoothing * V))`. Part
    `pair` ranks all other sources of the language by the L1 distance between shares, which is 0 for
    an empty vocabulary. Part `term` lists the source's `top_terms` terms whose share most exceeds
    the language's.

    Ranks start at 1, ordered by descending value and then by item in UTF-8 order. Null texts,
    languages and sources are treated as empty strings, and duplicate rows are each counted. Other
    columns are ignored, and empty input gives empty output.
    """
    if smoothing < 1 or top_terms < 1:
        raise ValueError("smoothing and top_terms must be positive")
    counts = count_terms(docs, min_documents)
    pairs = source_distances(counts, smoothing).withColumn("part", lit("pair"))
    terms = overused_terms(counts, smoothing, top_terms).withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(*GROUP, "part", "item", "value", "rank")


def count_terms(docs: DataFrame, min_documents: int) -> TermCounts:
    """Count terms, keeping those that occur in at least `min_documents` rows of their language."""
    texts = repartition_if_small(
        docs.select(*(text_or_empty(name).alias(name) for name in [*GROUP, "text"]))
    )
    entry_type = "STRUCT<term: STRING, count: BIGINT, holders: BIGINT>"
    by_block = texts.mapInArrow(
        _count_blocks, f"lang STRING, source STRING, terms ARRAY<{entry_type}>"
    )
    sums = [F.sum(name).alias(name) for name in ("count", "holders")]
    with freeing_shuffles(docs.sparkSession):
        # A group without terms keeps one row, whose term is null.
        entries = by_block.select(*GROUP, inline_outer("terms"))
        group_counts = store_table(entries.groupBy(*GROUP, "term").agg(*sums))
        lang_counts = group_counts.frame.groupBy("lang", "term").agg(*sums)
        vocabulary = save(
            lang_counts.filter(col("holders") >= min_documents).selectExpr(
                "lang",
                "term",
                "monotonically_increasing_id() AS term_id",
                "count AS lang_count",
            )
        )
        terms = save(
            lookup(group_counts.frame.drop("holders"), vocabulary, ["lang", "term"])
        )
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")
        )
        zero_counts = group_counts.frame.select(*GROUP, lit(0).alias("count"))
        totals = (
            zero_counts.union(terms.select(zero_counts.columns))
            .groupBy(GROUP)
            .agg(F.sum("count"))
        )
        groups = lookup(
            save(totals.toDF(*GROUP, "total")), save(lang_totals), "lang", "left"
        )
        counts = TermCounts(terms, save(groups.fillna(0)))
    group_counts.discard()
    return counts


def overused_terms(counts: TermCounts, smoothing: int, k: int) -> DataFrame:
    """Return each group's top `k` terms, ranked by how far their share exceeds the language's.

    The excess rises with the group's count and falls with the language's, so each partition keeps
    only its k-skyband. The skybands are merged, in several buckets for a very large vocabulary, and
    the remaining terms are scored. Spark limits each bucket to its top `k` before the last shuffle.
    """
    skyband_args = {"high": "count", "low": "lang_count", "name": "term", "k": k}
    local_skybands = partition_skybands(
        counts.terms.drop("term_id"), GROUP, **skyband_args
    )
    with_totals = lookup(local_skybands, counts.groups, GROUP, keys_like=counts.terms)
    repartitioned = with_totals.repartition(
        *GROUP, pmod(xxhash64("term"), _slice_count(TERMS_PER_MERGE))
    )
    excess_share = _smoothed_share("count", "total", smoothing) - _smoothed_share(
        "lang_count", "lang_total", smoothing
    )
    merged = partition_skybands(repartitioned, GROUP, **skyband_args)
    scored = merged.select(
        *GROUP, col("term").alias("item"), excess_share.alias("value")
    )
    return _rank_items(scored.filter("value > 0")).filter(col("rank") <= k)


def source_distances(counts: TermCounts, smoothing: int) -> DataFrame:
    """For each group, rank the other sources of its language by L1 distance.

    Partial sums are computed in tiles of one vocabulary slice and two blocks of sources, which
    bounds task size for any number of terms or sources. Only the terms a source uses are shuffled.
    """
    numbered = number_rows_within_group(counts.groups, "lang", "source", "number")
    with_blocks = save(
        numbered.withColumn("block", expr(f"number div {SOURCES_PER_BLOCK}"))
    )
    block_counts = with_blocks.groupBy("lang").agg((F.max("block") + 1).alias("blocks"))
    sliced = lookup(with_blocks, block_counts, "lang").select(
        *GROUP,
        "block",
        "blocks",
        "n_terms",
        _smoothed_share("0", "total", smoothing).alias("least_share"),
        explode_salts(_slice_count(TERMS_PER_TILE)).alias("slice"),
    )
    entry = struct(
        "term_id", _smoothed_share("count", "total", smoothing).alias("share")
    )
    used_terms = (
        lookup(counts.terms.select(*GROUP, "term_id", "count"), counts.groups, GROUP)
        .groupBy(
            *GROUP,
            pmod(xxhash64("term_id"), _slice_count(TERMS_PER_TILE)).alias("slice"),
        )
        .agg(collect_list(entry).alias("used"))
    )
    partial_distances = (
        sliced.join(used_terms, [*GROUP, "slice"], "left")
        .withColumn("other", explode_salts(col("blocks")))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("lang", "slice", "low", "high")
        .applyInArrow(
            _tile_distances, "lang STRING, source STRING, item STRING, value BIGINT"
        )
    )
    return _rank_items(
        partial_distances.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
    )


def _smoothed_share(count: str, total: str, smoothing: int) -> Column:
    numerator = f"CAST({count} + {smoothing} AS DECIMAL(20, 0)) * {WHOLE_SHARE}"
    return expr(f"1 + ({numerator}) div greatest({total} + {smoothing} * n_terms, 1)")


def _slice_count(terms_per_slice: int) -> Column:
    return expr(f"n_terms div {terms_per_slice} + 1")


def _rank_items(items: DataFrame) -> DataFrame:
    window = Window.partitionBy(GROUP).orderBy(desc("value"), "item")
    return items.withColumn("rank", row_number().over(window))


def _is_term_delimiter(lowered: np.ndarray) -> np.ndarray:
    return (lowered < ord("a")) | ((lowered > ord("z")) & (lowered < 0x80))


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per group and text block, with term counts and document frequencies."""
    for block in text_blocks(batches):
        words = split_words(pc.ascii_lower(block["text"]), _is_term_delimiter)
        langs, sources = (
            as_numpy(block[name].dictionary_encode().indices) for name in GROUP
        )
        _, first_rows, group_ids, _ = np.unique_all(
            langs.astype(np.int64) * len(block) + sources
        )
        vocab_size = max(1, len(words.vocabulary))
        rows = row_indices(words.offsets)
        occurrences = np.sort(
            (group_ids[rows] * vocab_size + words.codes) * len(block) + rows
        )
        group_term_keys = occurrences // len(block)
        bounds = np.append(
            np.flatnonzero(run_starts(group_term_keys)), len(group_term_keys)
        )
        groups, codes = np.divmod(group_term_keys[bounds[:-1]], vocab_size)
        entries = as_structs(
            term=words.vocabulary.take(codes),
            count=np.diff(bounds),
            holders=np.diff(lengths_to_offsets(run_starts(occurrences))[bounds]),
        )
        by_group = as_lists(
            entries, groups.searchsorted(np.arange(len(first_rows) + 1))
        )
        yield block.select(GROUP).take(first_rows).append_column("terms", by_group)


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute the partial distances between two blocks of sources for one vocabulary slice.

    For a term that neither uses, two sources differ by the gap between their zero-count shares. The
    first slice adds this baseline for the whole vocabulary, and each slice corrects it for the
    terms in use.
    """
    base_shares = as_numpy(tile["least_share"])
    used_terms = pc.list_flatten(tile["used"]).combine_chunks()
    offsets = lengths_to_offsets(
        as_numpy(pc.list_value_length(tile["used"]).fill_null(0))
    )
    terms, rows = np.unique_inverse(as_numpy(used_terms.field("term_id")))
    shares = np.tile(base_shares, (len(terms), 1))
    shares[rows, row_indices(offsets)] = as_numpy(used_terms.field("share"))
    base_diffs = np.abs(base_shares - base_shares[:, None])
    corrected = np.zeros(shares.shape, bool)
    corrections = np.zeros_like(base_diffs)
    for source, (start, stop) in enumerate(pairwise(offsets)):
        term_rows = rows[start:stop]
        excess = (
            np.abs(shares[term_rows] - shares[term_rows, source][:, None])
            - base_diffs[source]
        )
        corrections[source] = excess.sum(axis=0, where=~corrected[term_rows])
        corrected[term_rows, source] = True
    n_base_terms = tile["n_terms"][0].as_py() if tile["slice"][0].as_py() == 0 else 0
    pair_mask = as_numpy(tile["other"])[:, None] == as_numpy(tile["block"])
    source, item = np.nonzero(pair_mask & ~np.eye(len(tile), dtype=bool))
    return pa.table(
        {
            "lang": tile["lang"].take(source),
            "source": tile["source"].take(source),
            "item": tile["source"].take(item),
            "value": (n_base_terms * base_diffs + corrections + corrections.T)[
                source, item
            ],
        }
    )
