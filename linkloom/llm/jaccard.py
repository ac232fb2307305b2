"""Exact Jaccard similarity join on word shingles, as a blocked sparse matrix self-product.

Rows are documents and columns are shingles. A link is a pair that meets the similarity threshold.
Bounds derived from set sizes prune the product without losing links (Bayardo, Ma and Srikant, 2007):

- Columns with one entry are dropped, as are rows left with less than the required overlap.
- Linked rows share one of their rarest few shingles, their prefix. Rows with overlapping prefixes
  are grouped into families, which are split into blocks of bounded size.
- Two blocks are multiplied only if their families share a prefix shingle between rows that have
  enough shingles left after it for their sizes (positional filtering, Xiao et al., 2008). A pair is
  kept if its overlap reaches the threshold for its two sizes.

A shingle set holds the distinct n-grams of `width` words (split on ASCII whitespace, A-Z
lowercased), or the whole text if that is shorter. Null texts and texts without words have no links.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
)

from linkloom.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    row_indices,
    pack,
    positions_in_row,
    row_sums,
    run_starts,
)
from linkloom.llm.corpus import (
    document_key,
    freeing_shuffles,
    text_or_empty,
    unused_name,
)
from linkloom.llm.ngram_counts import Block, count_keys, map_counted, store_blocks
from linkloom.llm.overlaps import LINK_COLUMNS, link_tiles
from linkloom.llm.words import window_hashes
from linkloom.operators.components import weak_components
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import block_join, explode_salts, lookup, lookup_endpoints

DEFAULT_WIDTH = 5
DEFAULT_PERCENT = 80
ROWS_PER_BLOCK = 512
ENTRIES_PER_BLOCK = 250_000


class SimilarPairs(NamedTuple):
    """The full similarity join result, with identical shingle sets grouped into classes.

    `members` has each row's `doc_id`, `n_shingles`, `class_id` (the class's smallest id) and
    `n_links` to other rows. `pairs` has `left_id`, `right_id` and `similarity` of linked classes.
    """

    members: DataFrame
    pairs: DataFrame


def similar_pairs(
    docs: DataFrame, width: int = DEFAULT_WIDTH, percent: int = DEFAULT_PERCENT
) -> SimilarPairs:
    """Find all pairs of shingle sets whose intersection is at least `percent` of their union.

    Null texts and texts without words have no links. Every row appears in `members`, including
    duplicates, and null ids sort last within a class. Other columns are ignored, and empty input
    gives two empty DataFrames.
    """
    rows = _build_shingle_sets(docs, width, percent)
    sets = _deduplicate_sets(rows)
    members = _assign_anchors(sets).withColumn(
        "family", expr("struct(anchor, false AS settled)")
    )
    links = save(
        _multiply(_candidate_block_pairs(members, percent), percent, spanning=False)
    )
    enriched_links = save(
        lookup_endpoints(links, sets.selectExpr("id", "size", "copies", "first.doc_id"))
    )
    pairs = enriched_links.selectExpr(
        "least(src_doc_id, dst_doc_id) AS left_id",
        "greatest(src_doc_id, dst_doc_id) AS right_id",
        "overlap / (src_size + dst_size - overlap) AS similarity",
    )
    neighbor_counts = enriched_links.selectExpr(
        "stack(2, src, dst_copies, dst, src_copies) AS (id, others)"
    )
    classes = sets.join(
        neighbor_counts.groupBy("id").agg(F.sum("others").alias("others")), "id", "left"
    )
    with_classes = lookup(
        rows, classes.select("content", "first", "copies", "others"), "content", "left"
    )
    return SimilarPairs(
        with_classes.selectExpr(
            "document.doc_id",
            "size AS n_shingles",
            "coalesce(first, document).doc_id AS class_id",
            "coalesce(copies - 1, 0) + coalesce(others, 0) AS n_links",
        ),
        pairs,
    )


def similar_groups(
    docs: DataFrame, width: int = DEFAULT_WIDTH, percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

    Links between rows already known to be connected are skipped, so the cost is linear in the
    number of near-duplicates of a text. Duplicate rows each get a result, null ids sort last, and
    other columns are ignored. A text that is null or has no words has no shingles and forms its own
    group. Empty input gives empty output.
    """
    return _find_representatives(docs, width, percent).selectExpr(
        "document.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = DEFAULT_WIDTH, percent: int = DEFAULT_PERCENT
) -> DataFrame:
    """Keep one row per `similar_groups` component, with the smallest `doc_id` and all columns."""
    join_key = unused_name(docs, "document")
    representatives = _find_representatives(docs, width, percent).filter(
        "document = leader"
    )
    # Duplicate rows are combined before the shuffle, whose partitioning the join then reuses.
    deduplicated = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return deduplicated.join(
        representatives.select(col("document").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


@keeps_only_result
def _find_representatives(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's `document` and `size`, with its component's first document as `leader`."""
    rows = _build_shingle_sets(docs, width, percent)
    sets = _deduplicate_sets(rows)
    members = _assign_anchors(sets)
    anchor_links = save(_link_to_skewed_anchors(members, percent))
    anchored_ids = anchor_links.selectExpr("src AS id", "true AS settled")
    family = expr("struct(anchor, settled IS NOT NULL AS settled)")
    members = save(
        members.join(anchored_ids, "id", "left").withColumn("family", family)
    )
    links = save(
        _multiply(
            _candidate_block_pairs(members, percent), percent, spanning=True
        ).union(anchor_links)
    )
    components = sets.join(weak_components(links), "id", "left")
    components = save(
        components.select(
            "content", "first", coalesce("component", "id").alias("group")
        )
    )
    representatives = lookup(
        components,
        components.groupBy("group").agg(F.min("first").alias("leader")),
        "group",
    )
    return lookup(
        rows.select("document", "size", "content"), representatives, "content", "left"
    ).select("document", "size", coalesce("leader", "document").alias("leader"))


@keeps_only_result
def _build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Build each document's shingle set. `shingles` and `prefix` are empty if it cannot match."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    tagged = docs.select(document_key().alias("tag"), text_or_empty().alias("text"))
    with freeing_shuffles(docs.sparkSession):
        blocks = store_blocks(tagged)
        doc_freqs = count_keys(blocks, partial(_count_document_frequencies, width))
    schema = (
        f"row BIGINT, document {tagged.schema['tag'].dataType.simpleString()}, size BIGINT,"
        " shared BIGINT, shingles BINARY, prefix ARRAY<BIGINT>, typical BIGINT"
    )
    rows = map_counted(
        blocks, [doc_freqs], partial(_build_shared_shingle_rows, width, percent), schema
    )
    # A set can equal another only if all of its shingles are shared.
    content_expr = (
        "if(size > 0 AND shared = size, md5(shingles), string(row)) AS content"
    )
    return rows.selectExpr("*", content_expr)


def _incidence(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct shingles and each entry's document and shingle index, sorted by document."""
    lengths = np.diff(block.offsets)
    shingle_offsets = lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
    document = row_indices(shingle_offsets)
    starts = block.offsets[document] + positions_in_row(shingle_offsets)
    widths = np.minimum(lengths, width)
    hashes = np.empty(len(starts), np.uint64)
    for shingle_width in np.unique(widths):
        mask = widths[document] == shingle_width
        hashes[mask] = window_hashes(block.words, starts[mask], shingle_width)
    shingles, column = np.unique(hashes, return_inverse=True)
    cells = np.sort(document << 32 | column)
    cells = cells[run_starts(cells)]
    return shingles, cells >> 32, cells & 0xFFFFFFFF


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, column = _incidence(block, width)
    return shingles, np.bincount(column)


def _build_shared_shingle_rows(
    width: int, percent: int, block: Block, counts: list[np.ndarray]
) -> pa.Table:
    shingles, document, column = _incidence(block, width)
    sizes = np.bincount(document, minlength=len(block.tags))
    doc_freqs = counts[0][column]
    n_shared = row_sums(doc_freqs > 1, lengths_to_offsets(sizes))
    # A link needs this much overlap, so it must include one of the rarest `slack + 1` shingles.
    min_overlap = (sizes * percent + 99) // 100
    slack = n_shared - min_overlap
    candidates = np.flatnonzero((doc_freqs > 1) & (slack >= 0)[document])
    candidates = candidates[np.lexsort((doc_freqs[candidates], document[candidates]))]
    offsets = lengths_to_offsets(n_shared * (slack >= 0))
    values = shingles[column[candidates]].view(np.int64)
    rank = positions_in_row(offsets)
    in_prefix = rank <= slack[document[candidates]]
    typicality = row_sums(np.log2(doc_freqs[candidates]) * in_prefix, offsets) / (
        sizes - min_overlap + 1
    )
    return pa.table(
        {
            "row": block.first_row + np.arange(len(sizes)),
            "document": block.tags,
            "size": sizes,
            "shared": n_shared,
            "shingles": pack(values, offsets),
            "prefix": as_lists(
                values[in_prefix], lengths_to_offsets(row_sums(in_prefix, offsets))
            ),
            "typical": (typicality * 2**24).astype(np.int64),
        }
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    set_aggs = [
        first(c).alias(c) for c in ("size", "shared", "shingles", "prefix", "typical")
    ]
    member_aggs = map(
        expr, ("min(row) AS id", "min(document) AS first", "count(*) AS copies")
    )
    return save(
        rows.filter("size(prefix) > 0").groupBy("content").agg(*member_aggs, *set_aggs)
    )


def _assign_anchors(sets: DataFrame) -> DataFrame:
    """Keep sets whose `prefix` overlaps another, with the most typical match as their `anchor`.

    A set is typical if even its rarest shingles have a high document frequency, as for the original
    of many near-duplicates, or the most generic of many pages generated from one template.
    """
    typicality_expr = "shiftleft(typical, 32) + hash(id) AS typical"
    postings = sets.selectExpr(
        "id", typicality_expr, "posexplode(prefix) AS (rank, shingle)"
    )
    anchor_aggs = map(
        expr, ("max_by(id, typical) AS anchor", "max(typical) AS typical")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *anchor_aggs, count("*").alias("sets")
    )
    shared_shingles = save(shingle_stats.filter("sets > 1").drop("sets"))
    set_aggs = (
        "max_by(anchor, typical) AS anchor",
        "collect_list(struct(shingle, rank)) AS prefix",
    )
    shared_postings = lookup(postings.drop("typical"), shared_shingles, "shingle")
    anchors = shared_postings.groupBy("id").agg(*map(expr, set_aggs))
    entry_load = least(col("shared") / ENTRIES_PER_BLOCK, lit(1.0))
    load = greatest(entry_load, lit(1 / ROWS_PER_BLOCK)).alias("load")
    return save(
        sets.select("id", "size", "shared", "shingles", load).join(anchors, "id")
    )


def _link_to_skewed_anchors(members: DataFrame, percent: int) -> DataFrame:
    """Compute the links from rows to their anchor, for anchors whose rows span multiple blocks."""
    skewed = save(_block_counts(members, "anchor").filter("blocks > 1"))
    anchors = members.selectExpr(
        "id AS anchor", "array(struct(id, size, shingles)) AS right"
    )
    salted_anchors = anchors.join(skewed, "anchor").withColumn(
        "block", explode_salts(col("blocks"))
    )
    tiles = _blocks(members, skewed, "anchor").join(salted_anchors, ["anchor", "block"])
    return _multiply(tiles, percent, spanning=False)


def _block_counts(members: DataFrame, group_col: str) -> DataFrame:
    return members.groupBy(group_col).agg(
        ceil(F.sum("load")).cast("int").alias("blocks")
    )


def _blocks(members: DataFrame, counts: DataFrame, group_col: str) -> DataFrame:
    return (
        lookup(members.select(group_col, "id", "size", "shingles"), counts, group_col)
        .groupBy(group_col, pmod(F.hash("id"), "blocks").alias("block"))
        .agg(collect_list(struct("id", "size", "shingles")).alias("left"))
    )


def _candidate_block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the distinct pairs of blocks, `left` and `right`, that may contain a link."""
    counts = save(_block_counts(members, "family"))
    # The largest set size that a row can match if this is their first shared shingle.
    max_match_size = expr(f"{100 + percent} * (shared - rank) div {percent} - size")
    size_bounds = (
        members.select("family", "size", "shared", inline("prefix"))
        .groupBy("shingle", "family")
        .agg(
            F.min("size").alias("least"),
            F.max(max_match_size).alias("most"),
            count("*").alias("rows"),
        )
    )
    family_stats = struct("family", "blocks", "least", "most", "rows").alias("a")
    postings = save(
        lookup(size_bounds, counts, "family").select("shingle", family_stats)
    )
    # The smaller row of a pair must be able to match a set of its own size.
    pairs = block_join(
        postings.filter("a.least <= a.most"), postings.toDF("shingle", "b"), ["shingle"]
    )
    tiles = save(
        pairs.filter("a.least <= b.most AND b.least <= a.most")
        .filter("a.family != b.family OR (a.rows > 1 AND NOT a.family.settled)")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .select("a.family", "a.blocks", "b.family", "b.blocks")
        .toDF("a", "a_blocks", "b", "b_blocks")
        .distinct()
        .withColumn("i", explode_salts(col("a_blocks")))
        .withColumn("j", explode_salts(col("b_blocks")))
        .filter("a != b OR i <= j")
        .selectExpr(
            "struct(a, i, b, j) AS tile",
            "stack(2, a, i, true, b, j, false) AS (family, block, is_left)",
        )
        .filter("is_left OR tile.a != tile.b OR tile.i != tile.j")
    )
    return (
        lookup(tiles, _blocks(members, counts, "family"), ["family", "block"])
        .groupBy("tile")
        .agg(
            expr("first(left) FILTER (WHERE is_left) AS left"),
            expr("first(left) FILTER (WHERE NOT is_left) AS right"),
        )
        .filter(
            "left IS NOT NULL AND (right IS NOT NULL OR (tile.a = tile.b AND tile.i = tile.j))"
        )
    )


def _multiply(tiles: DataFrame, percent: int, spanning: bool) -> DataFrame:
    find_links = partial(link_tiles, percent=percent, spanning=spanning)
    schema = ", ".join(f"{name} BIGINT" for name in LINK_COLUMNS)
    return tiles.select("left", "right").mapInArrow(find_links, schema)
