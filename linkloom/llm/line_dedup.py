"""Deduplicate blocks of lines across documents, keeping those in the earliest document.

A seed is a minimal run of lines long enough to qualify as a block, and every block is covered by
its seeds. Each duplicate seed pairs its document (the target) with the earliest document containing
it (the source), giving at most two pairs per line regardless of how many documents share the line.
The target is aligned with each source using patience diff, starting with the source of the rarest
seed because it is the most likely origin. A diff preserves line order and matches each line once,
so it misses moved and repeated blocks. Any remaining run of seeds is therefore realigned with the
source region those seeds point to. Seeds only identify candidates; a line must align to be removed.

Matching runs on line hashes, and only the source pages that a block around the shared seed could
overlap are fetched. Pages are selected by the position of the whole seed in the source, ignoring
other occurrences of its individual lines. Texts are read once for hashing and once for rewriting.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    lag,
    lit,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm.corpus import join_document_column, document_key, unused_name
from linkloom.plans.scratch import keeps_only_result, save
from linkloom.plans.skew import lookup

DEFAULT_MIN_CHARS = 40
BLANKS = " \t\r\v\f"
LINES_PER_PAGE = 32
DOCUMENTS_PER_BATCH = 1000
BLOCK_TYPE = "STRUCT<first_line: INT, last_line: INT, source_id: BIGINT>"


def remove_duplicate_lines(
    docs: DataFrame, min_chars: int = DEFAULT_MIN_CHARS
) -> DataFrame:
    """Remove duplicate blocks of lines from `text` and record them in `removed_blocks`.

    A block is a run of lines that also appear consecutively in a document with a smaller `doc_id`
    and total at least `min_chars` characters, since shorter runs repeat by chance. Each entry has
    a zero-based `first_line` and `last_line`, and the earlier document's ID as `source_id`. Lines
    are trimmed before comparison. Empty lines never split a block and are removed only inside one.
    If blocks overlap, each line is reported once, so an entry can be shorter than `min_chars`.

    All rows and other columns are preserved. Null text stays null, and a full duplicate becomes
    blank. Rows with the same ID and text are treated as one document and get the same result. Null
    IDs sort last, and different texts with the same ID are ordered by hash. An existing
    `removed_blocks` column is overwritten. Empty input returns an empty DataFrame.
    """
    temp_col = unused_name(docs, "copied")
    joined = join_document_column(
        docs,
        _find_duplicate_blocks(docs, min_chars).toDF("document", temp_col),
        temp_col,
    )
    duplicates = col(temp_col)
    lines = F.filter(
        split("text", "\n"), lambda _, line_no: duplicates["stays"][line_no]
    )
    return joined.withColumns(
        {
            "text": when(duplicates.isNull(), col("text")).otherwise(
                array_join(lines, "\n")
            ),
            "removed_blocks": coalesce(duplicates["blocks"], array()),
        }
    ).drop(temp_col)


def patience_diff(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Align two sequences and return the index pairs of matching items in ascending order.

    Items that occur exactly once on each side are matched by longest increasing subsequence, and
    the gaps between them are aligned the same way. Ranges with no such items fall back to matching
    their common prefix and suffix.
    """
    matches = []
    pending = [(range(len(earlier)), range(len(later)))]
    while pending:
        left, right = pending.pop()
        unique_left, unique_right = _unique_item_positions(
            earlier, left
        ), _unique_item_positions(later, right)
        shared = [
            (i, unique_right[item])
            for item, i in unique_left.items()
            if item in unique_right
        ]
        anchors = _longest_increasing_subsequence(shared) or _match_prefix_and_suffix(
            earlier, left, later, right
        )
        matches += anchors
        if anchors:
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps = [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
            pending += filter(all, gaps)
    return sorted(matches)


def _unique_item_positions(items: Sequence, indices: range) -> dict:
    counts = Counter(items[indices.start : indices.stop])
    return {items[index]: index for index in indices if counts[items[index]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence increasing in the second index, using patience sorting.

    `pairs` must already be sorted by the first index.
    """
    piles: list[tuple] = []
    for pair in pairs:
        pile_idx = bisect_left(piles, pair[1], key=lambda node: node[0][1])
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence, node = [], piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    earlier: Sequence, left: range, later: Sequence, right: range
) -> list[tuple]:
    matches = []
    for direction in (iter, reversed):
        for i, j in zip(
            direction(left[len(matches) :]), direction(right[len(matches) :])
        ):
            if earlier[i] != later[j]:
                break
            matches.append((i, j))
    return sorted(matches)


@keeps_only_result
def _find_duplicate_blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each `document` that has duplicates, with its `blocks` and line keep mask, `stays`."""
    lines = transform(split("text", "\n"), lambda line: btrim(line, lit(BLANKS)))
    hashed_docs = save(
        docs.select(document_key().alias("document"), lines.alias("lines"))
        .selectExpr(
            "document",
            "transform(lines, line -> xxhash64(line)) AS hashes",
            "transform(lines, line -> length(line)) AS sizes",
        )
        .dropDuplicates(["document"])
    )
    required_pages = save(_wanted_pages(_find_duplicate_seeds(hashed_docs, min_chars)))
    source_pages = lookup(
        required_pages, _paginate_line_hashes(hashed_docs), ["source", "page"]
    )
    # The target's single row has a null `holders`, so it sorts before its source pages.
    alignment_input = (
        hashed_docs.join(required_pages, "document", "left_semi")
        .unionByName(source_pages, allowMissingColumns=True)
        .repartition("document")
        .sortWithinPartitions("document", "holders", "source", "page")
    )
    key_type = hashed_docs.schema["document"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"document {key_type}, copied STRUCT<blocks: ARRAY<{BLOCK_TYPE}>, stays: ARRAY<BOOLEAN>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = (
            {"document": document, "copied": duplicates}
            for document, group in groupby(rows, itemgetter("document"))
            if (duplicates := _DedupTarget(next(group), min_chars).without(group))[
                "blocks"
            ]
        )
        for result_batch in batched(results, DOCUMENTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(result_batch, arrow_schema)

    return alignment_input.mapInArrow(align, schema)


def _paginate_line_hashes(hashed_docs: DataFrame) -> DataFrame:
    """Split the hashes of each `source`'s non-empty lines into numbered pages."""
    non_empty_hashes = "filter(hashes, (hash, line) -> sizes[line] > 0) AS hashes"
    return hashed_docs.selectExpr("document AS source", non_empty_hashes).selectExpr(
        "source",
        f"""posexplode(transform(sequence(0, size(hashes), {LINES_PER_PAGE}),
            start -> slice(hashes, start + 1, {LINES_PER_PAGE}))) AS (page, hashes)""",
    )


def _seed_bounds(lengths: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each seed, given the lengths of the non-empty lines.

    Seeds are built both forward and backward from each line, so a line too close to the end of a
    block to start a seed is covered by the seed that ends the block. Forward seeds include at least
    the next line, so that empty lines between the two are also covered.
    """
    positions = np.arange(len(lengths))
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    last = np.maximum(np.searchsorted(ends, starts + min_chars), positions + 1)
    first = np.minimum(
        np.searchsorted(starts, ends - min_chars, "right") - 1, positions
    )
    is_start = last < len(lengths)
    is_end = (first >= 0) & (last[first] != positions)
    return (
        np.r_[positions[is_start], first[is_end]],
        np.r_[last[is_start], positions[is_end]],
    )


def _seed_columns(docs: pa.RecordBatch, min_chars: int) -> list:
    line_counts = docs["sizes"].value_lengths().fill_null(0).to_numpy()
    lengths = docs["sizes"].flatten().to_numpy()
    non_empty_idx = np.flatnonzero(lengths)
    line_to_doc = np.repeat(np.arange(len(docs)), line_counts)[non_empty_idx]
    first, last = _seed_bounds(lengths[non_empty_idx], min_chars)
    is_same_doc = line_to_doc[first] == line_to_doc[last]
    first, last = first[is_same_doc], last[is_same_doc]
    line_hashes = docs["hashes"].flatten().to_numpy()[non_empty_idx]
    hashes = line_hashes[first]
    is_multiline = first < last
    hashes.view(np.uint64)[is_multiline] = np.fromiter(
        (
            xxhash.xxh64_intdigest(line_hashes[start : end + 1])
            for start, end in zip(
                first[is_multiline].tolist(), last[is_multiline].tolist()
            )
        ),
        np.uint64,
    )
    offsets = np.searchsorted(line_to_doc, np.arange(len(docs) + 1))
    doc_idx = line_to_doc[first]
    positions = (
        index - offsets[doc_idx] for index in (first, last, offsets[doc_idx + 1] - 1)
    )
    return [
        docs["document"].take(doc_idx),
        hashes,
        *(pos.astype(np.int32) for pos in positions),
    ]


def _extract_seeds(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per seed with its `hash`, start position (`place`) and `end` position.

    Positions index the document's non-empty lines, from 0 to `last`.
    """
    key_type = hashed_docs.schema["document"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"document {key_type}, hash BIGINT, place INT, end INT, last INT"
    )
    arrow_schema = to_arrow_schema(schema)

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_BATCH):
                columns = _seed_columns(
                    batch.slice(start, DOCUMENTS_PER_BATCH), min_chars
                )
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return hashed_docs.mapInArrow(generate_seeds, schema)


def _find_duplicate_seeds(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Return seeds with an `origin` in an earlier document, and the contiguous `run` each is in."""
    seeds = _extract_seeds(hashed_docs, min_chars)
    origin = F.min(struct("document", "place", "last")).alias("origin")
    origins = seeds.groupBy("hash").agg(origin, count("*").alias("holders"))
    duplicate_seeds = lookup(seeds, save(origins.where("holders > 1")), "hash")
    doc_window = Window.partitionBy("document").orderBy("place", "end")
    has_gap = col("place") > lag("end").over(doc_window) + 1
    bounds = {"first": F.min("place"), "last": F.max("end")}
    run_window = Window.partitionBy("document", "breaks")
    return (
        duplicate_seeds.where("origin.document < document")
        .withColumn("apart", has_gap)
        .withColumn("breaks", count_if("apart").over(doc_window))
        .withColumn(
            "run",
            struct(*(c.over(run_window).alias(name) for name, c in bounds.items())),
        )
    )


def _wanted_pages(repeats: DataFrame) -> DataFrame:
    """Return each `page` of a `source` that is needed to align a `document`.

    `holders` is the occurrence count of the pair's rarest seed. The first page of each pair also
    lists the `seeds` that point to that source.
    """
    page_ranges = repeats.selectExpr(
        "document",
        "origin.document AS source",
        "struct(place, end, origin.place - place AS shift) AS seed",
        "holders",
        f"int(greatest(origin.place - place + run.first, 0) div {LINES_PER_PAGE}) AS low",
        f"int(least(origin.place - place + run.last, origin.last) div {LINES_PER_PAGE}) AS high",
    )
    pair_window = Window.partitionBy("document", "source").orderBy("low", "seed")
    last_covered_page = F.max("high").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = "sort_array(flatten(collect_list(if(low <= high, sequence(low, high), NULL)))) AS pages"
    return (
        page_ranges.withColumn("low", greatest("low", last_covered_page + 1))
        .groupBy("document", "source")
        .agg(
            *map(
                expr, ("collect_list(seed) AS seeds", "min(holders) AS holders", pages)
            )
        )
        .select(
            "document", "source", "holders", inline(arrays_zip("pages", array("seeds")))
        )
        .toDF("document", "source", "holders", "page", "seeds")
    )


def _merge_adjacent_seeds(seeds: list[dict]) -> list[tuple[int, int, int]]:
    """Merge seeds that overlap or are adjacent in both documents into (start, end, shift) spans."""
    merged = []
    for shift, start, end in sorted(map(itemgetter("shift", "place", "end"), seeds)):
        if merged and merged[-1][2] == shift and start <= merged[-1][1] + 1:
            start = merged.pop()[0]
        merged.append((start, end, shift))
    return sorted(merged)


class _LineIndex:
    """A two-way index between the positions and hashes of a document's non-empty lines."""

    def __init__(self, hashes: Iterable[tuple[int, int]]):
        self.hashes = dict(hashes)
        self._places = defaultdict(list)
        for pos, line_hash in self.hashes.items():
            self._places[line_hash].append(pos)

    def places_of(self, hashes: Iterable[int]) -> list[int]:
        return sorted(
            pos for line_hash in set(hashes) for pos in self._places.get(line_hash, ())
        )


class _DedupTarget:
    """A document that is deduplicated against each of its sources in turn.

    Only lines present in both documents can match, so aligning just those keeps long texts cheap.
    """

    def __init__(self, row: dict, min_chars: int):
        self._sizes = row["sizes"]
        self._min_chars = min_chars
        self._numbers = [line_no for line_no, size in enumerate(self._sizes) if size]
        self._lines = _LineIndex(
            enumerate(row["hashes"][line_no] for line_no in self._numbers)
        )
        self._stays = [True] * len(self._sizes)
        self._blocks = []

    def without(self, source_pages: Iterator[dict]) -> dict:
        """Deduplicate against the sources and return the removed `blocks` and the `stays` mask."""
        for source_key, (first, *rest) in groupby(source_pages, itemgetter("source")):
            seed_spans = _merge_adjacent_seeds(first["seeds"])
            if not any(
                self._has_lines_left(start, end) for start, end, _ in seed_spans
            ):
                continue
            pages = (
                enumerate(p["hashes"], p["page"] * LINES_PER_PAGE)
                for p in (first, *rest)
            )
            earlier, source_id = (
                _LineIndex(chain.from_iterable(pages)),
                source_key["doc_id"],
            )
            target_positions = self._remaining(
                self._lines.places_of(earlier.hashes.values())
            )
            source_positions = earlier.places_of(
                self._lines.hashes[pos] for pos in target_positions
            )
            self._delete_aligned(target_positions, source_positions, earlier, source_id)
            for start, end, shift in seed_spans:
                if self._has_lines_left(start, end):
                    # The block may extend past these seeds into seeds that point to other sources.
                    search_range = range(2 * start - end - 1, 2 * end - start + 2)
                    target_positions = [
                        n for n in search_range if n in self._lines.hashes
                    ]
                    source_positions = [
                        n + shift for n in search_range if n + shift in earlier.hashes
                    ]
                    self._delete_aligned(
                        target_positions, source_positions, earlier, source_id
                    )
                if self._has_lines_left(start, end):
                    # The diff matched nearby lines instead, so retry with only the seed span.
                    source_positions = range(start + shift, end + shift + 1)
                    self._delete_aligned(
                        range(start, end + 1), source_positions, earlier, source_id
                    )
        return {"blocks": sorted(self._blocks), "stays": self._stays}

    def _has_lines_left(self, first: int, last: int) -> bool:
        return any(self._stays[line_no] for line_no in self._span(first, last))

    def _delete_aligned(
        self,
        target_positions: Sequence[int],
        source_positions: Sequence[int],
        earlier: _LineIndex,
        source: int,
    ) -> None:
        """Align the given target and source lines, and remove the matching blocks."""
        target_hashes = [self._lines.hashes[pos] for pos in target_positions]
        matches = patience_diff(
            [earlier.hashes[pos] for pos in source_positions], target_hashes
        )
        keyed_matches = (
            (source_positions[i] - n, target_positions[j] - n, target_positions[j])
            for n, (i, j) in enumerate(matches)
        )
        for _, run in groupby(keyed_matches, itemgetter(0, 1)):
            matched = [pos for *_, pos in run]
            span = self._span(matched[0], matched[-1])
            if sum(self._sizes[span.start : span.stop]) >= self._min_chars:
                self._remove(span, source)

    def _span(self, first: int, last: int) -> range:
        """Return the line numbers from position `first` through `last`, including empty lines."""
        return range(self._numbers[first], self._numbers[last] + 1)

    def _remove(self, span: range, source: int) -> None:
        """Remove and record the parts of a block that have not already been removed."""
        for is_retained, group in groupby(span, self._stays.__getitem__):
            if is_retained:
                line_numbers = list(group)
                self._blocks.append((line_numbers[0], line_numbers[-1], source))
        self._stays[span.start : span.stop] = [False] * len(span)

    def _remaining(self, positions: Sequence[int]) -> list[int]:
        return [pos for pos in positions if self._stays[self._numbers[pos]]]
