"""Per-task kernel of the Jaccard join: multiply pairs of blocks of a sparse binary matrix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkloom.llm.arrays import (
    as_numpy,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    unpack,
)

COLUMNS_PER_SLAB = 2048
# Approximate per-cell speedup of dense over sparse matrix multiplication.
DENSE_SPEEDUP = 256
LINKS_PER_BATCH = 10_000
LINK_COLUMNS = ["src", "dst", "overlap"]


class SparseRows(NamedTuple):
    """Sets in CSR layout: their ids, full sizes, and only the items other sets may share."""

    ids: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


def link_tiles(
    batches: Iterator[pa.RecordBatch], percent: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield edges between each tile's `left` and `right` rows, or within `left` if `right` is null.

    With `spanning`, each tile yields only a spanning forest of its edges, without overlap counts.
    """
    buffer, buffered_count = [], 0
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            edges = _links(
                _read_rows(left), _read_rows(right) if right.is_valid else None, percent
            )
            buffer.append(_build_star_edges(edges[:2]) if spanning else edges)
            buffered_count += buffer[-1].shape[1] + 1
            if buffered_count >= LINKS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(buffer)), LINK_COLUMNS)
                buffer, buffered_count = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), LINK_COLUMNS)


def overlap_counts(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute pairwise intersection sizes as `left @ right.T`, accumulated over column slabs."""
    columns = np.intersect1d(left.items, right.items)
    counts = np.zeros((len(left.ids), len(right.ids)), np.int64)
    slabs = zip(_iter_column_slabs(left, columns), _iter_column_slabs(right, columns))
    for (left_rows, left_cols), (right_rows, right_cols) in slabs:
        width = left_cols[-1] + 1
        col_offsets = lengths_to_offsets(np.bincount(right_cols))
        match_offsets = lengths_to_offsets(np.diff(col_offsets)[left_cols])
        if match_offsets[-1] * DENSE_SPEEDUP < counts.size * width:
            left_entries = row_indices(match_offsets)
            matched_rows = right_rows[
                col_offsets[left_cols[left_entries]] + positions_in_row(match_offsets)
            ]
            flat_indices = left_rows[left_entries] * counts.shape[1] + matched_rows
            counts += np.bincount(flat_indices, minlength=counts.size).reshape(
                counts.shape
            )
        else:
            left_dense, right_dense = (
                np.zeros((height, width), np.float32) for height in counts.shape
            )
            left_dense[left_rows, left_cols] = right_dense[right_rows, right_cols] = 1
            counts += (left_dense @ right_dense.T).astype(np.int64)
    return counts


def _iter_column_slabs(
    rows: SparseRows, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of each column slab's nonzero entries, in column order."""
    order = np.argsort(rows.items)
    starts, ends = (
        np.searchsorted(rows.items[order], columns, side) for side in ("left", "right")
    )
    col_offsets = lengths_to_offsets(ends - starts)
    col_idx = row_indices(col_offsets)
    row_idx = row_indices(rows.offsets)[
        order[starts[col_idx] + positions_in_row(col_offsets)]
    ]
    for start in range(0, len(columns), COLUMNS_PER_SLAB):
        slab = slice(
            col_offsets[start], col_offsets[min(start + COLUMNS_PER_SLAB, len(columns))]
        )
        yield row_idx[slab], col_idx[slab] - start


def _read_rows(block: pa.ListScalar) -> SparseRows:
    ids, sizes, shingles = block.values.flatten()
    return SparseRows(as_numpy(ids), as_numpy(sizes), *unpack(shingles, np.int64))


def _links(left: SparseRows, right: SparseRows | None, percent: int) -> np.ndarray:
    other = right or left
    overlap = overlap_counts(left, other)
    is_similar = (100 + percent) * overlap >= percent * np.add.outer(
        left.sizes, other.sizes
    )
    rows, columns = np.nonzero(is_similar if right else np.triu(is_similar, 1))
    return np.stack([left.ids[rows], other.ids[columns], overlap[rows, columns]])


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest id in its connected component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(ids))
    while np.diff(roots := parent[endpoints], axis=0).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return np.stack([ids, ids[parent], np.zeros_like(ids)])[:, ids != ids[parent]]
