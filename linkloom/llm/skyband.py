"""Compute the k-skyband of each group of rows (Papadias et al., 2005).

A row dominates another if its `high` value is no lower, its `low` value is no higher, and its name
sorts first. It then ranks higher under any score that increases with `high`, decreases with `low`
and breaks ties by name. Rows with fewer than k dominators therefore include the top k for every such
score, and the skyband of a union is a subset of the union of the per-partition skybands.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkloom.llm.arrays import as_numpy

ROWS_PER_CHUNK = 512


def partition_skybands(
    rows: DataFrame, group_cols: list[str], high: str, low: str, name: str, k: int
) -> DataFrame:
    """Keep rows dominated by fewer than `k` rows in the same group and partition.

    The specified columns must be non-null, and names must be unique within a group. There is no
    shuffle, and task state is limited to `high` and `low` of the current group's retained rows.
    """

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, skyband = None, None
        for batch in batches:
            highs = as_numpy(batch[high])
            lows = as_numpy(batch[low])
            keep_mask = np.zeros(len(batch), bool)
            for start, stop in _chunk_bounds(batch.select(group_cols)):
                if (
                    key := [batch[column][start].as_py() for column in group_cols]
                ) != current_key:
                    current_key, skyband = key, Skyband(k)
                keep_mask[start:stop] = skyband.admit(
                    highs[start:stop], lows[start:stop]
                )
            yield batch.filter(keep_mask)

    return rows.sortWithinPartitions(*group_cols, name).mapInArrow(
        filter_partition, rows.schema
    )


class Skyband:
    """Incremental k-skyband over a stream of points sorted by name.

    Dominance is transitive, so a point with at least k dominators has at least k in the skyband.
    """

    def __init__(self, k: int):
        self._k = k
        self._xs = self._ys = np.empty(0, np.int64)

    def admit(self, highs: np.ndarray, lows: np.ndarray) -> np.ndarray:
        """Process the next batch of points and return a mask of those added to the skyband."""
        n_dominators = self._dominators_in_band(-highs, lows)
        candidates = np.flatnonzero(n_dominators < self._k)
        xs, ys = -highs[candidates], lows[candidates]
        n_dominators[candidates] += np.tril(
            (xs <= xs[:, None]) & (ys <= ys[:, None]), -1
        ).sum(axis=1)
        mask = n_dominators < self._k
        self._xs, self._ys = np.append(self._xs, -highs[mask]), np.append(
            self._ys, lows[mask]
        )
        return mask

    def _dominators_in_band(self, xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
        """Count dominators with 2D prefix sums on the new points' grid, avoiding pairwise checks."""
        if not len(self._xs):
            return np.zeros(len(xs), np.int64)
        (unique_xs, row), (unique_ys, column) = np.unique_inverse(
            xs
        ), np.unique_inverse(ys)
        height = len(unique_xs) + 1
        width = len(unique_ys) + 1
        cells = unique_xs.searchsorted(self._xs) * width + unique_ys.searchsorted(
            self._ys
        )
        grid = np.bincount(cells, minlength=height * width).reshape(height, width)
        return grid.cumsum(axis=0).cumsum(axis=1)[row, column]


def _chunk_bounds(keys: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Return the bounds of equal-key runs, split into chunks of at most `ROWS_PER_CHUNK` rows."""
    is_chunk_start = np.arange(len(keys)) % ROWS_PER_CHUNK == 0
    for column in keys.columns:
        is_chunk_start[1:] |= as_numpy(pc.not_equal(column[1:], column[:-1]))
    return pairwise([*np.flatnonzero(is_chunk_start).tolist(), len(keys)])
