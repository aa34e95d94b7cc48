"""NumPy kernels for the overlap join, which compare the rows that Spark assigns to the same tile.

A tile has a bounded number of rows from each side. Its pairs exist only as cells of a matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Looks up a column of either side by name, as an array aligned with the current pairs.
ColumnGetter = Callable[[str], np.ndarray]

# A matrix of this many pairs fits in the CPU cache.
_PAIRS_PER_BLOCK = 131_072

# Dense matrix multiplication is cheaper for elements shared by more than this fraction of a
# block's pairs, unless the whole block has few matches.
_DENSITY_THRESHOLD = 1 / 64
_SMALL_MATCH_COUNT = 4096

ROWS_PER_OUTPUT_BATCH = 65_536


class Tiles:
    """Left and right rows sorted by ``tile``. Right rows are sorted by ``order`` within a tile."""

    def __init__(self, left: pa.Table, right: pa.Table, order: Sequence[str] = ()):
        self.left = left.sort_by("tile")
        self.right = right.sort_by([(name, "ascending") for name in ("tile", *order)])
        tile_keys = np.concatenate(
            [self.left["tile"].to_numpy(), self.right["tile"].to_numpy()]
        )
        tile_ids = np.unique(tile_keys, return_inverse=True)[1]
        self.left_tile, self.right_tile = np.split(tile_ids, [len(left)])
        self._values: dict[str, np.ndarray] = {}

    def blocks(self) -> Iterator[tuple[slice, slice]]:
        """Yield slices of left rows, each paired with the slice of all right rows in its tile."""
        shared_tiles = np.intersect1d(self.left_tile, self.right_tile)
        bounds = (
            tile_ids.searchsorted(shared_tiles, side).tolist()
            for tile_ids in (self.left_tile, self.right_tile)
            for side in ("left", "right")
        )
        for left_start, left_end, right_start, right_end in zip(*bounds):
            height = max(1, _PAIRS_PER_BLOCK // (right_end - right_start))
            for start in range(left_start, left_end, height):
                yield slice(start, min(start + height, left_end)), slice(
                    right_start, right_end
                )

    def values(self, name: str) -> np.ndarray:
        """Return a column of either side as a NumPy array. List columns are flattened."""
        if name not in self._values:
            table = self.left if name in self.left.column_names else self.right
            column = table[name].combine_chunks()
            column = column.flatten() if pa.types.is_list(column.type) else column
            self._values[name] = column.to_numpy(zero_copy_only=False)
        return self._values[name]

    def columns(self, left_idx, right_idx) -> ColumnGetter:
        """Return a getter that looks up :meth:`values` at the given indices."""
        left_cols = self.left.column_names
        return lambda name: self.values(name)[
            left_idx if name in left_cols else right_idx
        ]

    def later(self) -> np.ndarray:
        """Return a mask of the left terms that come after the end of their row's prefix path."""
        rows = _parent_indices(self.left["left_terms"])
        return (
            np.arange(len(rows)) - rows.searchsorted(rows)
            >= self.values("left_at")[rows]
        )

    def passed_over(self) -> np.ndarray:
        """Return a mask of the left terms that their row's prefix path has skipped."""
        paths = self.values("path").reshape(len(self.left), -1)[
            _parent_indices(self.left["left_terms"])
        ]
        return ~self.later() & (paths != self.values("left_terms")[:, None]).all(axis=1)


class SharedElements:
    """Computes per-pair sums over elements in both ``left_<list_name>`` and ``right_<list_name>``."""

    def __init__(self, tiles: Tiles, list_name: str):
        left = tiles.left[f"left_{list_name}"]
        right = tiles.right[f"right_{list_name}"]
        self._left_row = _parent_indices(left)
        self._right_row = _parent_indices(right)
        elements = pa.concat_arrays(
            [side.combine_chunks().flatten() for side in (left, right)]
        )
        tile_ids = np.concatenate(
            [tiles.left_tile[self._left_row], tiles.right_tile[self._right_row]]
        )
        keys = (
            tile_ids * len(elements) + elements.dictionary_encode().indices.to_numpy()
        )
        left_keys, right_keys = np.split(keys, [len(self._left_row)])
        # Each left element matches a contiguous range of the right elements sorted by key.
        self._by_key = right_keys.argsort()
        self._run = right_keys[self._by_key].searchsorted(left_keys, "left")
        self._run_length = (
            right_keys[self._by_key].searchsorted(left_keys, "right") - self._run
        )

    def total(
        self, left_rows: slice, right_rows: slice, value_fn: Callable
    ) -> np.ndarray:
        """Return a block's matrix of ``value_fn(left_idx, right_idx)`` summed over matches."""
        return self._add_up(self._elements(left_rows), left_rows, right_rows, value_fn)

    def dot(
        self, left_rows: slice, right_rows: slice, left=None, right=None
    ) -> np.ndarray:
        """Compute dot products of element weights (1 by default), faster than :meth:`total`."""
        left = np.broadcast_to(1.0, self._left_row.shape) if left is None else left
        right = np.broadcast_to(1.0, self._right_row.shape) if right is None else right
        elements = self._elements(left_rows)
        height = left_rows.stop - left_rows.start
        width = right_rows.stop - right_rows.start
        if self._run_length[elements].sum() < _SMALL_MATCH_COUNT:
            return self._add_up(
                elements, left_rows, right_rows, lambda i, j: left[i] * right[j]
            )
        _, first_idx, inverse, counts = np.unique(
            self._run[elements],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        is_dense = (counts - 1) * self._run_length[
            elements[first_idx]
        ] > _DENSITY_THRESHOLD * height * width
        dense_elements = elements[is_dense[inverse]]
        sparse_elements = elements[~is_dense[inverse]]
        sums = self._add_up(
            sparse_elements, left_rows, right_rows, lambda i, j: left[i] * right[j]
        )
        if num_dense := is_dense.sum():
            left_matrix = np.zeros((height, num_dense))
            right_matrix = np.zeros((num_dense, width))
            columns = (is_dense.cumsum() - 1)[inverse[is_dense[inverse]]]
            left_matrix[self._left_row[dense_elements] - left_rows.start, columns] = (
                left[dense_elements]
            )
            lengths, matched = self._matches(elements[first_idx[is_dense]])
            cells = (
                np.arange(num_dense).repeat(lengths),
                self._right_row[matched] - right_rows.start,
            )
            right_matrix[cells] = right[matched]
            sums += left_matrix @ right_matrix
        return sums

    def _elements(self, left_rows: slice) -> np.ndarray:
        start, end = self._left_row.searchsorted([left_rows.start, left_rows.stop])
        return start + np.flatnonzero(self._run_length[start:end])

    def _matches(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_length[elements]
        offsets = self._run[elements] - (lengths.cumsum() - lengths)
        return lengths, self._by_key[np.arange(lengths.sum()) + offsets.repeat(lengths)]

    def _add_up(
        self,
        elements: np.ndarray,
        left_rows: slice,
        right_rows: slice,
        value_fn: Callable,
    ):
        height = left_rows.stop - left_rows.start
        width = right_rows.stop - right_rows.start
        lengths, matched = self._matches(elements)
        row_starts = (
            self._left_row[elements] - left_rows.start
        ) * width - right_rows.start
        cells = row_starts.repeat(lengths) + self._right_row[matched]
        sums = np.bincount(
            cells, value_fn(elements.repeat(lengths), matched), height * width
        )
        return sums.astype(float, copy=False).reshape(height, width)


def top_k_per_row(
    scores: np.ndarray, k: int | None, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores, breaking ties by first column.

    NaN scores are ignored. Among adjacent columns with equal ``groups``, only the best counts.
    """
    if k is None or scores.shape[1] <= k:
        return np.nonzero(~np.isnan(scores))
    group_starts = np.arange(scores.shape[1])
    if groups is not None:
        group_starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    # The k-th largest of a few chunk maxima is a threshold that prunes most cells.
    chunk_starts = group_starts[:: max(1, len(group_starts) // (4 * k))]
    chunk_maxima = np.sort(
        np.fmax(np.fmax.reduceat(scores, chunk_starts, axis=1), -np.inf), axis=1
    )
    candidates = np.flatnonzero(scores >= chunk_maxima[:, -k:][:, :1])
    rows, columns = np.divmod(candidates, scores.shape[1])
    order = np.lexsort((-scores[rows, columns], rows))
    if groups is not None:
        dedup_keys = (
            rows * len(group_starts) + group_starts.searchsorted(columns, "right")
        )[order]
        order = order[np.sort(np.unique(dedup_keys, return_index=True)[1])]
    ranks = np.arange(len(order)) - rows[order].searchsorted(rows[order])
    return rows[order[ranks < k]], columns[order[ranks < k]]


def concat_in_batches(chunks: Iterator[tuple]) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of short arrays into larger batches of bounded length."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= ROWS_PER_OUTPUT_BATCH:
            yield [np.concatenate(arrays) for arrays in zip(*buffer)]
            buffer, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(arrays) for arrays in zip(*buffer)]


def _parent_indices(list_column: pa.ChunkedArray) -> np.ndarray:
    """Return the row index of each element in a list column."""
    return list_column.combine_chunks().value_parent_indices().to_numpy()
