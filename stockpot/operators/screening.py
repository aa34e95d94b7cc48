"""NumPy kernel for a top-k dot-product search over two bands that Spark has paired.

Terms are processed rarest first, and each left row's k-th best overlap so far is its threshold. A
row skips the terms from which it cannot reach the threshold. For the other terms, candidate pairs
are screened with quantized products (rounded up), and only the few that pass are scored exactly.

From a frequent term on, many rows have the same terms and weights: the same *suffix*. Left rows
that share a suffix are screened together, and among right rows that do, only the first k can rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockpot.operators.tiles import concat_in_batches

# A term with at most this many candidate pairs is not worth screening.
FEW_PAIRS = 1024

# Cells per chunk, sized to fit in the CPU cache.
CELLS_AT_ONCE = 262_144

# Maximum number of cells in a lookup table of quantized products.
TABLE_CELLS = 8_000_000

# Maximum suffix length to compare, since longer suffixes are rarely equal.
_TAIL_TERMS = 6

_RANKING = [("row", "ascending"), ("score", "descending"), ("partner", "ascending")]


class _FlattenedLists:
    """One side's list elements, filtered by ``mask`` and flattened in row order."""

    def __init__(self, table: pa.Table, side: str, terms: np.ndarray, mask: np.ndarray):
        weight_lists = table[f"{side}_weights"].combine_chunks()
        rows = weight_lists.value_parent_indices().to_numpy()
        self.rows, self.terms = rows[mask], terms[mask]
        self.weights = weight_lists.flatten().to_numpy()[mask]
        self.sizes = np.bincount(self.rows, minlength=len(table))
        self.ends = self.sizes.cumsum()
        self.enters = np.ones(len(self.rows), bool)
        if f"{side}_entries" in table.column_names:
            positions = np.flatnonzero(mask) - rows.searchsorted(self.rows)
            self.enters = positions < table[f"{side}_entries"].to_numpy()[self.rows]

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _expand_segments(self.ends[rows], self.sizes[rows])

    def tails(self) -> tuple[np.ndarray, np.ndarray]:
        """For each element, return its suffix's first occurrence and count of prior occurrences."""
        first_idx = np.arange(len(self.rows))
        prior_counts = np.zeros(len(self.rows), np.int32)
        for length in range(1, _TAIL_TERMS + 1):
            suffix_idx = self.ends[self.sizes >= length] - length
            keys = [self.weights[suffix_idx], self.terms[suffix_idx]]
            if length > 1:
                keys.append(first_idx[suffix_idx + 1])
            order, positions = np.lexsort(keys), np.arange(len(suffix_idx))
            is_new_suffix = np.any(
                [np.diff(key[order], prepend=0) != 0 for key in keys], axis=0
            )
            suffix_idx = suffix_idx[order]
            starts = np.maximum.accumulate(positions * is_new_suffix)
            first_idx[suffix_idx], prior_counts[suffix_idx] = (
                suffix_idx[starts],
                positions - starts,
            )
        return first_idx, prior_counts


class TopKScreener:
    """Finds the top ``k`` right rows for each left row, breaking ties by lowest row index.

    An *entry* is an element of a left row, and a *posting* is an element of a right row. Both sides
    list their terms in the same order. A pair is assigned to its first shared entry.
    """

    def __init__(
        self,
        left: pa.Table,
        right: pa.Table,
        score: Callable,
        k: int,
        resolution: float,
    ):
        self._score = score
        self._k = k
        self._resolution = resolution
        term_cols = left["left_terms"], right["right_terms"]
        flat_terms = [column.combine_chunks().flatten() for column in term_cols]
        encoded = pa.concat_arrays(flat_terms).dictionary_encode()
        left_terms, right_terms = np.split(
            encoded.indices.to_numpy(), [len(flat_terms[0])]
        )
        self._left = _FlattenedLists(
            left, "left", left_terms, np.isin(left_terms, right_terms)
        )
        self._right = _FlattenedLists(
            right, "right", right_terms, np.isin(right_terms, left_terms)
        )
        self._term_count = len(encoded.dictionary)
        postings = np.flatnonzero(self._right.tails()[1] < k)
        self._postings = postings[self._right.terms[postings].argsort()]
        self._frequencies = np.bincount(
            self._right.terms[postings], minlength=self._term_count
        )
        self._tails = self._left.tails()[0]
        keys = self._left.rows * self._term_count + self._left.terms
        self._by_key = keys.argsort()
        self._keys = keys[self._by_key]
        self._set_bounds()
        self._bars = np.zeros(len(left), self._steps)
        if "left_need" in left.column_names:
            self._raise_bars(slice(None), left["left_need"].to_numpy() / self._unit)
        self._partners = np.zeros((len(left), k), int)
        self._overlaps = np.full((len(left), k), -np.inf)

    def best(self) -> tuple[np.ndarray, ...]:
        """Return the left indices, right indices, overlaps and scores of the top-k pairs."""
        terms = self._left.terms
        frequencies = self._frequencies
        ends = self._frequencies.cumsum()
        entries = np.flatnonzero(self._left.enters)
        left_counts = np.bincount(terms[entries], minlength=self._term_count)
        is_frequent = (left_counts * frequencies > FEW_PAIRS) & (frequencies > self._k)
        rare_entries = entries[~is_frequent[terms[entries]]]
        for chunk in _chunk_slices(frequencies[terms[rare_entries]]):
            candidates = self._hopeful(rare_entries[chunk])
            segment_ids, positions = _expand_segments(
                ends[terms[candidates]], frequencies[terms[candidates]]
            )
            candidates = candidates[segment_ids]
            right_rows = self._right.rows[self._postings[positions]]
            # Two long rows can share many rare terms, so deduplicate to score only at the first.
            pair_keys = (
                self._left.rows[candidates] * len(self._right.sizes) + right_rows
            )
            first_idx = np.unique(pair_keys, return_index=True)[1]
            self._settle(candidates[first_idx], right_rows[first_idx])
        entries = entries[terms[entries].argsort()]
        starts = left_counts.cumsum() - left_counts
        right_counts = np.bincount(self._right.terms, minlength=self._term_count)
        for term in np.flatnonzero(is_frequent)[right_counts[is_frequent].argsort()]:
            candidates = self._hopeful(
                entries[starts[term] : starts[term] + left_counts[term]]
            )
            postings = self._postings[ends[term] - frequencies[term] : ends[term]]
            for batch in (
                concat_in_batches(self._screen(candidates, postings))
                if len(candidates)
                else ()
            ):
                self._settle(*batch)
        is_filled = np.isfinite(self._overlaps)
        overlaps = self._overlaps[is_filled]
        return (
            is_filled.nonzero()[0],
            self._partners[is_filled],
            overlaps,
            self._score(overlaps),
        )

    def _set_bounds(self) -> None:
        """Choose a quantization step that avoids overflow, and compute each entry's upper bound."""
        left = self._left
        max_weights = np.zeros(self._term_count)
        np.maximum.at(max_weights, self._right.terms, self._right.weights)
        gains = left.weights * max_weights[left.terms]
        max_overlap = np.bincount(left.rows, gains).max(initial=1)
        max_length = left.sizes.max()
        # With an outlier row, 16 bits would leave typical terms only a few quantization steps each.
        has_outlier = max_length > 4096 or max_overlap * len(gains) > 4096 * gains.sum()
        self._steps = np.uint32 if has_outlier else np.uint16
        self._unit = max_overlap / (np.iinfo(self._steps).max - max_length - 1)
        steps = np.ceil(gains / self._unit).astype(int)
        cumulative_steps = steps.cumsum()
        self._reach = (
            cumulative_steps[left.ends[left.rows] - 1] - cumulative_steps + steps
        )
        # Encode each entry's (term, weight) as one integer code. Codes sort by term.
        weights = pa.array(left.weights).dictionary_encode()
        self._weights = weights.dictionary.to_numpy()
        self._kinds = (
            left.terms.astype(int) * len(self._weights) + weights.indices.to_numpy()
        )

    def _hopeful(self, entries: np.ndarray) -> np.ndarray:
        return entries[self._reach[entries] >= self._bars[self._left.rows[entries]]]

    def _raise_bars(self, rows: np.ndarray | slice, steps: np.ndarray) -> None:
        """Raise the thresholds to prune pairs that cannot tie the quantized overlap ``steps``."""
        self._bars[rows] = np.fmax(
            self._bars[rows], steps - self._resolution / self._unit - 1
        )

    def _screen(self, entries: np.ndarray, postings: np.ndarray) -> Iterator[tuple]:
        """Yield one term's candidate pairs whose quantized suffix sum reaches the threshold."""
        left, suffixes = self._left, self._tails
        entries = entries[
            np.lexsort((suffixes[entries], entries - left.ends[left.rows[entries]]))
        ]
        rows = left.rows[entries]
        is_new_suffix = np.diff(suffixes[entries], prepend=-1) != 0
        suffix_ids = is_new_suffix.cumsum() - 1
        ends = left.ends[rows[is_new_suffix]]
        lengths = ends - entries[is_new_suffix]
        codes, table_rows = np.unique(
            self._kinds[_expand_segments(ends, lengths)[1]], return_inverse=True
        )
        starts = lengths.cumsum() - lengths
        width = max(1, TABLE_CELLS // len(codes))
        for chunk in np.split(postings, range(width, len(postings), width)):
            table, right_rows = self._products(codes, chunk), self._right.rows[chunk]
            max_sums = [
                sums.max(axis=1)
                for _, sums in _sum_segments(table, table_rows, starts, lengths)
            ]
            active = np.flatnonzero(
                np.concatenate(max_sums)[suffix_ids] >= self._bars[rows]
            )
            for block, sums in _sum_segments(
                table,
                table_rows,
                starts[suffix_ids[active]],
                lengths[suffix_ids[active]],
            ):
                candidates = active[block]
                row, column = self._passing(
                    sums, rows[candidates], lengths[suffix_ids[candidates]]
                )
                yield entries[candidates[row]], right_rows[column]

    def _passing(
        self, sums: np.ndarray, rows: np.ndarray, lengths: np.ndarray
    ) -> tuple:
        """Return indices of the ``sums`` (of up to ``lengths`` terms) that reach the threshold."""
        mask = sums >= self._bars[rows, None]
        width = sums.shape[1]
        if np.count_nonzero(mask) > self._k * len(sums):
            # Rounding adds less than one step per term, so the top k chunk maxima give a lower bound.
            chunk_starts = np.arange(0, width, max(1, width // (4 * self._k)))
            chunk_maxima = np.sort(
                np.maximum.reduceat(sums, chunk_starts, axis=1).astype(int)
            )
            self._raise_bars(rows, chunk_maxima[:, -self._k] - lengths)
            mask = sums >= self._bars[rows, None]
        return np.divmod(np.flatnonzero(mask), width)

    def _products(self, codes: np.ndarray, postings: np.ndarray) -> np.ndarray:
        """Tabulate quantized products, rounded up, by (term, weight) code and posting suffix."""
        terms, weight_idx = np.divmod(codes, len(self._weights))
        row_ends = self._right.ends[self._right.rows[postings]]
        columns, elements = _expand_segments(row_ends, row_ends - postings)
        encoded = pa.array(self._right.terms[elements]).dictionary_encode()
        right_terms = encoded.dictionary.to_numpy()
        term_idx = encoded.indices.to_numpy()
        ends = terms.searchsorted(right_terms, "right")
        matched, table_rows = _expand_segments(
            ends[term_idx], (ends - terms.searchsorted(right_terms))[term_idx]
        )
        products = (
            self._weights[weight_idx][table_rows]
            * self._right.weights[elements[matched]]
        )
        table = np.zeros((len(codes), len(postings)), self._steps)
        table[table_rows, columns[matched]] = np.ceil(products / self._unit)
        return table

    def _settle(self, entries: np.ndarray, right_rows: np.ndarray) -> None:
        """Score pairs exactly and record those assigned to their entry that reach the threshold."""
        left, right = self._left, self._right
        for chunk in _chunk_slices(right.sizes[right_rows]):
            chunk_entries = entries[chunk]
            chunk_right_rows = right_rows[chunk]
            rows, (pair_ids, right_idx) = left.rows[chunk_entries], right.of(
                chunk_right_rows
            )
            keys = rows[pair_ids] * self._term_count + right.terms[right_idx]
            positions = self._keys.searchsorted(keys)
            shared = np.flatnonzero(self._keys.take(positions, mode="clip") == keys)
            pair_ids = pair_ids[shared]
            right_idx = right_idx[shared]
            left_idx = self._by_key[positions[shared]]
            overlaps = np.bincount(
                pair_ids, left.weights[left_idx] * right.weights[right_idx], len(rows)
            )
            mask = overlaps >= self._bars[rows] * self._unit
            mask[pair_ids[left_idx < chunk_entries[pair_ids]]] = False
            self._list(rows[mask], chunk_right_rows[mask], overlaps[mask])

    def _list(
        self, rows: np.ndarray, right_rows: np.ndarray, overlaps: np.ndarray
    ) -> None:
        updated_rows = np.unique(rows)
        rows = np.append(rows, updated_rows.repeat(self._k))
        right_rows = np.append(right_rows, self._partners[updated_rows])
        overlaps = np.append(overlaps, self._overlaps[updated_rows])
        pairs = pa.record_batch(
            {"row": rows, "score": self._score(overlaps), "partner": right_rows}
        )
        order = pc.sort_indices(pairs, _RANKING).to_numpy()
        top_idx = order[
            rows[order].searchsorted(updated_rows)[:, None] + np.arange(self._k)
        ]
        self._partners[updated_rows], self._overlaps[updated_rows] = (
            right_rows[top_idx],
            overlaps[top_idx],
        )
        self._raise_bars(updated_rows, self._overlaps[updated_rows, -1] / self._unit)


def _sum_segments(
    table: np.ndarray, table_rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Sum ``table`` over segments of ``table_rows``, in blocks. ``lengths`` must be descending."""
    height = max(1, CELLS_AT_ONCE // table.shape[1])
    for block in (
        slice(start, start + height) for start in range(0, len(starts), height)
    ):
        sums = table.take(table_rows[starts[block]], axis=0)
        active_counts = (-lengths[block]).searchsorted(
            -np.arange(1, lengths[block.start])
        )
        for offset, count in enumerate(active_counts.tolist(), start=1):
            sums[:count] += table.take(
                table_rows[starts[block][:count] + offset], axis=0
            )
        yield block, sums


def _expand_segments(
    ends: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ID and index of each position in the segments ``[end - length, end)``."""
    segment_ids = np.arange(len(lengths)).repeat(lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) + (ends - lengths.cumsum())[segment_ids],
    )


def _chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` each sum to about ``CELLS_AT_ONCE``."""
    chunk_ids = (sizes.cumsum() - sizes) // CELLS_AT_ONCE
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
