"""Suffix arrays over word ids, with batched pattern search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stockpot.llm.arrays import run_starts


@dataclass(frozen=True)
class SuffixArray:
    """``order`` holds the start positions of the suffixes of ``symbols``, sorted lexicographically."""

    symbols: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the suffix array. ``symbols`` must be non-negative and end in a unique sentinel.

        Each round doubles the prefix length and sorts only the suffixes that are still tied
        (Larsson and Sadakane, "Faster suffix sorting", 2007).
        """
        num_symbols = len(symbols)
        base = max(num_symbols, int(symbols.max(initial=0))) + 1
        ranks = symbols.astype(np.int64)
        order = np.arange(num_symbols)
        tied = np.arange(num_symbols)
        prefix_length = 1
        while len(tied):
            suffixes = order[tied]
            keys = ranks[suffixes] * base + ranks.take(
                suffixes + prefix_length, mode="clip"
            )
            key_order = np.argsort(keys)
            order[tied] = suffixes = suffixes[key_order]
            is_group_start = run_starts(keys[key_order])
            ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            prefix_length *= 2
        return cls(symbols, order)

    def find(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``order`` that matches each ``patterns[start:start + length]``.

        The search is vectorized across patterns, with two binary searches per symbol.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[below]] = mid[below] + 1
            high[active[~below]] = mid[~below]
        return low
