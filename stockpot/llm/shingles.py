"""Word shingle sets and exact pairwise Jaccard similarity within a bounded batch."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from stockpot.llm.arrays import (
    splitmix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from stockpot.llm.words import WHITESPACE_LOWER_TABLE, TokenizedTexts, hash_words

# Shingles in more sets than this are counted by matrix multiplication, the rest pairwise.
_RARE_SHINGLE_SETS = 16
_MATRIX_COLUMNS = 1024

_ROLLING_FACTOR = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class ShingleSets:
    """Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``: distinct 64-bit hashes, ascending."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's ``width``-word shingles. A shorter non-empty text yields one shingle."""
        words = TokenizedTexts.split(texts, WHITESPACE_LOWER_TABLE)
        # Zero-pad short texts to the shingle width.
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = counts_to_offsets(padded_lengths)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = hash_words(words.vocabulary)[
            words.ids
        ]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _ROLLING_FACTOR + padded[shift : shift + starts[-1]]
            )

        counts = np.maximum(padded_lengths - width + 1, 0)
        shingles = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        distinct = run_starts(shingles, offsets_to_segment_ids(offsets))
        return cls(shingles[distinct], counts_to_offsets(distinct)[offsets])

    @classmethod
    def from_bytes(cls, serialized: list[bytes]) -> ShingleSets:
        """Deserialize the output of :meth:`to_bytes`."""
        sizes = [len(shingles) // 8 for shingles in serialized]
        return cls(
            np.frombuffer(b"".join(serialized), np.uint64), counts_to_offsets(sizes)
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize each set to a binary value that Spark can store and shuffle."""
        return [
            self.shingles[a:b].tobytes() for a, b in pairwise(self.offsets.tolist())
        ]

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit content hash identifying each set."""
        return list(map(xxhash.xxh3_128_digest, self.to_bytes()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def similar_pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pairs ``a < b`` with Jaccard similarity of at least ``percent``, and their scores."""
        intersections = self._intersections()
        sizes = self.sizes
        a, b = np.nonzero(np.triu(intersections >= -(-percent * sizes // 100), 1))
        overlap = intersections[a, b].astype(np.int64)
        union = sizes[a] + sizes[b] - overlap
        is_similar = 100 * overlap >= percent * union
        return a[is_similar], b[is_similar], overlap[is_similar] / union[is_similar]

    def _intersections(self) -> np.ndarray:
        """Return a matrix of intersection sizes, where entry ``[a, b]`` is valid for ``a < b``."""
        num_sets = len(self.sizes)
        order = np.argsort(self.shingles, kind="stable")
        set_ids = offsets_to_segment_ids(self.offsets)[order]
        shingle_ids = np.cumsum(run_starts(self.shingles[order]))
        is_frequent = np.bincount(shingle_ids)[shingle_ids] > _RARE_SHINGLE_SETS
        intersections = np.zeros((num_sets, num_sets), np.int32)

        padded_ids = np.append(shingle_ids, 0)
        left = np.flatnonzero(~is_frequent)
        for gap in count(1):
            left = left[padded_ids[left + gap] == padded_ids[left]]
            if not len(left):
                break
            np.add.at(
                intersections.reshape(-1),
                set_ids[left] * num_sets + set_ids[left + gap],
                np.int32(1),
            )

        rows = set_ids[is_frequent]
        columns = np.cumsum(run_starts(shingle_ids[is_frequent])) - 1
        for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
            block = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            incidence = np.zeros((num_sets, columns[block][-1] - start + 1), np.float32)
            incidence[rows[block], columns[block] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int32)
        return intersections
