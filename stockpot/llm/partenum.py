"""PartEnum signatures: sets that meet a similarity threshold always share at least one signature.

Two sets of similar size and high Jaccard similarity have a small Hamming distance. The shingle
domain is hashed into partitions, each split into three parts. A signature hashes a set's shingles
in two of a partition's three parts, for every pair of parts. Changing all three signatures of a
partition takes two differences, so with enough partitions at least one signature matches (Arasu,
Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

The number of partitions depends on the size band. A pair is matched in the band of its larger set,
so a set near its band's upper bound also emits signatures for the next band.

Two optimizations reduce false positives without losing recall:

* Empty signatures are dropped, and a set uses only as many partitions as its own size requires.
* Extra partitions add redundancy. Similar sets share more than ``slack`` signatures, so each set
  can later prune that many of its most frequent ones, which come from boilerplate.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np

from stockpot.llm.arrays import (
    hash_to_bucket,
    splitmix64,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from stockpot.llm.shingles import ShingleSets

_PARTS = 3
_SUBSETS = list(combinations(range(_PARTS), _PARTS - 1))

# A band's slack is this fraction of its maximum Hamming distance, plus a fixed minimum.
_SLACK_SHARE = 0.25
_LEAST_SLACK = 12


class Signatures(NamedTuple):
    """Parallel arrays of signature hash, set index, and the set's slack in that band."""

    values: np.ndarray
    owners: np.ndarray
    slacks: np.ndarray


def signatures(sets: ShingleSets, percent: int) -> Signatures:
    """Generate signatures for each non-empty set at a Jaccard threshold of ``percent``."""
    upper_bounds = _band_upper_bounds(percent)
    set_ids, bands, max_distances = _band_entries(sets.sizes, upper_bounds, percent)
    band_distances = _max_hamming_distance(2 * upper_bounds[bands], percent)
    slacks = (_SLACK_SHARE * band_distances).astype(np.int64) + _LEAST_SLACK
    offsets = counts_to_offsets((band_distances + slacks) // 2 + 1)
    entry_ids = offsets_to_segment_ids(offsets)
    part_hashes = _part_hashes(sets, set_ids, offsets)

    # One difference can change all non-empty signatures of a partition with one non-empty part.
    cum_tolerance = counts_to_offsets(
        np.minimum(np.count_nonzero(part_hashes, axis=1), 2)
    )
    preceding_tolerance = cum_tolerance[:-1] - cum_tolerance[offsets[:-1]][entry_ids]
    selected = np.flatnonzero(
        preceding_tolerance <= (max_distances + slacks)[entry_ids]
    )
    entry_ids, part_hashes = entry_ids[selected], part_hashes[selected]
    seeds = splitmix64(bands)[entry_ids] + (
        _PARTS * (selected - offsets[entry_ids])
    ).astype(np.uint64)

    # Rarely, a set's shingles hash into too few parts. Such sets share a per-band fallback signature.
    available_slack = np.diff(cum_tolerance[offsets]) - max_distances - 1
    fallback_entries = np.flatnonzero(available_slack < 0)
    values = [splitmix64(bands[fallback_entries])]
    entries = [fallback_entries]
    for subset_idx, subset in enumerate(_SUBSETS):
        subset_hashes = sum(part_hashes[:, part] for part in subset)
        non_empty = subset_hashes != 0
        values.append(
            (splitmix64(seeds + np.uint64(subset_idx)) + subset_hashes)[non_empty]
        )
        entries.append(entry_ids[non_empty])
    entries = np.concatenate(entries)
    return Signatures(
        np.concatenate(values),
        set_ids[entries],
        np.clip(available_slack, 0, slacks)[entries],
    )


def expected_signatures(num_sets: int, num_shingles: int, percent: int) -> float:
    """Estimate the signature count from the number of sets and their total number of shingles."""
    total_distance = num_shingles * (100 - percent) / percent
    return 2 * ((1 + _SLACK_SHARE) * total_distance + _LEAST_SLACK * num_sets)


def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return each band's maximum set size, spaced so that a third of the sets use two bands."""
    growth = max((100 / percent) ** 3, 1.25)
    upper_bounds = [16]
    while upper_bounds[-1] < 1 << 31:
        upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
    return np.array(upper_bounds)


def _max_hamming_distance(size_sums: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance of two similar sets, given the sum of their sizes."""
    return size_sums * (100 - percent) // (100 + percent)


def _band_entries(
    sizes: np.ndarray, upper_bounds: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the set index, band index and maximum Hamming distance of each (set, band) entry."""
    max_match_sizes = sizes * 100 // percent
    own_bands = np.searchsorted(upper_bounds, sizes)
    max_bands = np.searchsorted(upper_bounds, max_match_sizes)
    non_empty_ids = np.flatnonzero(sizes)
    cross_band_ids = np.flatnonzero(max_bands > own_bands)
    set_ids = np.concatenate((non_empty_ids, cross_band_ids))
    bands = np.concatenate((own_bands[non_empty_ids], max_bands[cross_band_ids]))
    match_sizes = np.minimum(max_match_sizes[set_ids], upper_bounds[bands])
    return set_ids, bands, _max_hamming_distance(sizes[set_ids] + match_sizes, percent)


def _part_hashes(
    sets: ShingleSets, set_ids: np.ndarray, partition_offsets: np.ndarray
) -> np.ndarray:
    """Return one row per entry and partition with the hash of each part, or 0 for an empty part."""
    sizes = sets.sizes[set_ids]
    shingles = sets.shingles[concat_ranges(sets.offsets[set_ids], sizes)]
    # Parts are equal-width hash ranges, so the sorted shingles are already grouped by part.
    part_ids = (
        hash_to_bucket(shingles, 30)
        * np.repeat(_PARTS * np.diff(partition_offsets), sizes)
        >> 30
    )
    part_ids += np.repeat(_PARTS * partition_offsets[:-1], sizes)
    part_starts = np.flatnonzero(run_starts(part_ids))
    hashes = np.zeros(_PARTS * partition_offsets[-1], np.uint64)
    hashes[part_ids[part_starts]] = np.add.reduceat(splitmix64(shingles), part_starts)
    return hashes.reshape(-1, _PARTS)
