"""NumPy helpers for ragged arrays, stored as a flat values array and segment offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sum(
    segment_ids: np.ndarray, matrix: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` by segment id."""
    return np.stack(
        [np.bincount(segment_ids, column, num_segments) for column in matrix.T],
        axis=1,
        dtype=float,
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets using its high bits."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def struct_lists(segment_ids: np.ndarray, num_segments: int, **fields) -> pa.Array:
    """Build an Arrow array with one list of structs per segment. ``segment_ids`` must be sorted."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = counts_to_offsets(
        np.bincount(segment_ids, minlength=num_segments)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, records)
