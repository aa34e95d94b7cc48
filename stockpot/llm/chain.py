"""Vectorized forward-backward algorithm for batches of variable-length linear chains.

Sequences are concatenated and split into equal-length blocks that are processed in parallel. A
first pass computes each block's transfer matrix, which is then used to propagate messages across
block boundaries. The result is exact, and one very long sequence costs no more than many short ones
of the same total length.
"""

from __future__ import annotations

import math

import numpy as np


def forward_backward(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts.

    ``potentials`` holds a positive weight per position and label, and ``transitions`` one per pair
    of consecutive labels. ``is_start`` marks the first position of each sequence.
    """
    alpha = potentials * _forward_messages(potentials, is_start, transitions)
    is_end = np.roll(is_start, -1)
    beta = _forward_messages(potentials[::-1], is_end[::-1], transitions.T)[::-1]
    ones = np.ones(len(transitions))
    marginals = alpha * beta
    marginals /= (marginals @ ones)[:, None]

    left, right = alpha[:-1], (potentials * beta)[1:]
    weights = ~is_start[1:] / (((left @ transitions) * right) @ ones)
    return marginals, transitions * ((left.T * weights) @ right)


def _forward_messages(
    potentials: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the incoming forward message at each position, excluding its own potential."""
    num_positions, num_labels = potentials.shape
    block_size = math.isqrt(num_positions) + 1
    num_blocks = -(-num_positions // block_size)
    padding = num_blocks * block_size - num_positions
    weights = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    weights = np.ascontiguousarray(
        weights.reshape(num_blocks, block_size, num_labels).transpose(1, 2, 0)
    )
    start_mask = np.pad(is_start, (0, padding)).reshape(num_blocks, block_size).T

    def propagate(message: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
        """Propagate a message, indexed by label, initial state and block, through every block."""
        for step in range(block_size):
            reset_blocks = np.flatnonzero(start_mask[step])
            message[:, :, reset_blocks] = message[:, :, reset_blocks].sum(axis=0)
            if out is not None:
                out[:, step] = message[:, 0].T
            message *= (weights[step] / message.sum(axis=(0, 1)))[:, None]
            message = (transitions.T @ message.reshape(num_labels, -1)).reshape(
                message.shape
            )
        return message

    transfer_matrices = propagate(
        np.repeat(np.eye(num_labels)[:, :, None], num_blocks, axis=2)
    )
    incoming = np.ones((num_labels, 1, num_blocks))
    for block in range(1, num_blocks):
        message = transfer_matrices[:, :, block - 1] @ incoming[:, 0, block - 1]
        incoming[:, 0, block] = message / message.sum()
    messages = np.empty((num_blocks, block_size, num_labels))
    propagate(incoming, messages)
    return messages.reshape(-1, num_labels)[:num_positions]
