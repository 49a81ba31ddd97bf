"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

Sequences are concatenated and split into equal-sized blocks. A vectorized pass computes every
block's transfer matrix, the matrices are chained, and a second pass computes the messages within
each block. The number of array operations therefore grows with the square root of the total
length, regardless of how the sequence lengths vary.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

# Floor on log potentials, so that no label has zero probability and messages cannot vanish.
_LEAST_LOG_POTENTIAL = -60.0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected count of each transition.

    `scores[label, position]` and `transitions[label, next label]` are log potentials, and
    `is_start` marks the first position of each sequence.
    """
    if not len(is_start):
        return scores, np.zeros_like(transitions)
    emissions = np.exp(
        np.maximum(scores - scores.max(axis=0), _LEAST_LOG_POTENTIAL), dtype=float
    )
    transition_weights = np.exp(transitions - transitions.max())
    forward = (
        _forward_messages(emissions, transition_weights, np.roll(is_start, -1))
        * emissions
    )
    backward = _forward_messages(
        emissions[:, ::-1], transition_weights.T, is_start[::-1]
    )[:, ::-1]
    marginals = forward * backward

    left = forward[:, :-1]
    right = (emissions * backward)[:, 1:]
    edge_scale = ~is_start[1:] / (left * (transition_weights @ right)).sum(axis=0)
    return marginals / marginals.sum(axis=0), transition_weights * (
        (left * edge_scale) @ right.T
    )


def _forward_messages(
    emissions: np.ndarray, transition_weights: np.ndarray, is_end: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scaling factor."""
    n_labels, length = emissions.shape
    block_size = isqrt(length // 4) + 1
    n_blocks = -(-length // block_size)
    padding = n_blocks * block_size - length
    emissions = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1)
    emissions = (
        emissions.reshape(n_labels, n_blocks, block_size).transpose(2, 0, 1).copy()
    )
    end_indices = [
        np.flatnonzero(mask)
        for mask in np.pad(is_end, (0, padding)).reshape(n_blocks, block_size).T
    ]

    def propagate(messages: np.ndarray, step: int) -> np.ndarray:
        weighted = messages * emissions[step]
        outgoing = transition_weights.T @ weighted
        outgoing[:, :, end_indices[step]] = weighted[:, :, end_indices[step]].sum(
            axis=1, keepdims=True
        )
        return outgoing / outgoing.sum(axis=(0, 1))

    transfer = np.repeat(np.eye(n_labels)[:, :, None], n_blocks, axis=2)
    for step in range(block_size):
        transfer = propagate(transfer, step)

    result = np.empty((block_size, 1, n_labels, n_blocks))
    message = np.ones(n_labels)
    for block in range(n_blocks):
        result[0, 0, :, block] = message
        message = message @ transfer[:, :, block]
        message /= message.sum()
    for step in range(1, block_size):
        result[step] = propagate(result[step - 1], step - 1)
    return result[:, 0].transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
