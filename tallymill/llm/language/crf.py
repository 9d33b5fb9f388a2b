"""Batched inference for a linear-chain conditional random field (CRF) over variable-length sequences."""

import numpy as np

from tallymill.llm.batches import expand_ranges, lengths_to_offsets


def _build_time_major_layout(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Build a packed layout ordered by time step, then by descending sequence length.

    Returns each element's packed index, and a (predecessors, current) pair of slices for each step after the first.
    """
    steps = expand_ranges(0, lengths)
    offsets = lengths_to_offsets(np.bincount(steps))
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    boundaries = offsets.tolist()
    triples = zip(boundaries, boundaries[1:], boundaries[2:])
    step_slices = [
        (slice(prev, prev + stop - start), slice(start, stop))
        for prev, start, stop in triples
    ]
    return offsets[steps] + ranks.repeat(lengths), step_slices


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's marginal label probabilities and the expected transition count for each label pair.

    ``emissions`` has one row of scores per element of the concatenated sequences with the given ``lengths``.
    ``transitions[a, b]`` is the score of label ``b`` following ``a``. Each step is rescaled to prevent underflow.
    """
    packed_indices, step_slices = _build_time_major_layout(lengths)
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1), emissions.dtype)
    potentials = np.empty_like(emissions)
    potentials[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    forward = potentials / (potentials @ ones)
    backward = np.ones_like(potentials)
    for prev, curr in step_slices:
        unnormalized = (forward[prev] @ exp_transitions) * potentials[curr]
        scale = unnormalized @ ones
        forward[curr] = unnormalized / scale
        potentials[curr] /= scale
    expected = np.zeros_like(exp_transitions)
    for prev, curr in reversed(step_slices):
        weighted_backward = potentials[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += forward[prev].T @ weighted_backward
    return (forward * backward).take(packed_indices, axis=0), expected * exp_transitions
