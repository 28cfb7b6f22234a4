"""Batched forward-backward algorithm for a linear-chain conditional random field."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanloom.llm.batches import lengths_to_offsets

# Lower bound on log potentials, to avoid float32 underflow.
_MIN_LOG_POTENTIAL = -25.0


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the scores, scaling each row so that its maximum is 1."""
    shifted_scores = scores - scores.max(axis=1, keepdims=True)
    return np.exp(np.maximum(shifted_scores, _MIN_LOG_POTENTIAL), dtype=np.float32)


@dataclass(frozen=True)
class Messages:
    """Scaled forward and backward messages per position. Both include that position's potential."""

    forward: np.ndarray
    backward: np.ndarray
    potential: np.ndarray
    passage: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return each label's marginal probability at each position, given the whole sequence."""
        joint = self.forward / self.potential
        joint *= self.backward
        joint /= joint @ np.ones((joint.shape[1], 1), np.float32)
        return joint

    def expected_transitions(self, positions: np.ndarray) -> np.ndarray:
        """Return expected counts per label pair, summed over the transitions into ``positions``."""
        alpha = self.forward[positions - 1]
        beta = self.backward[positions]
        normalizers = ((alpha @ self.passage) * beta).sum(axis=1, keepdims=True)
        return (alpha / normalizers).T @ beta * self.passage


def forward_backward(
    potential: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Messages:
    """Run forward-backward over the sequences concatenated in ``potential``, one row per position.

    Positions are packed by time step, longest sequences first, so that a single matrix
    multiplication advances all active sequences.
    """
    transition_potentials = np.exp(transitions - transitions.max(), dtype=np.float32)
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(active_counts)
    seq_offsets = lengths_to_offsets(lengths)
    seq_ranks = np.repeat(np.argsort(np.argsort(-lengths, kind="stable")), lengths)
    positions = np.arange(len(potential))
    ones = np.ones((len(transition_potentials), 1), np.float32)

    def pass_messages(time_steps: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        packed_indices = step_offsets[time_steps] + seq_ranks
        source_indices = np.empty_like(packed_indices)
        source_indices[packed_indices] = positions
        messages = potential.take(source_indices, axis=0)
        previous = None
        for start, end in zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()):
            current = messages[start:end]
            if previous is not None:
                current *= previous[: end - start].dot(matrix)
            current /= current.dot(ones)
            previous = current
        return messages.take(packed_indices, axis=0)

    forward = pass_messages(
        positions - np.repeat(seq_offsets[:-1], lengths), transition_potentials
    )
    backward = pass_messages(
        np.repeat(seq_offsets[1:] - 1, lengths) - positions,
        transition_potentials.T.copy(),
    )
    return Messages(forward, backward, potential, transition_potentials)
