"""Forward-backward inference in a linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

import numpy as np

_LANE_STEPS = 128
_TOLERANCE = 1e-10


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from its sequence's earlier positions, up to a scale factor.

    Positions are split into fixed-length lanes that run in lockstep, so one very long sequence is as fast as many short
    ones. Each lane is initialized with the preceding lane's final message from the previous iteration, until these
    boundary messages converge. This usually takes two iterations, since the initial message's influence decays quickly.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _LANE_STEPS
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    potentials = np.ascontiguousarray(
        potentials.reshape(n_labels, -1, _LANE_STEPS).transpose(2, 0, 1)
    )
    start_mask = np.ascontiguousarray(
        np.pad(start_mask, (0, padding)).reshape(-1, _LANE_STEPS).T
    )
    messages = np.empty_like(potentials)
    boundary_messages = np.ones_like(potentials[0])
    while True:
        message = boundary_messages
        for step in range(_LANE_STEPS):
            messages[step] = np.where(start_mask[step], 1, message)
            belief = messages[step] * potentials[step]
            message = transitions.T @ (belief / belief.sum(axis=0))
        next_boundary_messages = np.column_stack(
            [boundary_messages[:, :1], message[:, :-1]]
        )
        if np.allclose(
            next_boundary_messages,
            boundary_messages,
            rtol=_TOLERANCE,
            atol=0,
            equal_nan=True,
        ):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
        boundary_messages = next_boundary_messages


class Posterior:
    """Posterior label distribution given `scores[label, position]` and `transition_scores[label, next label]`.

    `start_mask` marks the first position of each sequence. `marginals` has the same shape as `scores`.
    """

    def __init__(
        self, scores: np.ndarray, transition_scores: np.ndarray, start_mask: np.ndarray
    ):
        self._opens = start_mask
        self._transitions = np.exp(transition_scores - transition_scores.max())
        self._potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64)
        self._forward = (
            _compute_forward_messages(self._potentials, self._transitions, start_mask)
            * self._potentials
        )
        end_mask = np.roll(start_mask, -1)
        self._backward = _compute_forward_messages(
            self._potentials[:, ::-1], self._transitions.T, end_mask[::-1]
        )[:, ::-1]
        self.marginals = self._forward * self._backward
        self.marginals /= self.marginals.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each (label, next label) pair."""
        next_positions = np.flatnonzero(~self._opens)
        forward = self._forward[:, next_positions - 1]
        backward = (self._potentials * self._backward)[:, next_positions]
        normalizers = (forward * (self._transitions @ backward)).sum(axis=0)
        return self._transitions * ((forward / normalizers) @ backward.T)
