"""Lattice for a long segment that cannot be split because a piece spans every position.

Examples are a line of dashes or a repeated letter. The segment is processed window by window, so
only one window's edges are in memory. The forward recursion is linear in the log semiring, so each
window is further split into vectorised lanes. Each lane computes a small transfer matrix from the
nodes preceding it to its final nodes, and chaining these gives every lane its initial state.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

# Finite substitute for log(0), so that subtraction does not produce NaN.
_LOG_ZERO = -1e30


class Window(NamedTuple):
    """Piece matches overlapping the byte range from ``low`` to ``high``; may include others."""

    low: int
    high: int
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def cuts(self) -> np.ndarray:
        """Return the positions from ``low`` to ``high`` inclusive that no piece spans."""
        n_positions = self.high - self.low + 1
        start_counts, end_counts = (
            np.bincount(
                np.clip(positions - self.low, 0, n_positions), minlength=n_positions + 1
            )
            for positions in (self.starts + 1, self.ends)
        )
        return self.low + np.flatnonzero(
            np.cumsum(start_counts - end_counts)[:n_positions] == 0
        )

    def mirrored(self, length: int) -> Window:
        """Return the equivalent window in the reversed text of the given ``length``."""
        positions = self.high, self.low, self.ends, self.starts
        return Window(*(length - position for position in positions), self.pieces)


class LongSegment:
    """A segment whose windows begin at ``window_starts`` and are built lazily by ``window_at``."""

    def __init__(
        self,
        window_starts: range,
        window_at: Callable[[int], Window],
        scores: np.ndarray,
    ):
        self.cuts = np.array([0, window_starts.stop])
        self._length = window_starts.stop
        self._lows = window_starts
        self._window_at, self._scores = window_at, scores

    def log_probabilities(self) -> np.ndarray:
        return self._sweep(map(self._window_at, self._lows))[-1:]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        alpha = self._sweep(map(self._window_at, self._lows))
        reversed_windows = (
            self._window_at(low).mirrored(self._length) for low in reversed(self._lows)
        )
        beta = self._sweep(reversed_windows)[::-1]
        counts = np.zeros(len(self._scores))
        for low, high, starts, ends, pieces in map(self._window_at, self._lows):
            posteriors = np.exp(
                alpha[starts] + self._scores[pieces] + beta[ends] - alpha[-1]
            )
            counts += np.bincount(
                pieces, posteriors * ((low < ends) & (ends <= high)), len(counts)
            )
        return counts * frequencies

    def _sweep(self, windows: Iterable[Window]) -> np.ndarray:
        """Return each position's log-probability, marginalised over all paths that reach it."""
        log_probs = np.zeros(self._length + 1)
        for low, high, *edges in windows:
            starts, ends, pieces = np.compress(
                (low < edges[1]) & (edges[1] <= high), edges, axis=1
            )
            width = int((ends - starts).max())
            band = np.full((high - low, width), _LOG_ZERO)
            band[ends - low - 1, width - (ends - starts)] = self._scores[pieces]
            # Clipping negative indices is safe because no piece starts before the text.
            state = log_probs.take(np.arange(low + 1 - width, low + 1), mode="clip")
            log_probs[low + 1 : high + 1] = (
                _forward_in_lanes(band, state - log_probs[low]) + log_probs[low]
            )
        return log_probs


def _forward_in_lanes(band: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Compute forward log-probabilities, given those of the preceding nodes in ``state``.

    Each row of ``band`` holds the scores of the edges into one node from the nodes just before it.
    """
    n_nodes, width = band.shape
    n_lanes = math.isqrt(n_nodes - 1) + 1
    padded = np.pad(band, [(0, n_lanes * n_lanes - n_nodes), (0, 0)])
    lanes = np.ascontiguousarray(
        padded.reshape(n_lanes, n_lanes, width).transpose(1, 2, 0)
    )
    log_identity = np.where(np.eye(width, dtype=bool), 0, _LOG_ZERO)[:, :, None]
    transfer_matrices = _forward_recursion(lanes, log_identity)[-width:]
    initial_states = np.empty((width, 1, n_lanes))
    for lane in range(n_lanes):
        initial_states[:, 0, lane] = state
        state = _log_sum_exp(transfer_matrices[:, :, lane].T + state[:, None])
    return _forward_recursion(lanes, initial_states)[width:, 0].T.ravel()[:n_nodes]


def _forward_recursion(lanes: np.ndarray, initial_states: np.ndarray) -> np.ndarray:
    """Return forward log-probabilities by (node, state, lane), including ``initial_states``."""
    n_steps, width, n_lanes = lanes.shape
    log_probs = np.empty((width + n_steps, initial_states.shape[1], n_lanes))
    log_probs[:width] = initial_states
    for step, scores in enumerate(lanes):
        log_probs[step + width] = _log_sum_exp(
            log_probs[step : step + width] + scores[:, None]
        )
    return log_probs


def _log_sum_exp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    # Clamp at -60: smaller terms are below double precision and would hit the slow underflow path.
    return max_term + np.log(np.exp(np.maximum(terms - max_term, -60)).sum(axis=0))
