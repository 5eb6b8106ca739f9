"""Word probabilities under a unigram subword model, marginalised over all segmentations.

Each piece match is an edge in a lattice, and the forward algorithm sums over all paths in log space
(Kudo, "Subword Regularization", ACL 2018). Positions that no piece spans split the lattice into
independent segments whose probabilities multiply. The computation is vectorised over thousands of
segments, one byte per step. A segment longer than a window is handled by ``LongSegment``.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tickertone.llm.long_stretch import LongSegment, Window
from tickertone.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    unpack_lists,
)
from tickertone.llm.vocabularies import PIECE_FILE, piece_bytes, read_tokenizer

WINDOW_BYTES = 1 << 16


class PieceModel:
    """Unigram subword model: a text is a sequence of independent pieces followed by end-of-text.

    Every word is prefixed with a space. ``scores`` are natural logarithms. If missing, single bytes
    and end-of-text (the empty piece) get the minimum score, so every text has non-zero probability.
    Pieces with a non-leading space are dropped, and the rest are normalised to sum to probability 1.
    """

    def __init__(self, scores: Mapping[bytes, float], window_bytes: int = WINDOW_BYTES):
        min_score = min(scores.values(), default=0.0)
        vocab = dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], min_score)
        vocab |= {
            piece: score for piece, score in scores.items() if b" " not in piece[1:]
        }
        self.pieces = list(vocab)
        self.scores = np.array(list(vocab.values()), float)
        self.scores -= np.logaddexp.reduce(self.scores)
        self._window_bytes = window_bytes

        # Build a trie in breadth-first order: transitions are sorted, and the n-th leads to node n.
        prefixes = {piece[:n] for piece in vocab for n in range(len(piece) + 1)}
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        self._steps = np.array(
            [256 * nodes[p[:-1]] + p[-1] if p else -1 for p in nodes]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in vocab]] = np.arange(len(vocab))
        self._longest = max(map(len, vocab))

    @classmethod
    def from_file(cls, path: str | None = None) -> PieceModel:
        """Load pieces and scores from a SentencePiece file (default: ``piece_bpe_32k.model``).

        Unigram files store log-probabilities. BPE files store negated integer frequency ranks,
        which are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=read_tokenizer(path, PIECE_FILE))
        pieces = piece_bytes(processor)
        piece_ids = [
            n for n, piece in enumerate(pieces) if piece and not processor.is_byte(n)
        ]
        scores = np.array([processor.get_score(n) for n in piece_ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.minimum(np.abs(scores), len(pieces)))
        return cls({pieces[n]: score for n, score in zip(piece_ids, scores)})

    def updated(self, counts: np.ndarray) -> PieceModel:
        """Return a copy refitted to ``counts``, with this model as a prior worth one count per piece."""
        model = copy.copy(self)
        smoothed_counts = counts + len(counts) * np.exp(self.scores)
        model.scores = np.log(smoothed_counts / smoothed_counts.sum())
        return model

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability. An empty word is end-of-text."""
        data, offsets = _prefix_with_space(words)
        log_probs = np.where(np.diff(offsets) > 0, 0, self.scores[0])
        for start, lattice in self._lattices(data):
            word_indices = (
                np.searchsorted(offsets, start + lattice.cuts[:-1], "right") - 1
            )
            np.add.at(log_probs, word_indices, lattice.log_probabilities())
        return log_probs

    def expected_counts(self, words: pa.Array, frequencies: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations, weighted by word ``frequencies``."""
        data, offsets = _prefix_with_space(words)
        counts = np.zeros(len(self.scores))
        counts[0] = frequencies[np.diff(offsets) == 0].sum()
        for start, lattice in self._lattices(data):
            word_indices = (
                np.searchsorted(offsets, start + lattice.cuts[:-1], "right") - 1
            )
            counts += lattice.expected_counts(frequencies[word_indices])
        return counts

    def _lattices(
        self, data: np.ndarray
    ) -> Iterator[tuple[int, _Lattice | LongSegment]]:
        """Yield (start offset, lattice) pairs covering ``data``, split at segment boundaries."""
        start = 0
        while start < len(data):
            window = self._window(data[start:], 0)
            cuts = window.cuts()
            if len(cuts) > 1:
                lattice = _Lattice(cuts, window, self.scores)
            else:
                lattice = self._first_stretch(data[start:])
            yield start, lattice
            start += int(lattice.cuts[-1])

    def _first_stretch(self, data: np.ndarray) -> LongSegment:
        step = self._window_bytes
        later_cuts = (
            self._window(data, low).cuts() for low in range(step, len(data), step)
        )
        length = next(int(cuts[0]) for cuts in later_cuts if len(cuts))
        window_at = partial(self._window, data[:length])
        return LongSegment(range(0, length, step), window_at, self.scores)

    def _window(self, data: np.ndarray, low: int) -> Window:
        offset = max(low - self._longest, 0)
        high = min(low + self._window_bytes, len(data))
        starts, ends, pieces = self._matches(data[offset : high + self._longest])
        return Window(low, high, offset + starts, offset + ends, pieces)

    def _matches(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece match, traversing the trie from each byte."""
        starts, nodes, matches = (
            np.arange(len(data), dtype=np.int32),
            data.astype(np.int64) + 1,
            [],
        )
        while len(starts):
            ends, pieces = starts + len(matches) + 1, self._piece_at[nodes]
            matches.append([column[pieces >= 0] for column in (starts, ends, pieces)])
            n_active = np.searchsorted(ends, len(data))
            transitions = 256 * nodes[:n_active] + data[ends[:n_active]]
            nodes = np.searchsorted(self._steps, transitions, "right") - 1
            exists = self._steps[nodes] == transitions
            starts, nodes = starts[:n_active][exists], nodes[exists]
        return [np.concatenate(column) for column in zip(*matches)]


class _Lattice:
    """Edges of the segments between ``cuts``, sorted by start offset within their segment."""

    def __init__(self, cuts: np.ndarray, window: Window, scores: np.ndarray):
        in_range = window.ends <= cuts[-1]
        starts = window.starts[in_range]
        ends = window.ends[in_range]
        pieces = window.pieces[in_range]
        segment_ids = offsets_to_parent_indices(cuts)[starts]
        depths = starts - cuts[segment_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self.cuts = cuts
        self._stretches = segment_ids[order]
        self._pieces = pieces[order]
        # Shift each segment by its index so that it has its own entry and exit nodes.
        self._tails, self._heads = (
            starts[order] + self._stretches,
            ends[order] + self._stretches,
        )
        shifts = np.arange(len(cuts) - 1)
        self._entries = cuts[:-1] + shifts
        self._exits = cuts[1:] + shifts
        self._scores = scores[self._pieces]
        self._n_pieces = len(scores)
        self._layers = lengths_to_offsets(np.bincount(depths))

    def log_probabilities(self) -> np.ndarray:
        """Return each segment's log-probability, marginalised over all paths."""
        return self._forward()[self._exits]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by segment ``frequencies``."""
        layers = (slice(low, high) for high, low in pairwise(self._layers[::-1]))
        alpha = self._forward()
        beta = self._sweep(self._exits, self._heads, self._tails, layers)
        edge_log_probs = alpha[self._tails] + self._scores + beta[self._heads]
        posteriors = np.exp(edge_log_probs - alpha[self._exits][self._stretches])
        return np.bincount(
            self._pieces, posteriors * frequencies[self._stretches], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        """Return each node's forward log-probability from the entry node of its segment."""
        layers = (slice(low, high) for low, high in pairwise(self._layers))
        return self._sweep(self._entries, self._tails, self._heads, layers)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: Iterator[slice],
    ) -> np.ndarray:
        log_probs = np.full(self._exits[-1] + 1, -np.inf)
        log_probs[origins] = 0
        for layer in layers:
            np.logaddexp.at(
                log_probs,
                targets[layer],
                log_probs[sources[layer]] + self._scores[layer],
            )
        return log_probs


def _prefix_with_space(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each non-empty word with a space and return the bytes and word offsets."""
    data, offsets = unpack_lists(words)
    is_word = np.diff(offsets) > 0
    return np.insert(
        data, offsets[:-1][is_word], ord(" ")
    ), offsets + lengths_to_offsets(is_word)
