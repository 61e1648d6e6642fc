"""Lattices for marginalising over all segmentations of words into vocabulary pieces."""

from collections.abc import Callable, Sequence
from itertools import chain

import ahocorasick
import numpy as np

from kerbwatch.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
)


class PieceFinder:
    """Finds vocabulary pieces in words using an Aho-Corasick automaton.

    Every byte must be a piece. Words must start with a space; pieces may only have a leading one.
    """

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self._lengths = np.array([len(piece) for piece in pieces])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece.decode("latin-1"), piece_id)
        self._automaton.make_automaton()

    def lattice(self, words: Sequence[bytes]) -> "Lattice":
        """Build a lattice of all piece occurrences in ``words``."""
        matches = self._automaton.iter(b"".join(words).decode("latin-1"))
        last_indices, pieces = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = last_indices + 1
        return Lattice(
            lengths_to_offsets(list(map(len, words))),
            ends - self._lengths[pieces],
            ends,
            pieces,
        )


class Lattice:
    """A graph over concatenated words, with a node per byte offset and an edge per piece match."""

    def __init__(
        self,
        bounds: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
    ) -> None:
        self._bounds = bounds
        self._starts = starts
        self._ends = ends
        self._pieces = pieces
        self._words = lengths_to_segment_ids(np.diff(bounds))[starts]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods marginalised over all segmentations, with shape (words, models).

        ``log_probabilities`` has shape (pieces, models).
        """
        forward = self._sweep(
            self._starts,
            self._ends,
            self._bounds[self._words],
            lambda edges: log_probabilities[self._pieces[edges]],
            log_probabilities.shape[1:],
        )
        return forward[self._bounds[1:]]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts under one model using the forward-backward algorithm."""
        weights = log_probabilities[self._pieces]
        word_starts = self._bounds[self._words]
        word_ends = self._bounds[self._words + 1]
        forward = self._sweep(self._starts, self._ends, word_starts, weights.take)
        backward = self._sweep(self._ends, self._starts, word_ends, weights.take)
        log_alpha = np.where(self._starts == word_starts, 0, forward[self._starts])
        log_beta = np.where(self._ends == word_ends, 0, backward[self._ends])
        edge_counts = (
            np.exp(log_alpha + weights + log_beta - forward[word_ends])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, minlength=len(log_probabilities))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        weight_fn: Callable[[np.ndarray], np.ndarray],
        shape: tuple[int, ...] = (),
    ) -> np.ndarray:
        """Sum path weights in log space from each word's origin to its nodes, for all words."""
        num_nodes = self._bounds[-1] + 1
        log_totals = np.zeros((num_nodes + 1, *shape))
        # An origin is also the adjacent word's final node, so read it from a sentinel row.
        sources = np.where(sources == origins, num_nodes, sources)
        depths = np.abs(targets - origins)
        order = np.argsort(depths * num_nodes + targets, kind="stable")
        for edges in np.split(order, runs(depths[order])[0][1:]):
            run_starts, _ = runs(targets[edges])
            path_weights = log_totals[sources[edges]] + weight_fn(edges)
            log_totals[targets[edges[run_starts]]] = np.logaddexp.reduceat(
                path_weights, run_starts
            )
        return log_totals
