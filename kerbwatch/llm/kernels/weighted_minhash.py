"""Improved consistent weighted sampling (Ioffe, ICDM 2010), and weighted Jaccard similarity."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbwatch.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    sum_segments,
)

_POOL_BITS = 20
_FEATURES_PER_PASS = 1024


class WeightedMinHashSampler:
    """Draws MinHash samples whose collision probability is the weighted Jaccard similarity.

    Each feature needs three random variates per sample, consistent across vectors. They are read
    from three precomputed pools at offsets derived from the feature's key.
    """

    def __init__(self, num_samples: int) -> None:
        self._samples = np.arange(num_samples)
        counter = np.arange(
            1, 5 * ((1 << _POOL_BITS) + num_samples) + 1, dtype=np.uint64
        )
        uniform = [
            ((mix64(part * GOLDEN_RATIO_64) >> 12) + 0.5) / 2**52
            for part in np.split(counter, 5)
        ]
        rate = -np.log(uniform[0] * uniform[1])
        log_scale = np.log(-np.log(uniform[2] * uniform[3]))
        self._pools = [
            sliding_window_view(pool.astype(np.float32), num_samples)
            for pool in (rate, log_scale, uniform[4])
        ]

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's feature and level. ``keys`` must already be hashed."""
        split_indices = range(_FEATURES_PER_PASS, len(keys), _FEATURES_PER_PASS)
        batches = map(
            self._draw, np.split(keys, split_indices), np.split(weights, split_indices)
        )
        min_ranks, signature = next(batches)
        for ranks, candidates in batches:
            min_ranks, signature = np.minimum(ranks, min_ranks), np.where(
                ranks < min_ranks, candidates, signature
            )
        return signature

    def _draw(
        self, keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rate, log_scale, beta = (
            pool[
                (keys >> (_POOL_BITS * pool_index) & ((1 << _POOL_BITS) - 1)).view(
                    np.int64
                )
            ]
            for pool_index, pool in enumerate(self._pools)
        )
        level = np.floor(np.log(weights).astype(np.float32)[:, None] / rate + beta)
        log_rank = log_scale - rate * (level - beta + 1)
        min_indices = log_rank.argmin(axis=0)
        levels = level[min_indices, self._samples].astype(np.int64).view(np.uint64)
        return (
            log_rank[min_indices, self._samples],
            keys[min_indices] + levels * GOLDEN_RATIO_64,
        )


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed hash per LSH band of each row, salted to avoid matches across bands."""
    salts = np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    salted = mix64(mix64(signatures) + salts)
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


class SparseVectorSet:
    """Sparse vectors stored in CSR layout for vectorised one-to-all comparison.

    ``totals`` may include the weights of omitted features that are unique to one vector.
    """

    def __init__(
        self, keys: list[bytes], weights: list[bytes], totals: list[int]
    ) -> None:
        all_keys = np.frombuffer(b"".join(keys), np.uint64)
        unique_keys, self._features = np.unique(all_keys, return_inverse=True)
        self._weights = np.frombuffer(b"".join(weights), np.int64)
        self._bounds = lengths_to_offsets(list(map(len, keys))) // all_keys.itemsize
        self._totals = np.array(totals)
        self._dense = np.zeros(len(unique_keys), np.int64)

    def similarities(self, query_index: int) -> np.ndarray:
        """Return the exact weighted Jaccard similarity of one vector to every vector in the set."""
        query_slice = slice(self._bounds[query_index], self._bounds[query_index + 1])
        self._dense[self._features[query_slice]] = self._weights[query_slice]
        intersection = sum_segments(
            np.minimum(self._dense[self._features], self._weights), self._bounds
        )
        self._dense[self._features[query_slice]] = 0
        return intersection / (self._totals + self._totals[query_index] - intersection)
