"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

The signature follows Ertl, "ProbMinHash" (2020); the similarity follows Moulton and Jiang,
"Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skygauge.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    expand_groups,
    group_sums,
    mix64,
    counts_to_offsets,
    rolling_hashes,
)

_HASH_BITS = 50


class Shingles(NamedTuple):
    """Distinct shingles per text, sorted by hash. Each text's weights (``shares``) sum to 1."""

    hashes: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words, weighted by 1 + ln(count).

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    padded_counts = np.maximum(words.counts, width)
    padded_offsets = counts_to_offsets(padded_counts)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    text_idx, positions = expand_groups(words.counts)
    padded[padded_offsets[text_idx] + positions] = words.hashes()
    text_idx, positions = expand_groups(padded_counts - width + 1)
    hashes = rolling_hashes(padded, width)[padded_offsets[text_idx] + positions] >> (
        64 - _HASH_BITS
    )

    keys, counts = np.unique(
        text_idx.astype(np.uint64) << _HASH_BITS | hashes, return_counts=True
    )
    text_idx = (keys >> _HASH_BITS).astype(np.int64)
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    weights = 1 + np.log(counts)
    normalized_weights = weights / group_sums(weights, offsets, np.float64)[text_idx]
    return Shingles(keys & ((1 << _HASH_BITS) - 1), normalized_weights, offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the earliest-arriving shingle per register.

    Each shingle is a Poisson process seeded by its hash, with its weight as the rate, and each
    arrival is assigned a random register. Two texts match in a register with probability equal to
    their probability Jaccard. A shingle is dropped once its arrival time reaches the largest
    register value for its text, since it can no longer update any register.
    """
    hashes, weights, offsets = shingles
    text_idx, _ = expand_groups(np.diff(offsets))
    min_times = np.full((len(offsets) - 1) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    last_times, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draw_idx = np.arange(n_draws, n_draws + max(n_draws // 2, 1), dtype=np.uint64)
        bits = mix64(hashes + GOLDEN_RATIO_64 * (draw_idx[:, None] + 1))
        intervals = -np.log(((bits >> 32).view(np.int64) + 0.5) / 2**32) / weights
        times = last_times + (
            intervals if len(draw_idx) == 1 else np.cumsum(intervals, axis=0)
        )
        slots = text_idx * n_registers + ((bits & 0xFFFFFFFF) * n_registers >> 32).view(
            np.int64
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times[slots])
        signatures[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        n_draws += len(draw_idx)
    return signatures.reshape(-1, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and return one hash per text and band."""
    banded = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for register in range(banded.shape[2]):
        keys = mix64(keys ^ banded[:, :, register])
    return keys.view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute two texts' probability Jaccard from the normalized weights of their shared shingles.

    This is the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i), and equals the standard
    Jaccard index when no shingle repeats. Sorting by x / y turns the inner sums into prefix sums.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )
