"""Vectorized BagMinHash signatures of word-shingle multisets (Ertl, KDD 2018).

Weights are discretized into levels 1, 2, 3, ..., which is exact for counts. Each (shingle, level) pair has its own
Poisson process of rate 1, whose points are assigned to random signature components. A document includes the levels up
to its count of the shingle, and each component keeps its earliest arrival time. Two documents therefore match in a
component with probability sum(min) / sum(max) of their counts, which is their weighted Jaccard similarity.

Levels are not enumerated individually. The ranges (0, 1], (1, 2], (2, 4], ... are treated as separate processes and
are bisected only while their first arrival is early enough to affect the signature.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from layerload.llm.tasks import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# The low bits of each random number sample a discrete choice; the remaining bits sample an inter-arrival time.
_CHOICE_BITS = 20


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def _nth_random(seeds: np.ndarray, positions: np.ndarray | list[int]) -> np.ndarray:
    """Return the random numbers at the given positions in each seed's stream."""
    return _mix_bits(seeds + np.asarray(positions).astype(np.uint64) * _STEP)


def _exponential_from_bits(bits: np.ndarray) -> np.ndarray:
    return (64 - _CHOICE_BITS) * math.log(2) - np.log(
        (bits >> _CHOICE_BITS).view(np.int64) + 0.5
    )


class ShingleBags(NamedTuple):
    """A batch of multisets: each distinct shingle with its document index and count, plus each document's total."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def tokens(self) -> np.ndarray:
        """Hash each (shingle, level) pair, in document order. These sets have the same overlap as the multisets."""
        return _nth_random(
            np.repeat(self.shingles, self.counts), concat_ranges(0, self.counts)
        ).view(np.int64)

    def digests(self) -> np.ndarray:
        """Return one hash per document. Equal multisets have equal hashes."""
        return np.diff(
            lengths_to_offsets(self.tokens())[lengths_to_offsets(self.sizes)]
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count lowercased shingles of ``width`` words. A shorter text yields one shingle, or none if it has no words."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    non_empty = pc.binary_length(words).to_numpy() > 0
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    lengths = np.bincount(
        pc.list_parent_indices(word_lists).to_numpy()[non_empty], minlength=len(texts)
    )

    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = vocab_hashes[
        encoded.indices.to_numpy()[non_empty]
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        rolling_hashes *= _STEP
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    sizes = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = _mix_bits(rolling_hashes[concat_ranges(starts[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()

    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return ShingleBags(
        np.repeat(np.arange(len(texts)), sizes)[bounds[:-1]],
        shingles[bounds[:-1]],
        np.diff(bounds),
        sizes,
    )


def _find_levels_within_horizon(
    bags: ShingleBags, elements: np.ndarray, horizons: np.ndarray
) -> list[np.ndarray]:
    """Find the levels whose first arrival is within the document's horizon. Return document indices, seeds, times."""
    root_counts = np.frexp(bags.counts[elements] - 1)[1] + 1
    elements = np.repeat(elements, root_counts)
    high = 1 << concat_ranges(0, root_counts)
    low = high >> 1
    # The sum of a range's bounds uniquely identifies it in the hierarchy.
    seeds = _nth_random(bags.shingles[elements], low + high)
    times = _exponential_from_bits(seeds) / (high - low)
    results = []
    while len(elements):
        doc_idx = bags.owners[elements]
        is_active = (times <= horizons[doc_idx]) & (low < bags.counts[elements])
        is_leaf = high - low == 1
        leaves = np.flatnonzero(is_active & is_leaf)
        to_split = np.flatnonzero(is_active & ~is_leaf)
        results.append((doc_idx[leaves], seeds[leaves], times[leaves]))

        # One half inherits the first arrival. The process is memoryless, so the other half restarts from that time.
        elements = elements[to_split]
        low = low[to_split]
        high = high[to_split]
        times = times[to_split]
        bits = _nth_random(seeds[to_split], [1])
        middle = (low + high) >> 1
        in_lower = (bits & 1).astype(bool)
        next_times = times + _exponential_from_bits(bits) / (high - middle)
        times = np.concatenate(
            [
                np.where(in_lower, times, next_times),
                np.where(in_lower, next_times, times),
            ]
        )
        elements = np.tile(elements, 2)
        low = np.concatenate([low, middle])
        high = np.concatenate([middle, high])
        seeds = _nth_random(bags.shingles[elements], low + high)
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def compute_signatures(bags: ShingleBags, num_components: int) -> np.ndarray:
    """Return each document's earliest arrival time per component, or infinity for a document without shingles.

    Points are sampled up to a time horizon that fills nearly every signature. Incomplete signatures are retried with a
    larger horizon, so the result is the same as sampling all points.
    """
    signatures = np.full((len(bags.sizes), num_components), np.inf)
    horizons = (
        num_components * (math.log(num_components) + 2.5) / np.maximum(bags.sizes, 1)
    )
    elements = np.arange(len(bags.owners))
    while len(elements):
        doc_idx, seeds, times = _find_levels_within_horizon(bags, elements, horizons)
        draws = 0
        while len(doc_idx):
            batch_size = 1 + draws // 2
            bits = _nth_random(
                seeds, np.arange(draws + 1, draws + batch_size + 1)[:, None]
            )
            component_idx = (
                (bits.view(np.int64) & ((1 << _CHOICE_BITS) - 1)) * num_components
            ) >> _CHOICE_BITS
            next_times = _exponential_from_bits(bits)
            next_times = times + (
                next_times.cumsum(axis=0) if batch_size > 1 else next_times
            )
            points = np.concatenate([times, next_times[:-1].ravel()])
            np.minimum.at(
                signatures.ravel(),
                (doc_idx * num_components + component_idx).ravel(),
                points,
            )
            active = np.flatnonzero(next_times[-1] <= horizons[doc_idx])
            doc_idx = doc_idx[active]
            seeds = seeds[active]
            times = next_times[-1][active]
            draws = draws + batch_size
        max_times = signatures.max(axis=1)
        elements = np.flatnonzero((max_times > horizons)[bags.owners])
        horizons = np.minimum(max_times, 1.5 * horizons)
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature."""
    hashed = _nth_random(signatures.view(np.uint64), np.arange(signatures.shape[1]))
    return hashed.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
