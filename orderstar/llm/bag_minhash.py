"""Bags (multisets) of word shingles and their BagMinHash signatures.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (KDD 2018). Weights are
counts, so the levels (0, 1], (1, 2], ... discretise them exactly. Each (element, level) pair has a
Poisson process whose points each map to one signature component. A level is active in a bag if it
doesn't exceed the element's weight, and each component keeps the earliest point from an active
level. Two bags agree on a component when the earliest point across both comes from a level active
in both, which happens with probability equal to their weighted Jaccard similarity.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa

from orderstar.llm.batches import lengths_to_offsets, spans, split_words

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# A component stores the low 16 bits of the selected level's seed; the collision rate is 1 in 65,536.
FINGERPRINT_MASK = np.uint64(0xFFFF)
EMPTY_COMPONENT = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Bags:
    """Bags in CSR layout: bag i's distinct elements are ``elements[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        bag_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[bag_slice], self.weights[bag_slice]


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Hash, sort and count each text's word shingles. A text shorter than a shingle yields one."""
    text_idx, words = split_words(texts)
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_size * text_idx] = hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]

    word_counts = np.bincount(text_idx, minlength=len(texts))
    counts = np.maximum(word_counts - shingle_size + 1, 1)
    shingles = rolling_hashes[
        spans(lengths_to_offsets(word_counts + shingle_size)[:-1], counts)
    ]
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        np.searchsorted(run_starts, bounds),
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute a signature of ``size`` 16-bit components for each bag. Bags must be non-empty.

    Points are generated only up to a cutoff time, by which a bag of that total weight has most
    likely filled all components. Bags with empty components are retried with twice the cutoff, so
    the cutoff never affects the result.
    """
    minima = np.full((len(bags), size), EMPTY_COMPONENT, np.uint64)
    lengths = np.diff(bags.offsets)
    cutoffs = (
        size * (log(size) + 2.5) / np.add.reduceat(bags.weights, bags.offsets[:-1])
    )
    pending = np.arange(len(bags))
    while len(pending):
        element_idx = spans(bags.offsets[pending], lengths[pending])
        bag_idx = np.repeat(pending, lengths[pending])
        elements = bags.elements[element_idx]
        active_idx, levels, points = _sample_first_points(
            elements, bags.weights[element_idx], cutoffs[bag_idx]
        )
        seeds = _random_bits(~elements[active_idx], levels)
        _update_component_minima(minima, bag_idx[active_idx], seeds, points, cutoffs)
        pending = np.flatnonzero((minima == EMPTY_COMPONENT).any(axis=1))
        cutoffs *= 2
    return minima.astype("<u2")


def _sample_first_points(
    elements: np.ndarray, weights: np.ndarray, cutoffs: np.ndarray
) -> list[np.ndarray]:
    """Return the element index, level and time of each active level's first point before the cutoff.

    Levels are grouped into power-of-two ranges, each with one process at the sum of their rates. A
    process is split by assigning its point to a random half of its levels and restarting the other
    half from that time. Halves above the weight or past the cutoff are pruned.
    """
    range_counts = np.frexp(weights - 1)[1] + 1
    element_idx = np.repeat(np.arange(len(elements)), range_counts)
    starts = (1 << spans(np.zeros_like(range_counts), range_counts)) >> 1
    widths = np.maximum(starts, 1)
    points = _sample_exponential(_random_bits(elements[element_idx], starts)) / widths

    leaves = []
    while len(element_idx):
        active = (points < cutoffs[element_idx]) & (starts < weights[element_idx])
        leaf = np.flatnonzero(active & (widths == 1))
        inner = np.flatnonzero(active & (widths > 1))
        leaves.append((element_idx[leaf], starts[leaf], points[leaf]))
        element_idx = element_idx[inner]
        starts = starts[inner]
        points = points[inner]
        half_widths = widths[inner] // 2
        bits = _random_bits(elements[element_idx], starts + half_widths)
        delay = _sample_exponential(bits) / half_widths
        in_upper_half = (bits & np.uint64(1)).astype(bool)
        points = np.concatenate(
            (points + delay * in_upper_half, points + delay * ~in_upper_half)
        )
        starts = np.concatenate((starts, starts + half_widths))
        element_idx = np.tile(element_idx, 2)
        widths = np.tile(half_widths, 2)
    return [np.concatenate(column) for column in zip(*leaves)]


def _update_component_minima(
    minima: np.ndarray,
    bag_idx: np.ndarray,
    seeds: np.ndarray,
    points: np.ndarray,
    cutoffs: np.ndarray,
) -> None:
    """Advance each level's Poisson process to its cutoff, updating ``minima`` in place.

    Each candidate packs its time into the high bits and its level's fingerprint into the low bits.
    """
    size, num_draws = minima.shape[1], 0
    while len(bag_idx):
        # Few processes are long-running, so advance those in increasingly large strides.
        stride = 1 + num_draws // 8
        bits = _random_bits(seeds, np.arange(num_draws, num_draws + stride)[:, None])
        times = np.vstack((points, _sample_exponential(bits)))
        for step in range(stride):
            times[step + 1] += times[step]
        components = (bits.view(np.int64) & 0xFFFFFF) * size >> 24
        candidates = (
            times[:-1].view(np.uint64) & ~FINGERPRINT_MASK | seeds & FINGERPRINT_MASK
        )
        process_cutoffs = cutoffs[bag_idx]
        candidates[1:][times[1:-1] >= process_cutoffs] = EMPTY_COMPONENT
        np.minimum.at(
            minima.reshape(-1),
            (bag_idx * size + components).ravel(),
            candidates.ravel(),
        )
        running = np.flatnonzero(times[-1] < process_cutoffs)
        bag_idx = bag_idx[running]
        seeds = seeds[running]
        points = times[-1, running]
        num_draws += stride


def _random_bits(seeds: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return the 64-bit SplitMix64 output at the given position in each seed's stream."""
    bits = seeds + (counters + 1).astype(np.uint64) * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    return bits ^ bits >> np.uint64(31)


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Sample exponential waiting times with rate 1 from the upper 40 bits."""
    return -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
