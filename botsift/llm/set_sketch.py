"""Vectorized shingling and SetSketch construction for batches of texts.

A SetSketch register is the truncated logarithm of the minimum exponential hash of a set's
elements (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021). The sketch of
a union is the register-wise maximum, and two sets agree in a register with a probability of at
least their Jaccard similarity.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

from botsift.llm.batches import (
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    to_numpy,
)

REGISTER_DTYPE = np.dtype("<u2")

# With these values, two bytes cover any set size, and truncation adds a 1 in 4,000 collision rate.
_BASE = 1.001
_RATE = 20.0

# The increment and the multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    normalized = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    word_counts, words = flatten_lists(pc.ascii_split_whitespace(normalized))
    words = words.dictionary_encode()
    vocab_hashes = hash_array(
        to_numpy(words.dictionary.cast(pa.binary())), categorize=False
    )
    return word_counts, vocab_hashes[to_numpy(words.indices)]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ``width``-word shingles per text, and their 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words
    gives one shingle, and a text without words gives the empty set.
    """
    word_counts, word_hashes = _hash_words(texts)
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    positions = concat_ranges(offsets[:-1], shingle_counts)
    hashes = np.zeros(len(positions), np.uint64)
    for shift in range(width):
        hashes = _mix64(hashes + padded[shift:][positions])
    for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:stop].sort()
    set_ids = lengths_to_run_ids(shingle_counts)
    is_first = run_starts(set_ids, hashes)
    return np.bincount(set_ids[is_first], minlength=len(texts)), hashes[is_first]


def fingerprints(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a fingerprint of two 64-bit hash sums per set, for detecting identical sets."""
    prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = hashes.cumsum(), _mix64(hashes).cumsum()
    return np.diff(prefix_sums[lengths_to_offsets(sizes)], axis=0)


def build_sketches(
    sizes: np.ndarray, hashes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Build a matrix with one row of SetSketch registers per set.

    Each element generates ascending, exponentially spaced points and assigns them to random
    registers. It stops once it exceeds all register minima of its set, so a large set costs about
    one point per element.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_ids = lengths_to_run_ids(sizes)
    last_points = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        counters = np.arange(
            num_draws, num_draws + max(1, num_draws // 2), dtype=np.uint64
        ) + np.uint64(1)
        bits = _mix64(counters[:, None] * _INCREMENT + hashes)
        uniform = ((bits >> np.uint64(32)).view(np.int64) + 0.5) / 2**32
        points = last_points - np.log(uniform).cumsum(axis=0)
        register_indices = set_ids * num_registers + (
            (bits.view(np.int64) & 0xFFFFFFFF) * num_registers >> 32
        )
        np.minimum.at(minima.reshape(-1), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1, is_active]
        num_draws += len(counters)
    levels = np.floor(1 - np.log(minima / (num_registers * _RATE)) / math.log(_BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_share: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sketch pair's Jaccard estimate and its log-likelihood ratio against ``threshold``.

    The likelihood uses the counts of greater, smaller and equal registers, and ``left_share``, the
    left set's fraction of the sum of both sizes. The base is close enough to 1 that the maximum
    likelihood estimate has a closed form.
    """
    num_registers = left.shape[1]
    u = left_share
    v = 1 - left_share
    num_greater = (left > right).sum(axis=1)
    num_less = (left < right).sum(axis=1)
    num_equal = num_registers - num_greater - num_less

    def log_likelihood(similarity):
        only_left = np.maximum(u - v * similarity, 1e-12)
        only_right = np.maximum(v - u * similarity, 1e-12)
        p, q = (
            -np.log1p(x / _BASE - x) / math.log(_BASE) for x in (only_left, only_right)
        )
        return (
            num_greater * np.log(p)
            + num_less * np.log(q)
            + num_equal * np.log(np.maximum(1 - p - q, 1e-12))
        )

    a = u**2 * (num_equal + num_less)
    b = v**2 * (num_equal + num_greater)
    root = np.sqrt((a - b) ** 2 + 4 * num_greater * num_less * (u * v) ** 2)
    estimate = (a + b - root) / (2 * num_registers * u * v)
    return estimate, log_likelihood(estimate) - log_likelihood(threshold)
