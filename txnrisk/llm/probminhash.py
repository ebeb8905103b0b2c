"""Weighted word shingling, ProbMinHash signatures and exact similarity.

Similarity is the probability Jaccard index (Moulton and Jiang, "Maximally consistent sampling
and the Jaccard index of probability distributions", 2018), with each shingle weighted by its
frequency. It reduces to the standard Jaccard index when no shingle repeats.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from txnrisk.llm.arrays import lengths_to_offsets, concat_ranges, split_words

_HASH_BITS = 48
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_NO_ARRIVAL = np.uint64(np.float32(np.inf).view(np.uint32)) << 32


class Shingles(NamedTuple):
    """Distinct shingles for each text in a batch. Those of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def build_weighted_shingles(texts: pa.Array, size: int) -> Shingles:
    """Build lowercase ``size``-word shingles for up to 65,536 texts. Weights sum to 1 per text.

    A text with fewer than ``size`` words, including an empty one, is padded to a single shingle.
    """
    word_ids, text_indices, vocab = split_words(texts)
    lowercase_vocab = pc.utf8_lower(vocab).cast(pa.binary()).to_pylist()
    vocab_hashes = np.fromiter(map(xxh3_64_intdigest, lowercase_vocab), np.uint64)
    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = lengths_to_offsets(np.maximum(n_words, size))
    word_hashes = np.zeros(starts[-1], np.uint64)
    word_hashes[concat_ranges(starts[:-1], n_words)] = vocab_hashes[word_ids]

    hashes = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(word_hashes, size)
    )
    n_shingles = np.diff(starts) - size + 1
    text_bits = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
    keys = np.repeat(text_bits, n_shingles) | hashes[
        concat_ranges(starts[:-1], n_shingles)
    ] >> (64 - _HASH_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.append(np.searchsorted(keys, text_bits), len(keys))
    weights = counts / np.repeat(n_shingles, np.diff(offsets))
    return Shingles(keys & (2**_HASH_BITS - 1), weights, offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one ProbMinHash signature row per text.

    Two signatures match in a given register with probability equal to the texts' similarity.
    Each shingle generates an arrival process seeded by its hash, at a rate equal to its weight.
    Each arrival targets a random register, which keeps the shingle with the earliest arrival. A
    process stops once it can no longer update any register, so n shingles and m registers need
    about n + m log m arrivals rather than n * m (Ertl, "ProbMinHash", 2020, variant 3a).
    """
    hashes, weights, offsets = shingles
    text_indices = shingles.owners
    # Each register packs the earliest arrival time (high 32 bits) and its shingle index (low 32).
    registers = np.full((len(offsets) - 1, n_registers), _NO_ARRIVAL)
    active = np.arange(len(hashes))
    n_sampled = np.zeros(len(hashes), np.int64)
    horizon = n_registers * math.log(n_registers)
    while len(active):
        n_due = np.ceil(weights[active] * horizon).astype(np.int64)
        shingle_ids = np.repeat(active, n_due - n_sampled)
        steps = concat_ranges(n_sampled, n_due - n_sampled)
        register_ids, delays = _sample_arrivals(hashes[shingle_ids], steps, n_registers)
        times = ((steps + delays) / weights[shingle_ids]).astype(np.float32)
        entries = times.view(np.uint32).astype(np.uint64) << 32 | shingle_ids.view(
            np.uint64
        )
        np.minimum.at(
            registers.reshape(-1),
            text_indices[shingle_ids] * n_registers + register_ids,
            entries,
        )
        max_times = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        can_update = (n_due / weights[active]).astype(np.float32) <= max_times[
            text_indices[active]
        ]
        active = active[can_update]
        n_sampled = n_due[can_update]
        horizon = horizon + n_registers
    return hashes[(registers & 0xFFFFFFFF).view(np.int64)]


def _sample_arrivals(
    hashes: np.ndarray, steps: np.ndarray, n_registers: int
) -> tuple[np.ndarray, ...]:
    """Sample the target register of each shingle's n-th arrival and its delay after time n.

    Delays follow an exponential distribution truncated at 1, so the waiting time for any given
    register is exponentially distributed.
    """
    bits = _mix64(hashes + steps.view(np.uint64) * _SPLITMIX_GAMMA)
    register_ids = ((bits >> 32) * n_registers >> 32).view(np.int64)
    uniform = (bits & 0xFFFFFFFF).astype(np.float32) / 2**32
    return register_ids, np.log1p(uniform / -n_registers) / math.log1p(-1 / n_registers)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per text and band from the band's index and register values."""
    return _combine_hashes(signatures.reshape(len(signatures), n_bands, -1)).view(
        np.int64
    ) + np.arange(n_bands)


def similarity(weights_a: np.ndarray, weights_b: np.ndarray) -> float:
    """Compute the probability Jaccard index of two texts from their shared shingles' weights."""
    order = np.argsort(weights_a / weights_b)
    weights_a = weights_a[order]
    weights_b = weights_b[order]
    # Normalized by shingle i's weight, A's weights are larger after i and B's are larger up to i.
    suffix_sum_a = 1 - np.cumsum(weights_a)
    prefix_sum_b = 1 - weights_b.sum() + np.cumsum(weights_b)
    return float(np.sum(1 / (suffix_sum_a / weights_a + prefix_sum_b / weights_b)))


def similarity_bound(
    shared_weight_a: np.ndarray, shared_weight_b: np.ndarray
) -> np.ndarray:
    """Return an upper bound on ``similarity`` given each text's total weight on shared shingles."""
    product = shared_weight_a * shared_weight_b
    return product / np.maximum(
        shared_weight_a + shared_weight_b - product, np.finfo(float).tiny
    )


def _combine_hashes(values: np.ndarray) -> np.ndarray:
    """Combine the values along the last axis into a single hash."""
    combined = np.zeros(values.shape[:-1], np.uint64)
    for i in range(values.shape[-1]):
        combined = combined * _SPLITMIX_GAMMA + values[..., i]
    return _mix64(combined)


def _mix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31
