"""Locality-sensitive text fingerprints based on quartile bucket digests.

Six triplets from each five-byte sliding window are hashed into buckets. The digest has a header
with the text length and quartile ratios, followed by two bits per bucket encoding the quartile of
its count (Oliver, Cheng and Chen, "TLSH: a locality sensitive hash", 2013). The hash function
differs from the paper's, so digests are incompatible with other implementations. No shuffle is
required.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    least,
    length,
    lit,
    sequence,
    shiftright,
    substring,
    transform,
    when,
)

from txnrisk.llm.arrays import map_texts, slice_by_bytes, utf8_bytes
from txnrisk.llm.texts import sanitize_text

BUCKETS = 256

_WINDOW_BYTES = 5
_HEADER_DIGITS = 4
_WORD_DIGITS = 8
# Counting is limited by memory bandwidth, so process chunks that fit in the CPU cache.
_CHUNK_BYTES = 2**17
# The length is quantized on a log scale with this base, and the ratios in fifteenths.
_LENGTH_STEP = 1.25
_RATIO_STEPS = 15
# A bucket scores 1 per quartile of difference, or 6 between the outer quartiles, so unrelated texts
# average 1.625 per bucket. Each step of difference in the header adds 1 per 128 buckets.
_UNRELATED_SCORE = 1.625
_BUCKETS_PER_HEADER_STEP = 128
_LOW_BITS = 0x55555555


def fingerprint_documents(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", fingerprint("text", buckets).alias("fingerprint"))


def fingerprint(column: str, buckets: int = BUCKETS) -> Column:
    """Compute the digest of a text column as ``4 + buckets / 2`` hexadecimal digits.

    ``buckets`` must be a power of two from 16 to 4,096. Every text gets a digest, however short or
    repetitive. The digest of an empty string is all zeros.
    """
    if buckets.bit_count() != 1 or not 16 <= buckets <= 4096:
        raise ValueError(f"cannot use {buckets} buckets")
    return map_texts(
        sanitize_text(column), partial(_compute_digests, buckets=buckets), "string"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a similarity from 1 (identical digests) to 0 (as distant as unrelated texts).

    Both digests must have the same number of buckets. The result is null if either is null.
    """
    normalized_distance = fingerprint_distance(left, right) / (
        _count_buckets(left) * _UNRELATED_SCORE
    )
    return when(
        left.isNotNull() & right.isNotNull(), 1 - least(normalized_distance, lit(1.0))
    )


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests: 0 if they are equal, and at most 8 per bucket."""

    def parse_hex(start: Column | int, digits: int) -> list[Column]:
        fields = (substring(digest, start, digits) for digest in (left, right))
        return [conv(field, 16, 10).cast("long") for field in fields]

    header_fields = (parse_hex(1, 2), parse_hex(3, 1), parse_hex(4, 1))
    header_distance = sum(F.abs(a - b) for a, b in header_fields)
    word_starts = sequence(lit(_HEADER_DIGITS + 1), length(left), lit(_WORD_DIGITS))
    return aggregate(
        transform(word_starts, lambda start: array(*parse_hex(start, _WORD_DIGITS))),
        header_distance * _count_buckets(left) / _BUCKETS_PER_HEADER_STEP,
        lambda acc, words: acc + _bucket_distance(words[0], words[1]),
    )


def _count_buckets(digest: Column) -> Column:
    return (length(digest) - _HEADER_DIGITS) * 2


def _bucket_distance(left: Column, right: Column) -> Column:
    """Compute the total distance over sixteen bit-packed buckets."""
    diff_bits = left.bitwiseXOR(right)
    low, high = (shiftright(diff_bits, bit).bitwiseAND(_LOW_BITS) for bit in (0, 1))
    # Both bits differ between the outer quartiles (score 6) and between the middle ones (score 1).
    both = low.bitwiseAND(high)
    middle = both.bitwiseAND(left.bitwiseXOR(shiftright(left, 1)))
    weighted_masks = ((low, 1), (high, 2), (both, 3), (middle, -5))
    return sum(bit_count(mask) * weight for mask, weight in weighted_masks)


def _compute_digests(texts: pa.Array, buckets: int) -> pa.Array:
    chunks = (texts[rows] for rows in slice_by_bytes(texts, _CHUNK_BYTES))
    counts = np.vstack([_count_triplets(chunk, buckets) for chunk in chunks])
    quartiles = np.sort(counts)[:, buckets // 4 - 1 : -1 : buckets // 4]
    codes = sum(
        (counts > threshold[:, None]).astype(np.uint8) for threshold in quartiles.T
    )
    body = sum(codes[:, slot::4] << 2 * slot for slot in range(4))
    length_code = np.log1p(np.diff(utf8_bytes(texts)[1])) // np.log(_LENGTH_STEP)
    q1_ratio, q2_ratio = (
        _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    ).T
    digests = np.column_stack([length_code, q1_ratio << 4 | q2_ratio, body]).astype(
        np.uint8
    )
    return pa.array([digest.tobytes().hex() for digest in digests])


def _count_triplets(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return bucket counts per text. A triplet is a byte plus any two of the preceding four."""
    data, offsets = utf8_bytes(texts)
    window = np.zeros(len(data), np.uint64)
    for lag in range(_WINDOW_BYTES):
        lagged = np.roll(data, lag)
        # Zero-pad the window at the start of each text to exclude bytes from the previous one.
        pad_indices = (offsets[:-1, None] + np.arange(lag)).ravel()
        lagged[pad_indices[pad_indices < len(data)]] = 0
        window |= lagged.astype(np.uint64) << 8 * lag
    row_offsets = np.repeat(np.arange(len(texts)) * buckets, np.diff(offsets))
    counts = np.zeros(len(texts) * buckets, np.int64)
    for salt, lags in enumerate(combinations(range(1, _WINDOW_BYTES), 2), start=1):
        hashed = window & sum(0xFF << 8 * lag for lag in (0, *lags))
        hashed *= pow(0x9E3779B97F4A7C15, salt, 2**64)
        hashed >>= 65 - buckets.bit_length()
        counts += np.bincount(
            row_offsets + hashed.view(np.int64), minlength=len(counts)
        )
    return counts.reshape(-1, buckets)
