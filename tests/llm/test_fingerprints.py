"""Tests for quartile bucket digests against a bytewise reference version and on edited texts."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from txnrisk.llm.fingerprints import (
    fingerprint_distance,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from txnrisk.llm.plans import read_corpus_table


def reference_digest(text: str | None, buckets: int = 256) -> str:
    data = bytes(4) + (text or "").encode()
    counts = [0] * buckets
    for salt, lags in enumerate(combinations(range(1, 5), 2), start=1):
        multiplier = 0x9E3779B97F4A7C15**salt % 2**64
        for i in range(4, len(data)):
            triplet = sum(data[i - lag] << 8 * lag for lag in (0, *lags))
            counts[triplet * multiplier % 2**64 * buckets >> 64] += 1
    quartiles = [sorted(counts)[buckets * k // 4 - 1] for k in (1, 2, 3)]
    codes = sum(
        sum(count > q for q in quartiles) << 2 * i for i, count in enumerate(counts)
    )
    q1_ratio, q2_ratio = (15 * q // max(quartiles[2], 1) for q in quartiles[:2])
    log_length = int(math.log(len(data) - 3, 1.25))
    return f"{log_length:02x}{q1_ratio:x}{q2_ratio:x}{codes.to_bytes(buckets // 4, 'little').hex()}"


def reference_distance(left: str, right: str) -> float:
    fields = (slice(0, 2), slice(2, 3), slice(3, 4))
    header_distance = sum(
        abs(int(left[field], 16) - int(right[field], 16)) for field in fields
    )
    left_codes = int(left[4:], 16)
    right_codes = int(right[4:], 16)
    diffs = (
        abs((left_codes >> bit & 3) - (right_codes >> bit & 3))
        for bit in range(0, 512, 2)
    )
    return 2.0 * header_distance + sum(6 if diff == 3 else diff for diff in diffs)


@pytest.mark.parametrize("buckets", [16, 256])
def test_edge_case_digests_match_reference(spark, buckets):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(0, 30_000)),
        (51, "ab"),
        (51, "ab"),
        (None, "c"),
    ]
    expected = [(doc_id, reference_digest(text, buckets)) for doc_id, text in rows]
    assert_same_rows(fingerprint_documents(documents(spark, rows), buckets), expected)


def test_distance_and_similarity_match_reference(spark):
    digests = [
        reference_digest(text)
        for text in (*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(1, 220))
    ]
    pairs = [*product([*digests, "f" * 132], repeat=2)]
    rows = [
        {"one": left, "other": right} for left, right in [*pairs, (None, digests[0])]
    ]
    left, right = col("one"), col("other")
    scores_df = make_df(spark, rows, {"one": "string", "other": "string"}).select(
        left,
        right,
        fingerprint_distance(left, right),
        fingerprint_similarity(left, right),
    )
    distances = [(*pair, reference_distance(*pair)) for pair in pairs]
    expected = [(*row, max(0.0, 1 - row[2] / 416)) for row in distances]
    assert_same_rows(scores_df, [*expected, (None, digests[0], None, None)])


def test_similarity_decreases_with_larger_edits(spark, sample_dir):
    texts = [
        text
        for (text,) in collect_sorted_rows(
            read_corpus_table(spark, sample_dir).select("text")
        )
    ]
    texts = sorted({text for text in texts if len(text) > 1000})
    random.Random(0).shuffle(texts)
    columns = ["text", "touched", "halved", "other"]
    rows = [
        dict(
            zip(
                columns,
                [text, text[:-20] + other[:20], text[:500] + other[:500], other],
            )
        )
        for text, other in zip(texts[::2], texts[1::2])
    ]
    variants_df = make_df(spark, rows, dict.fromkeys(columns, "string"))
    digests_df = variants_df.select(
        *[fingerprint(name).alias(name) for name in columns]
    )
    scores = collect_sorted_rows(
        digests_df.select(
            *[fingerprint_similarity(col("text"), col(name)) for name in columns]
        )
    )
    assert all(
        identical == 1 and edited > unrelated
        for identical, edited, _, unrelated in scores
    )
    means = [sum(column) / len(scores) for column in zip(*scores)]
    assert means[1] > 0.9 and means == sorted(means, reverse=True)


def test_bucket_count_must_be_power_of_two():
    with pytest.raises(ValueError, match="buckets"):
        fingerprint("text", 100)
