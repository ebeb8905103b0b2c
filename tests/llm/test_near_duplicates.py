"""Test near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from txnrisk.llm import near_duplicates as dedup
from txnrisk.llm import probminhash
from txnrisk.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from txnrisk.llm.plans import near_duplicates, read_corpus_table

WEIGHTS = st.dictionaries(st.integers(0, 8), st.integers(1, 9), min_size=1).map(Counter)


def shingles_of(text: str | None) -> Counter:
    words = [word.lower() for word in split_on_whitespace(text)]
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def probability_jaccard(left: Counter, right: Counter) -> float:
    weight_pairs = Counter((left[shingle], right[shingle]) for shingle in left | right)
    return sum(
        count
        / sum(
            frequency * max(x / left_weight, y / right_weight)
            for (x, y), frequency in weight_pairs.items()
        )
        for (left_weight, right_weight), count in weight_pairs.items()
        if left_weight and right_weight
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    shingled = [
        (doc_id, shingles_of(text)) for doc_id, text in rows if doc_id is not None
    ]
    hashed = [
        (doc_id, shingles, set(map(hash, shingles))) for doc_id, shingles in shingled
    ]
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left, left_hashes), (right_id, right, right_hashes) in combinations(
        hashed, 2
    ):
        target, source = sorted((clusters[left_id], clusters[right_id]))
        if target == source or left_hashes.isdisjoint(right_hashes):
            continue
        if (
            2 * sum(left[shingle] for shingle in left.keys() & right.keys())
            < left.total()
        ):
            continue
        if probability_jaccard(left, right) > 0.8 - 1e-9:
            clusters = {
                doc: target if label == source else label
                for doc, label in clusters.items()
            }
    return [(doc_id, clusters[doc_id]) for doc_id, _ in rows]


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    words = split_on_whitespace(text)
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build duplicates, variants around the threshold, a long chain and texts sharing a passage."""
    base = generate_text("base", 150)
    passage = generate_text("passage", 120)
    chain_words = split_on_whitespace(generate_text("story", 400))
    texts = [base] * 30 + [mutate_text(base, 4, "cousin")] * 20
    texts += [mutate_text(base, 1 + i % 5, i) for i in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts_with_passage = [
        f"{generate_text(i, 8 + i % 40)} {passage}" for i in range(120)
    ]
    texts += texts_with_passage + [f"{text} too" for text in texts_with_passage[::7]]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def make_borderline_cluster_rows(count: int) -> list[tuple]:
    """Build three clusters whose mutual similarity is just below the threshold, plus outliers."""
    words = split_on_whitespace(generate_text("family", 204))
    versions = [" ".join(words)] + [
        " ".join([*words[:start], generate_text(start, 25), *words[start + 25 :]])
        for start in (30, 130)
    ]
    return [
        (i, mutate_text(versions[i % 3], 1 if i % 10 else 7, i)) for i in range(count)
    ]


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of texts assigned to tiles in each verification pass."""
    original_link_up, counts = dedup._link_up, []

    def link_up_spy(tiles, *args):
        counts.append(tiles.count)
        return original_link_up(tiles, *args)

    monkeypatch.setattr(dedup, "_link_up", link_up_spy)
    return counts


@given(WEIGHTS, WEIGHTS)
def test_similarity_matches_reference_and_respects_upper_bound(left, right):
    shared_keys = sorted(left & right)
    x, y = (
        np.array([weights[key] / weights.total() for key in shared_keys])
        for weights in (left, right)
    )
    exact = probability_jaccard(left, right)
    assert probminhash.similarity(x, y) == pytest.approx(exact)
    assert probminhash.similarity_bound(x.sum(), y.sum()) > exact - 1e-9


@pytest.mark.parametrize(
    "pair",
    [
        (generate_text(1, 3000), mutate_text(generate_text(1, 3000), 70, 0)),
        (generate_text(2, 12), generate_text(2, 12) + " and more"),
        (generate_text(3, 40) + " la" * 80, generate_text(3, 40) + " la" * 10),
        (generate_text(4, 50), generate_text(5, 50)),
    ],
    ids=["long", "short", "weighted", "unrelated"],
)
def test_signatures_estimate_similarity(pair):
    left, right = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(pa.array(pair), 5), 8192
    )
    exact = probability_jaccard(*map(shingles_of, pair))
    assert np.mean(left == right) == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([generate_text(i, 7 * i) for i in range(20)])
    batch_signatures = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(texts, 5), 64
    )
    for i, expected in enumerate(batch_signatures):
        shingles = probminhash.build_weighted_shingles(texts[i : i + 1], 5)
        assert probminhash.compute_signatures(shingles, 64).tolist() == [
            expected.tolist()
        ]


def test_clusters_edge_cases_and_threshold_boundary(spark):
    words_a = split_on_whitespace(generate_text("one", 104))
    words_b = split_on_whitespace(generate_text("other", 104))
    boundary_texts = [
        " ".join(words) for words in (words_a, words_a[:84], words_b, words_b[:83])
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*boundary_texts, "ONE", "\n".join(words_a).upper()], start=100),
    ]
    actual = collect_sorted_rows(near_duplicate_classes(documents(spark, rows)))
    assert {(101, 100), (103, 103), (104, 4), (105, 100), (3, 0), (None, None)} <= set(
        actual
    )
    assert_same_rows(actual, reference_clusters(rows))


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_matches_when_groups_span_many_tiles(spark):
    rows = make_near_duplicate_rows()
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=6000)
    )
    assert_same_rows(clusters_df, reference_clusters(rows))


def test_finds_all_matches_when_cluster_colours_collide(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_COLOURS", 2)
    rows = make_near_duplicate_rows()
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=6000)
    )
    assert_same_rows(clusters_df, reference_clusters(rows))


def test_large_borderline_clusters_avoid_all_pairs_comparison(spark, seats):
    rows = make_borderline_cluster_rows(300)
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=3000)
    )
    assert_same_rows(clusters_df, reference_clusters(rows))
    assert sum(seats) < 15 * len(rows)


def test_templated_pages_avoid_all_pairs_comparison(spark, seats):
    # With 160 shared shingles, two pages are near-duplicates if they add at most 40 words in total.
    template = generate_text("template", 164)
    extra_word_counts = {page: 12 + (page + 16) % 31 for page in range(6200)}
    rows = [
        (page, " ".join([template, *(f"{page}-{word}" for word in range(count))]))
        for page, count in extra_word_counts.items()
    ]
    expected = [
        (page, 0 if count <= 28 else page) for page, count in extra_word_counts.items()
    ]
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)
    assert sum(seats) < 15 * len(rows)


def test_sample_data_matches_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    assert_same_rows(near_duplicates(spark, sample_dir), reference_clusters(rows))


def test_keeps_one_row_per_cluster(spark):
    first, second, third = (generate_text(i, 200) for i in range(3))
    expected = [
        (1, first, "a"),
        (3, second, "a"),
        (4, third, None),
        (6, None, "a"),
        (None, first, "a"),
    ]
    duplicates = [(2, mutate_text(first, 1, 0), "a")] * 2
    duplicates += [(3, second, "a"), (3, second, "b"), (7, "", "a")]
    assert_same_rows(
        drop_near_duplicates(documents(spark, expected + duplicates)), expected
    )
