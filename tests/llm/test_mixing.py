"""Tests that source mixing meets hand-computed targets and is deterministic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    records,
    split_on_whitespace,
)
from txnrisk.llm.mixing import (
    Mixture,
    cycling_weights,
    mix_sources,
    mixing_report,
    named_weights,
)
from txnrisk.llm.plans import MIXTURE, source_mixture


def make_corpus(spark, doc_counts: dict[str | None, int]):
    """Build a corpus with the given number of two-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(i, "two words", source) for i, source in enumerate(sources)]
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    # The weights are 1, 2, 3, 1 and 2. "b" hits its cap immediately; "a" hits its cap only after
    # the excess from "b" is redistributed.
    docs = make_corpus(spark, {"B": 400, "a": 80, "b": 10, "é": 310, None: 200})
    grouped_report = mixing_report(docs, MIXTURE).groupBy(
        "source", "source_size", "target"
    )
    actual = collect_sorted_rows(
        grouped_report.agg(F.min("copies"), F.max("copies"), F.sum("taken"))
    )
    share_per_weight = (2000 - 480 - 60) / 4
    assert_same_rows(
        [row[:-1] for row in actual],
        [
            ("B", 800, share_per_weight, 0, 1),
            ("a", 160, 480.0, 3, 3),
            ("b", 20, 60.0, 3, 3),
            ("é", 620, share_per_weight, 0, 1),
            (None, 400, 2 * share_per_weight, 1, 2),
        ],
    )
    assert all(
        sampled == pytest.approx(target, rel=0.02)
        for _, _, target, _, _, sampled in actual
    )


def test_fractional_sampling_is_unbiased_and_deterministic_per_seed(spark):
    docs = make_corpus(spark, {"a": 4000, "b": 4000, "c": 10})
    weights = named_weights({"a": 13, "b": 7})

    def mix_and_collect(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            mix_sources(df, Mixture(weights, seed=seed, tries=1))
        )

    baseline = mix_and_collect(docs, seed=0)
    assert (
        baseline
        == mix_and_collect(docs.repartition(5), seed=0)
        != mix_and_collect(docs, seed=1)
    )
    counts = Counter(source for _, _, source in baseline)
    assert counts == pytest.approx({"a": 5206, "b": 2803}, abs=100)


def test_edge_case_output_matches_reported_copy_counts(spark):
    rows = [
        (*row, "silent" if not split_on_whitespace(row[1]) else str(row[0])[:1])
        for row in make_edge_case_rows()
    ]
    docs = documents(spark, rows)
    report = records(mixing_report(docs, MIXTURE))
    sizes = [(row["doc_id"], row["size"]) for row in report]
    assert_same_rows(
        sizes, [(doc_id, len(split_on_whitespace(text))) for doc_id, text, _ in rows]
    )
    emitted = [
        (row[0], len(split_on_whitespace(row[1])))
        for row in collect_sorted_rows(mix_sources(docs, MIXTURE))
    ]
    reported = [size for size, row in zip(sizes, report) for _ in range(row["copies"])]
    assert_same_rows(emitted, reported)
    assert {row["copies"] for row in report if row["source"] == "silent"} == {0}


def test_volume_is_capped_by_max_repeats(spark):
    mixture = Mixture(cycling_weights(1, 9), volume=10, max_repeats=2)
    assert mix_sources(make_corpus(spark, {"a": 5, "b": 7}), mixture).count() == 24


def test_sample_data_meets_targets_within_tolerance(spark, sample_dir):
    report_df = source_mixture(spark, sample_dir)
    totals = collect_sorted_rows(
        report_df.groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    assert sum(row[2] for row in totals) == pytest.approx(sum(row[1] for row in totals))
    assert all(
        sampled == pytest.approx(target, rel=0.1) for _, _, target, sampled in totals
    )
    assert report_df.filter("taken > 3 * size").isEmpty()
