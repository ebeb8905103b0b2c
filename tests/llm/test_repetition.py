"""Test the repetition rules against a brute-force reference."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    records,
    split_on_whitespace,
)
from txnrisk.llm.plans import read_corpus_table, repetition_verdicts
from txnrisk.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    find_longest_repeats,
    repetition_report,
    build_suffix_array,
)


def find_repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(size)}


def reference_repetition_stats(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    num_chars = sum(map(len, words))
    num_repeated_words = len(find_repeated_ngram_positions(words, 3))
    return (
        doc_id,
        len(words),
        num_chars,
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
        sum(len(words[i]) for i in find_repeated_ngram_positions(words, 5))
        / max(num_chars, 1),
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_and_longest_repeats_match_reference(symbols):
    terminated = [*symbols, -1]
    starts = range(len(symbols) + 1)
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        starts, key=lambda i: terminated[i:]
    )
    expected = [
        max(
            len(commonprefix([terminated[i:], terminated[j:]]))
            for j in starts
            if j != i
        )
        for i in range(len(symbols))
    ]
    assert find_longest_repeats(np.array(symbols, np.int64)).tolist() == expected


def test_edge_case_metrics_match_reference(spark):
    rows = [*make_edge_case_rows(), (77, "a#b <c>\n \n \na#b <c>\na#b <c> \n\n")]
    report_df = repetition_report(documents(spark, rows))
    metrics_df = report_df.drop("kept", "longest_repeat", "repeated_spans")
    assert_same_rows(metrics_df, [reference_repetition_stats(*row) for row in rows])


def test_sample_data_metrics_match_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    metrics_df = repetition_verdicts(spark, sample_dir).drop("kept", "longest_repeat")
    assert_same_rows(metrics_df, [reference_repetition_stats(*row) for row in rows])


def test_spans_merge_overlapping_repeats_within_document_boundaries(spark):
    rows = [(1, "a b c x a b c a b y z"), (2, "a b c"), (3, "a a a"), (4, "a a a")]
    docs = documents(spark, rows).coalesce(1)
    report = records(repetition_report(docs, RepetitionRules(min_repeat_words=2)))
    actual = {
        row["doc_id"]: (
            row["longest_repeat"],
            [(span["start"], span["stop"]) for span in row["repeated_spans"]],
        )
        for row in report
    }
    assert actual == {
        1: (3, [(0, 3), (4, 9)]),
        2: (0, []),
        3: (2, [(0, 3)]),
        4: (2, [(0, 3)]),
    }


def test_rejects_documents_just_past_each_threshold(spark):
    def make_text(num_repeated: int, num_words: int) -> str:
        words = [f"{i:05d}" for i in range(num_words - num_repeated)]
        return " ".join(words + words[:num_repeated])

    accepted = [make_text(0, 50), make_text(20, 100), make_text(200, 5000)]
    rejected = [make_text(0, 49), make_text(21, 100), make_text(201, 5000), None]
    docs = documents(spark, enumerate(accepted + rejected))
    assert collect_sorted_rows(drop_repetitive(docs).select("doc_id")) == [
        (0,),
        (1,),
        (2,),
    ]
