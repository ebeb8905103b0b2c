"""Test that each corpus pipeline stage processes the output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    generate_text,
    records,
)
from txnrisk.storage.workspace import RUN_NAME_SETTING, get_work_folder


@pytest.fixture
def folder_with(spark, tmp_path):
    """Provide a helper that writes rows to a documents table and returns the data directory."""

    def write_documents(rows: list[tuple]) -> str:
        documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)

    return write_documents


def test_pipeline_end_to_end(spark, folder_with, configure, tmp_path, monkeypatch):
    clean_rows = [
        (i, generate_text(i, 300), "big" if i < 28 else None) for i in range(30)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], "big"),
        (101, clean_rows[29][1] + " again", "big"),
        clean_rows[5],
    ]
    low_quality_rows = [
        (i, text, "big") for i, text in enumerate(EDGE_CASE_TEXTS, start=200)
    ]
    data_dir = folder_with(clean_rows + duplicate_rows + low_quality_rows)
    configure(RUN_NAME_SETTING, tmp_path.name)
    pieces = records(corpus_pipeline.run(spark, data_dir))

    filtered, deduplicated, mixed = (
        collect_sorted_rows(
            spark.read.parquet(str(get_work_folder(spark, "corpus") / name))
        )
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (filtered, deduplicated) == (
        collect_sorted_rows(clean_rows + duplicate_rows),
        collect_sorted_rows(clean_rows),
    )
    assert set(mixed) <= set(clean_rows)
    assert Counter(source for _, _, source in mixed) == {"big": 24, None: 6}
    packed_counts = Counter()
    expected_counts = Counter()
    for piece in pieces:
        packed_counts[piece["doc_id"]] += piece["length"]
    for doc_id, text, _ in mixed:
        expected_counts[doc_id] += len(library_ids(text)) + 1
    assert packed_counts == expected_counts

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert records(corpus_pipeline.run(spark, data_dir)) == pieces


def test_cli_writes_empty_output_when_all_documents_are_filtered_out(
    spark, folder_with
):
    data_dir = folder_with([(1, "too short", "web")])
    corpus_pipeline.main(["--data", data_dir, "--target", f"{data_dir}/pieces"])
    assert collect_sorted_rows(spark.read.parquet(f"{data_dir}/pieces")) == []
