"""Test that packed sequences contain every token exactly once, with little padding."""

import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import wraps

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    BYTE_LEVEL_TOKENIZER,
    DOCUMENT_SCHEMA,
    documents,
    unpack_token_ids,
    library_ids,
    make_edge_case_rows,
    generate_text,
    records,
)
from txnrisk.llm.packing import PackingConfig, pack, unpack
from txnrisk.llm.plans import packed_pieces, read_corpus_table, tokenizer_file
from txnrisk.llm.tokenizing import TOKEN_ID, DocumentEncoder


@pytest.fixture(scope="module")
def encoder() -> DocumentEncoder:
    return DocumentEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=1)


@pytest.fixture
def lengths_packed(spark, encoder):
    """Provide a helper that packs documents of given lengths in order and lists piece lengths per sequence."""

    def pack_lengths(lengths: list[int], packing: PackingConfig) -> list[list[int]]:
        rows = [
            {"doc_id": i, "text": " a" * (length - 1)}
            for i, length in enumerate(lengths)
        ]
        sequences = pack(
            make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1), encoder, packing
        )
        lengths_df = sequences.sort("sequence_id").select("pieces.length")
        return [row.length for row in lengths_df.collect()]

    return pack_lengths


def test_selects_best_fit_window_and_emits_fullest(lengths_packed):
    no_split_config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert lengths_packed([5, 7, 2, 6, 4, 5], no_split_config) == [
        [7, 2],
        [6, 4],
        [5, 5],
    ]


def test_splits_document_to_respect_max_padding(lengths_packed):
    low_padding_config = PackingConfig(length=10, open_windows=1, max_padding=1)
    assert lengths_packed([9, 8, 7, 23], low_padding_config) == [
        [9],
        [8, 2],
        [10],
        [10],
        [5, 3],
    ]


@pytest.mark.parametrize(
    "packing", [PackingConfig(), PackingConfig(64, 3, 2, merge_partitions=2)]
)
def test_packs_each_token_exactly_once_for_edge_cases(spark, encoder, packing):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (i, generate_text(i, rng.randrange(400))) for i in range(100, 300)
    ]
    sequences = pack(documents(spark, rows), encoder, packing)

    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in records(unpack(sequences))
        for position, token in enumerate(unpack_token_ids(piece["ids"]), piece["start"])
    )
    docs_with_eos = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in docs_with_eos
        for indexed_token in enumerate(ids)
    )
    sequence_rows = records(sequences)
    assert len({row["sequence_id"] for row in sequence_rows}) == len(sequence_rows)
    for row in sequence_rows:
        size = row["n_tokens"]
        assert (
            size
            == len(unpack_token_ids(row["ids"]))
            == sum(piece["length"] for piece in row["pieces"])
        )
        assert (
            row["padding"]
            == (0 if size.bit_count() == 1 else packing.length - size)
            >= 0
        )
    num_merge_groups = -(-3 // packing.merge_partitions)
    assert (
        sum(
            packing.length - row["n_tokens"] > packing.max_padding
            for row in sequence_rows
        )
        <= num_merge_groups
    )


def test_sample_data_padding_is_under_one_percent(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir).select("doc_id", "text")
        )
    )
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = defaultdict(int)
    pieces = records(packed_pieces(spark, sample_dir))
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == tokens_per_sequence[piece["sequence_id"]]
        tokens_per_sequence[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = np.array([*library_ids(texts[piece["doc_id"]]), 1], "<u4")
        assert (piece["start"], piece["doc_tokens"]) == (
            tokens_per_doc[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            ids[piece["start"] :][: piece["length"]]
        )
        tokens_per_doc[piece["doc_id"]] += piece["length"]
    assert tokens_per_doc == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }
    assert max(tokens_per_sequence.values()) == 2048
    assert sum(tokens_per_sequence.values()) > 0.99 * 2048 * len(tokens_per_sequence)


def test_merge_holds_one_copy_of_token_ids_in_memory(
    spark, encoder, configure, monkeypatch
):
    peak_bytes = spark.sparkContext.accumulator(0)
    apply_in_arrow = GroupedData.applyInArrow

    def apply_with_memory_tracing(groups: GroupedData, merge, schema):
        def stop_tracing() -> None:
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        def trace_until_exhausted(batches):
            yield from batches
            stop_tracing()

        @wraps(merge)
        def traced_merge(key, partial_sequences):
            tracemalloc.start()
            merged = merge(key, partial_sequences)
            if isinstance(merged, Iterator):
                return trace_until_exhausted(merged)
            stop_tracing()
            return merged

        return apply_in_arrow(groups, traced_merge, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_with_memory_tracing)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    num_docs, tokens_per_doc = 2000, 2040
    docs = spark.range(num_docs, numPartitions=1).selectExpr(
        "id AS doc_id", f"repeat(' a', {tokens_per_doc - 1}) AS text"
    )
    sequences = pack(docs, encoder, PackingConfig(open_windows=num_docs))
    assert (
        collect_sorted_rows(sequences.select("n_tokens"))
        == [(tokens_per_doc,)] * num_docs
    )
    assert 1 < peak_bytes.value / (num_docs * tokens_per_doc * TOKEN_ID.itemsize) < 1.5


def test_arrow_batch_size_does_not_affect_sequences(spark, encoder, configure):
    docs = documents(spark, [(i, generate_text(i, 5 + i % 40)) for i in range(100)])
    packing = PackingConfig(length=128, open_windows=8)
    expected = records(pack(docs, encoder, packing).sort("sequence_id"))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert records(pack(docs, encoder, packing).sort("sequence_id")) == expected


def test_config_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="positive"):
        PackingConfig(open_windows=0)
