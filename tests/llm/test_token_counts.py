"""Test that the transducer's token counts match the tokenizer's."""

import base64
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import SENTENCEPIECE_MODEL, documents, make_edge_case_rows
from txnrisk.llm.plans import read_corpus_table, token_counts, tokenizer_file
from txnrisk.llm.token_counts import compile_model, count_tokens, run_transducer
from txnrisk.llm.transducer import Transducer, Vocabulary


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(tokenizer_file(SENTENCEPIECE_MODEL)))


@pytest.fixture(scope="module")
def transducer() -> Transducer:
    return compile_model(tokenizer_file(SENTENCEPIECE_MODEL).read_bytes())


def reference_token_counts(
    tokenizer: SentencePieceProcessor, rows: list[tuple]
) -> list[tuple]:
    rows_with_counts = [
        (doc_id, text or "", len(tokenizer.encode(text or ""))) for doc_id, text in rows
    ]
    return [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in rows_with_counts
    ]


def reference_bpe_count(text: str, ranks: dict[str, int]) -> int:
    symbols = list(text and f"▁{text}")
    while merges := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(pairwise(symbols))
        if left + right in ranks
    ]:
        i = min(merges)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return sum(1 if symbol in ranks else len(symbol.encode()) for symbol in symbols)


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=4), st.integers(0, 6), min_size=8
    ),
    st.lists(st.text("aé▁", max_size=40) | st.text("aé▁x"), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_counts_match_reference_with_tied_or_unordered_ranks(ranks, texts, chunk_bytes):
    counts = run_transducer(Transducer(Vocabulary(ranks)), pa.array(texts), chunk_bytes)
    assert counts.tolist() == [reference_bpe_count(text, ranks) for text in texts]


@settings(deadline=None)
@given(
    texts=st.lists(st.text() | st.text("the in=-\n\r▁"), min_size=1),
    chunk_bytes=st.integers(1, 40),
)
def test_counts_match_sentencepiece_for_any_text_and_chunk_size(
    library, transducer, texts, chunk_bytes
):
    counts = run_transducer(transducer, pa.array(texts), chunk_bytes)
    assert counts.tolist() == [len(ids) for ids in library.encode(texts)]


def test_counts_texts_without_spaces_before_and_after_clear(library, transducer):
    random_text = base64.b64encode(random.Random(0).randbytes(9000)).decode()
    texts = [random_text, "=" * 100_003, "x" + "ab" * 50_001]
    for _ in range(2):
        counts = run_transducer(transducer, pa.array(texts))
        assert counts.tolist() == [len(ids) for ids in library.encode(texts)]
        transducer.clear()


def test_counts_edge_cases_and_token_limit_boundary(spark, library):
    rows = [
        *make_edge_case_rows(),
        (90, " ".join("a" * 4096)),
        (91, " ".join("a" * 4097)),
    ]
    counts = count_tokens(documents(spark, rows), tokenizer_file(SENTENCEPIECE_MODEL))
    assert_same_rows(counts, reference_token_counts(library, rows))


def test_sample_data_matches_reference(spark, library, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir).select("doc_id", "text")
    )
    assert_same_rows(
        token_counts(spark, sample_dir), reference_token_counts(library, rows)
    )


def test_rejects_model_with_normalisation():
    # Protobuf uses the last value of a field, so the appended bytes enable whitespace removal.
    normalising_model = tokenizer_file(SENTENCEPIECE_MODEL).read_bytes() + bytes(
        [0x1A, 2, 0x20, 1]
    )
    with pytest.raises(ValueError, match="leave texts as they are"):
        compile_model(normalising_model)
