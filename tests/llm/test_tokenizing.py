"""Test that cached per-word encoding produces the same token IDs as encoding whole texts."""

import tracemalloc
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    BYTE_LEVEL_TOKENIZER,
    EDGE_CASE_TEXTS,
    library_ids,
    generate_text,
)
from txnrisk.llm import tokenizing
from txnrisk.llm.plans import tokenizer_file
from txnrisk.llm.tokenizing import DocumentEncoder

FRAGMENTS = [
    *"  \n\n\t\r,.'aZ9é×ßя日 \u0085 \x1f",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


def encode_texts(encoder: DocumentEncoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids[start:stop].tolist()
        for _, ids, offsets in encoder.encode([batch])
        for start, stop in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def encoder() -> DocumentEncoder:
    return DocumentEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=7)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_encoding_matches_reference_for_any_text(encoder, texts):
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_encodes_all_one_and_two_byte_characters_at_word_boundaries(encoder):
    texts = [
        f"a{char} b{char}{char}c, {char}\nd{char}  {char}"
        for char in map(chr, range(0x800))
    ]
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_cache_eviction_does_not_affect_encoding(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 1000)
    texts = [generate_text(i, 80, vocabulary=300) for i in range(20)]
    assert encode_texts(encoder, texts) == [[*library_ids(text), 7] for text in texts]


def test_cache_eviction_retains_recurring_words(encoder, monkeypatch):
    cache_misses = []
    original_encode = tokenizing._MemoisedTokenizer._ask_library

    def record_cache_misses(tokenizer, words: pa.Array) -> None:
        cache_misses.extend(words.to_pylist())
        original_encode(tokenizer, words)

    monkeypatch.setattr(
        tokenizing._MemoisedTokenizer, "_ask_library", record_cache_misses
    )
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    tokenizing._load_tokenizer.cache_clear()
    for i in range(50):
        text = f"{generate_text(i, 20)} everywhere"
        assert encode_texts(encoder, [text]) == [[*library_ids(text), 7]]
    assert cache_misses.count(" everywhere") == 1


def test_retained_memory_is_bounded_with_unique_words(encoder):
    tokenizing._load_tokenizer.cache_clear()
    baseline_arrow_bytes = pa.total_allocated_bytes()
    max_retained_bytes = 0
    tracemalloc.start()
    try:
        for task in range(8):
            # Synthetic words that encode to nearly one token per byte.
            encode_texts(
                encoder, [f"{task}-{number}{'ꙮ' * 100}" for number in range(2000)]
            )
            retained_bytes = (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_arrow_bytes
            )
            max_retained_bytes = max(max_retained_bytes, retained_bytes)
    finally:
        tracemalloc.stop()
    assert max_retained_bytes < 18 * 2**20


def test_normalising_tokenizer_encodes_whole_texts():
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:]
    actual = encode_texts(DocumentEncoder(tokenizer_file(name), end_id=0), texts)
    assert actual == [[*library_ids(text, name), 0] for text in texts]
