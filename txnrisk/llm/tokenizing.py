"""Token ids for packing and for token stores, from a ``tokenizers`` definition file.

Ids travel between operators as binary values: little-endian unsigned 32-bit integers, end to end.
"""

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnrisk.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    utf8_bytes,
)

TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 2**20
# Every Python worker has a memo, and holds it through whatever its executor runs afterwards.
_MEMO_BYTES = 12 * 2**20
# What a word costs in the memo besides its spelling and its ids: two offsets and its uses.
_ENTRY_BYTES = 16
_FADING = 0.75
# A space and Latin, Greek or Cyrillic letters, which the byte-level pattern leaves in one piece.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"
# Byte-level models spell a visible Latin-1 byte as itself, and the others from U+0100 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _HIDDEN_BYTES.index(byte) if byte in _HIDDEN_BYTES else byte)
    for byte in range(256)
)


class EncodedBatch(NamedTuple):
    """Documents as token ids: those of ``doc_ids[i]`` lie between ``offsets[i]`` and the next."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class DocumentEncoder:
    """A tokenizer that can be sent to tasks, and the id with which it ends every document.

    No other token is added and nothing is truncated. The string of a special token inside a text
    gives that token, as it does in the library.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode batches of ``doc_id`` and ``text`` in order, a few megabytes at a time."""
        tokenizer = _load_tokenizer(self._definition)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                ids, offsets = tokenizer.encode(batch["text"][rows])
                ended = np.insert(ids, offsets[1:], self._end_id)
                yield EncodedBatch(
                    batch["doc_id"][rows], ended, offsets + np.arange(len(offsets))
                )
        # The worker outlives the task, and its allocator would keep all that the slices took.
        pa.system_memory_pool().release_unused()


class _MemoisedTokenizer:
    """Remembers the library's ids for the most used words, where words cannot affect each other."""

    def __init__(self, definition: str):
        # A task has one core, so the library must not start a thread for every core it sees.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets around each."""
        if not self._by_word:
            self._forget()
            self._ask_library(texts)
            return np.array(self._ids, TOKEN_ID), np.array(self._offsets)
        if self._memo_bytes() > _MEMO_BYTES:
            self._forget_rare_words()
        data, text_offsets = utf8_bytes(texts)
        cuts = _find_safe_splits(data, text_offsets)
        words = binary_array(data, cuts).view(pa.string()).dictionary_encode()
        entries = self._look_up(words.dictionary)
        known_ids = np.asarray(self._ids)
        offsets = np.asarray(self._offsets)
        starts = offsets[entries]
        codes = words.indices.to_numpy()
        counts = (offsets[entries + 1] - starts)[codes]
        ids = known_ids[concat_ranges(starts[codes], counts)]
        return ids, lengths_to_offsets(counts)[np.searchsorted(cuts, text_offsets)]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """The memo's entry for each of some distinct words, after adding those that it lacks."""
        found = pc.index_in(self._words, words)
        entries = np.full(len(words), -1)
        entries[found.drop_null().to_numpy()] = pc.indices_nonzero(
            found.is_valid()
        ).to_numpy()
        missing = np.flatnonzero(entries < 0)
        entries[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        self._ask_library(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.pad(self._uses, (0, len(missing)))
        self._uses[entries] += 1
        # Each outgrown copy of the words is too small to be used again, but Arrow would keep it.
        pa.default_memory_pool().release_unused()
        return entries

    def _forget(self) -> None:
        # These two arrays grow in place, where NumPy's would be copied for every slice.
        self._ids, self._offsets = array(TOKEN_ID.char), array("q", [0])
        self._words, self._uses = pa.array([], pa.string()), np.zeros(0, np.float32)

    def _memo_bytes(self) -> int:
        spellings, _ = utf8_bytes(self._words)
        return (
            len(spellings)
            + len(self._ids) * TOKEN_ID.itemsize
            + len(self._words) * _ENTRY_BYTES
        )

    def _forget_rare_words(self) -> None:
        """Free half of the memo. The words found in most slices stay, and their uses fade."""
        offsets = np.asarray(self._offsets)
        counts = np.diff(offsets)
        sizes = (
            pc.binary_length(self._words).to_numpy()
            + counts * TOKEN_ID.itemsize
            + _ENTRY_BYTES
        )
        by_use = np.argsort(-self._uses, kind="stable")
        kept = by_use[np.cumsum(sizes[by_use]) <= _MEMO_BYTES // 2]
        ids = np.asarray(self._ids)[concat_ranges(offsets[kept], counts[kept])]
        self._ids = array(TOKEN_ID.char, ids.tobytes())
        self._offsets = array("q", lengths_to_offsets(counts[kept]).tobytes())
        self._words, self._uses = self._words.take(kept), self._uses[kept] * _FADING

    def _ask_library(self, texts: pa.Array) -> None:
        """Append the ids of texts. A plain word goes straight to the library's model."""
        ids, offsets = self._ids, self._offsets
        tokenize = self._library.model.tokenize
        encode = self._library.encode_batch_fast
        is_plain = pc.and_(pc.match_substring_regex(texts, _PLAIN_WORD), self._by_word)
        for text, plain in zip(texts.to_pylist(), is_plain.to_pylist()):
            if plain:
                spelled, _ = charmap_decode(text.encode(), "strict", _BYTE_ALPHABET)
                ids.extend([token.id for token in tokenize(spelled)])
            else:
                ids.extend(encode([text], add_special_tokens=False)[0].ids)
            offsets.append(len(ids))


def _find_safe_splits(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """The edges of the texts, and places where the byte-level pattern always splits.

    Those are before white space that follows something else, between a letter and punctuation, and
    between a single line feed and a letter.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_line_feed = data == ord("\n")
    ends_visible = data - ord("!") <= ord("~") - ord("!")
    # No character of two bytes from U+00C0 on is white space.
    ends_visible[1:] |= data[:-1] - 0xC3 <= 0xDF - 0xC3
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = ends_visible[:-1] & (is_line_feed | (data == ord(" ")))[1:]
    is_cut[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    is_cut[2:-1] |= ends_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    is_cut[text_offsets] = True
    return np.flatnonzero(is_cut)


def _encodes_words_independently(definition: dict) -> bool:
    """True if the parts of a text between its ``_safe_cuts`` give the same ids as the whole."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> _MemoisedTokenizer:
    """The tokenizer of a Python worker, which keeps its memo from task to task."""
    return _MemoisedTokenizer(definition)
