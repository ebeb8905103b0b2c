"""Exact token counts without tokenizing, by running a compiled transducer over chunks of text.

All chunks in a batch are processed in lockstep, one byte per step, so the number of steps does not
depend on text length. Each chunk is summarized by a *state map* from its entry state to its exit
state and emitted token count. State maps compose associatively, so a parallel prefix scan combines
them for each text (Mytkowicz, Musuvathi and Schulte, "Data-parallel finite-state machines", 2014).
No shuffle is needed.
"""

from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from txnrisk.llm.arrays import map_texts, lengths_to_offsets, utf8_bytes
from txnrisk.llm.texts import sanitize_text
from txnrisk.llm.transducer import BOUNDARY, END, START, Transducer, Vocabulary

_CHUNK_BYTES = 192
# This many preceding bytes are almost always enough to predict a chunk's entry state.
_WARMUP_BYTES = 16
# Each state uses 1 KB of the transition table. Workers clear the table once it exceeds this limit.
_MAX_STATES = 2**17
_STATE_BITS = 32
# Detects models that case-fold, normalize Unicode, strip whitespace or omit the prefix space.
_PROBE_TEXT = " A  ﬁ\té "


def count_tokens(
    docs: DataFrame, model_file: str | Path, token_limit: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each input row.

    Counts match SentencePiece without BOS and EOS tokens; an empty text has 0 tokens. Rows with a
    duplicate or null ``doc_id`` are counted normally. Raises ``ValueError`` unless the model is a
    BPE model with byte fallback and no normalization.
    """
    model = Path(model_file).read_bytes()
    compile_model(model)
    n_tokens = map_texts(sanitize_text(), partial(_count_slice, model=model), "long")
    return docs.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    ).withColumn("over_limit", col("n_tokens") > token_limit)


@lru_cache(maxsize=1)
def compile_model(model: bytes) -> Transducer:
    """Compile a model to a transducer and validate it against SentencePiece on sampled pieces."""
    processor = SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    ids = [
        id_
        for id_ in range(len(processor))
        if not any(check(id_) for check in reserved_checks)
    ]
    ranks = {processor.id_to_piece(id_): -processor.get_score(id_) for id_ in ids}
    has_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    if not has_fallback or processor.normalize(
        _PROBE_TEXT
    ) != f" {_PROBE_TEXT}".replace(" ", "▁"):
        raise ValueError(
            "the model must have byte fallback and leave texts as they are"
        )
    transducer = Transducer(Vocabulary(ranks))
    sample_text = "".join(list(ranks)[:: len(ranks) // 200 + 1])
    if run_transducer(transducer, pa.array([sample_text]))[0] != len(
        processor.encode(sample_text)
    ):
        raise ValueError("the model does not encode by plain byte-pair merges")
    return transducer


def _count_slice(texts: pa.Array, model: bytes) -> pa.Array:
    transducer = compile_model(model)
    if len(transducer) > _MAX_STATES:
        transducer.clear()
    return pa.array(run_transducer(transducer, texts))


class _StateMaps(NamedTuple):
    """One transition per chunk and candidate entry state, sorted by ``entered``.

    ``entered`` packs the chunk index and entry state into one integer key. ``left`` packs the next
    chunk's index and the exit state in the same way.
    """

    entered: np.ndarray
    left: np.ndarray
    emitted: np.ndarray


def run_transducer(
    transducer: Transducer, texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> np.ndarray:
    """Return the number of tokens in each text."""
    chunks, chunk_offsets = _chunk_texts(texts, chunk_bytes)
    maps = _build_state_maps(transducer, chunks)
    suffix_sums = _compose_state_maps(maps)[
        np.searchsorted(maps.entered, chunk_offsets << _STATE_BITS | START)
    ]
    return -np.diff(suffix_sums)


def _chunk_texts(texts: pa.Array, chunk_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with at least one END; return one byte row per chunk and per-text offsets."""
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    chunk_counts = sizes // chunk_bytes + 1
    run_lengths = np.column_stack([sizes, chunk_counts * chunk_bytes - sizes]).ravel()
    is_text = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
    padded = np.full(len(is_text), END, np.uint8)
    padded[is_text] = data
    return padded.reshape(-1, chunk_bytes), lengths_to_offsets(chunk_counts)


def _build_state_maps(transducer: Transducer, chunks: np.ndarray) -> _StateMaps:
    """Map each chunk's predicted entry state, then any other exit state of the preceding chunk."""
    predicted, _ = _run_chunks(
        transducer, np.full(len(chunks) - 1, BOUNDARY), chunks[:-1, -_WARMUP_BYTES:]
    )
    predicted = np.append(START, predicted)
    pending_keys = np.arange(len(chunks)) << _STATE_BITS | predicted
    seen_keys = np.array([len(chunks) << _STATE_BITS | START])
    maps = []
    while len(pending_keys):
        chunk_indices, states = np.divmod(pending_keys, 2**_STATE_BITS)
        states, emitted = _run_chunks(transducer, states, chunks[chunk_indices])
        maps.append(
            _StateMaps(
                pending_keys, (chunk_indices + 1) << _STATE_BITS | states, emitted
            )
        )
        seen_keys = np.append(seen_keys, pending_keys)
        chunk_indices, states = np.divmod(
            np.setdiff1d(maps[-1].left, seen_keys), 2**_STATE_BITS
        )
        # Chunks in a long run of one character share the same misprediction, so retry them together.
        retry_keys = [
            np.flatnonzero(predicted == expected) << _STATE_BITS | actual
            for expected, actual in set(zip(predicted[chunk_indices], states))
        ]
        pending_keys = np.setdiff1d(
            np.concatenate([pending_keys, *retry_keys]), seen_keys
        )
    entry_keys, exit_keys, emitted = map(np.concatenate, zip(*maps))
    order = np.argsort(entry_keys)
    return _StateMaps(entry_keys[order], exit_keys[order], emitted[order])


def _run_chunks(
    transducer: Transducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    states, n_tokens = states.astype(np.uint32), np.zeros(len(states), np.uint32)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        n_tokens += emitted
    return states, n_tokens.astype(np.int64)


def _compose_state_maps(maps: _StateMaps) -> np.ndarray:
    """Return the token count from each entry to the end of the batch, plus a trailing 0 sentinel.

    Uses pointer jumping: each pass composes every map with its successor, doubling its span.
    """
    end = len(maps.entered)
    successors = np.append(np.searchsorted(maps.entered, maps.left), end)
    emitted = np.append(maps.emitted, 0)
    while successors.min() < end:
        emitted = emitted + emitted[successors]
        successors = successors[successors]
    return emitted
