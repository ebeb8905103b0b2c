"""Pack documents into training sequences using bounded-space online bin packing.

Each partition keeps a fixed number of sequences open. A document goes to the best-fit open
sequence, and if none has enough space the fullest is evicted (Csirik and Johnson, "Bounded
space on-line bin packing: best is better than first", 2001). Only the sequences that are still open
at the end of a partition are shuffled, to be merged with those of neighbouring partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, inline, when

from txnrisk.llm.arrays import SLICE_BYTES, map_partitions
from txnrisk.llm.texts import select_id_and_text
from txnrisk.llm.tokenizing import TOKEN_ID, DocumentEncoder
from txnrisk.storage.workspace import Snapshot

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "is_leftover": pa.bool_(),
    }
)
# A sequence id is task_id * 2^32 plus a counter. Merge task ids start at 2^30.
_COUNT_BITS = 32
_FIRST_MERGE_TASK_ID = 2**30
_BATCH_TOKENS = SLICE_BYTES // TOKEN_ID.itemsize
_FREE_SPACE_KEY = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence ``length`` and packing density.

    Each task keeps up to ``open_windows`` sequences open, and each merge combines the leftovers of
    ``merge_partitions`` tasks. Rather than emit a sequence with more than ``max_padding`` unused
    positions, the packer splits a document to fill it. With ``max_padding >= length``, only
    documents longer than ``length`` are split.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16
    merge_partitions: int = 64

    def __post_init__(self):
        if (
            min(self.length, self.open_windows, self.merge_partitions) < 1
            or self.max_padding < 0
        ):
            raise ValueError(f"sizes must be positive: {self}")


def pack(
    docs: DataFrame, encoder: DocumentEncoder, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    The output columns are ``sequence_id``, ``n_tokens``, ``padding``, ``ids`` and ``pieces``.

    Every token belongs to exactly one piece. An empty text encodes to just the EOS token, and
    duplicate rows and rows with a null ``doc_id`` are packed as usual. ``ids`` is not padded;
    ``padding`` is the number of tokens a data loader adds, which is zero if ``n_tokens`` is a power
    of two. Sequence ids are unique but not consecutive. Output is deterministic for the same input
    partitions.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            _Piece(doc_id, 0, stop - start, token_ids[start:stop].data)
            for doc_ids, token_ids, offsets in encoder.encode(batches)
            for doc_id, (start, stop) in zip(
                doc_ids.to_pylist(), pairwise(offsets.tolist())
            )
        )
        windows = _pack_online(documents, config)
        return _to_record_batches(windows, TaskContext.get().partitionId(), config)

    def merge_group(
        key: tuple[pa.Scalar, ...], leftovers: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        windows = _merge_leftovers(_sequences_to_windows(leftovers, config), config)
        return _to_record_batches(
            windows, _FIRST_MERGE_TASK_ID + key[0].as_py(), config
        )

    packed_df = Snapshot(
        map_partitions(select_id_and_text(docs), pack_partition, _SEQUENCE_SCHEMA)
    ).rows
    group_key = expr(
        f"shiftright(sequence_id, {_COUNT_BITS}) div {config.merge_partitions}"
    )
    merged_df = (
        packed_df.filter("is_leftover")
        .groupBy(group_key)
        .applyInArrow(merge_group, packed_df.schema)
    )
    padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        config.length - col("n_tokens")
    )
    return (
        packed_df.filter("NOT is_leftover")
        .union(merged_df)
        .select("sequence_id", "n_tokens", padding.alias("padding"), "ids", "pieces")
    )


def unpack(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with that piece's token ``ids``.

    ``start`` is the piece's token offset in its document, and ``offset`` is that in its sequence.
    """
    token_bytes = TOKEN_ID.itemsize
    piece_ids = expr(
        f"substring(ids, offset * {token_bytes} + 1, length * {token_bytes})"
    )
    return sequences_df.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )


class _Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview


class _Window:
    """A buffer for a sequence that is being filled."""

    def __init__(self, config: PackingConfig):
        self.room = config.length
        self.pieces: list[_Piece] = []
        self.is_leftover = False

    @classmethod
    def of(cls, row: dict, config: PackingConfig) -> "_Window":
        window = cls(config)
        token_ids = memoryview(row["ids"]).cast(TOKEN_ID.char)
        for piece in row["pieces"]:
            piece_ids = token_ids[piece["offset"] : piece["offset"] + piece["length"]]
            window.take(
                _Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], piece_ids)
            )
        return window

    def take(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits and return the remainder."""
        # Copy the slice so that an open window does not keep a whole batch of documents in memory.
        head = memoryview(bytes(piece.ids[: self.room])).cast(TOKEN_ID.char)
        self.pieces.append(piece._replace(ids=head))
        self.room -= len(head)
        return piece._replace(start=piece.start + len(head), ids=piece.ids[len(head) :])

    def as_row(self, sequence_id: int) -> tuple:
        piece_metadata, offset = [], 0
        for doc_id, start, doc_tokens, token_ids in self.pieces:
            piece_metadata.append((doc_id, start, len(token_ids), doc_tokens, offset))
            offset += len(token_ids)
        token_ids = b"".join(piece.ids for piece in self.pieces)
        return sequence_id, offset, token_ids, piece_metadata, self.is_leftover


def _pack_online(
    documents: Iterable[_Piece], config: PackingConfig
) -> Iterator[_Window]:
    windows: list[_Window] = []
    for document in documents:
        yield from _place(document, windows, config.open_windows, config)
    for window in windows:
        window.is_leftover = True
        yield window


def _place(
    piece: _Piece, windows: list[_Window], max_open_windows: int, config: PackingConfig
) -> Iterator[_Window]:
    """Add a piece to the open ``windows`` (kept sorted fullest first) and yield any that close."""
    while piece.ids:
        best_fit_idx = bisect_left(windows, len(piece.ids), key=_FREE_SPACE_KEY)
        if best_fit_idx < len(windows):
            window = windows.pop(best_fit_idx)
        elif len(windows) < max_open_windows or len(piece.ids) >= config.length:
            window = _Window(config)
        elif windows[0].room > config.max_padding:
            window = windows.pop(0)
        else:
            yield windows.pop(0)
            continue
        piece = window.take(piece)
        if window.room:
            insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window


def _sequences_to_windows(
    batches: Iterable[pa.RecordBatch], config: PackingConfig
) -> Iterator[_Window]:
    """Rebuild windows in ``sequence_id`` order, streaming batches to avoid holding tokens twice."""
    rows = (row for batch in batches for row in batch.to_pylist())
    windows_by_id = {row["sequence_id"]: _Window.of(row, config) for row in rows}
    return (windows_by_id.pop(sequence_id) for sequence_id in sorted(windows_by_id))


def _merge_leftovers(
    leftovers: Iterable[_Window], config: PackingConfig
) -> Iterator[_Window]:
    """Repeatedly repack the emptiest window into the others until at most one remains open."""
    windows = sorted(leftovers, key=_FREE_SPACE_KEY)
    while len(windows) > 1:
        emptiest = windows.pop()
        pieces = sorted(emptiest.pieces, key=lambda piece: -len(piece.ids))
        if (
            windows[-1].room < len(pieces[0].ids)
            and emptiest.room <= config.max_padding
        ):
            yield emptiest
            continue
        for piece in pieces:
            yield from _place(piece, windows, 1, config)
    yield from windows


def _to_record_batches(
    windows: Iterator[_Window], task_id: int, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    rows = (
        window.as_row(seq_id)
        for seq_id, window in enumerate(windows, task_id << _COUNT_BITS)
    )
    while batch := list(islice(rows, _BATCH_TOKENS // config.length + 1)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch, pa.struct(_SEQUENCE_SCHEMA))
        )
