"""The token store file format: directly addressable codes (DACs).

Each token id is split into chunks, least significant bits first. Level 0 stores the first chunk of
every id, and a continuation bitmap marks the ids with more chunks. Level 1 stores the second chunks
of only those ids, and so on. An id's *rank*, the number of set bits before its own, is its position
on the next level, and a directory of cumulative counts provides it in constant time. This allows
random access to any id without decoding its neighbours (Brisaboa, Ladra and Navarro, "DACs:
Bringing direct access to variable-length codes", 2013).

All numbers except the chunks are little-endian 64-bit integers. The file layout is:

- ``TOKDAC01``, the document count, the count of leading documents with null ids, the level count
- per level, the chunk width in bits and the chunk count
- the id of each document, then each document's exclusive end offset in tokens
- per level, its chunks and, except on the last level, its bitmap and rank directory

Chunks and bitmaps are packed least significant bit first and padded to whole 512-entry blocks.
"""

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import lengths_to_offsets
from txnrisk.llm.tokenizing import TOKEN_ID, EncodedBatch

_MAGIC = b"TOKDAC01"
_INT64 = np.dtype("<i8")
_BLOCK_ENTRIES = 512
_BLOCK_BYTES = _BLOCK_ENTRIES // 8
# Per-entry overhead of the continuation bitmap and rank directory.
_CONTINUATION_BITS = 1 + 8 * _INT64.itemsize / _BLOCK_ENTRIES


def encode(documents: EncodedBatch) -> Iterator[bytes]:
    """Yield the sections of a DAC file. Documents with a null id must come first."""
    doc_ids, values, offsets = documents
    widths = find_optimal_widths(values)
    level_headers, sections = [], []
    for level, width in enumerate(widths, start=1):
        level_headers += [width, len(values)]
        sections.append(_pack(_pad_to_block_size(values & (2**width - 1)), width))
        if level < len(widths):
            values = values >> width
            has_next_chunk = values != 0
            bitmap = np.packbits(_pad_to_block_size(has_next_chunk), bitorder="little")
            popcounts = np.bitwise_count(bitmap.reshape(-1, _BLOCK_BYTES)).sum(axis=1)
            sections += [
                bitmap.tobytes(),
                _pack_int64(lengths_to_offsets(popcounts)[:-1]),
            ]
            values = values.compress(has_next_chunk)
    yield _MAGIC + _pack_int64(
        [len(doc_ids), doc_ids.null_count, len(widths), *level_headers]
    )
    yield _pack_int64(doc_ids.fill_null(0)) + _pack_int64(offsets[1:])
    yield from sections


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimize the file size."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 2**bit) for bit in range(1, max_bits)),
    ]

    @cache
    def find_best_split(start_bit: int) -> tuple[float, tuple[int, ...]]:
        candidates = [
            (counts_by_bit[start_bit] * (max_bits - start_bit), (max_bits - start_bit,))
        ]
        for width in range(1, max_bits - start_bit):
            cost, widths = find_best_split(start_bit + width)
            candidates.append(
                (
                    counts_by_bit[start_bit] * (width + _CONTINUATION_BITS) + cost,
                    (width, *widths),
                )
            )
        return min(candidates)

    return find_best_split(0)[1]


class _Level(NamedTuple):
    """A level's chunk width and the file offsets of its three sections."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class DacReader:
    """Random-access reader for a DAC file that reads only the bytes each request needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self._count, self._unnamed, num_levels = self._read_numbers(
            len(_MAGIC), 3
        ).tolist()
        level_headers = self._read_numbers(
            len(_MAGIC) + 3 * _INT64.itemsize, 2 * num_levels
        )
        self._documents = len(_MAGIC) + 3 * _INT64.itemsize + level_headers.nbytes
        self._levels: list[_Level] = []
        level_offset = self._documents + 2 * self._count * _INT64.itemsize
        for width, num_entries in level_headers.reshape(-1, 2).tolist():
            num_blocks = -(-num_entries // _BLOCK_ENTRIES)
            bitmap_offset = level_offset + num_blocks * _BLOCK_BYTES * width
            directory_offset = bitmap_offset + num_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, level_offset, bitmap_offset, directory_offset)
            )
            level_offset = directory_offset + num_blocks * _INT64.itemsize

    def documents(self) -> EncodedBatch:
        """Read all documents in the file."""
        doc_ids, end_offsets = self._read_numbers(
            self._documents, 2 * self._count
        ).reshape(2, -1)
        nullable_ids = pa.array(doc_ids, mask=np.arange(self._count) < self._unnamed)
        offsets = np.append(0, end_offsets)
        return EncodedBatch(nullable_ids, self.read(0, int(offsets[-1])), offsets)

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Read ``count`` token ids from any ``start`` position, with one rank query per level."""
        return self._read_from_level(0, start, count)

    def _read_from_level(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._read_entries(level.chunks, level.width, start, count).astype(
            TOKEN_ID
        )
        if depth + 1 < len(self._levels):
            continuation_indices = np.flatnonzero(
                self._read_entries(level.bitmap, 1, start, count)
            )
            if len(continuation_indices):
                high_bits = self._read_from_level(
                    depth + 1, self._rank(level, start), len(continuation_indices)
                )
                values[continuation_indices] |= high_bits << level.width
        return values

    def _rank(self, level: _Level, position: int) -> int:
        block, bit_offset = divmod(position, _BLOCK_ENTRIES)
        block_rank = self._read_numbers(
            level.directory + block * _INT64.itemsize, 1
        ).item()
        prefix_bits = self._read_entries(
            level.bitmap, 1, position - bit_offset, bit_offset
        )
        return block_rank + int(np.count_nonzero(prefix_bits))

    def _read_entries(
        self, section_offset: int, width: int, start: int, count: int
    ) -> np.ndarray:
        group, skipped = divmod(start, 8)
        packed = self._file.read_at(
            (skipped + count + 7) // 8 * width, section_offset + group * width
        )
        return _unpack(np.frombuffer(packed, np.uint8), width)[
            skipped : skipped + count
        ]

    def _read_numbers(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * _INT64.itemsize, offset), _INT64, count
        )


def _pack_int64(values) -> bytes:
    return np.asarray(values, _INT64).tobytes()


def _pad_to_block_size(entries: np.ndarray) -> np.ndarray:
    return np.pad(entries, (0, -len(entries) % _BLOCK_ENTRIES))


def _pack(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes."""
    words = np.zeros((len(chunks) // 8, (width + 7) // 8), "<u8")
    for slot in range(8):
        word, shift = divmod(slot * width, 64)
        column = chunks[slot::8].astype(np.uint64)
        words[:, word] |= column << shift
        if shift + width > 64:
            words[:, word + 1] |= column >> (64 - shift)
    return words.view(np.uint8)[:, :width].tobytes()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return np.unpackbits(packed, bitorder="little").view(bool)
    words = np.zeros((len(packed) // width, (width + 7) // 8), "<u8")
    words.view(np.uint8)[:, :width] = packed.reshape(-1, width)
    chunks = np.empty(8 * len(words), TOKEN_ID)
    for slot in range(8):
        word, shift = divmod(slot * width, 64)
        column = words[:, word] >> shift
        if shift + width > 64:
            column |= words[:, word + 1] << (64 - shift)
        chunks[slot::8] = column & (2**width - 1)
    return chunks
