"""Compact, random-access storage for a corpus as one contiguous sequence of token ids.

A store is a directory. ``shards`` contains the data files in ``addressable_codes`` format, and the
``manifest`` Parquet table records each shard's start offset in the sequence. The manifest is
committed last and atomically, and only the files it lists belong to the store.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from txnrisk.llm import addressable_codes
from txnrisk.llm.addressable_codes import DacReader
from txnrisk.llm.arrays import binary_array, map_partitions, lengths_to_offsets
from txnrisk.llm.task_files import repartition_file_listing, open_file, publish
from txnrisk.llm.texts import select_id_and_text
from txnrisk.llm.tokenizing import DocumentEncoder, EncodedBatch
from txnrisk.operators.skew import with_window_aggregates, sum_of
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import Snapshot

_SHARD_SCHEMA = pa.schema(
    {"file": pa.string(), "n_docs": pa.int64(), "n_tokens": pa.int64()}
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKEN_SCHEMA = pa.schema({"position": pa.int64(), "token_id": pa.int64()})
# Bin size, in tokens, for the range join that matches positions to shards.
_SPLIT_TOKENS = 2**22


class TokenStore:
    """A token store backed by a directory accessible to all executors."""

    def __init__(self, root_dir: Location):
        self._manifest = root_dir / "manifest"
        self._shards = (root_dir / "shards").uri()

    def write(
        self, docs: DataFrame, encoder: DocumentEncoder, shard_tokens: int = 2**22
    ) -> None:
        """Write all rows in ascending ``doc_id`` order. No-op if the store is already committed.

        Null ids sort first, and ties are broken by a hash of the text. An empty text is stored as
        just the end-of-document token. Shards hold whole documents and are flushed on reaching
        ``shard_tokens``, which bounds task memory. The texts are shuffled once.
        """
        if self._manifest.exists():
            return
        shards_dir = self._shards

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(
                _group_into_shards(encoder.encode(batches), shard_tokens)
            ):
                stem = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}"
                file_name = publish(
                    shards_dir, stem, ".dac", addressable_codes.encode(shard)
                )
                yield pa.record_batch(
                    [[file_name], [len(shard.doc_ids)], [len(shard.ids)]], _SHARD_SCHEMA
                )

        sort_keys = ["doc_id", xxhash64("text")]
        sorted_df = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with Snapshot(map_partitions(sorted_df, write_shards, _SHARD_SCHEMA)) as shards:
            offset_aggs = {"start": sum_of(col("n_tokens"))}
            manifest_df = with_window_aggregates(
                shards.rows, [], ["file"], before=offset_aggs, at_most=shards.count
            )
            write_once(manifest_df, self._manifest)

    def shards(self) -> DataFrame:
        """Read the manifest, with columns ``file``, ``n_docs``, ``n_tokens`` and ``start``."""
        return self._manifest.spark.read.parquet(str(self._manifest))

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global offset), ``n_tokens`` and ``ids``."""
        shards_dir = self._shards

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (row for batch in batches for row in batch.to_pylist()):
                with open_file(shards_dir, shard["file"]) as file:
                    doc_ids, ids, offsets = DacReader(file).documents()
                starts = shard["start"] + offsets[:-1]
                columns = [
                    doc_ids,
                    starts,
                    np.diff(offsets),
                    binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, _DOCUMENT_SCHEMA)

        return map_partitions(
            repartition_file_listing(self.shards()), read_shards, _DOCUMENT_SCHEMA
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, skipping any out of range.

        Each lookup takes a few small reads, regardless of shard size.
        """
        shards_dir = self._shards

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (file_name, start), rows in groupby(
                    batch.to_pylist(), itemgetter("file", "start")
                ):
                    positions = [row["position"] for row in rows]
                    with open_file(shards_dir, file_name) as file:
                        reader = DacReader(file)
                        ids = [
                            reader.read(position - start).item()
                            for position in positions
                        ]
                    yield pa.record_batch([positions, ids], _TOKEN_SCHEMA)

        first_bin = f"start div {_SPLIT_TOKENS}"
        last_bin = f"(start + n_tokens) div {_SPLIT_TOKENS}"
        shard_bins_df = self.shards().selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS stretch"
        )
        matched_df = (
            positions_df.selectExpr(
                "position", f"position div {_SPLIT_TOKENS} AS stretch"
            )
            .distinct()
            .join(shard_bins_df, "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        return map_partitions(
            matched_df.sortWithinPartitions("position"), read_tokens, _TOKEN_SCHEMA
        )


def _group_into_shards(
    batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Group whole documents into shards, closing each shard once it reaches ``shard_tokens``."""
    buffer: list[EncodedBatch] = []
    remaining_capacity = shard_tokens
    for doc_ids, ids, offsets in batches:
        while len(doc_ids):
            n_docs = min(
                int(np.searchsorted(offsets, remaining_capacity)), len(doc_ids)
            )
            n_tokens = offsets[n_docs]
            buffer.append(
                EncodedBatch(doc_ids[:n_docs], ids[:n_tokens], offsets[: n_docs + 1])
            )
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_tokens:]
            offsets = offsets[n_docs:] - n_tokens
            remaining_capacity -= n_tokens
            if remaining_capacity <= 0:
                yield _concatenate(buffer)
                buffer, remaining_capacity = [], shard_tokens
    if buffer:
        yield _concatenate(buffer)


def _concatenate(batches: list[EncodedBatch]) -> EncodedBatch:
    doc_ids, ids, offsets = zip(*batches)
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return EncodedBatch(
        pa.concat_arrays(doc_ids), np.concatenate(ids), lengths_to_offsets(lengths)
    )
