"""WARC 1.1 archives, compressed per record with a shared Zstandard dictionary.

One frame per record allows random access, but single records are too short to compress well. A
dictionary trained on similar records compensates for that. As specified in the IIPC's "Zstandard
Compression for WARC Files 1.0", every file begins with its dictionary in a skippable frame.

An archive is a directory. ``files`` contains the ``.warc.zst`` files, and the Parquet table
``index`` stores the location of every record. The index is written last and atomically, and only
the files it lists belong to the archive.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from struct import Struct
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import SLICE_BYTES, map_partitions, slice_by_bytes
from txnrisk.llm.id_sets import IdSet
from txnrisk.llm.task_files import repartition_file_listing, open_file, publish
from txnrisk.llm.texts import sanitize_text
from txnrisk.operators.skew import skew_safe_join
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import Snapshot

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = Struct("<II")
# Approximate header overhead per record.
_HEADER_BYTES = 512
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing pages to WARC files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The dictionary is trained on a
    hash-based sample of whole records, totalling about ``sample_bytes`` and at most twice that.
    Files roll over once they reach ``file_bytes``.
    """

    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    min_revisit_bytes: int = 100
    level: int = 3
    dictionary_bytes: int = 110 * 1024
    sample_bytes: int = 8 * 2**20
    file_bytes: int = 10**9


class WebArchive:
    """A WARC archive stored in a directory accessible to all executors."""

    def __init__(self, archive_dir: Location):
        self._index = archive_dir / "index"
        self._files = (archive_dir / "files").uri()

    def write(self, pages: DataFrame, config: ArchiveConfig | None = None) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``, unless the index exists.

        Among pages with the same large payload, the smallest id gets a response record and the
        others get revisit records. Duplicate rows produce duplicate records. Null HTML becomes an
        empty payload, and a page with a null id is never a revisit target. A missing URL becomes
        ``urn:page:<id>``, and URL characters not allowed in a header are percent-encoded. If there
        are too few records to train a dictionary, the files are written without one.
        """
        if self._index.exists():
            return
        config, files_uri = config or ArchiveConfig(), self._files
        captures = pages.select(
            col("page_id").cast("long"),
            sanitize_text("url").alias("url"),
            sanitize_text("html").cast("binary").alias("payload"),
        ).withColumn("digest", sha2("payload", 256))
        size = length("payload").alias("size")
        total_bytes = coalesce(F.sum(col("size") + _HEADER_BYTES), lit(1))
        with (
            Snapshot(
                captures.select("page_id", "url", "digest", size), total=total_bytes
            ) as metadata,
            Snapshot(_find_original_pages(metadata.rows, config)) as originals,
        ):
            sample_fraction = config.sample_bytes / metadata.measured["total"]
            dictionary = _train_dictionary(captures, sample_fraction, config)
            joined_df = _with_originals(captures, metadata, originals)
            index_df = map_partitions(
                joined_df,
                lambda batches: _write_files(batches, files_uri, dictionary, config),
                _INDEX_SCHEMA,
            )
            write_once(index_df, self._index)

    def index(self) -> DataFrame:
        """Return each record's ``page_id`` and its frame's ``file``, ``offset`` and ``length``."""
        return self._index.spark.read.parquet(str(self._index))

    def records(self) -> DataFrame:
        """Read all records with a sequential scan of each file. Revisits have an empty ``payload``."""
        files_uri = self._files

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                with open_file(files_uri, name) as file:
                    reader = _read_dictionary(file).stream_reader(
                        file, read_across_frames=True
                    )
                    yield from _parse_records(io.BufferedReader(reader))

        files_df = repartition_file_listing(self.index().select("file").distinct())
        return map_partitions(
            files_df,
            lambda batches: _to_record_batches(read_files(batches)),
            _RECORD_SCHEMA,
        )

    def fetch(self, index_df: DataFrame) -> DataFrame:
        """Fetch the records for the given index rows, reading only their frames."""
        files_uri = self._files

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for name, file_rows in groupby(rows, itemgetter("file")):
                with open_file(files_uri, name) as file:
                    decompress = _read_dictionary(file).decompress
                    for row in file_rows:
                        frame = file.read_at(row["length"], row["offset"])
                        yield from _parse_records(io.BytesIO(decompress(frame)))

        sorted_df = index_df.select("file", "offset", "length").sortWithinPartitions(
            "file", "offset"
        )
        return map_partitions(
            sorted_df,
            lambda batches: _to_record_batches(read_frames(batches)),
            _RECORD_SCHEMA,
        )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the ``payload_bytes`` and SHA-256 ``payload_digest`` of each record's full payload.

    Revisits take both from the response they reference, whose page id is given in ``refers_to``.
    """
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    metadata = Snapshot(records.withColumns(payload_stats).drop("payload", "url"))
    responses = metadata.rows.filter("record_type != 'revisit'")
    revisits = metadata.rows.filter("record_type = 'revisit'").drop(*payload_stats)
    response_lookup = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_stats
    )
    with Snapshot(revisits.select("refers_to_record").distinct()) as target_ids:
        targets = Snapshot(
            target_ids.narrow(response_lookup, "refers_to_record").distinct()
        )
    resolved = skew_safe_join(
        revisits, targets.rows, ["refers_to_record"], "left", targets.is_small
    )
    all_records = responses.unionByName(resolved, allowMissingColumns=True)
    return all_records.select("page_id", *payload_stats, "record_type", "refers_to")


def _find_original_pages(metadata_df: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Return the lowest-id page for each duplicated payload of at least ``min_revisit_bytes``."""
    original = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    eligible_df = metadata_df.filter(col("size") >= config.min_revisit_bytes)
    digest_counts = eligible_df.groupBy("digest").agg(
        original, count("*").alias("pages")
    )
    return digest_counts.filter("pages > 1").drop("pages")


def _with_originals(
    captures: DataFrame, metadata: Snapshot, originals: Snapshot
) -> DataFrame:
    """Add the ``original`` page to each capture whose payload is duplicated.

    If the join needs a shuffle, pages with unique payloads bypass it where possible.
    """
    if not originals.is_small:
        duplicate_ids = IdSet(
            skew_safe_join(metadata.rows, originals.rows, ["digest"], "semi"), "page_id"
        )
        if duplicate_ids.is_small:
            joined_df = skew_safe_join(
                duplicate_ids.narrow(captures), originals.rows, ["digest"], "left"
            )
            return joined_df.unionByName(
                duplicate_ids.without(captures), allowMissingColumns=True
            )
    return skew_safe_join(
        captures, originals.rows, ["digest"], "left", originals.is_small
    )


def _train_dictionary(
    captures: DataFrame, sample_fraction: float, config: ArchiveConfig
) -> bytes:
    """Train a Zstandard dictionary on sampled captures. Return empty bytes if there are too few."""
    uniform_hash = pmod(xxhash64("page_id", "url"), lit(2**53)) / 2**53
    # The trainer holds the sample in memory, and one huge page must not dominate it.
    within_size_limit = length("payload") <= config.sample_bytes // 64
    samples = []
    remaining_bytes = 2 * config.sample_bytes
    for capture in (
        captures.filter((uniform_hash < sample_fraction) & within_size_limit)
        .distinct()
        .toLocalIterator()
    ):
        samples.append(_serialise_record(capture.asDict(), config))
        remaining_bytes -= len(samples[-1])
        if remaining_bytes < 0:
            break
    try:
        zstd_dict = zstandard.train_dictionary(
            config.dictionary_bytes, sorted(samples), k=1024, d=8, level=config.level
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


def _serialise_record(capture: Mapping, config: ArchiveConfig) -> bytes:
    """Serialise a capture as a WARC response or revisit record."""
    original = capture.get("original")
    digest = capture["digest"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else capture["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": f"{config.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target(capture),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": fields["WARC-Date"],
        }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{page['url']}#{page['page_id']}:{digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target(page: Mapping) -> str:
    return quote(page["url"], safe=punctuation) or f"urn:page:{page['page_id']}"


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    files_uri: str,
    dictionary: bytes,
    config: ArchiveConfig,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's captures to WARC files and yield their index rows."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(config.level, zstd_dict, write_checksum=True)
    dict_frame = (
        dictionary
        and _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary
    )

    def generate_frames(
        captures: Iterator[dict], index_rows: list[tuple]
    ) -> Iterator[bytes]:
        yield dict_frame
        offset = len(dict_frame)
        for capture in captures:
            frame = compressor.compress(_serialise_record(capture, config))
            index_rows.append((capture["page_id"], offset, len(frame)))
            yield frame
            offset += len(frame)
            if offset >= config.file_bytes:
                break

    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    remaining = (row for chunk in chunks for row in chunk.to_pylist())
    for file_idx, first in enumerate(remaining):
        stem = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}"
        file_rows = []
        name = publish(
            files_uri,
            stem,
            ".warc.zst",
            generate_frames(chain([first], remaining), file_rows),
        )
        yield pa.record_batch(
            [*zip(*file_rows), [name] * len(file_rows)], _INDEX_SCHEMA
        )


def _read_dictionary(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the file's records, leaving the file positioned at the first one."""
    magic, size = _SKIPPABLE_HEADER.unpack(file.read(_SKIPPABLE_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(size)))


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {version[:20]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} is cut off")
        yield (
            int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
            fields["warc-type"],
            fields["warc-record-id"],
            fields.get("warc-refers-to"),
            fields.get("warc-target-uri"),
            block.partition(b"\r\n\r\n")[2],
        )


def _to_record_batches(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    for first in records:
        batch, batch_bytes = [], 0
        for record in chain([first], records):
            batch.append(record)
            batch_bytes += _HEADER_BYTES + len(record[-1])
            if batch_bytes >= SLICE_BYTES:
                break
        yield pa.record_batch(list(zip(*batch)), _RECORD_SCHEMA)
