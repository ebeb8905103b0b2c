"""Test web archive round trips and WARC format compliance. All pages are synthetic."""

import struct
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PySparkException

from tests.builders import make_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import generate_text, records
from txnrisk.llm.plans import ARCHIVED_PAGES_SQL, archived_pages, read_corpus_table
from txnrisk.llm.warc import ArchiveConfig, WebArchive, resolve_revisits
from txnrisk.storage.workspace import BROADCAST_BYTES_SETTING

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


@pytest.fixture
def archive_of(spark, folder):
    """Provide a helper that writes (page_id, url, html) rows to a web archive."""

    def write_archive(rows: list[tuple]) -> WebArchive:
        archive = WebArchive(folder)
        archive.write(
            make_df(
                spark, [dict(zip(PAGE_SCHEMA, row)) for row in rows], PAGE_SCHEMA
            ).repartition(3)
        )
        return archive

    return write_archive


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        archived_pages(spark, sample_dir), ARCHIVED_PAGES_SQL, sample_dir
    )


@pytest.mark.parametrize("broadcast", ["originals", "ids", "nothing"])
def test_long_duplicate_payloads_become_revisits_of_lowest_page_id(
    archive_of, request, configure, broadcast
):
    if broadcast != "originals":
        request.getfixturevalue("as_if_large")
    if broadcast == "ids":
        configure(BROADCAST_BYTES_SETTING, 100)
    below_threshold = "é" * 49 + "x"
    at_threshold = "é" * 50
    shared_html = generate_text("common", 90)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        (1, None, None),
        (2, "", None),
        (3, below_threshold, None),
        (4, below_threshold, None),
    ]
    cases += [
        (6, at_threshold, 5),
        (5, at_threshold, None),
        (5, at_threshold, None),
        (None, at_threshold, 5),
    ]
    cases += [
        (7, fake_header, None),
        (8, generate_text("long", 500_000), None),
        (None, "x" * 200, None),
    ]
    cases += [
        (-1, shared_html, None),
        *((page_id, shared_html, -1) for page_id in range(10, 70)),
    ]
    archive = archive_of(
        [(page_id, f"http://a.test/{page_id}", html) for page_id, html, _ in cases]
    )

    def make_expected_row(
        page_id: int | None, html: str | None, original_id: int | None
    ) -> tuple:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    assert_same_rows(
        resolve_revisits(archive.records()),
        [make_expected_row(*case) for case in cases],
    )
    revisits_df = archive.records().filter("record_type = 'revisit'")
    assert set(collect_sorted_rows(revisits_df.select("payload"))) == {(b"",)}


def test_null_and_unsafe_urls_produce_valid_headers(archive_of):
    archive = archive_of(
        [(1, None, "a"), (2, "http://a.test/é b\r\nWARC-Type: revisit", "b")]
    )
    assert collect_sorted_rows(archive.records().select("url", "record_type")) == [
        ("http://a.test/%C3%A9%20b%0D%0AWARC-Type:%20revisit", "response"),
        ("urn:page:1", "response"),
    ]


def test_file_contains_dictionary_and_one_frame_per_record(
    spark, sample_dir, folder, tmp_path
):
    pages = read_corpus_table(spark, sample_dir, "pages")
    archive = WebArchive(folder)
    archive.write(pages, ArchiveConfig(dictionary_bytes=2**14, file_bytes=100_000))
    html_by_id = dict(collect_sorted_rows(pages.select("page_id", "html")))
    index_entries = records(archive.index())
    assert len({entry["file"] for entry in index_entries}) > 2

    size_without_dictionary = 0
    for entry in index_entries:
        content = (tmp_path / "files" / entry["file"]).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[entry["offset"] :][: entry["length"]]
        header = zstandard.get_frame_parameters(frame)
        assert header.has_checksum and header.dict_id == dictionary.dict_id() != 0
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
        )
        assert record.endswith(
            f"\r\n\r\n{html_by_id[entry['page_id']]}\r\n\r\n".encode()
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert (
        sum(entry["length"] for entry in index_entries) < 0.8 * size_without_dictionary
    )

    fetched_df = archive.fetch(archive.index().filter("page_id IN (3, 200)"))
    expected = [(page_id, html_by_id[page_id].encode()) for page_id in (3, 200)]
    assert_same_rows(fetched_df.select("page_id", "payload"), expected)


def test_reading_corrupt_file_raises(archive_of, tmp_path):
    archive = archive_of([(1, "http://a.test/", generate_text(0, 300))])
    (path,) = (tmp_path / "files").iterdir()
    # Deliberately corrupt the file by zeroing its last 60 bytes.
    path.write_bytes(path.read_bytes()[:-60] + bytes(60))
    with pytest.raises(PySparkException):
        archive.records().collect()
