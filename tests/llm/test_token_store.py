"""Test token store round trips with sequential and random-access reads."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    BYTE_LEVEL_TOKENIZER,
    documents,
    unpack_token_ids,
    library_ids,
    make_edge_case_rows,
    records,
)
from txnrisk.llm import addressable_codes
from txnrisk.llm.addressable_codes import DacReader
from txnrisk.llm.plans import read_corpus_table, stored_tokens, tokenizer_file
from txnrisk.llm.task_files import publish
from txnrisk.llm.token_store import TokenStore
from txnrisk.llm.tokenizing import TOKEN_ID, DocumentEncoder, EncodedBatch


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


def generate_skewed_ids(count: int, bits: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(0, 2 ** rng.integers(0, bits + 1, count)).astype(TOKEN_ID)


def encode_shard(ids: np.ndarray) -> bytes:
    return b"".join(
        addressable_codes.encode(
            EncodedBatch(pa.array([1]), ids, np.array([0, len(ids)]))
        )
    )


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 32), st.integers(0, 99), st.data())
def test_ids_round_trip_for_any_range_and_bit_width(count, bits, seed, data):
    ids = generate_skewed_ids(count, bits, seed)
    reader = DacReader(pa.BufferReader(encode_shard(ids)))
    assert reader.documents().ids.tolist() == ids.tolist()
    start = data.draw(st.integers(0, count - 1))
    length = data.draw(st.integers(0, count - start))
    assert reader.read(start, length).tolist() == ids[start : start + length].tolist()


def test_encoding_is_smaller_than_varints_and_point_lookups_read_few_bytes():
    ids = generate_skewed_ids(200_000, 16)
    file = ByteCountingFile(encode_shard(ids))
    assert len(addressable_codes.find_optimal_widths(ids)) > 1
    varint_bytes = (
        len(ids) + np.count_nonzero(ids >= 2**7) + np.count_nonzero(ids >= 2**14)
    )
    assert len(file.getvalue()) < varint_bytes
    reader = DacReader(pa.PythonFile(file, "r"))
    for position in (0, 511, 512, int(ids.argmax()), len(ids) - 1):
        file.bytes_read = 0
        assert reader.read(position).item() == ids[position]
        assert file.bytes_read < 600


def test_reader_rejects_wrong_file_format():
    with pytest.raises(ValueError, match="not a file"):
        DacReader(pa.BufferReader(b"PAR1" * 20))


def test_edge_cases_round_trip_across_shards(spark, folder):
    rows = make_edge_case_rows()
    store = TokenStore(folder / "a folder with spaces")
    encoder = DocumentEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=0)
    store.write(documents(spark, rows), encoder, shard_tokens=100)
    store.write(documents(spark, [(1, "a finished store stays as it is")]), encoder)

    stored_rows = sorted(records(store.documents()), key=lambda row: row["start"])
    assert_same_rows(
        [(row["doc_id"], unpack_token_ids(row["ids"])) for row in stored_rows],
        [(doc_id, [*library_ids(text), 0]) for doc_id, text in rows],
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in stored_rows] == [None, None, *non_null_doc_ids]
    end_offsets = list(accumulate(row["n_tokens"] for row in stored_rows))
    assert [row["start"] for row in stored_rows] == [0, *end_offsets[:-1]]
    assert store.shards().count() > 5

    all_tokens = [
        token for row in stored_rows for token in unpack_token_ids(row["ids"])
    ]
    valid_positions = {
        *range(0, len(all_tokens), 9973),
        *end_offsets[:-1],
        *(end - 1 for end in end_offsets),
    }
    positions_df = spark.createDataFrame(
        pa.table({"position": [*valid_positions, 0, -1, len(all_tokens), None]})
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, all_tokens[position]) for position in valid_positions],
    )


def test_sample_data_round_trips_across_partitions(spark, sample_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    expected, start = [], 0
    docs = read_corpus_table(spark, sample_dir).select("doc_id", "text")
    for doc_id, text in sorted(collect_sorted_rows(docs)):
        ids = np.array([*library_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_tokens(spark, sample_dir), expected)


def test_publish_is_atomic_and_idempotent(tmp_path):
    def yield_then_fail():
        yield b"first"
        raise OSError("the executor is lost")

    with pytest.raises(OSError, match="lost"):
        publish(tmp_path.as_uri(), "shard", ".bin", yield_then_fail())
    names = {
        publish(tmp_path.as_uri(), "shard", ".bin", [b"first", b"last"])
        for _ in range(2)
    }
    assert [path.name for path in tmp_path.iterdir()] == list(names)
