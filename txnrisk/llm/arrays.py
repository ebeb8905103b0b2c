"""Helpers for running NumPy and Arrow code on executors, over size-bounded slices of text rows."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 2**20
# Per-row overhead, excluding the text. It caps the rows per slice even if all texts are empty.
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def _configure_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers, installed or not, and limit the batch size.

    Each batch is held off-heap twice, by the executor and by its worker. In the worker, Arrow
    shares NumPy's allocator so that each can reuse memory the other has freed. A batch size or
    allocator already configured on the session takes precedence.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice at a time. It must return one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in slice_by_bytes(texts)])

    _configure_workers(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(text)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Configure the workers for this package and apply ``func`` with ``mapInArrow``."""
    _configure_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    cumulative_bytes = utf8_bytes(texts)[1] + _ROW_BYTES * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and their ``len(texts) + 1`` boundary offsets."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


class Words(NamedTuple):
    """Flattened, dictionary-encoded words of a text batch; ``codes`` index into ``spellings``."""

    codes: np.ndarray
    owners: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    flattened = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(flattened), 0)
    encoded = flattened.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return Words(encoded.indices.to_numpy(), row_indices.to_numpy(), encoded.dictionary)
