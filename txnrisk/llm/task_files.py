"""Binary files that tasks write to and read from shared storage.

A path is a mounted folder or a URI that Arrow can open, such as ``hdfs://``, ``s3://`` or
``gs://``.
"""

from collections.abc import Iterable
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from txnrisk.operators.skew import get_shuffle_partitions

_BUFFER_BYTES = 2**20


def publish(folder: str, stem: str, suffix: str, chunks: Iterable[bytes]) -> str:
    """Write a file under a hidden name, move it into place and return its name.

    The name ends with a digest of the content. So a task that runs twice leaves one file, and an
    attempt that lingers on a lost executor can never put other bytes under a name that is in use.
    """
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    draft = f"{path}/.draft-{uuid4().hex}"
    digest = xxhash.xxh3_64()
    stream = files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
                digest.update(chunk)
    except BaseException:
        files.delete_file(draft)
        raise
    name = f"{stem}-{digest.hexdigest()}{suffix}"
    files.move(draft, f"{path}/{name}")
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    files, path = FileSystem.from_uri(folder)
    return files.open_input_file(f"{path}/{name}")


def repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Spread rows that each name a file over the cluster, however small they are themselves."""
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(max(cores, get_shuffle_partitions(listing)))
