"""Working storage that outlives any executor: folders below ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from struct import Struct
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_min_sketch, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from txnrisk.storage.files import Location, Scratch

# Session config: the name of a run over one data folder. Rerunning a plan under the same name
# resumes from its existing state and tables.
RUN_NAME_SETTING = "spark.txnrisk.runName"
# Session config: the broadcast threshold, in bytes of row data.
BROADCAST_BYTES_SETTING = "spark.txnrisk.broadcast.maxBytes"
_BROADCAST_BYTES = 32 * 2**20
_FIELD_BYTES = 8
_KEY_COUNTERS = 256
# Heuristic: a Parquet file is rarely this many times larger than the data selected from it.
_FILE_BYTES_PER_BROADCAST_BYTE = 16

_enclosing_block: ContextVar[ExitStack | None] = ContextVar(
    "enclosing_block", default=None
)


def is_local_master(spark: SparkSession) -> bool:
    """Return True for a ``local`` master, where all tasks run in the driver process."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_work_folder(spark: SparkSession, purpose: str) -> Location:
    """Return the folder for a job's state and tables. It is new unless a run name is configured."""
    run_name = spark.conf.get(RUN_NAME_SETTING, None) or uuid4().hex
    return _get_shared_folder(spark) / f"txnrisk-{purpose}-{run_name}"


def _get_shared_folder(spark: SparkSession) -> Location:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_master(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnrisk-"))
        root = spark.sparkContext.getCheckpointDir()
    return Location(spark, root)


def may_broadcast(spark: SparkSession, size: int) -> bool:
    """Return True if ``size`` bytes of row data are within the broadcast threshold."""
    return size <= int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return True if ``rows`` can be broadcast. This scans them, so they must be cheap to read."""
    return may_broadcast(rows.sparkSession, rows.agg(_total_bytes(rows)).first()[0])


def table_fits_broadcast(rows: DataFrame) -> bool:
    """Check ``fits_broadcast`` for a table query, skipping the scan if its files are too large."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    may_fit = may_broadcast(
        rows.sparkSession, estimated_bytes // _FILE_BYTES_PER_BROADCAST_BYTE
    )
    return may_fit and fits_broadcast(rows)


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """On exit, delete every snapshot that this thread created inside the ``with`` block."""
    with ExitStack() as stack:
        stack.callback(_enclosing_block.reset, _enclosing_block.set(stack))
        yield


class Snapshot:
    """An intermediate result materialised to working storage, with metrics collected on write.

    Writing truncates the lineage, so query plans do not grow in loops and a lost executor costs
    one task. The observed size determines whether the rows may be broadcast. When used as a
    context manager, a snapshot deletes its files on exit.
    """

    def __init__(self, rows: DataFrame, *keys: str, **metrics: Column):
        """Write the rows. ``metrics`` are extra aggregates whose values are stored in ``measured``.

        ``most_per_key`` is an upper bound on the row count for any value of ``keys``.
        """
        spark = rows.sparkSession
        metrics = {"rows": count("*"), "bytes": _total_bytes(rows), **metrics}
        if keys:
            metrics["key_counters"] = _key_count_sketch(keys)
        observation = Observation()
        observed = rows.observe(
            observation, *[expr.alias(key) for key, expr in metrics.items()]
        )
        self._folder = Scratch(_get_shared_folder(spark), "txnrisk-snapshot")
        if stack := _enclosing_block.get():
            stack.callback(self.discard)
        observed.write.parquet(str(self._folder))

        self.rows = spark.read.schema(rows.schema).parquet(str(self._folder))
        self.measured = dict(observation.get)
        self.count = self.measured["rows"]
        self.most_per_key = (
            _max_sketch_count(self.measured["key_counters"]) if keys else self.count
        )
        self.is_small = may_broadcast(spark, self.measured["bytes"])

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the snapshot's files. ``rows`` cannot be read afterwards."""
        self._folder.discard()

    def narrow(self, table: DataFrame, key: str) -> DataFrame:
        """Semi-join a large table, with few rows per key, to this snapshot on ``key``.

        If the snapshot is small, its keys are broadcast to avoid shuffling the table.
        """
        keys = self.rows.select(key)
        return table.join(
            broadcast(keys) if self.is_small else keys.distinct(), key, "semi"
        )


def _total_bytes(rows: DataFrame) -> Column:
    size_exprs = [f"{_FIELD_BYTES * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
        elif isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _key_count_sketch(keys: Sequence[str]) -> Column:
    """Build a count-min sketch of depth one, in which colliding keys share a counter."""
    return count_min_sketch(
        xxhash64(*keys), eps=2 / _KEY_COUNTERS, confidence=0.5, seed=0
    )


def _max_sketch_count(sketch: bytes) -> int:
    # A serialised sketch ends with its counters, as big-endian longs.
    counters = Struct(f">{_KEY_COUNTERS}q")
    return max(counters.unpack(sketch[-counters.size :]))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across actions in a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
