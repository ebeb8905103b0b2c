"""Base class for streaming jobs: checkpointing, commit IDs and idempotent batch replay."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.columns import with_non_foldable_constant
from txnrisk.operators.skew import HOT_KEY_ROWS_SETTING
from txnrisk.sources.captures import BatchQueue, Capture
from txnrisk.storage.files import Location
from txnrisk.storage.workspace import is_local_master, temporary_snapshots

# Job input: a message stream (e.g. from a broker), a captured topic, or a batch queue.
Source = DataFrame | Capture | BatchQueue

# Applied unless already set on the session.
_DEFAULT_SETTINGS = {
    # RocksDB keeps state off-heap, and changelog checkpointing writes only the changes per commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Each micro-batch is replanned, so hot-key splitting needs more rows to pay off than in batch.
    HOT_KEY_ROWS_SETTING: "100000",
}

# No-data micro-batches would advance the watermark, so an idle period could make rows late.
_FIXED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# For checkpoints on local disk, where Hadoop already writes checksums and Spark's default rename
# implementation spawns several shell processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Serialize query startup so that one job cannot inherit another's session defaults.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that process a message stream in micro-batches.

    All state needed to resume is stored under ``folder``. After a restart, Spark replays the last
    batch with the same commit ID, which the job's tables use to skip duplicate writes.
    """

    output_mode = "append"
    # True if results depend on batch boundaries. Captures are then batched by ``batch_no``.
    follows_batches = False
    # True if the job needs an extra final batch to flush pending results.
    needs_closing_batch = False

    def __init__(self, folder: Location):
        self.folder = folder

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, including any stateful Spark operators."""
        return messages

    @abstractmethod
    def process(self, batch: DataFrame, commit_id: str) -> None:
        """Process one micro-batch of the prepared stream."""

    @abstractmethod
    def has_finished(self, commit_id: str) -> bool:
        """Return True if the batch's final write has been committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all completed batches."""

    def settings(self) -> dict[str, str]:
        """Return the default Spark settings for the query's session."""
        spark = self.folder.spark
        settings = dict(_DEFAULT_SETTINGS)
        if self.folder.local_path():
            settings.update(_LOCAL_DISK_SETTINGS)
        if is_local_master(spark):
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return settings

    def run(self, source: Source, every: str | None = None) -> Self:
        """Process all available messages, or run indefinitely with trigger interval ``every``.

        Returns the job so that callers can read its tables.
        """
        with self.running(source, every) as queries:
            await_queries(queries, for_ever=bool(every))
        return self

    @contextmanager
    def running(
        self, source: Source, every: str | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Run the job until the context exits, yielding its queries in pipeline order."""
        with ExitStack() as stack:
            upstream_queries = []
            if isinstance(source, Capture) and self.follows_batches:
                capture, source = source, BatchQueue(self.folder / "queue")
                batcher = _CaptureFileBatcher(self.folder / "arrivals", source)
                if capture.location.is_file():
                    source.put(capture.read(), "capture")
                elif every and not capture.is_complete:
                    capture_stream = capture.stream(bounded=False)
                    upstream_queries = stack.enter_context(
                        batcher.running(capture_stream, every)
                    )
                else:
                    batcher.run(capture.stream(bounded=False))
                if capture.is_complete and self.needs_closing_batch:
                    source.close()
            query = self._start(source, every)
            stack.callback(query.stop)
            yield [*upstream_queries, query]

    def _start(self, source: Source, every: str | None) -> StreamingQuery:
        query_id: Future[str] = Future()
        is_queue = isinstance(source, BatchQueue)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but gets a new query ID, so the pair stays unique.
            commit_id = f"{query_id.result()}-{batch_id:010d}"
            if self.has_finished(commit_id):
                # Stateful operators commit their state only when their output is consumed.
                batch.write.format("noop").mode("append").save()
            else:
                with temporary_snapshots():
                    self.process(_fill_batch_no(batch, batch_id), commit_id)
            if is_queue:
                source.taken(batch_id)

        if is_queue:
            source.release()
            every = every or "0 seconds"
        prepared = self.prepare(
            source if isinstance(source, DataFrame) else source.stream()
        )
        writer = prepared.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _temporary_settings(prepared.sparkSession, self.settings()):
            query = triggered_writer.start(
                checkpointLocation=str(self.folder / "checkpoint")
            )
        query_id.set_result(str(query.id))
        return query


class _CaptureFileBatcher(StreamJob):
    """Reads new files from a captured topic and enqueues their messages, grouped into batches."""

    def __init__(self, folder: Location, queue: BatchQueue):
        super().__init__(folder)
        self._queue = queue

    def has_finished(self, commit_id: str) -> bool:
        return self._queue.has(commit_id)

    def result(self) -> DataFrame:
        return self._queue.stream()

    def prepare(self, messages: DataFrame) -> DataFrame:
        # Nest the columns in a struct so a null batch_no is not filled with this job's batch ID.
        return messages.select(struct("*").alias("message"))

    def process(self, batch: DataFrame, commit_id: str) -> None:
        self._queue.put(batch.select("message.*"), commit_id)


def await_queries(queries: Sequence[StreamingQuery], for_ever: bool = False) -> None:
    """Wait for each query in turn to catch up or, if ``for_ever`` is set, until one terminates.

    Query failures are propagated to the caller.
    """
    while for_ever and all(query.isActive for query in queries):
        queries[-1].awaitTermination(1)
    for query in queries:
        # Wait twice: a trigger that polled for data before the first wait began can end it early.
        for _ in range(0 if for_ever else 2):
            query.processAllAvailable()
        if not query.isActive:
            query.awaitTermination()


def parse_batch_id(commit_id: str) -> int:
    """Extract Spark's micro-batch ID from a commit ID."""
    return int(commit_id.rpartition("-")[2])


def _fill_batch_no(batch: DataFrame, batch_id: int) -> DataFrame:
    """Fill null ``batch_no`` values, such as those of broker messages, with the micro-batch ID."""
    if "batch_no" not in batch.columns:
        return batch
    with_batch_id = with_non_foldable_constant(batch, "_batch_id", batch_id)
    return with_batch_id.withColumn("batch_no", coalesce("batch_no", "_batch_id")).drop(
        "_batch_id"
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply fixed and default settings for a starting query to copy, then restore the session."""
    with _QUERY_START_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *_FIXED_SETTINGS)
        }
        missing_defaults = {
            key: value for key, value in defaults.items() if original_conf[key] is None
        }
        for key, value in (missing_defaults | _FIXED_SETTINGS).items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
