"""Streaming sources backed by a topic capture: a Parquet table of the topic's messages."""

from collections import deque
from dataclasses import dataclass
from threading import RLock

from pyspark.sql import DataFrame

from txnrisk.schemas import MESSAGE_SCHEMA, to_ddl
from txnrisk.storage.files import Location, Owned
from txnrisk.storage.tables import max_batch_bytes, repartition_if_unsplittable

_AFTER_EVERY_BATCH_NO = 2**31
_CLOSING_COMMIT = "end-of-input"
_TAKEN = "_taken"
# On restart, Spark may reread the last two batches.
_KEPT_BATCHES = 3


@dataclass(frozen=True)
class Capture:
    """Messages in a file or directory. A directory may receive new files unless ``has_ended``."""

    location: Location
    has_ended: bool = False

    @property
    def is_complete(self) -> bool:
        return self.has_ended or self.location.is_file()

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return self._open(self.location.spark.read, str(self.location))

    def stream(self, bounded: bool = True) -> DataFrame:
        """Stream the files in place, limiting the bytes per trigger if ``bounded``."""
        path = str(self.location)
        spark = self.location.spark
        if self.location.is_file():
            # The file stream source requires a directory or glob, so use a glob for a single file.
            parent, _, filename = path.rpartition("/")
            path = f"{parent or '.'}/{{{filename}}}"
        options = {"maxBytesPerTrigger": max_batch_bytes(spark)} if bounded else {}
        return self._open(spark.readStream.options(**options), path)

    def _open(self, reader, path: str) -> DataFrame:
        messages = reader.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            path, recursiveFileLookup=True
        )
        return repartition_if_unsplittable(messages, self.location)


class BatchQueue:
    """A disk-backed queue that feeds a job exactly one message batch, of any size, per trigger.

    Messages are staged in one directory per ``batch_no``. The stream sees only released directories,
    and the next is released by a rename once the job acknowledges the previous one. This costs a few
    file operations per batch, regardless of its file count. All queue state survives a restart.
    """

    def __init__(self, location: Location):
        self._held = (location / "held").make_folder()
        self._released = (location / "released").make_folder()
        self._lock = RLock()
        deliveries = self._held.names()
        self._commits = {name.partition("_")[2] for name in deliveries}
        self._waiting: deque[Location] = deque()
        for name in deliveries:
            self._line_up(self._held / name)
        self._next_id = max(map(int, self._released.names()), default=-1) + 1
        self._recent: deque[Location] = deque()

    def has(self, commit: str) -> bool:
        return commit in self._commits

    def put(
        self, messages: DataFrame, commit: str, even_if_empty: bool = False
    ) -> None:
        """Enqueue one batch per ``batch_no`` in ascending order, with nulls in a final batch."""

        def write_batches(staging_dir: Location) -> None:
            batch_expr = f"coalesce(batch_no, {_AFTER_EVERY_BATCH_NO}) AS batch"
            messages.selectExpr(*MESSAGE_SCHEMA, batch_expr).write.parquet(
                str(staging_dir), partitionBy="batch"
            )
            if even_if_empty and not staging_dir.names():
                _write_empty_batch(staging_dir)

        self._deliver(write_batches, commit)

    def close(self) -> None:
        """Enqueue a final empty batch so that the job can flush its buffered output."""
        self._deliver(_write_empty_batch, _CLOSING_COMMIT)

    def stream(self) -> DataFrame:
        """Stream the released batches. The consuming query must call ``taken`` for each."""
        reader = self._released.spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        return reader.parquet(str(self._released), recursiveFileLookup=True)

    def taken(self, batch_id: int) -> None:
        """Acknowledge a processed micro-batch and release the next one."""
        with self._lock:
            (self._folder_of(batch_id) / _TAKEN).make_folder()
            self.release()
            # Cleanup is only safe here, when the stream cannot be listing the directories.
            while len(self._recent) > _KEPT_BATCHES:
                if isinstance(processed_dir := self._recent.popleft(), Owned):
                    processed_dir.discard()

    def release(self) -> None:
        """Release the next pending batch, unless the previous one is still unacknowledged."""
        with self._lock:
            is_idle = (
                not self._next_id
                or (self._folder_of(self._next_id - 1) / _TAKEN).exists()
            )
            if not (is_idle and self._waiting):
                return
            self._recent.append(
                self._waiting.popleft().move_to(self._folder_of(self._next_id))
            )
            self._next_id += 1

    def _deliver(self, write_fn, commit: str) -> None:
        if self.has(commit):
            return
        if self.has(_CLOSING_COMMIT):
            raise ValueError("messages have arrived after the end of the input")
        delivery = self._held / f"{len(self._commits):010d}_{commit}"
        delivery = delivery.create_atomically(write_fn) or delivery
        with self._lock:
            self._commits.add(commit)
            self._line_up(delivery)
            self.release()

    def _line_up(self, delivery: Location) -> None:
        sorted_partitions = sorted(
            delivery.names(), key=lambda name: int(name.removeprefix("batch="))
        )
        self._waiting.extend(delivery / name for name in sorted_partitions)

    def _folder_of(self, batch_id: int) -> Location:
        return self._released / f"{batch_id:010d}"


def _write_empty_batch(delivery: Location) -> None:
    (delivery / f"batch={_AFTER_EVERY_BATCH_NO}/empty").write_text("")
