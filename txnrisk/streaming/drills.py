"""Fault-injecting topics, tables and jobs for testing failure isolation and recovery."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from txnrisk.sources.alert_tables import AlertTable
from txnrisk.sources.topics import FolderTopic, QueueTopic
from txnrisk.storage.files import Location
from txnrisk.streaming.detection import Detector


class LossyTopic(QueueTopic):
    """A topic that silently drops messages matching ``drop_condition``."""

    def __init__(self, folder: Location, name: str, drop_condition: Column):
        super().__init__(folder, name)
        self._lost = drop_condition

    def publish(self, messages: DataFrame, commit: str) -> int:
        return super().publish(messages.filter(~self._lost), commit)


class FailingTopic(FolderTopic):
    """A topic that raises ``fault``, if set, after staging a write and before committing it."""

    fault: Exception | None = None

    def _write(self, messages: DataFrame, staging: Location) -> None:
        super()._write(messages, staging)
        if self.fault:
            raise self.fault


class OutageSimulation(Detector):
    """A detector whose sink fails mid-publish for the batch numbers in ``refused``."""

    def __init__(
        self, folder: Location, target: FailingTopic, refused: Collection[int]
    ):
        super().__init__(folder, target, isolate_failures=True)
        self._refused = refused

    def _publish(self, batch: DataFrame, commit: str) -> dict:
        message = batch.select("batch_no").first()
        if message and message.batch_no in self._refused:
            self._target.fault = ConnectionRefusedError(
                f"batch {message.batch_no} is refused"
            )
        try:
            return super()._publish(batch, commit)
        finally:
            self._target.fault = None


class InterruptedAlertTable(AlertTable):
    """An alert table that simulates one connection reset, about halfway through its first write."""

    def __init__(self, folder: Location, constraints: Mapping[str, Column]):
        super().__init__(folder, constraints=constraints)
        self._was_interrupted = bool(self.commits())

    def append(self, rows: DataFrame, commit: str) -> None:
        def write_partial_and_fail(staging: Location) -> None:
            rows.filter(xxhash64("msg_offset") < 0).write.parquet(str(staging))
            self._was_interrupted = True
            raise ConnectionResetError("the connection to the alert table was lost")

        if not self._was_interrupted:
            self.commit_folder(commit).create_atomically(write_partial_and_fail)
        super().append(rows, commit)
