"""Topics backed by Kafka or by a Parquet folder. Both use the same message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, spark_partition_id

from txnrisk.functions.columns import row_index_in_partition
from txnrisk.functions.times import to_utc_ntz
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.captures import BatchQueue
from txnrisk.storage.files import Location, Scratch
from txnrisk.storage.tables import Table, conform_to_schema

_OFFSETS_PER_COMMIT = 2**33


class Topic(Protocol):
    """The interface that jobs use to consume and publish messages."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame with the ``MESSAGE_SCHEMA`` columns."""

    def publish(self, messages: DataFrame, commit: str) -> int:
        """Publish rows of ``msg_key``, ``msg_value`` and ``batch_no``, and return the row count."""

    def has(self, commit: str) -> bool:
        """Return True if this commit is known to be published, so a retry would be skipped."""


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return messages.observe(observation, count("*").alias("messages")), observation


def _with_message_envelope(
    messages: DataFrame, topic: str, commit_index: int
) -> DataFrame:
    envelope = {
        "topic": lit(topic),
        "msg_partition": spark_partition_id(),
        "msg_offset": row_index_in_partition() + commit_index * _OFFSETS_PER_COMMIT,
        "appended_at": to_utc_ntz(current_timestamp()),
    }
    return conform_to_schema(messages.withColumns(envelope), MESSAGE_SCHEMA)


class FolderTopic(Table):
    """A table-backed topic. Each commit is published atomically and exactly once.

    Each write task maps to a topic partition. Offsets increase across commits but are not
    contiguous. Publishing an empty batch creates no commit.
    """

    def __init__(self, folder: Location, name: str):
        super().__init__(folder, MESSAGE_SCHEMA)
        self.name = name
        self._commits = len(self.commits())

    def publish(self, messages: DataFrame, commit: str) -> int:
        if self.has(commit):
            return 0
        records, observation = _observe_message_count(
            _with_message_envelope(messages, self.name, self._commits)
        )

        def write(staging: Scratch) -> None:
            self._write(records, staging)
            if not observation.get["messages"]:
                staging.discard()

        self.commit_folder(commit).create_atomically(write)
        if observation.get["messages"]:
            self._commits += 1
        return observation.get["messages"]

    def _write(self, messages: DataFrame, staging: Location) -> None:
        messages.write.parquet(str(staging))


class QueueTopic(BatchQueue):
    """A single-consumer topic that preserves batch boundaries, including empty batches.

    Messages are stored by batch when published, so the consumer does not need its own copy.
    """

    def __init__(self, folder: Location, name: str):
        super().__init__(folder)
        self.name = name

    def publish(self, messages: DataFrame, commit: str) -> int:
        if self.has(commit):
            return 0
        records, observation = _observe_message_count(
            _with_message_envelope(messages, self.name, len(self._commits))
        )
        self.put(records, commit, even_if_empty=True)
        return observation.get["messages"]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. The session needs the ``spark-sql-kafka-0-10`` package.

    ``start_at`` (earliest or latest) applies only to a job without checkpointed offsets.
    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    Delivery is at least once: a batch that is interrupted during publishing is sent again.
    """

    spark: SparkSession
    servers: str
    name: str
    start_at: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self._connection()
        )
        return reader.load(subscribe=self.name, startingOffsets=self.start_at).select(
            "topic",
            col("partition").alias("msg_partition"),
            col("offset").alias("msg_offset"),
            to_utc_ntz(col("timestamp")).alias("appended_at"),
            lit(None).cast("int").alias("batch_no"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )

    def publish(self, messages: DataFrame, commit: str) -> int:
        records, observation = _observe_message_count(
            messages.selectExpr("msg_key AS key", "msg_value AS value")
        )
        writer = records.write.format(self.connector).options(**self._connection())
        writer.save(mode="append", topic=self.name)
        return observation.get["messages"]

    def has(self, commit: str) -> bool:
        return False

    def _connection(self) -> dict[str, str]:
        # minPartitions lets Spark split a skewed Kafka partition across several tasks.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return {
            "kafka.bootstrap.servers": self.servers,
            "minPartitions": min_partitions,
            **self.options,
        }
