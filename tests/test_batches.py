"""Test that micro-batches follow batch_no, regardless of batch size or job pauses."""

import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.builders import make_arrow_table, messages, make_topic_df
from tests.compare import collect_sorted_rows
from tests.worked_cases import WATERMARK_BATCHES
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources import captures
from txnrisk.sources.captures import BatchQueue, Capture
from txnrisk.storage.files import Location
from txnrisk.streaming.job import StreamJob, await_queries
from txnrisk.streaming.windows import ExcludedTransactionJob, FinalAlertJob


class OffsetRecorder(StreamJob):
    """Streaming job that records the message offsets in each micro-batch."""

    follows_batches = True

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.batches = []

    def process(self, batch: DataFrame, commit: str) -> None:
        self.batches.append(
            sorted(offset for (offset,) in batch.select("msg_offset").collect())
        )

    def has_finished(self, commit: str) -> bool:
        return False

    def result(self) -> list:
        return self.batches


@pytest.fixture
def deliver(folder, tmp_path):
    """Provide a helper that appends a message file to a captured topic and returns the capture."""
    (tmp_path / "topic").mkdir()

    def add_file(rows: list[dict]) -> Capture:
        pq.write_table(make_arrow_table(rows, MESSAGE_SCHEMA), tmp_path / "draft")
        (tmp_path / "draft").rename(tmp_path / f"topic/{time.monotonic_ns()}.parquet")
        return Capture(folder / "topic")

    return add_file


def test_byte_limit_does_not_split_batches_or_drop_messages(
    folder, deliver, monkeypatch
):
    monkeypatch.setattr(captures, "max_batch_bytes", lambda spark: 1)
    batch_numbers = [10, 9, None, -1, 10, 9, 3]
    rows = [
        {"msg_offset": offset, "batch_no": batch_no}
        for offset, batch_no in enumerate(batch_numbers)
    ]
    deliver(rows[:3])
    assert OffsetRecorder(folder).run(deliver(rows[3:6])).result() == [
        [3],
        [1, 5],
        [0, 4],
        [2],
    ]
    assert OffsetRecorder(folder).run(deliver(rows[6:])).result() == [[6]]


def test_filesystem_call_count_is_independent_of_file_count(spark, folder, monkeypatch):
    call_counts = Counter()
    open_file_system = Location._fs.func

    def file_system_spy(location: Location):
        call_counts[num_files] += 1
        return open_file_system(location)

    monkeypatch.setattr(Location, "_fs", property(file_system_spy))
    for num_files in (1, 30):
        queue = BatchQueue(folder / f"queue-{num_files}")
        queue.put(
            make_topic_df(spark, ["{}"] * 60, ["{}"] * 60).repartition(num_files), "all"
        )
        assert OffsetRecorder(folder / f"job-{num_files}").run(queue).result() == [
            list(range(60)),
            list(range(60, 120)),
        ]
    assert call_counts[1] == call_counts[30]


def test_batches_exceeding_spark_file_cache_are_not_split(
    spark, folder, tmp_path, configure
):
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 100_000)
    queue = BatchQueue(folder / "queue")
    queue.put(make_topic_df(spark, ["{}"], ["{}"]), "all")
    for file in list(tmp_path.rglob("*.parquet")):
        for i in range(10_000):
            (file.parent / f"more-{i}").touch()
    assert OffsetRecorder(folder).run(queue).result() == [[0], [1]]


def test_removes_processed_batches(folder, deliver, tmp_path):
    assert (
        len(OffsetRecorder(folder).run(deliver(messages(*[["{}"]] * 8))).result()) == 8
    )
    assert len(list((tmp_path / "queue").rglob("*.parquet"))) == 3


@pytest.mark.parametrize("pause", ["stop", "idle"])
def test_pausing_between_batches_does_not_cause_late_rows(
    folder, deliver, configure, pause
):
    configure("spark.sql.streaming.noDataMicroBatches.enabled", True)
    rows = messages(*WATERMARK_BATCHES)
    capture = Capture(folder / "topic")
    batches = [
        [row for row in rows if row["batch_no"] == batch_no] for batch_no in range(4)
    ]
    alert_job = FinalAlertJob(folder / "final")
    excluded_job = ExcludedTransactionJob(folder / "excluded")
    if pause == "stop":
        for batch in batches:
            alert_job.run(deliver(batch))
            excluded_job.run(capture)
    else:
        trigger_interval = "50 milliseconds"
        with alert_job.running(
            capture, trigger_interval
        ) as alert_queries, excluded_job.running(
            capture, trigger_interval
        ) as excluded_queries:
            for batch in batches:
                deliver(batch)
                await_queries(alert_queries + excluded_queries)

    assert collect_sorted_rows(alert_job.result().select("user_id", "max_amount")) == [
        ("ann", 9000.0)
    ]
    alert_job.run(Capture(capture.location, has_ended=True))
    assert collect_sorted_rows(alert_job.result().select("user_id", "txn_count")) == [
        ("ann", 2),
        ("cat", 2),
    ]
    assert collect_sorted_rows(excluded_job.result().select("msg_offset")) == [
        (4,),
        (5,),
        (8,),
    ]
    with pytest.raises(StreamingQueryException, match="after the end of the input"):
        alert_job.run(deliver(batches[0]))
