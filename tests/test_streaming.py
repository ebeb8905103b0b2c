"""Test the state and side outputs of streaming jobs. The malformed payloads are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import assert_true, col, isnotnull

from tests.builders import (
    make_alert_payload,
    timestamp_at,
    capture,
    make_df,
    make_transaction_payload,
    make_topic_df,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from txnrisk import Rule, RuleSet
from txnrisk.operators.skew import CHUNK_ROWS_SETTING
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.alert_tables import (
    AlertTable,
    CurrentAlertTable,
    DistinctAlertTable,
)
from txnrisk.sources.captures import Capture
from txnrisk.sources.dataset import TABLE_SCHEMAS, Dataset
from txnrisk.sources.topics import FolderTopic
from txnrisk.streaming.detection import Detector
from txnrisk.streaming.drills import FailingTopic, OutageSimulation
from txnrisk.streaming.heavy_users import HeavyHitterTracker
from txnrisk.streaming.job import await_queries
from txnrisk.streaming.loader import Loader
from txnrisk.streaming.novelty import BoundedDeduplicator, Deduplicator
from txnrisk.streaming.windows import FinalAlertJob


@pytest.fixture
def stream(spark, folder):
    """Return a function that streams one micro-batch per list of payloads."""
    return lambda *batches: capture(folder / "source", *batches)


@pytest.fixture
def alert_topic(folder) -> FolderTopic:
    return FolderTopic(folder / "topic", "alerts")


@pytest.fixture
def fragile_rules(spark) -> RuleSet:
    """Return rules that raise an error when user_id is 'poison'."""
    failing_condition = assert_true(col("user_id") != "poison").isNotNull()
    return RuleSet(extra_rules=(Rule("fragile_flag", failing_condition, 1),))


def test_detector_scores_each_batch_independently(folder, stream, alert_topic):
    messages = stream(
        [
            make_transaction_payload("split", 1),
            make_transaction_payload("twice", 1, 4000.0),
            "broken",
        ],
        [
            make_transaction_payload("split", 2, country="DE"),
            make_transaction_payload("twice", 2, 5000.0),
        ],
        [make_transaction_payload("calm", 3)],
    )
    audit_df = Detector(folder, alert_topic).run(messages).audit.read()
    published_df = alert_topic.read().select("batch_no", "msg_key")
    assert collect_sorted_rows(published_df) == [(0, b"twice"), (1, b"twice")]
    assert len(alert_topic.commits()) == 2
    counts_df = audit_df.select(
        "batch_no", "dropped_count", "alert_count", col("duration_sec") > 0
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 1, 1, True),
        (1, 0, 1, True),
        (2, 0, 0, True),
    ]


def test_empty_batch_is_counted_but_not_audited(spark, folder, alert_topic):
    source = FolderTopic(folder / "source", "transactions")
    source.append(make_topic_df(spark), "nothing")
    detector = Detector(folder, alert_topic).run(source.stream())
    assert not detector.audit.commits()
    assert collect_sorted_rows(detector.empty_batches.read()) == [(1,)]
    assert not alert_topic.commits()


def test_failed_batch_stops_detector(folder, stream, alert_topic, fragile_rules):
    with pytest.raises(StreamingQueryException):
        Detector(folder, alert_topic, fragile_rules).run(
            stream([make_transaction_payload("poison", 1)])
        )


def test_quarantine_replay_is_idempotent(folder, stream, alert_topic, fragile_rules):
    messages = stream(
        [
            make_transaction_payload("poison", 1),
            make_transaction_payload("ann", 1, 4000.0),
        ],
        [make_transaction_payload("bob", 2, 4000.0)],
    )
    detector = Detector(folder, alert_topic, fragile_rules, isolate_failures=True).run(
        messages
    )
    audit_df = detector.audit.read().select(
        "status", "message_count", isnotnull("error")
    )
    assert collect_sorted_rows(audit_df) == [("failed", 2, True), ("ok", 1, False)]
    assert collect_sorted_rows(alert_topic.read().select("msg_key")) == [(b"bob",)]

    for _ in range(2):
        Detector(folder, alert_topic).replay_quarantine()
    published_df = alert_topic.read()
    assert collect_sorted_rows(published_df.select("batch_no", "msg_key")) == [
        (0, b"ann"),
        (1, b"bob"),
    ]
    assert (
        len(
            set(collect_sorted_rows(published_df.select("msg_partition", "msg_offset")))
        )
        == 2
    )


def test_loader_is_idempotent_after_checkpoint_loss(folder, stream):
    messages = stream(
        [make_alert_payload(), make_alert_payload(), "broken"],
        [make_alert_payload(), make_alert_payload(high_value_flag=0)],
    )
    for state_dir in ("first", "second"):
        table = AlertTable(folder / "alerts")
        loader = Loader(folder / state_dir, table).run(messages)
    stored_rows = table.read().collect()
    assert sorted(row.msg_offset for row in stored_rows) == [0, 1, 3]
    assert len({row.alert_id for row in stored_rows}) == 3
    assert all(row.created_at for row in stored_rows)
    rejected_df = loader.quarantine.read().select("msg_value", "reason")
    assert collect_sorted_rows(rejected_df) == [(b"broken", "malformed")]


def test_new_alert_ids_exceed_existing_ids(spark, folder, stream):
    existing_df = make_df(
        spark,
        [{"alert_id": 2**40, "created_at": timestamp_at(0)}],
        TABLE_SCHEMAS["stored_alerts"],
    )
    table = DistinctAlertTable(folder / "alerts", existing_df)
    Loader(folder, table).run(
        stream(
            [make_alert_payload()],
            [make_alert_payload(), make_alert_payload(user_id="bob")],
        )
    )
    ids = sorted(row.alert_id for row in table.read().collect())
    assert len(ids) == 3
    assert 2**40 == ids[0] < ids[1] < ids[2]


def test_distinct_load_deduplicates_against_previously_appended_rows(folder, stream):
    messages = stream([make_alert_payload()])
    Loader(folder / "first", AlertTable(folder / "alerts")).run(messages)
    table = DistinctAlertTable(folder / "alerts")
    Loader(folder / "second", table).run(messages)
    assert table.read().count() == 1


def test_alert_with_null_merge_key_is_quarantined(folder, stream):
    loader = Loader(folder, CurrentAlertTable(folder / "alerts"))
    loader.run(stream([make_alert_payload(), make_alert_payload(user_id=None)]))
    assert collect_sorted_rows(
        loader.quarantine.read().select("msg_offset", "reason")
    ) == [(1, "no_key")]


def test_closed_window_is_emitted_and_evicted_from_state(folder, stream):
    job = FinalAlertJob(folder)
    messages = stream(
        [make_transaction_payload("ann", 1)],
        [
            make_transaction_payload("ann", 2, country="DE"),
            make_transaction_payload("bob", 1500, 4000.0),
        ],
    )
    with job.running(messages) as (query,):
        await_queries([query])
    assert collect_sorted_rows(job.alerts.read().select("user_id", "txn_count")) == [
        ("ann", 2)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_failed_publish_leaves_no_partial_files(folder, stream, tmp_path):
    target = FailingTopic(folder / "topic", "alerts")
    simulation = OutageSimulation(folder, target, [0]).run(
        stream([make_transaction_payload("ann", 1, 4000.0)])
    )
    assert collect_sorted_rows(
        simulation.audit.read().select("status", "alert_count")
    ) == [("failed", 1)]
    assert list((tmp_path / "topic").iterdir()) == []


def test_deduplication_state_stores_only_ids_and_counts(spark, folder, stream):
    first_batch = [
        make_transaction_payload("ann", 1, event_id="a"),
        make_transaction_payload("ann", 1),
    ]
    Deduplicator(folder).run(
        stream(
            first_batch,
            [*first_batch, make_transaction_payload("bob", 2, event_id="b")],
        )
    )
    state_df = spark.read.format("statestore").load(str(folder / "checkpoint"))
    assert collect_sorted_rows(state_df.select("key.*", "value.*")) == [
        ("a", 2),
        ("b", 1),
    ]


@pytest.mark.parametrize("horizon", [0, 900])
def test_bounded_deduplication_matches_python_reference(
    spark, folder, data_dir, tmp_path, horizon
):
    arrivals_sql = f"""
        SELECT batch_no, appended_at, msg_partition, msg_offset, event_id FROM {sql.DECODED}
        WHERE event_time IS NOT NULL ORDER BY ALL"""
    rows = [tuple(row.values()) for row in run_sql(arrivals_sql, data_dir).to_pylist()]
    expected, expiry_by_id, watermark = [], {}, datetime.min
    for _, batch in groupby(rows, key=lambda row: row[0]):
        for _, appended_at, *partition_offset, event_id in batch:
            watermark = max(watermark, appended_at)
            if event_id is None or appended_at > expiry_by_id.get(
                event_id, datetime.min
            ):
                expected.append(partition_offset)
                expiry_by_id[event_id] = appended_at + timedelta(seconds=horizon)
        expiry_by_id = {
            key: expiry
            for key, expiry in expiry_by_id.items()
            if key is not None and expiry >= watermark
        }

    job = BoundedDeduplicator(folder, horizon)
    job.run(Dataset(spark, data_dir).capture("transaction_messages"))
    assert_same_rows(job.result().select("msg_partition", "msg_offset"), expected)
    assert_same_rows(job.remembered(), list(expiry_by_id.items()))
    assert len(list((tmp_path / "memory").iterdir())) == 1


def test_bounded_deduplication_is_consistent_for_hot_and_normal_keys(
    spark, folder, configure
):
    configure(CHUNK_ROWS_SETTING, 6)
    arrivals = {
        "quiet": [0, 900, 901, 901, 1801, 1802],
        "busy": [0, 5, 900, 901, 901, 1801, 1802],
    }
    start = datetime(2025, 3, 15)
    rows = [
        {
            "msg_partition": partition,
            "msg_offset": offset,
            "batch_no": 0,
            "appended_at": start + timedelta(seconds=second),
            "msg_value": json.dumps(
                {"event_id": event_id, "timestamp": "2025-03-15"}
            ).encode(),
        }
        for partition, (event_id, arrival_seconds) in enumerate(arrivals.items())
        for offset, second in enumerate(arrival_seconds)
    ]
    make_df(spark, rows, MESSAGE_SCHEMA).write.parquet(str(folder / "source"))
    job = BoundedDeduplicator(folder / "job").run(
        Capture(folder / "source", has_ended=True)
    )
    expected = [(0, 0), (0, 2), (0, 5), (1, 0), (1, 3), (1, 6)]
    assert_same_rows(job.result().select("msg_partition", "msg_offset"), expected)


def test_heavy_hitter_summary_size_is_bounded(folder, stream):
    long_tail = [make_transaction_payload(f"user{i}", 0) for i in range(30)]
    job = HeavyHitterTracker(folder, counters=3)
    job.run(
        stream(
            long_tail + [make_transaction_payload("busy", 0)] * 10,
            long_tail + [make_transaction_payload("busy", 0)] * 30,
        )
    )
    assert job.summary().count() <= 3
    assert_same_rows(job.report(one_in=5), [("busy", 38, 100)])
