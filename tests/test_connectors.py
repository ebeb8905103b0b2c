"""Test the Kafka and JDBC connectors against test doubles running in the local Spark session.

All hostnames and credentials are placeholders.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import NAN, make_alert_payload, capture, make_transaction_payload
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from txnrisk.plans import flow
from txnrisk.sources.addresses import open_topic
from txnrisk.sources.database import DatabaseAlertTable
from txnrisk.sources.topics import KafkaTopic
from txnrisk.streaming.detection import Detector
from txnrisk.streaming.job import await_queries
from txnrisk.streaming.loader import Loader


def make_fake_kafka_source(output_dir: Path, payload: bytes) -> type[DataSource]:
    """Build a fake Kafka data source that emits one payload and records its options and writes."""

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            record = (
                None,
                payload,
                "transactions",
                3,
                2**40,
                datetime(2025, 3, 1, tzinfo=UTC),
            )
            return iter([] if start["next"] else [record]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return self.read(start)[0]

    class Writer(DataSourceWriter):
        def write(self, records):
            for record in records:
                (output_dir / f"key-{record.key.decode()}.json").write_bytes(
                    record.value
                )
            return WriterCommitMessage()

    class RecordingBroker(DataSource):
        def schema(self):
            metadata_fields = (
                "topic string, partition int, offset bigint, timestamp timestamp"
            )
            return f"key binary, value binary, {metadata_fields}"

        def simpleStreamReader(self, schema):
            (output_dir / "reader.json").write_text(json.dumps(dict(self.options)))
            return Reader()

        def writer(self, schema, overwrite):
            (output_dir / "writer.json").write_text(json.dumps(dict(self.options)))
            return Writer()

    return RecordingBroker


def test_detector_reads_and_writes_kafka_topics(spark, folder, tmp_path):
    broker = make_fake_kafka_source(
        tmp_path, json.dumps(make_transaction_payload("ann", 1, 4000.0)).encode()
    )
    spark.dataSource.register(broker)
    source, target = (
        KafkaTopic(spark, "broker:9092", name, connector=broker.name())
        for name in ("transactions", "fraud_alerts")
    )
    with Detector(folder / "state", target).running(
        source.stream(), every="1 second"
    ) as queries:
        await_queries(queries)

    recorded = {
        path.stem: json.loads(path.read_text()) for path in tmp_path.glob("*.json")
    }
    assert recorded["key-ann"] == make_alert_payload()
    assert recorded["reader"]["subscribe"] == "transactions"
    assert recorded["reader"]["startingoffsets"] == "latest"
    assert recorded["writer"]["topic"] == "fraud_alerts"
    assert recorded["writer"]["kafka.bootstrap.servers"] == "broker:9092"


def test_open_topic_parses_kafka_url(spark):
    url = "kafka://a:1,b:2/payments?startingOffsets=earliest&maxOffsetsPerTrigger=9"
    expected = KafkaTopic(
        spark, "a:1,b:2", "payments", "earliest", {"maxOffsetsPerTrigger": "9"}
    )
    assert open_topic(spark, url, "unused") == expected
    assert open_topic(spark, "kafka://a:1", "usual") == KafkaTopic(
        spark, "a:1", "usual"
    )


def test_database_load_is_idempotent(spark, folder):
    payloads = [
        make_alert_payload(),
        make_alert_payload(user_id=None, max_amount="NaN"),
        make_alert_payload(user_id="nul\0byte"),
    ]
    messages = capture(folder / "source", payloads)
    for state in ("first", "second"):
        table = DatabaseAlertTable.embedded(folder / "database")
        loader = Loader(folder / state, table).run(messages)
    stored_df = table.read().filter("id IS NOT NULL AND created_at IS NOT NULL")
    assert_same_rows(
        stored_df.select("user_id", "max_amount"), [("ann", 4000.0), (None, NAN)]
    )
    assert collect_sorted_rows(
        loader.quarantine.read().select("msg_offset", "reason")
    ) == [(2, "bad_value")]


@pytest.fixture
def failing_once(spark, monkeypatch):
    """Return a function that makes the next insert commit, then fail with the given SQLSTATE."""
    original_jdbc = DataFrameWriter.jdbc
    pending_sql_states = []

    def insert_and_fail(writer, *args):
        original_jdbc(writer, *args)
        if pending_sql_states:
            cause = spark._jvm.java.sql.SQLException(
                "made up for the test", pending_sql_states.pop()
            )
            raise Py4JJavaError("the job failed", spark._jvm.RuntimeException(cause))

    monkeypatch.setattr(DataFrameWriter, "jdbc", insert_and_fail)
    return pending_sql_states.append


def test_retry_after_committed_insert_creates_no_duplicates(
    folder, failing_once, caplog
):
    failing_once("08006")
    table = DatabaseAlertTable.embedded(folder / "database")
    Loader(folder, table, pauses=[0]).run(
        capture(folder / "source", [make_alert_payload()])
    )
    assert caplog.messages.count("db_not_available_retrying") == 1
    assert collect_sorted_rows(table.read().select("user_id")) == [("ann",)]


def test_non_transient_error_is_not_retried(folder, failing_once, caplog):
    failing_once("42501")
    loader = Loader(
        folder, DatabaseAlertTable.embedded(folder / "database"), pauses=[0]
    )
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        loader.run(capture(folder / "source", [make_alert_payload()]))
    assert "db_not_available_retrying" not in caplog.messages


def test_quarantines_constraint_violations_and_loads_valid_rows(folder, caplog):
    table = DatabaseAlertTable.embedded(folder / "database")
    with table._connect() as connection:
        constraint_ddl = 'ALTER TABLE "alerts" ADD CONSTRAINT "lucky" CHECK (MOD("txn_count", 13) <> 0)'
        connection.createStatement().executeUpdate(constraint_ddl)
    messages = capture(
        folder / "source",
        [*[make_alert_payload(txn_count=n) for n in range(1, 31)], "broken"],
    )
    for state in ("first", "second"):
        loader = Loader(folder / state, table).run(messages)
        violations_df = loader.refused.read().selectExpr(
            "txn_count", "refusal LIKE '23513: %lucky%'"
        )
        assert collect_sorted_rows(violations_df) == [(13, True), (26, True)]
        assert collect_sorted_rows(
            loader.result().select("saved", "rejected", "db_errors")
        ) == [(30, 1, 2)]
    assert_same_rows(
        table.read().select("txn_count"), [(n,) for n in range(1, 31) if n % 13]
    )
    assert "db_not_available_retrying" not in caplog.messages
    with table._connect() as connection:
        assert not connection.getMetaData().getTables(None, None, "batch%", None).next()


def test_unreachable_database_raises_after_retries_are_exhausted(spark, folder, caplog):
    with pytest.raises(ConnectionError, match="not found"):
        DatabaseAlertTable(spark, f"jdbc:derby:{folder}/absent", pauses=[0, 0])
    assert caplog.messages == ["db_not_available_retrying"] * 2


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseAlertTable(
            spark, "jdbc:derby:memory:unused", 'alerts"; DROP TABLE "users'
        )


def test_live_pipeline_matches_single_run(spark, awkward_dir):
    stored_df = flow.screen_live_broker_to_database(spark, awkward_dir)
    assert assert_matches_sql(stored_df, flow.SCREEN_END_TO_END_SQL, awkward_dir) > 0
    assert not spark.streams.active
