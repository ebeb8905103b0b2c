"""Test that jobs write logs in the format the log reports parse."""

import json
import logging

from tests.builders import capture, make_df, make_transaction_payload
from tests.compare import collect_sorted_rows
from txnrisk.logs import JsonFormatter
from txnrisk.operators.telemetry import build_event_table, rebuild_batches
from txnrisk.sources.dataset import TABLE_SCHEMAS
from txnrisk.streaming.drills import FailingTopic, OutageSimulation


def test_formats_event_as_single_json_line_with_utc_timestamp():
    fields = {
        "msg": "alerts_sent",
        "created": 61.25,
        "msecs": 250,
        "count": 3,
        "note": "a\nb",
    }
    line = JsonFormatter().format(logging.makeLogRecord(fields))
    expected = {
        "asctime": "1970-01-01 00:01:01,250",
        "message": "alerts_sent",
        "count": 3,
    }
    assert "\n" not in line
    assert json.loads(line).items() >= expected.items()


def test_rebuilds_batch_history_from_detector_logs(spark, folder, caplog):
    batches = (
        [make_transaction_payload("ann", 1, 4000.0)],
        [make_transaction_payload("bob", 2)],
        [make_transaction_payload("cy", 3)],
    )
    detector = OutageSimulation(
        folder, FailingTopic(folder / "topic", "alerts"), refused=[1]
    )
    with caplog.at_level(logging.INFO, "txnrisk"):
        detector.run(capture(folder / "source", *batches))

    log_rows = [
        {
            "container": "detector",
            "line_no": line_no,
            "log_line": JsonFormatter().format(record),
        }
        for line_no, record in enumerate(caplog.records)
    ]
    logs_df = make_df(spark, log_rows, TABLE_SCHEMAS["service_logs"])
    history_df = rebuild_batches(logs_df).select("batch_id", "status", "alert_count")
    assert collect_sorted_rows(history_df) == [
        (0, "completed", 1),
        (1, "failed", None),
        (2, "completed", 0),
    ]
    assert build_event_table(logs_df).filter("logged_at IS NULL").isEmpty()
