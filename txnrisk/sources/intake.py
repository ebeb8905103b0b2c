"""Batch ingestion jobs that write rows to tables and quarantine invalid records.

Each job reuses completed output in the same directory, so an interrupted run is safe to rerun.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from txnrisk.functions.columns import all_not_null
from txnrisk.operators.loading import deduplicate_messages, judge_alerts, stored_fields
from txnrisk.operators.maintenance import upsert_alerts
from txnrisk.operators.messages import decode_transactions, transaction_reject_reason
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import Snapshot


class IngestResult(NamedTuple):
    """The accepted and rejected records written by a job."""

    accepted: DataFrame
    rejected: DataFrame


def _write_by_outcome(df: DataFrame, output_dir: Location) -> IngestResult:
    """Write the rows partitioned by ``outcome``, in a single pass."""
    is_rejected = col("outcome") == "rejected"
    written = write_once(df, output_dir, ["outcome"])
    return IngestResult(written.filter(~is_rejected), written.filter(is_rejected))


def route_transactions(messages: DataFrame, output_dir: Location) -> IngestResult:
    """Write the decoded transactions and quarantine messages without an event time.

    Rejected messages keep their raw payload and get a ``reason``.
    """
    validated = decode_transactions(messages).withColumn(
        "reason", transaction_reject_reason()
    )
    outcome = when(all_not_null("reason"), "rejected").otherwise("accepted")
    payload = when(all_not_null("reason"), col("msg_value"))
    classified = validated.drop("is_json").withColumns(
        {"outcome": outcome, "msg_value": payload}
    )
    return _write_by_outcome(classified, output_dir)


def route_alerts(messages: DataFrame, output_dir: Location) -> IngestResult:
    """Write alert messages partitioned by loader outcome; ``accepted`` covers saved and skipped."""
    return _write_by_outcome(deduplicate_messages(judge_alerts(messages)), output_dir)


def backfill(
    existing: DataFrame, alerts: DataFrame, output_dir: Location
) -> IngestResult:
    """Write a copy of the alert table with the rescored ``alerts`` upserted.

    Alerts with a null user or amount are rejected, matching the loader's behavior.
    """
    is_valid = all_not_null("user_id", "max_amount")
    rescored = Snapshot(alerts.select(*stored_fields()))
    last_id = existing.agg(F.max("alert_id")).first()[0] or 0
    merged = upsert_alerts(
        existing, rescored.rows.filter(is_valid), last_id, rescored.is_small
    )
    rejected = write_once(rescored.rows.filter(~is_valid), output_dir / "set_aside")
    result = IngestResult(write_once(merged, output_dir / "alerts"), rejected)
    rescored.discard()
    return result
