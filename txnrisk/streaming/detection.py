"""The detection job: score each micro-batch independently and publish its alerts."""

import logging
import time

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from txnrisk.functions.columns import sum_if
from txnrisk.functions.times import floor_time
from txnrisk.operators.messages import decode_transactions, encode_alerts
from txnrisk.operators.scoring import (
    SCORED_FIELDS,
    as_scored_windows,
    features,
    is_alert,
)
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import MESSAGE_SCHEMA, USER_WINDOW_KEY, select_fields
from txnrisk.sources.topics import Topic
from txnrisk.storage.files import Location
from txnrisk.storage.tables import Ledger, Table
from txnrisk.streaming.job import StreamJob, parse_batch_id

_log = logging.getLogger(__name__)

BATCH_AUDIT_SCHEMA = {
    "batch_no": "int",
    "status": "string",
    "error": "string",
    "message_count": "bigint",
    "dropped_count": "bigint",
    "window_count": "bigint",
    "alert_count": "bigint",
    "duration_sec": "double",
    "batches_total": "bigint",
    "messages_total": "bigint",
    "alerts_total": "bigint",
    "all_batches_total": "bigint",
}
EMPTY_BATCH_SCHEMA = select_fields(BATCH_AUDIT_SCHEMA, "all_batches_total")


class Detector(StreamJob):
    """Scores transaction messages and publishes alerts, with no window state between batches.

    No row is dropped as late, but a window that spans batches can alert several times or never;
    see ``windows`` for stateful jobs. Non-empty batches are recorded in ``audit`` and empty ones in
    ``empty_batches``. ``all_batches_total`` counts both.

    A failing batch stops the job and is retried on restart. With ``isolate_failures`` its messages
    go to ``quarantine`` instead, for ``replay_quarantine``, and the job continues.
    """

    follows_batches = True

    def __init__(
        self,
        folder: Location,
        target: Topic,
        rules: RuleSet = CURRENT_RULES,
        *,
        approximate: bool = False,
        isolate_failures: bool = False,
    ):
        super().__init__(folder)
        self.audit = Ledger(folder / "audit", BATCH_AUDIT_SCHEMA)
        self.empty_batches = Ledger(folder / "empty_batches", EMPTY_BATCH_SCHEMA)
        self.quarantine = Table(folder / "quarantine", MESSAGE_SCHEMA)
        self._target = target
        self._rules = rules
        self._approximate = approximate
        self._isolate_failures = isolate_failures

    def has_finished(self, commit: str) -> bool:
        if not self.audit.ends_with(commit):
            return self.empty_batches.ends_with(commit)
        return self.audit.last["status"] == "ok" or self.quarantine.has(commit)

    def result(self) -> DataFrame:
        return self.audit.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        event_time = col("event_time")
        return decode_transactions(messages, SCORED_FIELDS).select(
            *MESSAGE_SCHEMA,
            when(event_time.isNotNull(), col("user_id")).alias("user_id"),
            floor_time(event_time, self._rules.window_seconds).alias("window_start"),
            "amount",
            "country",
        )

    def process(self, batch: DataFrame, commit: str) -> None:
        # The audited outcome is final, so a restart never both publishes and quarantines a batch.
        if not self.audit.ends_with(commit):
            _log.info("batch_received", extra={"batch_id": parse_batch_id(commit)})
            start_time = time.monotonic()
            outcome = self._screen(batch, commit)
            if not outcome["message_count"]:
                self.empty_batches.append(self._place_of_next_batch(), commit)
                return
            self._record(outcome, round(time.monotonic() - start_time, 3), commit)
        if self.audit.last["status"] == "failed":
            self.quarantine.append(batch, commit)

    def replay_quarantine(self) -> "Detector":
        """Reprocess quarantined batches with their original boundaries and return the replay job.

        This is idempotent: each batch is replayed only once. Stop this job first if its target is
        folder-backed, since a folder supports only one writer at a time.
        """
        folder = self.folder / "replay"
        replay_job = Detector(
            folder, self._target, self._rules, approximate=self._approximate
        )
        replayed_commits = replay_job.audit.commits()
        for commit in self.quarantine.commits():
            if commit not in replayed_commits:
                replay_job.process(
                    replay_job.prepare(self.quarantine.read([commit])), commit
                )
        return replay_job

    def _screen(self, batch: DataFrame, commit: str) -> dict:
        """Publish a batch's alerts, and return its counts and status for the audit record."""
        try:
            return {**self._publish(batch, commit), "status": "ok"}
        except Exception as error:
            _log.exception(
                "batch_processing_failed", extra={"batch_id": parse_batch_id(commit)}
            )
            if not self._isolate_failures:
                raise
            error_message = f"{type(error).__name__}: {error}"
        return {**self._count_failed(batch), "status": "failed", "error": error_message}

    def _count_failed(self, batch: DataFrame) -> dict:
        try:
            return self._count(batch)
        except Exception:
            # Scoring failed rather than the sink, so only the message count is available.
            aggregates = F.max("batch_no").alias("batch_no"), count("*").alias(
                "message_count"
            )
            return batch.agg(*aggregates).first().asDict()

    def _publish(self, batch: DataFrame, commit: str) -> dict:
        """Score, count and publish in a single pass over the payloads."""
        if self._target.has(commit):
            return self._count(batch)
        observation = Observation()
        alerts = (
            self._windows(batch)
            .observe(observation, *_audit_aggregates())
            .filter("is_alert")
        )
        self._target.publish(encode_alerts(alerts), commit)
        return observation.get

    def _count(self, batch: DataFrame) -> dict:
        return self._windows(batch).agg(*_audit_aggregates()).first().asDict()

    def _windows(self, batch: DataFrame) -> DataFrame:
        """Return scored windows, plus one null-window row for all messages with no event time."""
        windows = batch.groupBy("batch_no", *USER_WINDOW_KEY).agg(
            *features(self._approximate)
        )
        alert_condition = isnotnull("window_start") & is_alert(self._rules)
        return as_scored_windows(windows, self._rules).withColumn(
            "is_alert", alert_condition
        )

    def _place_of_next_batch(self) -> dict:
        return {"all_batches_total": self.audit.count + self.empty_batches.count + 1}

    def _record(self, outcome: dict, duration_sec: float, commit: str) -> None:
        record = {
            **outcome,
            **self._place_of_next_batch(),
            "duration_sec": duration_sec,
            "batches_total": self.audit.total("batches_total", 1),
            "messages_total": self.audit.total(
                "messages_total", outcome["message_count"]
            ),
            "alerts_total": self.audit.total(
                "alerts_total", outcome.get("alert_count", 0)
            ),
        }
        self.audit.append(record, commit)
        if outcome["status"] == "ok":
            log_context = {"batch_id": parse_batch_id(commit)}
            _log.info(
                "fraud_detected",
                extra={**log_context, "fraud_records": outcome["alert_count"]},
            )
            _log.info(
                "batch_completed", extra={**log_context, "duration_sec": duration_sec}
            )


def _audit_aggregates() -> list[Column]:
    has_window = isnotnull("window_start")
    return [
        F.max("batch_no").alias("batch_no"),
        F.sum("txn_count").alias("message_count"),
        sum_if(~has_window, "txn_count").alias("dropped_count"),
        count_if(has_window).alias("window_count"),
        count_if("is_alert").alias("alert_count"),
    ]
