"""Consumers of the alert topic: the loader and its receipt log."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from txnrisk.operators.loading import (
    OUTCOMES,
    deduplicate_messages,
    judge_alerts,
    receipts,
)
from txnrisk.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    STORED_ALERT_SCHEMA,
    select_fields,
)
from txnrisk.sources.alert_tables import (
    AlertStore,
    BatchMetadata,
    IdempotentMessageTable,
)
from txnrisk.sources.retries import RETRY_DELAYS, call_with_retries
from txnrisk.storage.files import Location
from txnrisk.storage.tables import KeyedTable, Ledger
from txnrisk.storage.workspace import cached
from txnrisk.streaming.job import StreamJob

_log = logging.getLogger(__name__)

LOAD_COUNTS_SCHEMA = {
    "batch_no": "int",
    **dict.fromkeys(["deliveries", *OUTCOMES, "redelivered"], "bigint"),
    **{f"{outcome}_total": "bigint" for outcome in OUTCOMES},
    "db_errors": "bigint",
}


class Loader(StreamJob):
    """Loads flagged alerts into a table. An invalid message never blocks the others.

    Rejected messages go to ``quarantine`` with their payload and rejection reason. Alerts marked
    ``saved`` that fail to insert go to ``refused`` with the error. Connection failures are retried
    after each delay in ``pauses``. ``counts`` gets one row per non-empty batch, with running
    totals; ``saved`` includes the failed inserts counted in ``db_errors``. ``follows_batches`` does
    not affect the contents of the alert table.
    """

    def __init__(
        self,
        folder: Location,
        table: AlertStore,
        *,
        follows_batches: bool = False,
        pauses: Sequence[float] = RETRY_DELAYS,
    ):
        super().__init__(folder)
        self.table = table
        self.follows_batches |= follows_batches
        self._pauses = pauses
        self.quarantine = IdempotentMessageTable(
            folder / "quarantine", {**MESSAGE_SCHEMA, "reason": "string"}
        )
        failed_insert_schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS, "appended_at"),
            **STORED_ALERT_SCHEMA,
            "refusal": "string",
        }
        self.refused = IdempotentMessageTable(folder / "refused", failed_insert_schema)
        self.counts = Ledger(folder / "counts", LOAD_COUNTS_SCHEMA)

    def has_finished(self, commit_id: str) -> bool:
        return self.counts.ends_with(commit_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return judge_alerts(messages, self.table.refusal())

    def process(self, batch: DataFrame, commit_id: str) -> None:
        outcome = col("outcome")
        with cached(deduplicate_messages(batch)) as deduplicated:
            stats = deduplicated.agg(
                F.max("batch_no").alias("batch_no"),
                count("*").alias("messages"),
                F.sum("deliveries").alias("deliveries"),
                F.min("appended_at").alias("first"),
                F.max("appended_at").alias("last"),
                *[count_if(outcome == name).alias(name) for name in OUTCOMES],
            ).first()
            if not stats.messages:
                return
            metadata = BatchMetadata(commit_id, stats.messages, stats.first, stats.last)
            db_errors = (
                self._store(deduplicated.filter(outcome == "saved"), metadata)
                if stats.saved
                else 0
            )
            if stats.rejected:
                self.quarantine.store(
                    deduplicated.filter(outcome == "rejected"), metadata
                )
        self._record(stats, db_errors, commit_id)

    def _store(self, alerts: DataFrame, metadata: BatchMetadata) -> int:
        """Write alerts to the table, save failed inserts to ``refused`` and return their count."""
        failed_inserts = call_with_retries(
            lambda: self.table.store(alerts, metadata), self._pauses
        )
        failed_count = 0 if failed_inserts is None else failed_inserts.count()
        if failed_count:
            self.refused.store(failed_inserts, metadata)
            _log.error("db_insert_failed", extra={"count": failed_count})
        return failed_count

    def _record(self, stats: Row, db_errors: int, commit_id: str) -> None:
        record = {name: stats[name] for name in ("batch_no", "deliveries", *OUTCOMES)}
        record |= {
            "redelivered": stats.deliveries - stats.messages,
            "db_errors": db_errors,
        }
        for name in OUTCOMES:
            record[f"{name}_total"] = self.counts.total(f"{name}_total", stats[name])
        self.counts.append(record, commit_id)
        _log.info("batch_loaded", extra=record)


class ReceiptLog(StreamJob):
    """Records each message's topic position, user and delivery count in ``receipts``."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        key_schema = {
            **select_fields(MESSAGE_SCHEMA, "topic", *MESSAGE_ID_COLUMNS),
            "user_id": "string",
        }
        delivery_count = F.sum("deliveries").alias("deliveries")
        schema = {**key_schema, "deliveries": "bigint"}
        self.receipts = KeyedTable(
            folder / "receipts", schema, list(key_schema), [delivery_count]
        )

    def has_finished(self, commit_id: str) -> bool:
        return self.receipts.has(commit_id)

    def result(self) -> DataFrame:
        return self.receipts.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return receipts(messages)

    def process(self, batch: DataFrame, commit_id: str) -> None:
        self.receipts.merge(batch, commit_id)
