"""End-to-end streaming pipeline: transactions -> detector -> alert topic -> loader -> table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.messages import encode_alerts, encode_transactions
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.sources.alert_tables import AlertStore
from txnrisk.sources.topics import Topic
from txnrisk.storage.files import Location
from txnrisk.storage.tables import Ledger
from txnrisk.streaming.detection import BATCH_AUDIT_SCHEMA, EMPTY_BATCH_SCHEMA, Detector
from txnrisk.streaming.job import Source, StreamJob, await_queries
from txnrisk.streaming.loader import LOAD_COUNTS_SCHEMA, Loader

_log = logging.getLogger(__name__)


def send_transactions(transactions: DataFrame, topic: Topic, commit_id: str) -> int:
    """Publish each row as an unkeyed message and return the number sent by this call."""
    sent_count = topic.publish(encode_transactions(transactions), commit_id)
    _log.info("transactions_sent", extra={"count": sent_count})
    return sent_count


def send_alerts(alerts: DataFrame, topic: Topic, commit_id: str) -> int:
    """Publish each alert as a message keyed by user and return the number sent by this call."""
    sent_count = topic.publish(encode_alerts(alerts), commit_id)
    _log.info("alerts_sent", extra={"count": sent_count})
    return sent_count


class SendLog(Ledger):
    """Publisher-side log of sent message counts, whether or not the messages were delivered."""

    def __init__(self, folder: Location):
        schema = {
            "batch_no": "int",
            "messages_sent": "bigint",
            "batches_sent": "bigint",
        }
        super().__init__(folder / "publisher/sends", schema)

    def record(self, count: int, commit_id: str, batch_no: int | None = None) -> None:
        self.append(
            dict(zip(self.layout, (batch_no, count, self.count + 1), strict=True)),
            commit_id,
        )


class Publisher(StreamJob):
    """Replays captured messages to a topic, batch by batch, for the pipeline in ``folder``."""

    follows_batches = True

    def __init__(self, folder: Location, target: Topic):
        super().__init__(folder / "publisher")
        self.sends = SendLog(folder)
        self._target = target

    def has_finished(self, commit_id: str) -> bool:
        return self.sends.ends_with(commit_id)

    def result(self) -> DataFrame:
        return self.sends.read()

    def process(self, batch: DataFrame, commit_id: str) -> None:
        count, batch_no = batch.agg(F.count("*"), F.max("batch_no")).first()
        self._target.publish(batch, commit_id)
        self.sends.record(count, commit_id, batch_no)
        _log.info("transactions_sent", extra={"count": count})


class ScreeningPipeline:
    """A detector and a loader connected only by the alert topic, so each resumes independently.

    ``detector_options`` are forwarded to ``Detector``.
    """

    def __init__(
        self,
        folder: Location,
        alerts: Topic,
        table: AlertStore,
        rules: RuleSet = CURRENT_RULES,
        **detector_options,
    ):
        self._alerts = alerts
        self.detector = Detector(folder / "detector", alerts, rules, **detector_options)
        self.loader = Loader(folder / "loader", table)

    def run(self, transactions: Source, every: str | None = None) -> None:
        """Process available messages end to end, or run indefinitely if ``every`` is set."""
        if every:
            with self.running(transactions, every) as queries:
                await_queries(queries, for_ever=True)
        else:
            self.detector.run(transactions)
            self.loader.run(self._alerts.stream())

    @contextmanager
    def running(
        self, transactions: Source, every: str
    ) -> Iterator[list[StreamingQuery]]:
        """Run both jobs until the context exits, yielding their queries in pipeline order."""
        with (
            self.detector.running(transactions, every) as detector_queries,
            self.loader.running(self._alerts.stream(), every) as loader_queries,
        ):
            yield detector_queries + loader_queries


def _read_job_counts(folder: Location) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the per-batch counts recorded by the publisher, the detector and the loader."""
    audit = Ledger(folder / "detector/audit", BATCH_AUDIT_SCHEMA).read()
    empty_batches = Ledger(folder / "detector/empty_batches", EMPTY_BATCH_SCHEMA).read()
    loaded = Ledger(folder / "loader/counts", LOAD_COUNTS_SCHEMA).read()
    return (
        SendLog(folder).read(),
        audit.unionByName(empty_batches, allowMissingColumns=True),
        loaded,
    )


def read_counters(folder: Location) -> DataFrame:
    """Return the ``total`` of each ``metric`` for the pipeline whose state is in ``folder``.

    Totals come from the jobs' own tables, so a restart neither resets nor double-counts them.
    Messages are counted at the publisher, batches include empty and failed ones, and errors are
    alerts that failed to insert into the table.
    """
    sent, detected, loaded = _read_job_counts(folder)
    db_errors = F.sum("db_errors")
    detector_metrics = {
        "spark_batches_total": F.count("*"),
        "fraud_detected_total": F.sum("alert_count"),
    }
    return (
        _sum_metrics(sent, messages_sent_total=F.sum("messages_sent"))
        .union(_sum_metrics(detected, **detector_metrics))
        .union(
            _sum_metrics(
                loaded,
                fraud_saved_total=F.sum("saved") - db_errors,
                db_errors_total=db_errors,
            )
        )
    )


def reconcile_counts(folder: Location) -> DataFrame:
    """Reconcile message and alert counts across pipeline stages for each published batch.

    The jobs must preserve batch boundaries (``follows_batches``). A batch that lost all of its
    messages has no ``batch_no`` at the detector, so the running batch count is the join key.
    """
    sent, detected, loaded = _read_job_counts(folder)
    join_condition = col("batches_sent") == col("all_batches_total")
    return (
        sent.join(detected.drop("batch_no"), join_condition, "left")
        .join(loaded, "batch_no", "left")
        .fillna(0)
        .selectExpr(
            "batch_no",
            "messages_sent",
            "message_count AS messages_received",
            "messages_sent - message_count AS messages_lost",
            "alert_count AS alerts_found",
            "deliveries AS alerts_received",
            "rejected AS alerts_rejected",
            "db_errors",
            "saved - db_errors AS alerts_saved",
            "all_batches_total AS batches_total",
        )
    )


def _sum_metrics(batch_counts: DataFrame, **metrics: Column) -> DataFrame:
    totals = batch_counts.agg(
        *[zeroifnull(total).alias(name) for name, total in metrics.items()]
    )
    return totals.unpivot([], list(metrics), "metric", "total")
