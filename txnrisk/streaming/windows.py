"""Watermarked per-user window aggregations across micro-batches, and the rows they exclude.

Spark filters late rows using the previous batch's watermark, which is in turn computed from the
batches before that one. A row is late if its window ends at or before that watermark. The jobs do
not run no-data micro-batches, so neither a pause nor a restart advances the late-data threshold.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    max_by,
    size,
    struct,
    timestamp_seconds,
    when,
    window,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import epoch_seconds, floor_time, seconds
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.scoring import (
    SCORED_FIELDS,
    as_scored_windows,
    is_alert,
    partial_features,
)
from txnrisk.rules import CURRENT_RULES, WATERMARK_DELAY_SECONDS, RuleSet
from txnrisk.schemas import (
    ALERT_SCHEMA,
    MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_WINDOW_KEY,
    select_fields,
)
from txnrisk.storage.files import Location
from txnrisk.storage.tables import KeyedTable, Ledger, Table
from txnrisk.streaming.job import StreamJob


def is_future(tolerance_seconds: int = WATERMARK_DELAY_SECONDS) -> Column:
    """Return true when the event time exceeds the arrival time by more than the tolerance.

    A single such row would advance the watermark and close every open window.
    """
    return col("event_time") > col("appended_at") + seconds(tolerance_seconds)


class _WindowJob(StreamJob):
    """Scores windows in Spark's state store, which evicts each one when the watermark passes it."""

    follows_batches = True

    def __init__(self, base_dir: Location, rules: RuleSet, delay_seconds: int):
        super().__init__(base_dir)
        self._rules = rules
        self._delay = delay_seconds

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        event_time = col("event_time")
        window_seconds = self._rules.window_seconds
        # Clamp to the Unix epoch: the watermark starts there and treats earlier events as late.
        clamped_event_time = timestamp_seconds(
            greatest(epoch_seconds(event_time), lit(0))
        )
        windows_df = (
            decode_transactions(messages_df, SCORED_FIELDS)
            .filter(all_not_null("event_time") & ~is_future(self._delay))
            .withColumns(
                {
                    "window_start": floor_time(event_time, window_seconds),
                    "clock": clamped_event_time,
                }
            )
            .select(*SCORED_FIELDS, "batch_no", "window_start", "clock")
            .withWatermark("clock", f"{self._delay} seconds")
            .groupBy(*USER_WINDOW_KEY, window("clock", f"{window_seconds} seconds"))
            .agg(
                *partial_features(),
                # Streaming does not support exact distinct counts, so use the size of collect_set.
                size(collect_set("country")).cast("bigint").alias("distinct_countries"),
                F.max("batch_no").alias("batch_no"),
            )
        )
        return as_scored_windows(windows_df.drop("window"), self._rules).filter(
            is_alert(self._rules)
        )


class FinalAlertJob(_WindowJob):
    """Appends each alert to ``alerts`` once, when its window closes.

    Windows closed by one batch are emitted in the next. At the end of a complete capture, one empty
    batch flushes the last of them.
    """

    needs_closing_batch = True

    def __init__(
        self,
        base_dir: Location,
        rules: RuleSet = CURRENT_RULES,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
    ):
        super().__init__(base_dir, rules, delay_seconds)
        self.alerts = Table(base_dir / "alerts", ALERT_SCHEMA)

    def has_finished(self, commit_id: str) -> bool:
        return self.alerts.has(commit_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        self.alerts.append(batch_df, commit_id)


class AlertUpdateJob(_WindowJob):
    """Upserts a window into ``alerts`` when it reaches the alert threshold and as more rows arrive.

    Alerts are never retracted, which is correct as long as additional rows cannot lower a score.
    """

    output_mode = "update"

    def __init__(
        self,
        base_dir: Location,
        rules: RuleSet = CURRENT_RULES,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
    ):
        super().__init__(base_dir, rules, delay_seconds)
        schema = {
            **ALERT_SCHEMA,
            "first_batch_no": "int",
            "last_batch_no": "int",
            "emissions": "bigint",
        }
        update_columns = [name for name in ALERT_SCHEMA if name not in USER_WINDOW_KEY]
        merge_aggs = [
            max_by(struct(*update_columns), "txn_count").alias("row"),
            F.min("first_batch_no").alias("first_batch_no"),
            F.max("last_batch_no").alias("last_batch_no"),
            F.sum("emissions").alias("emissions"),
        ]
        self.alerts = KeyedTable(
            base_dir / "alerts", schema, USER_WINDOW_KEY, merge_aggs, spare_layers=8
        )

    def has_finished(self, commit_id: str) -> bool:
        return self.alerts.has(commit_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        batch_no = col("batch_no")
        emission_columns = {
            "first_batch_no": batch_no,
            "last_batch_no": batch_no,
            "emissions": lit(1),
        }
        self.alerts.merge(batch_df.withColumns(emission_columns), commit_id)


class ExcludedTransactionJob(StreamJob):
    """Writes the messages that the window jobs drop as ``late`` or ``future`` to ``excluded``.

    Spark has no side output for them, so this job tracks the same watermark in ``progress``.
    The table stores complete messages and can be streamed into a ``Detector`` for rescoring.
    """

    follows_batches = True
    _FIELDS = ("event_id", "user_id", "amount")

    def __init__(
        self,
        base_dir: Location,
        rules: RuleSet = CURRENT_RULES,
        delay_seconds: int = WATERMARK_DELAY_SECONDS,
    ):
        super().__init__(base_dir)
        self._length = rules.window_seconds
        self._delay = delay_seconds
        time_fields = dict.fromkeys(["event_time", "window_end"], "timestamp_ntz")
        schema = {
            **MESSAGE_SCHEMA,
            **select_fields(TRANSACTION_SCHEMA, *self._FIELDS),
            **time_fields,
            "reason": "string",
        }
        self.excluded = Table(base_dir / "excluded", schema)
        self.progress = Ledger(
            base_dir / "progress", {"newest": "bigint", "newest_before": "bigint"}
        )

    def has_finished(self, commit_id: str) -> bool:
        return self.progress.ends_with(commit_id)

    def result(self) -> DataFrame:
        return self.excluded.read()

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        window_end = floor_time(col("event_time"), self._length) + seconds(self._length)
        transactions_df = decode_transactions(messages_df, self._FIELDS).filter(
            all_not_null("event_time")
        )
        return transactions_df.withColumns(
            {"window_end": window_end, "is_future": is_future(self._delay)}
        )

    def process(self, batch_df: DataFrame, commit_id: str) -> None:
        max_event_time, prev_max_event_time = (
            self.progress.last.get(name) for name in self.progress.layout
        )
        reason = when(col("is_future"), "future")
        if prev_max_event_time is not None:
            is_late = (
                epoch_seconds(col("window_end")) <= prev_max_event_time - self._delay
            )
            reason = reason.when(is_late, "late")
        valid_event_time = when(~col("is_future"), col("event_time"))
        max_time_expr = epoch_seconds(F.max(valid_event_time)).alias("latest")

        if self.excluded.has(commit_id):
            batch_max_event_time = batch_df.agg(max_time_expr).first().latest
        else:
            observation = Observation()
            classified_df = batch_df.observe(observation, max_time_expr).withColumn(
                "reason", reason
            )
            self.excluded.append(
                classified_df.filter(all_not_null("reason")), commit_id
            )
            batch_max_event_time = observation.get["latest"]
        event_times = [
            ts for ts in (max_event_time, batch_max_event_time) if ts is not None
        ]
        self.progress.append(
            {"newest": max(event_times, default=None), "newest_before": max_event_time},
            commit_id,
        )
