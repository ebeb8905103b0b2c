"""Streaming jobs for event deduplication and first-seen country detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import MINUTE, seconds, time_literal
from txnrisk.operators.cooldown import throttle_timestamps
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.skew import skew_safe_join, get_chunk_size
from txnrisk.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TRANSACTION_SCHEMA,
    select_fields,
)
from txnrisk.storage.files import Location, Owned
from txnrisk.storage.tables import Ledger, Table, bucket_of
from txnrisk.storage.workspace import Snapshot
from txnrisk.streaming.job import StreamJob

_ARRIVAL_ORDER_COLUMNS = ("batch_no", "appended_at", *MESSAGE_ID_COLUMNS)
_DECODED_SCHEMA = {**TRANSACTION_SCHEMA, "event_time": "timestamp_ntz"}


def _decode_timed_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into ``event_id`` and a ``message`` struct that sorts in arrival order.

    Messages without an event time are dropped.
    """
    transactions = decode_transactions(messages).filter(all_not_null("event_time"))
    return transactions.select(
        "event_id", struct(*_ARRIVAL_ORDER_COLUMNS, *_DECODED_SCHEMA).alias("message")
    )


def _first_message() -> Column:
    return F.min("message").alias("message")


class Deduplicator(StreamJob):
    """Deduplicates by event ID, appending the first message of each event to ``passed``.

    Messages without an event time are dropped. Of the rest, those without an event ID are all kept.

    Duplicates are detected however late they arrive, so state grows with the number of events. It
    holds only a count per ID; the messages bypass the stateful aggregation. An event is new if its
    entire count comes from the current batch. ``dropDuplicates`` would keep an arbitrary message
    from that batch, and would shuffle all duplicates of an event to one task.
    """

    output_mode = "update"
    follows_batches = True

    def __init__(self, folder: Location):
        super().__init__(folder)
        schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS, "batch_no"),
            **_DECODED_SCHEMA,
        }
        self.passed = Table(folder / "passed", schema)

    def has_finished(self, commit_id: str) -> bool:
        return self.passed.has(commit_id)

    def result(self) -> DataFrame:
        return self.passed.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        with_event_id = decode_transactions(messages, ["event_id"]).filter(
            all_not_null("event_id", "event_time")
        )
        event_counts = with_event_id.groupBy("event_id").agg(count("*").alias("sent"))
        return _decode_timed_messages(messages).unionByName(
            event_counts, allowMissingColumns=True
        )

    def process(self, batch: DataFrame, commit_id: str) -> None:
        message_id = struct(*[f"message.{name}" for name in MESSAGE_ID_COLUMNS])
        events = batch.groupBy("event_id", when(isnull("event_id"), message_id)).agg(
            _first_message(), (count("message") < F.max("sent")).alias("is_known")
        )
        self.passed.append(
            events.filter("is_known IS NOT true").select("message.*"), commit_id
        )


class BoundedDeduplicator(StreamJob):
    """Appends each message to ``passed`` unless its event ID was emitted within the horizon.

    The horizon is a TTL measured in arrival time, and dropped duplicates do not extend it. Messages
    without an event time are dropped. Of the rest, those without an event ID are all kept. Each
    batch writes a new version of the state (``remembered``), evicting IDs that expired before the
    latest arrival time, so state does not grow with the age of the stream.
    """

    follows_batches = True

    def __init__(self, folder: Location, horizon_seconds: int = 15 * MINUTE):
        super().__init__(folder)
        self._horizon = seconds(horizon_seconds)
        schema = {
            **select_fields(
                MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS, "batch_no", "appended_at"
            ),
            **_DECODED_SCHEMA,
        }
        self.passed = Table(folder / "passed", schema)
        self._versions = Table(
            folder / "memory", {"event_id": "string", "until": "timestamp_ntz"}
        )
        self._progress = Ledger(folder / "progress", {"newest": "string"})
        self._own_version: Owned | None = None

    def has_finished(self, commit_id: str) -> bool:
        return self._progress.ends_with(commit_id)

    def result(self) -> DataFrame:
        return self.passed.read()

    def remembered(self) -> DataFrame:
        """Return the deduplication state: each ``event_id`` and its expiry time, ``until``."""
        return self._versions.read(
            [self._progress.last["commit"]] if self._progress.last else []
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return _decode_timed_messages(messages).select("*", "message.appended_at")

    def process(self, batch: DataFrame, commit_id: str) -> None:
        with Snapshot(batch, newest=F.max("appended_at")) as incoming:
            if not incoming.count:
                return
            self._pass_on(incoming, commit_id)
        latest_arrival = max(
            incoming.measured["newest"].isoformat(),
            self._progress.last.get("newest", ""),
        )
        emitted = self.passed.read([commit_id]).filter(all_not_null("event_id"))
        new_state = (
            self.remembered()
            .union(emitted.select("event_id", col("appended_at") + self._horizon))
            .filter(
                col("until") >= time_literal(datetime.fromisoformat(latest_arrival))
            )
            .groupBy("event_id")
            .agg(F.max("until").alias("until"))
        )
        previous_version, self._own_version = self._own_version, self._versions.append(
            new_state, commit_id
        )
        self._progress.append({"newest": latest_arrival}, commit_id)
        if previous_version:
            previous_version.discard()

    def _pass_on(self, incoming: Snapshot, commit_id: str) -> None:
        state = incoming.narrow(self.remembered(), "event_id")
        with_event_id = incoming.rows.filter(all_not_null("event_id"))
        candidates = skew_safe_join(
            with_event_id, state, ["event_id"], "left", incoming.is_small
        ).filter("until IS NULL OR appended_at > until")
        exceeds_horizon = (
            F.max("appended_at") > F.min("appended_at") + self._horizon
        ).alias("recurs")
        is_hot_key = (count("*") > get_chunk_size(candidates)).alias("is_busy")
        events = candidates.groupBy("event_id").agg(
            _first_message(), exceeds_horizon, is_hot_key
        )
        # An event whose messages span more than the horizon in one batch is emitted more than once.
        filters = {
            "quiet": expr("recurs AND NOT is_busy"),
            "busy": expr("recurs AND is_busy"),
        }
        with Snapshot(
            events, **{kind: count_if(condition) for kind, condition in filters.items()}
        ) as first_seen:
            output = incoming.rows.filter(isnull("event_id")).select("message")
            output = output.union(
                first_seen.rows.filter("NOT recurs").select("message")
            )
            for kind, deduplicate in (
                ("quiet", self._step_through),
                ("busy", self._jump_through),
            ):
                if first_seen.measured[kind]:
                    recurring_ids = first_seen.rows.filter(filters[kind]).select(
                        "event_id"
                    )
                    recurring = skew_safe_join(
                        candidates,
                        recurring_ids,
                        ["event_id"],
                        "semi",
                        first_seen.is_small,
                    )
                    output = output.union(deduplicate(recurring))
            self.passed.append(output.select("message.*"), commit_id)

    def _step_through(self, recurring: DataFrame) -> DataFrame:
        """Keep one message per horizon for events small enough to collect into an array."""

        def append_if_expired(acc: Column, message: Column) -> Column:
            expires_at = element_at(acc, -1)["appended_at"] + self._horizon
            is_expired = message["appended_at"] > expires_at
            return when(is_expired, array_append(acc, message)).otherwise(acc)

        sorted_messages = sort_array(collect_list("message")).alias("messages")
        deduplicated = aggregate(
            "messages", F.slice("messages", 1, 1), append_if_expired
        )
        return (
            recurring.groupBy("event_id")
            .agg(sorted_messages)
            .select(explode(deduplicated))
        )

    def _jump_through(self, recurring: DataFrame) -> DataFrame:
        """Keep one message per horizon for hot event IDs, distributing their rows across tasks."""
        first_per_timestamp = recurring.groupBy("event_id", "appended_at").agg(
            _first_message()
        )
        min_gap = self._horizon + expr("INTERVAL 1 MICROSECOND")
        throttled = throttle_timestamps(
            first_per_timestamp, "event_id", "appended_at", min_gap
        )
        return first_per_timestamp.join(throttled, throttled.columns, "semi").select(
            "message"
        )


class NewCountryDetector(StreamJob):
    """Appends a known user's first payment from a country not in their history to ``reports``.

    The history is loaded from ``archive`` once, when the job's folder is first used. ``reports``
    also serves as the deduplication state. Each batch reads only the buckets containing its users.
    """

    follows_batches = True
    _PAIR = ("user_id", "country")

    def __init__(self, folder: Location, archive: DataFrame):
        super().__init__(folder)
        user_countries = (
            archive.select(*self._PAIR).filter(all_not_null(*self._PAIR)).distinct()
        )
        bucket = bucket_of("user_id")
        self._history = Table(
            folder / "history", select_fields(TRANSACTION_SCHEMA, *self._PAIR), bucket
        )
        self._history.append(user_countries.repartition(bucket), "archive")
        schema = {
            **select_fields(TRANSACTION_SCHEMA, *self._PAIR),
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS),
            "amount": "double",
            "event_time": "timestamp_ntz",
            "known_countries": "bigint",
        }
        self.reports = Table(folder / "reports", schema, bucket)

    def has_finished(self, commit_id: str) -> bool:
        return self.reports.has(commit_id)

    def result(self) -> DataFrame:
        return self.reports.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        payments = decode_transactions(messages, [*self._PAIR, "amount"]).filter(
            all_not_null(*self._PAIR)
        )
        message = struct(*_ARRIVAL_ORDER_COLUMNS, "amount", "event_time")
        return payments.select(*self._PAIR, message.alias("message"))

    def process(self, batch: DataFrame, commit_id: str) -> None:
        # No skew risk: a user has at most two rows per country here, regardless of payment volume.
        known_countries = count_if("in_history").over(Window.partitionBy("user_id"))
        affected_buckets = collect_set(self.reports.shelf)
        with Snapshot(
            batch.groupBy(*self._PAIR).agg(_first_message()), shelves=affected_buckets
        ) as user_countries:
            buckets = user_countries.measured["shelves"]
            history = self._history.read(shelves=buckets).withColumn(
                "in_history", lit(True)
            )
            reported = self.reports.read(shelves=buckets).select(
                *self._PAIR, lit(False)
            )
            seen = user_countries.narrow(history.union(reported), "user_id")
            new_countries = (
                user_countries.rows.unionByName(seen, allowMissingColumns=True)
                .repartition("user_id")
                .groupBy(*self._PAIR)
                .agg(_first_message(), bool_or("in_history").alias("in_history"))
                .withColumn("known_countries", known_countries)
                .filter(isnull("in_history") & (col("known_countries") > 0))
            )
            self.reports.append(new_countries.select("*", "message.*"), commit_id)
