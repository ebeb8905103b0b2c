"""Streaming jobs that detect patterns in a user's payment sequence across micro-batches.

A per-key state function would send all rows of a hot user through one task. These jobs store
state in tables instead, so each batch can use the same skew-safe operators as the batch jobs.
The tables are bucketed by user or by period, and each batch reads only the buckets it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    sequence,
    struct,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import epoch_seconds
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.patterns import (
    PROBE_SECONDS,
    changes_country,
    find_spends_after_probes,
    select_probes_and_spends,
)
from txnrisk.operators.skew import skew_safe_join, with_previous
from txnrisk.rules import COUNTRY_CHANGE_SECONDS, CURRENT_RULES, RuleSet
from txnrisk.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS, select_fields
from txnrisk.storage.files import Location
from txnrisk.storage.tables import KeyedTable, Table, bucket_of
from txnrisk.storage.workspace import Snapshot
from txnrisk.streaming.job import StreamJob
from txnrisk.streaming.windows import is_future

_SPARE_LAYERS = 8


class CountryChangeDetector(StreamJob):
    """Detects payments made soon after the user's previous payment but in a different country.

    Matches are appended to ``reports``, and ``positions`` stores each user's latest payment.
    Late payments with an earlier event time are skipped, because reports are never updated.
    """

    follows_batches = True
    _ORDER = ("event_time", *MESSAGE_ID_COLUMNS, "country")

    def __init__(self, folder: Location, within_seconds: int = COUNTRY_CHANGE_SECONDS):
        super().__init__(folder)
        self._within = within_seconds
        payment_schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS),
            "user_id": "string",
            "event_time": "timestamp_ntz",
            "country": "string",
        }
        previous_fields = {
            "previous_time": "timestamp_ntz",
            "previous_country": "string",
        }
        self.reports = Table(folder / "reports", {**payment_schema, **previous_fields})
        latest_payment = F.max(
            struct("event_time", "batch_no", *MESSAGE_ID_COLUMNS, "country")
        ).alias("row")
        self.positions = KeyedTable(
            folder / "positions",
            {**payment_schema, "batch_no": "int"},
            keys=["user_id"],
            combine=[latest_payment],
            spare_layers=_SPARE_LAYERS,
            shelf=bucket_of("user_id"),
        )

    def has_finished(self, commit_id: str) -> bool:
        return self.positions.has(commit_id)

    def result(self) -> DataFrame:
        return self.reports.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        decoded = decode_transactions(messages, ["user_id", "country"])
        valid = decoded.filter(
            all_not_null("user_id", "country", "event_time") & ~is_future()
        )
        return valid.select(*self.positions.layout)

    def process(self, batch: DataFrame, commit_id: str) -> None:
        with Snapshot(
            batch, "user_id", shelves=collect_set(self.positions.shelf)
        ) as payments:
            self.reports.append(self._changes(payments), commit_id)
            self.positions.merge(payments.rows, commit_id)

    def _changes(self, payments: Snapshot) -> DataFrame:
        latest_payments = self.positions.read(
            lambda df: payments.narrow(df, "user_id"), payments.measured["shelves"]
        )
        # At most one state row per payment, so this side of the join is small if the batch is.
        state = latest_payments.select(
            "user_id", struct(*self._ORDER).alias("remembered")
        )
        joined = skew_safe_join(
            payments.rows, state, ["user_id"], "left", payments.is_small
        )
        last_event_time = col("remembered.event_time")
        is_in_order = last_event_time.isNull() | (col("event_time") >= last_event_time)
        return (
            with_previous(
                joined.filter(is_in_order),
                ["user_id"],
                self._ORDER,
                payments.most_per_key,
            )
            .withColumn("previous", coalesce("previous", "remembered"))
            .filter(changes_country(self._within))
            .select(
                *payments.rows.columns,
                col("previous.event_time").alias("previous_time"),
                col("previous.country").alias("previous_country"),
            )
        )


class CardTestingDetector(StreamJob):
    """Detects high-value payments that closely follow small probe payments by the same user.

    Results are upserted into ``matches``. Probes and high-value payments can arrive in either order
    and any number of batches apart, so all of them are retained in ``payments``. Each batch is
    matched only against its own users' stored payments in the same and adjacent periods. Probes may
    be undercounted for a stored high-value payment at the edge of that range, which is harmless
    because the merge keeps the maximum count.
    """

    def __init__(self, folder: Location, rules: RuleSet = CURRENT_RULES):
        super().__init__(folder)
        self._rules = rules
        payment_schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS),
            "user_id": "string",
            "amount": "double",
            "event_time": "timestamp_ntz",
        }
        state_schema = {**payment_schema, "is_probe": "boolean", "period": "bigint"}
        self.payments = Table(folder / "payments", state_schema, bucket_of("period"))
        match_schema = {
            **payment_schema,
            "probe_count": "bigint",
            "first_probe_time": "timestamp_ntz",
        }
        merge_aggs = [
            F.max("probe_count").alias("probe_count"),
            F.min("first_probe_time").alias("first_probe_time"),
        ]
        self.matches = KeyedTable(
            folder / "matches",
            match_schema,
            list(payment_schema),
            merge_aggs,
            _SPARE_LAYERS,
        )

    def has_finished(self, commit_id: str) -> bool:
        return self.payments.has(commit_id)

    def result(self) -> DataFrame:
        return self.matches.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        decoded = decode_transactions(messages, ["user_id", "amount"])
        payments = select_probes_and_spends(decoded, self._rules)
        period = floor(epoch_seconds(col("event_time")) / PROBE_SECONDS)
        return payments.withColumn("period", period).select(*self.payments.layout)

    def process(self, batch: DataFrame, commit_id: str) -> None:
        with Snapshot(batch) as incoming:
            if not incoming.count:
                return
            candidates = incoming.rows.unionByName(self._stored_near(incoming))
            with Snapshot(candidates, "user_id", "period") as combined:
                self.matches.merge(
                    find_spends_after_probes(combined.rows, combined.most_per_key),
                    commit_id,
                )
            self.payments.append(incoming.rows, commit_id)

    def _stored_near(self, incoming: Snapshot) -> DataFrame:
        period = col("period")
        nearby_periods = explode(sequence(period - 1, period + 1)).alias("period")
        join_keys = incoming.rows.select("user_id", nearby_periods).distinct()
        buckets = (
            incoming.rows.select(nearby_periods)
            .agg(collect_set(self.payments.shelf))
            .first()[0]
        )
        stored_payments = self.payments.read(shelves=buckets)
        return skew_safe_join(
            stored_payments, join_keys, join_keys.columns, "semi", incoming.is_small
        )
