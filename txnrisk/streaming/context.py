"""Streaming jobs that maintain user and event tables, or join the stream against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from txnrisk.functions.columns import all_of, all_not_null, flag, is_positive
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.scoring import SCORED_FIELDS
from txnrisk.operators.skew import skew_safe_join
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import (
    FLAG_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    TRANSACTION_SCHEMA,
    USER_WINDOW_KEY,
    select_fields,
)
from txnrisk.storage.files import Location
from txnrisk.storage.tables import KeyedTable, Table
from txnrisk.storage.workspace import Snapshot, cached
from txnrisk.streaming.job import StreamJob

_SEED_COMMIT = "archive"


class Archiver(StreamJob):
    """Upserts the topic's events into ``archive``, keeping the latest version of each.

    Rows without an event id go to ``quarantine``, along with their source message, if any.
    """

    def __init__(self, folder: Location, existing: DataFrame):
        super().__init__(folder)
        schema = {
            **TRANSACTION_SCHEMA,
            "received_at": "timestamp_ntz",
            "event_time": "timestamp_ntz",
        }
        value_columns = [name for name in TRANSACTION_SCHEMA if name != "event_id"]
        latest_row = F.max(struct("received_at", *value_columns, "event_time")).alias(
            "row"
        )
        self.archive = KeyedTable(
            folder / "archive", schema, ["event_id"], [latest_row]
        )
        message_fields = select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS, "msg_value")
        self.quarantine = Table(folder / "quarantine", {**schema, **message_fields})
        self._land(
            existing.withColumns(dict.fromkeys(message_fields, lit(None))), _SEED_COMMIT
        )

    def has_finished(self, commit: str) -> bool:
        return self.archive.has(commit)

    def result(self) -> DataFrame:
        return self.archive.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        payload = when(isnull("event_id"), col("msg_value"))
        decoded = decode_transactions(messages).withColumnRenamed(
            "appended_at", "received_at"
        )
        return decoded.withColumn("msg_value", payload).select(*self.quarantine.layout)

    def process(self, batch: DataFrame, commit: str) -> None:
        with cached(batch) as transactions:
            self._land(transactions, commit)

    def _land(self, transactions: DataFrame, commit: str) -> None:
        self.quarantine.append(transactions.filter(isnull("event_id")), commit)
        self.archive.merge(transactions.filter(all_not_null("event_id")), commit)


class UserProfiles(StreamJob):
    """Maintains per-user activity aggregates, seeded from ``archive``.

    The table has one row per user and country, which gives an exact distinct country count without
    storing a list per user. ``result`` rolls it up to user level.
    """

    _SUMS = {
        "txn_count": "bigint",
        "high_value_count": "bigint",
        "positive_count": "bigint",
        "positive_sum": "double",
    }

    def __init__(
        self, folder: Location, archive: DataFrame, rules: RuleSet = CURRENT_RULES
    ):
        super().__init__(folder)
        self._amount_limit = rules.amount_limit
        keys = select_fields(TRANSACTION_SCHEMA, "user_id", "country")
        schema = {
            **keys,
            **self._SUMS,
            "first_time": "timestamp_ntz",
            "last_time": "timestamp_ntz",
        }
        aggregates = [
            *[F.sum(name).alias(name) for name in self._SUMS],
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        ]
        self.activity = KeyedTable(folder / "profiles", schema, list(keys), aggregates)
        self.activity.merge(self._contributions(archive), _SEED_COMMIT)

    def has_finished(self, commit: str) -> bool:
        return self.activity.has(commit)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return self._contributions(decode_transactions(messages, SCORED_FIELDS))

    def process(self, batch: DataFrame, commit: str) -> None:
        self.activity.merge(batch, commit)

    def result(self) -> DataFrame:
        """Return one profile per user. The mean includes only finite, positive amounts."""
        last_seen = F.max(when(all_not_null("country"), struct("last_time", "country")))
        return (
            self.activity.read()
            .groupBy("user_id")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                F.sum("high_value_count").alias("high_value_count"),
                try_divide(F.sum("positive_sum"), F.sum("positive_count")).alias(
                    "mean_amount"
                ),
                count("country").alias("distinct_countries"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                last_seen["country"].alias("last_country"),
            )
        )

    def _contributions(self, transactions: DataFrame) -> DataFrame:
        amount = col("amount")
        return transactions.filter(all_not_null("user_id", "event_time")).select(
            "user_id",
            "country",
            lit(1).alias("txn_count"),
            flag(amount > self._amount_limit).alias("high_value_count"),
            flag(is_positive("amount")).alias("positive_count"),
            when(is_positive("amount"), amount).alias("positive_sum"),
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
        )


class WatchlistHits(StreamJob):
    """Appends to ``hits`` every transaction by a user who triggered all three rules in one window.

    The watchlist is rebuilt from ``stored_alerts`` each time the job is initialised.
    """

    _FIELDS = ("user_id", "transaction_id", "amount", "country")

    def __init__(self, folder: Location, stored_alerts: DataFrame):
        super().__init__(folder)
        severe_alerts = stored_alerts.filter(
            all_not_null(*USER_WINDOW_KEY) & all_of(col(n) == 1 for n in FLAG_COLUMNS)
        )
        self._watchlist = Snapshot(
            severe_alerts.groupBy("user_id").agg(
                count_distinct("window_start").alias("severe_windows"),
                F.max("window_start").alias("last_severe_start"),
            )
        )
        schema = {
            **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS),
            **select_fields(TRANSACTION_SCHEMA, *self._FIELDS),
            "event_time": "timestamp_ntz",
            "severe_windows": "bigint",
            "last_severe_start": "timestamp_ntz",
        }
        self.hits = Table(folder / "hits", schema)

    def has_finished(self, commit: str) -> bool:
        return self.hits.has(commit)

    def result(self) -> DataFrame:
        return self.hits.read()

    def prepare(self, messages: DataFrame) -> DataFrame:
        decoded = decode_transactions(messages, self._FIELDS).filter(
            all_not_null("user_id")
        )
        return decoded.select(*MESSAGE_ID_COLUMNS, *self._FIELDS, "event_time")

    def process(self, batch: DataFrame, commit: str) -> None:
        hits = skew_safe_join(
            batch, self._watchlist.rows, ["user_id"], small=self._watchlist.is_small
        )
        self.hits.append(hits, commit)
