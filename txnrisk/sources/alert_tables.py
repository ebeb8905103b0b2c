"""Parquet sink tables for the alert loader. They differ in how they deduplicate alerts."""

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, isnull, lit, when

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import time_literal
from txnrisk.operators.maintenance import ID_STRIDE, find_missing_alerts, with_new_ids
from txnrisk.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    STORED_ALERT_SCHEMA,
    USER_WINDOW_KEY,
    select_fields,
)
from txnrisk.storage.files import Location
from txnrisk.storage.tables import KeyedTable, Table, bucket_of
from txnrisk.storage.workspace import fits_broadcast

ALERT_TABLE_SCHEMA = {
    "alert_id": "bigint",
    **STORED_ALERT_SCHEMA,
    "created_at": "timestamp_ntz",
    **select_fields(MESSAGE_SCHEMA, *MESSAGE_ID_COLUMNS, "appended_at"),
}
_SEED_COMMIT = "existing"
_RECENT_DELIVERIES = 1000


class BatchMetadata(NamedTuple):
    """Metadata for a batch that the loader writes to a table."""

    commit: str
    message_count: int
    first_appended: datetime
    last_appended: datetime


class AlertStore(ABC):
    """Sink interface for the alert loader."""

    def refusal(self) -> Column | None:
        """Return this table's rejection reason for an otherwise valid alert; null if accepted."""
        return None

    @abstractmethod
    def store(self, alerts: DataFrame, batch: BatchMetadata) -> DataFrame | None:
        """Write a batch's saved alerts. Must be idempotent when a batch is replayed.

        Returns the rejected alerts, if any, with the reason in ``refusal``. Raises
        ``ConnectionError`` if the table is temporarily unavailable.
        """


class IdempotentMessageTable(Table):
    """A table with at most one row per message, however often a topic is read.

    A redelivered message keeps its broker time. So a batch is compared only with the recent commits
    that reach up to its own times, and with none when it is newer than the whole table. One that
    reaches further back is compared with its span of time in all of them.
    """

    def __init__(
        self, location: Location, schema: Mapping[str, str], shelf: Column | None = None
    ):
        super().__init__(location, schema, shelf)
        self._recent: deque[BatchMetadata] = deque()
        self._older_until = self._greatest("appended_at") or datetime.min

    def store(self, df: DataFrame, batch: BatchMetadata) -> None:
        """Append the batch's rows that are not already in the table."""
        self.append(self._complete(self._unseen(df, batch), batch), batch.commit)
        self._recent.append(batch)
        if len(self._recent) > _RECENT_DELIVERIES:
            self._older_until = max(
                self._older_until, self._recent.popleft().last_appended
            )

    def _unseen(self, df: DataFrame, batch: BatchMetadata) -> DataFrame:
        start = batch.first_appended
        end = batch.last_appended
        overlapping_commits = [
            previous.commit
            for previous in self._recent
            if previous.last_appended >= start
        ]
        if start <= self._older_until:
            existing = self.read()
        elif overlapping_commits:
            existing = self.read(overlapping_commits)
        else:
            return df
        in_time_range = col("appended_at").between(
            time_literal(start), time_literal(end)
        )
        return df.join(existing.filter(in_time_range), [*MESSAGE_ID_COLUMNS], "anti")

    def _complete(self, df: DataFrame, batch: BatchMetadata) -> DataFrame:
        """Add the table's generated columns."""
        return df

    def _greatest(self, column: str):
        return self.read().agg(F.max(column)).first()[0] if self.commits() else None


class AlertTable(IdempotentMessageTable, AlertStore):
    """An alert table with one row per saved message, each with a unique ID and load timestamp."""

    def __init__(
        self,
        location: Location,
        existing: DataFrame | None = None,
        constraints: Mapping[str, Column] | None = None,
    ):
        """Open the table. A new table is seeded with the ``existing`` rows, if given.

        An alert that violates ``constraints`` is rejected, with the name of the first constraint
        that evaluates to false as the reason.
        """
        super().__init__(location, ALERT_TABLE_SCHEMA, self._shelving())
        self._constraints = constraints
        if existing is not None:
            missing_columns = {
                name: lit(None)
                for name in ALERT_TABLE_SCHEMA
                if name not in existing.columns
            }
            self.append(existing.withColumns(missing_columns), _SEED_COMMIT)

    def store(self, alerts: DataFrame, batch: BatchMetadata) -> DataFrame | None:
        if not self._constraints:
            return super().store(alerts, batch)
        violations = [
            when(~condition, name) for name, condition in self._constraints.items()
        ]
        validated = alerts.withColumn("refusal", coalesce(*violations))
        super().store(validated.filter(isnull("refusal")), batch)
        return validated.filter(all_not_null("refusal"))

    def _shelving(self) -> Column | None:
        return None

    @cached_property
    def _last_id(self) -> int:
        return self._greatest("alert_id") or 0

    def _complete(self, df: DataFrame, batch: BatchMetadata) -> DataFrame:
        alerts_with_ids = with_new_ids(df, self._last_id)
        self._last_id += batch.message_count * ID_STRIDE
        return alerts_with_ids


class DistinctAlertTable(AlertTable):
    """An alert table that deduplicates incoming alerts on their stored fields.

    Use it to backfill a table whose rows have no source message IDs. A batch is compared only with
    the stored alerts for its window start dates.
    """

    def _shelving(self) -> Column:
        return bucket_of(col("window_start").cast("date"))

    def _unseen(self, df: DataFrame, batch: BatchMetadata) -> DataFrame:
        existing = self.read(shelves=df.agg(collect_set(self.shelf)).first()[0])
        return find_missing_alerts(
            df, existing, fits_broadcast(df.select(*STORED_ALERT_SCHEMA))
        )


class CurrentAlertTable(KeyedTable, AlertStore):
    """An alert table that upserts by user and window, keeping the maximum value of each field.

    Messages with a null user or window start are rejected as ``no_key``. Rows in ``existing`` with
    a null key are stored in the ``keyless`` table.
    """

    def __init__(self, location: Location, existing: DataFrame | None = None):
        schema = {**STORED_ALERT_SCHEMA, "origin": "string"}
        max_values = [
            F.max(name).alias(name)
            for name in STORED_ALERT_SCHEMA
            if name not in USER_WINDOW_KEY
        ]
        origin = when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
            "both"
        )
        super().__init__(
            location / "current",
            schema,
            USER_WINDOW_KEY,
            [*max_values, origin.alias("origin")],
        )
        self.keyless = Table(
            location / "keyless", {"alert_id": "bigint", **STORED_ALERT_SCHEMA}
        )
        if existing is not None:
            self.keyless.append(
                existing.filter(~all_not_null(*USER_WINDOW_KEY)), _SEED_COMMIT
            )
            keyed_alerts = existing.filter(all_not_null(*USER_WINDOW_KEY))
            self.merge(keyed_alerts.withColumn("origin", lit("table")), _SEED_COMMIT)

    def refusal(self) -> Column:
        return when(~all_not_null(*USER_WINDOW_KEY), "no_key")

    def store(self, alerts: DataFrame, batch: BatchMetadata) -> None:
        self.merge(alerts.withColumn("origin", lit("topic")), batch.commit)
