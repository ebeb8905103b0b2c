"""Alert table maintenance: id generation, backfills, compaction and topic reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    every,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from txnrisk.functions.columns import all_not_null, row_index_in_partition
from txnrisk.functions.times import to_utc_ntz
from txnrisk.operators.skew import skew_safe_join
from txnrisk.schemas import MESSAGE_ID_COLUMNS, STORED_ALERT_SCHEMA, USER_WINDOW_KEY

# Ids are interleaved across partitions, so n new rows span at most n * ID_STRIDE ids.
ID_STRIDE = 2**16


def with_new_ids(alerts: DataFrame, last_id: int) -> DataFrame:
    """Add ``created_at`` and a unique ``alert_id`` above ``last_id``, without a shuffle.

    As with a database sequence, the ids have gaps. They are not stable until the rows are written.
    """
    alert_id = (
        row_index_in_partition() * ID_STRIDE + spark_partition_id() + (last_id + 1)
    )
    # coalesce only caps the partition count; it is a no-op when there are fewer partitions.
    return alerts.coalesce(ID_STRIDE).withColumns(
        {"alert_id": alert_id, "created_at": to_utc_ntz(current_timestamp())}
    )


def find_missing_alerts(
    alerts: DataFrame, table: DataFrame, can_broadcast: bool = False
) -> DataFrame:
    """Return each distinct alert missing from the table, with its earliest message.

    Alerts are compared on all stored fields. With ``can_broadcast``, the alerts are broadcast to
    pre-filter the table, so only its matching rows are shuffled.
    """
    first_message = F.min(struct("appended_at", *MESSAGE_ID_COLUMNS)).alias("message")
    alert_key = struct(*STORED_ALERT_SCHEMA).alias("alert")
    existing = table.select(alert_key)
    if can_broadcast:
        existing = existing.join(broadcast(alerts.select(alert_key)), "alert", "semi")
    incoming = alerts.groupBy(alert_key).agg(first_message)
    return incoming.join(existing.distinct(), "alert", "anti").select(
        "alert.*", "message.*"
    )


def upsert_alerts(
    table: DataFrame, updates: DataFrame, last_id: int, can_broadcast: bool = False
) -> DataFrame:
    """Return the table with rescored alerts upserted and a ``merge_action`` on every row.

    An update replaces all rows for its user and window and reuses their smallest id. Unmatched
    updates are inserted with an id above ``last_id``. ``updates`` must have one row per user and
    window, with no null keys. Set ``can_broadcast`` if it is known to be small enough to broadcast.
    """
    retained = skew_safe_join(
        table, updates.select(*USER_WINDOW_KEY), USER_WINDOW_KEY, "anti", can_broadcast
    )
    keyed_rows = table.filter(all_not_null(*USER_WINDOW_KEY))
    existing_ids = keyed_rows.groupBy(*USER_WINDOW_KEY).agg(
        F.min("alert_id").alias("old_id")
    )
    upserted = with_new_ids(
        updates.join(existing_ids, [*USER_WINDOW_KEY], "left"), last_id
    ).withColumns(
        {
            "alert_id": coalesce("old_id", "alert_id"),
            "merge_action": when(isnull("old_id"), "inserted").otherwise("replaced"),
        }
    )
    columns = ["alert_id", *STORED_ALERT_SCHEMA, "created_at"]
    unchanged = retained.select(*columns, lit("kept").alias("merge_action"))
    return unchanged.union(upserted.select(*columns, "merge_action"))


def deduplicate_alerts(table: DataFrame) -> DataFrame:
    """Deduplicate on all stored fields, keeping the first row loaded and counting ``copies``."""
    grouped = table.groupBy(*STORED_ALERT_SCHEMA).agg(
        F.min(struct("created_at", "alert_id")).alias("first"),
        count("*").alias("copies"),
    )
    return grouped.select(
        "first.alert_id", *STORED_ALERT_SCHEMA, "first.created_at", "copies"
    )


def reconcile(topic_alerts: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the topic's saved alerts with the table's rows, per user and window."""
    combined = topic_alerts.select(*STORED_ALERT_SCHEMA, lit(True).alias("sent")).union(
        table.select(*STORED_ALERT_SCHEMA, lit(False).alias("sent"))
    )
    version_counts = combined.groupBy(*STORED_ALERT_SCHEMA).agg(
        count_if("sent").alias("messages"), count_if(~col("sent")).alias("rows")
    )
    window_counts = version_counts.groupBy(*USER_WINDOW_KEY).agg(
        F.sum("messages").alias("message_count"),
        F.sum("rows").alias("stored_count"),
        every(col("messages") == col("rows")).alias("agree"),
    )
    message_count = col("message_count")
    stored_count = col("stored_count")
    status = (
        when(stored_count == 0, "not_stored")
        .when(message_count == 0, "no_message")
        .when(stored_count < message_count, "too_few")
        .when(stored_count > message_count, "too_many")
        .when(col("agree"), "matched")
        .otherwise("different")
    )
    return window_counts.select(
        *USER_WINDOW_KEY, message_count, stored_count, status.alias("status")
    )
