"""Throttle notifications to at most one per user per cooldown period.

Whether an alert triggers a notification depends on the previous notification, but this module
avoids looping over each user's alerts. Every alert points to the first alert after its cooldown,
and the notified alerts are those reachable from an alert that could not have been suppressed.
Pointer jumping finds them in log2(n) iterations, where n is the length, in cooldown periods, of the
longest uninterrupted run of alerts for any user. Only alerts in such runs are iterated over.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import HOUR, seconds
from txnrisk.operators.skew import (
    skew_safe_join,
    max_of,
    min_of,
    with_window_aggregates,
    sum_of,
)
from txnrisk.storage.workspace import Snapshot

_NOTIFICATION_COLUMNS = ("alert_id", "user_id", "created_at", "silenced_count")


def select_notifications(
    stored_alerts_df: DataFrame, cooldown_seconds: int = HOUR
) -> DataFrame:
    """Select the alerts to notify on, evaluated by load time, and count those each suppresses."""
    return _apply_cooldown(stored_alerts_df, seconds(cooldown_seconds))


def throttle_timestamps(
    df: DataFrame, key_col: str, time_col: str, min_gap: Column
) -> DataFrame:
    """Keep each key's first timestamp, then each one at least ``min_gap`` after the last kept."""
    alerts_df = df.selectExpr(
        f"{key_col} AS user_id", f"{time_col} AS created_at", "0 AS alert_id"
    )
    return (
        _apply_cooldown(alerts_df, min_gap)
        .select("user_id", "created_at")
        .toDF(key_col, time_col)
    )


def _apply_cooldown(stored_alerts_df: DataFrame, cooldown: Column) -> DataFrame:
    is_notified = col("notified")
    has_successor = all_not_null("successor")
    pending_count = count_if(is_notified & has_successor)
    nodes = Snapshot(
        _link_successors(stored_alerts_df, cooldown), unfinished=pending_count
    )
    is_isolated = is_notified & ~has_successor

    current = nodes
    linked_df = nodes.rows.filter(~is_isolated)
    while current.measured["unfinished"]:
        previous = current
        current = Snapshot(
            _jump_pointers(linked_df, current.is_small), unfinished=pending_count
        )
        linked_df = current.rows
        if previous is not nodes:
            previous.discard()
    return (
        nodes.rows.filter(is_isolated)
        .unionByName(linked_df.filter(is_notified))
        .select(*_NOTIFICATION_COLUMNS)
    )


def _link_successors(stored_alerts_df: DataFrame, cooldown: Column) -> DataFrame:
    """Build one node per user and load time, with its suppressed count and successor if notified.

    A node that follows a full cooldown period without alerts is always ``notified`` and is never
    another node's ``successor``.
    """
    marker_time = col("at")
    is_alert = col("is_alert")
    created_at = col("created_at")
    alert_time = when(is_alert, marker_time)
    # Emit two marker rows per node: one at the alert time and one at the end of its cooldown.
    markers_df = (
        stored_alerts_df.filter(all_not_null("user_id"))
        .groupBy("user_id", created_at)
        .agg(F.min("alert_id").alias("alert_id"), count("*").alias("alerts"))
        .withColumn("is_alert", explode(lit([True, False])))
        .withColumn("at", when(is_alert, created_at).otherwise(created_at + cooldown))
    )
    windowed_df = with_window_aggregates(
        markers_df,
        ["user_id"],
        ["at", "is_alert"],
        before={
            "earlier": sum_of(when(is_alert, col("alerts"))),
            "last": max_of(alert_time),
        },
        after={"next": min_of(alert_time)},
    )
    prior_count = col("earlier")
    cooldown_end = col("last") + cooldown
    return windowed_df.groupBy("user_id", created_at).agg(
        F.min("alert_id").alias("alert_id"),
        (F.sum(when(is_alert, -prior_count).otherwise(prior_count)) - 1).alias(
            "silenced_count"
        ),
        bool_or(
            is_alert & (cooldown_end.isNull() | (marker_time >= cooldown_end))
        ).alias("notified"),
        F.min(when(~is_alert & (col("next") < cooldown_end), col("next"))).alias(
            "successor"
        ),
    )


def _jump_pointers(nodes_df: DataFrame, broadcast: bool) -> DataFrame:
    """Mark the successors of notified nodes as notified, and double every pointer's distance.

    Nodes that are not notified and have no incoming pointer are unreachable, so they are dropped.
    """
    incoming_df = (
        nodes_df.filter(all_not_null("successor"))
        .groupBy("user_id", col("successor").alias("created_at"))
        .agg(bool_or("notified").alias("reached"))
    )
    next_hop_df = nodes_df.filter(all_not_null("successor")).select(
        "user_id",
        col("created_at").alias("successor"),
        col("successor").alias("onward"),
    )
    joined_df = skew_safe_join(
        nodes_df, next_hop_df, ["user_id", "successor"], "left", broadcast
    )
    return (
        joined_df.join(incoming_df, ["user_id", "created_at"], "left")
        .filter(col("notified") | all_not_null("reached"))
        .select(
            *_NOTIFICATION_COLUMNS,
            (col("notified") | col("reached")).alias("notified"),
            col("onward").alias("successor"),
        )
    )
