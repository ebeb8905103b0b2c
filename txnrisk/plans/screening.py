"""Batch decoding and scoring of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, zeroifnull

from txnrisk.operators import messages
from txnrisk.operators.scoring import find_alerts, score_windows
from txnrisk.operators.spans import (
    find_sliding_alerts,
    score_sessions,
    score_trailing_spans,
)
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import MESSAGE_ID_COLUMNS, TRANSACTION_SCHEMA
from txnrisk.sources.dataset import Dataset
from txnrisk.sources.intake import route_transactions
from txnrisk.storage.workspace import get_work_folder


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message on the transaction topic into typed fields and an event time."""
    decoded_df = messages.decode_transactions(
        Dataset(spark, data_dir).spread("transaction_messages")
    )
    return decoded_df.select(*MESSAGE_ID_COLUMNS, *TRANSACTION_SCHEMA, "event_time")


DECODE_TRANSACTIONS_SQL = f"""
    SELECT msg_partition, msg_offset, {sql.TRANSACTION_FIELDS}, event_time FROM {sql.DECODED}"""


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with no valid event time, which detection would drop, and list why."""
    messages_df = Dataset(spark, data_dir).spread("transaction_messages")
    rejected_df = route_transactions(
        messages_df, get_work_folder(spark, "intake")
    ).rejected
    payload_size = zeroifnull(octet_length("msg_value")).cast("bigint")
    return rejected_df.select(
        *MESSAGE_ID_COLUMNS, "batch_no", payload_size.alias("payload_bytes"), "reason"
    )


TRANSACTION_REJECTS_SQL = f"""
    SELECT msg_partition, msg_offset, batch_no,
        coalesce(octet_length(msg_value), 0) AS payload_bytes,
        CASE WHEN payload_bytes = 0 THEN 'empty_payload' WHEN j IS NULL THEN 'not_json_object'
            WHEN timestamp_text IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
    FROM {sql.DECODED} WHERE event_time IS NULL"""


def window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features, flags and a score per user and ten-minute window in the archive."""
    return score_windows(Dataset(spark, data_dir).archive())


WINDOW_SCORES_SQL = f"SELECT * FROM {sql.ARCHIVE_WINDOWS}"


def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's user windows that reach the alert threshold, with their rule flags."""
    return find_alerts(Dataset(spark, data_dir).archive())


ARCHIVE_ALERTS_SQL = f"SELECT * FROM {sql.ARCHIVE_WINDOWS} WHERE fraud_score >= 2"


def sliding_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts in windows that slide by one minute to catch bursts split by tumbling windows."""
    return find_sliding_alerts(Dataset(spark, data_dir).archive())


_SLID = f"""(
    SELECT *, {sql.window_start_of("event_time", "60")} - to_minutes(back) AS window_start
    FROM (SELECT *, unnest(range(10)) AS back FROM {sql.ARCHIVE} WHERE event_time IS NOT NULL))"""
SLIDING_WINDOW_ALERTS_SQL = (
    f"SELECT * FROM {sql.scored_windows(_SLID)} WHERE fraud_score >= 2"
)


def trailing_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the trailing ten minutes per user and event time, as a point-of-sale check would."""
    return score_trailing_spans(Dataset(spark, data_dir).archive())


TRAILING_TRANSACTION_SCORES_SQL = f"""
    WITH payments AS (SELECT * FROM {sql.with_window_start(sql.ARCHIVE)})
    SELECT *, {sql.FLAGS_AND_SCORE} FROM (
        SELECT m.user_id, m.event_time, {sql.FEATURES}
        FROM (SELECT DISTINCT user_id, event_time FROM payments) m
        JOIN payments p ON p.user_id = m.user_id AND p.event_time <= m.event_time
            AND p.event_time > m.event_time - INTERVAL 600 SECOND
        GROUP BY ALL)"""


def session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the scoring rules to each user's session windows."""
    return score_sessions(Dataset(spark, data_dir).archive())


SESSION_SCORES_SQL = f"""
    WITH payments AS (
        SELECT *, event_time > INTERVAL 600 SECOND
            + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS opens
        FROM {sql.with_window_start(sql.ARCHIVE)} WHERE user_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS number
        FROM payments)
    SELECT *, {sql.FLAGS_AND_SCORE} FROM (
        SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
            {sql.FEATURES}
        FROM numbered GROUP BY user_id, number)"""
