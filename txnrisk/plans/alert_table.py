"""Plans that load the alert topic into the alert table and maintain that table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from txnrisk.operators.loading import deduplicate_messages, judge_alerts
from txnrisk.operators.maintenance import deduplicate_alerts, reconcile
from txnrisk.operators.scoring import find_alerts
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import FLAG_COLUMNS, MESSAGE_ID_COLUMNS, STORED_ALERT_SCHEMA
from txnrisk.sources.alert_tables import (
    AlertTable,
    CurrentAlertTable,
    DistinctAlertTable,
)
from txnrisk.sources.dataset import Dataset
from txnrisk.sources.intake import backfill, route_alerts
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import get_work_folder
from txnrisk.streaming.drills import InterruptedAlertTable
from txnrisk.streaming.loader import Loader, ReceiptLog

# Check constraints for a strict alert table, keyed by the name reported on violation.
STRICT_CONSTRAINTS = {
    "not_null": " AND ".join(f"{name} IS NOT NULL" for name in STORED_ALERT_SCHEMA),
    "flag_range": " AND ".join(f"{name} IN (0, 1)" for name in FLAG_COLUMNS),
}


def alert_receipt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the topic, partition, offset and user of every message the loader receives."""
    receipt_log = ReceiptLog(get_work_folder(spark, "receipts"))
    return receipt_log.run(Dataset(spark, data_dir).capture("alert_messages")).result()


ALERT_RECEIPT_AUDIT_SQL = f"""
    SELECT topic, msg_partition, msg_offset, user_id, deliveries FROM {sql.CLASSIFIED_ALERTS}"""


def alert_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each alert message as saved, skipped or rejected, with the reason."""
    messages_df = Dataset(spark, data_dir).spread("alert_messages")
    accepted_df, rejected_df = route_alerts(
        messages_df, get_work_folder(spark, "outcomes")
    )
    return accepted_df.union(rejected_df).select(
        *MESSAGE_ID_COLUMNS, "outcome", "reason"
    )


ALERT_LOAD_OUTCOMES_SQL = f"""
    SELECT msg_partition, msg_offset, outcome, reason FROM {sql.CLASSIFIED_ALERTS}"""


def load_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire alert topic into a new table."""
    folder = get_work_folder(spark, "load")
    table = AlertTable(folder / "alerts")
    Loader(folder, table).run(Dataset(spark, data_dir).capture("alert_messages"))
    return table.read().select(*MESSAGE_ID_COLUMNS, *STORED_ALERT_SCHEMA)


LOAD_ALERT_TABLE_SQL = f"""
    SELECT msg_partition, msg_offset, {sql.STORED_FIELDS} FROM {sql.SAVED_ALERTS}"""


def alert_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader over the topic's original micro-batches and return its counters."""
    folder = get_work_folder(spark, "load-counts")
    loader = Loader(folder, AlertTable(folder / "alerts"), follows_batches=True)
    return (
        loader.run(Dataset(spark, data_dir).capture("alert_messages"))
        .result()
        .drop("db_errors")
    )


ALERT_LOAD_COUNTS_SQL = f"""
    SELECT *, deliveries - saved - skipped - rejected AS redelivered,
        (sum(saved) OVER so_far)::BIGINT AS saved_total,
        (sum(skipped) OVER so_far)::BIGINT AS skipped_total,
        (sum(rejected) OVER so_far)::BIGINT AS rejected_total
    FROM (
        SELECT batch_no, sum(deliveries)::BIGINT AS deliveries,
            count(*) FILTER (outcome = 'saved') AS saved,
            count(*) FILTER (outcome = 'skipped') AS skipped,
            count(*) FILTER (outcome = 'rejected') AS rejected
        FROM {sql.CLASSIFIED_ALERTS} GROUP BY batch_no)
    WINDOW so_far AS (ORDER BY batch_no)"""


def isolate_refused_alerts(
    spark: SparkSession,
    data_dir: str,
    constraints: Mapping[str, str] = STRICT_CONSTRAINTS,
) -> DataFrame:
    """Load alerts with constraints and a simulated disconnect; return stored and refused rows."""
    folder = get_work_folder(spark, "refusals")
    constraint_exprs = {
        name: expr(condition) for name, condition in constraints.items()
    }
    table = InterruptedAlertTable(folder / "alerts", constraint_exprs)
    loader = Loader(folder, table, pauses=[0])
    loader.run(Dataset(spark, data_dir).capture("alert_messages"))
    combined_df = table.read().unionByName(
        loader.refused.read(), allowMissingColumns=True
    )
    outcome = when(isnull("refusal"), "stored").otherwise("refused").alias("outcome")
    return combined_df.select(
        *MESSAGE_ID_COLUMNS, outcome, "refusal", *STORED_ALERT_SCHEMA
    )


ISOLATE_REFUSED_ALERTS_SQL = f"""
    SELECT msg_partition, msg_offset, if(refusal IS NULL, 'stored', 'refused') AS outcome, refusal,
        {sql.STORED_FIELDS}
    FROM (
        SELECT *, CASE WHEN NOT ({STRICT_CONSTRAINTS["not_null"]}) THEN 'not_null'
            WHEN NOT ({STRICT_CONSTRAINTS["flag_range"]}) THEN 'flag_range' END AS refusal
        FROM {sql.SAVED_ALERTS})"""


def resume_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic without a checkpoint, inserting only missing alerts into a table copy."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "resume")
    table = DistinctAlertTable(
        folder / "alerts", existing=dataset.table("stored_alerts")
    )
    Loader(folder, table).run(dataset.capture("alert_messages"))
    existing_id = when(isnull("msg_offset"), col("alert_id"))
    return table.read().select(existing_id.alias("existing_id"), *STORED_ALERT_SCHEMA)


RESUME_ALERT_LOAD_SQL = f"""
    SELECT alert_id AS existing_id, {sql.STORED_FIELDS} FROM stored_alerts
    UNION ALL
    SELECT NULL, * FROM (
        SELECT {sql.STORED_FIELDS} FROM {sql.SAVED_ALERTS}
        EXCEPT SELECT {sql.STORED_FIELDS} FROM stored_alerts)"""


def upsert_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial and duplicate alerts from the table and topic into one row per user window."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "upsert")
    table = CurrentAlertTable(
        folder / "alerts", existing=dataset.table("stored_alerts")
    )
    Loader(folder, table).run(dataset.capture("alert_messages"))
    return table.read()


UPSERT_ALERT_TABLE_SQL = f"""
    SELECT user_id, window_start, max(COLUMNS(* EXCLUDE (user_id, window_start, origin))),
        if(count(DISTINCT origin) = 2, 'both', min(origin)) AS origin
    FROM (SELECT {sql.STORED_FIELDS}, 'table' AS origin FROM stored_alerts
        UNION ALL SELECT {sql.STORED_FIELDS}, 'topic' FROM {sql.SAVED_ALERTS})
    WHERE user_id IS NOT NULL AND window_start IS NOT NULL
    GROUP BY user_id, window_start"""


def backfill_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the archive after an outage and merge its alerts into a copy of the table."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "backfill")
    merged_df = backfill(
        dataset.table("stored_alerts"), find_alerts(dataset.archive()), folder
    ).accepted
    existing_id = when(col("merge_action") != "inserted", col("alert_id"))
    return merged_df.select(
        existing_id.alias("existing_id"), "merge_action", *STORED_ALERT_SCHEMA
    )


BACKFILL_ALERT_TABLE_SQL = f"""
    WITH fresh AS (
        SELECT user_id, window_start, window_end, txn_count::INT AS txn_count, max_amount,
            {sql.FLAG_FIELDS}
        FROM {sql.ARCHIVE_WINDOWS}
        WHERE fraud_score >= 2 AND user_id IS NOT NULL AND max_amount IS NOT NULL)
    SELECT existing_id, if(existing_id IS NULL, 'inserted', 'replaced') AS merge_action, fresh.*
    FROM fresh LEFT JOIN (
        SELECT user_id, window_start, min(alert_id) AS existing_id FROM stored_alerts GROUP BY ALL
    ) USING (user_id, window_start)
    UNION ALL
    SELECT alert_id, 'kept', {sql.STORED_FIELDS}
    FROM stored_alerts ANTI JOIN fresh USING (user_id, window_start)"""


def compact_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the alert table without the duplicates caused by loader restarts."""
    alerts_df = Dataset(spark, data_dir).table("stored_alerts")
    return write_once(
        deduplicate_alerts(alerts_df), get_work_folder(spark, "compacted")
    )


COMPACT_ALERT_TABLE_SQL = f"""
    SELECT alert_id, {sql.STORED_FIELDS}, created_at, count(*) OVER same AS copies
    FROM stored_alerts WINDOW same AS (PARTITION BY {sql.STORED_FIELDS})
    QUALIFY row_number() OVER (same ORDER BY created_at, alert_id) = 1"""


def reconcile_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the topic to find missing, duplicate and orphaned alerts."""
    dataset = Dataset(spark, data_dir)
    saved_df = judge_alerts(dataset.spread("alert_messages")).filter(
        col("outcome") == "saved"
    )
    return reconcile(deduplicate_messages(saved_df), dataset.table("stored_alerts"))


RECONCILE_ALERT_TABLE_SQL = f"""
    SELECT user_id, window_start, count(*) FILTER (sent) AS message_count,
        count(*) FILTER (NOT sent) AS stored_count,
        CASE WHEN stored_count = 0 THEN 'not_stored' WHEN message_count = 0 THEN 'no_message'
            WHEN stored_count < message_count THEN 'too_few'
            WHEN stored_count > message_count THEN 'too_many'
            WHEN list(alert ORDER BY alert) FILTER (sent)
                = list(alert ORDER BY alert) FILTER (NOT sent) THEN 'matched'
            ELSE 'different' END AS status
    FROM (SELECT *, row({sql.STORED_FIELDS}) AS alert FROM (
        SELECT {sql.STORED_FIELDS}, true AS sent FROM {sql.SAVED_ALERTS}
        UNION ALL SELECT {sql.STORED_FIELDS}, false FROM stored_alerts))
    GROUP BY user_id, window_start"""
