"""Plans for transaction archive curation, retention and payment feature tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from txnrisk.operators.archive import (
    curate,
    count_removed_per_day,
    apply_retention_policy,
)
from txnrisk.operators.history import with_history_features
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import temporary_snapshots, get_work_folder

# Rows received before this time are retained only if linked to an alert or confirmed fraud.
RETENTION_CUTOFF = datetime(2025, 3, 8)


def curate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write standardised, deduplicated payments and quarantine all other rows with a reason."""
    target_table = when(col("status") == "kept", "payments").otherwise("set_aside")
    with temporary_snapshots():
        curated_df = curate(Dataset(spark, data_dir).archive(tokens=True)).withColumn(
            "table", target_table
        )
        return write_once(
            curated_df, get_work_folder(spark, "curated"), ["table"]
        ).drop("original", "table")


def _normalise_text_sql(name: str, case_function: str = "") -> str:
    trimmed_sql = f"nullif(trim({name}, E' \\t\\r\\n'), '')"
    letters = "'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ'"
    return f"translate({trimmed_sql}, {letters}, {case_function}({letters})) AS {name}"


CURATE_PAYMENTS_SQL = f"""
    WITH standard AS (
        SELECT * REPLACE ({_normalise_text_sql("event_id", "lower")}, {_normalise_text_sql("transaction_id", "lower")},
            {_normalise_text_sql("user_id", "lower")}, {_normalise_text_sql("merchant_category", "lower")},
            {_normalise_text_sql("country", "upper")}, {_normalise_text_sql("currency", "upper")}, {_normalise_text_sql("merchant")})
        FROM {sql.ARCHIVE}),
    judged AS (
        SELECT *, CASE WHEN transaction_id IS NULL OR user_id IS NULL THEN 'missing_id'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN NOT coalesce(isfinite(amount), false) THEN 'bad_amount' END AS flaw
        FROM standard)
    SELECT {sql.TRANSACTION_FIELDS}, received_at, event_time,
        coalesce(flaw, if(row_number() OVER latest = 1, 'kept', 'superseded')) AS status
    FROM judged WINDOW latest AS (
        PARTITION BY transaction_id, flaw
        ORDER BY received_at DESC, event_id DESC, user_id DESC, amount DESC, currency DESC,
            merchant DESC, country DESC, timestamp_text DESC, merchant_category DESC)"""


def apply_archive_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Copy the archive, dropping expired rows unless linked to an alert or confirmed fraud.

    Also writes a table of removed row counts per arrival date. The source archive is not
    modified.
    """
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "retention")
    with temporary_snapshots():
        retained_df = apply_retention_policy(
            dataset.archive(tokens=True), dataset.table("fraud_labels"), cutoff
        )
        written_df = write_once(retained_df, folder / "archive")
    write_once(
        count_removed_per_day(dataset.table("card_transactions"), written_df),
        folder / "removed",
    )
    return written_df


APPLY_ARCHIVE_RETENTION_SQL = f"""
    SELECT * FROM (SELECT {sql.TRANSACTION_FIELDS}, received_at,
        CASE WHEN received_at >= DATE '2025-03-08' THEN 'recent'
            WHEN transaction_id IN (SELECT transaction_id FROM fraud_labels WHERE is_fraud = 1)
                THEN 'fraud'
            WHEN EXISTS (
                SELECT * FROM {sql.ARCHIVE_WINDOWS} w
                WHERE fraud_score >= 2 AND w.user_id IS NOT DISTINCT FROM t.user_id
                    AND w.window_start = {sql.window_start_of("t.event_time")})
                THEN 'alert' END AS kept_as
    FROM {sql.ARCHIVE} t) WHERE kept_as IS NOT NULL"""


def payment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time user, merchant and alert features as of each payment's arrival."""
    dataset = Dataset(spark, data_dir)
    with temporary_snapshots():
        features_df = with_history_features(
            dataset.table("card_transactions"), dataset.table("stored_alerts")
        )
        return write_once(features_df, get_work_folder(spark, "payment-history"))


PAYMENT_HISTORY_FEATURES_SQL = """
    WITH payments AS (
        SELECT transaction_id, received_at, user_id, merchant, amount FROM card_transactions
        WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id
            ORDER BY received_at, user_id NULLS FIRST, merchant NULLS FIRST, amount NULLS FIRST
        ) = 1),
    pairs AS (
        SELECT p.*, h.merchant AS earlier_merchant, h.amount AS earlier_amount,
            (epoch_us(p.received_at) - epoch_us(h.received_at)) / 1e6 AS age
        FROM payments p
        LEFT JOIN payments h ON h.user_id = p.user_id AND h.received_at < p.received_at)
    SELECT transaction_id, received_at, user_id, merchant, amount,
        count(*) FILTER (age <= 3600) AS hour_count, count(*) FILTER (age <= 86400) AS day_count,
        count(*) FILTER (age <= 604800) AS week_count,
        coalesce(sum(earlier_amount)
            FILTER (age <= 86400 AND isfinite(earlier_amount) AND earlier_amount > 0), 0
        ) AS day_spend,
        min(age) AS seconds_since_last,
        count(*) FILTER (earlier_merchant = merchant) AS merchant_visits,
        (SELECT count(*) FROM payments h
            WHERE h.merchant = p.merchant AND h.received_at < p.received_at
                AND h.received_at >= p.received_at - INTERVAL 24 HOUR) AS merchant_day_count,
        (SELECT count(DISTINCT window_start) FROM stored_alerts a
            WHERE a.user_id = p.user_id AND a.created_at < p.received_at) AS prior_alerts
    FROM pairs p GROUP BY transaction_id, received_at, user_id, merchant, amount"""
