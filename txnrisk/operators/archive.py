"""Transaction archive maintenance: cleaning, deduplication and retention."""

from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    struct,
    translate,
    when,
)

from txnrisk.functions.columns import all_not_null, is_finite
from txnrisk.functions.times import floor_time, time_literal
from txnrisk.operators.labels import filter_known_labels
from txnrisk.operators.scoring import find_alerts
from txnrisk.operators.skew import ROW_SALT, skew_safe_join
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import TRANSACTION_SCHEMA, USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot, table_fits_broadcast

ARCHIVE_COLUMNS = (*TRANSACTION_SCHEMA, "received_at")

_UPPER_CASE_COLUMNS = ("country", "currency")
_LOWER_CASE_COLUMNS = ("event_id", "transaction_id", "user_id", "merchant_category")


def curate(transactions_df: DataFrame) -> DataFrame:
    """Standardise archive rows and add a ``status``. The input must have a ``ROW_SALT`` column.

    Invalid rows are marked ``missing_id``, ``bad_time`` or ``bad_amount``. Among a transaction's
    valid rows, the latest to arrive is ``kept``, with ties broken by the greatest values, and the
    rest are ``superseded``. Rows that are not kept include their ``original`` values. Only
    duplicated transactions are joined back, which avoids a full shuffle of a mostly clean archive.
    """
    standardised_df = transactions_df.withColumn(
        "original", struct(*ARCHIVE_COLUMNS)
    ).withColumns(_standardised_columns())
    checked_df = standardised_df.withColumn("flaw", _reject_reason()).withColumn(
        "payment", when(isnull("flaw"), col("transaction_id"))
    )
    valid_df = checked_df.filter(all_not_null("payment"))
    latest_salt = F.max(struct("received_at", *TRANSACTION_SCHEMA, ROW_SALT))[
        ROW_SALT
    ].alias("winner")
    with Snapshot(
        valid_df.groupBy("payment").count().filter("count > 1")
    ) as duplicate_keys:
        duplicates_df = skew_safe_join(
            valid_df, duplicate_keys.rows, ["payment"], "semi", duplicate_keys.is_small
        )
        latest = Snapshot(duplicates_df.groupBy("payment").agg(latest_salt))
    is_superseded = col("winner") != col(ROW_SALT)
    status = coalesce("flaw", when(is_superseded, "superseded"), lit("kept"))
    original = when(status != "kept", col("original"))
    return skew_safe_join(
        checked_df, latest.rows, ["payment"], "left", latest.is_small
    ).select(
        *ARCHIVE_COLUMNS,
        "event_time",
        status.alias("status"),
        original.alias("original")
    )


def _standardised_columns() -> dict[str, Column]:
    """Return expressions that trim whitespace, null out empty strings and normalise ASCII case."""

    def trim_to_null(name: str) -> Column:
        return nullif(btrim(name, lit(" \t\r\n")), lit(""))

    lowercase = ascii_lowercase
    uppercase = ascii_uppercase
    upper_cols = {
        name: translate(trim_to_null(name), lowercase, uppercase)
        for name in _UPPER_CASE_COLUMNS
    }
    lower_cols = {
        name: translate(trim_to_null(name), uppercase, lowercase)
        for name in _LOWER_CASE_COLUMNS
    }
    return {**upper_cols, **lower_cols, "merchant": trim_to_null("merchant")}


def _reject_reason() -> Column:
    return (
        when(~all_not_null("transaction_id", "user_id"), "missing_id")
        .when(isnull("event_time"), "bad_time")
        .when(isnull("amount") | ~is_finite("amount"), "bad_amount")
    )


def apply_retention_policy(
    transactions_df: DataFrame,
    labels_df: DataFrame,
    cutoff: datetime,
    rules: RuleSet = CURRENT_RULES,
) -> DataFrame:
    """Return retained rows, with ``kept_as`` the first match of ``recent``, ``fraud``, ``alert``.

    Every row in an alert's window is retained, so rescoring the result gives the same alerts, and
    the operation is idempotent for a given cutoff. A row with a null arrival time is not recent.
    Recent rows bypass the joins.
    """
    is_recent = col("received_at") >= time_literal(cutoff)
    is_old = ~is_recent | isnull("received_at")
    fraud_labels_df = filter_known_labels(labels_df).filter(col("is_fraud") == 1)
    alerts = Snapshot(
        find_alerts(transactions_df, rules).select(*USER_WINDOW_KEY, "fraud_score")
    )
    window_start = floor_time(col("event_time"), rules.window_seconds)
    old_df = transactions_df.filter(is_old).withColumn("window_start", window_start)
    labelled_df = skew_safe_join(
        old_df,
        fraud_labels_df,
        ["transaction_id"],
        "left",
        table_fits_broadcast(fraud_labels_df),
    )
    reason = when(all_not_null("is_fraud"), "fraud").when(
        all_not_null("fraud_score"), "alert"
    )
    return (
        skew_safe_join(
            labelled_df, alerts.rows, USER_WINDOW_KEY, "left", alerts.is_small
        )
        .select(*ARCHIVE_COLUMNS, reason.alias("kept_as"))
        .filter(all_not_null("kept_as"))
        .union(
            transactions_df.filter(is_recent).select(*ARCHIVE_COLUMNS, lit("recent"))
        )
    )


def count_removed_per_day(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count ``removed_rows`` per arrival date, omitting dates with no removals."""
    arrival_date = col("received_at").cast("date").alias("received_on")
    deltas_df = before_df.select(arrival_date, lit(1).alias("rows")).union(
        after_df.select(arrival_date, lit(-1))
    )
    removed_df = deltas_df.groupBy("received_on").agg(
        F.sum("rows").alias("removed_rows")
    )
    return removed_df.filter("removed_rows > 0")
