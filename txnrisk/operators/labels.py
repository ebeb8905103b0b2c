"""Join confirmed fraud labels to transactions, windows and users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txnrisk.functions.columns import all_not_null
from txnrisk.operators.scoring import (
    SCORED_FIELDS,
    as_scored_windows,
    features,
    assign_windows,
)
from txnrisk.operators.skew import skew_safe_join, row_salt
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.workspace import table_fits_broadcast


def filter_known_labels(labels_df: DataFrame) -> DataFrame:
    """Return the fraud (1) and genuine (0) labels. There is at most one per transaction id."""
    known_df = labels_df.filter(
        all_not_null("transaction_id") & col("is_fraud").isin(0, 1)
    )
    return known_df.select("transaction_id", "is_fraud")


def with_labels(
    transactions_df: DataFrame, labels_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Select ``columns`` from the transactions and add ``is_fraud`` where the label is known."""
    projected_df = transactions_df.select(
        *dict.fromkeys(["transaction_id", *columns]), row_salt(transactions_df)
    )
    known_df = filter_known_labels(labels_df)
    labelled_df = skew_safe_join(
        projected_df, known_df, ["transaction_id"], how, table_fits_broadcast(known_df)
    )
    return labelled_df.select(*columns, "is_fraud")


def filter_confirmed_fraud(
    transactions_df: DataFrame, labels_df: DataFrame, *columns: str
) -> DataFrame:
    """Select ``columns`` from the transactions labelled as fraud."""
    fraud_labels_df = labels_df.filter(col("is_fraud") == 1)
    return with_labels(transactions_df, fraud_labels_df, *columns, how="inner").drop(
        "is_fraud"
    )


def find_fraud_users(transactions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the users with at least one confirmed fraudulent transaction."""
    return filter_confirmed_fraud(
        transactions_df.filter(all_not_null("user_id")), labels_df, "user_id"
    ).distinct()


def group_label() -> Column:
    """Aggregate ``is_fraud``: 1 if any row is fraud, else 0 if any is genuine, else null."""
    return F.max("is_fraud").alias("is_fraud")


def build_labelled_windows(
    transactions_df: DataFrame,
    labels_df: DataFrame,
    rules: RuleSet = CURRENT_RULES,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Return scored user windows with ``group_label`` and the max of each ``greatest`` column."""
    windowed_df = assign_windows(transactions_df, rules.window_seconds)
    aggregated_df = (
        with_labels(windowed_df, labels_df, *SCORED_FIELDS, "window_start", *greatest)
        .groupBy(*USER_WINDOW_KEY)
        .agg(
            *features(), group_label(), *[F.max(name).alias(name) for name in greatest]
        )
    )
    return as_scored_windows(aggregated_df, rules)
