"""Payment fraud probability model: features, training and evaluation on a time-based split."""

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, zeroifnull

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import floor_time, time_literal
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.labels import filter_known_labels, with_labels
from txnrisk.operators.scoring import features, assign_windows
from txnrisk.operators.skew import skew_safe_join
from txnrisk.rules import CURRENT_RULES
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import Snapshot, cached

_log = logging.getLogger(__name__)

PAYMENT_FIELDS = ("amount", "currency", "country", "merchant_category")


def _amount_band_sql(leading_digits: str) -> str:
    """Build SQL that bins amounts by order of magnitude, split where ``leading_digits`` changes."""
    exponent = "floor(log10(amount))"
    digit = f"CAST(amount / pow(10, {exponent}) AS INT)"
    return f"""CASE WHEN amount <= 0 THEN 'not positive'
                    WHEN amount >= double('inf') THEN 'not finite'
                    WHEN amount < 0.01 THEN 'below a cent'
                    ELSE concat(substr('{leading_digits}', {digit}, 1), 'e', {exponent}) END"""


# Feature name to SQL expression over the payment's own fields. Bands start at 1, 2, 3, 5, 10, 20...
PAYMENT_FEATURES = {
    "magnitude": _amount_band_sql("111111111"),
    "band": _amount_band_sql("123355555"),
    "currency": "currency",
    "country": "country",
    "category": "merchant_category",
}

# Payment features plus the user's activity in the same window.
CONTEXT_FEATURES = {
    **PAYMENT_FEATURES,
    "time_of_day": "hour(window_start) div 6",
    "burst": "floor(log2(txn_count))",
    "countries": "least(distinct_countries, 3)",
}


def train_payment_scorecard(
    transactions: DataFrame, labels: DataFrame, model_dir: Location
) -> Scorecard:
    """Train a scorecard on labelled rows. It needs only ``PAYMENT_FIELDS``, so it suits streaming."""
    train_df = with_labels(transactions, labels, *PAYMENT_FIELDS, how="inner")
    return Scorecard.train(train_df, PAYMENT_FEATURES, model_dir)


def received_before(cutoff: datetime) -> Column:
    """Return a predicate for rows received before the train/test cutoff."""
    return col("received_at") < time_literal(cutoff)


def deduplicate_payments(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the earliest received row per transaction id, adding ``is_fraud`` where it is known."""
    first_row = F.min(struct("received_at", "user_id", "event_time", *PAYMENT_FIELDS))
    return (
        transactions.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(first_row.alias("first"))
        .join(filter_known_labels(labels), "transaction_id", "left")
        .select("transaction_id", "first.*", "is_fraud")
    )


def with_window_features(
    payments: DataFrame, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add window features to each payment, or nulls if its window has only one transaction.

    Windows aggregate only rows on the same side of the cutoff as the payment, to prevent future
    data from leaking into training.
    """
    window_seconds = CURRENT_RULES.window_seconds
    is_training = received_before(cutoff)
    windows = assign_windows(transactions, window_seconds).groupBy(
        *USER_WINDOW_KEY, is_training.alias("early")
    )
    window_features = Snapshot(
        windows.agg(*features()).filter(col("txn_count") > 1).drop("max_amount")
    )
    window_keys = {
        "window_start": floor_time(col("event_time"), window_seconds),
        "early": is_training,
    }
    keyed_df = payments.withColumns(window_keys)
    return skew_safe_join(
        keyed_df,
        window_features.rows,
        ["user_id", *window_keys],
        "left",
        window_features.is_small,
    )


def compute_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute the row count, fraud count, mean squared error and ROC AUC over labelled rows."""
    label = col("is_fraud")
    probability = col("fraud_probability")
    count = col("count")
    mse = try_divide(F.sum(count * (probability - label) ** 2), F.sum(count))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", labelCol="is_fraud", weightCol="count"
    )
    with cached(
        scored_df.filter(label.isin(0, 1)).groupBy(label, probability).count()
    ) as counts_df:
        stats = counts_df.agg(
            zeroifnull(F.sum(count)).alias("labelled"),
            zeroifnull(F.sum(count * label)).alias("frauds"),
            mse.alias("squared_error"),
        ).first()
        roc_auc = (
            evaluator.evaluate(counts_df) if 0 < stats.frauds < stats.labelled else None
        )
    return {**stats.asDict(), "roc_area": roc_auc}


class ModelEvaluation(NamedTuple):
    """A trained model, its holdout scores and their metrics from ``compute_metrics``."""

    model: Scorecard
    scores: DataFrame
    quality: dict[str, float | None]


def train_and_test(
    transactions: DataFrame, labels: DataFrame, cutoff: datetime, output_dir: Location
) -> ModelEvaluation:
    """Train on payments received before ``cutoff`` and score the rest with the saved model.

    Writes the model, the scores and a metrics report to ``output_dir``.
    """
    is_training = received_before(cutoff)
    eligible_df = deduplicate_payments(transactions, labels).filter(
        ~is_training | all_not_null("is_fraud")
    )
    with Snapshot(eligible_df) as snapshot:
        payments = with_window_features(snapshot.rows, transactions, cutoff)
        model = Scorecard.train(
            payments.filter(is_training), CONTEXT_FEATURES, output_dir / "model"
        )
        output_cols = ["transaction_id", "is_fraud", "fraud_probability"]
        scores = write_once(
            model.score(payments.filter(~is_training)).select(*output_cols),
            output_dir / "scores",
        )

    metrics = compute_metrics(scores)
    (output_dir / "quality.json").create_atomically(
        lambda tmp_path: tmp_path.write_text(json.dumps(metrics))
    )
    _log.info("model_tested", extra={"cutoff": cutoff, **metrics})
    return ModelEvaluation(model, scores, metrics)
