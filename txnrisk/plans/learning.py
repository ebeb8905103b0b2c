"""Plans that train models on the transaction archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models import payments
from txnrisk.models.anomalies import score_anomalies, with_rarity
from txnrisk.models.calibration import calibrate_scores, fit_rule_weights
from txnrisk.models.rule_lists import discover_rules
from txnrisk.models.segments import assign_segments, compute_spending_features
from txnrisk.operators.labels import build_labelled_windows
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.sources.dataset import Dataset
from txnrisk.storage.workspace import get_work_folder
from txnrisk.streaming.model_scoring import ModelScorer

# Payments received before this time form the training set; the rest form the holdout set.
TRAINING_CUTOFF = datetime(2025, 3, 11)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on labelled payments before the cutoff, then score and evaluate the holdout set."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "classifier")
    result = payments.train_and_test(
        dataset.archive(), dataset.table("fraud_labels"), cutoff, folder
    )
    return result.scores


def stream_model_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on payment-level features and score the stream with the saved model."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "model-scoring")
    train_df = dataset.table("card_transactions", tokens=True).filter(
        payments.received_before(cutoff)
    )
    model = payments.train_payment_scorecard(
        train_df, dataset.table("fraud_labels"), folder / "model"
    )
    return (
        ModelScorer(folder, model).run(dataset.capture("transaction_messages")).result()
    )


def discover_fraud_rules(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Learn interpretable rules for fraud the current rules miss, and test them on holdout data."""
    dataset = Dataset(spark, data_dir)
    folder = get_work_folder(spark, "rule-list")
    result = discover_rules(
        dataset.archive(tokens=True), dataset.table("fraud_labels"), cutoff, folder
    )
    return result.rules


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return build_labelled_windows(
        dataset.archive(tokens=True), dataset.table("fraud_labels")
    )


def calibrate_fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each score's fraud probability from labels, to replace ``fraud_score / 5``."""
    return calibrate_scores(_windows(spark, data_dir))


CALIBRATE_FRAUD_PROBABILITY_SQL = f"""
    WITH scores AS (
        SELECT fraud_score, count(*) AS labelled_windows, sum(is_fraud)::BIGINT AS fraud_windows
        FROM {sql.LABELLED_WINDOWS} WHERE is_fraud IS NOT NULL GROUP BY ALL),
    runs AS (
        SELECT a.fraud_score AS low, b.fraud_score AS high,
            sum(b.fraud_windows) OVER run / sum(b.labelled_windows) OVER run AS rate
        FROM scores a JOIN scores b ON b.fraud_score >= a.fraud_score
        WINDOW run AS (PARTITION BY a.fraud_score ORDER BY b.fraud_score)),
    least_rates AS (
        SELECT scores.*, low, min(rate) AS rate
        FROM scores JOIN runs ON fraud_score BETWEEN low AND high GROUP BY ALL)
    SELECT fraud_score, labelled_windows, fraud_windows, fraud_score / 5 AS nominal_probability,
        fraud_windows / labelled_windows AS observed_rate, max(rate) AS calibrated_probability
    FROM least_rates GROUP BY ALL"""


def learn_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rule weights to the labels for comparison with the configured weights."""
    return fit_rule_weights(_windows(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by spending behaviour so limits can be set per segment."""
    return assign_segments(
        compute_spending_features(Dataset(spark, data_dir).table("card_transactions"))
    )


def window_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user window. Labels are included for evaluation only."""
    dataset = Dataset(spark, data_dir)
    rarity_df = with_rarity(dataset.archive(tokens=True))
    windows_df = build_labelled_windows(
        rarity_df, dataset.table("fraud_labels"), greatest=["rarity"]
    )
    output_columns = [
        *USER_WINDOW_KEY,
        "txn_count",
        "distinct_countries",
        "max_amount",
        "is_fraud",
    ]
    return score_anomalies(windows_df.select(*output_columns, "rarity"))
