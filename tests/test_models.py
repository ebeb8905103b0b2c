"""Test the models against holdout labels or their optimality conditions."""

import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from txnrisk.models.anomalies import with_rarity
from txnrisk.models.calibration import calibrate_scores, fit_rule_weights
from txnrisk.models.payments import (
    received_before,
    train_and_test,
    train_payment_scorecard,
)
from txnrisk.models.scorecard import Scorecard
from txnrisk.plans import learning
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import FLAG_COLUMNS
from txnrisk.sources.dataset import Dataset

HOLDOUT_PAYMENTS_SQL = """
    SELECT transaction_id FROM card_transactions WHERE transaction_id IS NOT NULL
    GROUP BY ALL HAVING min(received_at) >= DATE '2025-03-11'"""


def roc_area(scores_pdf: pd.DataFrame, score_column: str) -> float:
    """Return the ROC AUC: the probability that a fraudulent row outscores a legitimate one."""
    labelled_pdf = scores_pdf.dropna(subset="is_fraud")
    is_fraud = labelled_pdf.is_fraud == 1
    u_statistic = (
        labelled_pdf[score_column].rank()[is_fraud].sum()
        - is_fraud.sum() * (is_fraud.sum() + 1) / 2
    )
    return u_statistic / (is_fraud.sum() * (~is_fraud).sum())


@pytest.fixture(scope="module")
def relabelled_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory containing the sample archive with all holdout labels flipped."""
    output_dir = tmp_path_factory.mktemp("relabelled")
    archive_filename = "card_transactions.parquet"
    shutil.copyfile(Path(sample_dir) / archive_filename, output_dir / archive_filename)
    flipped_labels_query = f"""
        SELECT transaction_id,
            if(transaction_id IN ({HOLDOUT_PAYMENTS_SQL}), 1 - is_fraud, is_fraud) AS is_fraud
        FROM fraud_labels"""
    pq.write_table(
        run_sql(flipped_labels_query, sample_dir), output_dir / "fraud_labels.parquet"
    )
    return str(output_dir)


def test_classifier_predicts_fraud_without_label_leakage(
    spark, folder, sample_dir, relabelled_dir
):
    dataset = Dataset(spark, sample_dir)
    labels_df = dataset.table("fraud_labels")
    evaluation = train_and_test(
        dataset.archive(), labels_df, learning.TRAINING_CUTOFF, folder
    )
    scores_pdf = evaluation.scores.toPandas()
    brier_score = ((scores_pdf.fraud_probability - scores_pdf.is_fraud) ** 2).mean()
    roc_auc = roc_area(scores_pdf, "fraud_probability")
    assert roc_auc >= 0.9
    assert brier_score < scores_pdf.is_fraud.var(ddof=0)
    assert evaluation.quality["roc_area"] == pytest.approx(roc_auc)
    assert evaluation.quality["squared_error"] == pytest.approx(brier_score)

    relabelled_scores_df = learning.fraud_classifier(spark, relabelled_dir)
    assert_same_rows(
        relabelled_scores_df.drop("is_fraud"),
        evaluation.scores.drop("is_fraud"),
        tolerance=1e-6,
    )


def test_classifier_scores_every_holdout_payment_in_dirty_data(spark, awkward_dir):
    scores_df = learning.fraud_classifier(spark, awkward_dir)
    query = f"SELECT * FROM ({HOLDOUT_PAYMENTS_SQL}) LEFT JOIN fraud_labels USING (transaction_id)"
    valid_df = scores_df.where("fraud_probability BETWEEN 0 AND 1").drop(
        "fraud_probability"
    )
    assert_same_rows(valid_df, run_sql(query, awkward_dir))


def test_payment_level_features_predict_holdout_fraud(spark, folder, sample_dir):
    dataset = Dataset(spark, sample_dir)
    is_training = received_before(learning.TRAINING_CUTOFF)
    archive_df = dataset.archive()
    labels_df = dataset.table("fraud_labels")
    model = train_payment_scorecard(
        archive_df.where(is_training), labels_df, folder / "model"
    )
    holdout_df = model.score(
        archive_df.where(~is_training).join(labels_df, "transaction_id")
    )
    scores_pdf = holdout_df.select("is_fraud", "fraud_probability").toPandas()
    assert roc_area(scores_pdf, "fraud_probability") >= 0.85


def test_stream_scores_depend_only_on_four_payment_features(spark, sample_dir):
    query = f"""
        SELECT msg_partition, msg_offset, coalesce(amount > 3000, false)::INT AS is_high,
            dense_rank() OVER (ORDER BY amount, currency, country, merchant_category) AS kind
        FROM {sql.with_window_start(sql.DECODED)}"""
    scores_pdf = learning.stream_model_scoring(spark, sample_dir).toPandas()
    joined_pdf = scores_pdf.merge(
        run_sql(query, sample_dir).to_pandas(), how="outer", validate="1:1"
    )
    assert (joined_pdf.high_value_flag == joined_pdf.is_high).all()
    assert joined_pdf.fraud_probability.between(0, 1).all()
    assert (joined_pdf.groupby("kind").fraud_probability.nunique() == 1).all()
    unflagged_mean, flagged_mean = joined_pdf.groupby(
        "is_high"
    ).fraud_probability.mean()
    assert flagged_mean >= 2 * unflagged_mean


def test_scorecard_is_fitted_once_and_gives_unseen_values_zero_points(spark, folder):
    def make_examples(*rows: tuple):
        labelled_rows = [
            {"country": country, "is_fraud": label} for country, label in rows
        ]
        return make_df(spark, labelled_rows, {"country": "string", "is_fraud": "int"})

    features = {"country": "country"}
    train_df = make_examples(*[("", 1), ('"é"', 0)] * 20)
    model = Scorecard.train(train_df, features, folder / "model")
    points = dict(collect_sorted_rows(model.points.select("value", "points")))
    assert points[""] > 0 > points['"é"']
    assert Scorecard.train(make_examples(), features, folder / "model") == model

    unseen_scores_df = model.score(make_examples(("ZZ", None), (None, None))).select(
        "fraud_probability"
    )
    assert_same_rows(unseen_scores_df, [(1 / (1 + math.exp(-model.base)),)] * 2)
    untrained_model = Scorecard.train(make_examples(), features, folder / "untrained")
    assert set(
        collect_sorted_rows(untrained_model.score(train_df).select("fraud_probability"))
    ) == {(0.5,)}


@pytest.mark.parametrize("is_large", [False, True])
def test_rare_fraudulent_value_scores_high_in_high_cardinality_feature(
    spark, folder, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    common_df = spark.range(300_000).selectExpr("string(id % 1500)", "int(id < 6000)")
    train_df = common_df.union(spark.range(90).selectExpr("'rare'", "1")).toDF(
        "country", "is_fraud"
    )
    model = Scorecard.train(train_df, {"country": "country"}, folder / "model")
    scores = dict(
        collect_sorted_rows(model.score(train_df.select("country").distinct()))
    )
    assert model.points.count() == 1501
    assert scores.pop("rare") > 0.9
    assert max(scores.values()) < 0.03


def test_rarity_counts_each_value_without_collisions(spark):
    df = spark.range(10_000).selectExpr(
        "if(id < 3000, string(id), 'US') AS country",
        "string(NULL) AS merchant_category",
    )
    expected = [(math.log(10_001 / 2), 3000), (math.log(10_001 / 7001), 7000)]
    assert_same_rows(with_rarity(df).groupBy("rarity").count(), expected)


def test_rule_discovery_counts_each_example_under_first_matching_rule(spark, data_dir):
    rules = learning.discover_fraud_rules(spark, data_dir).sort("rule_no").collect()
    query = f"""
        SELECT country, currency, merchant_category, if(isfinite(amount), amount, NULL) AS amount,
            if(received_at < DATE '2025-03-11', 'train_', 'test_')
                || if(is_fraud = 1, 'frauds', 'genuine') AS kind
        FROM {sql.LABELLED_ROWS} t JOIN {sql.ARCHIVE_WINDOWS} w
            ON w.user_id IS NOT DISTINCT FROM t.user_id AND w.window_start = t.window_start
        WHERE fraud_score < 2 AND is_fraud IS NOT NULL"""
    unmatched_pdf = examples_pdf = run_sql(query, data_dir).to_pandas()
    for rule_no, rule in enumerate(rules, start=1):
        predicates = {
            name: unmatched_pdf[name].eq
            for name in ("country", "currency", "merchant_category")
        }
        predicates |= {
            "amount_above": unmatched_pdf.amount.gt,
            "amount_up_to": unmatched_pdf.amount.le,
        }
        masks = [
            predicate(rule[name])
            for name, predicate in predicates.items()
            if rule[name] is not None
        ]
        matched_pdf, unmatched_pdf = (
            unmatched_pdf[np.all(masks, axis=0)],
            unmatched_pdf[~np.all(masks, axis=0)],
        )
        assert rule.rule_no == rule_no
        for kind in ("train_frauds", "train_genuine", "test_frauds", "test_genuine"):
            assert rule[kind] == (matched_pdf.kind == kind).sum()
        assert rule.train_frauds > rule.train_genuine
        assert 100 * rule.train_frauds >= (examples_pdf.kind == "train_frauds").sum()
    if data_dir.endswith("sf0.01"):
        assert (unmatched_pdf.kind == "train_frauds").sum() <= 0.6 * (
            examples_pdf.kind == "train_frauds"
        ).sum()


def test_holdout_labels_do_not_affect_discovered_rules(
    spark, sample_dir, relabelled_dir
):
    original_rules_df, relabelled_rules_df = (
        learning.discover_fraud_rules(spark, input_dir).drop(
            "test_frauds", "test_genuine"
        )
        for input_dir in (sample_dir, relabelled_dir)
    )
    assert_same_rows(relabelled_rules_df, original_rules_df)


def test_calibration_pools_scores_that_violate_monotonicity(spark):
    labels_by_score = {0: [0, 0, 0, 0], 1: [1, 1], 2: [1, 0], 3: [0], 5: [1, None]}
    windows = [
        {"fraud_score": score, "is_fraud": label}
        for score, labels in labels_by_score.items()
        for label in labels
    ]
    calibrated_df = calibrate_scores(
        make_df(spark, windows, {"fraud_score": "int", "is_fraud": "int"})
    )
    expected = [(0, 0.0), (1, 0.6), (2, 0.6), (3, 0.6), (5, 1.0)]
    assert_same_rows(
        calibrated_df.select("fraud_score", "calibrated_probability"), expected
    )


def test_rule_weights_converge_to_zero_gradient(spark, data_dir):
    query = f"""
        SELECT 1, {sql.FLAG_FIELDS}, is_fraud FROM {sql.LABELLED_WINDOWS}
        WHERE is_fraud IS NOT NULL"""
    windows = np.array(collect_sorted_rows(run_sql(query, data_dir)))
    design_matrix = windows[:, :-1]
    labels = windows[:, -1]
    fitted_pdf = (
        learning.learn_rule_weights(spark, data_dir).toPandas().set_index("term")
    )
    terms_pdf = fitted_pdf.loc[["intercept", *FLAG_COLUMNS]]
    weights = np.log(terms_pdf.odds_factor.to_numpy())
    errors = 1 / (1 + np.exp(-design_matrix @ weights)) - labels
    gradient = design_matrix.T @ errors / len(labels) + 2 * 0.0005 * weights * [
        0,
        1,
        1,
        1,
    ]
    assert np.abs(gradient).max() < 1e-10
    assert terms_pdf.window_count.tolist() == design_matrix.sum(axis=0).tolist()


def test_rule_weights_require_both_classes(spark):
    columns = [*FLAG_COLUMNS, "is_fraud"]
    fraud_only_df = make_df(
        spark, [dict.fromkeys(columns, 1)], dict.fromkeys(columns, "int")
    )
    expected = [(term, 1, None) for term in ("intercept", *FLAG_COLUMNS)]
    assert_same_rows(fit_rule_weights(fraud_only_df), expected)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    query = """
        SELECT user_id, count(*), geomean(amount), avg((amount > 3000)::INT),
            count(DISTINCT country)
        FROM card_transactions WHERE user_id IS NOT NULL AND isfinite(amount) AND amount > 0
        GROUP BY user_id"""
    segments = learning.user_segments(spark, data_dir).toArrow()
    assert_same_rows(segments.drop("segment"), run_sql(query, data_dir))

    users_pdf = segments.to_pandas()
    log_features = np.log(
        [
            users_pdf.txn_count,
            users_pdf.typical_amount,
            1 + users_pdf.distinct_countries,
        ]
    )
    features = np.column_stack([*log_features, users_pdf.high_value_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert ((features - centroids[users_pdf.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir, relabelled_dir):
    scores_df = learning.window_anomaly_scores(spark, sample_dir)
    assert (
        roc_area(
            scores_df.select("is_fraud", "anomaly_score").toPandas(), "anomaly_score"
        )
        >= 0.8
    )
    relabelled_scores_df = learning.window_anomaly_scores(spark, relabelled_dir)
    assert_same_rows(
        relabelled_scores_df.drop("is_fraud"), scores_df.drop("is_fraud"), tolerance=0
    )


def test_every_window_in_dirty_data_gets_finite_anomaly_score(spark, awkward_dir):
    scores_df = learning.window_anomaly_scores(spark, awkward_dir)
    finite_df = scores_df.where("abs(anomaly_score) < double('inf')").drop(
        "anomaly_score"
    )
    query = f"SELECT {', '.join(finite_df.columns)} FROM {sql.LABELLED_WINDOWS}"
    assert_same_rows(finite_df, run_sql(query, awkward_dir))
