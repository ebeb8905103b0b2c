"""Score calibration and rule weight estimation from confirmed fraud labels.

Only a window's flags matter here, so Spark aggregates any number of windows to at most eight rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import FLAG_COLUMNS

_NEWTON_MAX_ITERATIONS = 200
_NEWTON_TOLERANCE = 1e-12


def _aggregate_label_counts(windows: DataFrame, *keys: str) -> DataFrame:
    return (
        windows.filter(all_not_null("is_fraud"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("labelled_windows"),
            F.sum("is_fraud").alias("fraud_windows"),
        )
    )


def calibrate_scores(windows: DataFrame, rules: RuleSet = CURRENT_RULES) -> DataFrame:
    """Return each score's observed fraud rate and its probability calibrated by isotonic regression.

    Uses the closed-form max-min solution: over the score ranges containing a score, take the
    minimum pooled rate for each start, then the maximum of those.
    """
    scores = col("scores")
    position = col("place") + 1

    def pooled_rate(start: Column, end: Column) -> Column:
        def sum_field(name: str) -> Column:
            counts = F.slice(scores[name], start, end - start + 1)
            return aggregate(
                counts, lit(0).cast("bigint"), lambda acc, count: acc + count
            )

        return sum_field("fraud_windows") / sum_field("labelled_windows")

    def min_pooled_rate(start: Column) -> Column:
        ends = sequence(position, size(scores))
        return array_min(transform(ends, lambda end: pooled_rate(start, end)))

    isotonic_rate = array_max(transform(sequence(lit(1), position), min_pooled_rate))
    return (
        _aggregate_label_counts(windows, "fraud_score")
        .agg(sort_array(collect_list(struct("*"))).alias("scores"))
        .select(scores, posexplode(scores).alias("place", "score"))
        .select(
            "score.*",
            (col("score.fraud_score") / rules.top_score).alias("nominal_probability"),
            pooled_rate(position, position).alias("observed_rate"),
            isotonic_rate.alias("calibrated_probability"),
        )
    )


def fit_rule_weights(windows: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Estimate each flag's fraud odds ratio with logistic regression.

    Minimises the mean log loss plus ``l2_penalty`` times the squared weights, excluding the
    intercept. The odds ratios are null unless both classes are present.
    """
    flag_counts = _aggregate_label_counts(windows, *FLAG_COLUMNS).collect()
    cells = np.array(flag_counts, dtype=np.int64).reshape(-1, len(FLAG_COLUMNS) + 2)
    design = np.column_stack([np.ones(len(cells), dtype=np.int64), cells[:, :-2]])
    window_counts = cells[:, -2]
    fraud_counts = cells[:, -1]
    terms = ["intercept", *FLAG_COLUMNS]
    odds_ratios = [None] * len(terms)
    if 0 < fraud_counts.sum() < window_counts.sum():
        odds_ratios = np.exp(
            _fit_logistic_newton(design, window_counts, fraud_counts, l2_penalty)
        ).tolist()
    report = arrays_zip(
        lit(terms).alias("term"),
        lit((window_counts @ design).tolist())
        .cast("array<bigint>")
        .alias("window_count"),
        lit(odds_ratios).cast("array<double>").alias("odds_factor"),
    )
    return windows.sparkSession.range(0, 1, numPartitions=1).select(inline(report))


def _fit_logistic_newton(
    design: np.ndarray,
    window_counts: np.ndarray,
    fraud_counts: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    ridge = (
        2
        * l2_penalty
        * window_counts.sum()
        * np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_MAX_ITERATIONS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (window_counts * probs - fraud_counts) + ridge @ weights
        hessian = design.T * (window_counts * probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        # Cap the change in any log-odds at 1 per step to avoid overshooting on imbalanced data.
        max_logit_change = np.abs(design @ step).max()
        weights -= step / max(max_logit_change, 1.0)
        if max_logit_change < _NEWTON_TOLERANCE:
            break
    return weights
