"""Unsupervised anomaly scoring for windows, with no labels or manual thresholds.

A window's score is a sum of surprisals (negative log probabilities). Its amount and counts
contribute the surprisal of their empirical tail probabilities (Li et al., "ECOD: Unsupervised
Outlier Detection Using Empirical Cumulative Distribution Functions", 2022). Country and merchant
category contribute the surprisal of the window's rarest value, based on exact frequencies. Amounts
and counts are bucketed into a fixed number of log-scale bins.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    ln,
    log2,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import collection_literal, sum_if
from txnrisk.operators.skew import skew_safe_join
from txnrisk.storage.workspace import Snapshot

# Whether unusually low values of each feature are also anomalous, such as tiny amounts.
_IS_TWO_SIDED_BY_FEATURE = {
    "max_amount": True,
    "txn_count": False,
    "distinct_countries": False,
}
_CATEGORICAL_COLUMNS = ("country", "merchant_category")
_NUM_BINS = 1024
_BINS_PER_DOUBLING = 8


def with_rarity(transactions: DataFrame) -> DataFrame:
    """Add ``rarity``: the summed surprisal of a payment's country and category over all payments."""
    values = transactions.unpivot([], _CATEGORICAL_COLUMNS, "feature", "value").dropna()
    totals = {
        name: sum_if(col("feature") == name, "count") for name in _CATEGORICAL_COLUMNS
    }
    counts = Snapshot(values.groupBy("feature", "value").count(), **totals)
    scored_df = transactions.withColumn("rarity", lit(0.0))
    for name in _CATEGORICAL_COLUMNS:
        surprisal = ln((counts.measured[name] + 1) / (col("count") + 1))
        lookup_df = counts.rows.filter(col("feature") == name).select(
            "value", surprisal
        )
        scored_df = skew_safe_join(
            scored_df, lookup_df.toDF(name, "surprise"), [name], "left", counts.is_small
        )
        scored_df = scored_df.withColumn(
            "rarity", expr("rarity + zeroifnull(surprise)")
        ).drop("surprise")
    return scored_df


def score_anomalies(windows: DataFrame) -> DataFrame:
    """Compute a finite ``anomaly_score`` from each window's features and maximum ``rarity``."""
    windows = Snapshot(windows).rows
    bins = {name: _logarithmic_bin(name) for name in _IS_TWO_SIDED_BY_FEATURE}
    score = col("rarity")
    for name, counts in _compute_histograms(windows, bins).items():
        tail_counts = counts[::-1].cumsum()[::-1]
        if _IS_TWO_SIDED_BY_FEATURE[name]:
            tail_counts = np.minimum(tail_counts, counts.cumsum())
        score += _surprisal(bins[name], tail_counts, counts.sum())
    return windows.withColumn("anomaly_score", score).drop("rarity")


def _logarithmic_bin(col_name: str) -> Column:
    """Return the log-scale bin index. NaN maps to the last bin and negative values to the first."""
    value = col(col_name)
    scaled = log2(greatest(value, lit(0)) + 1) * _BINS_PER_DOUBLING
    return when(value.isNotNull(), least(scaled, lit(_NUM_BINS - 1)).cast("int"))


def _compute_histograms(
    df: DataFrame, bins: Mapping[str, Column]
) -> dict[str, np.ndarray]:
    """Count the rows in each bin for all features in a single pass, ignoring nulls."""
    binned_df = df.select(*[bin_idx.alias(name) for name, bin_idx in bins.items()])
    grouped = (
        binned_df.unpivot([], list(bins), "feature", "bin")
        .dropna()
        .groupBy("feature", "bin")
    )
    histograms = {name: np.zeros(_NUM_BINS) for name in bins}
    for name, bin_idx, count in grouped.count().collect():
        histograms[name][bin_idx] = count
    return histograms


def _surprisal(bin_idx: Column, counts: np.ndarray, total: float) -> Column:
    """Return the negative log of a bin's smoothed relative frequency, or 0 for a null bin."""
    surprisal_by_bin = np.log(total + 1) - np.log(counts + 1)
    return zeroifnull(
        get(collection_literal(surprisal_by_bin.tolist(), "array<double>"), bin_idx)
    )
