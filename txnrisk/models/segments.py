"""User segmentation by spending behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    exp,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from txnrisk.functions.columns import all_not_null, flag, is_positive
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.storage.workspace import Snapshot

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-12
# Centroid shift, in standard deviations, below which k-means stops. No iteration limit applies.
_CONVERGENCE_TOLERANCE = 0.001
_MAX_ITERATIONS = 2**31 - 1


def compute_spending_features(
    transactions_df: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Compute count, amount and country features per user. Typical amount is the geometric mean."""
    return (
        transactions_df.filter(all_not_null("user_id") & is_positive("amount"))
        .groupBy("user_id")
        .agg(
            count("*").alias("txn_count"),
            exp(avg(ln("amount"))).alias("typical_amount"),
            avg(flag(col("amount") > rules.amount_limit)).alias("high_value_share"),
            count_distinct("country").alias("distinct_countries"),
        )
    )


def assign_segments(
    features_df: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` using k-means on standardised features, keeping the lowest-cost run.

    The centroids are fitted to the exact distinct points, each weighted by its user count.
    """
    feature_cols = [
        ln("txn_count"),
        ln("typical_amount"),
        col("high_value_share"),
        log1p("distinct_countries"),
    ]
    users = Snapshot(
        features_df,
        means=array(*map(avg, feature_cols)),
        spreads=array(*map(stddev_pop, feature_cols)),
    )
    if users.count < 2:
        return users.rows.withColumn("segment", lit(0))

    feature_stats = zip(
        feature_cols, users.measured["means"], users.measured["spreads"], strict=True
    )
    scaled_cols = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in feature_stats
    ]
    scaled_df = users.rows.withColumn("point", array(*scaled_cols))
    vector = array_to_vector(col("point"))
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    with Snapshot(scaled_df.groupBy("point").count()) as points:
        training_df = points.rows.withColumn("features", vector)
        models = kmeans.fit(
            training_df, [{kmeans.seed: seed} for seed in range(num_runs)]
        )
    best_model = min(
        models, key=lambda model: model.summary.trainingCost
    ).setPredictionCol("segment")
    return best_model.transform(scaled_df.withColumn("features", vector)).drop(
        "point", "features"
    )
