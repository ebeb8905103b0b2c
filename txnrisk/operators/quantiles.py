"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from txnrisk.operators.skew import with_window_aggregates, sum_of


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    per_mille: Mapping[str, int],
    *extra_aggregates: Column
) -> DataFrame:
    """Return each group's ``size`` and, for each named p, the value at rank ceil(p * size / 1000).

    Spark's built-in exact percentile holds a whole group in one task's memory. This instead counts
    equal values, then ranks them with a skew-safe running sum. ``extra_aggregates`` are evaluated
    over those pre-aggregated rows, which hold the value and its ``frequency``.
    """
    frequency = col("frequency")
    value_counts = df.groupBy(*keys, value_column).agg(count("*").alias("frequency"))
    total = sum_of(frequency)
    ranked = with_window_aggregates(
        value_counts,
        keys,
        [value_column],
        before={"below": total},
        overall={"size": total},
    )
    scaled_rank = (col("below") + frequency) * 1000
    quantiles = [
        F.min(when(scaled_rank >= col("size") * level, col(value_column))).alias(name)
        for name, level in per_mille.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("size"), *quantiles, *extra_aggregates
    )
