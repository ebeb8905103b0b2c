"""Fraud scoring: aggregate payments per user and event-time window, then apply the rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_distinct,
    lit,
    try_divide,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import floor_time, seconds
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import ALERT_SCHEMA, USER_WINDOW_KEY

# Transaction fields used by the rules, in addition to the event time.
SCORED_FIELDS = ("user_id", "amount", "country")
_COUNTRY_ESTIMATE_ERROR = 0.05


def assign_windows(transactions: DataFrame, window_seconds: int) -> DataFrame:
    """Add each transaction's tumbling ``window_start``, dropping rows with no event time."""
    valid_rows = transactions.filter(all_not_null("event_time"))
    return valid_rows.withColumn(
        "window_start", floor_time(col("event_time"), window_seconds)
    )


def features(approximate: bool = False) -> list[Column]:
    """Return the aggregates used by the rules, with no deduplication or currency conversion.

    Both country counts use partial aggregation before the shuffle and collect no list per window.
    The exact count takes two shuffles; the approximate count (HyperLogLog++) takes one.
    """
    country_count = (
        approx_count_distinct("country", _COUNTRY_ESTIMATE_ERROR)
        if approximate
        else count_distinct("country")
    )
    return [
        count("*").alias("txn_count"),
        country_count.alias("distinct_countries"),
        F.max("amount").alias("max_amount"),
    ]


def partial_features() -> list[Column]:
    """Return aggregates for a single-country group, to be rolled up by ``merged_features``."""
    return [count("*").alias("txn_count"), F.max("amount").alias("max_amount")]


def merged_features() -> list[Column]:
    """Return aggregates that roll ``partial_features`` up into a larger group's ``features``."""
    return [
        F.sum("txn_count").alias("txn_count"),
        count_distinct("country").alias("distinct_countries"),
        F.max("max_amount").alias("max_amount"),
    ]


def apply_rules(feature_rows: DataFrame, rules: RuleSet = CURRENT_RULES) -> DataFrame:
    """Add the rule flags and ``fraud_score`` to feature rows."""
    return feature_rows.withColumns({**rules.flags(), "fraud_score": rules.score()})


def as_scored_windows(windows: DataFrame, rules: RuleSet = CURRENT_RULES) -> DataFrame:
    """Score features per user and ``window_start``, placing the alert fields before other columns.

    ``fraud_probability`` is the score divided by the maximum score, not a calibrated probability.
    """
    scored = apply_rules(windows, rules).withColumns(
        {
            "window_end": col("window_start") + seconds(rules.window_seconds),
            "fraud_probability": try_divide("fraud_score", lit(rules.top_score)),
        }
    )
    return scored.select(
        *ALERT_SCHEMA, *[name for name in scored.columns if name not in ALERT_SCHEMA]
    )


def score_windows(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES, approximate: bool = False
) -> DataFrame:
    """Return one scored row per user and non-empty window. Null users form one group."""
    windows = assign_windows(transactions, rules.window_seconds).groupBy(
        *USER_WINDOW_KEY
    )
    return as_scored_windows(windows.agg(*features(approximate)), rules)


def is_alert(rules: RuleSet = CURRENT_RULES) -> Column:
    """Check whether a row's score meets the alert threshold."""
    return col("fraud_score") >= rules.alert_cutoff


def find_alerts(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES, approximate: bool = False
) -> DataFrame:
    """Return the user windows whose score meets the alert threshold."""
    return score_windows(transactions, rules, approximate).filter(is_alert(rules))
