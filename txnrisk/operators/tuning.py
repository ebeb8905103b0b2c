"""Rule evaluation: trigger counts, backtests of other settings and sources of score distortion."""

import math
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import all_not_null, is_finite
from txnrisk.functions.times import floor_time
from txnrisk.operators.labels import filter_known_labels, group_label, with_labels
from txnrisk.operators.loading import has_any_flag
from txnrisk.operators.scoring import (
    SCORED_FIELDS,
    as_scored_windows,
    features,
    assign_windows,
    is_alert,
    merged_features,
    partial_features,
)
from txnrisk.operators.skew import with_window_aggregates, sum_of
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import (
    ALERT_SCHEMA,
    FLAG_COLUMNS,
    MESSAGE_ID_COLUMNS,
    USER_WINDOW_KEY,
)
from txnrisk.storage.workspace import Snapshot


def count_flag_combinations(
    windows: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Count windows, transactions and users for all eight combinations of the three flags."""
    count_columns = ["window_count", "txn_count", "user_count"]
    observed_counts = windows.groupBy(*FLAG_COLUMNS).agg(
        F.count("*").alias("window_count"),
        F.sum("txn_count").alias("txn_count"),
        count_distinct("user_id").alias("user_count"),
    )
    zero_counts = windows.sparkSession.range(
        0, 2 ** len(FLAG_COLUMNS), numPartitions=1
    ).select(
        *[
            bit_get("id", lit(bit)).cast("int").alias(name)
            for bit, name in enumerate(FLAG_COLUMNS)
        ],
        *[lit(0).alias(name) for name in count_columns],
    )
    totals = [F.sum(name).alias(name) for name in count_columns]
    combinations = (
        observed_counts.union(zero_counts).groupBy(*FLAG_COLUMNS).agg(*totals)
    )
    combinations_with_total = combinations.agg(
        collect_list(struct("*")).alias("rows"),
        F.sum("window_count").alias("all_windows"),
    )
    return (
        combinations_with_total.select(inline("rows"), "all_windows")
        .withColumn("fraud_score", rules.score_of_flags())
        .select(
            *FLAG_COLUMNS,
            "fraud_score",
            is_alert(rules).alias("passes_cutoff"),
            has_any_flag().alias("passes_gate"),
            *count_columns,
            try_divide("window_count", "all_windows").alias("window_share"),
        )
    )


def backtest(
    transactions: DataFrame, labels: DataFrame, rule_sets: DataFrame
) -> DataFrame:
    """Compute alert volume, precision and recall for every row of ``rule_sets`` in one pass.

    Rows are pre-aggregated into buckets sized to the greatest common divisor of the window lengths.
    Features are then computed once per distinct length, however many rule sets share it.
    """
    window_seconds = col("window_seconds")
    candidates = Snapshot(rule_sets.filter(window_seconds > 0))
    window_lengths = [
        row.window_seconds
        for row in candidates.rows.select(window_seconds).distinct().collect()
    ]
    bucketed = assign_windows(transactions, math.gcd(*window_lengths) or 1)
    windows = (
        with_labels(bucketed, labels, *SCORED_FIELDS, "window_start")
        .groupBy(*USER_WINDOW_KEY, "country")
        .agg(*partial_features(), group_label())
        .withColumn("window_seconds", explode(lit(window_lengths).cast("array<int>")))
        .groupBy(
            window_seconds, "user_id", floor_time(col("window_start"), window_seconds)
        )
        .agg(*merged_features(), group_label())
    )

    # Limits and weights are columns here, so that each row is scored with its own rule set.
    rule_fields = [
        field.name for field in fields(RuleSet) if field.name in rule_sets.columns
    ]
    rules = RuleSet(**{name: col(name) for name in rule_fields})
    is_alerted = rules.score() >= rules.alert_cutoff
    is_fraud = col("is_fraud") == 1
    counts = {
        "window_count": F.count("*"),
        "alert_count": count_if(is_alerted),
        "true_alerts": count_if(is_alerted & is_fraud),
        "false_alerts": count_if(is_alerted & ~is_fraud),
        "missed_frauds": count_if(~is_alerted & is_fraud),
    }
    candidate_rules = (
        broadcast(candidates.rows) if candidates.is_small else candidates.rows
    )
    results = (
        windows.join(candidate_rules, "window_seconds")
        .groupBy("rule_set_id")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    true_positives = col("true_alerts")
    return candidates.rows.join(results, "rule_set_id", "left").select(
        "rule_set_id",
        "rule_set_name",
        *[zeroifnull(name).alias(name) for name in counts],
        try_divide(true_positives, true_positives + col("false_alerts")).alias(
            "alert_precision"
        ),
        try_divide(true_positives, true_positives + col("missed_frauds")).alias(
            "alert_recall"
        ),
    )


def compute_precision_recall_curve(
    transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the amount rule's precision and recall, using each labelled amount as a threshold."""
    payments = (
        transactions.filter(all_not_null("transaction_id") & is_finite("amount"))
        .groupBy("transaction_id")
        .agg(F.max("amount").alias("threshold"))
        .join(filter_known_labels(labels), "transaction_id")
    )
    is_fraud = col("is_fraud") == 1
    label_counts = Snapshot(
        payments.groupBy("threshold").agg(
            count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("genuine")
        ),
        all_frauds=F.sum("frauds"),
        all_genuine=F.sum("genuine"),
    )
    above_threshold_aggs = {
        "frauds_above": sum_of(col("frauds")),
        "genuine_above": sum_of(col("genuine")),
    }
    true_positives = col("frauds_above")
    false_positives = col("genuine_above")
    return with_window_aggregates(
        label_counts.rows,
        [],
        ["threshold"],
        after=above_threshold_aggs,
        at_most=label_counts.count,
    ).select(
        "threshold",
        true_positives,
        false_positives,
        try_divide(true_positives, true_positives + false_positives).alias(
            "rule_precision"
        ),
        try_divide(true_positives, lit(label_counts.measured["all_frauds"])).alias(
            "rule_recall"
        ),
        try_divide(false_positives, lit(label_counts.measured["all_genuine"])).alias(
            "false_positive_rate"
        ),
    )


def compare_split_windows(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Compare per-batch and full-window scores for alerts spanning multiple ``batch_no`` values."""
    score = rules.score()
    is_batch_level = col("is_part")
    features_by_level = (
        assign_windows(transactions, rules.window_seconds)
        .groupBy(*USER_WINDOW_KEY, "batch_no", "country")
        .agg(*partial_features())
        .groupingSets(
            [[*USER_WINDOW_KEY, "batch_no"], [*USER_WINDOW_KEY]],
            *USER_WINDOW_KEY,
            "batch_no",
        )
        .agg(*merged_features(), (grouping("batch_no") == 0).alias("is_part"))
    )
    windows = features_by_level.groupBy(*USER_WINDOW_KEY).agg(
        F.max(when(~is_batch_level, score)).alias("whole_score"),
        count_if(is_batch_level).alias("batch_count"),
        count_if(is_batch_level & (score >= rules.alert_cutoff)).alias(
            "alerting_batches"
        ),
        F.max(when(is_batch_level, score)).alias("best_batch_score"),
    )
    window_score = col("whole_score")
    alerting_batches = col("alerting_batches")
    verdict = (
        when(alerting_batches == 0, "missed")
        .when(alerting_batches > 1, "repeated")
        .when(col("best_batch_score") < window_score, "understated")
        .otherwise("same")
    )
    split_windows = windows.filter(
        (col("batch_count") > 1) & (window_score >= rules.alert_cutoff)
    )
    return split_windows.withColumn("verdict", verdict)


def rescore_with_late_rows(
    transactions: DataFrame, late_messages: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Return the alerts that would be ``missed`` or ``understated`` without ``late_messages``.

    ``transactions`` holds decoded messages, including the late ones.
    """
    is_on_time = isnull("is_late")
    late_flags = late_messages.select(*MESSAGE_ID_COLUMNS, lit(True).alias("is_late"))
    windows = (
        assign_windows(transactions, rules.window_seconds)
        .join(late_flags, [*MESSAGE_ID_COLUMNS], "left")
        .groupBy(*USER_WINDOW_KEY, "country")
        .agg(
            *partial_features(),
            count_if(is_on_time).alias("on_time_count"),
            F.max(when(is_on_time, col("amount"))).alias("on_time_amount"),
        )
        .groupBy(*USER_WINDOW_KEY)
        .agg(
            F.sum(col("txn_count") - col("on_time_count")).alias("late_count"),
            *[F.sum(name).alias(name) for name in ("txn_count", "on_time_count")],
            *[F.max(name).alias(name) for name in ("max_amount", "on_time_amount")],
            F.count("country").alias("distinct_countries"),
            count_if(all_not_null("country") & (col("on_time_count") > 0)).alias(
                "on_time_countries"
            ),
        )
    )
    on_time_score = rules.score(
        amount="on_time_amount", count="on_time_count", countries="on_time_countries"
    )
    verdict = when(on_time_score < rules.alert_cutoff, "missed").otherwise(
        "understated"
    )
    return (
        as_scored_windows(windows, rules)
        .filter(is_alert(rules) & (col("fraud_score") > on_time_score))
        .select(
            *ALERT_SCHEMA,
            "late_count",
            on_time_score.alias("on_time_score"),
            verdict.alias("verdict"),
        )
    )


def find_windows_with_duplicates(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Return windows with duplicate transaction IDs, scored before and after deduplication."""
    unique_count = count_distinct("transaction_id") + count_if(isnull("transaction_id"))
    return (
        assign_windows(transactions, rules.window_seconds)
        .groupBy(*USER_WINDOW_KEY)
        .agg(*features(), unique_count.alias("unique_count"))
        .filter(col("unique_count") < col("txn_count"))
        .select(
            *USER_WINDOW_KEY,
            "txn_count",
            "unique_count",
            rules.score().alias("fraud_score"),
            rules.score(count="unique_count").alias("unique_score"),
        )
    )
