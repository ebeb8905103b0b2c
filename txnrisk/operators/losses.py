"""Confirmed fraud losses and detection of compromised merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    try_divide,
    when,
)

from txnrisk.functions.columns import all_not_null, is_positive, sum_if
from txnrisk.functions.statistics import binomial_tail
from txnrisk.operators.currency import with_usd_rate
from txnrisk.operators.labels import filter_confirmed_fraud
from txnrisk.operators.scoring import find_alerts, assign_windows
from txnrisk.operators.skew import skew_safe_join
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot


def sum_daily_losses(
    transactions: DataFrame,
    labels: DataFrame,
    rates: DataFrame,
    rules: RuleSet = CURRENT_RULES,
) -> DataFrame:
    """Return daily counts and USD totals of the confirmed fraud the rules caught and missed.

    Frauds are deduplicated by transaction id, using the earliest event time and the largest
    positive USD amount. A fraud counts as caught if any of its rows falls in an alert window.
    """
    fraud_columns = [
        "transaction_id",
        *USER_WINDOW_KEY,
        "event_time",
        "amount",
        "currency",
    ]
    windowed = assign_windows(transactions, rules.window_seconds)
    fraud_rows = Snapshot(
        filter_confirmed_fraud(windowed, labels, *fraud_columns).distinct()
    ).rows
    alerts = find_alerts(transactions, rules).select(*USER_WINDOW_KEY, "fraud_score")
    frauds = (
        skew_safe_join(
            with_usd_rate(fraud_rows, rates), alerts, USER_WINDOW_KEY, "left"
        )
        .withColumn("usd", col("amount") * col("usd_rate"))
        .groupBy("transaction_id")
        .agg(
            F.min("event_time").cast("date").alias("event_date"),
            F.max(when(is_positive("usd"), col("usd"))).alias("usd"),
            bool_or(all_not_null("fraud_score")).alias("caught"),
        )
    )
    is_caught = col("caught")
    return frauds.groupBy("event_date").agg(
        count_if(is_caught).alias("caught_count"),
        count_if(~is_caught).alias("missed_count"),
        count_if(isnull("usd")).alias("unpriced_count"),
        sum_if(is_caught, "usd").alias("caught_usd"),
        sum_if(~is_caught, "usd").alias("missed_usd"),
    )


def find_compromised_merchants(
    transactions: DataFrame, labels: DataFrame, significance_level: float = 0.01
) -> DataFrame:
    """Count each merchant's customers who later had their first confirmed fraud, and flag outliers.

    This is common point of purchase analysis: cards are stolen at one merchant and misused at
    another, so many victims share an earlier purchase. Only customers who visited before any fraud
    of their own are counted. ``chance`` is the binomial p-value of at least that many victims,
    given the victim rate across all merchants. ``is_compromised`` applies a Bonferroni correction,
    so the probability of flagging any merchant in random traffic is at most ``significance_level``.
    """
    user_transactions = transactions.filter(all_not_null("user_id"))
    victims = Snapshot(
        filter_confirmed_fraud(user_transactions, labels, "user_id", "event_time")
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_fraud"))
    )
    first_visits = (
        user_transactions.filter(all_not_null("merchant", "event_time"))
        .groupBy("user_id", "merchant")
        .agg(F.min("event_time").alias("first_visit"))
    )
    exposure_time = when(col("first_visit") < col("first_fraud"), col("first_visit"))
    merchants = Snapshot(
        skew_safe_join(
            first_visits, victims.rows, ["user_id"], "left", victims.is_small
        )
        .filter(isnull("first_fraud") | exposure_time.isNotNull())
        .groupBy("merchant")
        .agg(
            count("*").alias("customer_count"),
            count(exposure_time).alias("victim_count"),
            F.min(exposure_time).alias("first_exposure"),
            F.max(exposure_time).alias("last_exposure"),
        ),
        share=try_divide(F.sum("victim_count"), F.sum("customer_count")),
    )
    base_rate = merchants.measured["share"] or 0.0
    customer_count = col("customer_count")
    p_value = binomial_tail(col("victim_count"), customer_count, base_rate)
    stats = merchants.rows.withColumns(
        {"expected_victims": customer_count * base_rate, "chance": p_value}
    )
    is_compromised = col("chance") * merchants.count <= significance_level
    return stats.withColumn("is_compromised", is_compromised)
