"""Currency conversion to USD, using the latest exchange rate as of the transaction date."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    isnull,
    lead,
    lit,
    sequence,
    when,
)

from txnrisk.functions.columns import all_not_null, is_positive
from txnrisk.operators.scoring import SCORED_FIELDS, features, assign_windows
from txnrisk.operators.skew import skew_safe_join, row_salt
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot


def with_usd_rate(transactions_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add ``usd_rate``: 1 for USD, otherwise the latest valid rate on or before the event date.

    The as-of join is implemented as an equi-join by forward-filling each rate daily until the next.
    Transactions after the last rate date use that date.
    """
    valid_rates_df = rates_df.filter(
        all_not_null("currency", "rate_date") & is_positive("usd_rate")
    )
    max_rate_date = lit(
        valid_rates_df.agg(F.max("rate_date")).first()[0] or date(1970, 1, 1)
    )
    # A currency has at most one rate per day, so the date range bounds the window partition size.
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    daily_rates = Snapshot(
        valid_rates_df.withColumn(
            "until", coalesce(date_sub(next_rate_date, 1), max_rate_date)
        ).select(
            "currency",
            explode(sequence("rate_date", "until")).alias("rate_day"),
            "usd_rate",
        )
    )
    event_date = col("event_time").cast("date")
    keyed_df = transactions_df.withColumn(
        "rate_day",
        when(event_date > max_rate_date, max_rate_date).otherwise(event_date),
    )
    joined_df = skew_safe_join(
        keyed_df,
        daily_rates.rows,
        ["currency", "rate_day"],
        "left",
        daily_rates.is_small,
    )
    rate = when(col("currency") == "USD", 1.0).otherwise(col("usd_rate"))
    return joined_df.select(*transactions_df.columns, rate.alias("usd_rate"))


def compare_usd_alerts(
    transactions_df: DataFrame, rates_df: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Return the windows that alert on either raw or USD amounts, with both scores."""
    projected_df = transactions_df.select(
        *SCORED_FIELDS, "currency", "event_time", row_salt(transactions_df)
    )
    windows_df = (
        with_usd_rate(assign_windows(projected_df, rules.window_seconds), rates_df)
        .groupBy(*USER_WINDOW_KEY)
        .agg(
            *features(),
            F.max(col("amount") * col("usd_rate")).alias("max_usd"),
            count_if(all_not_null("amount") & isnull("usd_rate")).alias(
                "unconverted_count"
            ),
        )
    )
    return windows_df.select(
        *USER_WINDOW_KEY,
        "max_amount",
        "max_usd",
        rules.score().alias("raw_score"),
        rules.score(amount="max_usd").alias("usd_score"),
        "unconverted_count",
    ).filter(greatest("raw_score", "usd_score") >= rules.alert_cutoff)
