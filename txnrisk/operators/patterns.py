"""Detection of suspicious patterns not covered by the three window rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64

from txnrisk.functions.columns import all_not_null, is_positive
from txnrisk.functions.times import seconds, seconds_between
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.skew import (
    ROW_SALT,
    skew_safe_join,
    min_of,
    row_salt,
    with_window_aggregates,
    sum_of,
    with_previous,
)
from txnrisk.operators.spans import expand_to_pane_events
from txnrisk.rules import COUNTRY_CHANGE_SECONDS, CURRENT_RULES, RuleSet
from txnrisk.schemas import MESSAGE_ID_COLUMNS
from txnrisk.storage.workspace import Snapshot

# A payment below PROBE_AMOUNT may be card testing if a large one follows within PROBE_SECONDS.
PROBE_AMOUNT = 10
PROBE_SECONDS = 600


def changes_country(within_seconds: int) -> Column:
    """Check whether a row follows ``previous`` within the time limit, from a different country."""
    is_within_limit = col("event_time") <= col("previous.event_time") + seconds(
        within_seconds
    )
    return is_within_limit & (col("country") != col("previous.country"))


def find_country_changes(
    transactions: DataFrame, within_seconds: int = COUNTRY_CHANGE_SECONDS
) -> DataFrame:
    """Find a user's consecutive payments from different countries within the time limit."""
    sort_columns = ["event_time", "event_id", "country"]
    valid_rows = transactions.filter(all_not_null("user_id", "country", "event_time"))
    lagged = with_previous(
        valid_rows.select("user_id", *sort_columns, row_salt(valid_rows)),
        ["user_id"],
        [*sort_columns, ROW_SALT],
    )
    return lagged.filter(changes_country(within_seconds)).select(
        "user_id",
        col("previous.event_id").alias("previous_event_id"),
        col("previous.event_time").alias("previous_time"),
        col("previous.country").alias("previous_country"),
        "event_id",
        "event_time",
        "country",
        seconds_between(col("previous.event_time"), col("event_time")).alias(
            "gap_seconds"
        ),
    )


def find_double_charges(transactions: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find charges that repeat the previous one under a new transaction id, ignoring resent rows.

    Nearly every purchase is unique. Counting their hashes first (eight bytes per row) means only
    the few repeated purchases need a full-row shuffle and sort.
    """
    purchase_key = ["user_id", "merchant", "currency", "amount"]
    sort_columns = ["event_time", "transaction_id"]
    valid_rows = transactions.filter(
        all_not_null(*purchase_key, "transaction_id") & is_positive("amount")
    )
    hashed = valid_rows.select(
        *purchase_key,
        *sort_columns,
        xxhash64(*purchase_key).alias("hash"),
        row_salt(valid_rows),
    )
    duplicate_hashes = Snapshot(
        hashed.groupBy("hash").count().filter("count > 1"), most=F.max("count")
    )
    charges = (
        skew_safe_join(
            hashed, duplicate_hashes.rows, ["hash"], "semi", duplicate_hashes.is_small
        )
        .filter(all_not_null("event_time"))
        .groupBy(*purchase_key, "transaction_id")
        .agg(F.min("event_time").alias("event_time"))
    )
    previous_time = col("previous.event_time")
    return (
        with_previous(
            charges,
            purchase_key,
            sort_columns,
            at_most=duplicate_hashes.measured["most"],
        )
        .filter(col("event_time") <= previous_time + seconds(within_seconds))
        .select(
            *charges.columns,
            col("previous.transaction_id").alias("previous_transaction_id"),
            previous_time.alias("previous_time"),
        )
    )


def find_amount_outliers(
    transactions: DataFrame,
    rules: RuleSet = CURRENT_RULES,
    factor: float = 10.0,
    min_history_count: int = 5,
) -> DataFrame:
    """Find payments above ``factor`` times the median amount for their user and currency."""
    group_key = ["user_id", "currency"]
    amount = col("amount")
    median = col("median_amount")
    output_columns = [*group_key, "event_id", "transaction_id", "amount"]
    payments = transactions.filter(all_not_null(*group_key) & is_positive("amount"))
    baselines = exact_quantiles(
        payments, group_key, "amount", {"median_amount": 500, "greatest": 1000}
    )
    has_outlier = (col("size") >= min_history_count) & (
        col("greatest") > median * factor
    )
    outlier_groups = Snapshot(baselines.filter(has_outlier).drop("greatest"))
    projected = payments.select(*output_columns, row_salt(payments))
    return (
        skew_safe_join(
            projected, outlier_groups.rows, group_key, small=outlier_groups.is_small
        )
        .filter(amount > median * factor)
        .select(
            *output_columns,
            col("size").alias("history_count"),
            median,
            (amount / median).alias("times_median"),
            (amount <= rules.amount_limit).alias("under_limit"),
        )
    )


def select_probes_and_spends(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Select low-value probes and high-value spends, distinguished by ``is_probe``."""
    amount = col("amount")
    return (
        transactions.filter(
            all_not_null("user_id", "event_time") & is_positive("amount")
        )
        .withColumn("is_probe", amount < PROBE_AMOUNT)
        .filter(col("is_probe") | (amount > rules.amount_limit))
    )


def find_spends_after_probes(payments: DataFrame, max_per_pane: int) -> DataFrame:
    """Find the spends in ``select_probes_and_spends`` that have recent, strictly earlier probes.

    Adds ``probe_count`` and ``first_probe_time`` without joining spends to individual probes.
    ``max_per_pane`` is an upper bound on a user's payments in one pane of ``PROBE_SECONDS``.
    """
    is_probe = col("is_probe")
    expires = col("expires")

    def build_probe_aggregates(prefix: str, condition: Column) -> dict:
        return {
            f"{prefix}_count": sum_of((is_probe & condition).cast("int")),
            f"{prefix}_first": min_of(when(is_probe & condition, col("event_time"))),
        }

    aggregated = with_window_aggregates(
        expand_to_pane_events(payments, PROBE_SECONDS).filter(is_probe | ~expires),
        ["user_id", "pane"],
        ["at", "is_probe", *MESSAGE_ID_COLUMNS],
        before=build_probe_aggregates("recent", ~expires),
        after=build_probe_aggregates("older", expires),
        at_most=2 * max_per_pane,
    )
    spends = aggregated.filter(~is_probe).select(
        *payments.columns,
        (col("older_count") + col("recent_count")).alias("probe_count"),
        coalesce("older_first", "recent_first").alias("first_probe_time"),
    )
    return spends.filter(col("probe_count") > 0)
