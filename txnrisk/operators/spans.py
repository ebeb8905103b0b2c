"""Rule scoring over sliding, trailing and session windows rather than tumbling windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stack,
    when,
)

from txnrisk.functions.columns import all_not_null
from txnrisk.functions.times import (
    DAY,
    MINUTE,
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    seconds,
)
from txnrisk.operators.scoring import (
    apply_rules,
    as_scored_windows,
    is_alert,
    merged_features,
    partial_features,
)
from txnrisk.operators.skew import max_of, with_window_aggregates, sum_of
from txnrisk.rules import CURRENT_RULES, RuleSet

_WINDOWS_PER_BLOCK = 128
_BURST_BLOCK_SECONDS = 7 * DAY


def score_sliding_windows(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES, step_seconds: int = MINUTE
) -> DataFrame:
    """Score each user's non-empty sliding windows, with a window starting every ``step_seconds``.

    To avoid shuffling a row once per overlapping window, rows are pre-aggregated per step, shuffled
    to the one or two blocks of windows they belong to, and only then exploded into windows.
    """
    return _score_blocks(
        _aggregate_steps_by_block(transactions, rules, step_seconds),
        rules,
        step_seconds,
    )


def find_sliding_alerts(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES, step_seconds: int = MINUTE
) -> DataFrame:
    """Return the rows of ``score_sliding_windows`` that reach the alert cutoff.

    Most blocks would not reach it even if all their rows fell into one window, so they are pruned
    before the rows are exploded.
    """
    step_features = _aggregate_steps_by_block(transactions, rules, step_seconds)
    if rules.only_rises:
        block_window = Window.partitionBy("user_id", "block")
        is_single_country = F.min("country").over(block_window) == F.max(
            "country"
        ).over(block_window)
        upper_bounds = {
            "block_count": F.sum("txn_count").over(block_window),
            "block_amount": F.max("max_amount").over(block_window),
            "block_countries": when(is_single_country, 1).otherwise(
                count("country").over(block_window)
            ),
        }
        max_score = rules.score(
            amount="block_amount", count="block_count", countries="block_countries"
        )
        step_features = step_features.withColumns(upper_bounds).filter(
            max_score >= rules.alert_cutoff
        )
    return _score_blocks(step_features, rules, step_seconds).filter(is_alert(rules))


def _aggregate_steps_by_block(
    transactions: DataFrame, rules: RuleSet, step_seconds: int
) -> DataFrame:
    """Compute partial features per user, step and country, with the step's ``windows`` by block."""
    if rules.window_seconds % step_seconds:
        raise ValueError("the window length must be a multiple of the step")
    last_window = col("step_no")
    first_window = last_window - (rules.window_seconds // step_seconds - 1)
    block_start = col("block") * _WINDOWS_PER_BLOCK
    blocks = sequence(
        floor(first_window / _WINDOWS_PER_BLOCK),
        floor(last_window / _WINDOWS_PER_BLOCK),
    )
    windows_in_block = sequence(
        greatest(first_window, block_start),
        least(last_window, block_start + (_WINDOWS_PER_BLOCK - 1)),
    )
    step_no = floor(epoch_seconds(col("event_time")) / step_seconds).alias("step_no")
    return (
        transactions.filter(all_not_null("event_time"))
        .groupBy("user_id", step_no, "country")
        .agg(*partial_features())
        .withColumn("block", explode(blocks))
        .repartition("user_id", "block")
        .withColumn("windows", windows_in_block)
    )


def _score_blocks(
    step_features: DataFrame, rules: RuleSet, step_seconds: int
) -> DataFrame:
    windows = (
        step_features.withColumn("window_no", explode("windows"))
        .groupBy("user_id", "block", "window_no")
        .agg(*merged_features())
        .withColumn("window_start", from_epoch_seconds(col("window_no") * step_seconds))
    )
    return as_scored_windows(windows.drop("block", "window_no"), rules)


def expand_to_pane_events(df: DataFrame, window_seconds: int) -> DataFrame:
    """Expand each row into an arrival and a trailing-window expiry event, timestamped by ``at``.

    Time is split into panes of the window length. The window ending at any timestamp then consists
    of the rows that arrive earlier in its ``pane`` and those that expire later in it. Two running
    aggregates thus replace a sliding frame, whose cost is quadratic in a user's transaction rate.
    """
    event_time = col("event_time")
    timestamp = when(col("expires"), event_time + seconds(window_seconds)).otherwise(
        event_time
    )
    return (
        df.withColumn("expires", explode(lit([False, True])))
        .withColumn("at", timestamp)
        .withColumn("pane", floor(epoch_seconds(col("at")) / window_seconds))
    )


def score_trailing_spans(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Score one trailing window per user and payment time, up to and including that time."""
    pane_keys = ["user_id", "pane"]
    is_expiry = col("expires")
    timestamp = col("at")
    events = expand_to_pane_events(
        transactions.filter(all_not_null("user_id", "event_time")), rules.window_seconds
    )

    # A country counts until its last row expires, and counts again once a new row has arrived.
    country_presence = (
        events.filter(all_not_null("country"))
        .groupBy(*pane_keys, "country")
        .agg(
            F.min(when(~is_expiry, timestamp)).alias("arrival"),
            F.max(when(is_expiry, timestamp)).alias("expiry"),
        )
    )
    effective_arrival = when(all_not_null("arrival"), greatest("arrival", "expiry"))
    country_events = country_presence.select(
        *pane_keys,
        stack(lit(2), lit(False), effective_arrival, lit(True), "expiry").alias(
            "expires", "at"
        ),
        lit(1).alias("distinct_countries"),
    ).filter(all_not_null("at"))
    payment_events = events.select(
        *pane_keys,
        is_expiry,
        timestamp,
        lit(1).alias("txn_count"),
        col("amount").alias("max_amount"),
    )

    agg_funcs = {
        "txn_count": sum_of,
        "distinct_countries": sum_of,
        "max_amount": max_of,
    }
    arrival_aggs = {
        name: agg(col(f"arriving_{name}")) for name, agg in agg_funcs.items()
    }
    timestamp_totals = (
        payment_events.unionByName(country_events, allowMissingColumns=True)
        .groupBy(*pane_keys, timestamp)
        .agg(
            *[
                agg.aggregate(when(condition, col(name))).alias(f"{prefix}_{name}")
                for prefix, condition in (
                    ("arriving", ~is_expiry),
                    ("expiring", is_expiry),
                )
                for name, agg in arrival_aggs.items()
            ]
        )
    )
    running_totals = with_window_aggregates(
        timestamp_totals,
        pane_keys,
        ["at"],
        before={f"earlier_{name}": agg for name, agg in arrival_aggs.items()},
        after={
            f"older_{name}": agg(col(f"expiring_{name}"))
            for name, agg in agg_funcs.items()
        },
    )
    trailing_windows = running_totals.filter(all_not_null("arriving_txn_count")).select(
        "user_id",
        timestamp.alias("event_time"),
        *[
            agg.combine(col(f"older_{name}"), col(f"earlier_{name}"), agg.value).alias(
                name
            )
            for name, agg in arrival_aggs.items()
        ],
    )
    return apply_rules(trailing_windows, rules)


def merge_into_bursts(
    intervals: DataFrame,
    gap_seconds: int,
    merge_aggs: Sequence[Column],
    distinct_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Sessionize each user's activity by merging intervals at most ``gap_seconds`` apart.

    An interval runs from ``first_time`` to ``last_time`` within one bucket of ``gap_seconds``. A
    burst has the same two columns and may be of any length. ``merge_aggs`` must be safe to reapply
    to their own output; ``distinct_columns`` maps the name of each distinct count to add to the
    column it counts.

    Bursts are first computed per week. Only those at a week boundary are then merged across weeks,
    so even a continuously active user adds at most two bursts per week to any one task.
    """
    distinct_columns = distinct_columns or {}
    first_time = col("first_time")
    last_time = col("last_time")
    week_start = col("scope")
    week_seconds = max(_BURST_BLOCK_SECONDS // gap_seconds, 1) * gap_seconds
    burst_keys = ["user_id", "scope", "first_time"]
    burst_end = F.max(last_time).alias("last_time")
    is_at_boundary = (first_time <= week_start + seconds(gap_seconds)) | (
        last_time >= week_start + seconds(week_seconds - gap_seconds)
    )
    weekly_intervals = intervals.withColumn(
        "scope", floor_time(first_time, week_seconds)
    )
    weekly_bursts = (
        _propagate_burst_start(weekly_intervals, gap_seconds)
        .groupBy(*burst_keys, *distinct_columns.values())
        .agg(burst_end, *merge_aggs)
        .withColumn("last_time", F.max(last_time).over(Window.partitionBy(*burst_keys)))
        .withColumn("scope", when(~is_at_boundary, week_start))
    )
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in distinct_columns.items()
    ]
    bursts = _propagate_burst_start(weekly_bursts, gap_seconds).groupBy(*burst_keys)
    return bursts.agg(burst_end, *merge_aggs, *distinct_counts).drop("scope")


def _propagate_burst_start(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Replace each ``first_time`` with the start time of its burst, per user and ``scope``."""
    first_time = col("first_time")
    window = Window.partitionBy("user_id", "scope").orderBy(first_time)
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = when(
        first_time <= previous_end + seconds(gap_seconds), None
    ).otherwise(first_time)
    with_starts = intervals.withColumn("opening", burst_start)
    return with_starts.withColumn("first_time", F.max("opening").over(window))


def score_sessions(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Score each session. An inactivity gap longer than the window length ends a session."""
    event_time = col("event_time")
    gap_seconds = rules.window_seconds
    intervals = (
        transactions.filter(all_not_null("user_id", "event_time"))
        .groupBy(
            "user_id", floor_time(event_time, gap_seconds).alias("period"), "country"
        )
        .agg(
            F.min(event_time).alias("first_time"),
            F.max(event_time).alias("last_time"),
            *partial_features(),
        )
    )
    merge_aggs = [
        F.sum("txn_count").alias("txn_count"),
        F.max("max_amount").alias("max_amount"),
    ]
    bursts = merge_into_bursts(
        intervals, gap_seconds, merge_aggs, {"distinct_countries": "country"}
    )
    sessions = bursts.select(
        "user_id",
        col("first_time").alias("session_start"),
        col("last_time").alias("session_end"),
        "txn_count",
        "distinct_countries",
        "max_amount",
    )
    return apply_rules(sessions, rules)
