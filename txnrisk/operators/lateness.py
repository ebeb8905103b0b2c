"""Transaction and alert latency metrics, and the effect of the watermark delay on late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from txnrisk.functions.columns import all_not_null, sum_if
from txnrisk.functions.times import DAY, HOUR, MINUTE, seconds_between
from txnrisk.operators.quantiles import exact_quantiles
from txnrisk.operators.scoring import assign_windows
from txnrisk.operators.skew import skew_safe_join, max_of, with_window_aggregates
from txnrisk.rules import CURRENT_RULES, WATERMARK_DELAY_SECONDS, RuleSet
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot

_QUANTILES = {"median_lag": 500, "p95_lag": 950, "p99_lag": 990, "max_lag": 1000}
_CANDIDATE_DELAYS = (0, 5 * MINUTE, WATERMARK_DELAY_SECONDS, HOUR, 6 * HOUR, DAY)


def measure_lateness(
    decoded_df: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compute exact quantiles of event-to-broker lag, in seconds, per arrival date."""
    lags_df = decoded_df.filter(all_not_null("event_time")).select(
        col("appended_at").cast("date").alias("arrival_date"),
        seconds_between(col("event_time"), col("appended_at")).alias("lag"),
    )
    daily_stats_df = exact_quantiles(
        lags_df,
        ["arrival_date"],
        "lag",
        _QUANTILES,
        sum_if(col("lag") < 0, "frequency").alias("early_count"),
        sum_if(col("lag") > delay_seconds, "frequency").alias("beyond_delay_count"),
    )
    message_count = col("size").alias("message_count")
    return daily_stats_df.select(
        "arrival_date", message_count, "early_count", "beyond_delay_count", *_QUANTILES
    )


def measure_time_to_alert(stored_alerts_df: DataFrame) -> DataFrame:
    """Compute exact daily quantiles of the seconds from window start to first stored alert."""
    window_start = col("window_start")
    lags_df = (
        stored_alerts_df.filter(all_not_null("window_start"))
        .groupBy(*USER_WINDOW_KEY)
        .agg(seconds_between(window_start, F.min("created_at")).alias("lag"))
        .withColumn("alert_date", window_start.cast("date"))
    )
    daily_stats_df = exact_quantiles(lags_df, ["alert_date"], "lag", _QUANTILES)
    return daily_stats_df.withColumnRenamed("size", "alert_count")


def compare_watermark_delays(
    decoded_df: DataFrame,
    delays: Sequence[int] = _CANDIDATE_DELAYS,
    rules: RuleSet = CURRENT_RULES,
) -> DataFrame:
    """Count the messages a stream would have dropped as late for each watermark delay, in seconds.

    As in Spark, the watermark for a batch uses the maximum event time of the batches before the
    previous one.
    """
    windows_df = Snapshot(
        assign_windows(decoded_df, rules.window_seconds)
        .groupBy("batch_no", "window_start")
        .agg(
            count("*").alias("messages"),
            count_if(col("amount") > rules.amount_limit).alias("high_values"),
            F.max("event_time").alias("newest"),
        )
    ).rows
    batches = Snapshot(
        windows_df.groupBy("batch_no").agg(F.max("newest").alias("newest"))
    )
    watermarks = _compute_prior_max_event_time(_compute_prior_max_event_time(batches))
    lateness_seconds = (
        seconds_between(col("window_start"), col("newest")) - rules.window_seconds
    )
    is_late = lateness_seconds >= col("delay_seconds")
    return (
        skew_safe_join(
            windows_df.drop("newest"),
            watermarks.rows,
            ["batch_no"],
            small=watermarks.is_small,
        )
        .withColumn("delay_seconds", explode(lit(sorted(set(delays)))))
        .groupBy("delay_seconds")
        .agg(
            sum_if(is_late, "messages").alias("late_count"),
            sum_if(is_late, "high_values").alias("late_high_value_count"),
            (sum_if(is_late, "messages") / F.sum("messages")).alias("late_share"),
        )
    )


def _compute_prior_max_event_time(batches: Snapshot) -> Snapshot:
    """Replace each batch's ``newest`` time with the maximum over all preceding batches."""
    with batches:
        prior_max_agg = {"earlier": max_of(col("newest"))}
        windowed_df = with_window_aggregates(
            batches.rows, [], ["batch_no"], before=prior_max_agg, at_most=batches.count
        )
        return Snapshot(windowed_df.select("batch_no", col("earlier").alias("newest")))
