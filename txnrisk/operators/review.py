"""Datasets for fraud investigators: evidence, cases, review queues, samples and alert rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    least,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import all_not_null, sum_if
from txnrisk.functions.times import (
    HOUR,
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    seconds,
)
from txnrisk.operators.labels import filter_confirmed_fraud
from txnrisk.operators.scoring import find_alerts, assign_windows
from txnrisk.operators.skew import (
    ROW_SALT,
    skew_safe_join,
    row_salt,
    with_window_aggregates,
    sum_of,
)
from txnrisk.operators.spans import merge_into_bursts
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import FLAG_COLUMNS, USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot

_HOURS_PER_DAY = 24


def _snapshot_alerts(transactions: DataFrame, rules: RuleSet) -> Snapshot:
    """Snapshot the alert windows, recording the largest transaction count as ``busiest``."""
    columns = [*USER_WINDOW_KEY, "fraud_score", "txn_count", "max_amount"]
    return Snapshot(
        find_alerts(transactions, rules).select(*columns), busiest=F.max("txn_count")
    )


def _join_alerts(
    transactions: DataFrame,
    alerts: Snapshot,
    rules: RuleSet,
    columns: Sequence[str],
    how: str,
) -> DataFrame:
    windowed = assign_windows(transactions, rules.window_seconds)
    projected = windowed.select(*USER_WINDOW_KEY, *columns, row_salt(windowed))
    return skew_safe_join(
        projected, alerts.rows.drop("txn_count"), USER_WINDOW_KEY, how, alerts.is_small
    )


def with_alert_score(
    transactions: DataFrame, columns: Sequence[str], rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Select ``columns`` from rows with an event time, adding ``fraud_score`` in alert windows."""
    return _join_alerts(
        transactions, _snapshot_alerts(transactions, rules), rules, columns, "left"
    )


def list_evidence(transactions: DataFrame, rules: RuleSet = CURRENT_RULES) -> DataFrame:
    """List each alert's transactions, numbered by event time, with the largest amount flagged."""
    output_columns = [
        "event_time",
        "event_id",
        "transaction_id",
        "amount",
        "country",
        "merchant",
    ]
    is_largest = all_not_null("amount") & col("amount").eqNullSafe(col("max_amount"))
    with _snapshot_alerts(transactions, rules) as alerts:
        evidence = Snapshot(
            _join_alerts(transactions, alerts, rules, output_columns, "inner")
        )
    numbered = with_window_aggregates(
        evidence.rows,
        USER_WINDOW_KEY,
        [*output_columns, ROW_SALT],
        before={"earlier": sum_of(lit(1))},
        at_most=alerts.measured["busiest"],
    )
    return numbered.select(
        *USER_WINDOW_KEY,
        (col("earlier") + 1).alias("seq_no"),
        "fraud_score",
        *output_columns,
        is_largest.alias("is_largest"),
    )


def merge_into_cases(
    stored_alerts: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Merge each run of a user's consecutive alert windows into one case."""
    window_start = col("window_start")
    window_seconds = rules.window_seconds
    min_max_aggregates = [
        F.min("first_alert_id").alias("first_alert_id"),
        F.max("max_amount").alias("max_amount"),
        F.max("peak_score").alias("peak_score"),
    ]
    period_stats = (
        stored_alerts.filter(all_not_null(*USER_WINDOW_KEY))
        .withColumns(
            {"first_alert_id": col("alert_id"), "peak_score": rules.score_of_flags()}
        )
        .groupBy("user_id", floor_time(window_start, window_seconds).alias("period"))
        .agg(
            F.min(window_start).alias("first_time"),
            F.max(window_start).alias("last_time"),
            count_distinct(window_start).alias("window_count"),
            count("*").alias("row_count"),
            *min_max_aggregates,
        )
    )
    count_aggregates = [
        F.sum(name).alias(name) for name in ("window_count", "row_count")
    ]
    return (
        merge_into_bursts(
            period_stats, window_seconds, [*count_aggregates, *min_max_aggregates]
        )
        .withColumn("last_time", col("last_time") + seconds(window_seconds))
        .withColumnsRenamed({"first_time": "case_start", "last_time": "case_end"})
    )


def rank_daily_suspects(alerts: DataFrame, top_n: int = 20) -> DataFrame:
    """Rank each day's most suspicious users. Each task keeps its local top N before the shuffle."""
    daily_totals = (
        alerts.filter(all_not_null("user_id"))
        .groupBy(col("window_start").cast("date").alias("alert_date"), "user_id")
        .agg(
            F.sum("fraud_score").alias("total_score"),
            count("*").alias("alert_count"),
            F.max("max_amount").alias("max_amount"),
        )
    )
    sort_columns = desc("total_score"), desc("max_amount"), "user_id"
    daily_window = Window.partitionBy("alert_date").orderBy(*sort_columns)
    ranked = daily_totals.withColumn("queue_rank", row_number().over(daily_window))
    return ranked.filter(col("queue_rank") <= top_n).select(
        "alert_date",
        "queue_rank",
        "user_id",
        "total_score",
        "alert_count",
        "max_amount",
    )


def sample_by_score(windows: DataFrame, samples_per_score: int = 50) -> DataFrame:
    """Sample windows with a non-null user, stratified by score, and add sampling weights.

    Sampling is deterministic: windows are ranked by a hash of only their user and start time.
    """
    output_columns = [*USER_WINDOW_KEY, "fraud_score", "txn_count", "max_amount"]
    population = Snapshot(
        windows.filter(all_not_null("user_id")).select(*output_columns)
    ).rows
    sample_hash = md5(
        concat_ws(":", "user_id", epoch_seconds(col("window_start")).cast("string"))
    )
    stratum_window = Window.partitionBy("fraud_score").orderBy(
        "ticket", *USER_WINDOW_KEY
    )
    ranked = population.withColumn("ticket", sample_hash).withColumn(
        "place", row_number().over(stratum_window)
    )
    strata = population.groupBy("fraud_score").agg(count("*").alias("stratum_size"))
    size = col("stratum_size")
    return (
        ranked.filter(col("place") <= samples_per_score)
        .join(strata, "fraud_score")
        .select(
            *output_columns,
            size,
            (size / least(size, lit(samples_per_score))).alias("sample_weight"),
        )
    )


def rate_merchants(
    transactions: DataFrame, labels: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Count each merchant's alerted and confirmed fraud rows, and compute alert rate and lift."""
    scored = with_alert_score(transactions, ["merchant"], rules)
    merchants = Snapshot(
        scored.groupBy("merchant").agg(
            count("*").alias("txn_count"),
            count_distinct("user_id").alias("user_count"),
            count("fraud_score").alias("alerted_count"),
        ),
        overall_rate=try_divide(F.sum("alerted_count"), F.sum("txn_count")),
    )
    valid_rows = transactions.filter(all_not_null("merchant", "event_time"))
    fraud_counts = (
        filter_confirmed_fraud(valid_rows, labels, "merchant")
        .groupBy("merchant")
        .count()
    )
    alert_rate = col("alerted_count") / col("txn_count")
    return (
        merchants.rows.filter(all_not_null("merchant"))
        .join(fraud_counts, "merchant", "left")
        .select(
            *merchants.rows.columns,
            zeroifnull("count").alias("fraud_count"),
            alert_rate.alias("alert_rate"),
            try_divide(alert_rate, lit(merchants.measured["overall_rate"])).alias(
                "alert_lift"
            ),
        )
    )


def cube_alert_rates(
    transactions: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Compute alert rates by country, category and currency, including all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the dimensions a row aggregates over: 4 for
    country, 2 for category and 1 for currency.
    """
    dimensions = ["country", "merchant_category", "currency"]
    alerted_user = when(all_not_null("fraud_score"), col("user_id")).alias(
        "alerted_user"
    )
    cube = (
        with_alert_score(transactions, dimensions, rules)
        .groupBy(*dimensions, alerted_user)
        .agg(count("*").alias("rows"), count("fraud_score").alias("alerted"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("rows").alias("txn_count"),
            F.sum("alerted").alias("alerted_count"),
            count_distinct("alerted_user").alias("alerted_users"),
        )
    )
    alert_rate = (col("alerted_count") / col("txn_count")).alias("alert_rate")
    return cube.select(
        "rolled_up",
        *dimensions,
        "txn_count",
        "alerted_count",
        "alerted_users",
        alert_rate,
    )


def count_alerts_by_hour(stored_alerts: DataFrame, spike_factor: int = 3) -> DataFrame:
    """Count alerts per hour and rule, and flag spikes relative to the previous 24 hours.

    Only days with alerts are returned. Each hour is exploded to all hours of its own day and the
    next 24 hours, which fills in empty hours and avoids an unpartitioned window over the series.
    """
    count_columns = {name: name.replace("_flag", "_count") for name in FLAG_COLUMNS}
    hour, target_hour = col("hour"), col("target")
    hourly_counts = (
        stored_alerts.filter(all_not_null("window_start"))
        .groupBy(*USER_WINDOW_KEY)
        .agg(*[bool_or(col(name) == 1).alias(name) for name in FLAG_COLUMNS])
        .groupBy(floor(epoch_seconds(col("window_start")) / HOUR).alias("hour"))
        .agg(
            count("*").alias("alert_count"),
            *[count_if(name).alias(count_columns[name]) for name in FLAG_COLUMNS],
        )
    )
    midnight = hour - pmod(hour, lit(_HOURS_PER_DAY))
    series = (
        hourly_counts.withColumn(
            "target", explode(sequence(midnight, hour + _HOURS_PER_DAY))
        )
        .groupBy(from_epoch_seconds(target_hour * HOUR).alias("hour_start"))
        .agg(
            *[
                sum_if(target_hour == hour, name).alias(name)
                for name in hourly_counts.drop("hour").columns
            ],
            sum_if(target_hour > hour, "alert_count").alias("prior_count"),
            bool_or(target_hour < midnight + _HOURS_PER_DAY).alias("day_has_alerts"),
        )
    )
    prior_count = col("prior_count")
    is_spike = (prior_count > 0) & (
        col("alert_count") * _HOURS_PER_DAY > prior_count * spike_factor
    )
    return (
        series.filter("day_has_alerts")
        .drop("day_has_alerts")
        .withColumn("is_spike", is_spike)
    )
