"""Reports for the analysts who review alerts."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import review
from txnrisk.operators.cooldown import select_notifications
from txnrisk.operators.scoring import find_alerts, score_windows
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset

# Each scored transaction joined to its window's fraud score and maximum amount.
_SCORED_ROWS = f"""(
    SELECT t.*, fraud_score, max_amount, fraud_score >= 2 AS alerted
    FROM {sql.with_window_start(sql.ARCHIVE)} t JOIN {sql.ARCHIVE_WINDOWS} w
        ON t.user_id IS NOT DISTINCT FROM w.user_id AND t.window_start = w.window_start)"""


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions in each alerted window, numbered in event-time order."""
    return review.list_evidence(Dataset(spark, data_dir).archive(tokens=True))


ALERT_EVIDENCE_SQL = f"""
    SELECT user_id, window_start,
        row_number() OVER (
            PARTITION BY user_id, window_start
            ORDER BY event_time, event_id NULLS FIRST, transaction_id NULLS FIRST,
                amount NULLS FIRST, country NULLS FIRST, merchant NULLS FIRST) AS seq_no,
        fraud_score, event_time, event_id, transaction_id, amount, country, merchant,
        coalesce(amount = max_amount, false) AS is_largest
    FROM {_SCORED_ROWS} WHERE alerted"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's consecutive alerts into cases so that an incident is reviewed once."""
    return review.merge_into_cases(Dataset(spark, data_dir).table("stored_alerts"))


ALERT_CASES_SQL = """
    WITH alerts AS (
        SELECT *, window_start > INTERVAL 600 SECOND
            + lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start) AS opens
        FROM stored_alerts WHERE user_id IS NOT NULL AND window_start IS NOT NULL),
    numbered AS (
        SELECT *,
            count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY window_start) AS number
        FROM alerts)
    SELECT user_id, min(window_start) AS case_start,
        max(window_start) + INTERVAL 600 SECOND AS case_end,
        count(DISTINCT window_start) AS window_count, count(*) AS row_count,
        min(alert_id) AS first_alert_id, max(max_amount) AS max_amount,
        max(if(high_value_flag = 1, 2, 0) + if(location_change_flag = 1, 2, 0)
            + if(high_frequency_flag = 1, 1, 0)) AS peak_score
    FROM numbered GROUP BY user_id, number"""


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per user per hour and count the alerts each suppresses."""
    return select_notifications(Dataset(spark, data_dir).table("stored_alerts"))


ALERT_COOLDOWN_SQL = """
    WITH RECURSIVE notified AS (
        SELECT user_id, min(created_at) AS since FROM stored_alerts GROUP BY user_id
        UNION ALL
        SELECT user_id, min(created_at) FROM notified JOIN stored_alerts USING (user_id)
        WHERE created_at >= since + INTERVAL 1 HOUR GROUP BY user_id)
    SELECT min(alert_id) FILTER (a.created_at = since) AS alert_id, user_id, since AS created_at,
        count(*) - 1 AS silenced_count
    FROM notified JOIN stored_alerts a USING (user_id)
    WHERE a.created_at >= since AND a.created_at < since + INTERVAL 1 HOUR
    GROUP BY user_id, since"""


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users per day by total alert score."""
    return review.rank_daily_suspects(find_alerts(Dataset(spark, data_dir).archive()))


DAILY_REVIEW_QUEUE_SQL = f"""
    SELECT alert_date, row_number() OVER (
            PARTITION BY alert_date ORDER BY total_score DESC, max_amount DESC, user_id
        )::INT AS queue_rank, * EXCLUDE (alert_date)
    FROM (
        SELECT window_start::DATE AS alert_date, user_id, sum(fraud_score)::BIGINT AS total_score,
            count(*) AS alert_count, max(max_amount) AS max_amount
        FROM {sql.ARCHIVE_WINDOWS} WHERE fraud_score >= 2 AND user_id IS NOT NULL GROUP BY ALL)
    QUALIFY queue_rank <= 20"""


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of windows, stratified by score, to audit the rules."""
    return review.sample_by_score(score_windows(Dataset(spark, data_dir).archive()))


REVIEW_SAMPLE_SQL = f"""
    SELECT user_id, window_start, fraud_score, txn_count, max_amount,
        count(*) OVER (PARTITION BY fraud_score) AS stratum_size,
        stratum_size / least(stratum_size, 50) AS sample_weight
    FROM {sql.ARCHIVE_WINDOWS} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fraud_score
        ORDER BY md5(user_id || ':' || epoch(window_start)::BIGINT), user_id, window_start) <= 50"""


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's alert rate, lift over the average and confirmed fraud count."""
    dataset = Dataset(spark, data_dir)
    return review.rate_merchants(
        dataset.archive(tokens=True), dataset.table("fraud_labels")
    )


MERCHANT_ALERT_RATES_SQL = f"""
    WITH scored AS {_SCORED_ROWS}
    SELECT merchant, count(*) AS txn_count, count(DISTINCT user_id) AS user_count,
        count(*) FILTER (alerted) AS alerted_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
        alerted_count / txn_count AS alert_rate,
        alert_rate / (SELECT nullif(avg(alerted::INT), 0) FROM scored) AS alert_lift
    FROM scored LEFT JOIN fraud_labels USING (transaction_id)
    WHERE merchant IS NOT NULL GROUP BY merchant"""


def alert_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert rates by country, merchant category and currency, with all subtotals."""
    return review.cube_alert_rates(Dataset(spark, data_dir).archive(tokens=True))


ALERT_RATE_CUBE_SQL = f"""
    SELECT grouping(country, merchant_category, currency)::INT AS rolled_up,
        country, merchant_category, currency, count(*) AS txn_count,
        count(*) FILTER (alerted) AS alerted_count,
        count(DISTINCT user_id) FILTER (alerted) AS alerted_users,
        alerted_count / txn_count AS alert_rate
    FROM {_SCORED_ROWS} GROUP BY CUBE (country, merchant_category, currency) HAVING txn_count > 0"""


def hourly_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts per hour and rule, flagging spikes against the previous 24 hours."""
    return review.count_alerts_by_hour(Dataset(spark, data_dir).table("stored_alerts"))


HOURLY_ALERT_TREND_SQL = """
    WITH alerts AS (
        SELECT date_trunc('hour', window_start) AS hour, bool_or(high_value_flag = 1) AS by_value,
            bool_or(location_change_flag = 1) AS by_place,
            bool_or(high_frequency_flag = 1) AS by_rate
        FROM stored_alerts WHERE window_start IS NOT NULL GROUP BY user_id, window_start),
    hours AS (
        SELECT day + to_hours(unnest(range(24))) AS hour_start
        FROM (SELECT DISTINCT hour::DATE AS day FROM alerts))
    SELECT hour_start, count(*) FILTER (hour = hour_start) AS alert_count,
        count(*) FILTER (hour = hour_start AND by_value) AS high_value_count,
        count(*) FILTER (hour = hour_start AND by_place) AS location_change_count,
        count(*) FILTER (hour = hour_start AND by_rate) AS high_frequency_count,
        count(*) FILTER (hour < hour_start) AS prior_count,
        prior_count > 0 AND 8 * alert_count > prior_count AS is_spike
    FROM hours LEFT JOIN alerts ON hour BETWEEN hour_start - INTERVAL 24 HOUR AND hour_start
    GROUP BY hour_start"""
