"""Stateful streaming jobs on the transaction topic."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.scoring import SCORED_FIELDS
from txnrisk.operators.tuning import rescore_with_late_rows
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset
from txnrisk.storage.workspace import get_work_folder
from txnrisk.streaming.context import Archiver, UserProfiles, WatchlistHits
from txnrisk.streaming.novelty import (
    BoundedDeduplicator,
    Deduplicator,
    NewCountryDetector,
)
from txnrisk.streaming.sequences import CardTestingDetector, CountryChangeDetector
from txnrisk.streaming.windows import (
    AlertUpdateJob,
    ExcludedTransactionJob,
    FinalAlertJob,
    is_future,
)

_TOPIC = "transaction_messages"

# Messages that have an event time, with their watermark exclusion reason (null if on time).
_UNDER_WATERMARK = f"""(
    WITH arrivals AS (
        SELECT *, event_time > appended_at + INTERVAL 15 MINUTE AS is_future
        FROM {sql.with_window_start(sql.DECODED)}),
    marks AS (
        SELECT batch_no, max(max(event_time) FILTER (NOT is_future)) OVER (
            ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
        ) - INTERVAL 15 MINUTE AS watermark
        FROM arrivals GROUP BY batch_no)
    SELECT *, CASE WHEN is_future THEN 'future'
        WHEN window_start + INTERVAL 600 SECOND <= watermark THEN 'late' END AS reason
    FROM arrivals JOIN marks USING (batch_no))"""
_IN_TIME = f"(SELECT * FROM {_UNDER_WATERMARK} WHERE reason IS NULL)"
_ARRIVAL_ORDER = "ORDER BY batch_no, appended_at, msg_partition, msg_offset"


def stream_final_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate windows across micro-batches and emit each alert once, when its window closes."""
    job = FinalAlertJob(get_work_folder(spark, "final-alerts"))
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


STREAM_FINAL_ALERTS_SQL = f"""
    WITH kept AS {_IN_TIME}
    SELECT * FROM {sql.scored_windows("kept")}
    WHERE fraud_score >= 2
        AND window_end <= (SELECT max(event_time) - INTERVAL 15 MINUTE FROM kept)"""


def stream_alert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a window reaches the threshold and update it as more rows arrive."""
    job = AlertUpdateJob(get_work_folder(spark, "alert-updates"))
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


STREAM_ALERT_UPDATES_SQL = f"""
    WITH kept AS {_IN_TIME},
    so_far AS (
        SELECT g.*, k.amount, k.country
        FROM (SELECT DISTINCT user_id, window_start, batch_no FROM kept) g
        JOIN kept k ON k.user_id IS NOT DISTINCT FROM g.user_id AND k.window_start = g.window_start
            AND k.batch_no <= g.batch_no)
    SELECT * EXCLUDE (batch_no), min(batch_no) OVER alert AS first_batch_no,
        batch_no AS last_batch_no, count(*) OVER alert AS emissions
    FROM {sql.scored_windows("so_far", "batch_no,")} WHERE fraud_score >= 2
    WINDOW alert AS (PARTITION BY user_id, window_start)
    QUALIFY batch_no = max(batch_no) OVER alert"""


def stream_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the late and future-dated messages the stream excludes so they can be rescored."""
    job = ExcludedTransactionJob(get_work_folder(spark, "excluded"))
    excluded_df = job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()
    return excluded_df.drop("topic", "appended_at", "msg_key", "msg_value")


STREAM_LATE_TRANSACTIONS_SQL = f"""
    SELECT msg_partition, msg_offset, batch_no, event_id, user_id, amount, event_time,
        window_start + INTERVAL 600 SECOND AS window_end, reason
    FROM {_UNDER_WATERMARK} WHERE reason IS NOT NULL"""


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore windows with the rows the watermark dropped to find missed or understated alerts."""
    dataset = Dataset(spark, data_dir)
    job = ExcludedTransactionJob(get_work_folder(spark, "corrections")).run(
        dataset.capture(_TOPIC)
    )
    non_future_df = decode_transactions(dataset.spread(_TOPIC), SCORED_FIELDS).filter(
        ~is_future()
    )
    return rescore_with_late_rows(non_future_df, job.result().filter("reason = 'late'"))


LATE_ALERT_CORRECTIONS_SQL = f"""
    WITH plausible AS (SELECT * FROM {_UNDER_WATERMARK} WHERE NOT is_future),
    kept AS (SELECT * FROM plausible WHERE reason IS NULL)
    SELECT w.*, w.txn_count - coalesce(k.txn_count, 0) AS late_count,
        coalesce(k.fraud_score, 0) AS on_time_score,
        if(on_time_score < 2, 'missed', 'understated') AS verdict
    FROM {sql.scored_windows("plausible")} w LEFT JOIN {sql.scored_windows("kept")} k
        ON k.user_id IS NOT DISTINCT FROM w.user_id AND k.window_start = w.window_start
    WHERE w.fraud_score >= 2 AND w.fraud_score > on_time_score"""


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first arrival, so that duplicates do not inflate scores."""
    job = Deduplicator(get_work_folder(spark, "dedup"))
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


STREAM_DEDUP_TRANSACTIONS_SQL = f"""
    SELECT msg_partition, msg_offset, batch_no, {sql.TRANSACTION_FIELDS}, event_time
    FROM {sql.DECODED} WHERE event_time IS NOT NULL
    QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id {_ARRIVAL_ORDER}) = 1"""


def stream_bounded_dedup(
    spark: SparkSession, data_dir: str, horizon_seconds: int = 900
) -> DataFrame:
    """Deduplicate events only within ``horizon_seconds`` to keep streaming state bounded."""
    job = BoundedDeduplicator(get_work_folder(spark, "bounded-dedup"), horizon_seconds)
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


def stream_new_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a known user's first transaction from each country not in their history."""
    dataset = Dataset(spark, data_dir)
    job = NewCountryDetector(
        get_work_folder(spark, "new-countries"), dataset.table("card_transactions")
    )
    return job.run(dataset.capture(_TOPIC)).result()


STREAM_NEW_COUNTRIES_SQL = f"""
    SELECT user_id, country, msg_partition, msg_offset, amount, event_time,
        len(history) AS known_countries
    FROM {sql.DECODED} JOIN (
        SELECT user_id, list(DISTINCT country) AS history FROM card_transactions
        WHERE country IS NOT NULL GROUP BY ALL) USING (user_id)
    WHERE NOT list_contains(history, country)
    QUALIFY row_number() OVER (PARTITION BY user_id, country {_ARRIVAL_ORDER}) = 1"""


def stream_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid country changes in the stream, keeping each user's last location in state."""
    job = CountryChangeDetector(get_work_folder(spark, "country-changes"))
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


STREAM_COUNTRY_CHANGES_SQL = f"""
    WITH compared AS (
        SELECT *, row_number() OVER arrival AS place FROM {sql.DECODED}
        WHERE user_id IS NOT NULL AND country IS NOT NULL
            AND event_time <= appended_at + INTERVAL 15 MINUTE
        WINDOW arrival AS (
            PARTITION BY user_id ORDER BY batch_no, event_time, msg_partition, msg_offset)
        QUALIFY event_time = max(event_time) OVER arrival)
    SELECT msg_partition, msg_offset, user_id, event_time, country,
        lag(event_time) OVER trail AS previous_time, lag(country) OVER trail AS previous_country
    FROM compared WINDOW trail AS (PARTITION BY user_id ORDER BY place)
    QUALIFY country <> previous_country AND event_time <= previous_time + INTERVAL 300 SECOND"""


def stream_probe_then_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: small transactions followed within ten minutes by a high-value one."""
    job = CardTestingDetector(get_work_folder(spark, "card-testing"))
    return job.run(Dataset(spark, data_dir).capture(_TOPIC)).result()


STREAM_PROBE_THEN_SPEND_SQL = f"""
    WITH payments AS (SELECT * FROM {sql.DECODED} WHERE isfinite(amount))
    SELECT s.msg_partition, s.msg_offset, s.user_id, s.amount, s.event_time,
        count(*) AS probe_count, min(p.event_time) AS first_probe_time
    FROM payments s JOIN payments p ON p.user_id = s.user_id AND p.event_time < s.event_time
        AND p.event_time >= s.event_time - INTERVAL 600 SECOND
    WHERE s.amount > 3000 AND p.amount > 0 AND p.amount < 10 GROUP BY ALL"""


def stream_watchlist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming transactions from users who have triggered all three rules in one alert."""
    dataset = Dataset(spark, data_dir)
    job = WatchlistHits(
        get_work_folder(spark, "watchlist"), dataset.table("stored_alerts")
    )
    return job.run(dataset.capture(_TOPIC)).result()


STREAM_WATCHLIST_HITS_SQL = f"""
    SELECT msg_partition, msg_offset, user_id, transaction_id, amount, country, event_time,
        severe_windows, last_severe_start
    FROM {sql.DECODED} JOIN (
        SELECT user_id, count(DISTINCT window_start) AS severe_windows,
            max(window_start) AS last_severe_start
        FROM stored_alerts
        WHERE high_value_flag = 1 AND location_change_flag = 1 AND high_frequency_flag = 1
            AND window_start IS NOT NULL
        GROUP BY ALL) USING (user_id)"""


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-user activity profiles, seeded from the archive, as context for alerts."""
    dataset = Dataset(spark, data_dir)
    job = UserProfiles(get_work_folder(spark, "profiles"), dataset.archive())
    return job.run(dataset.capture(_TOPIC)).result()


STREAM_USER_PROFILES_SQL = f"""
    SELECT user_id, count(*) AS txn_count, count(*) FILTER (amount > 3000) AS high_value_count,
        avg(amount) FILTER (isfinite(amount) AND amount > 0) AS mean_amount,
        count(DISTINCT country) AS distinct_countries,
        min(event_time) AS first_time, max(event_time) AS last_time,
        last(country ORDER BY event_time, country) FILTER (country IS NOT NULL) AS last_country
    FROM (SELECT * FROM {sql.ARCHIVE} UNION ALL BY NAME SELECT * FROM {sql.DECODED})
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id"""


def merge_topic_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the archive, keeping the latest version of each event."""
    dataset = Dataset(spark, data_dir)
    job = Archiver(get_work_folder(spark, "archive"), dataset.archive())
    return job.run(dataset.capture(_TOPIC)).result()


MERGE_TOPIC_INTO_ARCHIVE_SQL = f"""
    SELECT * FROM (
        SELECT {sql.TRANSACTION_FIELDS}, received_at, event_time FROM {sql.ARCHIVE}
        UNION ALL SELECT {sql.TRANSACTION_FIELDS}, appended_at, event_time FROM {sql.DECODED})
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, transaction_id DESC, user_id DESC, amount DESC, currency DESC,
            merchant DESC, country DESC, timestamp_text DESC, merchant_category DESC) = 1"""
