"""Health and latency reports for the transaction and alert topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.operators import lateness, traffic
from txnrisk.operators.messages import decode_transactions
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset
from txnrisk.streaming.windows import is_future


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction arrival lag per day to help tune the watermark delay."""
    messages_df = Dataset(spark, data_dir).spread("transaction_messages")
    return lateness.measure_lateness(decode_transactions(messages_df, fields=[]))


ARRIVAL_LATENESS_SQL = f"""
    SELECT arrival_date, message_count, early_count, beyond_delay_count,
        lags[ceil(0.5 * message_count)::BIGINT] AS median_lag,
        lags[ceil(0.95 * message_count)::BIGINT] AS p95_lag,
        lags[ceil(0.99 * message_count)::BIGINT] AS p99_lag, lags[-1] AS max_lag
    FROM (
        SELECT appended_at::DATE AS arrival_date, count(*) AS message_count,
            count(*) FILTER (lag < 0) AS early_count,
            count(*) FILTER (lag > 900) AS beyond_delay_count,
            list(lag ORDER BY lag) AS lags
        FROM (SELECT *, (epoch_us(appended_at) - epoch_us(event_time)) / 1e6 AS lag
            FROM {sql.DECODED})
        WHERE lag IS NOT NULL GROUP BY ALL)"""


def watermark_delay_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and high-value messages that each candidate watermark delay would drop."""
    messages_df = Dataset(spark, data_dir).spread("transaction_messages")
    return lateness.compare_watermark_delays(
        decode_transactions(messages_df, ["amount"]).filter(~is_future())
    )


WATERMARK_DELAY_OPTIONS_SQL = f"""
    WITH arrivals AS (
        SELECT * FROM {sql.with_window_start(sql.DECODED)}
        WHERE event_time <= appended_at + INTERVAL 15 MINUTE),
    marks AS (
        SELECT batch_no, unnest([0, 300, 900, 3600, 21600, 86400]) AS delay_seconds,
            max(max(event_time)) OVER (
                ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest
        FROM arrivals GROUP BY batch_no)
    SELECT delay_seconds, count(*) FILTER (late) AS late_count,
        count(*) FILTER (late AND amount > 3000) AS late_high_value_count,
        late_count / count(*) AS late_share
    FROM (SELECT *, window_start + to_seconds(600 + delay_seconds) <= newest AS late
        FROM arrivals JOIN marks USING (batch_no))
    GROUP BY delay_seconds"""


def time_to_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from a window's start to its first stored alert, per day."""
    return lateness.measure_time_to_alert(
        Dataset(spark, data_dir).table("stored_alerts")
    )


TIME_TO_ALERT_SQL = """
    SELECT window_start::DATE AS alert_date, count(*) AS alert_count,
        quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.95) AS p95_lag,
        quantile_disc(lag, 0.99) AS p99_lag, max(lag) AS max_lag
    FROM (
        SELECT window_start, (epoch_us(min(created_at)) - epoch_us(window_start)) / 1e6 AS lag
        FROM stored_alerts WHERE window_start IS NOT NULL GROUP BY user_id, window_start)
    GROUP BY alert_date"""


def traffic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between live traffic and the archive to detect when the rules need retuning."""
    dataset = Dataset(spark, data_dir)
    live_df = decode_transactions(
        dataset.spread("transaction_messages"), traffic.DRIFT_FEATURES
    )
    return traffic.measure_drift(dataset.archive(), live_df)


TRAFFIC_DRIFT_SQL = f"""
    WITH observed AS (
        SELECT live, unnest(['country', 'currency', 'merchant_category', 'amount']) AS feature,
            unnest([country, currency, merchant_category, CASE WHEN amount > 3000 THEN 'high'
                WHEN amount > 100 THEN 'medium' WHEN amount <= 100 THEN 'low' END]) AS feature_value
        FROM (SELECT *, false AS live FROM {sql.ARCHIVE}
            UNION ALL BY NAME SELECT *, true AS live FROM {sql.DECODED})
        WHERE event_time IS NOT NULL),
    counts AS (
        SELECT feature, feature_value, count(*) FILTER (NOT live) AS archive_count,
            count(*) FILTER (live) AS live_count
        FROM observed GROUP BY ALL),
    shares AS (
        SELECT *,
            (archive_count + 1) / (sum(archive_count) OVER f + count(*) OVER f) AS archive_share,
            (live_count + 1) / (sum(live_count) OVER f + count(*) OVER f) AS live_share,
            (live_share - archive_share) * ln(live_share / archive_share) AS drift
        FROM counts WINDOW f AS (PARTITION BY feature))
    SELECT *, sum(drift) OVER (PARTITION BY feature) AS feature_drift FROM shares"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed on the transaction topic."""
    return traffic.profile_payloads(
        Dataset(spark, data_dir).spread("transaction_messages")
    )


PAYLOAD_FIELD_PROFILE_SQL = f"""
    WITH objects AS (SELECT appended_at, j FROM {sql.DECODED} WHERE j IS NOT NULL),
    entries AS (
        SELECT appended_at, unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS kind
        FROM objects)
    SELECT field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'number' ELSE lower(kind) END AS json_type,
        count(*) AS message_count, count(*) / (SELECT count(*) FROM objects) AS message_share,
        min(appended_at) AS first_seen, max(appended_at) AS last_seen,
        CASE WHEN field_name = 'amount' THEN json_type IN ('number', 'null')
            ELSE json_type IN ('string', 'null') AND field_name IN ('event_id', 'transaction_id',
                'user_id', 'currency', 'merchant', 'country', 'timestamp', 'merchant_category')
            END AS in_schema
    FROM entries GROUP BY field_name, json_type"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries and load skew for each partition of both topics."""
    dataset = Dataset(spark, data_dir)
    transactions_df, alerts_df = (
        dataset.table(table_name).withColumn("source_table", lit(table_name))
        for table_name in ("transaction_messages", "alert_messages")
    )
    return traffic.audit_offsets(transactions_df.union(alerts_df))


TOPIC_OFFSET_AUDIT_SQL = """
    WITH offsets AS (
        SELECT source_table, msg_partition, msg_offset, count(*) AS deliveries,
            coalesce(msg_offset - 1 - lag(msg_offset) OVER (
                PARTITION BY source_table, msg_partition ORDER BY msg_offset), 0) AS gap
        FROM (SELECT 'transaction_messages' AS source_table, * FROM transaction_messages
            UNION ALL BY NAME SELECT 'alert_messages' AS source_table, * FROM alert_messages)
        GROUP BY source_table, msg_partition, msg_offset)
    SELECT source_table, msg_partition, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) AS message_count,
        sum(deliveries - 1)::BIGINT AS redelivered, count(*) FILTER (gap > 0) AS gap_count,
        sum(gap)::BIGINT AS missing_count, max(gap) AS longest_gap,
        count(*) / sum(count(*)) OVER (PARTITION BY source_table) AS load_share
    FROM offsets GROUP BY source_table, msg_partition"""
