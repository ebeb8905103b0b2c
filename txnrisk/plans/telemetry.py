"""Reports built from service logs and counter metrics."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import telemetry
from txnrisk.plans import shared_sql as sql
from txnrisk.sources.dataset import Dataset
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import get_work_folder


def parse_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw logs and write a typed event table that retains the text of unparsed lines."""
    events_df = telemetry.build_event_table(
        Dataset(spark, data_dir).spread("service_logs")
    )
    return write_once(events_df, get_work_folder(spark, "events")).drop("raw_line")


def _json_integer_sql(key: str, kind: str) -> str:
    return (
        f"CASE WHEN {sql.json_integer(key)} THEN try_cast(j ->> '{key}' AS {kind}) END"
    )


PARSE_SERVICE_LOGS_SQL = f"""
    SELECT container, line_no, service, j IS NOT NULL AS is_json,
        try_strptime(j ->> 'asctime', '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
        j ->> 'levelname' AS log_level, j ->> 'message' AS event_name,
        {_json_integer_sql("batch_id", "BIGINT")} AS batch_id,
        {_json_integer_sql("fraud_records", "BIGINT")} AS fraud_records,
        if(json_type(j, 'duration_sec') = 'VARCHAR', NULL, {sql.json_double("duration_sec")})
            AS duration_sec,
        j ->> 'topic' AS topic, {_json_integer_sql("partition", "INT")} AS msg_partition,
        {_json_integer_sql("offset", "BIGINT")} AS msg_offset, j ->> 'user_id' AS user_id,
        {_json_integer_sql("count", "BIGINT")} AS sent_count
    FROM (SELECT DISTINCT *, {sql.json_object("log_line")} AS j FROM service_logs)"""


def batch_history_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the status of each detection batch, handling restarts that reuse batch IDs."""
    return telemetry.rebuild_batches(Dataset(spark, data_dir).spread("service_logs"))


BATCH_HISTORY_FROM_LOGS_SQL = f"""
    WITH events AS ({PARSE_SERVICE_LOGS_SQL}),
    openings AS (
        SELECT container, line_no, batch_id, lead(line_no) OVER log AS next_line,
            batch_id <= lag(batch_id) OVER log AS restart
        FROM events WHERE event_name = 'batch_received' AND batch_id IS NOT NULL
        WINDOW log AS (PARTITION BY container ORDER BY line_no)),
    batches AS (
        SELECT *,
            1 + count(*) FILTER (restart) OVER (PARTITION BY container ORDER BY line_no) AS run_no
        FROM openings)
    SELECT b.container, b.line_no, run_no, b.batch_id,
        CASE WHEN bool_or(event_name = 'batch_processing_failed') THEN 'failed'
            WHEN bool_or(event_name = 'batch_completed') THEN 'completed'
            ELSE 'unfinished' END AS status,
        first(fraud_records ORDER BY e.line_no)
            FILTER (event_name = 'fraud_detected') AS alert_count,
        first(duration_sec ORDER BY e.line_no)
            FILTER (event_name = 'batch_completed') AS duration_sec
    FROM batches b LEFT JOIN events e ON e.container = b.container AND e.batch_id = b.batch_id
        AND e.line_no > b.line_no AND (next_line IS NULL OR e.line_no < next_line)
    GROUP BY 1, 2, 3, 4"""


def loader_rereads_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saved messages, failed inserts and rereads after a restart for each loader run."""
    return telemetry.summarise_loader_runs(
        Dataset(spark, data_dir).spread("service_logs")
    )


LOADER_REREADS_FROM_LOGS_SQL = f"""
    WITH in_runs AS (
        SELECT *, max(line_no) FILTER (event_name = 'consumer_started')
            OVER (PARTITION BY container ORDER BY line_no) AS start_line_no
        FROM ({PARSE_SERVICE_LOGS_SQL}) QUALIFY start_line_no IS NOT NULL),
    marked AS (
        SELECT *, topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
            AND start_line_no > min(start_line_no)
                OVER (PARTITION BY container, event_name, topic, msg_partition, msg_offset) AS again
        FROM in_runs)
    SELECT container, start_line_no, min(logged_at) FILTER (line_no = start_line_no) AS started_at,
        count(*) FILTER (event_name = 'message_received') AS received_count,
        count(*) FILTER (event_name = 'message_received' AND again) AS reread_count,
        count(*) FILTER (event_name = 'fraud_alert_saved') AS saved_count,
        count(*) FILTER (event_name = 'db_insert_failed') AS failed_count
    FROM marked GROUP BY container, start_line_no"""


def connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when a service could not connect to the broker or the database."""
    return telemetry.find_outages(Dataset(spark, data_dir).spread("service_logs"))


CONNECTION_OUTAGES_SQL = f"""
    WITH attempts AS (
        SELECT *, if(event_name LIKE 'db%', 'database', 'broker') AS dependency,
            event_name LIKE '%retrying' AS failed
        FROM ({PARSE_SERVICE_LOGS_SQL})
        WHERE event_name IN ('kafka_not_available_retrying', 'kafka_connected',
            'kafka_consumer_connected', 'db_not_available_retrying', 'db_connected')),
    spells AS (
        SELECT *, count(*) FILTER (NOT failed)
            OVER (PARTITION BY container, dependency ORDER BY line_no DESC) AS spell
        FROM attempts)
    SELECT container, dependency, min(line_no) AS first_line_no,
        first(logged_at ORDER BY line_no) AS started_at, count(*) FILTER (failed) AS retry_count,
        bool_or(NOT failed) AS recovered, min(logged_at) FILTER (NOT failed) AS recovered_at,
        (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS outage_seconds
    FROM spells GROUP BY container, dependency, spell HAVING retry_count > 0"""


def counter_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative service counters to per-minute throughput, handling resets on restart."""
    return telemetry.compute_counter_rates(
        Dataset(spark, data_dir).table("metric_samples", tokens=True)
    )


COUNTER_INCREASES_SQL = """
    WITH steps AS (
        SELECT *, reading - lag(reading) OVER series AS change,
            (epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER series)) / 1e6 AS length
        FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading) AND reading >= 0)
        WINDOW series AS (PARTITION BY container, metric ORDER BY scraped_at))
    SELECT container, metric, date_trunc('minute', scraped_at) AS minute_start,
        count(*) AS step_count, sum(if(change < 0, reading, change)) AS increase,
        count(*) FILTER (change < 0) AS reset_count, increase / sum(length) AS per_second,
        max(length) AS longest_step_seconds
    FROM steps WHERE change IS NOT NULL GROUP BY 1, 2, 3"""
