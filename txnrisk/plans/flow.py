"""Plans for publishing, detection and the end-to-end pipeline, using file-backed topics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, expr, json_object_keys

from txnrisk.operators.messages import (
    ALERT_TIME_COLUMNS,
    decode_alerts,
    decode_transactions,
    payload_text,
)
from txnrisk.operators.scoring import find_alerts
from txnrisk.plans import shared_sql as sql
from txnrisk.schemas import (
    ALERT_SCHEMA,
    ALERT_TOPIC,
    STORED_ALERT_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_TOPIC,
)
from txnrisk.sources.addresses import get_database_credentials
from txnrisk.sources.alert_tables import AlertTable
from txnrisk.sources.captures import Capture
from txnrisk.sources.database import DatabaseAlertTable
from txnrisk.sources.dataset import Dataset
from txnrisk.sources.synthetic import generate_transactions
from txnrisk.sources.topics import FolderTopic, KafkaTopic, QueueTopic, Topic
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import is_local_master, get_work_folder
from txnrisk.streaming.detection import Detector
from txnrisk.streaming.drills import FailingTopic, LossyTopic, OutageSimulation
from txnrisk.streaming.flow import (
    Publisher,
    ScreeningPipeline,
    read_counters,
    reconcile_counts,
    send_alerts,
    send_transactions,
)
from txnrisk.streaming.job import await_queries
from txnrisk.streaming.loader import Loader

# Spark config keys for the Kafka brokers and JDBC URL used by screen_live_broker_to_database.
REHEARSAL_BROKERS_SETTING = "spark.txnrisk.rehearsal.brokers"
REHEARSAL_DATABASE_SETTING = "spark.txnrisk.rehearsal.jdbcUrl"


def _alert_topic(folder: Location) -> FolderTopic:
    return FolderTopic(folder / ALERT_TOPIC, ALERT_TOPIC)


def _with_message_key(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message_key", col("msg_key").cast("string"))


def synthetic_transactions(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write labelled synthetic transactions for load tests, matching the archive's row count."""
    row_count = Dataset(spark, data_dir).table("card_transactions").count()
    return write_once(
        generate_transactions(spark, row_count, seed),
        get_work_folder(spark, "synthetic"),
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to the transaction topic and return the decoded messages."""
    topic = FolderTopic(get_work_folder(spark, "topic"), TRANSACTION_TOPIC)
    send_transactions(
        Dataset(spark, data_dir).spread("card_transactions"), topic, "archive"
    )
    decoded_df = _with_message_key(decode_transactions(topic.read()))
    return decoded_df.select("topic", "message_key", *TRANSACTION_SCHEMA)


PUBLISH_TRANSACTIONS_SQL = f"""
    SELECT 'transactions' AS topic, NULL::VARCHAR AS message_key, {sql.TRANSACTION_FIELDS}
    FROM card_transactions"""


def publish_archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the archive in one batch, publish its alerts and return their wire format."""
    topic = _alert_topic(get_work_folder(spark, "topic"))
    send_alerts(find_alerts(Dataset(spark, data_dir).archive()), topic, "archive")
    return _with_message_key(decode_alerts(topic.read())).select(
        "message_key",
        array_join(json_object_keys(payload_text()), ",").alias("json_keys"),
        *[col(f"json.{name}").alias(f"{name}_text") for name in ALERT_TIME_COLUMNS],
        *[
            name
            for name in ALERT_SCHEMA
            if name not in ("user_id", *ALERT_TIME_COLUMNS)
        ],
    )


PUBLISH_ARCHIVE_ALERTS_SQL = f"""
    SELECT user_id AS message_key,
        concat_ws(',', if(user_id IS NULL, NULL, 'user_id'),
            'window_start,window_end,txn_count,distinct_countries',
            if(max_amount IS NULL, NULL, 'max_amount'),
            'high_value_flag,location_change_flag,high_frequency_flag,fraud_score,fraud_probability'
        ) AS json_keys,
        strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z') AS window_start_text,
        strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z') AS window_end_text,
        * EXCLUDE (user_id, window_start, window_end)
    FROM {sql.ARCHIVE_WINDOWS} WHERE fraud_score >= 2"""


def detect_and_publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the topic's original micro-batches and decode the published alerts."""
    folder = get_work_folder(spark, "detection")
    topic = _alert_topic(folder)
    Detector(folder, topic).run(
        Dataset(spark, data_dir).capture("transaction_messages")
    )
    return _with_message_key(decode_alerts(topic.read())).select(
        "batch_no", "message_key", *ALERT_SCHEMA
    )


DETECT_AND_PUBLISH_ALERTS_SQL = f"""
    SELECT batch_no, user_id AS message_key, * EXCLUDE (batch_no)
    FROM {sql.BATCH_WINDOWS} WHERE fraud_score >= 2"""


def batch_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and return its audit counts per micro-batch, with running totals."""
    folder = get_work_folder(spark, "batch-audit")
    detector = Detector(folder, _alert_topic(folder))
    detector.run(Dataset(spark, data_dir).capture("transaction_messages"))
    return detector.audit.read().drop(
        "status", "error", "duration_sec", "all_batches_total"
    )


_BATCH_COUNTS = f"""(
    SELECT batch_no, message_count, dropped_count, coalesce(windows, 0) AS window_count,
        coalesce(alerts, 0) AS alert_count
    FROM (SELECT batch_no, count(*) AS message_count, count(*) - count(event_time) AS dropped_count
        FROM {sql.DECODED} GROUP BY ALL)
    LEFT JOIN (SELECT batch_no, count(*) AS windows, count(*) FILTER (fraud_score >= 2) AS alerts
        FROM {sql.BATCH_WINDOWS} GROUP BY ALL) USING (batch_no))"""
BATCH_AUDIT_TOTALS_SQL = f"""
    SELECT *, count(*) OVER so_far AS batches_total,
        (sum(message_count) OVER so_far)::BIGINT AS messages_total,
        (sum(alert_count) OVER so_far)::BIGINT AS alerts_total
    FROM {_BATCH_COUNTS} WINDOW so_far AS (ORDER BY batch_no)"""


def _run_outage_simulation(
    folder: Location, data_dir: str, refused: Collection[int]
) -> tuple[Detector, FolderTopic]:
    topic = FailingTopic(folder / ALERT_TOPIC, ALERT_TOPIC)
    simulation = OutageSimulation(folder, topic, refused)
    return (
        simulation.run(Dataset(folder.spark, data_dir).capture("transaction_messages")),
        topic,
    )


def isolate_failed_batches(
    spark: SparkSession, data_dir: str, refused: Collection[int] = (1, 4)
) -> DataFrame:
    """Simulate an alert topic outage and report published and quarantined counts per batch."""
    detector, topic = _run_outage_simulation(
        get_work_folder(spark, "outage"), data_dir, refused
    )
    report_df = detector.audit.read().select(
        "batch_no", "status", "message_count", col("alert_count").alias("alerts_found")
    )
    for name, sink in (
        ("alerts_published", topic),
        ("quarantined_messages", detector.quarantine),
    ):
        counts_df = sink.read().groupBy("batch_no").agg(count("*").alias(name))
        report_df = report_df.join(counts_df, "batch_no", "left").fillna({name: 0})
    return report_df


ISOLATE_FAILED_BATCHES_SQL = f"""
    SELECT batch_no, if(batch_no IN (1, 4), 'failed', 'ok') AS status, message_count,
        alert_count AS alerts_found, if(status = 'ok', alert_count, 0) AS alerts_published,
        if(status = 'ok', 0, message_count) AS quarantined_messages
    FROM {_BATCH_COUNTS}"""


def replay_failed_batches(
    spark: SparkSession, data_dir: str, refused: Collection[int] = (1, 4)
) -> DataFrame:
    """Simulate an outage and replay the failed batches so every alert is published exactly once."""
    detector, topic = _run_outage_simulation(
        get_work_folder(spark, "recovery"), data_dir, refused
    )
    detector.replay_quarantine()
    return decode_alerts(topic.read()).select("batch_no", *ALERT_SCHEMA)


REPLAY_FAILED_BATCHES_SQL = f"SELECT * FROM {sql.BATCH_WINDOWS} WHERE fraud_score >= 2"


def screen_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on the transaction topic, publish the alerts and load them into a new table."""
    folder = get_work_folder(spark, "screening")
    table = AlertTable(folder / "alerts")
    pipeline = ScreeningPipeline(folder, _alert_topic(folder), table)
    pipeline.run(Dataset(spark, data_dir).capture("transaction_messages"))
    return table.read().select(*STORED_ALERT_SCHEMA)


SCREEN_END_TO_END_SQL = f"""
    SELECT user_id, window_start, window_end, txn_count::INT AS txn_count, max_amount,
        {sql.FLAG_FIELDS}
    FROM {sql.BATCH_WINDOWS}
    WHERE fraud_score >= 2 AND user_id IS NOT NULL AND max_amount IS NOT NULL"""


def screening_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline and return its five monitoring counters."""
    folder = get_work_folder(spark, "counters")
    transaction_topic = QueueTopic(folder / TRANSACTION_TOPIC, TRANSACTION_TOPIC)
    Publisher(folder, transaction_topic).run(
        Dataset(spark, data_dir).capture("transaction_messages")
    )
    ScreeningPipeline(folder, _alert_topic(folder), AlertTable(folder / "alerts")).run(
        transaction_topic
    )
    return read_counters(folder)


SCREENING_COUNTERS_SQL = f"""
    WITH alerts AS (
        SELECT user_id IS NOT NULL AND max_amount IS NOT NULL AS storable
        FROM {sql.BATCH_WINDOWS} WHERE fraud_score >= 2)
    SELECT 'messages_sent_total' AS metric, count(*) AS total FROM transaction_messages
    UNION ALL SELECT 'spark_batches_total', count(DISTINCT batch_no) FROM transaction_messages
    UNION ALL SELECT 'fraud_detected_total', count(*) FROM alerts
    UNION ALL SELECT 'fraud_saved_total', count(*) FROM alerts WHERE storable
    UNION ALL SELECT 'db_errors_total', 0"""


def flow_loss_audit(
    spark: SparkSession,
    data_dir: str,
    lost: str = "batch_no = 3 OR (batch_no = 1 AND msg_partition % 2 = 0)",
    unpublished: Collection[int] = (4,),
    unstored: Collection[int] = (2,),
) -> DataFrame:
    """Inject a fault at every pipeline stage and reconcile the jobs' reported counts per batch.

    The transaction topic silently drops messages matching the ``lost`` predicate. Publishing to
    the alert topic fails for the ``unpublished`` batches, and the table rejects every row in the
    ``unstored`` batches.
    """
    folder = get_work_folder(spark, "loss-audit")
    transaction_topic = LossyTopic(
        folder / TRANSACTION_TOPIC, TRANSACTION_TOPIC, expr(lost)
    )
    alert_topic = FailingTopic(folder / ALERT_TOPIC, ALERT_TOPIC)
    table = AlertTable(
        folder / "alerts", constraints={"drill": ~col("batch_no").isin(*unstored)}
    )
    Publisher(folder, transaction_topic).run(
        Dataset(spark, data_dir).capture("transaction_messages")
    )
    OutageSimulation(folder / "detector", alert_topic, unpublished).run(
        transaction_topic
    )
    Loader(folder / "loader", table, follows_batches=True).run(
        Capture(alert_topic.folder)
    )
    return reconcile_counts(folder)


FLOW_LOSS_AUDIT_SQL = f"""
    WITH sent AS (
        SELECT *, batch_no <> 3 AND (batch_no <> 1 OR msg_partition % 2 <> 0) AS arrives
        FROM {sql.DECODED}),
    alerts AS (
        SELECT batch_no, count(*) AS found,
            count(*) FILTER (user_id IS NULL OR max_amount IS NULL) AS incomplete
        FROM {sql.scored_windows(sql.with_window_start("(SELECT * FROM sent WHERE arrives)"), "batch_no,")}
        WHERE fraud_score >= 2 GROUP BY ALL)
    SELECT batch_no, messages_sent, messages_received,
        messages_sent - messages_received AS messages_lost, coalesce(found, 0) AS alerts_found,
        if(batch_no = 4, 0, alerts_found) AS alerts_received,
        if(batch_no = 4, 0, coalesce(incomplete, 0)) AS alerts_rejected,
        if(batch_no = 2, alerts_received - alerts_rejected, 0) AS db_errors,
        alerts_received - alerts_rejected - db_errors AS alerts_saved,
        row_number() OVER (ORDER BY batch_no) AS batches_total
    FROM (SELECT batch_no, count(*) AS messages_sent, count(*) FILTER (arrives) AS messages_received
        FROM sent GROUP BY ALL)
    LEFT JOIN alerts USING (batch_no)"""


def _open_rehearsal_topic(
    folder: Location, name: str, starting_offsets: str, fallback_cls: type
) -> Topic:
    brokers = folder.spark.conf.get(REHEARSAL_BROKERS_SETTING, None)
    if brokers:
        return KafkaTopic(
            folder.spark, brokers, f"{folder.name}-{name}", starting_offsets
        )
    return fallback_cls(folder / name, name)


def _open_rehearsal_table(folder: Location) -> DatabaseAlertTable | AlertTable:
    jdbc_url = folder.spark.conf.get(REHEARSAL_DATABASE_SETTING, None)
    if jdbc_url:
        table_name = folder.name.replace("-", "_")
        return DatabaseAlertTable(
            folder.spark, jdbc_url, table_name, get_database_credentials()
        )
    if is_local_master(folder.spark) and folder.local_path():
        return DatabaseAlertTable.embedded(folder / "database")
    return AlertTable(folder / "alerts")


def screen_live_broker_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the deployment by streaming alerts into a database on a processing-time trigger.

    The detector and loader start first, reading transactions from the latest offset. A third job
    then publishes the captured messages batch by batch, and all jobs stop once the table has caught
    up. ``python -m txnrisk screen --every`` runs the same pipeline indefinitely.

    The run creates its own topics and table on the broker and database set in the Spark config.
    If these are unset, it falls back to file-backed topics and an embedded Derby database, or to
    a Parquet table on a cluster, where executors cannot reach embedded Derby.
    """
    folder = get_work_folder(spark, "rehearsal")
    transaction_topic = _open_rehearsal_topic(
        folder, TRANSACTION_TOPIC, "latest", QueueTopic
    )
    table = _open_rehearsal_table(folder)
    pipeline = ScreeningPipeline(
        folder,
        _open_rehearsal_topic(folder, ALERT_TOPIC, "earliest", FolderTopic),
        table,
    )
    source = (
        transaction_topic
        if isinstance(transaction_topic, QueueTopic)
        else transaction_topic.stream()
    )
    captured_messages = Dataset(spark, data_dir).capture("transaction_messages")
    with pipeline.running(source, every="100 milliseconds") as queries:
        await_queries(queries)
        Publisher(folder, transaction_topic).run(captured_messages)
        await_queries(queries)
    return table.read().select(*STORED_ALERT_SCHEMA)
