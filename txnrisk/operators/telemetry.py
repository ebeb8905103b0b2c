"""Operational metrics derived from service logs and counters.

A container's lines are ordered by line number, since timestamps may be unparseable or wrong.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import any_of, all_not_null, flag, is_finite, sum_if
from txnrisk.functions.times import MINUTE, floor_time, parse_log_time, seconds_between
from txnrisk.operators.messages import with_parsed_json
from txnrisk.operators.skew import (
    ROW_SALT,
    MergeableAggregate,
    max_of,
    min_of,
    row_salt,
    with_window_aggregates,
    sum_of,
    with_previous,
)
from txnrisk.schemas import MESSAGE_ID_COLUMNS
from txnrisk.storage.workspace import Snapshot

# Maps each event table column to its source JSON key and that key's type.
LOG_FIELDS = {
    "logged_at": ("asctime", "string"),
    "log_level": ("levelname", "string"),
    "event_name": ("message", "string"),
    "batch_id": ("batch_id", "bigint"),
    "fraud_records": ("fraud_records", "bigint"),
    "duration_sec": ("duration_sec", "double"),
    "topic": ("topic", "string"),
    "msg_partition": ("partition", "int"),
    "msg_offset": ("offset", "bigint"),
    "user_id": ("user_id", "string"),
    "sent_count": ("count", "bigint"),
}

# The events that the services log while connecting.
_BROKER_EVENTS = (
    "kafka_not_available_retrying",
    "kafka_connected",
    "kafka_consumer_connected",
)
_DATABASE_EVENTS = ("db_not_available_retrying", "db_connected")
_RETRY_SUFFIX = "_retrying"

_LINE_KEY = ("container", "line_no")


def parse_log_lines(
    lines: DataFrame, columns: Sequence[str] = tuple(LOG_FIELDS)
) -> DataFrame:
    """Add ``is_json`` and the event ``columns`` to each line. Missing or invalid values are null."""

    def parse_field(name: str) -> Column:
        path = f"json.{LOG_FIELDS[name][0]}"
        if name == "logged_at":
            return parse_log_time(col(path))
        return when(is_finite(path), col(path)) if name == "duration_sec" else col(path)

    parsed = with_parsed_json(
        lines, col("log_line"), dict(LOG_FIELDS[name] for name in columns)
    )
    event_columns = {name: when(col("is_json"), parse_field(name)) for name in columns}
    return parsed.withColumns(event_columns).drop("json")


def build_event_table(lines: DataFrame) -> DataFrame:
    """Parse all event columns and deduplicate the lines. Non-JSON lines keep their ``raw_line``."""
    raw_line = when(~col("is_json"), col("log_line")).alias("raw_line")
    events = parse_log_lines(lines).select(
        *_LINE_KEY, "service", "is_json", *LOG_FIELDS, raw_line
    )
    return events.distinct()


def _is_event(*event_names: str) -> Column:
    return col("event_name").isin(*event_names)


def _extract_events(
    lines: DataFrame, event_names: Sequence[str], *columns: str
) -> Snapshot:
    """Extract and deduplicate the named events, skipping parsing for lines that cannot match."""
    might_match = any_of(
        col("log_line").contains(text) for text in [*event_names, "\\u"]
    )
    parsed = parse_log_lines(lines.filter(might_match), ["event_name", *columns])
    events = parsed.filter(_is_event(*event_names)).select(
        *_LINE_KEY, "event_name", *columns
    )
    return Snapshot(events.distinct(), "container")


def _with_preceding_aggregates(
    events: Snapshot, **aggs: MergeableAggregate
) -> DataFrame:
    """Add aggregates over the preceding lines of the same container."""
    return with_window_aggregates(
        events.rows,
        ["container"],
        ["line_no"],
        before=aggs,
        at_most=events.most_per_key,
    )


def rebuild_batches(lines: DataFrame) -> DataFrame:
    """Reconstruct the outcome of each detector batch. A non-increasing batch ID marks a restart."""
    event_names = [
        "batch_received",
        "fraud_detected",
        "batch_completed",
        "batch_processing_failed",
    ]
    with _extract_events(
        lines, event_names, "batch_id", "fraud_records", "duration_sec"
    ) as events:
        batches = Snapshot(_summarise_batch_outcomes(events), "container")
    restart_flag = col("restart")
    return _with_preceding_aggregates(batches, restarts=sum_of(restart_flag)).select(
        *_LINE_KEY,
        (col("restarts") + restart_flag + 1).alias("run_no"),
        "batch_id",
        "status",
        "alert_count",
        "duration_sec",
    )


def _summarise_batch_outcomes(events: Snapshot) -> DataFrame:
    """Return one row per batch start, aggregating the events with its ID until the next start."""
    batch_id = col("batch_id")
    line_no = col("line_no")
    open_batch_id = col("opened.batch_id")
    is_batch_start = _is_event("batch_received") & all_not_null("batch_id")
    status = (
        when(bool_or(_is_event("batch_processing_failed")), "failed")
        .when(bool_or(_is_event("batch_completed")), "completed")
        .otherwise("unfinished")
    )

    def first_value(event_name: str, column: str) -> Column:
        return min_by(column, when(_is_event(event_name), line_no))

    return (
        _with_preceding_aggregates(
            events, opened=max_of(when(is_batch_start, struct(line_no, batch_id)))
        )
        .filter(is_batch_start | (batch_id == open_batch_id))
        .withColumn(
            "opening_line",
            when(is_batch_start, line_no).otherwise(col("opened.line_no")),
        )
        .groupBy("container", "opening_line", batch_id)
        .agg(
            F.max(flag(is_batch_start & (batch_id <= open_batch_id))).alias("restart"),
            status.alias("status"),
            first_value("fraud_detected", "fraud_records").alias("alert_count"),
            first_value("batch_completed", "duration_sec").alias("duration_sec"),
        )
        .withColumnRenamed("opening_line", "line_no")
    )


def summarise_loader_runs(lines: DataFrame) -> DataFrame:
    """Count messages received, reread after a restart, saved and failed for each loader run.

    A run's reread count is its number of receive events with a topic, partition and offset, minus
    those for messages first received in that run.
    """
    count_columns = {
        "message_received": "received_count",
        "fraud_alert_saved": "saved_count",
        "db_insert_failed": "failed_count",
    }
    message_keys = ["topic", *MESSAGE_ID_COLUMNS]
    run_keys = ["container", "start_line_no"]
    start_line_no = when(_is_event("consumer_started"), col("line_no"))
    message_id = when(
        _is_event("message_received") & all_not_null(*message_keys),
        struct(*message_keys),
    )
    with _extract_events(
        lines, ["consumer_started", *count_columns], "logged_at", *message_keys
    ) as events:
        event_counts = Snapshot(
            _with_preceding_aggregates(events, last_start=max_of(start_line_no))
            .withColumn("start_line_no", coalesce(start_line_no, col("last_start")))
            .filter(all_not_null("start_line_no"))
            .groupBy(*run_keys, "event_name", message_id.alias("message"))
            .agg(count("*").alias("lines"), F.min("logged_at").alias("logged_at"))
        ).rows

    runs = event_counts.groupBy(*run_keys).agg(
        F.min(when(_is_event("consumer_started"), col("logged_at"))).alias(
            "started_at"
        ),
        sum_if(all_not_null("message"), "lines").alias("identified"),
        *[
            sum_if(_is_event(event), "lines").alias(name)
            for event, name in count_columns.items()
        ],
    )
    first_reads = (
        event_counts.filter(all_not_null("message"))
        .groupBy("container", "message")
        .agg(
            F.min("start_line_no").alias("start_line_no"),
            min_by("lines", "start_line_no").alias("lines"),
        )
        .groupBy(*run_keys)
        .agg(F.sum("lines").alias("first_reads"))
    )
    reread_count = (col("identified") - zeroifnull("first_reads")).alias("reread_count")
    return runs.join(first_reads, run_keys, "left").select(
        *run_keys,
        "started_at",
        "received_count",
        reread_count,
        "saved_count",
        "failed_count",
    )


def find_outages(lines: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive failed broker or database connection attempts."""
    events = _extract_events(lines, [*_BROKER_EVENTS, *_DATABASE_EVENTS], "logged_at")
    dependency = when(_is_event(*_BROKER_EVENTS), "broker").otherwise("database")
    attempts = events.rows.withColumn("dependency", dependency)
    connection_keys = ["container", "dependency"]
    is_failure = col("event_name").endswith(_RETRY_SUFFIX)
    next_success = {
        "success": min_of(when(~is_failure, struct("line_no", "logged_at")))
    }
    outages = (
        with_window_aggregates(
            attempts,
            connection_keys,
            ["line_no"],
            after=next_success,
            at_most=events.most_per_key,
        )
        .filter(is_failure)
        .groupBy(*connection_keys, "success")
        .agg(
            F.min("line_no").alias("first_line_no"),
            min_by("logged_at", "line_no").alias("started_at"),
            count("*").alias("retry_count"),
        )
    )
    recovered_at = col("success.logged_at")
    recovery_columns = {
        "recovered": all_not_null("success"),
        "recovered_at": recovered_at,
        "outage_seconds": seconds_between(col("started_at"), recovered_at),
    }
    return outages.withColumns(recovery_columns).drop("success")


def compute_counter_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and rate of each cumulative counter for every minute.

    A decrease is treated as a counter reset to zero. Duplicate samples do not count as a step.
    """
    series_keys = ["container", "metric"]
    reading = col("reading")
    scraped_at = col("scraped_at")
    valid_samples = samples.filter(is_finite("reading") & (reading >= 0))
    salted_samples = valid_samples.select(
        *series_keys, scraped_at, reading, row_salt(valid_samples)
    )
    previous_time = col("previous.scraped_at")
    is_reset = reading < col("previous.reading")
    increase = F.sum(
        when(is_reset, reading).otherwise(reading - col("previous.reading"))
    )
    return (
        with_previous(salted_samples, series_keys, ["scraped_at", "reading", ROW_SALT])
        .filter(previous_time < scraped_at)
        .groupBy(*series_keys, floor_time(scraped_at, MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("step_count"),
            increase.alias("increase"),
            count_if(is_reset).alias("reset_count"),
            try_divide(
                increase, seconds_between(F.min(previous_time), F.max(scraped_at))
            ).alias("per_second"),
            F.max(seconds_between(previous_time, scraped_at)).alias(
                "longest_step_seconds"
            ),
        )
    )
