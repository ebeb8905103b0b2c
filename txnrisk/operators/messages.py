"""JSON serialization and deserialization of transaction and alert messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import with_column_no_pushdown
from txnrisk.functions.json_objects import (
    matches_schema,
    is_object,
    parse_fields,
    validate_json_double,
)
from txnrisk.functions.times import parse_iso_time
from txnrisk.schemas import (
    ALERT_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_JSON_SCHEMA,
    select_fields,
)

# Wire format for alert timestamps, for example 2025-03-01T00:10:00.000Z.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_JSON_KEY_BY_COLUMN = dict(
    zip(TRANSACTION_SCHEMA, TRANSACTION_JSON_SCHEMA, strict=True)
)

ALERT_TIME_COLUMNS = ("window_start", "window_end")
ALERT_JSON_SCHEMA = {**ALERT_SCHEMA, **dict.fromkeys(ALERT_TIME_COLUMNS, "string")}


def payload_text() -> Column:
    """Return the message value cast to a string."""
    return col("msg_value").cast("string")


def with_parsed_json(
    df: DataFrame, payload: Column, schema: dict[str, str]
) -> DataFrame:
    """Add the parsed ``json`` struct and ``is_json``. The struct is valid only if that is true."""
    parsed = with_column_no_pushdown(df, "json", parse_fields(payload, schema))
    return with_column_no_pushdown(
        parsed, "is_json", is_object(payload, matches_schema(col("json")))
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Parse ``timestamp_text`` into a UTC ``event_time``, which is null if parsing fails."""
    return with_column_no_pushdown(
        transactions, "event_time", parse_iso_time(col("timestamp_text"))
    )


def decode_transactions(
    messages: DataFrame, fields: Sequence[str] = tuple(TRANSACTION_SCHEMA)
) -> DataFrame:
    """Add the transaction fields, ``event_time`` and ``is_json`` to every message.

    Malformed payloads never raise: anything other than a JSON object yields all-null fields, and a
    mistyped amount nulls only the amount. Passing fewer ``fields`` lets the parser skip the rest.
    """
    columns = list(dict.fromkeys([*fields, "timestamp_text"]))
    payload, parsed = payload_text(), col("json")
    values = {name: parsed[_JSON_KEY_BY_COLUMN[name]] for name in columns}
    if "amount" in values:
        values["amount"] = validate_json_double(parsed, payload, "amount")
    schema = select_fields(
        TRANSACTION_JSON_SCHEMA, *[_JSON_KEY_BY_COLUMN[name] for name in columns]
    )
    decoded = with_parsed_json(messages, payload, schema).withColumns(
        {name: when(col("is_json"), value) for name, value in values.items()}
    )
    return with_event_time(decoded.drop("json"))


def transaction_reject_reason() -> Column:
    """Return the reject reason for a decoded message with no event time, or null if it has one."""
    return (
        when(zeroifnull(octet_length("msg_value")) == 0, "empty_payload")
        .when(~col("is_json"), "not_json_object")
        .when(isnull("timestamp_text"), "missing_time")
        .when(isnull("event_time"), "bad_time")
    )


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a JSON message with a null key. Null fields are omitted."""
    record = struct(
        *[col(name).alias(key) for name, key in _JSON_KEY_BY_COLUMN.items()]
    )
    return _encode_messages(transactions, lit(None), record)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Encode each alert as a JSON message keyed by user. Null fields are omitted."""
    return _encode_messages(alerts, col("user_id"), struct(*ALERT_SCHEMA))


def _encode_messages(df: DataFrame, key: Column, record: Column) -> DataFrame:
    options = {"ignoreNullFields": "true", "timestampNTZFormat": _JSON_TIMESTAMP_FORMAT}
    batch_no = col("batch_no") if "batch_no" in df.columns else lit(None)
    return df.select(
        key.cast("binary").alias("msg_key"),
        to_json(record, options).cast("binary").alias("msg_value"),
        batch_no.cast("int").alias("batch_no"),
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add the alert fields to every message, using null for missing or unparseable values.

    ``json`` and ``is_json`` are retained so that callers can validate the original payload.
    """
    payload, parsed = payload_text(), col("json")

    def decode_field(name: str) -> Column:
        if name in ALERT_TIME_COLUMNS:
            return parse_iso_time(parsed[name])
        return (
            validate_json_double(parsed, payload, name)
            if ALERT_SCHEMA[name] == "double"
            else parsed[name]
        )

    return with_parsed_json(messages, payload, ALERT_JSON_SCHEMA).withColumns(
        {name: when(col("is_json"), decode_field(name)) for name in ALERT_SCHEMA}
    )
