"""Explicit record schemas. Schemas are never inferred from data."""

from collections.abc import Mapping

TRANSACTION_TOPIC = "transactions"
ALERT_TOPIC = "fraud_alerts"

# A message with its topic, partition and offset. batch_no is its micro-batch, if already known.
MESSAGE_SCHEMA = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "appended_at": "timestamp_ntz",
    "batch_no": "int",
    "msg_key": "binary",
    "msg_value": "binary",
}
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")

# The JSON fields of a transaction message, in serialization order.
TRANSACTION_JSON_SCHEMA = {
    "event_id": "string",
    "transaction_id": "string",
    "user_id": "string",
    "amount": "double",
    "currency": "string",
    "merchant": "string",
    "country": "string",
    "timestamp": "string",
    "merchant_category": "string",
}

# The same fields as table columns, with the unparsed timestamp renamed to timestamp_text.
TRANSACTION_SCHEMA = {
    "timestamp_text" if key == "timestamp" else key: dtype
    for key, dtype in TRANSACTION_JSON_SCHEMA.items()
}

# The JSON fields of an alert message, in serialization order.
ALERT_SCHEMA = {
    "user_id": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "txn_count": "bigint",
    "distinct_countries": "bigint",
    "max_amount": "double",
    "high_value_flag": "int",
    "location_change_flag": "int",
    "high_frequency_flag": "int",
    "fraud_score": "int",
    "fraud_probability": "double",
}
FLAG_COLUMNS = ("high_value_flag", "location_change_flag", "high_frequency_flag")
USER_WINDOW_KEY = ("user_id", "window_start")

# The alert fields that are stored in the alert table.
STORED_ALERT_SCHEMA = {
    "user_id": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "txn_count": "int",
    "max_amount": "double",
    "high_value_flag": "int",
    "location_change_flag": "int",
    "high_frequency_flag": "int",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def select_fields(schema: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return the named fields of a schema, in the order given."""
    return {name: schema[name] for name in names}
