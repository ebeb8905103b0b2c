"""Helpers for building test data."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.messages import with_event_time
from txnrisk.schemas import MESSAGE_SCHEMA, to_ddl
from txnrisk.sources.captures import Capture
from txnrisk.sources.dataset import TABLE_SCHEMAS
from txnrisk.storage.files import Location

NAN = float("nan")
INF = float("inf")
BASE_TIME = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[Mapping], schema: Mapping[str, str]) -> pa.Table:
    """Build an Arrow table with the given schema. Missing fields are null."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_payment(user, seconds: float, amount=10.0, country="US", **other) -> dict:
    """Build a row for the ``card_transactions`` archive table."""
    event_time = timestamp_at(seconds)
    fields = {
        "user_id": user,
        "amount": amount,
        "country": country,
        "received_at": event_time,
    }
    return {**fields, "timestamp_text": event_time.isoformat(), **other}


def archive(spark: SparkSession, payments: Iterable[Mapping]) -> DataFrame:
    return with_event_time(make_df(spark, payments, TABLE_SCHEMAS["card_transactions"]))


def make_transaction_payload(
    user, seconds: float, amount=10.0, country="US", **other
) -> dict:
    """Build a transaction message payload."""
    fields = {"user_id": user, "amount": amount, "country": country}
    return {**fields, "timestamp": timestamp_at(seconds).isoformat(), **other}


def make_alert_payload(**overrides) -> dict:
    """Build a valid alert message payload. Override a field with ``...`` to omit it."""
    defaults = {
        "user_id": "ann",
        "window_start": "2025-03-01T00:00:00.000Z",
        "window_end": "2025-03-01T00:10:00.000Z",
        "txn_count": 1,
        "distinct_countries": 1,
        "max_amount": 4000.0,
        "high_value_flag": 1,
        "location_change_flag": 0,
        "high_frequency_flag": 0,
        "fraud_score": 2,
        "fraud_probability": 0.4,
    }
    return {
        key: value
        for key, value in {**defaults, **overrides}.items()
        if value is not ...
    }


def encode_payload(payload: Mapping | str | bytes | None) -> bytes | None:
    if isinstance(payload, Mapping):
        payload = json.dumps(payload, ensure_ascii=False)
    return payload.encode() if isinstance(payload, str) else payload


def make_topic_df(spark: SparkSession, *batches: Iterable) -> DataFrame:
    return make_df(spark, messages(*batches), MESSAGE_SCHEMA)


def capture(path: Location, *batches: Iterable) -> Capture:
    """Write the batches' ``messages`` to a Parquet file and return it as a ``Capture``."""
    pq.write_table(make_arrow_table(messages(*batches), MESSAGE_SCHEMA), str(path))
    return Capture(path)


def messages(*batches: Iterable) -> list[dict]:
    """Build message rows from one list of payloads per batch.

    Offsets start at 0, and append times start one day after ``BASE_TIME``.
    """
    batch_payloads = [
        (i, payload) for i, batch in enumerate(batches) for payload in batch
    ]
    return [
        {
            "topic": "test",
            "msg_partition": 0,
            "msg_offset": offset,
            "appended_at": timestamp_at(86400 + offset),
            "batch_no": batch_no,
            "msg_value": encode_payload(payload),
        }
        for offset, (batch_no, payload) in enumerate(batch_payloads)
    ]
