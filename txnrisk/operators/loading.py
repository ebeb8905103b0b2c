"""Validate alert messages for the loader and classify each as saved, skipped or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    struct,
    when,
)

from txnrisk.functions.columns import (
    all_of,
    any_of,
    with_column_no_pushdown,
    all_not_null,
)
from txnrisk.functions.json_objects import matches_schema, parse_fields
from txnrisk.operators.messages import (
    ALERT_TIME_COLUMNS,
    decode_alerts,
    payload_text,
    with_parsed_json,
)
from txnrisk.schemas import (
    ALERT_SCHEMA,
    FLAG_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    STORED_ALERT_SCHEMA,
)

OUTCOMES = ("saved", "skipped", "rejected")

_INTEGER_FIELDS = [
    name for name, dtype in ALERT_SCHEMA.items() if dtype in ("int", "bigint")
]
_DOUBLE_FIELDS = [name for name, dtype in ALERT_SCHEMA.items() if dtype == "double"]


def has_any_flag() -> Column:
    """Check if any flag equals 1. Looser than the alert cutoff: the frequency flag alone passes."""
    return any_of(col(name).eqNullSafe(1) for name in FLAG_COLUMNS)


def deduplicate_messages(classified_df: DataFrame) -> DataFrame:
    """Deduplicate classified messages and count the ``deliveries`` of each."""
    arrival_cols = ("appended_at", "batch_no")
    return classified_df.groupBy(
        *[name for name in classified_df.columns if name not in arrival_cols]
    ).agg(
        *[F.min(name).alias(name) for name in arrival_cols],
        count("*").alias("deliveries"),
    )


def judge_alerts(messages: DataFrame, refusal: Column | None = None) -> DataFrame:
    """Add the stored fields, an ``outcome``, and a ``reason`` for messages that are not saved.

    The first matching rule applies:

    - rejected, ``malformed``: not a JSON object, or a numeric field has the wrong type;
    - skipped, ``no_flag``: no flag equals 1;
    - rejected, ``missing_key``: a stored field is missing (an explicit null is stored as null);
    - rejected, ``bad_value``: a timestamp cannot be parsed, or an integer overflows its column;
    - rejected, with the table-specific reason returned by ``refusal``.

    Only rejected messages keep their payload.
    """
    parsed, payload = col("json"), payload_text()
    # Integer overflow and a type mismatch cause the same parse failure. To distinguish them, the
    # few messages that do not match the schema are reparsed as strings and as doubles.
    reparsed = struct(
        parse_fields(payload, dict.fromkeys(_INTEGER_FIELDS, "string")).alias("text"),
        parse_fields(payload, dict.fromkeys(_INTEGER_FIELDS, "double")).alias("number"),
        parse_fields(payload, dict.fromkeys(_DOUBLE_FIELDS, "double")).alias("doubles"),
    )
    has_schema_mismatch = col("is_json") & ~matches_schema(parsed)
    decoded_df = with_column_no_pushdown(
        decode_alerts(messages), "unfit", when(has_schema_mismatch, reparsed)
    )
    reason = (
        when(~col("is_json") | _has_type_mismatch(), "malformed")
        .when(~has_any_flag(), "no_flag")
        .when(_has_missing_key(), "missing_key")
        .when(_has_unstorable_value(), "bad_value")
        .otherwise(refusal)
    )
    is_rejected = col("reason") != "no_flag"
    outcome = (
        when(is_rejected, "rejected")
        .when(all_not_null("reason"), "skipped")
        .otherwise("saved")
    )
    return (
        with_column_no_pushdown(decoded_df, "reason", reason)
        .withColumns(
            {name: when(is_rejected, col(name)) for name in ("msg_key", "msg_value")}
        )
        .select(*MESSAGE_SCHEMA, *stored_fields(), outcome.alias("outcome"), "reason")
    )


def stored_fields() -> list[Column]:
    """Cast alert fields to the alert table's schema, returning null where a cast fails."""
    return [
        col(name).try_cast(dtype).alias(name)
        for name, dtype in STORED_ALERT_SCHEMA.items()
    ]


def _has_type_mismatch() -> Column:
    is_integral = all_of(
        coalesce(col(f"unfit.text.{name}").rlike(r"^-?\d+\z"), lit(True))
        for name in _INTEGER_FIELDS
    )
    is_numeric = matches_schema(col("unfit.number")) & matches_schema(
        col("unfit.doubles")
    )
    has_invalid_double = any_of(_lost(name) for name in _DOUBLE_FIELDS)
    return (isnotnull("unfit") & ~(is_integral & is_numeric)) | has_invalid_double


def _has_missing_key() -> Column:
    # A key can only be missing if its field is null, so most messages are not reparsed.
    keys = map_keys(from_json(payload_text(), "map<string, string>"))
    return ~all_not_null(*STORED_ALERT_SCHEMA) & (
        size(array_except(lit(list(STORED_ALERT_SCHEMA)), keys)) > 0
    )


def _has_unstorable_value() -> Column:
    overflow_checks = (
        coalesce(col(f"unfit.text.{name}"), col(name).cast("string")).isNotNull()
        & col(name).try_cast("int").isNull()
        for name in ("txn_count", *FLAG_COLUMNS)
    )
    return any_of(_lost(name) for name in ALERT_TIME_COLUMNS) | any_of(overflow_checks)


def _lost(name: str) -> Column:
    return isnotnull(f"json.{name}") & isnull(name)


def receipts(messages: DataFrame) -> DataFrame:
    """Return the topic, message id columns and user of every delivery, regardless of outcome."""
    return with_parsed_json(messages, payload_text(), {"user_id": "string"}).select(
        "topic",
        *MESSAGE_ID_COLUMNS,
        when(col("is_json"), col("json.user_id")).alias("user_id"),
        lit(1).cast("bigint").alias("deliveries"),
    )
