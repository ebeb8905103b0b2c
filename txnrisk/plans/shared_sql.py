"""DuckDB SQL fragments shared across plans. The constants are column lists and subqueries."""

TRANSACTION_FIELDS = """event_id, transaction_id, user_id, amount, currency, merchant, country,
    timestamp_text, merchant_category"""
FLAG_FIELDS = "high_value_flag, location_change_flag, high_frequency_flag"
STORED_FIELDS = (
    f"user_id, window_start, window_end, txn_count, max_amount, {FLAG_FIELDS}"
)
FEATURES = """count(*) AS txn_count, count(DISTINCT country) AS distinct_countries,
    max(amount) AS max_amount"""
FLAGS_AND_SCORE = """coalesce(max_amount > 3000, false)::INT AS high_value_flag,
    (distinct_countries > 1)::INT AS location_change_flag,
    (txn_count > 5)::INT AS high_frequency_flag,
    2 * high_value_flag + 2 * location_change_flag + high_frequency_flag AS fraud_score"""


def iso_time(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if invalid."""
    date_re = r"\d{4}-\d\d-\d\d"
    time_re = r"[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{date_re}({time_re})?') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{date_re}{time_re}(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast({expr} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"""


def window_start_of(time_expr: str, window_seconds: str = "600") -> str:
    """Return SQL for the start of the tumbling window that contains a timestamp."""
    return f"time_bucket(to_seconds({window_seconds}), {time_expr}, TIMESTAMP '1970-01-01')"


def json_object(expr: str) -> str:
    """Return SQL that parses a string as a JSON object, or null if it is not one."""
    parsed = f"try_cast({expr} AS JSON)"
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '', 'g')"""
    is_strict = f"NOT regexp_matches({without_strings}, '(?i)nan|inf')"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' AND {is_strict} THEN {parsed} END"


def json_integer(key: str) -> str:
    """Return SQL that checks whether ``key`` in the JSON object ``j`` holds an integer."""
    return f"regexp_full_match((j -> '{key}')::VARCHAR, '-?[0-9]+')"


def json_double(key: str) -> str:
    """Return SQL that reads ``key`` from the JSON object ``j`` as a double, null if not numeric."""
    return f"""CASE WHEN json_type(j, '{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (j ->> '{key}') IN ('NaN', 'Infinity', '-Infinity')
        THEN try_cast(j ->> '{key}' AS DOUBLE) END"""


def with_window_start(relation: str) -> str:
    """Return a subquery that adds ``window_start`` and drops rows with a null event time."""
    return f"""(SELECT *, {window_start_of("event_time")} AS window_start FROM {relation}
        WHERE event_time IS NOT NULL)"""


def scored_windows(relation: str, extra_columns: str = "") -> str:
    """Return a subquery that scores each user window in ``relation``.

    ``relation`` must have a ``window_start`` column (see ``with_window_start``).
    ``extra_columns`` adds grouping columns or aggregates and needs a trailing comma.
    """
    return f"""(SELECT *, {FLAGS_AND_SCORE}, fraud_score / 5 AS fraud_probability FROM (
        SELECT {extra_columns} user_id, window_start, window_start + INTERVAL 600 SECOND AS window_end,
            {FEATURES}
        FROM {relation} GROUP BY ALL))"""


_PAYLOAD = json_object("try(decode(msg_value))")

ARCHIVE = (
    f"(SELECT *, {iso_time('timestamp_text')} AS event_time FROM card_transactions)"
)
ARCHIVE_WINDOWS = scored_windows(with_window_start(ARCHIVE))
LABELLED_ROWS = f"""(SELECT * FROM {with_window_start(ARCHIVE)}
    LEFT JOIN (SELECT * FROM fraud_labels WHERE is_fraud IN (0, 1)) USING (transaction_id))"""
LABELLED_WINDOWS = scored_windows(LABELLED_ROWS, "max(is_fraud) AS is_fraud,")

DECODED = f"""(
    SELECT *, j ->> 'event_id' AS event_id, j ->> 'transaction_id' AS transaction_id,
        j ->> 'user_id' AS user_id, {json_double("amount")} AS amount, j ->> 'currency' AS currency,
        j ->> 'merchant' AS merchant, j ->> 'country' AS country,
        j ->> 'timestamp' AS timestamp_text, j ->> 'merchant_category' AS merchant_category,
        {iso_time("timestamp_text")} AS event_time
    FROM (SELECT *, {_PAYLOAD} AS j FROM transaction_messages))"""
BATCH_WINDOWS = scored_windows(with_window_start(DECODED), "batch_no,")

_FLAG_KEYS = FLAG_FIELDS.split(", ")


def _any_invalid_value(keys: list[str], is_invalid) -> str:
    return " OR ".join(
        f"((j ->> '{key}') IS NOT NULL AND {is_invalid(key)})" for key in keys
    )


_NOT_INTEGER = _any_invalid_value(
    ["txn_count", "distinct_countries", "fraud_score", *_FLAG_KEYS],
    lambda key: f"NOT {json_integer(key)}",
)
_NOT_NUMBER = _any_invalid_value(
    ["max_amount", "fraud_probability"], lambda key: f"{json_double(key)} IS NULL"
)
_NOT_STORABLE = _any_invalid_value(
    ["window_start", "window_end", "txn_count", *_FLAG_KEYS],
    lambda key: f"{key} IS NULL",
)

CLASSIFIED_ALERTS = f"""(
    SELECT *,
        CASE WHEN j IS NULL OR {_NOT_INTEGER} OR {_NOT_NUMBER} THEN 'malformed'
            WHEN NOT coalesce(1 IN ({FLAG_FIELDS}), false) THEN 'no_flag'
            WHEN NOT list_has_all(json_keys(j), {STORED_FIELDS.split(", ")}) THEN 'missing_key'
            WHEN {_NOT_STORABLE} THEN 'bad_value' END AS reason,
        CASE WHEN reason IS NULL THEN 'saved' WHEN reason = 'no_flag' THEN 'skipped'
            ELSE 'rejected' END AS outcome
    FROM (
        SELECT *, j ->> 'user_id' AS user_id,
            {iso_time("(j ->> 'window_start')")} AS window_start,
            {iso_time("(j ->> 'window_end')")} AS window_end,
            try_cast(j ->> 'txn_count' AS INT) AS txn_count,
            {json_double("max_amount")} AS max_amount,
            try_cast(j ->> 'high_value_flag' AS INT) AS high_value_flag,
            try_cast(j ->> 'location_change_flag' AS INT) AS location_change_flag,
            try_cast(j ->> 'high_frequency_flag' AS INT) AS high_frequency_flag
        FROM (SELECT *, {_PAYLOAD} AS j FROM (
            SELECT *, count(*) AS deliveries FROM alert_messages GROUP BY ALL))))"""
SAVED_ALERTS = f"(SELECT * FROM {CLASSIFIED_ALERTS} WHERE outcome = 'saved')"
