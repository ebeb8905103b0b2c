"""Generate a small, seeded dataset dominated by ties, nulls, duplicates and boundary values.

All data is synthetic, including the corrupted payloads and log lines.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    make_alert_payload,
    make_arrow_table,
    encode_payload,
)
from txnrisk.schemas import FLAG_COLUMNS
from txnrisk.sources.dataset import TABLE_SCHEMAS

# The last two values sort differently in UTF-8 and UTF-16.
USERS = ["guest"] * 7 + [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "bob",
    "cy",
    "dee",
    "7",
    "～",
    "😀",
]
AMOUNT_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -5.0,
    0.0,
    1.5,
    9.99,
    10.0,
    100.0,
    2900.0,
    3000.0,
    3000.01,
    7000.0,
]
COUNTRIES = ["US"] * 8 + [None, "", "us", " US", "DE", "NG"]
MERCHANTS = ["chain"] * 4 + [None, "", 'Café "Süd"', "line\nbreak {}", "x" * 3000]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"[{}]",
    b"heartbeat",
    b"\x00\xff\xfe",
    b'{"user_id": "a',
]
BATCH_NUMBERS = (0, 1, 4, 10)
# Boundaries: the Unix epoch, a week rollover, a daylight-saving gap and the train/test cutoff.
_BASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2025, 3, 6),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11),
]
_EVENTS = """batch_received batch_received fraud_detected batch_completed batch_processing_failed
    consumer_started message_received message_received message_received fraud_alert_saved
    db_insert_failed kafka_not_available_retrying kafka_not_available_retrying kafka_connected
    kafka_consumer_connected db_not_available_retrying db_connected Batch_Received""".split()


class _EdgeCaseGenerator(random.Random):
    def near(self, base_time: datetime, max_steps: int, step_seconds: int) -> datetime:
        """Return ``base_time`` shifted by random whole steps, with up to 1 microsecond of jitter."""
        step = self.randint(-max_steps, max_steps)
        jitter_us = self.choice([0, 0, 0, 1, -1])
        return base_time + timedelta(
            seconds=step * step_seconds, microseconds=jitter_us
        )

    def spelling(self, timestamp: datetime) -> str | None:
        variants = [
            timestamp.isoformat(" "),
            timestamp.isoformat() + "Z",
            (timestamp + timedelta(hours=2)).isoformat() + "+02:00",
            timestamp.date().isoformat(),
            self.choice(
                [None, "", "unknown", "1740838204", "2025-02-30T00:00:00", "2035-01-01"]
            ),
        ]
        return self.choice([timestamp.isoformat()] * 7 + variants)

    def transaction(self, event_time: datetime) -> dict:
        random_user = f"user{self.randrange(40)}"
        return {
            "event_id": self.choice([None] + [f"e{self.randrange(500)}"] * 9),
            "transaction_id": self.choice([None] + [f"t{self.randrange(300)}"] * 9),
            "user_id": self.choice([*USERS, random_user, random_user, random_user]),
            "amount": self.choice(AMOUNT_VALUES + [20.0] * 8 + [5000.0] * 4),
            "currency": self.choice(["USD"] * 4 + ["EUR", "EUR", "GBP", "usd", None]),
            "merchant": self.choice(MERCHANTS),
            "country": self.choice(COUNTRIES),
            "timestamp_text": self.spelling(event_time),
            "merchant_category": self.choice(["food", "food", "Food", "travel", None]),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def card_transactions(self) -> list[dict]:
        timestamps = [
            self.near(self.choice(_BASE_TIMESTAMPS), 30, 60) for _ in range(500)
        ]
        return self.with_copies(
            [{**self.transaction(ts), "received_at": ts} for ts in timestamps]
        )

    def messages(self, payloads: list, start: datetime) -> list[dict]:
        return [
            {
                "topic": "awkward",
                "msg_partition": self.choice([0, 0, 1, 7]),
                "msg_offset": 2**32 - 200 + i,
                "appended_at": start + timedelta(minutes=i // 4),
                "batch_no": BATCH_NUMBERS[i * len(BATCH_NUMBERS) // len(payloads)],
                "msg_value": (
                    self.choice(MALFORMED_PAYLOADS)
                    if self.random() < 0.08
                    else encode_payload(payload)
                ),
            }
            for i, payload in enumerate(payloads)
        ]

    def transaction_messages(self) -> list[dict]:
        start, payloads = datetime(2025, 3, 9, 1, 30), []
        for i in range(400):
            delay_minutes = self.choice([0, 0, 0, 1, 5, 10, 30, 60, 80, -15, -16])
            event_time = self.near(
                start + timedelta(minutes=i // 4 - delay_minutes), 0, 0
            )
            fields = self.transaction(event_time)
            fields["timestamp"] = fields.pop("timestamp_text")
            if fields["amount"] in (NAN, INF, -INF):
                fields["amount"] = json.dumps(fields["amount"])
            schema_mismatches = [
                {"amount": "12.5"},
                {"user_id": 7},
                {"device": {"country": "ZZ"}},
                {"Country": [1]},
            ]
            payloads.append({**fields, **self.choice([{}] * 20 + schema_mismatches)})
        payloads[0] = {
            "user_id": "ann",
            "amount": 9000,
            "timestamp": "1969-12-31T23:59:59",
        }
        return self.messages(payloads, start)

    def report(self) -> dict:
        offset_minutes = self.choice([-30, -20, -10, 0, 5, 10, 21, 1500, 4400])
        start = _BASE_TIMESTAMPS[1] + timedelta(minutes=offset_minutes)
        return {
            "user_id": self.choice(USERS),
            "window_start": self.choice([None] + [start] * 12),
            "window_end": start + timedelta(minutes=10),
            "txn_count": self.choice([1] * 6 + [6, None]),
            "max_amount": self.choice([4000.0] * 6 + [NAN, None]),
            **{name: self.choice([1] * 9 + [0, 0, 2, None]) for name in FLAG_COLUMNS},
        }

    def alert_messages(self) -> list[dict]:
        overrides = [
            {"user_id": ...},
            {"max_amount": ...},
            {"txn_count": "5"},
            {"txn_count": 2**31},
            {"txn_count": 10**30},
            {"fraud_score": 2**40},
            {"fraud_score": 2.0},
            {"high_value_flag": True},
            {"max_amount": "12.5"},
            {"window_end": "soon"},
            dict.fromkeys(FLAG_COLUMNS, 0),
        ]
        payloads = []
        for _ in range(200):
            fields = json.loads(
                json.dumps(self.report(), default=str), parse_constant=str
            )
            payloads.append(
                make_alert_payload(**{**fields, **self.choice([{}] * 25 + overrides)})
            )
        return self.with_copies(self.messages(payloads, _BASE_TIMESTAMPS[1]))

    def stored_alerts(self) -> list[dict]:
        return [
            {
                **alert,
                "alert_id": 3 * i,
                "created_at": self.near(_BASE_TIMESTAMPS[2], 36, 1200),
            }
            for i, alert in enumerate(
                self.with_copies([self.report() for _ in range(200)])
            )
        ]

    def fraud_labels(self) -> list[dict]:
        labels = [0] * 7 + [1, None]
        txn_numbers = self.sample(range(330), 200)
        return [
            {"transaction_id": f"t{n}", "is_fraud": self.choice(labels)}
            for n in txn_numbers
        ]

    def log_line(self, line_no: int) -> str | None:
        timestamp = f"2025-03-09 02:{line_no % 60:02d}:01,250"
        fields = {
            "asctime": self.choice([timestamp] * 8 + ["2025-02-30 08:00:01,250", None]),
            "levelname": "INFO",
            "message": self.choice(_EVENTS),
            "batch_id": self.choice([1, 1, 1, 2, 2, "2", None]),
            "fraud_records": self.choice([0, 3, 1.5, None]),
            "duration_sec": self.choice([0.25, 2, "NaN", "0.5", None]),
            "topic": self.choice(["alerts"] * 5 + [None]),
            "partition": self.choice([0, 0, 0, 1, 2**31]),
            "offset": self.choice([1, 2, 3, 2**40, 2**70]),
            "alert": {"user_id": "nested", "count": 1},
        }
        line = json.dumps(fields)
        escaped = line.replace("_", "\\u005f")
        return self.choice(
            [line] * 20 + [escaped, line[:-1], line + " and more", "", None]
        )

    def service_logs(self) -> list[dict]:
        lines = [
            {
                "container": name,
                "line_no": 2 * n,
                "service": "any",
                "log_line": self.log_line(n),
            }
            for name, num_lines in {"busy": 300, "Busy": 80, "": 30, "quiet": 1}.items()
            for n in range(num_lines)
        ]
        return self.with_copies(lines)

    def metric_samples(self) -> list[dict]:
        samples = [
            {
                "container": container,
                "metric": metric,
                "scraped_at": _BASE_TIMESTAMPS[2] + timedelta(seconds=7.5 * tick),
                "reading": self.choice(
                    [float(tick % 40)] * 9 + [None, NAN, INF, -1.0, 0.0]
                ),
            }
            for container, metric, num_samples in [
                ("a", "m", 150),
                ("a", "M", 30),
                ("b", "m", 1),
            ]
            for tick in self.sample(range(200), num_samples)
        ]
        return self.with_copies(samples)

    def rule_sets(self) -> list[dict]:
        settings = [
            (1, "current", 600, 3000.0, 1, 5, 2, 2, 1, 2),
            (2, "seven minutes", 420, 99.0, 0, 1, 1, 3, 2, 4),
            (3, "everything", 600, NAN, 9, 9, 1, 1, 1, 0),
            (4, "no window", 0, 1.0, 1, 1, 1, 1, 1, 1),
        ]
        return [
            dict(zip(TABLE_SCHEMAS["rule_sets"], row, strict=True)) for row in settings
        ]

    def exchange_rates(self) -> list[dict]:
        rates_by_currency = {
            "EUR": {3: 1.1, 6: 0.9, 7: None, 8: NAN, 9: -1.0},
            "GBP": {6: 1.3, 9: 0.0, 10: 0.5},
            "USD": {1: 2.0},
        }
        return [
            {"currency": currency, "rate_date": date(2025, 3, day), "usd_rate": rate}
            for currency, rates in rates_by_currency.items()
            for day, rate in rates.items()
        ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write a Parquet file of edge-case rows for each input table."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(_EdgeCaseGenerator(f"{seed}:{name}"), name)()
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def write_empty_tables(output_dir: Path) -> None:
    """Write an empty Parquet file for each input table."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), output_dir / f"{name}.parquet")
