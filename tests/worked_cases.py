"""Small test inputs with hand-computed results, covering each plan's boundary conditions and ties.

All data is synthetic, including malformed payloads and log lines. Times are seconds after midnight.
"""

import json
import math
from datetime import date
from typing import NamedTuple

from tests.builders import (
    NAN,
    make_alert_payload,
    timestamp_at,
    messages,
    make_payment,
    make_transaction_payload,
)

DAY = 86400


class Case(NamedTuple):
    """A test case: input tables by name, the result columns to compare, and the expected rows."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]


def make_stored_alert(
    alert_id: int, user: str | None, start: float | None = 0, **overrides
) -> dict:
    """Build an alert table row. The defaults match those of ``make_alert_payload()``."""
    window = (
        {}
        if start is None
        else {
            "window_start": timestamp_at(start),
            "window_end": timestamp_at(start + 600),
        }
    )
    flags = {"high_value_flag": 1, "location_change_flag": 0, "high_frequency_flag": 0}
    defaults = {
        "txn_count": 1,
        "max_amount": 4000.0,
        "created_at": timestamp_at(700),
        **flags,
    }
    return {"alert_id": alert_id, "user_id": user, **window, **defaults, **overrides}


def labels(**labels_by_id: int | None) -> list[dict]:
    return [
        {"transaction_id": txn_id, "is_fraud": label}
        for txn_id, label in labels_by_id.items()
    ]


def with_arrival_times(rows: list[dict], *times: float) -> list[dict]:
    return [
        {**row, "appended_at": timestamp_at(time)}
        for row, time in zip(rows, times, strict=True)
    ]


def make_container_log(*events: str | dict) -> dict[str, list[dict]]:
    """Build a container log with one line per second. Each event is a name or a dict of fields."""
    lines = []
    for line_no, event in enumerate(events):
        fields = {"message": event} if isinstance(event, str) else event
        line = json.dumps({"asctime": f"{timestamp_at(line_no)},000", **fields})
        lines.append(
            {"container": "c", "line_no": line_no, "service": "s", "log_line": line}
        )
    return {"service_logs": lines}


# Batch 0 has a max event time of 1500s. The resulting watermark closes the first window for
# batch 2, but not yet for batch 1.
WATERMARK_BATCHES = [
    [make_transaction_payload("ann", 10), make_transaction_payload("bob", 1500)],
    [
        make_transaction_payload("ann", 599, 9000.0),
        make_transaction_payload("cat", 600, 4000.0),
    ],
    [
        make_transaction_payload("ann", 20, country="DE"),
        make_transaction_payload("dan", 0, 5000.0),
        make_transaction_payload("cat", 601, country="DE"),
    ],
    [
        make_transaction_payload("eve", 2100, 4000.0),
        make_transaction_payload("fay", DAY + 909, 4000.0),
        "broken",
    ],
]
WATERMARK_INPUTS = {"transaction_messages": messages(*WATERMARK_BATCHES)}
BATCHED_INPUTS = {
    "transaction_messages": messages(
        [
            make_transaction_payload("ann", 1, 4000.0),
            make_transaction_payload(None, 1, 4000.0),
            make_transaction_payload("bob", 1),
            "broken",
        ],
        [
            make_transaction_payload("ann", 2, 3000.5),
            make_transaction_payload("bob", 2, country="DE"),
        ],
        [
            make_transaction_payload("cat", 3, 4000.0),
            make_transaction_payload("dan", 3, 3000.0),
        ],
        [make_transaction_payload("cat", 4, country="DE")],
        [make_transaction_payload("eve", 5, 4000.0)],
    )
}
ALERTS = messages(
    [make_alert_payload(), make_alert_payload(high_value_flag=0), "broken"],
    [make_alert_payload(), make_alert_payload(txn_count=3)],
)
REDELIVERED_INPUTS = {"alert_messages": [*ALERTS, ALERTS[0]]}
ARCHIVE_INPUTS = {
    "card_transactions": [
        make_payment("ann", 5, 4000.0, transaction_id="a", merchant="shop"),
        make_payment("ann", 5, 4000.0, transaction_id="a", merchant="shop"),
        make_payment("ann", 1, None, transaction_id="b", merchant="cafe"),
        make_payment("bob", 599, 3000.0, transaction_id="c", merchant="shop"),
        make_payment("bob", 600, 20.0, "DE", transaction_id="d"),
    ],
    "fraud_labels": labels(a=1, c=1, d=0, b=None),
}
RULES = {"country_limit": 1, "count_limit": 5, "alert_cutoff": 2} | {
    "value_weight": 2,
    "location_weight": 2,
    "frequency_weight": 1,
}

STREAM_CASES = {
    "detect_and_publish_alerts": Case(
        BATCHED_INPUTS,
        "batch_no message_key",
        [(0, "ann"), (0, None), (1, "ann"), (2, "cat"), (4, "eve")],
    ),
    "batch_audit_totals": Case(
        BATCHED_INPUTS,
        "batch_no dropped_count window_count batches_total messages_total alerts_total",
        [
            (0, 1, 3, 1, 4, 2),
            (1, 0, 2, 2, 6, 3),
            (2, 0, 2, 3, 8, 4),
            (3, 0, 1, 4, 9, 4),
            (4, 0, 1, 5, 10, 5),
        ],
    ),
    "isolate_failed_batches": Case(
        BATCHED_INPUTS,
        "batch_no alerts_found alerts_published quarantined_messages",
        [(0, 2, 2, 0), (1, 1, 0, 2), (2, 1, 1, 0), (3, 0, 0, 0), (4, 1, 0, 1)],
    ),
    "replay_failed_batches": Case(
        BATCHED_INPUTS,
        "batch_no user_id",
        [(0, "ann"), (0, None), (1, "ann"), (2, "cat"), (4, "eve")],
    ),
    "screen_end_to_end": Case(
        BATCHED_INPUTS,
        "user_id max_amount",
        [("ann", 4000.0), ("ann", 3000.5), ("cat", 4000.0), ("eve", 4000.0)],
    ),
    "screening_counters": Case(
        BATCHED_INPUTS,
        "metric total",
        [
            ("messages_sent_total", 10),
            ("spark_batches_total", 5),
            ("fraud_detected_total", 5),
            ("fraud_saved_total", 4),
            ("db_errors_total", 0),
        ],
    ),
    "flow_loss_audit": Case(
        BATCHED_INPUTS,
        "*",
        [
            (0, 4, 4, 0, 2, 2, 1, 0, 1, 1),
            (1, 2, 0, 2, 0, 0, 0, 0, 0, 2),
            (2, 2, 2, 0, 1, 1, 0, 1, 0, 3),
            (3, 1, 0, 1, 0, 0, 0, 0, 0, 4),
            (4, 1, 1, 0, 1, 0, 0, 0, 0, 5),
        ],
    ),
    "stream_final_alerts": Case(
        WATERMARK_INPUTS,
        "user_id txn_count fraud_score",
        [("ann", 2, 2), ("cat", 2, 4)],
    ),
    "stream_alert_updates": Case(
        WATERMARK_INPUTS,
        "user_id fraud_score first_batch_no last_batch_no emissions",
        [("ann", 2, 1, 1, 1), ("cat", 4, 1, 2, 2), ("eve", 2, 3, 3, 1)],
    ),
    "stream_late_transactions": Case(
        WATERMARK_INPUTS, "msg_offset reason", [(4, "late"), (5, "late"), (8, "future")]
    ),
    "late_alert_corrections": Case(
        WATERMARK_INPUTS,
        "user_id fraud_score late_count on_time_score verdict",
        [("ann", 4, 1, 2, "understated"), ("dan", 2, 1, 0, "missed")],
    ),
    "stream_dedup_transactions": Case(
        {
            "transaction_messages": with_arrival_times(
                messages(
                    [
                        {"event_id": "a"},
                        *[
                            make_transaction_payload("ann", 0, event_id=event_id)
                            for event_id in "aaaA"
                        ],
                    ],
                    [
                        make_transaction_payload("bob", 0, event_id="a"),
                        make_transaction_payload("ann", 0),
                        make_transaction_payload("ann", 0),
                    ],
                ),
                *(0, 9, 5, 5, 5, 1, 1, 1),
            )
        },
        "msg_offset event_id",
        [(2, "a"), (4, "A"), (6, None), (7, None)],
    ),
    "stream_bounded_dedup": Case(
        {
            "transaction_messages": with_arrival_times(
                messages(
                    [
                        make_transaction_payload("ann", 0, event_id=event_id)
                        for event_id in "aaaaabc"
                    ],
                    [
                        *[
                            make_transaction_payload("ann", 0, event_id=event_id)
                            for event_id in "aabc"
                        ],
                        make_transaction_payload("ann", 0),
                    ],
                ),
                *(0, 900, 900.5, 1800.5, 1801, 900, 901, 2701, 2702, 1000, 1000, 1000),
            )
        },
        "msg_offset",
        [(0,), (2,), (4,), (5,), (6,), (8,), (9,), (11,)],
    ),
    "stream_new_countries": Case(
        {
            **ARCHIVE_INPUTS,
            "transaction_messages": messages(
                [
                    make_transaction_payload("ann", 0),
                    make_transaction_payload("ann", 9, country="us"),
                    make_transaction_payload("new", 0, country="DE"),
                ],
                [
                    make_transaction_payload("ann", 1, country="us"),
                    {"user_id": "bob", "country": ""},
                ],
            ),
        },
        "user_id country msg_offset known_countries",
        [("ann", "us", 1, 1), ("bob", "", 4, 2)],
    ),
    "stream_country_changes": Case(
        {
            "transaction_messages": messages(
                [
                    make_transaction_payload("ann", 100),
                    make_transaction_payload("ann", 100, country="DE"),
                ],
                [
                    make_transaction_payload("ann", 99, country="NG"),
                    make_transaction_payload("ann", 701),
                    make_transaction_payload("ann", 400, country="FR"),
                ],
            )
        },
        "msg_offset previous_country country",
        [(1, "US", "DE"), (4, "DE", "FR")],
    ),
    "stream_probe_then_spend": Case(
        {
            "transaction_messages": messages(
                [
                    make_transaction_payload("ann", 700, 4000.0),
                    make_transaction_payload("ann", 700, 3000.0),
                    make_transaction_payload("bob", 700, 4000.0),
                ],
                [
                    make_transaction_payload("ann", time, 1.0)
                    for time in (99, 100, 699, 700)
                ]
                + [make_transaction_payload("ann", 650, 10)],
            )
        },
        "msg_offset probe_count first_probe_time",
        [(0, 2, timestamp_at(100))],
    ),
    "stream_watchlist_hits": Case(
        {
            "stored_alerts": [
                *[
                    make_stored_alert(
                        alert_id,
                        "ann",
                        start,
                        location_change_flag=1,
                        high_frequency_flag=1,
                    )
                    for alert_id, start in enumerate([0, 0, 600, None])
                ],
                make_stored_alert(
                    9, "bob", location_change_flag=1, high_frequency_flag=2
                ),
            ],
            "transaction_messages": messages(
                [{"user_id": user} for user in ("ann", "Ann", "bob")]
            ),
        },
        "msg_offset severe_windows last_severe_start",
        [(0, 2, timestamp_at(600))],
    ),
    "stream_user_profiles": Case(
        {
            **ARCHIVE_INPUTS,
            "transaction_messages": messages(
                [
                    make_transaction_payload("bob", 600, "NaN", "FR"),
                    make_transaction_payload(None, 0),
                ]
            ),
        },
        "user_id txn_count high_value_count mean_amount distinct_countries last_country",
        [("ann", 3, 2, 4000.0, 1, "US"), ("bob", 3, 1, 1510.0, 3, "FR")],
    ),
    "merge_topic_into_archive": Case(
        {
            "card_transactions": [
                make_payment("ann", 5, event_id=event_id) for event_id in (*"abc", None)
            ],
            "transaction_messages": with_arrival_times(
                messages(
                    [
                        make_transaction_payload("bob", 0, event_id=event_id)
                        for event_id in "abc"
                    ]
                ),
                4,
                5,
                6,
            ),
        },
        "event_id user_id",
        [("a", "ann"), ("b", "bob"), ("c", "bob")],
    ),
    "alert_receipt_audit": Case(
        REDELIVERED_INPUTS,
        "msg_offset user_id deliveries",
        [(0, "ann", 2), (1, "ann", 1), (2, None, 1), (3, "ann", 1), (4, "ann", 1)],
    ),
    "load_alert_table": Case(
        REDELIVERED_INPUTS, "msg_offset txn_count", [(0, 1), (3, 1), (4, 3)]
    ),
    "alert_load_counts": Case(
        REDELIVERED_INPUTS,
        "*",
        [(0, 4, 1, 1, 1, 1, 1, 1, 1), (1, 2, 2, 0, 0, 0, 3, 1, 1)],
    ),
    "isolate_refused_alerts": Case(
        {
            "alert_messages": messages(
                [
                    make_alert_payload(user_id="", max_amount="NaN"),
                    make_alert_payload(high_frequency_flag=2),
                    "broken",
                ],
                [
                    make_alert_payload(high_frequency_flag=2, txn_count=None),
                    make_alert_payload(),
                ],
            )
        },
        "msg_offset outcome refusal",
        [
            (0, "stored", None),
            (1, "refused", "flag_range"),
            (3, "refused", "not_null"),
            (4, "stored", None),
        ],
    ),
    "resume_alert_load": Case(
        {
            **REDELIVERED_INPUTS,
            "stored_alerts": [make_stored_alert(1, "ann"), make_stored_alert(2, "ann")],
        },
        "existing_id txn_count",
        [(1, 1), (2, 1), (None, 3)],
    ),
    "upsert_alert_table": Case(
        {
            **REDELIVERED_INPUTS,
            "stored_alerts": [
                make_stored_alert(1, "ann", max_amount=NAN),
                make_stored_alert(2, "bob"),
                make_stored_alert(3, None),
            ],
        },
        "user_id txn_count max_amount origin",
        [("ann", 3, NAN, "both"), ("bob", 1, 4000.0, "table")],
    ),
}

TABLE_CASES = {
    "curate_payments": Case(
        {
            "card_transactions": [
                make_payment(" ÀNN\t", 2, 1.0, "us\n", transaction_id="T"),
                make_payment("ann", 2, 9.0, transaction_id=" t"),
                make_payment("zed", 1, 9.0, transaction_id="t"),
                make_payment("ann", 3, NAN, transaction_id="t"),
                make_payment("ann", 4, None, transaction_id="t", timestamp_text="soon"),
                make_payment(" ", 5, country="", transaction_id="t"),
                *[make_payment("bob", 6, -1.0, transaction_id="u")] * 2,
            ]
        },
        "transaction_id user_id country status",
        [
            ("t", "Ànn", "US", "kept"),
            ("t", "ann", "US", "superseded"),
            ("t", "zed", "US", "superseded"),
            ("t", "ann", "US", "bad_amount"),
            ("t", "ann", "US", "bad_time"),
            ("t", None, None, "missing_id"),
            ("u", "bob", "US", "kept"),
            ("u", "bob", "US", "superseded"),
        ],
    ),
    "apply_archive_retention": Case(
        {
            **ARCHIVE_INPUTS,
            "card_transactions": [
                *ARCHIVE_INPUTS["card_transactions"],
                make_payment("cat", 7 * DAY - 1, transaction_id="e"),
                make_payment("dan", 0, transaction_id="f"),
                make_payment(
                    "dan",
                    1,
                    country="DE",
                    transaction_id="g",
                    received_at=timestamp_at(7 * DAY),
                ),
            ],
        },
        "transaction_id kept_as",
        [
            *[(txn_id, "fraud") for txn_id in "aac"],
            ("b", "alert"),
            ("f", "alert"),
            ("g", "recent"),
        ],
    ),
    "payment_history_features": Case(
        {
            "card_transactions": [
                make_payment("ann", 0, 1e300, transaction_id="a", merchant="shop"),
                make_payment("ann", 3600, 5.0, transaction_id="b", merchant="shop"),
                make_payment("ann", 3600, NAN, transaction_id="c"),
                make_payment(
                    "ann", DAY + 3600, 1.0, transaction_id="d", merchant="shop"
                ),
                make_payment("bob", DAY + 9000, 1.0, transaction_id="d"),
                make_payment(
                    None, DAY + 3600.5, 1.0, transaction_id="e", merchant="shop"
                ),
            ],
            "stored_alerts": [
                make_stored_alert(1, "ann"),
                make_stored_alert(2, "ann"),
                make_stored_alert(3, "ann", 600, created_at=timestamp_at(3600)),
            ],
        },
        """transaction_id hour_count day_count week_count day_spend seconds_since_last
        merchant_visits merchant_day_count prior_alerts""",
        [
            ("a", 0, 0, 0, 0.0, None, 0, 0, 0),
            ("b", 1, 1, 1, 1e300, 3600.0, 1, 1, 1),
            ("c", 1, 1, 1, 1e300, 3600.0, 0, 0, 1),
            ("d", 0, 2, 3, 5.0, 86400.0, 2, 1, 2),
            ("e", 0, 0, 0, 0.0, None, 0, 1, 0),
        ],
    ),
    "backfill_alert_table": Case(
        {
            **ARCHIVE_INPUTS,
            "stored_alerts": [
                make_stored_alert(7, "ann"),
                make_stored_alert(5, "ann"),
                make_stored_alert(6, None),
            ],
        },
        "existing_id merge_action txn_count",
        [(5, "replaced", 3), (6, "kept", 1)],
    ),
    "compact_alert_table": Case(
        {
            "stored_alerts": [
                make_stored_alert(
                    1, None, max_amount=NAN, created_at=timestamp_at(701)
                ),
                *[
                    make_stored_alert(alert_id, None, max_amount=NAN)
                    for alert_id in (3, 2)
                ],
                make_stored_alert(4, None),
            ]
        },
        "alert_id copies",
        [(2, 3), (4, 1)],
    ),
    "reconcile_alert_table": Case(
        {
            "alert_messages": messages(
                [make_alert_payload(user_id=user) for user in (None, *"abbcd")]
            ),
            "stored_alerts": [
                *[
                    make_stored_alert(alert_id, user)
                    for alert_id, user in enumerate((None, *"bcce"))
                ],
                make_stored_alert(9, "d", txn_count=2),
            ],
        },
        "user_id status",
        [
            (None, "matched"),
            ("a", "not_stored"),
            ("b", "too_few"),
            ("c", "too_many"),
            ("d", "different"),
            ("e", "no_message"),
        ],
    ),
    "flag_combinations": Case(
        ARCHIVE_INPUTS,
        "fraud_score window_count txn_count user_count",
        [
            (0, 2, 2, 1),
            (2, 1, 3, 1),
            *[(score, 0, 0, 0) for score in (1, 2, 3, 3, 4, 5)],
        ],
    ),
    "rule_set_backtest": Case(
        {
            **ARCHIVE_INPUTS,
            "rule_sets": [
                {
                    **RULES,
                    "rule_set_id": 1,
                    "window_seconds": 600,
                    "amount_limit": 3000.0,
                },
                {
                    **RULES,
                    "rule_set_id": 2,
                    "window_seconds": 600,
                    "amount_limit": 19.0,
                },
                {
                    **RULES,
                    "rule_set_id": 3,
                    "window_seconds": 1200,
                    "amount_limit": 4000.0,
                },
                {
                    **RULES,
                    "rule_set_id": 4,
                    "window_seconds": 1,
                    "amount_limit": 4000.0,
                },
            ],
        },
        "rule_set_id window_count true_alerts false_alerts missed_frauds alert_precision",
        [
            (1, 3, 1, 0, 1, 1.0),
            (2, 3, 2, 1, 0, 2 / 3),
            (3, 2, 1, 0, 1, 1.0),
            (4, 4, 0, 0, 2, None),
        ],
    ),
    "amount_threshold_curve": Case(
        ARCHIVE_INPUTS,
        "threshold frauds_above rule_precision rule_recall",
        [(20.0, 2, 1.0, 1.0), (3000.0, 1, 1.0, 0.5), (4000.0, 0, None, 0.0)],
    ),
    "split_window_losses": Case(
        BATCHED_INPUTS,
        "user_id verdict",
        [("ann", "repeated"), ("bob", "missed"), ("cat", "understated")],
    ),
    "duplicate_inflated_windows": Case(
        {
            "card_transactions": [
                make_payment("ann", 0, transaction_id=txn_id)
                for txn_id in (*"aabc", None, None)
            ]
        },
        "txn_count unique_count fraud_score unique_score",
        [(6, 5, 1, 0)],
    ),
    "currency_adjusted_alerts": Case(
        {
            "card_transactions": [
                make_payment("early", DAY - 1, 4000.0, currency="GBP"),
                make_payment("on day", DAY, 2001.0, currency="GBP"),
                make_payment("at the limit", DAY, 2000.0, currency="GBP"),
                make_payment("in the gap", 2 * DAY, 2002.0, currency="GBP"),
            ],
            "exchange_rates": [
                {"rate_date": date(2025, 3, day), "currency": "GBP", "usd_rate": rate}
                for day, rate in ((2, 1.5), (3, None), (4, 9.0))
            ],
        },
        "user_id max_usd raw_score usd_score unconverted_count",
        [
            ("early", None, 2, 0, 1),
            ("on day", 3001.5, 0, 2, 0),
            ("in the gap", 3003.0, 0, 2, 0),
        ],
    ),
    "risk_propagation": Case(
        {
            "card_transactions": [
                *[make_payment("ann", 0, transaction_id="a", merchant="shop")] * 3,
                make_payment("bob", 0, merchant="shop"),
                make_payment("cat", 0, merchant="cafe"),
            ],
            "fraud_labels": labels(a=1),
        },
        "node_name degree risk",
        [
            ("shop", 2, 0.5),
            ("ann", 1, 0.575),
            ("bob", 1, 0.425),
            ("cafe", 1, 0.0),
            ("cat", 1, 0.0),
        ],
    ),
    "user_amount_outliers": Case(
        {
            "card_transactions": [
                make_payment("ann", 0, amount, currency="USD")
                for amount in (1.0, 1.0, 2.0, 3.0, 20.0, 21.0, NAN, -5.0)
            ]
        },
        "amount history_count median_amount times_median",
        [(21.0, 6, 2.0, 10.5)],
    ),
    "alert_evidence": Case(
        ARCHIVE_INPUTS,
        "seq_no transaction_id is_largest",
        [(1, "b", False), (2, "a", True), (3, "a", True)],
    ),
    "alert_cases": Case(
        {
            "stored_alerts": [
                make_stored_alert(alert_id, "ann", start)
                for alert_id, start in enumerate([600, 0, 0, 1201, None])
            ]
        },
        "case_start case_end window_count row_count first_alert_id",
        [
            (timestamp_at(0), timestamp_at(1200), 2, 3, 0),
            (timestamp_at(1201), timestamp_at(1801), 1, 1, 3),
        ],
    ),
    "daily_review_queue": Case(
        {
            "card_transactions": [
                *[make_payment(user, 0, 4000.0) for user in ("b", "a", "twice")],
                make_payment("twice", DAY - 1, 3001.0),
                make_payment("z", 0, NAN),
                make_payment("b", DAY, 4000.0),
            ]
        },
        "queue_rank user_id total_score",
        [(1, "twice", 4), (2, "z", 2), (3, "a", 2), (4, "b", 2), (1, "b", 2)],
    ),
    "merchant_alert_rates": Case(
        ARCHIVE_INPUTS,
        "*",
        [("shop", 3, 2, 2, 3, 2 / 3, 10 / 9), ("cafe", 1, 1, 1, 0, 1.0, 5 / 3)],
    ),
    "alert_rate_cube": Case(
        ARCHIVE_INPUTS,
        "rolled_up country txn_count alerted_count alerted_users",
        [
            *[(level, "US", 4, 3, 1) for level in range(4)],
            *[(level, "DE", 1, 0, 0) for level in range(4)],
            *[(level, None, 5, 3, 1) for level in range(4, 8)],
        ],
    ),
    "hourly_alert_trend": Case(
        {
            "stored_alerts": [
                make_stored_alert(alert_id, None, start)
                for alert_id, start in enumerate([3000, 3000, 3600])
            ]
        },
        "hour_start alert_count prior_count is_spike",
        [(timestamp_at(0), 1, 0, False), (timestamp_at(3600), 1, 1, True)]
        + [(timestamp_at(hour * 3600), 0, 2, False) for hour in range(2, 24)],
    ),
    "arrival_lateness": Case(
        {
            "transaction_messages": with_arrival_times(
                messages([make_transaction_payload("ann", 100)] * 4),
                99,
                100,
                1000,
                1000.5,
            )
        },
        "message_count early_count beyond_delay_count median_lag p95_lag",
        [(4, 1, 1, 0.0, 900.5)],
    ),
    "watermark_delay_options": Case(
        WATERMARK_INPUTS,
        "delay_seconds late_count late_high_value_count late_share",
        [(0, 3, 1, 3 / 8), (300, 3, 1, 3 / 8), (900, 2, 1, 2 / 8)]
        + [(delay, 0, 0, 0.0) for delay in (3600, 21600, DAY)],
    ),
    "time_to_alert": Case(
        {
            "stored_alerts": [
                make_stored_alert(1, "ann"),
                make_stored_alert(2, "ann", created_at=timestamp_at(650)),
                make_stored_alert(3, None, 600),
            ]
        },
        "alert_count median_lag max_lag",
        [(2, 100.0, 650.0)],
    ),
    "traffic_drift": Case(
        {
            "card_transactions": [make_payment("ann", 0, 100.0)],
            "transaction_messages": messages(
                [make_transaction_payload("ann", 0, 100.5), "broken"]
            ),
        },
        "feature feature_value archive_share drift",
        [
            ("amount", "low", 2 / 3, math.log(2) / 3),
            ("amount", "medium", 1 / 3, math.log(2) / 3),
            ("country", "US", 1.0, 0.0),
            ("currency", None, 1.0, 0.0),
            ("merchant_category", None, 1.0, 0.0),
        ],
    ),
    "payload_field_profile": Case(
        {
            "transaction_messages": messages(
                [
                    r'{"c":{"x":1,"x":2},"d":"1\":","e":[""],"f":null,"amount":1e3}',
                    "{}",
                ],
                [
                    '{"amount":"NaN"}',
                    '{"amount":NaN}',
                    '{"d":[+INF]}',
                    '{"d":true}',
                    "[]",
                ],
            )
        },
        "field_name json_type message_share in_schema",
        [
            ("c", "object", 0.25, False),
            ("d", "string", 0.25, False),
            ("d", "boolean", 0.25, False),
            ("e", "array", 0.25, False),
            ("f", "null", 0.25, False),
            ("amount", "number", 0.25, True),
            ("amount", "string", 0.25, False),
        ],
    ),
    "parse_service_logs": Case(
        make_container_log(
            {"message": "m", "offset": 2**40, "partition": 2**40, "count": "3"},
            {"asctime": "?"},
        ),
        "logged_at event_name msg_offset msg_partition sent_count",
        [(timestamp_at(0), "m", 2**40, None, None), (None,) * 5],
    ),
    "batch_history_from_logs": Case(
        make_container_log(
            *[
                {"message": f"batch_{event}", "batch_id": batch_id}
                for event, batch_id in zip(
                    "received completed received completed received processing_failed".split(),
                    (0, 0, 1, 0, 1, 1),
                    strict=True,
                )
            ]
        ),
        "line_no run_no status",
        [(0, 1, "completed"), (2, 1, "unfinished"), (4, 2, "failed")],
    ),
    "loader_rereads_from_logs": Case(
        make_container_log(
            *[
                (
                    {
                        "message": "message_received",
                        "topic": "t",
                        "partition": 0,
                        "offset": offset,
                    }
                    if offset
                    else "consumer_started"
                )
                for offset in (2, None, 1, 1, None, 1, 2)
            ],
            "db_insert_failed",
        ),
        "start_line_no received_count reread_count failed_count",
        [(1, 2, 0, 0), (4, 2, 1, 1)],
    ),
    "connection_outages": Case(
        make_container_log(
            *["db_not_available_retrying", "kafka_not_available_retrying"] * 2,
            "db_connected",
        ),
        "dependency first_line_no retry_count outage_seconds",
        [("database", 0, 2, 4.0), ("broker", 1, 2, None)],
    ),
    "counter_increases": Case(
        {
            "metric_samples": [
                {
                    "container": "c",
                    "metric": "m",
                    "scraped_at": timestamp_at(time),
                    "reading": reading,
                }
                for time, reading in [
                    (0, 5.0),
                    (50, 9.0),
                    (50, 9.0),
                    (55, NAN),
                    (60, 2.0),
                    (70, 2.0),
                ]
            ]
        },
        "minute_start step_count increase reset_count per_second",
        [(timestamp_at(0), 1, 4.0, 0, 0.08), (timestamp_at(60), 2, 2.0, 1, 0.1)],
    ),
}
