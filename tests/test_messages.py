"""The wire format. The corrupted payloads here are made up for the tests."""

import json
from datetime import datetime

from tests.builders import (
    INF,
    NAN,
    make_alert_payload,
    archive,
    make_payment,
    make_topic_df,
)
from tests.compare import assert_same_rows
from txnrisk.operators.loading import judge_alerts
from txnrisk.operators.messages import (
    decode_transactions,
    encode_alerts,
    encode_transactions,
    transaction_reject_reason,
)
from txnrisk.operators.scoring import find_alerts
from txnrisk.schemas import TRANSACTION_SCHEMA

NON_FINITE_LITERALS = ("NaN", "Infinity", "+Infinity", "-Infinity", "+INF", "-INF")


def assert_payload_cases(spark, transform, columns, cases):
    """Check ``columns`` of the transformed output for each ``(payload, *expected_values)`` case."""
    result_df = transform(make_topic_df(spark, [payload for payload, *_ in cases]))
    expected = [(offset, *values) for offset, (_, *values) in enumerate(cases)]
    assert_same_rows(result_df.select("msg_offset", *columns), expected)


def test_decoding_tolerates_bad_fields_but_requires_valid_json_object(spark):
    cases = [
        ({"user_id": " Ann ", "amount": 12, "other": [1]}, " Ann ", 12.0),
        ({"user_id": 7, "amount": "12.5"}, "7", None),
        ({"amount": {"value": 1}, "user_id": ""}, "", None),
        ({"User_Id": "ann", "amount": "NaN"}, None, NAN),
        ({"device": {"user_id": "ann"}, "amount": "-Infinity"}, None, -INF),
        ({"user_id": "a}b", "amount": "+INF"}, "a}b", None),
        (
            {"user_id": "NaN INF Infinity", "amount": "Infinity"},
            "NaN INF Infinity",
            INF,
        ),
        *[
            (f'{{"user_id": "ann", "amount": {literal}}}', None, None)
            for literal in NON_FINITE_LITERALS
        ],
        *[
            (f'{{"user_id": "ann", "other": [{literal}]}}', None, None)
            for literal in NON_FINITE_LITERALS
        ],
        (' {"user_id": "ann"}\n', "ann", None),
        ('{"user_id": "ann", "amount": 1', None, None),
        ('{"user_id": "ann", "device": {}', None, None),
        ('{"user_id": "ann"} and more', None, None),
        ('{"user_id": "ann"},{}', None, None),
        ("{'user_id': 'ann'}", None, None),
        ('[{"user_id": "ann"}]', None, None),
        (b'{"user_id": "\xff"}', None, None),
        (None, None, None),
    ]
    assert_payload_cases(spark, decode_transactions, ["user_id", "amount"], cases)


def test_parses_event_time_formats(spark):
    expected_by_text = {
        "2025-03-01T00:00:01.123456": datetime(2025, 3, 1, 0, 0, 1, 123456),
        "2025-03-01 00:00:01": datetime(2025, 3, 1, 0, 0, 1),
        "2025-03-01T00:00:01Z": datetime(2025, 3, 1, 0, 0, 1),
        "2025-03-01T01:00:00+02:00": datetime(2025, 2, 28, 23),
        "2025-03-01T01:00-0130": datetime(2025, 3, 1, 2, 30),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-01": datetime(2025, 3, 1),
        **dict.fromkeys(
            ["", "now", "2025", "1740787200", "12:00:00", "2025-02-30T00:00:00"]
        ),
    }
    cases = [
        ({"timestamp": text}, event_time)
        for text, event_time in expected_by_text.items()
    ]
    assert_payload_cases(spark, decode_transactions, ["event_time"], cases)


def test_transaction_reject_reasons(spark):
    cases = [
        (None, "empty_payload"),
        (b"", "empty_payload"),
        (" ", "not_json_object"),
        ("null", "not_json_object"),
        ({}, "missing_time"),
        ({"timestamp": None}, "missing_time"),
        ({"timestamp": 1740787200}, "bad_time"),
        ({"timestamp": "2025-03-01"}, None),
    ]
    assert_payload_cases(
        spark, decode_transactions, [transaction_reject_reason()], cases
    )


def test_classifies_alerts_as_saved_skipped_or_rejected(spark):
    cases = [
        (make_alert_payload(), "saved", None),
        (make_alert_payload(high_value_flag=0, high_frequency_flag=1), "saved", None),
        (
            make_alert_payload(user_id=None, max_amount=None, window_end=None),
            "saved",
            None,
        ),
        (
            make_alert_payload(max_amount="NaN", fraud_score=..., note={"a": 1}),
            "saved",
            None,
        ),
        (make_alert_payload(distinct_countries=10**30), "saved", None),
        (make_alert_payload(high_value_flag=2), "skipped", "no_flag"),
        (make_alert_payload(high_value_flag=..., user_id=...), "skipped", "no_flag"),
        ({}, "skipped", "no_flag"),
        (make_alert_payload(user_id=...), "rejected", "missing_key"),
        (
            make_alert_payload(max_amount=..., window_start="soon"),
            "rejected",
            "missing_key",
        ),
        (make_alert_payload(window_start="soon"), "rejected", "bad_value"),
        (make_alert_payload(txn_count=2**31), "rejected", "bad_value"),
        (make_alert_payload(location_change_flag=10**30), "rejected", "bad_value"),
        (make_alert_payload(high_value_flag=True), "rejected", "malformed"),
        (make_alert_payload(high_value_flag=1.0), "rejected", "malformed"),
        (make_alert_payload(txn_count="1"), "rejected", "malformed"),
        (make_alert_payload(txn_count="NaN"), "rejected", "malformed"),
        (make_alert_payload(max_amount=NAN), "rejected", "malformed"),
        (make_alert_payload(note=-INF), "rejected", "malformed"),
        (
            make_alert_payload(high_value_flag=0, fraud_probability="0.4"),
            "rejected",
            "malformed",
        ),
        (json.dumps(make_alert_payload())[:-1], "rejected", "malformed"),
        (None, "rejected", "malformed"),
    ]
    assert_payload_cases(spark, judge_alerts, ["outcome", "reason"], cases)


def test_transaction_encoding_round_trips(spark):
    texts = [None, "", " a ", 'q"\\', "\0\n\t ", "😀é", "}", "x" * 100_000]
    amounts = [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1.7976931348623157e308, 1e7]
    pairs = zip(texts, amounts, strict=True)
    original_df = archive(
        spark, [make_payment(text, 0, amount, merchant=text) for text, amount in pairs]
    )
    decoded_df = decode_transactions(encode_transactions(original_df))
    assert_same_rows(
        decoded_df.select(*TRANSACTION_SCHEMA),
        original_df.select(*TRANSACTION_SCHEMA),
        tolerance=0,
    )


def test_encoded_alert_is_keyed_by_user_and_omits_nulls(spark):
    alerts_df = find_alerts(
        archive(spark, [make_payment("ann", 1, 4000.0), make_payment(None, 1, 4000.0)])
    )
    payloads_by_key = {
        row.msg_key: json.loads(row.msg_value)
        for row in encode_alerts(alerts_df).collect()
    }
    assert payloads_by_key == {
        b"ann": make_alert_payload(),
        None: make_alert_payload(user_id=...),
    }
    assert list(payloads_by_key[b"ann"]) == list(make_alert_payload())
