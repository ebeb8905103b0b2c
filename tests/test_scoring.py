"""Test scoring rules against hand-computed results."""

import pytest
from pyspark.sql.functions import isnull

from tests.builders import NAN, archive, timestamp_at, make_payment
from tests.compare import assert_same_rows, collect_sorted_rows
from txnrisk import Rule, RuleSet
from txnrisk.operators.patterns import find_country_changes
from txnrisk.operators.scoring import find_alerts, is_alert, score_windows
from txnrisk.operators.spans import (
    find_sliding_alerts,
    score_sessions,
    score_sliding_windows,
    score_trailing_spans,
)

PAYMENTS = [
    make_payment("at_limit", 60, 3000.0),
    make_payment("value", 60, 3000.01),
    make_payment("location", 10),
    make_payment("location", 590, country="DE"),
    *[make_payment("five", 60)] * 5,
    *[make_payment("six", 60)] * 6,
    *[make_payment("value_frequency", 60, 4000.0)] * 6,
    make_payment("value_location", 60),
    make_payment("value_location", 120, 5000.0, "NG"),
    *[make_payment("all_three", 60, country="UK")] * 5,
    make_payment("all_three", 120, 8000.0, "BR"),
    make_payment("edge", 599.999999),
    make_payment("edge", 600, country="DE"),
    make_payment("null_country", 60),
    make_payment("null_country", 120, country=None),
    make_payment("null_amount", 60, None),
    make_payment("null_amount", 500, None, "DE"),
    make_payment(None, 60, 4000.0),
    make_payment("not_a_number", 60, NAN),
    make_payment("bad_time", 60, 9000.0, timestamp_text="junk"),
]


def test_window_scores(spark):
    cols = ["user_id", "window_start", "txn_count", "distinct_countries", "max_amount"]
    assert_same_rows(
        score_windows(archive(spark, PAYMENTS)).select(
            *cols, "fraud_score", "fraud_probability"
        ),
        [
            ("at_limit", timestamp_at(0), 1, 1, 3000.0, 0, 0.0),
            ("value", timestamp_at(0), 1, 1, 3000.01, 2, 0.4),
            ("location", timestamp_at(0), 2, 2, 10.0, 2, 0.4),
            ("five", timestamp_at(0), 5, 1, 10.0, 0, 0.0),
            ("six", timestamp_at(0), 6, 1, 10.0, 1, 0.2),
            ("value_frequency", timestamp_at(0), 6, 1, 4000.0, 3, 0.6),
            ("value_location", timestamp_at(0), 2, 2, 5000.0, 4, 0.8),
            ("all_three", timestamp_at(0), 6, 2, 8000.0, 5, 1.0),
            ("edge", timestamp_at(0), 1, 1, 10.0, 0, 0.0),
            ("edge", timestamp_at(600), 1, 1, 10.0, 0, 0.0),
            ("null_country", timestamp_at(0), 2, 1, 10.0, 0, 0.0),
            ("null_amount", timestamp_at(0), 2, 2, None, 2, 0.4),
            (None, timestamp_at(0), 1, 1, 4000.0, 2, 0.4),
            ("not_a_number", timestamp_at(0), 1, 1, NAN, 2, 0.4),
        ],
    )


def test_frequency_alone_does_not_alert(spark):
    alerted_users = {
        row.user_id for row in find_alerts(archive(spark, PAYMENTS)).collect()
    }
    assert "value_frequency" in alerted_users
    assert "six" not in alerted_users


def test_custom_thresholds_and_window_duration(spark):
    rules = RuleSet(
        window_seconds=1200, amount_limit=5.0, count_limit=1, alert_cutoff=5
    )
    alerts_df = find_alerts(archive(spark, PAYMENTS), rules).select(
        "user_id", "window_end"
    )
    expected_users = ["location", "edge", "value_location", "all_three"]
    assert_same_rows(alerts_df, [(user, timestamp_at(1200)) for user in expected_users])


def test_extra_rule_adds_to_score(spark):
    rules = RuleSet(extra_rules=(Rule("no_amount_flag", isnull("max_amount"), 5),))
    flagged_df = score_windows(archive(spark, PAYMENTS), rules).filter(
        "no_amount_flag = 1"
    )
    scores_df = flagged_df.select("user_id", "fraud_score", "fraud_probability")
    assert collect_sorted_rows(scores_df) == [("null_amount", 7, 0.7)]


def test_country_changes_use_time_gap_regardless_of_window_boundaries(spark):
    changes_df = find_country_changes(archive(spark, PAYMENTS)).select(
        "user_id", "gap_seconds"
    )
    assert_same_rows(
        changes_df, [("edge", 1e-6), ("value_location", 60.0), ("all_three", 60.0)]
    )


def test_sliding_windows_detect_alerts_across_tumbling_window_boundary(spark):
    windows_df = score_sliding_windows(archive(spark, PAYMENTS))
    alerts_df = windows_df.filter("user_id = 'edge' AND fraud_score = 2").select(
        "window_start"
    )
    assert_same_rows(
        alerts_df, [(timestamp_at(60 * minute),) for minute in range(1, 10)]
    )


@pytest.mark.parametrize(
    "rules",
    [
        RuleSet(),
        RuleSet(country_limit=0, count_limit=1, alert_cutoff=3),
        RuleSet(value_weight=-2, country_limit=0),
    ],
    ids=["current", "strict", "negative weight"],
)
def test_block_pruning_preserves_all_sliding_alerts(spark, rules):
    payments_df = archive(spark, PAYMENTS)
    all_windows_df = score_sliding_windows(payments_df, rules)
    assert_same_rows(
        find_sliding_alerts(payments_df, rules), all_windows_df.filter(is_alert(rules))
    )


def test_trailing_window_excludes_payment_exactly_ten_minutes_old(spark):
    payments = [
        make_payment("ann", 0, 4000.0, "DE"),
        make_payment("ann", 599),
        make_payment("ann", 600),
    ]
    scores_df = score_trailing_spans(archive(spark, payments))
    expected = [
        (timestamp_at(0), 1, 2),
        (timestamp_at(599), 2, 4),
        (timestamp_at(600), 2, 0),
    ]
    assert_same_rows(
        scores_df.select("event_time", "txn_count", "fraud_score"), expected
    )


def test_session_can_span_multiple_weeks(spark):
    txn_count = 4 * 7 * 144
    end = 600 * (txn_count - 1)
    payments = [
        make_payment("ann", 600 * i, country=f"C{i % 3}") for i in range(txn_count)
    ]
    sessions_df = score_sessions(
        archive(spark, [*payments, make_payment("ann", end + 600.001)])
    )
    assert_same_rows(
        sessions_df.select(
            "session_start", "session_end", "txn_count", "distinct_countries"
        ),
        [
            (timestamp_at(0), timestamp_at(end), txn_count, 3),
            (timestamp_at(end + 600.001), timestamp_at(end + 600.001), 1, 1),
        ],
    )
