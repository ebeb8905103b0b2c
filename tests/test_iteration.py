"""Test the iterative operators on inputs that require many iterations."""

import random
from itertools import pairwise

from tests.builders import archive, timestamp_at, make_df, make_payment
from tests.compare import assert_same_rows
from txnrisk.operators.cooldown import select_notifications
from txnrisk.operators.rings import (
    find_rings,
    find_shared_strikes,
    find_reachable_users,
)
from txnrisk.sources.dataset import TABLE_SCHEMAS


def make_payment_chain(users: list[str]) -> list[dict]:
    """Build payments that link each user to the next through a shared merchant."""
    return [
        make_payment(user, 0, 5000.0, merchant=f"shop of {pair[0]}")
        for pair in pairwise(users)
        for user in pair
    ]


def test_long_chain_forms_one_connected_component(spark):
    users = random.Random(0).sample([f"u{i:03d}" for i in range(120)], 120)
    isolated_payments = [make_payment("alone", 0, 5000.0, merchant="quiet shop")] * 2
    rings_df = find_rings(
        find_shared_strikes(
            archive(
                spark,
                make_payment_chain(users)
                + make_payment_chain(["y", "x"])
                + isolated_payments,
            )
        )
    )
    two_user_ring = [("x", "x", 2), ("y", "x", 2)]
    assert_same_rows(rings_df, [(user, "u000", 120) for user in users] + two_user_ring)


def test_traversal_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    sources_df = make_df(
        spark, [{"user_id": user} for user in "zaq"], {"user_id": "string"}
    )
    reachable_df = find_reachable_users(
        sources_df,
        find_shared_strikes(archive(spark, make_payment_chain(list("z12345a")))),
    )
    hops = [0, 1, 2, 3, 2, 1, 0, 0]
    assert_same_rows(reachable_df, zip("z12345aq", hops, "zzzaaaaq", strict=True))


def test_continuous_alerts_are_throttled_to_hourly_notifications(spark):
    alerts = [
        {"alert_id": n, "user_id": "ann", "created_at": timestamp_at(1200 * n)}
        for n in range(150)
    ]
    notifications_df = select_notifications(
        make_df(spark, alerts, TABLE_SCHEMAS["stored_alerts"])
    )
    assert_same_rows(
        notifications_df,
        [(n, "ann", timestamp_at(1200 * n), 2) for n in range(0, 150, 3)],
    )
