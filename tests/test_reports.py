"""Test reports against hand-computed results."""

import math
import random
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.builders import NAN, archive, timestamp_at, make_df, make_payment
from tests.compare import assert_same_rows
from txnrisk.functions.statistics import binomial_tail
from txnrisk.operators.losses import find_compromised_merchants, sum_daily_losses
from txnrisk.operators.patterns import find_double_charges
from txnrisk.operators.traffic import audit_offsets
from txnrisk.sources.dataset import TABLE_SCHEMAS


def frauds(spark, *transaction_ids: str):
    labels = [{"transaction_id": txn_id, "is_fraud": 1} for txn_id in transaction_ids]
    return make_df(spark, labels, TABLE_SCHEMAS["fraud_labels"])


def test_double_charge_requires_different_id_within_one_minute(spark):
    def make_charge(transaction_id: str, seconds: float, amount: float = 10.0) -> dict:
        fields = {
            "transaction_id": transaction_id,
            "merchant": "shop",
            "currency": "USD",
        }
        return make_payment("ann", seconds, amount, **fields)

    charges = [
        make_charge("first", 0),
        make_charge("first", 30),
        make_charge("tied", 0),
        make_charge("on the limit", 60),
        make_charge("too late", 120.000001),
        make_charge("other amount", 121, 11.0),
        {**make_charge("no time", 122), "timestamp_text": None},
    ]
    double_charges_df = find_double_charges(archive(spark, charges))
    pairs_df = double_charges_df.select("previous_transaction_id", "transaction_id")
    assert_same_rows(pairs_df, [("first", "tied"), ("tied", "on the limit")])


def test_detects_offset_gaps_within_and_across_bitmap_words(spark):
    offsets_by_partition = {
        0: [*range(200), 5, 5],
        1: [0, 63, 64, 66, 127, 129],
        2: [-70, -1, 0, 2**40],
        3: [63],
    }
    messages = [
        {"source_table": "topic", "msg_partition": partition, "msg_offset": offset}
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    schema = {"source_table": "string", "msg_partition": "int", "msg_offset": "bigint"}
    metric_cols = [
        "message_count",
        "redelivered",
        "gap_count",
        "missing_count",
        "longest_gap",
    ]
    assert_same_rows(
        audit_offsets(make_df(spark, messages, schema)).select(
            "msg_partition", *metric_cols
        ),
        [
            (0, 200, 2, 0, 0, 0),
            (1, 6, 0, 4, 124, 62),
            (2, 4, 0, 2, 68 + 2**40 - 1, 2**40 - 1),
            (3, 1, 0, 0, 0, 0),
        ],
    )


def test_losses_are_deduplicated_and_converted_to_usd(spark):
    payments = [
        *[make_payment("ann", 0, 4000.0, transaction_id="resent", currency="EUR")] * 2,
        make_payment("ann", 1, 5.0, transaction_id="same window", currency="USD"),
        make_payment("bob", 0, 70.0, transaction_id="quiet", currency="USD"),
        make_payment("cy", 0, 80.0, transaction_id="no rate", currency="XXX"),
        make_payment(None, 0, NAN, transaction_id="no amount", currency="USD"),
        make_payment("dee", 0, 9000.0, transaction_id="genuine", currency="USD"),
    ]
    labels_df = frauds(spark, "resent", "same window", "quiet", "no rate", "no amount")
    eur_rate = {"rate_date": date(2025, 2, 28), "currency": "EUR", "usd_rate": 1.5}
    rates_df = make_df(spark, [eur_rate], TABLE_SCHEMAS["exchange_rates"])
    losses_df = sum_daily_losses(archive(spark, payments), labels_df, rates_df)
    assert_same_rows(losses_df, [(date(2025, 3, 1), 3, 2, 2, 6005.0, 70.0)])


def test_compromise_report_attributes_fraud_to_previously_visited_merchants(spark):
    payments = [
        *[make_payment(user, 10, merchant="skimmer") for user in ("ann", "bob")],
        *[
            make_payment(user, 20, merchant="fence", transaction_id=user)
            for user in ("ann", "bob")
        ],
        *[
            make_payment(user, 30, merchant="bakery")
            for user in ("ann", "cy", "dee", None)
        ],
    ]
    merchants_df = find_compromised_merchants(
        archive(spark, payments), frauds(spark, "ann", "bob")
    )
    assert_same_rows(
        merchants_df,
        [
            ("skimmer", 2, 2, timestamp_at(10), timestamp_at(10), 1.0, 0.25, False),
            ("bakery", 2, 0, None, None, 1.0, 1.0, False),
        ],
    )


@pytest.mark.parametrize("skimmers", [[], ["shop 7"]])
def test_flags_only_compromised_merchants(spark, skimmers):
    rng, payments, victims = random.Random(0), [], []
    for user in map(str, range(4000)):
        merchants = [f"shop {rng.randrange(300)}" for _ in range(3)]
        payments += [
            make_payment(user, 10, merchant=merchant) for merchant in merchants
        ]
        if rng.random() < (0.6 if set(merchants) & set(skimmers) else 0.1):
            victims.append(user)
            payments.append(make_payment(user, 20, transaction_id=user))
    merchants_df = find_compromised_merchants(
        archive(spark, payments), frauds(spark, *victims)
    )
    assert [
        row.merchant for row in merchants_df.filter("is_compromised").collect()
    ] == skimmers


def test_binomial_tails_on_both_sides_of_the_mean(spark):
    def compute_exact_tail(min_hits: int, trials: int) -> float:
        outcomes = sum(
            math.comb(trials, k) * 7 ** (trials - k)
            for k in range(min_hits, trials + 1)
        )
        return float(Fraction(outcomes, 8**trials))

    cases = [
        (0, 1),
        (1, 1),
        (3, 20),
        (21, 21),
        *[(k, 2000) for k in (1, 240, 250, 251, 500)],
    ]
    df = make_df(
        spark, [{"k": k, "n": n} for k, n in cases], {"k": "bigint", "n": "bigint"}
    )
    tails_df = df.withColumn("tail", binomial_tail(col("k"), col("n"), 1 / 8))
    assert_same_rows(tails_df, [(*case, compute_exact_tail(*case)) for case in cases])
