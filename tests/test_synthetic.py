"""Check that synthetic transactions follow the specified distributions on any cluster layout."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_sorted_rows, run_sql
from txnrisk.plans.flow import synthetic_transactions
from txnrisk.sources import synthetic
from txnrisk.sources.synthetic import generate_transactions

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"


@pytest.fixture(scope="module")
def rows(spark, sample_dir) -> pd.DataFrame:
    return synthetic_transactions(spark, sample_dir).toPandas()


def assert_proportion(mask: pd.Series, proportion: float) -> None:
    stddev = math.sqrt(len(mask) * proportion * (1 - proportion))
    assert abs(mask.sum() - len(mask) * proportion) <= 5 * stddev + 1


def assert_uniform_choice(values: pd.Series, options) -> None:
    assert set(values) == set(options)
    for option in options:
        assert_proportion(values == option, 1 / len(options))


def assert_uniform(values: pd.Series, low, high) -> None:
    assert_uniform_choice(np.floor(4 * ((values - low) / (high - low))), range(4))


def test_generates_one_complete_row_per_archived_row(rows, sample_dir):
    [(count,)] = collect_sorted_rows(
        run_sql("SELECT count(*) FROM card_transactions", sample_dir)
    )
    assert sorted(rows.row_no) == list(range(count))
    assert rows.notna().all(axis=None)
    ids = pd.concat([rows.event_id, rows.transaction_id, rows.user_id])
    assert ids.is_unique
    assert ids.str.fullmatch(UUID_PATTERN).all()


def test_columns_follow_expected_distributions(rows):
    normal_df = rows[rows.is_fraud == 0]
    fraud_df = rows[rows.is_fraud == 1]
    assert_proportion(rows.is_fraud, 0.1)
    assert_uniform(normal_df.amount, 10, 3000)
    assert_uniform(fraud_df.amount, 2000, 8000)
    assert_uniform_choice(normal_df.country, ["US", "UK", "DE", "FR"])
    assert_uniform_choice(fraud_df.country, ["NG", "BR", "RU", "CN"])
    assert_uniform_choice(normal_df.merchant_category, ["retail", "food", "gas"])
    assert_uniform_choice(
        fraud_df.merchant_category, ["electronics", "luxury", "travel"]
    )
    assert_uniform_choice(rows.currency, ["USD", "EUR", "GBP"])
    timestamps = pd.to_datetime(rows.timestamp_text, format="ISO8601")
    assert_uniform(timestamps, pd.Timestamp("2025-03-01"), pd.Timestamp("2025-04-01"))


def test_rows_depend_on_seed_but_not_on_partitioning(spark, monkeypatch):
    baseline = collect_sorted_rows(generate_transactions(spark, 100, seed=1))
    assert set(baseline).isdisjoint(
        collect_sorted_rows(generate_transactions(spark, 100, seed=2))
    )
    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 1)
    assert collect_sorted_rows(generate_transactions(spark, 100, seed=1)) == baseline


def test_generates_requested_number_of_distinct_users(spark):
    assert (
        generate_transactions(spark, 500, users=7).select("user_id").distinct().count()
        == 7
    )
