"""Test that payment history features are exact with or without skew and limit data movement."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import INF, NAN, make_arrow_table, timestamp_at, make_payment
from tests.compare import assert_matches_sql
from txnrisk.functions.times import DAY, HOUR
from txnrisk.operators.skew import HOT_KEY_ROWS_SETTING, CHUNK_ROWS_SETTING, has_hot_key
from txnrisk.plans.archive import PAYMENT_HISTORY_FEATURES_SQL, payment_history_features
from txnrisk.sources.dataset import TABLE_SCHEMAS, Dataset
from txnrisk.storage.workspace import BROADCAST_BYTES_SETTING

# Cover each lookback window boundary (+/- 1 microsecond), a long gap and a pre-epoch timestamp.
WINDOW_BOUNDARIES = [
    sum(parts)
    for parts in product([0, HOUR, DAY, DAY + HOUR, 7 * DAY], [-1e-6, 0, 1e-6])
]
TIMES = [*WINDOW_BOUNDARIES, 40 * DAY, -30_000 * DAY]
USER_MERCHANT_PAIRS = [
    *[("guest", "chain")] * 10,
    *product(["guest", "ann", "", None], ["chain", "shop", None]),
]
AMOUNTS = [1.0, 2.5, None, 4.0, NAN, 8.0, -3.0, INF, 16.0, 0.0, 32.0]


@pytest.fixture
def history_dir(tmp_path) -> str:
    payments = [
        make_payment(
            user,
            time,
            AMOUNTS[i % len(AMOUNTS)],
            transaction_id=str(i),
            merchant=merchant,
        )
        for i, ((user, merchant), time) in enumerate(
            product(USER_MERCHANT_PAIRS, TIMES)
        )
    ]
    payments += [
        make_payment(user, -HOUR, 1e300, transaction_id=user)
        for user in ("guest", "ann")
    ]
    alerts = [
        {
            "alert_id": i,
            "user_id": user,
            "window_start": timestamp_at(i % 7 * 600),
            "created_at": timestamp_at(time),
        }
        for i, (user, time) in enumerate(
            product(["guest", "ann", "bob", None], WINDOW_BOUNDARIES)
        )
    ]
    alerts.append(
        {
            "user_id": "guest",
            "window_start": timestamp_at(DAY),
            "created_at": timestamp_at(39 * DAY),
        }
    )
    for name, rows in {"card_transactions": payments, "stored_alerts": alerts}.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


@pytest.fixture
def hot_above(configure):
    """Disable broadcasts and return a function that sets the row count above which a key is hot."""
    configure(CHUNK_ROWS_SETTING, 1)
    configure(BROADCAST_BYTES_SETTING, -1)
    return lambda threshold: configure(HOT_KEY_ROWS_SETTING, threshold)


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame written to Parquet during the test."""
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.mark.parametrize("limit", [10_000, 120, 1], ids=["quiet", "mixed", "hot"])
def test_history_is_exact_and_writes_payments_three_times(
    spark, history_dir, hot_above, written, limit
):
    hot_above(limit)
    history_df = payment_history_features(spark, history_dir)
    assert_matches_sql(history_df, PAYMENT_HISTORY_FEATURES_SQL, history_dir)
    assert sum("transaction_id" in df.columns for df in written) == 3


def test_unskewed_keys_need_one_shuffle_each_and_no_join(
    spark, history_dir, hot_above, written
):
    hot_above(10_000)
    payment_history_features(spark, history_dir)
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in written
    )
    # Payments are shuffled by transaction, merchant and user; alerts are shuffled by window.
    assert plans.count("Exchange") == 4
    assert "Join" not in plans


def test_only_keys_above_row_threshold_are_hot(spark, history_dir, hot_above):
    payments_df = Dataset(spark, history_dir).table("card_transactions")
    hot_above(120)
    hot_key_df = payments_df.filter(has_hot_key(payments_df, ["user_id"]))
    assert hot_key_df.groupBy("user_id").count().collect() == [
        ("guest", 13 * len(TIMES) + 1)
    ]
    hot_above(10_000)
    assert has_hot_key(payments_df, ["user_id"]) is None
