"""Test that archive maintenance retains alert and fraud evidence and removes stale checkpoints."""

from pathlib import Path

from tests.builders import archive, timestamp_at, make_df, make_payment
from tests.compare import assert_same_rows
from txnrisk.operators.archive import count_removed_per_day, apply_retention_policy
from txnrisk.operators.history import with_history_features
from txnrisk.sources.dataset import TABLE_SCHEMAS


def test_retention_keeps_evidence_with_null_received_at(spark):
    rows = [
        make_payment("alerted", 0, 5000.0, received_at=None),
        make_payment("defrauded", 0, transaction_id="stolen", received_at=None),
        make_payment("ordinary", 0, received_at=None),
        make_payment("recent", 600),
    ]
    labels_df = make_df(
        spark,
        [{"transaction_id": "stolen", "is_fraud": 1}],
        TABLE_SCHEMAS["fraud_labels"],
    )
    archive_df = archive(spark, rows)
    retained_df = apply_retention_policy(
        archive_df, labels_df, cutoff=timestamp_at(600)
    )
    expected_reasons = [
        ("alerted", "alert"),
        ("defrauded", "fraud"),
        ("recent", "recent"),
    ]
    assert_same_rows(retained_df.select("user_id", "kept_as"), expected_reasons)
    assert_same_rows(count_removed_per_day(archive_df, retained_df), [(None, 1)])


def test_history_features_keep_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*"))
    rows = [
        make_payment("ann", second, transaction_id=str(second)) for second in (0, 60)
    ]
    history_df = with_history_features(
        archive(spark, rows), make_df(spark, [], TABLE_SCHEMAS["stored_alerts"])
    )
    assert_same_rows(
        history_df.select("transaction_id", "hour_count"), [("0", 0), ("60", 1)]
    )
    assert len(set(checkpoint_dir.glob("*")) - existing_checkpoints) == 1
