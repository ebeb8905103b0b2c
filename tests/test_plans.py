"""Check that every plan with a reference SQL query returns exactly that query's result."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    REFERENCE_QUERIES,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
)
from txnrisk.plans.catalog import PLANS
from txnrisk.storage.files import Location
from txnrisk.storage.workspace import RUN_NAME_SETTING
from txnrisk.streaming.job import StreamJob

# Streaming plans that use a different code path for large micro-batches.
SIZED_STREAMS = [
    "stream_country_changes",
    "stream_new_countries",
    "stream_probe_then_spend",
    "stream_watchlist_hits",
]
OTHER_STREAMS = [
    "alert_load_counts",
    "alert_receipt_audit",
    "batch_audit_totals",
    "detect_and_publish_alerts",
    "flow_loss_audit",
    "isolate_failed_batches",
    "isolate_refused_alerts",
    "load_alert_table",
    "merge_topic_into_archive",
    "screening_counters",
    "resume_alert_load",
    "screen_end_to_end",
    "stream_alert_updates",
    "stream_dedup_transactions",
    "stream_final_alerts",
    "stream_late_transactions",
    "stream_user_profiles",
    "upsert_alert_table",
]
CRASH_MESSAGE = "the job was killed by the test"


@pytest.fixture
def run(spark):
    """Return a function that runs a plan by name."""
    return lambda name, data_dir: PLANS[name](spark, data_dir)


@pytest.fixture
def run_with_crashes(run, configure, monkeypatch):
    """Return a small-batch plan runner that crashes and restarts after each write of batch 2."""
    original_create = Location.create_atomically
    run_name = uuid4().hex

    def create_and_crash(location, write):
        created = original_create(location, write)
        if created and f"-{2:010d}" in location.name:
            raise RuntimeError(CRASH_MESSAGE)
        return created

    def run_with_restarts(name: str, data_dir: str):
        configure(RUN_NAME_SETTING, run_name)
        monkeypatch.setattr(StreamJob, "follows_batches", True)
        monkeypatch.setattr(Location, "create_atomically", create_and_crash)
        with pytest.raises(StreamingQueryException, match=CRASH_MESSAGE):
            run(name, data_dir)
        while True:
            try:
                return run(name, data_dir)
            except StreamingQueryException as error:
                if CRASH_MESSAGE not in str(error):
                    raise

    return run_with_restarts


def matching_rows(run, data_dir: str):
    """Return a function that checks a plan against its reference SQL and returns the row count."""
    return lambda name: assert_matches_sql(
        run(name, data_dir), REFERENCE_QUERIES[name], data_dir
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_sql_on_sample_data(side_by_side, run, sample_dir, name):
    assert side_by_side(matching_rows(run, sample_dir)) > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_QUERIES if name not in OTHER_STREAMS]
)
def test_matches_sql_on_edge_cases(side_by_side, run, awkward_dir, name):
    assert side_by_side(matching_rows(run, awkward_dir)) > 0


@pytest.mark.parametrize("name", SIZED_STREAMS + OTHER_STREAMS)
def test_matches_sql_on_edge_cases_after_crashes(
    side_by_side, run_with_crashes, awkward_dir, name
):
    assert side_by_side(matching_rows(run_with_crashes, awkward_dir)) > 0


@pytest.mark.usefixtures("losing_executors")
@pytest.mark.parametrize(
    "name",
    ["alert_load_counts", "batch_audit_totals", "fraud_rings", "merchant_alert_rates"],
)
def test_matches_sql_after_executor_loss(side_by_side, run, sample_dir, name):
    assert side_by_side(matching_rows(run, sample_dir)) > 0


@pytest.mark.parametrize(
    "name", ["approx_heavy_users", "stream_bounded_dedup", "stream_model_scoring"]
)
def test_crash_recovery_matches_uninterrupted_run(
    run, run_with_crashes, awkward_dir, name
):
    baseline_rows = collect_sorted_rows(run(name, awkward_dir))
    assert_same_rows(run_with_crashes(name, awkward_dir), baseline_rows, tolerance=1e-6)


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(side_by_side, run, empty_dir, name):
    row_counts = {
        "flag_combinations": 8,
        "learn_rule_weights": 4,
        "screening_counters": 5,
    }
    assert len(
        side_by_side(lambda plan: collect_sorted_rows(run(plan, empty_dir)))
    ) == row_counts.get(name, 0)


def test_every_plan_is_documented():
    plan_docs = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in plan_docs] == []
