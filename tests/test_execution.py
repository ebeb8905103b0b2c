"""Test the physical plan properties that the queries need in order to scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import make_arrow_table
from txnrisk.plans.catalog import PLANS
from txnrisk.schemas import MESSAGE_SCHEMA
from txnrisk.sources.captures import BatchQueue, Capture
from txnrisk.storage import workspace


@pytest.fixture
def explain(spark, sample_dir, capsys):
    """Return a function that renders the physical plan for a given plan name as text."""

    def get_physical_plan(name: str) -> str:
        PLANS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_scoring_prunes_columns_and_aggregates_before_shuffle(explain):
    plan = explain("window_scores")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["user_id", "amount", "country", "timestamp_text"]
    assert plan.index("partial_count") < plan.index("hashpartitioning")
    assert count_shuffles(plan) == 2


def test_approx_country_count_saves_one_shuffle(explain):
    assert count_shuffles(explain("approx_window_scores")) == 1


def test_payload_is_decoded_once_regardless_of_filters(explain):
    assert explain("split_window_losses").count("from_json(StructField") == 1


def test_finite_amount_filter_is_pushed_down(explain):
    pushed_filters = re.search(
        r"PushedFilters: (.*)", explain("approx_amount_quantiles")
    )[1]
    assert "LessThanOrEqual(amount" in pushed_filters


@pytest.mark.parametrize("name", ["daily_review_queue", "review_sample"])
def test_window_group_limit_is_applied_before_shuffle(explain, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain(name))


@pytest.mark.parametrize(
    "name",
    [
        "amount_threshold_curve",
        "country_changes",
        "hourly_alert_trend",
        "session_scores",
        "sliding_window_alerts",
        "trailing_transaction_scores",
        "user_amount_outliers",
    ],
)
@pytest.mark.parametrize("large", [False, True], ids=["small", "large"])
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    request, explain, name, large
):
    if large:
        request.getfixturevalue("as_if_large")
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoop|SinglePartition", explain(name)
    )


@pytest.mark.parametrize(("row_group_size", "expected"), [(1000, 0), (100_000, 1)])
def test_only_unsplittable_files_are_repartitioned_for_parsing(
    spark, tmp_path, capsys, row_group_size, expected
):
    messages = make_arrow_table([{"msg_offset": 0}] * 100_000, MESSAGE_SCHEMA)
    pq.write_table(messages, tmp_path / "transaction_messages.parquet", row_group_size)
    PLANS["decode_transactions"](spark, str(tmp_path)).explain("formatted")
    assert count_shuffles(capsys.readouterr().out) == expected


def test_large_single_file_batch_is_split_across_tasks(folder, tmp_path):
    pq.write_table(
        make_arrow_table([{"batch_no": 0}] * 100_000, MESSAGE_SCHEMA),
        tmp_path / "capture",
    )
    BatchQueue(folder / "queue").put(Capture(folder / "capture").read(), "all")
    assert len(list((tmp_path / "queue").rglob("*.parquet"))) > 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "most"),
    [("alert_evidence", 3), ("hops_from_known_fraud", 5), ("rule_set_backtest", 2)],
)
def test_archive_scan_count_is_bounded_without_broadcasts(
    spark, sample_dir, folder, configure, monkeypatch, name, most
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", 1000)
    original_parquet = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(
        workspace, "fits_broadcast", lambda df: pytest.fail("labels were read")
    )
    PLANS[name](spark, sample_dir).write.parquet(str(folder / "result"))
    assert 0 < "".join(plans).count("card_transactions.parquet") <= most


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["alert_evidence", "country_changes", "topic_offset_audit"]
)
def test_hot_key_split_points_stay_in_codegen_and_are_not_copied(
    explain, configure, name
):
    configure("spark.sql.adaptive.enabled", "false")
    nodes = explain(name).split("\n\n")
    consumers = [
        node.splitlines()[0] for node in nodes if re.search(r"\nInput .*_cuts#", node)
    ]
    assert consumers
    assert [
        node
        for node in consumers
        if not re.search("codegen id|BroadcastExchange", node)
    ] == []
