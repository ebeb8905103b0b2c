"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import json

import pytest

from tests.compare import (
    REFERENCE_QUERIES,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from txnrisk.cli import main
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.messages import decode_alerts
from txnrisk.plans.catalog import PLANS
from txnrisk.schemas import ALERT_SCHEMA, STORED_ALERT_SCHEMA
from txnrisk.sources import captures
from txnrisk.sources.alert_tables import AlertTable, CurrentAlertTable
from txnrisk.storage import tables


def txnrisk(*words: str, **options: object) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_pipeline_from_synthetic_transactions_to_alert_table(spark, folder, capsys):
    synthetic = folder / "invented"
    transactions = folder / "transactions"
    table = folder / "table"
    paths = {
        "source": transactions,
        "alerts": folder / "alerts",
        "state": folder / "state",
    }
    txnrisk("synthesize", rows=300, seed=5, target=synthetic)
    for commit in ("monday", "monday", "tuesday"):
        txnrisk(
            "publish",
            source=synthetic,
            target=transactions,
            commit=commit,
            state=paths["state"],
        )
        txnrisk("screen", **paths, target=table, amount_limit=6000)

    assert capsys.readouterr().out.splitlines() == [
        f"sent {n} messages" for n in (300, 0, 300)
    ]
    high_value_df = (
        spark.read.parquet(str(synthetic))
        .filter("amount > 6000")
        .select("user_id", "amount")
    )
    assert_same_rows(
        AlertTable(table).read().select("user_id", "max_amount"),
        high_value_df.union(high_value_df),
    )

    txnrisk("counters", state=folder / "state")
    output_lines = capsys.readouterr().out.splitlines()
    totals = {name: int(total) for name, total in map(str.split, output_lines[1::2])}
    assert totals == {
        "messages_sent_total": 600,
        "spark_batches_total": 2,
        "fraud_detected_total": 2 * high_value_df.count(),
        "fraud_saved_total": 2 * high_value_df.count(),
        "db_errors_total": 0,
    }


@pytest.mark.parametrize(
    "name", ["detect", "screen", "final-alerts", "late-transactions"]
)
def test_commands_respect_batch_numbers_regardless_of_byte_limit(
    side_by_side, spark, folder, sample_dir, monkeypatch, name
):
    for module in (captures, tables):
        monkeypatch.setattr(module, "max_batch_bytes", lambda spark: 1)

    def run_and_verify(command: str) -> int:
        source, state, target = (
            folder / f"{command}-{suffix}" for suffix in ("in", "state", "out")
        )
        messages_df = spark.read.parquet(f"{sample_dir}/transaction_messages.parquet")
        messages_df.repartition(3).write.parquet(str(source))
        if command == "detect":
            txnrisk(command, source=source, state=state, target=target)
            plan = "replay_failed_batches"
            result_df = decode_alerts(spark.read.parquet(str(target)))
            result_df = result_df.select("batch_no", *ALERT_SCHEMA)
        elif command == "screen":
            txnrisk(
                command,
                source=source,
                state=state,
                alerts=folder / "alerts",
                target=target,
            )
            plan = "screen_end_to_end"
            result_df = AlertTable(target).read().select(*STORED_ALERT_SCHEMA)
        else:
            txnrisk(
                "watch",
                command,
                "--end-of-input",
                source=source,
                state=state,
                export=target,
            )
            plan = f"stream_{command.replace('-', '_')}"
            result_df = spark.read.parquet(str(target))
            result_df = result_df.drop("topic", "appended_at", "msg_key", "msg_value")
        return assert_matches_sql(result_df, REFERENCE_QUERIES[plan], sample_dir)

    assert side_by_side(run_and_verify) > 0


def test_load_upserts_one_row_per_window(folder, awkward_dir):
    txnrisk(
        "load",
        source=f"{awkward_dir}/alert_messages.parquet",
        existing=f"{awkward_dir}/stored_alerts.parquet",
        row_per="window",
        state=folder / "state",
        target=folder / "table",
    )
    alerts_df = CurrentAlertTable(folder / "table").read()
    assert_matches_sql(alerts_df, REFERENCE_QUERIES["upsert_alert_table"], awkward_dir)


def test_watch_writes_plain_parquet_table(spark, folder, awkward_dir):
    source = f"{awkward_dir}/transaction_messages.parquet"
    txnrisk("watch", "watchlist", source=source, data=awkward_dir, state=folder)
    hits_df = spark.read.parquet(str(folder / "hits")).drop("commit")
    assert_matches_sql(hits_df, REFERENCE_QUERIES["stream_watchlist_hits"], awkward_dir)


def test_watch_exports_snapshot_of_merged_table(spark, folder, awkward_dir):
    source = f"{awkward_dir}/transaction_messages.parquet"
    export_dir = folder / "export"
    txnrisk(
        "watch",
        "profiles",
        source=source,
        data=awkward_dir,
        state=folder,
        export=export_dir,
    )
    exported_df = spark.read.parquet(str(export_dir))
    assert_matches_sql(
        exported_df, REFERENCE_QUERIES["stream_user_profiles"], awkward_dir
    )


def test_train_saves_model_and_reports_metrics(folder, sample_dir, capsys):
    txnrisk(
        "train",
        source=f"{sample_dir}/card_transactions.parquet",
        labels=f"{sample_dir}/fraud_labels.parquet",
        cutoff="2025-03-08",
        target=folder,
    )
    assert json.loads(capsys.readouterr().out)["roc_area"] >= 0.9
    points_df = Scorecard.load(folder / "model").points
    points_by_country = dict(
        collect_sorted_rows(
            points_df.filter("feature = 'country'").select("value", "points")
        )
    )
    assert points_by_country["NG"] > points_by_country["US"]


def test_backfill_is_idempotent(spark, folder, awkward_dir):
    archive_path = f"{awkward_dir}/card_transactions.parquet"
    table_path = f"{awkward_dir}/stored_alerts.parquet"
    txnrisk("backfill", source=archive_path, table=table_path, target=folder / "once")
    txnrisk(
        "backfill",
        source=archive_path,
        table=folder / "once/alerts",
        target=folder / "twice",
    )
    first_run_df, second_run_df = (
        spark.read.parquet(f"{folder}/{name}/alerts").drop("merge_action", "created_at")
        for name in ("once", "twice")
    )
    assert_same_rows(second_run_df, first_run_df)
    expected = run_sql(REFERENCE_QUERIES["backfill_alert_table"], awkward_dir)
    assert first_run_df.select("alert_id").distinct().count() == expected.num_rows


def test_report_writes_plan_output(spark, folder, awkward_dir):
    txnrisk("report", "archive_alerts", data=awkward_dir, target=folder / "report")
    report_df = spark.read.parquet(str(folder / "report"))
    assert_matches_sql(report_df, REFERENCE_QUERIES["archive_alerts"], awkward_dir)


def test_plans_command_lists_all_plans(capsys):
    txnrisk("plans")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("watch profiles --source a --state b", "needs --data"),
        ("watch dedup --source a --state b --export c --every 1s", "a job that stops"),
        (
            "detect --source a --state b --target c --window-seconds 0",
            "must be positive",
        ),
        (
            "load --source a --state b --target jdbc:c --row-per window",
            "row per message",
        ),
    ],
)
def test_rejects_invalid_arguments(capsys, line, complaint):
    with pytest.raises(SystemExit):
        main(line.split())
    assert complaint in capsys.readouterr().err
