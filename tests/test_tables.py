"""Check that writes are atomic and idempotent, and never overwrite existing data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, collect_set, lit, when

from tests.compare import collect_sorted_rows
from txnrisk.storage.tables import KeyedTable, Ledger, Table, bucket_of, write_once
from txnrisk.storage.workspace import (
    BROADCAST_BYTES_SETTING,
    Snapshot,
    temporary_snapshots,
)


def test_append_is_idempotent_per_commit(spark, folder):
    table = Table(folder, {"id": "int"})
    table.append(spark.range(2), "first")
    table.append(spark.range(9), "first")
    table.append(spark.range(1), "second")
    assert collect_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_failed_write_leaves_no_files_and_can_be_retried(spark, folder, tmp_path):
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        write_once(failing_df, folder / "result")
    assert list(tmp_path.iterdir()) == []
    assert write_once(spark.range(100), folder / "result").count() == 100


def test_concurrent_writes_keep_first_commit(spark, folder, tmp_path):
    def write_with_competing_commit(staging_dir) -> None:
        spark.range(5).write.parquet(str(staging_dir))
        write_once(spark.range(1), folder / "result")

    (folder / "result").create_atomically(write_with_competing_commit)
    assert collect_sorted_rows(spark.read.parquet(str(folder / "result"))) == [(0,)]
    assert [path.name for path in tmp_path.iterdir()] == ["result"]


def test_keyed_table_merge_is_idempotent_after_reopening(spark, folder):
    def open_table() -> KeyedTable:
        schema = {"id": "bigint", "seen": "bigint"}
        return KeyedTable(folder, schema, ["id"], [F.sum("seen").alias("seen")])

    for size in (1, 2, 1, 3, 2):
        open_table().merge(spark.range(size).withColumn("seen", lit(1)), f"size_{size}")
    assert collect_sorted_rows(open_table().read()) == [(0, 3), (1, 2), (2, 1)]
    active_dirs = {Path(file).parent.name for file in open_table().read().inputFiles()}
    assert active_dirs.isdisjoint(Path(path).name for path in open_table().superseded())


def test_keyed_table_storage_stays_bounded_across_merges(spark, folder):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS id", "1 AS seen"
    )
    schema = {"id": "bigint", "seen": "bigint"}
    agg_exprs = [F.sum("seen").alias("seen")]
    for batch_no in [*range(50), 0, 25]:
        table = KeyedTable(folder, schema, ["id"], agg_exprs)
        table.merge(df, f"batch-{batch_no}")
    assert collect_sorted_rows(table.read().groupBy("seen").count()) == [(50, 20_000)]
    active_files = [
        Path(file.removeprefix("file:")) for file in table.read().inputFiles()
    ]
    assert folder.size() < 3.5 * sum(file.stat().st_size for file in active_files)


def test_bucket_filter_prunes_row_groups(spark, folder, configure):
    configure("parquet.block.size", 2**17)
    table = Table(folder, {"id": "bigint"}, bucket_of("id"))
    table.append(spark.range(1_000_000, numPartitions=1), "all")
    buckets = spark.range(12).agg(collect_set(table.shelf)).first()[0]
    filtered_df = table.read(shelves=buckets)
    assert {row.id for row in filtered_df.collect()} > set(range(12))
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 300_000


def test_temporary_snapshots_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_snapshots():
        file = Path(Snapshot(spark.range(3)).rows.inputFiles()[0].removeprefix("file:"))
        raise ZeroDivisionError
    assert not file.exists()


def test_ledger_preserves_running_totals_after_reopening(folder):
    for commit_id, amount in [("a", 2), ("b", 3), ("b", 3), ("c", 4)]:
        ledger = Ledger(folder, {"total": "int"})
        ledger.append({"total": ledger.total("total", amount)}, commit_id)
    assert collect_sorted_rows(ledger.read()) == [(2,), (5,), (9,)]


def test_snapshot_broadcast_threshold_uses_bytes_not_row_count(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 1000)
    assert Snapshot(spark.range(100)).is_small
    assert not Snapshot(spark.range(1).select(lit("x" * 1000).alias("text"))).is_small


def test_snapshot_reports_tight_upper_bound_on_rows_per_key(spark):
    key = when(col("id") >= 3000, col("id")).alias("key")
    assert 3000 <= Snapshot(spark.range(10_000).select(key), "key").most_per_key < 3100
    assert Snapshot(spark.range(0), "id").most_per_key == 0


def test_snapshot_is_stored_in_checkpoint_dir_until_context_exit(spark):
    with Snapshot(spark.range(3), highest=F.max("id")) as snapshot:
        file = Path(snapshot.rows.inputFiles()[0].removeprefix("file:"))
        assert (snapshot.count, snapshot.measured["highest"]) == (3, 2)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file.exists()
    assert not file.exists()
