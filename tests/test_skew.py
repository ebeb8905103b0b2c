"""Check that skew-safe joins and windows are correct and distribute hot keys across partitions."""

from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id

from tests.builders import make_df, make_payment
from tests.compare import assert_same_rows
from txnrisk.operators.skew import (
    skew_safe_join,
    max_of,
    min_of,
    with_window_aggregates,
    sum_of,
    with_previous,
)
from txnrisk.plans.review import alert_evidence
from txnrisk.sources.dataset import TABLE_SCHEMAS

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = {"key": "string", "place": "int", "value": "int"}
KEYS = ["busy"] * 6 + [None, None, "", "rare"]
ROWS = [
    (KEYS[position % 10], position, position * 7 % 11 or None)
    for position in range(400)
]


def make_keyed_df(spark, rows) -> DataFrame:
    return make_df(spark, [dict(zip(SCHEMA, row, strict=True)) for row in rows], SCHEMA)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("at_most", [None, 1], ids=["cut", "uncut"])
def test_window_aggregates_match_python_reference(spark, at_most):
    def compute_expected_row(key, position, value):
        group = [(p, v) for k, p, v in ROWS if k == key and v is not None]
        preceding_sum = sum(v for p, v in group if p < position)
        following_min = min((v for p, v in group if p > position), default=None)
        return (
            key,
            position,
            value,
            preceding_sum,
            following_min,
            max(v for _, v in group),
        )

    value_col = col("value")
    aggregated_df = with_window_aggregates(
        make_keyed_df(spark, ROWS),
        ["key"],
        ["place"],
        before={"total": sum_of(value_col)},
        after={"least": min_of(value_col)},
        overall={"greatest": max_of(value_col)},
        at_most=at_most,
    )
    assert_same_rows(aggregated_df, [compute_expected_row(*row) for row in ROWS])


def test_window_aggregates_without_partition_keys_cover_whole_table(spark):
    aggregated_df = with_window_aggregates(
        make_keyed_df(spark, ROWS), [], ["place"], after={"later": sum_of(lit(1))}
    )
    assert_same_rows(aggregated_df, [(*row, len(ROWS) - 1 - row[1]) for row in ROWS])


@pytest.mark.parametrize("at_most", [None, 1], ids=["cut", "uncut"])
def test_with_previous_matches_python_reference_on_ties_and_nulls(spark, at_most):
    expected = []
    for key in set(KEYS):
        values = sorted(
            (value for k, _, value in ROWS if k == key), key=lambda value: value or 0
        )
        expected.append((key, values[0], False, None))
        expected += [
            (key, value, True, prev_value) for prev_value, value in pairwise(values)
        ]

    lagged_df = with_previous(make_keyed_df(spark, ROWS), ["key"], ["value"], at_most)
    lag_cols = isnotnull("previous"), col("previous.value").alias("earlier")
    assert_same_rows(lagged_df.select("key", "value", *lag_cols), expected)


@pytest.mark.parametrize("small", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_matches_dict_lookup(spark, how, small):
    notes = {"busy": "a", None: "b", "absent": "c"}
    lookup_rows = [{"key": key, "note": note} for key, note in notes.items()]
    lookup_df = make_df(spark, lookup_rows, {"key": "string", "note": "string"})
    expected = {
        "inner": [(*row, notes[row[0]]) for row in ROWS if row[0] in notes],
        "left": [(*row, notes.get(row[0])) for row in ROWS],
        "semi": [row for row in ROWS if row[0] in notes],
        "anti": [row for row in ROWS if row[0] not in notes],
    }
    assert_same_rows(
        skew_safe_join(make_keyed_df(spark, ROWS), lookup_df, ["key"], how, small),
        expected[how],
    )


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = make_keyed_df(
        spark, [("busy", position, 1) for position in range(5000)]
    )
    lookup_df = make_df(
        spark, [{"key": "busy", "note": "a"}], {"key": "string", "note": "string"}
    )
    aggregated_df = with_window_aggregates(
        skewed_df, ["key"], ["place"], before={"total": sum_of(col("value"))}
    )
    assert get_max_partition_fraction(aggregated_df) < 0.2
    assert (
        get_max_partition_fraction(skew_safe_join(skewed_df, lookup_df, ["key"])) < 0.2
    )
    assert (
        get_max_partition_fraction(with_previous(skewed_df, ["key"], ["place"])) < 0.2
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, configure, folder):
    configure("spark.sql.adaptive.enabled", "false")
    duplicates_df = make_df(
        spark,
        [make_payment("ann", 0, 4000.0)] * 5000,
        TABLE_SCHEMAS["card_transactions"],
    )
    duplicates_df.write.parquet(str(folder / "card_transactions.parquet"))
    evidence_df = alert_evidence(spark, str(folder))
    assert get_max_partition_fraction(evidence_df) < 0.2
    assert_same_rows(evidence_df.select("seq_no"), [(i + 1,) for i in range(5000)])
