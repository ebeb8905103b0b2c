"""Tests for bit-packed ID sets: exact membership, compact size and skew handling in shuffles."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents
from txnrisk.llm.id_sets import IdSet
from txnrisk.storage.workspace import BROADCAST_BYTES_SETTING

IDS = [None, -(2**63), -65, -64, -1, 0, 0, 1, 31, 32, 63, 64, 2**40, 2**63 - 1]


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    "members", [[], IDS[::2], IDS[1::2]], ids=["none", "even", "odd"]
)
def test_filtering_matches_python_set_membership(spark, request, members, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    id_set = IdSet(documents(spark, zip(members)), "doc_id")
    df = documents(spark, zip(IDS)).select("doc_id")
    assert_same_rows(
        id_set.narrow(df), [(doc_id,) for doc_id in IDS if doc_id in members]
    )
    assert_same_rows(
        id_set.without(df), [(doc_id,) for doc_id in IDS if doc_id not in members]
    )


def test_consecutive_ids_use_two_bits_each_and_avoid_shuffle(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 64_000 * 2 // 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(64_000)
    unmatched_df = IdSet(df.filter("id % 4 > 0"), "id").without(df)
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert unmatched_df.count() == 16_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("busy_id", [None, 7])
def test_distributes_hot_key_rows_across_partitions(spark, configure, busy_id):
    configure("spark.sql.adaptive.enabled", "false")
    df = documents(spark, [(busy_id, str(i)) for i in range(5000)])
    unmatched_df = IdSet(documents(spark, [(8,)]), "doc_id").without(df)
    rows_per_partition = Counter(
        collect_sorted_rows(unmatched_df.select(spark_partition_id()))
    )
    assert rows_per_partition.total() == 5000
    assert max(rows_per_partition.values()) < 1000
