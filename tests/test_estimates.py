"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, count_if

from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from txnrisk.operators.sketches import BloomFilter
from txnrisk.plans import estimates
from txnrisk.plans import shared_sql as sql


def collect_by_key(result, num_key_columns: int) -> dict[tuple, tuple]:
    return {
        row[:num_key_columns]: row[num_key_columns:]
        for row in collect_sorted_rows(result)
    }


def test_approx_window_scores_within_error_bound(spark, data_dir):
    estimated = estimates.approx_window_scores(spark, data_dir).toArrow()
    exact = run_sql(f"SELECT * FROM {sql.ARCHIVE_WINDOWS}", data_dir)
    exact_columns = [
        "user_id",
        "window_end",
        "txn_count",
        "max_amount",
        "high_value_flag",
    ]
    assert_same_rows(estimated.select(exact_columns), exact.select(exact_columns))

    compared_columns = [
        "user_id",
        "window_start",
        "distinct_countries",
        "location_change_flag",
    ]
    exact_counts = collect_by_key(exact.select(compared_columns), 2)
    for window, (estimate, flag) in collect_by_key(
        estimated.select(compared_columns), 2
    ).items():
        count = exact_counts[window][0]
        assert abs(estimate - count) <= (0 if count < 2 else max(2, 0.3 * count))
        assert flag == (estimate > 1)


def test_approx_active_users_within_error_bound(spark, data_dir):
    query = f"""
        WITH visits AS (
            SELECT event_time::DATE AS day, country, user_id FROM {sql.with_window_start(sql.ARCHIVE)}
            WHERE user_id IS NOT NULL)
        SELECT d.day, d.country, count(*) FILTER (v.day = d.day),
            count(DISTINCT user_id) FILTER (v.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, country FROM visits) d JOIN visits v
            ON v.country IS NOT DISTINCT FROM d.country AND v.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL"""
    exact = collect_by_key(run_sql(query, data_dir), 2)
    estimated = collect_by_key(estimates.approx_active_users(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (row_count, *user_counts) in exact.items():
        assert estimated[key][0] == row_count
        for estimate, count in zip(estimated[key][1:], user_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_amount_quantiles_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT currency, merchant_category, list(amount ORDER BY amount)
        FROM card_transactions WHERE isfinite(amount) GROUP BY ALL"""
    groups = collect_by_key(run_sql(query, data_dir), 2)
    estimated = collect_sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(estimated) == 4 * len(groups)
    for currency, category, per_mille, count, quantile in estimated:
        (amounts,) = groups[currency, category]
        min_rank = bisect_left(amounts, quantile) + 1
        max_rank = bisect_right(amounts, quantile)
        tolerance = 0.0005 * count + 1
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_approx_heavy_users_within_error_bound(spark, data_dir):
    query = f"SELECT user_id, count(*) FROM {sql.DECODED} WHERE user_id IS NOT NULL GROUP BY 1"
    exact = dict(collect_sorted_rows(run_sql(query, data_dir)))
    total = sum(exact.values())
    estimated = collect_sorted_rows(estimates.approx_heavy_users(spark, data_dir))
    heavy_hitters = {user for user, count in exact.items() if count > 0.002 * total}
    assert heavy_hitters <= {user for user, *_ in estimated}
    for user, estimate, total_messages in estimated:
        assert total_messages == total
        assert exact[user] >= 0.001 * total
        assert abs(estimate - exact[user]) <= 0.001 * total


def test_approx_replayed_events_within_false_positive_bound(spark, data_dir):
    query = f"""
        SELECT msg_partition, msg_offset, event_id,
            coalesce(event_id IN (SELECT event_id FROM card_transactions), false)
        FROM {sql.DECODED} WHERE event_id IS NOT NULL"""
    exact = collect_by_key(run_sql(query, data_dir), 3)
    estimated = collect_by_key(estimates.approx_replayed_events(spark, data_dir), 3)
    assert estimated.keys() == exact.keys()
    assert all(estimated[message] >= archived for message, archived in exact.items())
    new_events = {message[2] for message, (archived,) in exact.items() if not archived}
    false_positives = {
        message[2] for message in exact if estimated[message] != exact[message]
    }
    assert len(false_positives) <= 0.01 * len(new_events) + 3


def test_bloom_filter_too_large_to_broadcast(spark, as_if_large):
    values_df = spark.range(100_000).select(
        col("id").cast("string").alias("value"), "id"
    )
    is_member = col("id") < 50_000
    bloom = BloomFilter(BloomFilter.summarise(values_df.filter(is_member), "value"))
    matched_df = bloom.probe(values_df, "value", "found").filter("found")
    true_positives, false_positives = matched_df.agg(
        count_if(is_member), count_if(~is_member)
    ).first()
    assert true_positives == 50_000
    assert false_positives < 100
