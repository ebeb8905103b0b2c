"""Plans that compute approximate metrics in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.columns import all_not_null
from txnrisk.operators import sketches
from txnrisk.operators.messages import decode_transactions
from txnrisk.operators.scoring import score_windows
from txnrisk.schemas import MESSAGE_ID_COLUMNS
from txnrisk.sources.dataset import Dataset
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import get_work_folder
from txnrisk.streaming.heavy_users import HeavyHitterTracker


def approx_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user window in a single shuffle using an approximate distinct country count."""
    return score_windows(Dataset(spark, data_dir).archive(), approximate=True)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per day and country, then estimate daily and weekly active users from them."""
    sketches_df = sketches.sketch_daily_users(Dataset(spark, data_dir).archive())
    return sketches.estimate_active_users(
        write_once(sketches_df, get_work_folder(spark, "user-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper amount quantiles per currency and category as candidate amount thresholds."""
    return sketches.estimate_amount_quantiles(
        Dataset(spark, data_dir).table("card_transactions")
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter accounts in the stream, which repeatedly trigger the frequency rule."""
    tracker = HeavyHitterTracker(get_work_folder(spark, "heavy-users"))
    return tracker.run(
        Dataset(spark, data_dir).capture("transaction_messages")
    ).result()


def approx_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of archived event IDs and flag messages that may already be archived."""
    dataset = Dataset(spark, data_dir)
    blocks_df = sketches.BloomFilter.summarise(
        dataset.table("card_transactions"), "event_id"
    )
    bloom_filter = sketches.BloomFilter(
        write_once(blocks_df, get_work_folder(spark, "event-filter"))
    )
    decoded_df = decode_transactions(
        dataset.spread("transaction_messages"), ["event_id"]
    )
    events_df = decoded_df.filter(all_not_null("event_id")).select(
        *MESSAGE_ID_COLUMNS, "event_id"
    )
    return bloom_filter.probe(events_df, "event_id", "maybe_archived")
