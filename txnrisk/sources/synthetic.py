"""Deterministic, labelled synthetic transactions for load testing."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, struct, when

from txnrisk.functions.draws import RowRandomGenerator


class TrafficProfile(NamedTuple):
    """Sampling parameters for one class of transactions."""

    amounts: tuple[float, float]
    countries: tuple[str, ...]
    categories: tuple[str, ...]


# Traffic mix: amount range, countries and merchant categories per profile, plus shared currencies.
NORMAL = TrafficProfile((10, 3000), ("US", "UK", "DE", "FR"), ("retail", "food", "gas"))
ANOMALOUS = TrafficProfile(
    (2000, 8000), ("NG", "BR", "RU", "CN"), ("electronics", "luxury", "travel")
)
ANOMALOUS_SHARE = 0.1
CURRENCIES = ("USD", "EUR", "GBP")

# Components of a synthetic merchant name.
_NAME_PARTS = (
    (
        "Al",
        "Bren",
        "Cor",
        "Dun",
        "Esk",
        "Fal",
        "Gor",
        "Hul",
        "Isk",
        "Jor",
        "Kel",
        "Lum",
    ),
    (
        "bara",
        "dell",
        "fina",
        "gard",
        "holt",
        "mira",
        "nock",
        "quist",
        "rith",
        "vane",
        "wick",
    ),
    (" Market", " Trading", " Supply", " Outfitters", " Depot", " Goods", " Services"),
    (" Ltd", " Inc.", " GmbH", " & Co", " Group"),
)
_ROWS_PER_TASK = 2_000_000


def generate_transactions(
    spark: SparkSession,
    count: int,
    seed: int = 0,
    *,
    start: datetime = datetime(2025, 3, 1),
    end: datetime = datetime(2025, 4, 1),
    users: int | None = None,
) -> DataFrame:
    """Generate ``count`` transactions, each with a ``row_no`` and an ``is_fraud`` label.

    The same seed produces the same rows on any cluster. By default each row has a unique user, so
    only the amount rule can fire. Set ``users`` to a pool size to exercise the other two rules.
    """
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    rng = RowRandomGenerator(seed, col("id"))
    is_anomalous = rng.uniform("kind") < ANOMALOUS_SHARE
    user_rng = (
        rng if users is None else RowRandomGenerator(seed, rng.index("payer", users))
    )

    def sample_payment(profile: TrafficProfile) -> Column:
        return struct(
            rng.uniform("amount", *profile.amounts).alias("amount"),
            rng.choice("country", profile.countries).alias("country"),
            rng.choice("category", profile.categories).alias("category"),
        )

    payment = when(is_anomalous, sample_payment(ANOMALOUS)).otherwise(
        sample_payment(NORMAL)
    )
    name_parts = [
        rng.choice(f"merchant{i}", choices) for i, choices in enumerate(_NAME_PARTS)
    ]
    return spark.range(0, count, numPartitions=num_partitions).select(
        col("id").alias("row_no"),
        rng.uuid("event").alias("event_id"),
        rng.uuid("transaction").alias("transaction_id"),
        user_rng.uuid("user").alias("user_id"),
        payment["amount"].alias("amount"),
        rng.choice("currency", CURRENCIES).alias("currency"),
        concat(*name_parts).alias("merchant"),
        payment["country"].alias("country"),
        rng.iso_time("time", start, end).alias("timestamp_text"),
        payment["category"].alias("merchant_category"),
        is_anomalous.cast("int").alias("is_fraud"),
    )
