"""Data sketches for approximate distinct counts, quantiles and set membership."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from txnrisk.functions.columns import all_of, all_not_null, is_finite
from txnrisk.operators.skew import skew_safe_join, get_shuffle_partitions
from txnrisk.storage.workspace import may_broadcast

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 %.
_HLL_PRECISION_BITS = 14
_QUANTILE_ACCURACY = 10_000


def _coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Cap the partition count at the cluster's configured parallelism.

    Every task sends one sketch per group to the reducer that merges them, whose work would
    otherwise grow with the input size.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, get_shuffle_partitions(df)))


def sketch_daily_users(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of users per day and country."""
    # Hash the id because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION_BITS)
    return (
        _coalesce_to_parallelism(
            transactions.filter(all_not_null("user_id", "event_time"))
        )
        .groupBy(col("event_time").cast("date").alias("event_date"), "country")
        .agg(count("*").alias("txn_count"), sketch.alias("users"))
    )


def estimate_active_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing-week active users using only ``sketch_daily_users`` output."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy(date_add("event_date", "age").alias("event_date"), "country")
        .agg(
            F.max(when(is_same_day, col("txn_count"))).alias("txn_count"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("week_users"),
        )
        .filter(all_not_null("txn_count"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per currency and category, with a relative rank error of 0.01 %."""
    probabilities = [level / 1000 for level in per_mille]
    groups = (
        _coalesce_to_parallelism(transactions.filter(is_finite("amount")))
        .groupBy("currency", "merchant_category")
        .agg(
            count("*").alias("amount_count"),
            percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(per_mille)), "amounts"))
    return groups.select("*", quantiles.alias("per_mille", "amount_quantile")).select(
        "currency", "merchant_category", "per_mille", "amount_count", "amount_quantile"
    )


class BloomFilter:
    """A blocked Bloom filter stored as a table, so that it never has to fit on one machine.

    A value sets two bits in each of the four words of one row. At two bytes per value, the false
    positive rate is below 0.2 %. There are no false negatives.
    """

    _WORDS = ("word0", "word1", "word2", "word3")
    _VALUES_PER_BLOCK = 16
    _BLOCK_BYTES = 8 * (len(_WORDS) + 1)

    def __init__(self, blocks: DataFrame):
        """Load a filter from the blocks built by ``summarise``."""
        self._blocks = blocks
        first_block = blocks.select("block_count").first()
        self.block_count = first_block.block_count if first_block else 1

    @classmethod
    def summarise(cls, df: DataFrame, column: str) -> DataFrame:
        """Build the filter's blocks from the non-null values of ``column``."""
        values = df.filter(all_not_null(column))
        distinct_count = values.agg(approx_count_distinct(column)).first()[0]
        block_count = max(math.ceil(distinct_count / cls._VALUES_PER_BLOCK), 1)
        return (
            values.groupBy(cls._block(column, block_count).alias("block"))
            .agg(
                *[bit_or(mask).alias(word) for word, mask in cls._masks(column).items()]
            )
            .withColumn("block_count", lit(block_count).cast("bigint"))
        )

    def probe(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column``, false if the value is definitely not in the filter."""
        can_broadcast = may_broadcast(
            df.sparkSession, self.block_count * self._BLOCK_BYTES
        )
        keyed_rows = df.withColumn("block", self._block(column, self.block_count))
        joined = skew_safe_join(
            keyed_rows,
            self._blocks.drop("block_count"),
            ["block"],
            "left",
            can_broadcast,
        )
        masks = self._masks(column).items()
        all_bits_set = all_of(
            col(word).bitwiseAND(mask) == mask for word, mask in masks
        )
        return joined.select(
            *df.columns, coalesce(all_bits_set, lit(False)).alias(output_column)
        )

    @staticmethod
    def _block(column: str, block_count: int) -> Column:
        return pmod(xxhash64(column), lit(block_count))

    @classmethod
    def _masks(cls, column: str) -> dict[str, Column]:
        def bit_mask(hash_index: int) -> Column:
            position = f"CAST(shiftright(xxhash64('bits', `{column}`), {6 * hash_index}) & 63 AS INT)"
            return expr(f"shiftleft(1L, {position})")

        return {
            word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
            for i, word in enumerate(cls._WORDS)
        }
