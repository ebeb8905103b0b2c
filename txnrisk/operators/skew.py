"""Joins and window operations that stay parallel on heavily skewed keys.

A shared guest account, a large chain or one resent message can account for a third of all rows, and
a plain join or window sends them all to one task. These operators take a bounded sample of the
input. A key with many sampled rows is hot, and is split into roughly one chunk per sampled row.

The sample only affects load balancing: results are exact and complete for any sample. Sampling is
hash-based rather than random, so a task retried after executor loss sends every row to the same
partition. Sampling requires an extra scan, so the input should be a table or an aggregate whose
shuffle is reused, and it must be deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from txnrisk.functions.columns import (
    with_column_no_pushdown,
    with_non_foldable_constant,
)

ROW_SALT = "row_token"

# Session config keys: the minimum row count of a hot key, and the minimum mean rows per chunk.
HOT_KEY_ROWS_SETTING = "spark.txnrisk.skew.minHotKeyRows"
CHUNK_ROWS_SETTING = "spark.txnrisk.skew.minPieceRows"
_DEFAULT_HOT_KEY_ROWS = 32 * 1024
_DEFAULT_CHUNK_ROWS = 1024
# Chunks vary in size and are hash-partitioned, so balancing the load takes many per partition.
_SAMPLES_PER_PARTITION = 128
_MAX_SAMPLES = 2**17


def row_salt(df: DataFrame) -> Column:
    """Return a deterministic pseudo-random salt per row, used to distribute a hot key's rows.

    Table readers can supply a salt based on the row's position in its file, which also distributes
    exact duplicates. If that column is absent, the salt is a hash of the row's values.
    """
    if ROW_SALT in df.columns:
        return col(ROW_SALT)
    return xxhash64(*df.columns).alias(ROW_SALT)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def get_chunk_size(df: DataFrame, row_count: int = 0) -> int:
    """Return the target number of rows per chunk for an input of ``row_count`` rows."""
    min_chunk_rows = int(
        df.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(_DEFAULT_CHUNK_ROWS))
    )
    return max(min_chunk_rows, row_count // _get_sample_bound(df))


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with a hot key, or None if no key is hot.

    Sampling runs eagerly. Keys are compared by hash, so a collision can cause a false positive.
    """
    key_hash = xxhash64(*keys)
    hot_key_hashes = [
        row[0] for row in _find_hot_keys(df, keys).select(key_hash).collect()
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool = False,
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with one row per join key.

    ``how`` is inner, left, semi or anti. ``small`` broadcasts the lookup table, so check its size
    first. Otherwise hot keys are salted, and their lookup rows are replicated for each salt.
    """
    if small:
        return _null_safe_join(df, broadcast(lookup_df), on, how)
    hot_keys = _find_hot_keys(df, on)
    num_salts = coalesce("_landmarks", lit(1))
    salt = pmod(row_salt(df), num_salts).alias("_salt")
    exploded_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    left = _null_safe_join(df, hot_keys, on, "left").select(*df.columns, salt)
    right = _null_safe_join(lookup_df, hot_keys, on, "left").select(
        *lookup_df.columns, exploded_salts
    )
    return _null_safe_join(left, right, [*on, "_salt"], how).drop("_salt")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Add ``previous``: the ``order`` columns of the preceding row, or null for a key's first row.

    Equivalent to ``lag`` over the window described in ``with_window_aggregates``. Chunk boundaries
    are sampled rows, so the row preceding each chunk is known and chunks can run independently.
    """
    lag = F.lag(struct(*order))
    if _is_within_hot_key_threshold(df, at_most):
        return df.withColumn(
            "previous", lag.over(Window.partitionBy(*keys).orderBy(*order))
        )
    hot_keys = _find_hot_keys(df, keys, order)
    chunk_lag = lag.over(Window.partitionBy(*keys, "_piece").orderBy(*order))
    lagged = _split_into_chunks(df, hot_keys, keys, order).withColumn(
        "previous", chunk_lag
    )
    previous = coalesce("previous", get("_cuts", col("_piece") - 1))
    # If collapsed into a later non-codegen operator, this would copy all boundaries into every row.
    result = with_column_no_pushdown(
        _null_safe_join(lagged, hot_keys, keys, "left"), "previous", previous
    )
    return result.select(*df.columns, "previous")


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results over separate row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[..., Column]

    def over(self, window: WindowSpec) -> Column:
        """Aggregate the value over a window."""
        return self.aggregate(self.value).over(window)


def sum_of(value: Column) -> MergeableAggregate:
    """Build a mergeable sum that yields 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda *partials: sum(map(zeroifnull, partials))
    )


def max_of(value: Column) -> MergeableAggregate:
    """Build a mergeable maximum that ignores nulls and yields null for empty input."""
    return MergeableAggregate(value, F.max, greatest)


def min_of(value: Column) -> MergeableAggregate:
    """Build a mergeable minimum that ignores nulls and yields null for empty input."""
    return MergeableAggregate(value, F.min, least)


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
    overall: Mapping[str, MergeableAggregate] | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add aggregates over each row's preceding rows, following rows or entire window partition.

    Equivalent to a window partitioned by ``keys`` and ordered by ``order`` (ascending, nulls first,
    ties in any order), but hot keys are split into chunks at sampled boundaries. Each chunk is
    aggregated separately and merged with the other chunks' totals, which takes an extra input pass.
    Tied rows stay in one chunk, so end ``order`` with ``ROW_SALT`` if there can be many ties.

    ``at_most`` is a known upper bound on rows per key. Within the hot key threshold, a plain window
    is used instead.
    """
    columns = df.columns
    if not keys:
        df, keys = with_non_foldable_constant(df, "_all", 0), ["_all"]
    frame_specs = [
        (before or {}, _preceding_window),
        (after or {}, _following_window),
        (overall or {}, _unbounded_window),
    ]
    agg_specs = [
        (name, agg, frame) for aggs, frame in frame_specs for name, agg in aggs.items()
    ]
    if _is_within_hot_key_threshold(df, at_most):
        result_columns = [
            agg.combine(lit(None), agg.over(frame(keys, order))).alias(name)
            for name, agg, frame in agg_specs
        ]
        return df.select(*columns, *result_columns)

    chunk_keys = [*keys, "_piece"]
    chunk_totals = []
    within_chunk_aggs = []
    cross_chunk_aggs = []
    result_columns = []
    for name, agg, frame in agg_specs:
        within_chunk_name = f"_own_{name}"
        cross_chunk_name = f"_others_{name}"
        chunk_totals.append(agg.aggregate(agg.value).alias(name))
        within_chunk_aggs.append(
            agg.over(frame(chunk_keys, order)).alias(within_chunk_name)
        )
        cross_chunk_aggs.append(
            agg.aggregate(col(name))
            .over(frame(keys, ["_piece"]))
            .alias(cross_chunk_name)
        )
        combine = coalesce if frame is _unbounded_window else agg.combine
        result_columns.append(
            combine(col(cross_chunk_name), col(within_chunk_name)).alias(name)
        )
    chunked = _split_into_chunks(df, _find_hot_keys(df, keys, order), keys, order)
    # Small enough to broadcast: one row per hot key chunk, so fewer than two per sampled row.
    cross_chunk_totals = (
        chunked.filter("_is_hot")
        .groupBy(*chunk_keys)
        .agg(*chunk_totals)
        .select(*chunk_keys, *cross_chunk_aggs)
    )
    combined = _null_safe_join(
        chunked.select("*", *within_chunk_aggs),
        broadcast(cross_chunk_totals),
        chunk_keys,
        "left",
    )
    return combined.select(*columns, *result_columns)


def _preceding_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _following_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Reverse the sort, because Spark recomputes a frame ending at UNBOUNDED FOLLOWING for each row.
    return _preceding_window(keys, [desc(name) for name in order])


def _unbounded_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return _preceding_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    right_aliases = {name: f"_other_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


def _is_within_hot_key_threshold(df: DataFrame, rows_per_key: int | None) -> bool:
    return rows_per_key is not None and rows_per_key <= _get_hot_key_threshold(df)


def _get_sample_bound(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df) * _SAMPLES_PER_PARTITION, _MAX_SAMPLES) - 1


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return hot keys with sample counts (``_landmarks``) and, if ordered, boundaries (``_cuts``).

    The sample keeps one row in each of a fixed number of hash buckets, so the result is always safe
    to broadcast.
    """
    salt = col(ROW_SALT)
    sample_interval = get_chunk_size(df)
    boundary_aggs = (
        [sort_array(collect_list(struct(*order))).alias("_cuts")] if order else []
    )
    return broadcast(
        df.select(row_salt(df), *keys, *[name for name in order if name != ROW_SALT])
        .filter(pmod(salt, lit(sample_interval)) == 0)
        .groupBy(pmod(xxhash64(salt), lit(_get_sample_bound(df))).alias("slot"))
        .agg(F.min(struct("*")).alias("landmark"))
        .select("landmark.*")
        .groupBy(*keys)
        .agg(count("*").alias("_landmarks"), *boundary_aggs)
        .filter(col("_landmarks") * sample_interval > _get_hot_key_threshold(df))
    )


def _split_into_chunks(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_is_hot`` and the chunk index ``_piece``: the count of boundaries preceding the row."""
    indexed = _null_safe_join(df, hot_keys, keys, "left").withColumns(
        {"_place": struct(*order), "_piece": lit(0)}
    )
    # Unroll the binary search to keep it in whole-stage codegen, which never copies the array.
    for bit in reversed(range(_get_sample_bound(df).bit_length())):
        search_step = (
            f"_piece + if(get(_cuts, _piece + {2**bit - 1}) < _place, {2**bit}, 0)"
        )
        indexed = indexed.withColumn("_piece", expr(search_step))
    chunked = indexed.select(*df.columns, "_piece", isnotnull("_cuts").alias("_is_hot"))
    return with_column_no_pushdown(chunked, "_piece", col("_piece"))
