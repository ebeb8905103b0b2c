"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling *rate* is its target divided by its size. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part. Sampling hashes the document
id, so it is deterministic across reruns, task retries and partitionings. Only per-source aggregates
are shuffled, unless there are too many sources to broadcast. Uses only built-in Spark SQL.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    regexp_count,
    struct,
    try_element_at,
    xxhash64,
)

from txnrisk.functions.columns import collection_literal, sum_if
from txnrisk.functions.draws import RowRandomGenerator
from txnrisk.llm.texts import sanitize_text
from txnrisk.operators.skew import (
    ROW_SALT,
    skew_safe_join,
    with_window_aggregates,
    sum_of,
)
from txnrisk.storage.workspace import Snapshot

# Adds a ``weight`` column to a snapshot with one row per ``source`` and its ``source_size``.
Weights = Callable[[Snapshot], DataFrame]

_WORD = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""
    weight_map = collection_literal(dict(weights), "map<string, double>")
    weight = coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    return lambda sources: sources.rows.withColumn("weight", weight)


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: Snapshot) -> DataFrame:
        sources_df = sources.rows.withColumn("is_null", isnull("source"))
        rank_agg = {"rank": sum_of(lit(1))}
        ranked_df = with_window_aggregates(
            sources_df,
            [],
            ["is_null", "source"],
            before=rank_agg,
            at_most=sources.count,
        )
        weight = get(
            lit([*map(float, weights)]), (col("rank") % len(weights)).cast("int")
        )
        return ranked_df.select(*sources.rows.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating ``volume`` times the corpus word count to sources by ``weights``.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed
    to the other sources by weight. Independent sampling can deviate widely from the target for a
    source with few documents, so each source uses the best of ``tries`` consecutive seeds.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    tries: int = 16


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the input, emitting each row as many times as ``mixing_report`` specifies."""
    with Snapshot(_count_words(docs)) as word_counts:
        rates = _compute_sampling_rates(word_counts.rows, mixture)
    salt = xxhash64("doc_id", "text").alias(ROW_SALT)
    df = docs.select(*_keys(), salt, struct("*").alias("row"))
    return _with_copies(df, rates, mixture).select(
        expr("inline(array_repeat(row, copies))")
    )


def mixing_report(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Report each input row's word count (``size``), ``copies`` and words emitted (``taken``).

    ``source_size`` and ``target`` refer to the row's source. Null is treated as its own source, and
    a source with no words gets no copies. Duplicate rows are all counted and sampled identically.
    Rows with a null ``doc_id`` are sampled by a hash of their text.
    """
    sizes_df = Snapshot(_count_words(docs)).rows
    sampled_words = (col("size") * col("copies")).alias("taken")
    sampled_df = _with_copies(
        sizes_df, _compute_sampling_rates(sizes_df, mixture), mixture
    )
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def _keys() -> list[Column]:
    sampling_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return [col("source").cast("string"), sampling_key.alias("ticket")]


def _count_words(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(sanitize_text(), lit(_WORD)).cast("long")
    return docs.select("doc_id", *_keys(), word_count.alias("size"))


def _compute_sampling_rates(sizes_df: DataFrame, mixture: Mixture) -> Snapshot:
    """Compute each source's ``source_size``, ``target``, ``rate`` and lowest-error ``attempt``."""
    with (
        Snapshot(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
        ) as totals,
        Snapshot(mixture.weights(totals), words=F.sum("source_size")) as sources,
    ):
        cap = col("source_size") * float(mixture.max_repeats)
        words_per_weight = _solve_words_per_weight(sources, cap, mixture.volume)
        rates_df = sources.rows.withColumn(
            "target", least(col("weight") * words_per_weight, cap)
        )
        rates_df = rates_df.withColumn(
            "rate", col("target") / greatest("source_size", lit(1))
        )
        attempts_df = skew_safe_join(
            sizes_df, rates_df, ["source"], small=sources.is_small
        ).withColumn("attempt", explode(lit(list(range(mixture.tries)))))
        group_cols = ["source", "source_size", "target", "rate"]
        abs_error = F.abs(
            F.sum(col("size") * _sample_copy_count(mixture)) - col("target")
        )
        errors_df = attempts_df.groupBy(*group_cols, "attempt").agg(
            abs_error.alias("miss")
        )
        best_attempt = min_by("attempt", struct("miss", "attempt")).alias("attempt")
        return Snapshot(errors_df.groupBy(*group_cols).agg(best_attempt))


def _solve_words_per_weight(sources: Snapshot, cap: Column, volume: float) -> float:
    """Find the words per unit weight by water-filling until no further source reaches its cap."""
    word_budget = volume * (sources.measured["words"] or 0)
    caps_df = sources.rows.withColumn("ceiling", cap)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = col("ceiling") <= col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = caps_df.agg(
            count_if(is_capped),
            sum_if(is_capped, "ceiling"),
            sum_if(~is_capped, "weight"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _with_copies(df: DataFrame, rates: Snapshot, mixture: Mixture) -> DataFrame:
    joined_df = skew_safe_join(df, rates.rows, ["source"], small=rates.is_small)
    return joined_df.withColumn("copies", _sample_copy_count(mixture))


def _sample_copy_count(mixture: Mixture) -> Column:
    random_value = RowRandomGenerator(
        mixture.seed, struct("attempt", "ticket")
    ).uniform("extra copy")
    return floor("rate").cast("int") + (random_value < col("rate") % 1).cast("int")
