"""Interpretable rules for fraud that the current rules miss, learned by sequential covering.

Examples are aggregated once into *cells*, grouped by country, currency, category and amount bin.
Each iteration then evaluates every conjunction of those attributes on the uncovered cells and
selects the one with the highest lower confidence bound on precision.
"""

import json
import logging
from datetime import datetime
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    sqrt,
    struct,
    transform,
    try_add,
    try_divide,
    when,
)

from txnrisk.functions.columns import (
    all_of,
    any_of,
    collection_literal,
    is_finite,
    sum_if,
)
from txnrisk.models.payments import PAYMENT_FIELDS, received_before
from txnrisk.operators.labels import with_labels
from txnrisk.operators.scoring import find_alerts, assign_windows
from txnrisk.operators.skew import skew_safe_join
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import USER_WINDOW_KEY, to_ddl
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import Snapshot, temporary_snapshots

_log = logging.getLogger(__name__)

_CATEGORICAL_COLUMNS = ("country", "currency", "merchant_category")
_AMOUNT_BOUND_COLUMNS = ("amount_above", "amount_up_to")
_CONDITION_SCHEMA = dict.fromkeys(_CATEGORICAL_COLUMNS, "string") | dict.fromkeys(
    _AMOUNT_BOUND_COLUMNS, "double"
)
_LABEL_COUNT_COLUMNS = ("frauds", "genuine")
# Candidate amount thresholds: 0, plus ten round values per order of magnitude from 1 to 80,000.
_BIN_EDGE_TENTHS = (10, 12, 15, 20, 25, 30, 40, 50, 60, 80)
_AMOUNT_BIN_EDGES = [
    0.0,
    *(tenths * 10**power / 10 for power in range(5) for tenths in _BIN_EDGE_TENTHS),
]
# A rule must cover at least this percentage of all training frauds, which bounds the rule count.
_MIN_COVERAGE_PERCENT = 1
_CONFIDENCE_Z_SCORE = 1.96


class RuleEvaluation(NamedTuple):
    """The learned rules with their first-match counts, and the holdout metrics in ``quality``."""

    rules: DataFrame
    quality: dict[str, float | None]


def discover_rules(
    transactions: DataFrame,
    labels: DataFrame,
    cutoff: datetime,
    output_dir: Location,
    current_rules: RuleSet = CURRENT_RULES,
) -> RuleEvaluation:
    """Learn rules from labelled rows in unalerted windows before ``cutoff``, and test on later ones.

    Writes the rules, their match counts and a metrics report to ``output_dir``.
    """
    with temporary_snapshots():
        cells = Snapshot(
            _aggregate_cells(transactions, labels, cutoff, current_rules)
        ).rows
        rules = write_once(
            _run_sequential_covering(cells.filter("is_training")), output_dir / "rules"
        )
        match_counts = Snapshot(
            _count_by_first_rule(cells, rules), **_holdout_metrics()
        )
        rules_with_counts = write_once(
            rules.join(match_counts.rows, "rule_no"), output_dir / "counts"
        )
    metrics = {name: match_counts.measured[name] for name in _holdout_metrics()}
    (output_dir / "quality.json").create_atomically(
        lambda tmp_path: tmp_path.write_text(json.dumps(metrics))
    )
    _log.info("rules_tested", extra={"cutoff": cutoff, **metrics})
    return RuleEvaluation(rules_with_counts, metrics)


def _aggregate_cells(
    transactions: DataFrame, labels: DataFrame, cutoff: datetime, current_rules: RuleSet
) -> DataFrame:
    """Count ``frauds`` and ``genuine`` per cell and split. ``amount`` is the bin's upper edge."""
    alerts = Snapshot(find_alerts(transactions, current_rules).select(*USER_WINDOW_KEY))
    windowed_df = assign_windows(transactions, current_rules.window_seconds)
    labelled_df = with_labels(
        windowed_df,
        labels,
        *USER_WINDOW_KEY,
        *PAYMENT_FIELDS,
        "received_at",
        how="inner",
    )
    bin_cases = [
        when(col("amount") <= edge, edge) for edge in [*_AMOUNT_BIN_EDGES, inf]
    ]
    amount_bin = when(is_finite("amount"), coalesce(*bin_cases))
    return (
        skew_safe_join(
            Snapshot(labelled_df).rows,
            alerts.rows,
            USER_WINDOW_KEY,
            "anti",
            alerts.is_small,
        )
        .groupBy(
            *_CATEGORICAL_COLUMNS,
            amount_bin.alias("amount"),
            received_before(cutoff).alias("is_training"),
        )
        .agg(
            F.sum("is_fraud").alias("frauds"),
            F.sum(1 - col("is_fraud")).alias("genuine"),
        )
    )


def _run_sequential_covering(cells: DataFrame) -> DataFrame:
    total_frauds = cells.agg(F.sum("frauds")).first()[0] or 0
    rules = []
    while rule := _find_best_rule(cells, total_frauds):
        rules.append({"rule_no": len(rules) + 1, **rule.asDict()})
        cells = cells.filter(~_matches_rule(rule))
    rules_array = collection_literal(
        rules, f"array<struct<rule_no int, {to_ddl(_CONDITION_SCHEMA)}>>"
    )
    return cells.sparkSession.range(1, numPartitions=1).select(inline(rules_array))


def _find_best_rule(cells: DataFrame, total_frauds: int) -> Row | None:
    """Return the best eligible rule, breaking ties by fewest conditions, then tightest bounds."""
    frauds, genuine = map(col, _LABEL_COUNT_COLUMNS)
    meets_min_coverage = 100 * frauds >= _MIN_COVERAGE_PERCENT * total_frauds
    condition_flags = [isnotnull(name) for name in _CONDITION_SCHEMA]
    return (
        _with_candidate_ranges(
            _aggregate_conjunctions(cells).filter(meets_min_coverage)
        )
        .filter(any_of(condition_flags) & meets_min_coverage & (frauds > genuine))
        .orderBy(
            _precision_lower_bound(frauds, genuine).desc(),
            sum(is_set.cast("int") for is_set in condition_flags),
            desc("amount_above"),
            "amount_up_to",
            *_CATEGORICAL_COLUMNS,
        )
        .select(*_CONDITION_SCHEMA)
        .first()
    )


def _aggregate_conjunctions(cells: DataFrame) -> DataFrame:
    """Count examples per categorical combination, in total and by ``bands``. Null is a wildcard."""
    for name in _CATEGORICAL_COLUMNS:
        cells = cells.withColumn(name, explode(array_distinct(array(name, lit(None)))))
    sums = [F.sum(label).alias(label) for label in _LABEL_COUNT_COLUMNS]
    bin_counts = collect_list(struct("amount", *_LABEL_COUNT_COLUMNS)).alias("bands")
    return (
        cells.groupBy(*_CATEGORICAL_COLUMNS, "amount")
        .agg(*sums)
        .groupBy(*_CATEGORICAL_COLUMNS)
        .agg(bin_counts, *sums)
    )


def _with_candidate_ranges(conjunctions: DataFrame) -> DataFrame:
    def cumulative_counts(edge: Column) -> Column:
        lower_bins = F.filter("bands", lambda amount_bin: amount_bin["amount"] <= edge)
        sums = [
            aggregate(lower_bins[name], expr("0L"), try_add).alias(name)
            for name in _LABEL_COUNT_COLUMNS
        ]
        return struct(edge.alias("limit"), *sums)

    edges = transform(
        collection_literal([-inf, *_AMOUNT_BIN_EDGES, inf], "array<double>"),
        cumulative_counts,
    )
    low, high = col("low"), col("high")
    bounds = (nullif(low["limit"], lit(-inf)), nullif(high["limit"], lit(inf)))
    is_bounded = any_of(bound.isNotNull() for bound in bounds)
    range_counts = {
        name: when(is_bounded, high[name] - low[name]) for name in _LABEL_COUNT_COLUMNS
    }
    return (
        conjunctions.withColumn("edges", edges)
        .withColumn("low", explode_outer("edges"))
        .withColumn("high", explode_outer("edges"))
        .filter(low["limit"] < high["limit"])
        .withColumns(
            {name: coalesce(count, name) for name, count in range_counts.items()}
        )
        .withColumns(dict(zip(_AMOUNT_BOUND_COLUMNS, bounds, strict=True)))
    )


def _precision_lower_bound(frauds: Column, genuine: Column) -> Column:
    """Return the lower bound of the Wilson score interval for precision."""
    total = frauds + genuine
    z_squared = _CONFIDENCE_Z_SCORE**2
    margin = _CONFIDENCE_Z_SCORE * sqrt(frauds / total * genuine + z_squared / 4)
    return (frauds + z_squared / 2 - margin) / (total + z_squared)


def _matches_rule(rule: Row) -> Column:
    """Return a null-safe predicate for cells that meet all of the rule's conditions."""
    conditions = [
        col(name) == rule[name]
        for name in _CATEGORICAL_COLUMNS
        if rule[name] is not None
    ]
    if rule.amount_above is not None:
        conditions.append(col("amount") > rule.amount_above)
    if rule.amount_up_to is not None:
        conditions.append(col("amount") <= rule.amount_up_to)
    return all_of(conditions).eqNullSafe(True)


def _count_by_first_rule(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Count examples by split and label per first matching ``rule_no``, using 0 for no match."""
    matches = [
        when(_matches_rule(rule), rule.rule_no)
        for rule in rules.sort("rule_no").collect()
    ]
    counts = [
        sum_if(col("is_training") == (split == "train"), label).alias(
            f"{split}_{label}"
        )
        for split in ("train", "test")
        for label in _LABEL_COUNT_COLUMNS
    ]
    return cells.groupBy(coalesce(*matches, lit(0)).alias("rule_no")).agg(*counts)


def _holdout_metrics() -> dict[str, Column]:
    true_positives, false_positives = (
        sum_if(col("rule_no") > 0, f"test_{label}") for label in _LABEL_COUNT_COLUMNS
    )
    recall = try_divide(true_positives, F.sum("test_frauds"))
    return {
        "recall": recall,
        "precision": try_divide(true_positives, true_positives + false_positives),
    }
