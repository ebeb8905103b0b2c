"""Point-in-time user and merchant features, using only data available when a payment arrived.

Payments are shuffled once by merchant and once by user. A non-skewed key is processed in one task,
which derives all its features from running totals. A hot key is too large for one task, so its
features are computed separately, per arrival time and in chunks, then joined back to the payments.

Time is divided into *panes*, fixed intervals as long as the lookback. A lookback window covers a
prefix of the current pane and a suffix of the previous one. Both are running totals, so the cost is
linear regardless of user or merchant volume, and amounts never have to be subtracted.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import all_not_null, is_positive, sum_if
from txnrisk.functions.times import DAY, HOUR, MICROS_PER_SECOND, epoch_micros
from txnrisk.operators.skew import (
    has_hot_key,
    skew_safe_join,
    max_of,
    with_window_aggregates,
    sum_of,
)
from txnrisk.schemas import USER_WINDOW_KEY
from txnrisk.storage.workspace import Snapshot

_UNBOUNDED_LOOKBACK = 0


class _RollingSum(NamedTuple):
    """A sum of ``column`` over a key's earlier events, with a lookback of ``seconds``."""

    column: str
    seconds: int = _UNBOUNDED_LOOKBACK

    @property
    def span(self) -> int:
        return self.seconds * MICROS_PER_SECOND


_MERCHANT_TOTALS = {"merchant_day_count": _RollingSum("paid", DAY)}
_USER_TOTALS = {
    "hour_count": _RollingSum("paid", HOUR),
    "day_count": _RollingSum("paid", DAY),
    "week_count": _RollingSum("paid", 7 * DAY),
    "day_spend": _RollingSum("spent", DAY),
    "prior_alerts": _RollingSum("alerted"),
}
_USER_MERCHANT_TOTALS = {"merchant_visits": _RollingSum("paid")}


def with_history_features(
    transactions_df: DataFrame, stored_alerts_df: DataFrame
) -> DataFrame:
    """Deduplicate payments to their first arrival and add features from earlier payments.

    Lookback windows include their lower bound. ``prior_alerts`` counts the user's windows already
    in the alert table at arrival time. A null user or merchant has no history.
    """
    first_arrival = F.min(struct("received_at", "user_id", "merchant", "amount")).alias(
        "first"
    )
    deduplicated_df = (
        transactions_df.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id")
        .agg(first_arrival)
    )
    with ExitStack() as stack:

        def create_temp_snapshot(df: DataFrame) -> Snapshot:
            return stack.enter_context(Snapshot(df))

        payments_df = create_temp_snapshot(
            deduplicated_df.select("transaction_id", "first.*")
        ).rows
        enriched_df = _with_rolling_totals(
            _as_events(payments_df),
            {("merchant",): _MERCHANT_TOTALS},
            create_temp_snapshot,
        )
        merchant_features_df = Snapshot(
            enriched_df.select(*payments_df.columns, *_MERCHANT_TOTALS)
        ).rows

    alerts_df = (
        stored_alerts_df.filter(all_not_null(*USER_WINDOW_KEY))
        .groupBy(*USER_WINDOW_KEY)
        .agg(epoch_micros(F.min("created_at")).alias("at"), lit(1).alias("alerted"))
    )
    events_df = _as_events(merchant_features_df).unionByName(
        alerts_df, allowMissingColumns=True
    )
    totals_by_keys = {
        ("user_id",): _USER_TOTALS,
        ("user_id", "merchant"): _USER_MERCHANT_TOTALS,
    }
    return _with_rolling_totals(events_df, totals_by_keys, Snapshot, last=True).select(
        *payments_df.columns,
        "hour_count",
        "day_count",
        "week_count",
        "day_spend",
        ((col("at") - col("last")) / MICROS_PER_SECOND).alias("seconds_since_last"),
        "merchant_visits",
        "merchant_day_count",
        "prior_alerts",
    )


def _as_events(payments_df: DataFrame) -> DataFrame:
    """Add ``at`` (arrival time in epoch microseconds) and the ``paid`` and ``spent`` measures."""
    arrival_micros = epoch_micros(col("received_at"))
    spent = when(is_positive("amount"), col("amount"))
    return payments_df.withColumns(
        {"at": arrival_micros, "paid": lit(1), "spent": spent}
    )


def _with_rolling_totals(
    events_df: DataFrame,
    totals_by_keys: Mapping[tuple[str, ...], Mapping[str, _RollingSum]],
    create_snapshot: Callable[[DataFrame], Snapshot],
    last: bool = False,
) -> DataFrame:
    """Return the payment events with rolling totals. Each key set must extend the previous one.

    ``last`` adds the time of the previous payment, partitioned by the first key set. The result
    reads from the snapshots returned by ``create_snapshot``.
    """
    (base_keys, base_totals), *finer_groupings = totals_by_keys.items()
    is_payment = all_not_null("paid")
    is_hot = has_hot_key(events_df, base_keys)

    result_df = events_df if is_hot is None else events_df.filter(~is_hot)
    if last:
        paid_at = when(is_payment & all_not_null(*base_keys, "at"), col("at"))
        result_df = result_df.withColumn(
            "last", F.max(paid_at).over(_expanding_window(-1, base_keys))
        )
    for keys, totals in totals_by_keys.items():
        result_df = _compute_totals_by_key(result_df, keys, totals)
    result_df = result_df.filter(is_payment)

    if is_hot is not None:
        hot_events_df = events_df.filter(is_hot & all_not_null(*base_keys))
        join_keys = [*base_keys, "at"]
        history = create_snapshot(
            _compute_totals_by_chunk(hot_events_df, base_keys, base_totals, last)
        )
        for keys, totals in finer_groupings:
            with history, create_snapshot(
                _compute_totals_by_chunk(hot_events_df, keys, totals)
            ) as finer_history:
                history = create_snapshot(
                    skew_safe_join(
                        finer_history.rows,
                        history.rows,
                        join_keys,
                        small=history.is_small,
                    )
                )
            join_keys = [*keys, "at"]
        hot_payments_df = events_df.filter(is_hot & is_payment)
        result_df = result_df.unionByName(
            skew_safe_join(
                hot_payments_df, history.rows, join_keys, "left", history.is_small
            )
        )

    return result_df.withColumns(
        {
            name: zeroifnull(when(all_not_null(*keys), col(name)))
            for keys, totals in totals_by_keys.items()
            for name in totals
        }
    )


def _expanding_window(
    offset: int, keys: Sequence[str], backwards: bool = False
) -> WindowSpec:
    """Return a range window from unbounded preceding to ``offset`` microseconds past each row."""
    ordered_window = Window.partitionBy(*keys).orderBy(
        desc("at") if backwards else "at"
    )
    return ordered_window.rangeBetween(Window.unboundedPreceding, offset)


def _pane_start(span: Column) -> Column:
    return col("at") - pmod("at", span)


def _compute_totals_by_key(
    events_df: DataFrame, keys: Sequence[str], totals: Mapping[str, _RollingSum]
) -> DataFrame:
    """Add rolling totals to each event. Avoids sliding frames, which Spark recomputes per row."""
    dtypes = dict(events_df.dtypes)
    count_cols = {}
    amount_totals = {}
    for name, total in totals.items():
        prior_sum = F.sum(total.column).over(_expanding_window(-1, keys))
        if total.span == _UNBOUNDED_LOOKBACK:
            count_cols[name] = when(all_not_null("at"), prior_sum)
        elif dtypes[total.column] == "int":
            expired_sum = F.sum(total.column).over(
                _expanding_window(-total.span - 1, keys)
            )
            count_cols[name] = prior_sum - zeroifnull(
                when(all_not_null("at"), expired_sum)
            )
        else:
            amount_totals[name] = total
    events_df = events_df.withColumns(count_cols)

    pane_keys = [*keys, "pane"]
    for name, total in amount_totals.items():
        amount_sum = F.sum(total.column)
        lookback_window = _expanding_window(total.span, keys, backwards=True)
        overlaps_previous_pane = F.min("pane").over(lookback_window) < col("pane")
        previous_pane_sum = when(
            overlaps_previous_pane, min_by("pane_end", "at").over(lookback_window)
        )
        events_df = (
            events_df.withColumn("pane", _pane_start(lit(total.span)))
            .withColumn("pane_start", amount_sum.over(_expanding_window(-1, pane_keys)))
            .withColumn(
                "pane_end",
                amount_sum.over(_expanding_window(0, pane_keys, backwards=True)),
            )
            .withColumn(name, zeroifnull("pane_start") + zeroifnull(previous_pane_sum))
            .drop("pane", "pane_start", "pane_end")
        )
    return events_df


def _compute_totals_by_chunk(
    events_df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, _RollingSum],
    last: bool = False,
) -> DataFrame:
    """Return rolling totals per key and timestamp, plus the previous payment time if ``last``."""
    required_totals = [*totals.values(), *([_RollingSum("paid")] if last else [])]
    columns = sorted({total.column for total in required_totals})
    aggregated_df = events_df.groupBy(*keys, "at").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    spans = sorted({total.span for total in required_totals})
    span = col("span")
    is_current_pane = col("is_own")
    timestamp = col("at")
    offset = when(is_current_pane, 0).otherwise(span)
    # Emit a marker row at each timestamp, and one at the start of its lookback in the previous pane.
    markers_df = (
        aggregated_df.withColumn("span", explode(lit(spans)))
        .withColumn("is_own", explode(lit([True, False])))
        .filter(is_current_pane | (span != _UNBOUNDED_LOOKBACK))
        .withColumn("at", timestamp - offset)
        .withColumn("pane", when(span != _UNBOUNDED_LOOKBACK, _pane_start(span)))
    )
    for name in columns:
        is_summed = span.isin(
            [total.span for total in required_totals if total.column == name]
        )
        markers_df = markers_df.withColumn(
            name, when(is_current_pane & is_summed, col(name))
        )
    last_payment_agg = (
        {"last": max_of(when(all_not_null("paid"), timestamp))} if last else {}
    )
    windowed_df = with_window_aggregates(
        markers_df,
        [*keys, "span", "pane"],
        ["at", "is_own"],
        before={f"{name}_before": sum_of(col(name)) for name in columns}
        | last_payment_agg,
        after={f"{name}_after": sum_of(col(name)) for name in columns},
    )
    partial_sums = {
        name: expr(f"if(is_own, {name}_before, {name}_after)") for name in columns
    }
    sums = [
        sum_if(span == total.span, total.column).alias(name)
        for name, total in totals.items()
    ]
    by_timestamp = windowed_df.withColumns(
        partial_sums | {"at": timestamp + offset}
    ).groupBy(*keys, "at")
    return by_timestamp.agg(
        *sums, *[F.max(name).alias(name) for name in last_payment_agg]
    )
