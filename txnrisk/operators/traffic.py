"""Topic health checks: data drift, payload schema profiling and offset audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    bit_count,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    length,
    lit,
    ln,
    posexplode_outer,
    schema_of_variant,
    shiftright,
    size,
    split,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.columns import with_column_no_pushdown, all_not_null
from txnrisk.functions.json_objects import (
    is_object,
    json_type,
    parse_entry_placeholders,
    parse_entries,
)
from txnrisk.operators.messages import payload_text
from txnrisk.operators.skew import with_previous
from txnrisk.rules import CURRENT_RULES, RuleSet
from txnrisk.schemas import TRANSACTION_JSON_SCHEMA
from txnrisk.storage.workspace import Snapshot

DRIFT_FEATURES = ("country", "currency", "merchant_category", "amount")
_LOW_AMOUNT = 100


def measure_drift(
    archive: DataFrame, live: DataFrame, rules: RuleSet = CURRENT_RULES
) -> DataFrame:
    """Compute the population stability index between two transaction sets, per feature and value.

    Shares use add-one smoothing, so a value present in only one dataset has finite drift.
    """
    amount = col("amount")
    amount_bucket = (
        when(amount <= _LOW_AMOUNT, "low")
        .when(amount <= rules.amount_limit, "medium")
        .when(amount.isNotNull(), "high")
    )

    def select_features(transactions: DataFrame, is_live: bool) -> DataFrame:
        bucketed = transactions.filter(all_not_null("event_time")).withColumn(
            "amount", amount_bucket
        )
        return bucketed.select(*DRIFT_FEATURES, lit(is_live).alias("is_live"))

    count_columns = ["archive_count", "live_count"]
    counts = Snapshot(
        select_features(archive, False)
        .union(select_features(live, True))
        .groupBy(*DRIFT_FEATURES)
        .agg(
            count_if(~col("is_live")).alias(count_columns[0]),
            count_if("is_live").alias(count_columns[1]),
        )
        .unpivot(count_columns, list(DRIFT_FEATURES), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    ).rows

    smoothed_archive = col("archive_count") + 1
    smoothed_live = col("live_count") + 1
    archive_share = col("archive_share")
    live_share = col("live_share")
    # Both broadcasts hold one row for each of the four features.
    totals = counts.groupBy("feature").agg(
        F.sum(smoothed_archive).alias("all_then"), F.sum(smoothed_live).alias("all_now")
    )
    value_drift = (
        counts.join(broadcast(totals), "feature")
        .withColumn("archive_share", smoothed_archive / col("all_then"))
        .withColumn("live_share", smoothed_live / col("all_now"))
        .withColumn(
            "drift", (live_share - archive_share) * ln(live_share / archive_share)
        )
        .drop("all_then", "all_now")
    )
    feature_drift = value_drift.groupBy("feature").agg(
        F.sum("drift").alias("feature_drift")
    )
    return value_drift.join(broadcast(feature_drift), "feature")


def profile_payloads(messages: DataFrame) -> DataFrame:
    """Profile top-level payload keys by JSON type and check each against the expected schema."""
    key_counts = Snapshot(_count_keys(messages), objects=F.sum("leading"))
    field_name = col("field_name")
    field_type = col("json_type")
    numeric_fields = [
        key
        for key, column_type in TRANSACTION_JSON_SCHEMA.items()
        if column_type == "double"
    ]
    expected_type = when(field_name.isin(numeric_fields), "number").otherwise("string")
    return key_counts.rows.filter(field_name.isNotNull()).select(
        field_name,
        field_type,
        "message_count",
        try_divide("message_count", lit(key_counts.measured["objects"])).alias(
            "message_share"
        ),
        "first_seen",
        "last_seen",
        (
            field_name.isin(*TRANSACTION_JSON_SCHEMA)
            & ((field_type == expected_type) | (field_type == "null"))
        ).alias("in_schema"),
    )


def _count_keys(messages: DataFrame) -> DataFrame:
    """Count payloads per key and JSON type; ``leading`` counts those in which the key comes first.

    Every object has exactly one leading row, since an empty object yields a row with a null key.
    Summing ``leading`` therefore gives the object count without another pass.
    """
    payload = payload_text()
    entries = col("entries")
    return (
        with_column_no_pushdown(messages, "entries", parse_entries(payload))
        .filter(is_object(payload, entries.isNotNull()))
        .withColumn("entries", coalesce(entries, parse_entry_placeholders(payload)))
        .select(
            "appended_at",
            posexplode_outer(entries).alias("place", "field_name", "value"),
        )
        .groupBy("field_name", schema_of_variant("value").alias("schema"))
        .agg(
            count("*").alias("message_count"),
            count_if(zeroifnull("place") == 0).alias("leading"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .groupBy("field_name", json_type(col("schema")).alias("json_type"))
        .agg(
            *[F.sum(name).alias(name) for name in ("message_count", "leading")],
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps, redeliveries and load share per ``source_table`` and partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap is then either a run of zeros
    within a bitmap or the range between a bitmap and the previous one.
    """
    partition_keys = ["source_table", "msg_partition"]
    offset = col("msg_offset")
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    bitmaps = messages.groupBy(
        *partition_keys, shiftright(offset, 6).alias("word")
    ).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        expr("bit_or(shiftleft(1L, CAST(msg_offset & 63 AS INT)))").alias("present"),
        count("*").alias("deliveries"),
    )
    inner_gaps = transform(split(btrim(F.bin("present"), lit("0")), "1+"), length)
    preceding_gap = zeroifnull(first_offset - col("previous.last_offset") - 1)
    message_count = F.sum(bit_count("present"))
    partition_stats = (
        with_previous(bitmaps, partition_keys, ["last_offset"])
        .withColumn("gaps", concat(inner_gaps, array(preceding_gap)))
        .groupBy(*partition_keys)
        .agg(
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            message_count.alias("message_count"),
            (F.sum("deliveries") - message_count).alias("redelivered"),
            F.sum(size(array_remove("gaps", 0))).alias("gap_count"),
            (F.max(last_offset) - F.min(first_offset) + 1 - message_count).alias(
                "missing_count"
            ),
            F.max(array_max("gaps")).alias("longest_gap"),
        )
    )
    # This window is small: one row per topic partition.
    topic_total = F.sum("message_count").over(Window.partitionBy("source_table"))
    return partition_stats.withColumn("load_share", col("message_count") / topic_total)
