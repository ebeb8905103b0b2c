"""Handlers for the CLI subcommands. Their arguments are defined in ``cli``."""

import json
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.payments import train_and_test, train_payment_scorecard
from txnrisk.operators.maintenance import deduplicate_alerts
from txnrisk.operators.messages import with_event_time
from txnrisk.operators.scoring import find_alerts
from txnrisk.plans.catalog import PLANS
from txnrisk.rules import RuleSet
from txnrisk.schemas import ALERT_TOPIC, TRANSACTION_TOPIC
from txnrisk.sources import intake
from txnrisk.sources.addresses import open_alert_table, open_source, open_topic
from txnrisk.sources.alert_tables import (
    AlertStore,
    CurrentAlertTable,
    DistinctAlertTable,
)
from txnrisk.sources.dataset import Dataset, read_table
from txnrisk.sources.synthetic import generate_transactions
from txnrisk.storage.files import Location
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import RUN_NAME_SETTING, temporary_snapshots
from txnrisk.streaming.context import Archiver, UserProfiles, WatchlistHits
from txnrisk.streaming.detection import Detector
from txnrisk.streaming.flow import (
    ScreeningPipeline,
    SendLog,
    read_counters,
    send_alerts,
    send_transactions,
)
from txnrisk.streaming.heavy_users import HeavyHitterTracker
from txnrisk.streaming.job import Source, StreamJob
from txnrisk.streaming.loader import Loader, ReceiptLog
from txnrisk.streaming.model_scoring import ModelScorer
from txnrisk.streaming.novelty import (
    BoundedDeduplicator,
    Deduplicator,
    NewCountryDetector,
)
from txnrisk.streaming.sequences import CardTestingDetector, CountryChangeDetector
from txnrisk.streaming.windows import (
    AlertUpdateJob,
    ExcludedTransactionJob,
    FinalAlertJob,
)

RULE_SETTINGS = [field for field in fields(RuleSet) if field.type in (int, float)]


def _build_model_scorer(state: Location, rules: RuleSet, data: Dataset) -> ModelScorer:
    archive = data.table("card_transactions", tokens=True)
    labels = data.table("fraud_labels")
    return ModelScorer(
        state, train_payment_scorecard(archive, labels, state / "model"), rules
    )


# Factories for ``watch`` jobs that read only the transaction topic.
TOPIC_JOBS: dict[str, Callable[[Location, RuleSet], StreamJob]] = {
    "final-alerts": FinalAlertJob,
    "alert-updates": AlertUpdateJob,
    "late-transactions": ExcludedTransactionJob,
    "card-testing": CardTestingDetector,
    "dedup": lambda state, rules: Deduplicator(state),
    "bounded-dedup": lambda state, rules: BoundedDeduplicator(state),
    "country-changes": lambda state, rules: CountryChangeDetector(state),
    "heavy-users": lambda state, rules: HeavyHitterTracker(state),
}

# Factories for ``watch`` jobs that also bootstrap from historical tables in a data folder.
HISTORY_JOBS: dict[str, Callable[[Location, RuleSet, Dataset], StreamJob]] = {
    "archive": lambda state, rules, data: Archiver(state, data.archive()),
    "profiles": lambda state, rules, data: UserProfiles(state, data.archive(), rules),
    "new-countries": lambda state, rules, data: NewCountryDetector(
        state, data.archive()
    ),
    "watchlist": lambda state, rules, data: WatchlistHits(
        state, data.table("stored_alerts")
    ),
    "model-scores": _build_model_scorer,
}


def synthesize(spark: SparkSession, args: Namespace) -> None:
    """Write a reproducible table of synthetic transactions."""
    generate_transactions(spark, args.rows, args.seed, users=args.users).write.parquet(
        args.target
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of transactions to the transaction topic."""
    transactions = read_table(spark, "card_transactions", args.source)
    topic = open_topic(spark, args.target, TRANSACTION_TOPIC)
    sent_count = send_transactions(transactions, topic, args.commit)
    if args.state:
        SendLog(Location(spark, args.state)).record(sent_count, args.commit)
    print(f"sent {sent_count} messages")


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Screen a table of transactions as a batch job and publish the alerts."""
    topic = open_topic(spark, args.target, ALERT_TOPIC)
    print(
        f"sent {send_alerts(_find_archive_alerts(spark, args), topic, args.commit)} messages"
    )


def detect(spark: SparkSession, args: Namespace) -> None:
    """Score the transaction topic in micro-batches and publish alerts."""
    source = open_source(spark, args.source, TRANSACTION_TOPIC)
    _build_detector(spark, args, args.isolate_failures).run(source, args.every)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a detector's quarantined batches and publish their alerts."""
    _build_detector(spark, args, isolate_failures=False).replay_quarantine()


def load(spark: SparkSession, args: Namespace) -> None:
    """Load flagged alerts from the alert topic into the alert table."""
    source = open_source(spark, args.source, ALERT_TOPIC, "earliest")
    state = Location(spark, args.state)
    table = _open_alert_table(spark, args)
    Loader(state, table, follows_batches=args.count_batches).run(source, args.every)


def receipts(spark: SparkSession, args: Namespace) -> None:
    """Record the partition, offset and user of every message on the alert topic."""
    source = open_source(spark, args.source, ALERT_TOPIC, "earliest")
    _run_and_export(ReceiptLog(Location(spark, args.state)), source, args)


def screen(spark: SparkSession, args: Namespace) -> None:
    """Run the detector and the loader together."""
    source = open_source(spark, args.source, TRANSACTION_TOPIC)
    pipeline = ScreeningPipeline(
        Location(spark, args.state),
        open_topic(spark, args.alerts, ALERT_TOPIC, "earliest"),
        open_alert_table(spark, args.target),
        _rules(args),
        approximate=args.approximate,
        isolate_failures=args.isolate_failures,
    )
    pipeline.run(source, args.every)


def counters(spark: SparkSession, args: Namespace) -> None:
    """Print the screen command's cumulative counters in the Prometheus text format."""
    for metric, total in read_counters(Location(spark, args.state)).collect():
        print(f"# TYPE {metric} counter\n{metric} {total}")


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a stateful streaming job. Its tables are stored in its state folder."""
    state = Location(spark, args.state)
    rules = _rules(args)
    if args.job in HISTORY_JOBS:
        job = HISTORY_JOBS[args.job](state, rules, Dataset(spark, args.data))
    else:
        job = TOPIC_JOBS[args.job](state, rules)
    source = open_source(
        spark, args.source, TRANSACTION_TOPIC, has_ended=args.end_of_input
    )
    _run_and_export(job, source, args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a scorecard on payments before a cutoff, then score later payments to evaluate it."""
    labels = read_table(spark, "fraud_labels", args.labels)
    result = train_and_test(
        _read_archive(spark, args), labels, args.cutoff, Location(spark, args.target)
    )
    print(json.dumps(result.quality))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Screen a table of transactions and merge its alerts into a copy of the alert table."""
    stored_alerts = read_table(spark, "stored_alerts", args.table)
    intake.backfill(
        stored_alerts, _find_archive_alerts(spark, args), Location(spark, args.target)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the alert table."""
    stored_alerts = read_table(spark, "stored_alerts", args.table)
    write_once(deduplicate_alerts(stored_alerts), Location(spark, args.target))


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the plans on a data folder."""
    if args.run_name:
        spark.conf.set(RUN_NAME_SETTING, args.run_name)
    with temporary_snapshots():
        result = PLANS[args.plan](spark, args.data)
        if args.target:
            result.write.parquet(args.target)
        else:
            result.show(truncate=40)


def _rules(args: Namespace) -> RuleSet:
    return RuleSet(**{field.name: getattr(args, field.name) for field in RULE_SETTINGS})


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return with_event_time(read_table(spark, "card_transactions", args.source))


def _find_archive_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    return find_alerts(_read_archive(spark, args), _rules(args), args.approximate)


def _run_and_export(job: StreamJob, source: Source, args: Namespace) -> None:
    job.run(source, args.every)
    if args.export:
        job.result().write.parquet(args.export)


def _build_detector(
    spark: SparkSession, args: Namespace, isolate_failures: bool
) -> Detector:
    return Detector(
        Location(spark, args.state),
        open_topic(spark, args.target, ALERT_TOPIC),
        _rules(args),
        approximate=args.approximate,
        isolate_failures=isolate_failures,
    )


def _open_alert_table(spark: SparkSession, args: Namespace) -> AlertStore:
    if args.row_per == "message":
        return open_alert_table(spark, args.target)
    existing_alerts = (
        read_table(spark, "stored_alerts", args.existing) if args.existing else None
    )
    table_cls = DistinctAlertTable if args.row_per == "alert" else CurrentAlertTable
    return table_cls(Location(spark, args.target), existing_alerts)
