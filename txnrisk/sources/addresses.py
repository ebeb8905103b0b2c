"""Resolve user-supplied URLs and paths to topics and alert tables."""

import os
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.alert_tables import AlertStore, AlertTable
from txnrisk.sources.captures import Capture
from txnrisk.sources.database import DatabaseAlertTable
from txnrisk.sources.topics import FolderTopic, KafkaTopic, Topic
from txnrisk.storage.files import Location

# The environment variables that hold the database credentials, keyed by JDBC property.
_CREDENTIAL_ENV_VARS = {"user": "TXNRISK_DB_USER", "password": "TXNRISK_DB_PASSWORD"}
_KAFKA_PREFIX = "kafka://"


def open_topic(
    spark: SparkSession,
    address: str,
    default_topic: str,
    starting_offsets: str = "latest",
) -> Topic:
    """Open the topic at ``kafka://HOST:PORT[,HOST:PORT][/TOPIC][?OPTION=VALUE]`` or in a directory.

    ``default_topic`` is used if the address has no topic. A directory is always read from the
    beginning.
    """
    if not address.startswith(_KAFKA_PREFIX):
        return FolderTopic(Location(spark, address), default_topic)
    url = urlsplit(address)
    options = dict(parse_qsl(url.query))
    starting_offsets = options.pop("startingOffsets", starting_offsets)
    return KafkaTopic(
        spark,
        url.netloc,
        url.path.strip("/") or default_topic,
        starting_offsets,
        options,
    )


def open_source(
    spark: SparkSession,
    address: str,
    default_topic: str,
    starting_offsets: str = "latest",
    has_ended: bool = False,
) -> DataFrame | Capture:
    """Open a message source from an ``open_topic`` address or a single Parquet file."""
    if address.startswith(_KAFKA_PREFIX):
        return open_topic(spark, address, default_topic, starting_offsets).stream()
    return Capture(Location(spark, address), has_ended)


def open_alert_table(spark: SparkSession, address: str) -> AlertStore:
    """Open the ``alerts`` table at a ``jdbc:`` URL, or the Parquet alert table in a directory."""
    if not address.startswith("jdbc:"):
        return AlertTable(Location(spark, address))
    return DatabaseAlertTable(spark, address, properties=get_database_credentials())


def get_database_credentials() -> dict[str, str]:
    """Return any database credentials set in the environment, as JDBC properties."""
    return {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
