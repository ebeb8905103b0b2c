"""Input tables in a data directory, each stored as ``NAME.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from txnrisk.operators.messages import with_event_time
from txnrisk.operators.skew import ROW_SALT
from txnrisk.schemas import (
    MESSAGE_SCHEMA,
    STORED_ALERT_SCHEMA,
    TRANSACTION_SCHEMA,
    to_ddl,
)
from txnrisk.sources.captures import Capture
from txnrisk.storage.files import Location
from txnrisk.storage.tables import repartition_if_unsplittable

TABLE_SCHEMAS = {
    "card_transactions": {**TRANSACTION_SCHEMA, "received_at": "timestamp_ntz"},
    "transaction_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "stored_alerts": {
        "alert_id": "bigint",
        **STORED_ALERT_SCHEMA,
        "created_at": "timestamp_ntz",
    },
    "fraud_labels": {"transaction_id": "string", "is_fraud": "int"},
    "service_logs": {
        "container": "string",
        "line_no": "bigint",
        "service": "string",
        "log_line": "string",
    },
    "metric_samples": {
        "container": "string",
        "metric": "string",
        "scraped_at": "timestamp_ntz",
        "reading": "double",
    },
    "rule_sets": {
        "rule_set_id": "bigint",
        "rule_set_name": "string",
        "window_seconds": "int",
        "amount_limit": "double",
        "country_limit": "int",
        "count_limit": "int",
        "value_weight": "int",
        "location_weight": "int",
        "frequency_weight": "int",
        "alert_cutoff": "int",
    },
    "exchange_rates": {"rate_date": "date", "currency": "string", "usd_rate": "double"},
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema ``TABLE_SCHEMAS[name]``."""
    return (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        .parquet(path)
        .select(*TABLE_SCHEMAS[name])
    )


class Dataset:
    """Readers for the tables in ``TABLE_SCHEMAS``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def table(self, name: str, *, tokens: bool = False) -> DataFrame:
        """Read a table as stored.

        ``tokens`` adds a salt per physical row, which joins and scans use to distribute exact
        duplicates. Aggregations need no salt, as they combine duplicates before the shuffle.
        """
        df = read_table(self.spark, name, self._path(name))
        if not tokens:
            return df
        return df.withColumn(
            ROW_SALT, xxhash64("_metadata.file_path", "_metadata.row_index")
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning if needed so JSON encoding or decoding uses all cores."""
        return repartition_if_unsplittable(
            self.table(name), Location(self.spark, self._path(name))
        )

    def archive(self, *, tokens: bool = False) -> DataFrame:
        """Read the archived transactions with their parsed ``event_time``."""
        return with_event_time(self.table("card_transactions", tokens=tokens))

    def capture(self, name: str) -> Capture:
        """Return a message table as the complete input of a streaming job."""
        return Capture(Location(self.spark, self._path(name)), has_ended=True)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
