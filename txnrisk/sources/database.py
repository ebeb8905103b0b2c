"""JDBC sink for storing alerts in a relational database."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from txnrisk.operators.skew import with_window_aggregates, sum_of
from txnrisk.schemas import MESSAGE_ID_COLUMNS, STORED_ALERT_SCHEMA
from txnrisk.sources.alert_tables import AlertStore, BatchMetadata
from txnrisk.sources.retries import RETRY_DELAYS, call_with_retries
from txnrisk.storage.files import Location
from txnrisk.storage.workspace import Snapshot

_SQL_TYPES = {
    "string": "TEXT",
    "timestamp_ntz": "TIMESTAMP",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
}
# Derby has no TEXT, and its DOUBLE cannot hold NaN or infinity, so it stores amounts as text.
_DERBY_TYPES = {**_SQL_TYPES, "string": "CLOB", "double": "CLOB"}
_ROWS_PER_INSERT = 10_000
# SQLSTATE prefixes for transient errors (connection failure, insufficient resources, shutdown,
# deadlock rollback, or failure to open an embedded database) and for rejected rows.
_TRANSIENT_SQLSTATES = ("08", "53", "57P", "40", "XJ004", "XJ040")
_REJECTION_SQLSTATES = ("22", "23", "P0001")
_MAX_ERROR_LENGTH = 2000


class _RowRejectedError(Exception):
    """Raised when the database rejects a row's values."""


class DatabaseAlertTable(AlertStore):
    """A PostgreSQL or Derby alert table, created if absent, with generated IDs and timestamps.

    Messages already in the table are skipped, so writes are idempotent. A task that is retried
    after committing violates a unique constraint, and the next attempt at the batch inserts only
    the missing rows. A legacy table without the ``msg_partition`` and ``msg_offset`` columns is
    appended to as is, with at-least-once semantics.

    If the database rejects a row, the batch is copied to a staging table in the same database and
    inserted from there, recursively bisecting failed ranges to isolate the rejected rows.

    ``properties`` are JDBC connection properties such as ``user`` and ``password``.
    ``max_connections`` limits how many tasks access the database concurrently. If the database is
    unreachable at startup, the connection is retried after each delay in ``pauses``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "alerts",
        properties: Mapping[str, str] | None = None,
        max_connections: int = 16,
        pauses: Sequence[float] = RETRY_DELAYS,
    ):
        if not name.isidentifier():
            raise ValueError(f"not a plain table name: {name!r}")
        self._spark = spark
        self._url = url
        self._name = name
        self._quoted_name = f'"{name}"'
        self._properties = dict(properties or {})
        self._connections = max_connections
        call_with_retries(self._create_if_absent, pauses)
        self._column_types = dict(self._read().dtypes)

    @classmethod
    def embedded(cls, location: Location) -> "DatabaseAlertTable":
        """Open the table in an embedded Derby database on local disk, exclusive to this process.

        Derby ships with Spark and needs no server, which makes it convenient for local testing.
        """
        return cls(location.spark, f"jdbc:derby:{location.local_path()};create=true")

    def refusal(self) -> Column:
        # PostgreSQL cannot store NUL characters, and one such row would fail its whole batch.
        return when(col("user_id").contains("\0"), "bad_value")

    def store(self, alerts: DataFrame, batch: BatchMetadata) -> DataFrame | None:
        try:
            with _translate_sql_errors():
                self._write(
                    self._missing(alerts).select(*self._values()), self._quoted_name
                )
        except _RowRejectedError:
            with _translate_sql_errors():
                return self._insert_around_refusals(self._missing(alerts))
        return None

    def read(self) -> DataFrame:
        """Read the whole table, partitioned by ID range."""
        bounds_query = f'(SELECT MIN("id") AS "low", MAX("id") AS "high" FROM {self._quoted_name}) ids'
        min_id, max_id = self._spark.read.jdbc(
            self._url, bounds_query, properties=self._properties
        ).first()
        df = self._read(
            column="id",
            lowerBound=min_id or 0,
            upperBound=max_id or 0,
            numPartitions=self._connections,
        )
        return df.withColumn("max_amount", col("max_amount").cast("double"))

    @property
    def _filled_columns(self) -> list[str]:
        has_message_ids = self._column_types.keys() >= set(MESSAGE_ID_COLUMNS)
        return [*STORED_ALERT_SCHEMA, *(MESSAGE_ID_COLUMNS if has_message_ids else ())]

    def _values(self) -> list[Column]:
        return [
            col(name).cast(self._column_types[name]) for name in self._filled_columns
        ]

    def _missing(self, alerts: DataFrame) -> DataFrame:
        if "msg_offset" not in self._filled_columns:
            return alerts
        return alerts.join(self._stored_near(alerts), [*MESSAGE_ID_COLUMNS], "anti")

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(
            numPartitions=self._connections, batchsize=_ROWS_PER_INSERT
        )
        writer.jdbc(self._url, table, "append", self._properties)

    def _insert_around_refusals(self, alerts: DataFrame) -> DataFrame:
        """Insert the valid rows and return the rejected ones.

        Takes about k log n statements for k rejected rows out of n.
        """
        with Snapshot(alerts) as new_alerts:
            row_number_agg = {"row_no": sum_of(lit(1))}
            with_row_numbers = with_window_aggregates(
                new_alerts.rows,
                [],
                MESSAGE_ID_COLUMNS,
                before=row_number_agg,
                at_most=new_alerts.count,
            )
            numbered = Snapshot(with_row_numbers)
        staging_table = f'"batch_{uuid4().hex}"'
        columns = ", ".join(f'"{name}"' for name in self._filled_columns)
        insert_sql = f"INSERT INTO {self._quoted_name} ({columns}) SELECT {columns} FROM {staging_table}"
        with self._connect() as connection:
            execute = connection.createStatement().executeUpdate
            self._write(numbered.rows.select("row_no", *self._values()), staging_table)
            try:
                execute(
                    f'ALTER TABLE {staging_table} ADD COLUMN "refusal" VARCHAR({_MAX_ERROR_LENGTH})'
                )
                execute(
                    f'CREATE INDEX "rows_{uuid4().hex}" ON {staging_table} ("row_no")'
                )
                update_sql = (
                    f'UPDATE {staging_table} SET "refusal" = ? WHERE "row_no" = ?'
                )
                update_statement = connection.prepareStatement(update_sql)
                for row_no, reason in _insert_with_bisection(
                    execute, insert_sql, 0, numbered.count
                ):
                    update_statement.setString(1, reason[:_MAX_ERROR_LENGTH])
                    update_statement.setLong(2, row_no)
                    update_statement.executeUpdate()
                staged = self._spark.read.jdbc(
                    self._url, staging_table, properties=self._properties
                )
                rejections = Snapshot(staged.select("row_no", "refusal").dropna())
            finally:
                execute(f"DROP TABLE {staging_table}")
        return numbered.rows.join(rejections.rows, "row_no")

    def _stored_near(self, alerts: DataFrame) -> DataFrame:
        """Read stored message IDs within the batch's offsets, one index range per topic partition."""
        offset_ranges = alerts.groupBy("msg_partition").agg(
            F.min("msg_offset"), F.max("msg_offset")
        )
        predicates = [
            f'"msg_partition" = {partition:d} AND "msg_offset" BETWEEN {min_offset:d} AND {max_offset:d}'
            for partition, min_offset, max_offset in offset_ranges.collect()
        ]
        return (
            self._read(predicates=predicates)
            .select(*MESSAGE_ID_COLUMNS)
            .coalesce(self._connections)
        )

    def _read(self, **partition_options) -> DataFrame:
        return self._spark.read.option("preferTimestampNTZ", "true").jdbc(
            self._url,
            self._quoted_name,
            properties=self._properties,
            **partition_options,
        )

    def _create_if_absent(self) -> None:
        # Spark's own CREATE TABLE cannot declare an identity column, a default or a constraint.
        sql_types = _DERBY_TYPES if self._url.startswith("jdbc:derby") else _SQL_TYPES
        definitions = [
            '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY',
            *[
                f'"{name}" {sql_types[dtype]}'
                for name, dtype in STORED_ALERT_SCHEMA.items()
            ],
            '"created_at" TIMESTAMP DEFAULT CURRENT_TIMESTAMP',
            '"msg_partition" INTEGER NOT NULL',
            '"msg_offset" BIGINT NOT NULL',
            'UNIQUE ("msg_partition", "msg_offset")',
        ]
        with _translate_sql_errors(), self._connect() as connection:
            metadata = connection.getMetaData()
            if not metadata.getTables(
                None, connection.getSchema(), self._name, None
            ).next():
                create_sql = (
                    f"CREATE TABLE {self._quoted_name} ({', '.join(definitions)})"
                )
                connection.createStatement().executeUpdate(create_sql)

    @contextmanager
    def _connect(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection


def _insert_with_bisection(
    execute: Callable[[str], object], insert_sql: str, low: int, high: int
) -> Iterator[tuple[int, str]]:
    """Insert rows in ``[low, high)``, yielding the row number and error of each rejected row."""
    try:
        with _translate_sql_errors():
            execute(f'{insert_sql} WHERE "row_no" >= {low:d} AND "row_no" < {high:d}')
    except _RowRejectedError as error:
        if high - low == 1:
            yield low, str(error)
        else:
            yield from _insert_with_bisection(
                execute, insert_sql, low, (low + high) // 2
            )
            yield from _insert_with_bisection(
                execute, insert_sql, (low + high) // 2, high
            )


@contextmanager
def _translate_sql_errors() -> Iterator[None]:
    """Map SQLSTATEs in the Java cause chain to ``ConnectionError`` or ``_RowRejectedError``."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None:
            if "getSQLState" in dir(cause) and (sqlstate := cause.getSQLState()):
                if sqlstate.startswith(_TRANSIENT_SQLSTATES):
                    raise ConnectionError(cause.getMessage()) from error
                if sqlstate.startswith(_REJECTION_SQLSTATES):
                    raise _RowRejectedError(
                        f"{sqlstate}: {cause.getMessage()}"
                    ) from error
            cause = cause.getCause()
        raise
