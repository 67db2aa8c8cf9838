"""JDBC upserts and partitioned reads for relational database tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rehouse.session import is_local

SETTING_PREFIX = "spark.rehouse.jdbc."
JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A database accessed through a JDBC ``url``, with connection ``properties`` such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """The database that ``spark.rehouse.jdbc.url``, ``.user``, ``.password`` and ``.maxConnections`` name.

        A local session without them gets a new in-memory database, which only its own process can see.
        """
        raw_settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        }
        settings = {
            name: value for name, value in raw_settings.items() if value is not None
        }
        url = settings.pop("url", None) or _in_memory_database_url(spark)
        max_connections = int(
            spark.conf.get(SETTING_PREFIX + "maxConnections", str(cls.max_connections))
        )
        return cls(spark, url, settings, max_connections)

    def upsert(self, df: DataFrame, table: str, key: str) -> None:
        """Upsert ``df`` into ``table``, creating the table if missing. ``df`` must have one row per ``key``.

        Executors write to a temporary table in parallel, and a single transaction then applies its rows to the
        target, so readers see the change atomically.
        """
        temp_table = f"{_validate_identifier(table)}_{uuid.uuid4().hex[:12]}"
        writer = df.repartition(self.max_connections, key).write.option(
            "batchsize", JDBC_BATCH_SIZE
        )
        writer.jdbc(self.url, temp_table, properties=dict(self.properties))
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            quoted_names = {
                name: quote + name.replace(quote, quote * 2) + quote
                for name in df.columns
            }
            column_list = ", ".join(quoted_names.values())
            execute = connection.createStatement().execute
            try:
                if not _has_table(connection, table):
                    column_defs = ", ".join(
                        f"{quoted_names[name]} {self._column_type(dtype)}"
                        for name, dtype in df.dtypes
                    )
                    execute(
                        f"CREATE TABLE {table} ({column_defs}, PRIMARY KEY ({quoted_names[key]}))"
                    )
                execute(
                    f"DELETE FROM {table} WHERE {quoted_names[key]} IN (SELECT {quoted_names[key]} FROM {temp_table})"
                )
                # Deduplicate where supported: a task retried after committing writes its rows twice.
                select = "SELECT" if self._is_derby else "SELECT DISTINCT"
                execute(
                    f"INSERT INTO {table} ({column_list}) {select} {column_list} FROM {temp_table}"
                )
                connection.commit()
            finally:
                connection.rollback()
                execute(f"DROP TABLE {temp_table}")
                connection.commit()

    def scan(self, table: str, key: str) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on its integer ``key``."""
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            quoted_key = quote + _validate_identifier(key) + quote
            query = f"SELECT MIN({quoted_key}), MAX({quoted_key}) FROM {_validate_identifier(table)}"
            bounds = connection.createStatement().executeQuery(query)
            bounds.next()
            partition_options = {
                "partitionColumn": key,
                "lowerBound": bounds.getLong(1),
                "upperBound": bounds.getLong(2),
            }
        reader = self.spark.read.options(
            **partition_options,
            numPartitions=self.max_connections,
            fetchsize=JDBC_BATCH_SIZE,
        )
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    @property
    def _is_derby(self) -> bool:
        """Whether the database is Derby, whose only unbounded text type (CLOB) does not support comparison."""
        return self.url.startswith("jdbc:derby:")

    def _column_type(self, dtype: str) -> str:
        return {
            "string": "CLOB" if self._is_derby else "TEXT",
            "timestamp_ntz": "TIMESTAMP",
        }.get(dtype, dtype.upper())

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _in_memory_database_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:rehouse{uuid.uuid4().hex};create=true"


def _has_table(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    pattern = table.replace("_", metadata.getSearchStringEscape() + "_")
    case_variants = {pattern, pattern.upper(), pattern.lower()}
    namespace = connection.getCatalog(), connection.getSchema()
    return any(
        metadata.getTables(*namespace, name, None).next() for name in case_variants
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"Not a plain SQL name: {name!r}")
    return name
