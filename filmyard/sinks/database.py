"""JDBC connection settings and a client for the few SQL statements that Spark cannot run."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlsplit

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from filmyard.session import is_local_mode

URL_SETTING = "spark.filmyard.jdbc.url"
USER_SETTING = "spark.filmyard.jdbc.user"
DRIVER_SETTING = "spark.filmyard.jdbc.driver"
COLUMNS_SETTING = "spark.filmyard.jdbc.columns"
CONNECTIONS_SETTING = "spark.filmyard.jdbc.connections"
PASSWORD_ENV_VAR = "FILMYARD_JDBC_PASSWORD"

# SQLSTATE codes for a missing table or schema in Derby, PostgreSQL and ODBC-style databases.
_TABLE_NOT_FOUND_SQLSTATES = ("42X05", "42Y07", "42P01", "42S02")


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC URL, credentials, and connection and batch size limits for a database.

    ``properties`` may specify the JDBC driver class under 'driver'. ``column_names`` maps this
    library's column names to the database's column names where they differ.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)
    batch_rows: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """Build a config from the session settings, reading the password from the environment."""
        url = spark.conf.get(URL_SETTING, None)
        if not url:
            return None
        properties = {
            "user": spark.conf.get(USER_SETTING, None),
            "password": os.getenv(PASSWORD_ENV_VAR),
            "driver": spark.conf.get(DRIVER_SETTING, None),
        }
        max_connections = int(
            spark.conf.get(CONNECTIONS_SETTING, str(cls.max_connections))
        )
        pairs = (
            pair.split("=")
            for pair in spark.conf.get(COLUMNS_SETTING, "").split(",")
            if pair
        )
        column_names = {source.strip(): target.strip() for source, target in pairs}
        return cls(
            url,
            {name: value for name, value in properties.items() if value},
            max_connections,
            column_names,
        )

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> Self:
        """Configure an embedded Derby database for testing. Other processes cannot connect to it."""
        parsed_url = urlsplit(db_dir)
        if not is_local_mode(spark) or parsed_url.scheme not in ("", "file"):
            raise RuntimeError(
                f"an embedded database needs a local session and folder; set {URL_SETTING}"
            )
        db_dir = os.path.abspath(parsed_url.path)
        os.makedirs(db_dir, exist_ok=True)
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(f"jdbc:derby:{db_dir}/data;create=true")

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def max_writers(self) -> int:
        """Maximum number of connections that should insert into one table concurrently.

        Derby appends to a single page, so contention makes concurrent writers several times slower.
        """
        return 1 if self._is_derby else self.max_connections

    @property
    def stores_infinity(self) -> bool:
        """Whether the database's floating-point columns support infinite values."""
        return self.url.startswith("jdbc:postgresql:")

    def rename_statement(self, table: str, new_name: str) -> str:
        """Return the dialect-specific SQL statement to rename a table."""
        if self._is_derby:
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"


class Transaction:
    """Executes statements on one connection within a single transaction."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, sql: str, *params: str):
        """Execute a statement and return its result set, if it has one."""
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(params, start=1):
            statement.setString(index, value)
        statement.execute()
        return statement.getResultSet()


class DatabaseClient:
    """Runs SQL statements directly in the database; bulk data does not pass through this client."""

    def __init__(self, spark: SparkSession, config: DatabaseConfig):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._database = config
        if driver_class := config.properties.get("driver"):
            datasources = self._jvm.org.apache.spark.sql.execution.datasources
            datasources.jdbc.DriverRegistry.register(driver_class)

    def quote(self, name: str) -> str:
        """Quote a column name using Spark's JDBC dialect for this database."""
        dialect = self._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._database.url
        )
        return dialect.quoteIdentifier(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error."""
        properties = self._jvm.java.util.Properties()
        for name, value in self._database.properties.items():
            properties.setProperty(name, value)
        connection = self._jvm.java.sql.DriverManager.getConnection(
            self._database.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def value(self, sql: str, *params: str):
        """Run a query and return its scalar result."""
        with self.transaction() as transaction:
            result_set = transaction.run(sql, *params)
            result_set.next()
            return result_set.getObject(1)

    def columns(self, table: str) -> list[str] | None:
        """Return a table's column names, or ``None`` if the table does not exist."""
        try:
            with self.transaction() as transaction:
                metadata = transaction.run(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                ).getMetaData()
                return [
                    metadata.getColumnName(i + 1)
                    for i in range(metadata.getColumnCount())
                ]
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_exception = is_instance_of(
                self._gateway, cause, "java.sql.SQLException"
            )
            if is_sql_exception and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return None
            raise

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.columns(table) is not None
