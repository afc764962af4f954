"""JDBC storage backend for serving tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_COLUMN_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION", "float": "REAL"}


class JdbcStore:
    """A table store backed by a relational database. The JDBC driver JAR must be on Spark's classpath.

    Spark's writer commits each partition separately, so executors load a staging table in parallel and the database
    then copies the rows to the target in a single transaction. The target table keeps its grants and indexes.

    ``properties`` are passed to every connection. String columns map to ``text_type``, except for the JSON column
    ``recommendations``, which maps to ``list_type`` if provided (e.g. JSONB on PostgreSQL).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        text_type: str = "TEXT",
        list_type: str | None = None,
        batch_size: int = 5000,
        connections: int = 16,
    ):
        self._spark = spark
        self._url = url
        self._properties = properties or {}
        self._column_types = {**_COLUMN_TYPES, "string": text_type}
        self._list_type = list_type or text_type
        self._write_options = {"batchsize": batch_size, "numPartitions": connections}

    def read(self, name: str) -> DataFrame:
        """Read the table over a single connection."""
        return self._spark.read.jdbc(
            self._url, _quote_identifier(name), properties=self._properties
        )

    def row_count(self, name: str) -> int:
        """Return the table's row count, computed in the database."""
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {_quote_identifier(name)}"
            )
            result.next()
            return result.getLong(1)

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Overwrite the table's rows, creating it with primary key ``key`` if it does not exist."""
        staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
        create_statement, *load_statements = self.statements(
            name, staging_table, df.dtypes, key
        )
        try:
            df.write.options(**self._write_options).jdbc(
                self._url, _quote_identifier(staging_table), None, self._properties
            )
            if not self._exists(name):
                self._execute(create_statement)
            self._execute(*load_statements)
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {_quote_identifier(staging_table)}")
        return self.read(name)

    def statements(
        self,
        name: str,
        staging_table: str,
        dtypes: list[tuple[str, str]],
        key: str | None,
    ) -> list[str]:
        """Build the SQL to create a table from Spark ``dtypes``, delete its rows and load it from ``staging_table``."""
        sql_types = {
            _quote_identifier(column): self._column_types.get(dtype, dtype.upper())
            for column, dtype in dtypes
        }
        if _quote_identifier("recommendations") in sql_types:
            sql_types[_quote_identifier("recommendations")] = self._list_type
        definitions = [f"{column} {sql_type}" for column, sql_type in sql_types.items()]
        definitions += [f"PRIMARY KEY ({_quote_identifier(key)})"] if key else []
        select_list = ", ".join(
            f"CAST({column} AS {sql_type})" for column, sql_type in sql_types.items()
        )
        # DISTINCT removes the duplicates written when a task is lost just after committing and is retried.
        return [
            f"CREATE TABLE {_quote_identifier(name)} ({', '.join(definitions)})",
            f"DELETE FROM {_quote_identifier(name)}",
            f"INSERT INTO {_quote_identifier(name)} ({', '.join(sql_types)}) SELECT DISTINCT {select_list} FROM {_quote_identifier(staging_table)}",
        ]

    def _exists(self, name: str) -> bool:
        with self._transaction() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
