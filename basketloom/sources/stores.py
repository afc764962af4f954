"""Table stores backed by a directory, a Spark catalog namespace or a relational database."""

from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources.folders import Folder
from basketloom.sources.jdbc import JdbcStore
from basketloom.sources.tables import FolderTable, MergeFn


class TableStore(Protocol):
    """A store of named tables with atomic overwrites: readers see either the old or the new rows, never a mix."""

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""

    def row_count(self, name: str) -> int:
        """Return the table's row count without fetching its rows."""

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Create or replace a table and return it. ``key`` is used as the primary key where supported."""


class FolderStore:
    """A store with one ``FolderTable`` per name, under a root directory created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def table(
        self, name: str, merge: MergeFn | None = None, sort_by: str | None = None
    ) -> FolderTable:
        """Return a handle to the named table, which may not exist yet."""
        return FolderTable(self.folder.spark, (self.folder / name).path, merge, sort_by)

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        return self.table(name).read()

    def row_count(self, name: str) -> int:
        """Return the table's row count."""
        return self.read(name).count()

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Create or replace a table and return it. Files are sorted by ``key`` so lookups skip most Parquet pages."""
        return self.table(name).replace(df.sortWithinPartitions(key) if key else df)


class CatalogStore(FolderStore):
    """A ``FolderStore`` in a catalog namespace, with tables exposed to SQL as ``namespace.name``."""

    def __init__(self, spark: SparkSession, namespace: str):
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:namespace)",
            {"namespace": namespace},
        )
        super().__init__(
            spark, unquote(spark.catalog.getDatabase(namespace).locationUri)
        )
        self.namespace = namespace

    def replace(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Write the new version, then point the table's view at it."""
        written_df = super().replace(name, df, key)
        (path,) = self.table(name).current_paths()
        self.folder.spark.sql(
            f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS SELECT * FROM parquet.`{path}`"
        )
        return written_df


def open_workspace(spark: SparkSession, place: str) -> FolderStore:
    """Open a job's table and model store: a directory if ``place`` contains a slash, otherwise a catalog namespace."""
    return FolderStore(spark, place) if "/" in place else CatalogStore(spark, place)


def open_store(spark: SparkSession, place: str, **jdbc_options) -> TableStore:
    """Open the store for published tables: a ``JdbcStore`` with ``jdbc_options`` for a JDBC URL, else a workspace."""
    return (
        JdbcStore(spark, place, **jdbc_options)
        if place.startswith("jdbc:")
        else open_workspace(spark, place)
    )
