"""Batch and streaming readers for merchant-supplied tables and the shop tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.sources.schemas import (
    CATALOG_SCHEMA,
    ORDERS_SCHEMA,
    SHOP_TABLE_SCHEMAS,
    to_ddl,
    require_columns,
)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a Parquet path if it contains a slash, otherwise as a Spark catalog table."""
    return spark.read.parquet(source) if "/" in source else spark.read.table(source)


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    """Read an orders table and validate its schema. ``store_id`` is optional and extra columns are preserved."""
    orders = read_source(spark, source)
    if "store_id" not in orders.columns:
        orders = orders.withColumn("store_id", F.lit(None))
    orders = orders.withColumn("store_id", F.col("store_id").cast("string"))
    return require_columns(orders, ORDERS_SCHEMA, f"order source '{source}'")


def read_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Read a product catalog and validate its schema."""
    return require_columns(
        read_source(spark, source), CATALOG_SCHEMA, f"product catalog '{source}'"
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``, which may be a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a shop table with its declared schema."""
    return spark.read.schema(to_ddl(SHOP_TABLE_SCHEMAS[name])).parquet(
        get_table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a shop table as a stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(SHOP_TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a directory.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))
