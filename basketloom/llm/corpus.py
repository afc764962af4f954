"""Shared helpers for the corpus operators: row keys, checkpointing and joining results back to the input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.partitions import checkpoint
from basketloom.sources.readers import get_table_path

KEY_TYPE = "struct<id: long, hash: long>"
NULL_ID_SENTINEL = 2**63 - 1

# Applied while a step runs, to delete its shuffle files on completion and cap Arrow batch size for long texts.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a row key that tolerates null or duplicate ids. It sorts by id (nulls last), then by content hash."""
    row_id = F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID_SENTINEL))
    return F.struct(row_id.alias("id"), F.xxhash64(*content_columns).alias("hash"))


def doc_key() -> Column:
    """Build a document's row key from ``doc_id`` and ``text``."""
    return row_key("doc_id", "text")


def to_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as the empty string."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("utf8")
    )


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(key, utf8)`` for every document."""
    return docs.select(doc_key().alias("key"), to_utf8())


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left-join the non-key columns of ``results``, which must be unique on ``key``, replacing same-named columns."""
    result_cols = [name for name in results.columns if name != "key"]
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in result_cols
    ]
    return (
        df.select(key.alias("key"), F.struct("*").alias("row"))
        .join(results, "key", "left")
        .select(*passthrough_cols, *result_cols)
    )


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and delete its upstream shuffle files to free disk space."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return checkpoint(df.select("*"))
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
