"""Checkpointing, repartitioning, and global ordering that avoids moving a table into a single partition."""

from itertools import accumulate
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.sources.folders import get_shared_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the cluster's shared folder, so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a DataFrame for use in a single action, after which Spark deletes its shuffle files.

    The files would otherwise remain until garbage collection, and a loop can fill the disk long before that runs.
    """
    conf = rows.sparkSession.conf
    with _settings_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Ensure that a scan has enough partitions for several expensive passes.

    A table with few files would leave cores idle, so it is repartitioned and checkpointed. A larger table is cheaper
    to rescan than to copy, and is returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        rows.rdd.getNumPartitions() <= num_cores and len(rows.inputFiles()) < num_cores
    )
    return checkpoint(rows.repartition(num_cores)) if needs_repartition else rows


def repartition_at_least(
    rows: DataFrame, min_partitions: float, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into at least ``min_partitions`` partitions, and at least one per core.

    Spark sizes partitions by compressed bytes, which yields too few for rows that are then exploded or sorted often.
    """
    return rows.repartition(
        max(int(min_partitions) + 1, rows.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def range_partition(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort into evenly sized range partitions, adding the partition ID ``slice`` and its row index ``slice_row``.

    Range boundaries are sampled, so the result is checkpointed to give every later pass the same partitioning.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        sorted_df.withColumns({"slice": F.spark_partition_id(), "slice_row": row_index})
    )


def with_row_number(
    rows: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 1-based row number in the given order, as the int column ``output_col``."""
    partitioned_df = range_partition(rows, *order_by)
    row_number = _slice_offset(partitioned_df, F.lit(1)) + F.col("slice_row") + 1
    overflow_error = F.raise_error(f"{output_col} does not fit in 32 bits")
    return partitioned_df.select(
        *rows.columns,
        F.coalesce(row_number.try_cast("int"), overflow_error).alias(output_col),
    )


def with_running_total(
    rows: DataFrame, output_col: str, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``output_col``, the running total of the integer column ``value_col``, excluding the current row."""
    partitioned_df = range_partition(rows, *order_by)
    running_sum = F.sum(value_col).over(
        Window.partitionBy("slice").orderBy("slice_row")
    )
    return partitioned_df.select(
        *rows.columns,
        (
            _slice_offset(partitioned_df, F.col(value_col))
            + running_sum
            - F.col(value_col)
        ).alias(output_col),
    )


def _slice_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned_df.groupBy("slice").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col("slice")
    ]
