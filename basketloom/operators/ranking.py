"""Top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``rank``. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_n_overall(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows, ``rank`` first. Each task keeps a local top ``n``, and only ``n`` rows are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def explode_with_rank(
    df: DataFrame, array_col: str, *keep_cols: Column | str, rank: str = "rank"
) -> DataFrame:
    """Explode an array of structs into rows of ``keep_cols``, the 1-based position and the struct fields."""
    exploded = df.select(
        *keep_cols, F.posexplode_outer(array_col).alias(rank, "entry")
    ).filter(F.col(rank).isNotNull())
    return exploded.withColumn(rank, F.col(rank) + 1).select(
        *exploded.columns[:-1], "entry.*"
    )
