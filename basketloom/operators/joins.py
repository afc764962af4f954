"""Broadcast and salted joins for tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from basketloom.operators.partitions import checkpoint

BROADCAST_LIMIT_SETTING = "spark.basketloom.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan the rows and return whether their estimated in-memory size is within the broadcast limit."""
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_bytes = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    return (rows.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= limit


def find_hot_keys(rows: DataFrame, key: Column | str) -> DataFrame:
    """Return the keys that would fill over half a shuffle partition, with their number of salt buckets as ``parts``.

    There are fewer than two such keys per shuffle partition, so they are always safe to broadcast.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (key_name,) = rows.select(key).columns
    # The grand total is the largest count, so one pass finds it along with the most frequent keys.
    counts = (
        rows.select(key)
        .rollup(key_name)
        .agg(F.count("*").alias("count"), F.grouping(key_name).alias("is_total"))
    )
    top_keys = counts.orderBy(F.desc("count")).limit(2 * n_partitions + 1)
    n_buckets = F.ceil(
        F.col("count") * (2 * n_partitions) / F.max("count").over(Window.partitionBy())
    )
    hot_keys = top_keys.withColumn("parts", n_buckets).filter(
        "parts > 1 AND is_total = 0"
    )
    return F.broadcast(checkpoint(hot_keys.select(key_name, "parts")))


def with_total(
    rows: DataFrame, value_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the per-group or overall sum of ``value_col``. Scans the rows twice to avoid moving a group to one task."""
    totals = rows.groupBy(*by).agg(F.sum(value_col).alias(output_col))
    return (
        Lookup(totals, *by).join(rows)
        if by
        else rows.withColumn(output_col, totals.scalar())
    )


class Lookup:
    """A lookup table for joining to fact tables whose join keys may be heavily skewed.

    The table's size is estimated once. A small table is broadcast, which avoids shuffling the facts. Otherwise the
    fact keys are counted and a salted shuffle join is used: each hot key's fact rows are spread across several
    tasks and its lookup rows are replicated to each.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self.keys = list(keys)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return fits_broadcast(self.rows)

    def by(self, *keys: str) -> Lookup:
        """Return a lookup on the same table with different join keys, reusing the size check."""
        rekeyed = Lookup(self.rows, *keys)
        rekeyed.is_small = self.is_small
        return rekeyed

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with the facts on the left; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return SkewedFacts(facts, dict(self.rows.select(self.keys).dtypes)).join(
            self.rows, how
        )


class SkewedFacts:
    """A fact table whose hot keys are detected once and reused across salted joins on keys of the given types."""

    def __init__(self, facts: DataFrame, key_types: Mapping[str, str]):
        self._facts, self._keys = facts, list(key_types)
        self._key_hash = F.xxhash64(
            *(F.col(key).try_cast(dtype) for key, dtype in key_types.items())
        ).alias("key_hash")
        self._hot = find_hot_keys(facts, self._key_hash)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to ``rows``, salting hot keys and replicating the matching ``rows`` for each salt value."""
        n_buckets = F.coalesce("parts", F.lit(1))
        # The partition ID distinguishes exact duplicate rows and is stable across task retries.
        salted_facts = self._salted(
            self._facts,
            F.pmod(F.xxhash64(*self._facts.columns, F.spark_partition_id()), n_buckets),
        )
        replicated_rows = self._salted(
            rows, F.explode(F.sequence(F.lit(0).cast("long"), n_buckets - 1))
        )
        return salted_facts.join(replicated_rows, [*self._keys, "salt"], how).drop(
            "salt"
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = rows.select("*", self._key_hash).join(
            self._hot, "key_hash", "left"
        )
        return with_bucket_counts.select(*rows.columns, salt.alias("salt"))


def _estimate_size_sql(expr: str, dtype: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes in a Spark row, erring on the high side."""
    if isinstance(dtype, NumericType):
        return "16"
    if isinstance(dtype, StructType):
        size_sql = " + ".join(
            _estimate_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        size_sql = f"aggregate({expr}, 0, (total, element) -> total + {_estimate_size_sql('element', dtype.elementType)})"
    else:
        size_sql = f"octet_length(string({expr}))"
    return f"coalesce({size_sql}, 0) + 16"
