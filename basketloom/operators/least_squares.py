"""Exact update steps for implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008).

Spark ML's ALS always starts from random vectors and solves both sides. These steps warm-start from given vectors,
and aggregate a best seller's ratings across many tasks instead of shuffling them to a single task.

Ratings are ``(user_id, product_slug, weight)``; those without a vector on the fixed side are ignored. A vector's
loss is ``(1 + weight) * (1 - score)**2`` for each of its ratings and ``score**2`` for every other fixed vector,
plus the regularisation times its number of ratings times its squared L2 norm.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import vectors
from basketloom.functions.normal_equations import (
    GRAM_KEY,
    Batches,
    NormalEquations,
    ALSIteration,
)
from basketloom.operators.joins import Lookup, SkewedFacts, fits_broadcast
from basketloom.operators.partitions import checkpoint, with_shuffle_cleanup

# A (users, products) pair of DataFrames.
Sides = tuple[DataFrame, DataFrame]

# Each task shuffles a full-size system per product, which pays off only if it aggregates this many ratings on average.
_RATINGS_PER_SHARE = 250
# The break-even point is lower on cores that would otherwise be idle.
_RATINGS_PER_IDLE_SHARE = 50
# Tasks beyond a fit's allotted cores only add shuffle volume. Cores are divided among up to this many large fits.
_MAX_CONCURRENT_LARGE_FITS = 4
# Ratings are grouped and sorted in partitions of this size, and each fit task then streams through several of them.
_RATINGS_PER_PIECE = 2_000_000
_SHARE = "share binary"
_VECTOR = "features array<double>"


def solve_users(
    ratings: DataFrame, products: DataFrame, regularisation: float
) -> DataFrame:
    """Solve for each user's vector. A user has at most one rating per product, so their ratings fit in one task."""
    lookup = Lookup(products, "product_slug")
    if lookup.is_small:
        # A broadcast join preserves partitioning, so shuffle the ratings before attaching their vectors.
        joined = lookup.join(_repartition_by_key(ratings, "user_id"))
    else:
        joined = _repartition_by_key(lookup.join(ratings), "user_id")
    return _solve_partitioned_users(joined, products, regularisation)


def solve_products(
    ratings: DataFrame, users: DataFrame, regularisation: float
) -> DataFrame:
    """Solve for each product's vector. Tasks pre-aggregate their ratings, so only partial sums are shuffled by product."""
    equations = NormalEquations(_gram_matrix(users), regularisation)
    partials = _reduce_sorted_partitions(
        ratings.join(users, "user_id"), "product_slug", equations.shares, _SHARE
    )
    return _reduce_sorted_partitions(
        _repartition_by_key(partials, "product_slug"),
        "product_slug",
        equations.solve,
        _VECTOR,
    )


class RatingMatrix:
    """Ratings grouped by user once and reused across fits. The input must be cheap to rescan.

    ``n_fits`` is the number of fits that will share the cores. It affects the number of tasks, not the result.
    """

    def __init__(self, ratings: DataFrame, n_fits: int = 1):
        self._ratings = ratings
        self._spark = ratings.sparkSession
        n_ratings, n_products = ratings.agg(
            F.count("*"), F.count_distinct("product_slug")
        ).first()
        self._is_empty = not n_ratings
        cores = self._spark.sparkContext.defaultParallelism
        max_tasks = max(2, math.ceil(cores / min(n_fits, _MAX_CONCURRENT_LARGE_FITS)))
        max_tasks = min(
            max_tasks, int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        ratings_per_product = n_ratings // max(n_products, 1)
        cores_per_fit = cores // n_fits
        idle_core_tasks = min(
            cores_per_fit, ratings_per_product // _RATINGS_PER_IDLE_SHARE
        )
        self._parts = min(
            max_tasks,
            max(ratings_per_product // _RATINGS_PER_SHARE + 1, idle_core_tasks),
        )
        user_ratings = F.sort_array(
            F.collect_list(
                F.struct("product_slug", F.col("weight").cast("double").alias("weight"))
            )
        )
        self._pieces = self._parts * (
            n_ratings // (self._parts * _RATINGS_PER_PIECE) + 1
        )
        rating_lists = (
            ratings.repartition(self._pieces, "user_id")
            .groupBy("user_id")
            .agg(user_ratings.alias("own"))
        )
        self._lists = self._stored(
            rating_lists.selectExpr(
                "user_id key", "own.product_slug products", "own.weight weights"
            )
        )

    @property
    def fits_at_once(self) -> int:
        """The number of concurrent fits needed to saturate the cores. At least two, as each idles between stages."""
        return max(2, self._spark.sparkContext.defaultParallelism // self._parts)

    def panel(self, users: DataFrame) -> DataFrame:
        """Return the grouped ratings for ``users.user_id``, checkpointed for reuse by fits evaluated on those users."""
        rating_lists = self._lists.join(users.selectExpr("user_id key"), "key", "semi")
        return self._stored(rating_lists.repartition(self._pieces, "key"))

    def alternate(
        self,
        products: DataFrame,
        iterations: int,
        regularisation: float,
        panel: DataFrame | None = None,
    ) -> Sides:
        """Run ``iterations`` ALS iterations, solving users and then products, and return user and product vectors.

        ``products`` must hold initial vectors for exactly the rated products. If they are small enough to broadcast,
        each iteration is one pass that shuffles no ratings. Otherwise the same normal equations are built with joins.
        Given a ``panel``, all users are still included in the fit, but only the panel users' vectors are returned.
        """
        if iterations < 1:
            raise ValueError("at least one iteration is needed")
        if fits_broadcast(products) and (table := products.toArrow()).num_rows:
            return self._sweep(
                table.sort_by("product_slug"), iterations, regularisation, panel
            )
        for _ in range(1 if self._is_empty else iterations):
            joined = _repartition_by_key(self._by_product.join(products), "user_id")
            users = checkpoint(
                with_shuffle_cleanup(
                    _solve_partitioned_users(joined, products, regularisation)
                )
            )
            products = checkpoint(
                with_shuffle_cleanup(
                    solve_products(self._ratings, users, regularisation)
                )
            )
        if panel is not None:
            users = users.join(panel.selectExpr("key user_id"), "user_id", "semi")
        return users, products

    def _stored(self, rating_lists: DataFrame) -> DataFrame:
        """Checkpoint with each partition sorted by rating count, because users with equal counts are solved together."""
        rating_lists = checkpoint(rating_lists.sortWithinPartitions(F.size("weights")))
        return (
            rating_lists.coalesce(self._parts)
            if self._pieces > self._parts
            else rating_lists
        )

    @cached_property
    def _by_product(self) -> SkewedFacts:
        return SkewedFacts(
            self._ratings, dict(self._ratings.select("product_slug").dtypes)
        )

    def _sweep(
        self,
        products: pa.Table,
        iterations: int,
        regularisation: float,
        panel: DataFrame | None,
    ) -> Sides:
        def run_step(
            step: Callable, rows: DataFrame, factors: Broadcast, schema: str
        ) -> DataFrame:
            return rows.mapInArrow(
                lambda batches: step(
                    ALSIteration(*factors.value, regularisation), batches
                ),
                schema,
            )

        keys = products["product_slug"].combine_chunks()
        matrix = vectors.to_matrix(products["features"])
        partition_id = F.expr(
            f"explode_outer(if(key = {GRAM_KEY}, sequence(0, {self._parts - 1}), array(key)))"
        )
        for _ in range(iterations):
            factors = self._spark.sparkContext.broadcast((keys, matrix))
            partials = run_step(
                ALSIteration.product_shares, self._lists, factors, f"key int, {_SHARE}"
            ).withColumn("part", partition_id)
            shuffled = partials.repartitionById(
                self._parts, "part"
            ).sortWithinPartitions("key")
            solved = with_shuffle_cleanup(
                run_step(
                    ALSIteration.products, shuffled, factors, f"key int, {_VECTOR}"
                )
            ).toArrow()
            matrix = vectors.to_matrix(solved.sort_by("key")["features"])
        rating_lists = self._lists if panel is None else panel
        users = run_step(
            ALSIteration.users,
            rating_lists,
            factors,
            f"key {dict(rating_lists.dtypes)['key']}, {_VECTOR}",
        )
        products = pa.table(
            {"product_slug": keys, "features": vectors.from_matrix(matrix)}
        )
        return users.withColumnRenamed("key", "user_id"), self._spark.createDataFrame(
            products
        )


def _solve_partitioned_users(
    ratings: DataFrame, products: DataFrame, regularisation: float
) -> DataFrame:
    """Solve for user vectors from ratings already joined to their product vectors and partitioned by user."""
    equations = NormalEquations(_gram_matrix(products), regularisation)
    return _reduce_sorted_partitions(
        ratings,
        "user_id",
        lambda batches: equations.solve(equations.shares(batches)),
        _VECTOR,
    )


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Co-locate all rows with the same key in one partition.

    After a join on the same key, Spark would skip a shuffle by the key itself, and may then replan that join in a
    way that no longer co-locates the key's rows. A shuffle by the key's hash is never skipped.
    """
    return rows.repartition(F.xxhash64(key))


def _reduce_sorted_partitions(
    rows: DataFrame, key: str, reducer: Callable[[Batches], Batches], value_schema: str
) -> DataFrame:
    """Sort each partition by ``key`` and apply ``reducer`` to its Arrow batches."""
    value_cols = (
        ["share"]
        if "share" in rows.columns
        else ["features", F.col("weight").cast("double")]
    )
    keyed = rows.select(F.col(key).alias("key"), *value_cols).sortWithinPartitions(
        "key"
    )
    return keyed.mapInArrow(
        reducer, f"key {dict(rows.dtypes)[key]}, {value_schema}"
    ).withColumnRenamed("key", key)


def _gram_matrix(rows: DataFrame) -> np.ndarray:
    """Sum each vector's outer product with itself. The result is rank by rank, regardless of the number of vectors."""

    def compute_partial_sums(batches: Batches) -> Batches:
        matrices = (
            vectors.to_matrix(batch["features"]) for batch in filter(len, batches)
        )
        total = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    sums = (
        rows.select("features")
        .mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    values = sums.toArrow().sort_by("cell")[1].to_numpy()
    return values.reshape(2 * [math.isqrt(len(values))])
