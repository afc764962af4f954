"""Purchase features: product support, user profiles and rating matrix statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN, explode_basket
from basketloom.operators.joins import with_total
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ranking import top_n_overall

# 2**14 buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def count_items(baskets: DataFrame, *by: str) -> DataFrame:
    """Count the baskets that contain (``basket_count``) and start with (``first_count``) each ``product``, per group.

    Every basket has exactly one first product, so summing ``first_count`` gives the basket total without another scan.
    """
    line_items = baskets.select(
        *by, F.posexplode_outer(BASKET_COLUMN).alias("position", "product")
    )
    return line_items.groupBy(*by, "product").agg(
        F.count("*").alias("basket_count"),
        F.count_if(F.col("position") == 0).alias("first_count"),
    )


def item_support(baskets: DataFrame) -> DataFrame:
    """Return ``(product, basket_count, support)``: the number and fraction of baskets containing each product."""
    counts = with_total(checkpoint(count_items(baskets)), "first_count", "n_baskets")
    return counts.select(
        "product",
        "basket_count",
        (F.col("basket_count") / F.col("n_baskets")).alias("support"),
    )


def top_items(baskets: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` products ranked by support."""
    return top_n_overall(item_support(baskets), n, F.desc("basket_count"), "product")


def interaction_stats(baskets: DataFrame) -> DataFrame:
    """Return one row with exact counts of users, products and user-product pairs, and the rating matrix density."""
    pairs = baskets.select("user_id", explode_basket().alias("product")).distinct()
    counts = pairs.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product").alias("n_items"),
        F.count("user_id").alias("n_pairs"),
    )
    return counts.withColumn(
        "density", F.try_divide("n_pairs", F.col("n_users") * F.col("n_items"))
    )


def approx_interaction_stats(baskets: DataFrame) -> DataFrame:
    """Estimate the ``interaction_stats`` counts per store and overall. Only HyperLogLog sketches are shuffled."""
    line_items = baskets.select(
        "store_id",
        "user_id",
        F.posexplode_outer(BASKET_COLUMN).alias("position", "product"),
    )
    is_first = F.col("position") == 0
    has_user = F.col("user_id").isNotNull()
    # Hash the values, because HLL sketches ignore empty strings.
    sketch_inputs = {
        "n_users": F.when(has_user & is_first, F.xxhash64("user_id")),
        "n_items": F.xxhash64("product"),
        "n_pairs": F.when(has_user, F.xxhash64("user_id", "product")),
    }
    per_store = line_items.groupBy("store_id").agg(
        F.count_if(is_first).alias("n_baskets"),
        *[
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    per_store = checkpoint(per_store)
    overall = per_store.agg(
        F.lit("all").alias("scope"),
        F.lit("").alias("store_id"),
        F.coalesce(F.sum("n_baskets"), F.lit(0)).alias("n_baskets"),
        *[F.hll_union_agg(name, True).alias(name) for name in sketch_inputs],
    )
    sketches = overall.unionByName(
        per_store.filter(F.col("store_id").isNotNull()).withColumn(
            "scope", F.lit("store")
        )
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def primary_store_aggregates(store_col: str, visits_col: str) -> list[Column]:
    """Return the ``primary_store`` and ``store_visits`` aggregates. Ties are broken by lowest store ID, nulls last."""
    best = F.min(
        F.struct(
            (-F.col(visits_col)).alias("negated"),
            F.col(store_col).isNull().alias("is_null"),
            store_col,
        )
    )
    return [
        best[store_col].alias("primary_store"),
        (-best["negated"]).alias("store_visits"),
    ]


def user_profiles(orders: DataFrame) -> DataFrame:
    """Return each user's most visited store and order count. Pass raw orders, since empty baskets count as visits."""
    visits = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "store_id")
        .count()
    )
    return visits.groupBy("user_id").agg(
        *primary_store_aggregates("store_id", "count"),
        F.sum("count").alias("total_orders"),
    )


def primary_store(orders: DataFrame) -> DataFrame:
    """Return each user's most visited store as ``(user_id, primary_store, store_visits)``."""
    return user_profiles(orders).drop("total_orders")
