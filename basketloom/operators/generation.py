"""Synthetic order tables of any size with realistic co-purchases, for shops without order history.

Products are sorted by category and assigned consecutive intervals with widths proportional to their popularity.
Weighted sampling without replacement draws a point from a range of these cumulative weights, skips the intervals of
products already in the basket, and joins the point to the product whose interval contains it. Every random number
is a hash of the seed and the order number, so the output is independent of partitioning and task retries.
"""

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import is_finite
from basketloom.functions.binding import bind_once, with_pushdown_barrier
from basketloom.functions.hashing import hash_randint, hash_uniform
from basketloom.operators.catalogs import numbered_id
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint, with_running_total

# The percentage of baskets containing 1, 2, ... 8 products.
BASKET_SIZE_WEIGHTS = (5, 20, 30, 25, 10, 5, 3, 2)
_DAYS = 366
# The average product interval is 2**24 units wide, which is also the bin (cell) size of the range join.
_CELL_BITS = 24
_ORDERS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class OrderVolume:
    """The number of orders, users and stores to generate for the year ending on ``end_date``."""

    orders: int = 500_000
    users: int = 10_000
    stores: int = 50
    end_date: date = date(2025, 12, 31)

    def __post_init__(self):
        if self.orders < 0 or min(self.users, self.stores) < 1:
            raise ValueError(
                "orders must not be negative, and there must be a user and a store"
            )


def generate_orders(
    catalog: DataFrame, affinities: DataFrame, volume: OrderVolume, seed: int = 42
) -> DataFrame:
    """Generate orders with a uniformly sampled user, store and day, and a basket based on the full ``affinities`` matrix.

    The first product is sampled by ``popularity_weight``. For each further position, every category with products
    left becomes a candidate with probability equal to its affinity to the first product's category. One candidate is
    chosen, falling back to the whole catalog if there is none, and one of its remaining products is sampled by weight.
    """
    intervals = _build_weight_intervals(catalog)
    total_width = intervals.agg(F.sum("width")).first()[0]
    if not total_width:
        raise ValueError(
            "the catalog has no product with a slug, a category and a positive weight"
        )
    full_range = F.struct(
        F.lit(0).cast("long").alias("start"),
        F.lit(total_width).cast("long").alias("width"),
    )
    cell_lookup = _products_by_cell(intervals)

    spark = catalog.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(volume.orders / _ORDERS_PER_TASK),
    )
    size_draw = hash_randint(sum(BASKET_SIZE_WEIGHTS), "key", F.lit("size"))
    orders = spark.range(volume.orders, numPartitions=n_partitions).withColumn(
        "key", F.xxhash64(F.lit(seed), "id")
    )
    orders = orders.withColumns(
        {
            "size": sum(
                (
                    (size_draw >= bound).cast("int")
                    for bound in accumulate(BASKET_SIZE_WEIGHTS)
                ),
                F.lit(1),
            ),
            "picked": F.array().cast(
                "array<struct<start:bigint,width:bigint,slug:string,category:string>>"
            ),
        }
    )
    orders = _append_product(
        orders, cell_lookup, hash_randint(total_width, "key", F.lit("first"))
    )
    orders = _build_affinity_lookup(intervals, affinities).join(
        orders.withColumn("category_a", F.col("picked")[0]["category"]), "left"
    )
    next_point = F.when(
        F.size("picked") < F.col("size"), _sample_next_point(full_range)
    )
    for _ in range(len(BASKET_SIZE_WEIGHTS) - 1):
        orders = _append_product(orders, cell_lookup, next_point)

    return orders.select(
        numbered_id("order", F.col("id"), 9).alias("order_id"),
        numbered_id("user", hash_randint(volume.users, "key", F.lit("user")), 6).alias(
            "user_id"
        ),
        F.date_sub(
            F.lit(volume.end_date), hash_randint(_DAYS, "key", F.lit("day")).cast("int")
        ).alias("order_date"),
        numbered_id(
            "store", hash_randint(volume.stores, "key", F.lit("store")), 3
        ).alias("store_id"),
        F.col("picked.slug").alias("products"),
    )


def _build_weight_intervals(catalog: DataFrame) -> DataFrame:
    """Return ``(slug, category, width, start)``. Duplicate slugs sum their weights and use the lowest ID's category."""
    weight = F.col("popularity_weight")
    products = (
        catalog.dropna(subset=["product_slug", "category"])
        .filter(is_finite(weight) & (weight > 0))
        .groupBy(F.col("product_slug").alias("slug"))
        .agg(
            F.min_by("category", "product_id").alias("category"),
            F.sum(weight).alias("weight"),
        )
    )
    width = F.ceil(
        F.col("weight")
        / products.agg(F.avg("weight").cast("float")).scalar()
        * 2**_CELL_BITS
    )
    product_widths = checkpoint(
        products.select("slug", "category", width.alias("width"))
    )
    return checkpoint(
        with_running_total(product_widths, "start", "width", "category", "slug")
    )


def _products_by_cell(intervals: DataFrame) -> Lookup:
    first_cell, last_cell = (
        F.shiftright(F.expr(bound), _CELL_BITS)
        for bound in ("start", "start + width - 1")
    )
    product = F.struct("start", "width", "slug", "category").alias("product")
    return Lookup(
        intervals.select(
            F.explode(F.sequence(first_cell, last_cell)).alias("cell"), product
        ),
        "cell",
    )


def _build_affinity_lookup(intervals: DataFrame, affinities: DataFrame) -> Lookup:
    """Map the first product's category to each category's weight interval and probability of becoming a candidate."""
    interval = F.struct(
        F.min("start").alias("start"), F.sum("width").alias("width")
    ).alias("stretch")
    categories = intervals.groupBy(F.col("category").alias("category_b")).agg(interval)
    entries = F.sort_array(F.collect_list(F.struct("stretch", "affinity"))).alias(
        "pulls"
    )
    return Lookup(
        checkpoint(
            affinities.join(categories, "category_b").groupBy("category_a").agg(entries)
        ),
        "category_a",
    )


def _append_product(orders: DataFrame, cell_lookup: Lookup, point: Column) -> DataFrame:
    """Append the product whose interval contains ``point`` to ``picked``. A null point leaves the basket unchanged."""
    sampled = orders.withColumn("point", with_pushdown_barrier(point))
    picked = F.when(F.col("point").isNull(), F.col("picked")).otherwise(
        F.concat("picked", F.array("product"))
    )
    return (
        cell_lookup.join(
            sampled.withColumn("cell", F.shiftright("point", _CELL_BITS)), "left"
        )
        .filter(
            "point IS NULL OR point - product.start BETWEEN 0 AND product.width - 1"
        )
        .withColumn("picked", picked)
        .select(*orders.columns)
    )


def _sample_next_point(full_range: Column) -> Column:
    """Sample a point in the interval of a product not yet in the basket, or return null if none remain."""
    draw_seed = F.xxhash64("key", F.size("picked"))

    def remaining_width(interval: Column) -> Column:
        def subtract_picked(acc: Column, product: Column) -> Column:
            is_inside = (product["start"] - interval["start"]).between(
                0, interval["width"] - 1
            )
            return F.when(is_inside, acc - product["width"]).otherwise(acc)

        return F.aggregate("picked", interval["width"], subtract_picked)

    def is_candidate(entry: Column) -> Column:
        return (
            hash_uniform(draw_seed, entry["stretch"]["start"]) < entry["affinity"]
        ) & (remaining_width(entry["stretch"]) > 0)

    def choose_interval(candidates: Column) -> Column:
        chosen = candidates[
            hash_randint(F.size(candidates), draw_seed, F.lit("category"))
        ]["stretch"]
        return F.when(F.size(candidates) > 0, chosen).otherwise(full_range)

    def sample_point(interval: Column) -> Column:
        def skip_picked(point: Column, product: Column) -> Column:
            should_skip = product["start"].between(interval["start"], point)
            return F.when(should_skip, point + product["width"]).otherwise(point)

        offset = F.try_mod(
            F.shiftrightunsigned(F.xxhash64(draw_seed, F.lit("product")), 1),
            remaining_width(interval),
        )
        return F.aggregate(
            F.sort_array("picked"), interval["start"] + offset, skip_picked
        )

    return bind_once(
        bind_once(F.filter("pulls", is_candidate), choose_interval), sample_point
    )
