"""Clean raw orders into baskets: non-empty lists of distinct products, in the order they were picked."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN, distinct_products, has_product
from basketloom.operators.joins import Lookup


def drop_empty_baskets(orders: DataFrame) -> DataFrame:
    """Drop orders whose ``products`` is null, empty or all null."""
    return orders.filter(has_product("products"))


def dedupe_baskets(orders: DataFrame) -> DataFrame:
    """Keep the first occurrence of each product and drop null entries."""
    return orders.withColumn("products", distinct_products("products"))


def exclude_items(orders: DataFrame, items: Sequence[str]) -> DataFrame:
    """Remove items that should never be recommended, along with nulls, duplicates and any orders left empty.

    If ``items`` is empty, the orders are returned unchanged.
    """
    if not items:
        return orders
    return drop_empty_baskets(
        orders.withColumn("products", distinct_products("products", items))
    )


def map_to_slugs(
    orders: DataFrame, catalog: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Replace each display name with all its matching slugs in the catalog.

    Unknown and excluded names are dropped, as are orders left without a slug. Rows that match on all other columns
    are merged into one order, with each slug at its earliest position in any of them.
    """
    order_keys = [column for column in orders.columns if column != "products"]
    name_to_slug = catalog.filter(~F.col("product_name").isin(list(exclude))).select(
        "product_name", "product_slug"
    )
    line_items = orders.select(
        *order_keys, F.posexplode("products").alias("position", "product_name")
    )
    sorted_items = F.sort_array(F.collect_set(F.struct("position", "product_slug")))
    return (
        Lookup(name_to_slug, "product_name")
        .join(line_items)
        .groupBy(*order_keys)
        .agg(F.array_distinct(sorted_items["product_slug"]).alias("products"))
        .select(*orders.columns)
    )


def distinct_orders(baskets: DataFrame) -> DataFrame:
    """Deduplicate cleaned orders on all columns except the basket, recording each order's row count in ``copies``."""
    order_keys = baskets.drop(BASKET_COLUMN).columns
    return baskets.groupBy(*order_keys).agg(
        F.max(BASKET_COLUMN).alias(BASKET_COLUMN), F.count("*").alias("copies")
    )


def clean_orders(
    orders: DataFrame, exclude: Sequence[str] = (), catalog: DataFrame | None = None
) -> DataFrame:
    """Apply all cleaning steps and rename ``products`` to the basket column. Pass a catalog to map display names."""
    if catalog is not None:
        cleaned = map_to_slugs(orders, catalog, exclude)
    elif exclude:
        cleaned = exclude_items(orders, exclude)
    else:
        cleaned = dedupe_baskets(drop_empty_baskets(orders))
    return cleaned.withColumnRenamed("products", BASKET_COLUMN)
