"""Data quality reports for a merchant's order table, including the rows that cleaning would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import (
    distinct_products,
    entry_count,
    has_null_entry,
    has_product,
)
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint


def count_quality_violations(orders: DataFrame) -> DataFrame:
    """Return ``(check_name, row_count)`` for ten checks. A row may fail several, and each duplicate is counted."""
    row_checks = {
        "rows": F.lit(True),
        "null_order_id": F.col("order_id").isNull(),
        "null_date": F.col("order_date").isNull(),
        "null_store": F.col("store_id").isNull(),
        "blank_user": F.coalesce("user_id", F.lit("")) == "",
        "empty_basket": entry_count("products") == 0,
        "null_product": has_null_entry("products"),
        "repeated_product": entry_count(F.array_compact("products"))
        > entry_count(distinct_products("products")),
    }
    row_copies = F.col("row_copies")
    order_attrs = F.struct("user_id", "order_date", "store_id")
    is_reused_id = F.col("order_id").isNotNull() & (
        F.min(order_attrs) != F.max(order_attrs)
    )
    order_aggs = {
        name: F.sum(F.when(condition, row_copies))
        for name, condition in row_checks.items()
    }
    order_aggs |= {
        "repeated_row": F.sum(row_copies - 1),
        "reused_order_id": F.when(is_reused_id, F.sum(row_copies)),
    }
    return (
        orders.groupBy(*orders.columns)
        .agg(F.count("*").alias("row_copies"))
        .groupBy("order_id")
        .agg(*[count.alias(name) for name, count in order_aggs.items()])
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in order_aggs])
        .unpivot([], list(order_aggs), "check_name", "row_count")
    )


def quarantine(
    orders: DataFrame, catalog: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return orders whose display names yield no slug, with their ``entry_count`` and first matching ``reason``."""
    orders_with_names = orders.withColumn(
        "names", distinct_products("products", exclude)
    )
    catalog_names = Lookup(catalog.select("product_name"), "product_name")
    # Checking only the first product name eliminates nearly every row before any shuffle.
    candidates = checkpoint(
        catalog_names.join(
            orders_with_names.withColumn("product_name", F.get("names", 0)), "anti"
        )
    )
    line_items = (
        candidates.select("names")
        .distinct()
        .withColumn("product_name", F.explode("names"))
    )
    matched_baskets = Lookup(
        catalog_names.join(line_items, "semi").select("names").distinct(), "names"
    )
    reason = (
        F.when(F.col("products").isNull(), "null_basket")
        .when(~has_product("products"), "empty_basket")
        .when(~has_product("names"), "all_excluded")
        .otherwise("all_unknown")
    )
    return matched_baskets.join(candidates, "anti").select(
        *orders.columns,
        entry_count("products").alias("entry_count"),
        reason.alias("reason")
    )


def unmapped_names(
    orders: DataFrame, catalog: DataFrame, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return display names missing from the catalog, with their row count, store count and last seen date."""
    product_name = F.explode(distinct_products("products", exclude)).alias(
        "product_name"
    )
    return (
        Lookup(catalog.select("product_name"), "product_name")
        .join(orders.select("store_id", "order_date", product_name), "anti")
        .groupBy("product_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("store_id").alias("store_count"),
            F.max("order_date").alias("last_seen"),
        )
    )
