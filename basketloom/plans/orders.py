"""Validate, clean and prepare orders."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs import prepare
from basketloom.operators import cleaning, quality
from basketloom.plans.shop import CHECKOUT_EXTRAS, ShopDataset
from basketloom.sources.readers import read_orders, get_table_path


def prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on orders that already use product slugs, and return the cleaned table."""
    workspace = ShopDataset(spark, data_dir).new_workspace("prepare")
    prepare.prepare_orders(workspace)
    return workspace.tables.read("cleaned_orders")


def prepare_till_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job on till orders: drop checkout extras, map names to slugs and merge split orders."""
    workspace = ShopDataset(spark, data_dir).new_workspace(
        "prepare-till", "till_orders"
    )
    prepare.prepare_orders(workspace)
    return workspace.tables.read("cleaned_orders")


def drop_empty_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop orders with no products, leaving the remaining baskets unchanged."""
    return cleaning.drop_empty_baskets(ShopDataset(spark, data_dir).table("raw_orders"))


def dedupe_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the products within each basket, keeping empty orders."""
    return cleaning.dedupe_baskets(ShopDataset(spark, data_dir).table("raw_orders"))


def map_to_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product names in till orders to catalog slugs, without applying an exclusion list."""
    shop = ShopDataset(spark, data_dir)
    return cleaning.map_to_slugs(shop.table("till_orders"), shop.catalog)


def exclude_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove checkout extras from till orders, for merchants without a catalog."""
    return cleaning.exclude_items(
        ShopDataset(spark, data_dir).table("till_orders"), CHECKOUT_EXTRAS
    )


def validate_order_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the till export's schema and count data quality violations before training."""
    return quality.count_quality_violations(
        read_orders(spark, get_table_path(data_dir, "till_orders"))
    )


def quarantine_till_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full till rows that cleaning would drop, and return them with a reason but no basket."""
    shop = ShopDataset(spark, data_dir)
    rejected = quality.quarantine(
        shop.table("till_orders"), shop.catalog, CHECKOUT_EXTRAS
    )
    return (
        shop.new_store("quarantine")
        .replace("quarantined_orders", rejected)
        .drop("products")
    )


def unmapped_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report display names missing from the catalog so that the merchant can correct it."""
    shop = ShopDataset(spark, data_dir)
    return quality.unmapped_names(
        shop.table("till_orders"), shop.catalog, CHECKOUT_EXTRAS
    )
