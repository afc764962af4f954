"""Build, list and search catalogs, and set up a new shop."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.jobs.generate import generate_shop
from basketloom.jobs.settings import Settings, Workspace
from basketloom.operators import catalogs, search, storefront
from basketloom.plans.shop import FEATURED_CATEGORIES, ShopDataset
from basketloom.sources.folders import make_scratch_path
from basketloom.sources.readers import get_table_path


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a music shop from its template and return its year of synthetic orders."""
    templates_path = get_table_path(data_dir, "shop_templates")
    workspace = Workspace(
        spark,
        Settings(
            make_scratch_path(spark, "generate"),
            templates=templates_path,
            vertical="music",
        ),
    )
    generate_shop(workspace)
    return workspace.orders()


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog for each template, with stable product ids."""
    return catalogs.build_catalog(ShopDataset(spark, data_dir).table("shop_templates"))


def affinity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each template's category affinities into a dense matrix."""
    return catalogs.affinity_matrix(
        ShopDataset(spark, data_dir).table("shop_templates")
    )


def observed_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each category co-occurs with a basket's first category in actual orders."""
    shop = ShopDataset(spark, data_dir)
    return catalogs.observed_category_affinity(
        shop.baskets.select("order_id", BASKET_COLUMN), shop.catalog
    )


def list_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product listing in display order."""
    return storefront.list_products(ShopDataset(spark, data_dir).catalog)


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category menu, with featured categories first."""
    return storefront.list_categories(
        ShopDataset(spark, data_dir).catalog, FEATURED_CATEGORIES
    )


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matching products for each logged search, in display order."""
    shop = ShopDataset(spark, data_dir)
    return search.search_products(
        shop.table("product_searches"), shop.catalog, FEATURED_CATEGORIES
    )
