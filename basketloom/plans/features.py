"""Product support, ratings, ID mappings and user profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.jobs import refresh
from basketloom.operators import features, ratings
from basketloom.operators.reports import stack
from basketloom.plans.shop import ShopDataset


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's basket count and support (its fraction of all baskets)."""
    return features.item_support(ShopDataset(spark, data_dir).baskets)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 products with the most support."""
    return features.top_items(ShopDataset(spark, data_dir).baskets)


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per user and product."""
    return ratings.count_user_items(ShopDataset(spark, data_dir).baskets)


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count per user and product, and its share of the user's total purchases."""
    return ratings.compute_implicit_ratings(ShopDataset(spark, data_dir).baskets)


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive integer IDs to users and to products, each starting at 1."""
    id_maps = ratings.build_id_maps(ShopDataset(spark, data_dir).baskets)
    return stack(
        "kind",
        {
            "user": id_maps.users.toDF("entity", "dense_id"),
            "item": id_maps.items.toDF("entity", "dense_id"),
        },
    )


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the rating matrix with integer IDs, and save the user and item mappings needed to decode it."""
    shop = ShopDataset(spark, data_dir)
    encoded = ratings.encode_ratings(shop.baskets)
    store = shop.new_store("encode")
    store.replace("user_map", encoded.ids.users)
    store.replace("item_map", encoded.ids.items)
    return encoded.ratings


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact dimensions and density of the user-item matrix."""
    return features.interaction_stats(ShopDataset(spark, data_dir).baskets)


def approx_interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the user-item matrix per store and across all stores."""
    return features.approx_interaction_stats(ShopDataset(spark, data_dir).baskets)


def primary_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most visited store."""
    return features.primary_store(ShopDataset(spark, data_dir).table("raw_orders"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most visited store and order count."""
    return features.user_profiles(ShopDataset(spark, data_dir).table("raw_orders"))


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings table in three incremental batches: through October 2025, November, and all other orders."""
    shop = ShopDataset(spark, data_dir)
    store = shop.new_store("merge")
    order_date = F.col("order_date")
    batch_id_col = (
        F.when(order_date < "2025-11-01", "history")
        .when(order_date < "2025-12-01", "november")
        .otherwise("rest")
    )
    for batch_id in ("history", "november", "rest"):
        merged = refresh.merge_ratings(
            store, shop.baskets.filter(batch_id_col == batch_id), batch_id
        )
    return merged
