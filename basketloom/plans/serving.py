"""Serve recommendation requests, track cart state and monitor the live lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.jobs.intake import validate_request_bodies
from basketloom.operators import carts, lookups, monitoring, serving, storefront
from basketloom.operators.features import user_profiles
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.reports import stack
from basketloom.plans.shop import ShopDataset


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON bodies into tables of typed requests and rejected requests, and return their union."""
    shop = ShopDataset(spark, data_dir)
    accepted, rejected = validate_request_bodies(
        shop.table("request_bodies"), shop.new_store("parse")
    )
    all_requests = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_requests.select("call_id", "error", "mode", "user_id", "cart")


def unpack_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the live product and user lookups into rows, accepting either set of JSON field names."""
    shop = ShopDataset(spark, data_dir)
    live_lookups = {
        "product": shop.table("live_product_lists").withColumnRenamed(
            "product_slug", "lookup_key"
        ),
        "user": shop.table("live_user_lists").withColumnRenamed(
            "user_id", "lookup_key"
        ),
    }
    return lookups.unpack_lookup(stack("kind", live_lookups))


def serve_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve signed-in requests from the user lookup, excluding products already in the cart."""
    shop = ShopDataset(spark, data_dir)
    return serving.serve_known(
        shop.requests, serving.UserLists(shop.table("live_user_lists"))
    )


def serve_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve anonymous requests by summing recommendation scores across the products in the cart."""
    shop = ShopDataset(spark, data_dir)
    return serving.serve_anonymous(
        shop.requests, serving.ProductLists(shop.table("live_product_lists"))
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, route it to a lookup by mode and return its top five recommendations or an error."""
    shop = ShopDataset(spark, data_dir)
    return serving.serve_requests(shop.requests, shop.served_lists)


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card with name, price and match percentage for each recommended product."""
    return storefront.build_recommendation_cards(
        serve_requests(spark, data_dir), ShopDataset(spark, data_dir).catalog
    )


def cart_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subtotal of each request's cart."""
    shop = ShopDataset(spark, data_dir)
    return storefront.compute_cart_subtotals(shop.carts, shop.catalog)


def current_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the latest state of each cart from the event log."""
    shop = ShopDataset(spark, data_dir)
    return carts.current_carts(shop.table("cart_events"), shop.catalog)


def serve_cart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and recompute recommendations after each cart change."""
    return _build_impressions(ShopDataset(spark, data_dir)).drop("is_taken")


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate by source and rank: how often the next cart change adds the recommended product."""
    return monitoring.recommendation_uptake(
        _build_impressions(ShopDataset(spark, data_dir))
    )


def list_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 20 users in the user lookup for the sign-in picker, computing profiles only for those users."""
    shop = ShopDataset(spark, data_dir)
    users = checkpoint(storefront.get_first_user_ids(shop.table("live_user_lists")))
    return storefront.list_users(
        users,
        user_profiles(Lookup(users, "user_id").join(shop.table("raw_orders"), "semi")),
    )


def lookup_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of each requesting user, with null fields for unknown users."""
    shop = ShopDataset(spark, data_dir)
    return storefront.lookup_profiles(
        shop.requests, user_profiles(shop.table("raw_orders"))
    )


def audit_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the live product and user lookups against the current catalog and the users with orders."""
    shop = ShopDataset(spark, data_dir)
    catalog = shop.catalog
    orders = shop.table("raw_orders")
    audits = {
        "product": lookups.audit_lookup(
            shop.table("live_product_lists"), "product_slug", catalog, catalog
        ),
        "user": lookups.audit_lookup(
            shop.table("live_user_lists"), "user_id", orders, catalog
        ),
    }
    return stack("kind", audits)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase and recommendation counts to find overexposed and never-recommended products."""
    shop = ShopDataset(spark, data_dir)
    return monitoring.catalog_coverage(
        shop.catalog, shop.baskets, serve_requests(spark, data_dir)
    )


def _build_impressions(shop: ShopDataset) -> DataFrame:
    return serving.serve_cart_changes(
        carts.cart_states(shop.table("cart_events"), shop.catalog), shop.served_lists
    )
