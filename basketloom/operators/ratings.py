"""Implicit ratings derived from purchase history, for training matrix factorization models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.baskets import explode_basket
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint, with_row_number


@dataclass(frozen=True)
class IdMaps:
    """Users as ``(user_id, user_id_int)`` and products as ``(product_slug, item_id)``, numbered from 1."""

    users: DataFrame
    items: DataFrame


@dataclass(frozen=True)
class EncodedRatings:
    """A rating matrix keyed by integer IDs, with the mappings needed to decode them."""

    ratings: DataFrame
    ids: IdMaps


def count_purchases(baskets: DataFrame) -> DataFrame:
    """``(user_id, product_slug, item_order_count)``, with all guests together as the null user."""
    line_items = baskets.select("user_id", explode_basket().alias("product_slug"))
    return line_items.groupBy("user_id", "product_slug").agg(
        F.count("*").alias("item_order_count")
    )


def count_user_items(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each product, per known user."""
    return count_purchases(baskets.filter(F.col("user_id").isNotNull()))


def compute_implicit_ratings(baskets: DataFrame) -> DataFrame:
    """Return ``count_user_items`` with ``proportion_of_orders``, each count divided by the user's total count."""
    return _with_proportions(count_user_items(baskets)).drop("total_orders")


def compute_rating_updates(ratings: DataFrame, baskets: DataFrame) -> DataFrame:
    """Recompute all ratings of the users in the new baskets. The stored ``ratings`` may include older versions."""
    new_counts = checkpoint(count_user_items(baskets))
    affected_users = Lookup(
        checkpoint(new_counts.select("user_id").distinct()), "user_id"
    )
    return _merge_counts(affected_users.join(ratings, "semi"), new_counts)


def merge_ratings(ratings: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the rows of ``compute_rating_updates`` plus the latest ratings of all other users."""
    return _merge_counts(ratings, count_user_items(baskets))


def get_latest_ratings(versions: DataFrame) -> DataFrame:
    """Return each rating's latest version. Counts only increase, and for a given count the share only decreases."""
    latest = F.max(
        F.struct("item_order_count", (-F.col("proportion_of_orders")).alias("negated"))
    )
    aggs = latest["item_order_count"].alias("item_order_count"), (
        -latest["negated"]
    ).alias("proportion_of_orders")
    return versions.groupBy("user_id", "product_slug").agg(*aggs)


def assign_dense_ids(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Assign consecutive 1-based IDs to the distinct non-null values of ``input_col``, in ascending order."""
    return with_row_number(
        df.select(input_col).dropna().distinct(), output_col, input_col
    )


def build_id_maps(baskets: DataFrame) -> IdMaps:
    """Assign integer IDs to the users and products in the baskets, including products bought only by guests."""
    products = baskets.select(explode_basket().alias("product_slug"))
    return IdMaps(
        assign_dense_ids(baskets, "user_id", "user_id_int"),
        assign_dense_ids(products, "product_slug", "item_id"),
    )


def encode_ratings(baskets: DataFrame) -> EncodedRatings:
    """Return ``compute_implicit_ratings`` keyed by the IDs of ``build_id_maps``, scanning the baskets once.

    The count is renamed to ``historical_ordered_amount``, and ``total_orders`` is the sum of a user's counts.
    """
    counts = checkpoint(count_purchases(baskets))
    id_maps = IdMaps(
        assign_dense_ids(counts, "user_id", "user_id_int"),
        assign_dense_ids(counts, "product_slug", "item_id"),
    )
    # Encode products first to keep their slugs out of the shuffle by user.
    encoded_counts = Lookup(id_maps.items, "product_slug").join(
        counts.dropna(subset="user_id"), "left"
    )
    ratings = (
        _with_proportions(encoded_counts)
        .dropna(subset="item_id")
        .join(id_maps.users, "user_id")
    )
    amount = F.col("item_order_count").alias("historical_ordered_amount")
    columns = ["user_id_int", "item_id", amount, "total_orders", "proportion_of_orders"]
    return EncodedRatings(ratings.select(*columns), id_maps)


def _merge_counts(ratings: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new counts to the latest stored counts and recompute the proportions, with a single shuffle by user."""
    stored_counts = ratings.select(
        "user_id", "product_slug", F.col("item_order_count").alias("stored_count")
    )
    combined = stored_counts.unionByName(
        new_counts, allowMissingColumns=True
    ).repartition("user_id")
    merged_count = F.zeroifnull(F.max("stored_count")) + F.zeroifnull(
        F.sum("item_order_count")
    )
    counts = combined.groupBy("user_id", "product_slug").agg(
        merged_count.alias("item_order_count")
    )
    return _with_proportions(counts).drop("total_orders")


def _with_proportions(counts: DataFrame) -> DataFrame:
    """Add per-user totals and proportions. A user's window has one row per product, regardless of order volume."""
    totals = counts.withColumn(
        "total_orders", F.sum("item_order_count").over(Window.partitionBy("user_id"))
    )
    return totals.withColumn(
        "proportion_of_orders", F.col("item_order_count") / F.col("total_orders")
    )
