"""Storefront display data: product listings, recommendation cards, cart subtotals and user pickers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import is_finite
from basketloom.functions.baskets import distinct_products
from basketloom.functions.binding import bind_once
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint, with_row_number
from basketloom.operators.ranking import explode_with_rank

# Categories shown first in the menu: an ordered list, or a category-to-priority mapping (ties are allowed).
FeaturedCategories = Sequence[str] | Mapping[str, int]

# Menu priority for non-featured categories.
_DEFAULT_PRIORITY = 99


def category_priority(featured: FeaturedCategories) -> Column:
    """Return the priority of the row's ``category``: its mapped value or 0-based list index, or 99 if not featured."""
    priorities = (
        featured.items()
        if isinstance(featured, Mapping)
        else zip(featured, range(len(featured)))
    )
    priority_exprs = [
        F.when(F.col("category") == name, priority) for name, priority in priorities
    ]
    return F.coalesce(*priority_exprs, F.lit(_DEFAULT_PRIORITY))


def display_order() -> list[Column]:
    """Return the sort expressions for a product listing."""
    return [F.asc_nulls_last("category"), F.asc("product_name"), F.asc("product_id")]


def list_products(catalog: DataFrame) -> DataFrame:
    """Return the catalog without popularity weights, with ``list_pos`` as the row number in display order."""
    return with_row_number(
        catalog.drop("popularity_weight"), "list_pos", *display_order()
    )


def list_categories(catalog: DataFrame, featured: FeaturedCategories = ()) -> DataFrame:
    """Return the category menu as ``(category, priority, list_pos)``, with featured categories first."""
    categories = (
        catalog.select("category")
        .dropna()
        .distinct()
        .withColumn("priority", category_priority(featured))
    )
    return with_row_number(categories, "list_pos", "priority", "category")


def build_catalog_lookup(catalog: DataFrame, *columns: str) -> Lookup:
    """Build a lookup of the given catalog columns by slug. For duplicate slugs, keep the last row in display order."""
    sort_key = F.struct(
        F.col("category").isNull(), "category", "product_name", "product_id"
    )
    deduplicated = catalog.groupBy("product_slug").agg(
        *[F.max_by(column, sort_key).alias(column) for column in columns]
    )
    return Lookup(checkpoint(deduplicated), "product_slug")


def scale_to_match_percentages(scores: Column | str) -> Column:
    """Min-max scale one response's four-decimal scores to 60-95 percent; all map to 95 if their range is below 0.001.

    Uses exact decimal arithmetic. Scores of 1e26 or more overflow the decimal type and fall back to doubles.
    """

    def to_fixed_point(score: Column) -> Column:
        return (score * 10000).try_cast("decimal(30,0)")

    def scale_scores(bounds: Column) -> Column:
        min_score, span = bounds["lowest"], bounds["span"]

        def to_percent(score: Column) -> Column:
            # 60 + 35 * (score - min_score) / span, rounded half up using integer arithmetic.
            exact_percent = 60 + F.call_function(
                "div",
                70 * (to_fixed_point(score) - to_fixed_point(min_score)) + span,
                2 * span,
            )
            # Halve the operands so that the difference of two very large scores cannot overflow.
            normalized = F.try_divide(
                score / 2 - min_score / 2, bounds["highest"] / 2 - min_score / 2
            )
            fallback_percent = F.coalesce(F.floor(60.5 + 35 * normalized), F.lit(95))
            return (
                F.when(span.isNull(), fallback_percent)
                .when(span >= 10, exact_percent)
                .otherwise(95)
                .cast("int")
            )

        return F.transform(scores, to_percent)

    min_score = F.array_min(scores)
    max_score = F.array_max(scores)
    span = (to_fixed_point(max_score) - to_fixed_point(min_score)).alias("span")
    return bind_once(
        F.struct(min_score.alias("lowest"), max_score.alias("highest"), span),
        scale_scores,
    )


def enrich_recommendations(recommendations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``price`` for each ``product``. Unknown products default to their slug and price 0."""
    catalog_lookup = build_catalog_lookup(catalog, "product_name", "base_price")
    return catalog_lookup.join(
        recommendations.withColumn("product_slug", F.col("product")), "left"
    ).select(
        *recommendations.columns,
        F.coalesce("product_name", "product").alias("product_name"),
        F.coalesce("base_price", F.lit(0.0)).alias("price"),
    )


def build_recommendation_cards(responses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one display card per recommended product, with its name, price and match percentage."""
    fields = {
        "product": F.col("products"),
        "score": F.col("scores"),
        "match_percent": scale_to_match_percentages("scores"),
    }
    zipped = responses.withColumns(fields).withColumn("cards", F.arrays_zip(*fields))
    cards = enrich_recommendations(
        explode_with_rank(zipped, "cards", "request_id"), catalog
    )
    return cards.select(
        "request_id",
        "rank",
        "product",
        "product_name",
        "price",
        "score",
        "match_percent",
    )


def compute_cart_subtotals(carts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``cart`` with its ``item_count`` and ``subtotal``.

    Missing or non-finite prices count as 0. The subtotal is null if it overflows 16 integer digits.
    """
    group_keys = carts.drop("cart").columns
    line_items = carts.select(
        *group_keys, F.explode_outer(distinct_products("cart")).alias("product_slug")
    )
    price = (
        F.when(is_finite(F.col("base_price")), F.col("base_price"))
        .otherwise(0)
        .try_cast("decimal(38,20)")
    )
    subtotal = F.when(
        F.count(price) == F.count("*"), F.try_sum(price).try_cast("decimal(18,2)")
    )
    return (
        build_catalog_lookup(catalog, "base_price")
        .join(line_items, "left")
        .groupBy(*group_keys)
        .agg(
            F.count("product_slug").cast("int").alias("item_count"),
            subtotal.alias("subtotal"),
        )
    )


def lookup_profiles(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profile of each distinct ``user_id`` in ``users``. Profile columns are null for unknown users."""
    return users.select("user_id").dropna().distinct().join(profiles, "user_id", "left")


def get_first_user_ids(user_lookup: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` smallest user ids that have a stored recommendation list."""
    return user_lookup.select("user_id").orderBy("user_id").limit(limit)


def list_users(
    user_lookup: DataFrame, profiles: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the users from ``get_first_user_ids`` with their store and order count, for the sign-in picker."""
    return lookup_profiles(get_first_user_ids(user_lookup, limit), profiles).drop(
        "store_visits"
    )
