"""Monitoring metrics for served recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.features import count_items
from basketloom.operators.requests import SOURCE_BY_MODE

HEALTH_KEY = ["hour_start", "source", "outcome"]


def catalog_coverage(
    catalog: DataFrame, baskets: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return purchase and recommendation counts for every catalog product."""
    impressions = responses.select(
        "source",
        F.posexplode_outer(F.array_distinct("products")).alias("at", "product_slug"),
    )
    served_counts = impressions.groupBy("product_slug").agg(
        *[
            F.count_if(F.col("source") == source).alias(f"{mode}_served")
            for mode, source in SOURCE_BY_MODE.items()
        ],
        F.count_if(F.col("at") == 0).alias("first_served"),
    )
    purchase_counts = count_items(baskets).select(
        F.col("product").alias("product_slug"), "basket_count"
    )
    products = catalog.select("product_slug").distinct()
    return (
        products.join(purchase_counts, "product_slug", "left")
        .join(served_counts, "product_slug", "left")
        .fillna(0)
    )


def recommendation_uptake(impressions: DataFrame) -> DataFrame:
    """Compute the share of ``serve_cart_changes`` impressions that the shopper added next, by source and rank."""
    counts = impressions.groupBy("source", "rank").agg(
        F.count("*").alias("shown"), F.count_if("is_taken").alias("taken")
    )
    return counts.withColumn("uptake", F.col("taken") / F.col("shown"))


def serving_health(responses: DataFrame, k: int = 5) -> DataFrame:
    """Count responses by ``requested_at`` hour, source and outcome (the error code, or empty, short or full)."""
    num_served = F.size("products")
    fill_status = (
        F.when(num_served == 0, "empty").when(num_served < k, "short").otherwise("full")
    )
    # Build the hour from its components, because date_trunc would convert through the session time zone.
    time_parts = [
        extract("requested_at") for extract in (F.year, F.month, F.day, F.hour)
    ]
    return responses.groupBy(
        F.make_timestamp_ntz(*time_parts, F.lit(0), F.lit(0)).alias("hour_start"),
        F.coalesce("source", F.lit("none")).alias("source"),
        F.coalesce("error", fill_status).alias("outcome"),
    ).agg(F.count("*").alias("request_count"))
