"""Batch substring search of the catalog for a log of search queries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint, range_partition
from basketloom.operators.storefront import (
    FeaturedCategories,
    category_priority,
    display_order,
)

_MAX_NGRAM_LENGTH = 3


def search_products(
    searches: DataFrame, catalog: DataFrame, featured: FeaturedCategories = ()
) -> DataFrame:
    """Return products in each search's ``category`` whose name contains the ``search_text``, ignoring case.

    Names are indexed by n-grams of up to three characters. Each distinct query is evaluated once, by matching its
    full text against the products that contain its rarest n-gram. ``list_pos`` ranks a query's matches in display
    order, featured categories first. Ranking is done per range partition of the catalog, so that a query which
    matches everything is not sorted in a single task.
    """
    queries = searches.select(
        "search_id",
        F.lower(F.coalesce("search_text", F.lit(""))).alias("text"),
        F.coalesce("category", F.lit("")).alias("scope"),
    )
    normalized_name = F.lower("product_name").alias("name")
    products = catalog.select(
        "product_id", "product_name", "product_slug", "category", normalized_name
    )
    products = range_partition(products, category_priority(featured), *display_order())
    ngram_index = checkpoint(_build_ngram_index(products))
    ngram_counts = Lookup(
        checkpoint(ngram_index.groupBy("scope", "gram").count()), "scope", "gram"
    )

    ngrams = _extract_ngrams(
        "text", F.least(F.length("text"), F.lit(_MAX_NGRAM_LENGTH))
    )
    probes = (
        queries.select("text", "scope")
        .distinct()
        .withColumn("gram", F.explode_outer(ngrams))
    )
    # An n-gram missing from the index sorts first (null count), so the query ends without any string comparison.
    rarest_ngram = F.min(F.struct("count", "gram"))["gram"].alias("gram")
    probes = (
        ngram_counts.join(probes, "left").groupBy("text", "scope").agg(rarest_ngram)
    )

    matches = Lookup(products, "product_id").join(
        Lookup(ngram_index, "scope", "gram").join(probes)
    )
    matches = matches.filter(F.col("name").contains(F.col("text")))
    results = Lookup(checkpoint(_rank_matches(matches)), "text", "scope").join(queries)
    return results.select("search_id", "product_id", "product_slug", "list_pos")


def _rank_matches(matches: DataFrame) -> DataFrame:
    """Rank each query's matches within a partition, offset by its match count in the preceding partitions."""
    keys = ["text", "scope", "slice"]
    local_rank = (
        F.row_number()
        .over(Window.partitionBy(keys).orderBy("slice_row"))
        .alias("in_slice")
    )
    matches = checkpoint(
        matches.repartition(*keys).select(
            *keys, "product_id", "product_slug", local_rank
        )
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("text", "scope").orderBy("slice")
    ) - F.col("count")
    offsets = (
        matches.groupBy(keys).count().select(*keys, preceding_count.alias("earlier"))
    )
    list_pos = (F.col("earlier") + F.col("in_slice")).cast("int").alias("list_pos")
    return matches.join(offsets, keys).select(
        "text", "scope", "product_id", "product_slug", list_pos
    )


def _build_ngram_index(products: DataFrame) -> DataFrame:
    """Index products by name n-gram, under both their own category and the empty scope (all categories)."""
    ngrams = [
        _extract_ngrams("name", F.lit(length))
        for length in range(1, _MAX_NGRAM_LENGTH + 1)
    ]
    scopes = F.array_distinct(F.array(F.lit(""), F.coalesce("category", F.lit(""))))
    return (
        products.repartition("product_id")
        .select("product_id", scopes.alias("scopes"), "name")
        .withColumn("gram", F.explode_outer(F.concat(F.array(F.lit("")), *ngrams)))
        .select(F.explode_outer("scopes").alias("scope"), "gram", "product_id")
    )


def _extract_ngrams(text: str, length: Column) -> Column:
    starts = F.when(
        F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1)
    )
    return F.array_distinct(
        F.transform(
            F.coalesce(starts, F.array()), lambda pos: F.col(text).substr(pos, length)
        )
    )
