"""Lookup tables that map each product or user to a ranked list of recommendations, stored as a JSON string.

Internally, each list is represented by the ``entries`` column, an array of ``(product, score)`` structs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import entry_count, has_null_entry
from basketloom.functions.binding import with_pushdown_barrier
from basketloom.functions.json_text import parse_json_strict
from basketloom.operators.cart_scoring import recommend_for_products
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ranking import explode_with_rank

# Product lookups are written with the first pair of fields and user lookups with the second; either may contain both.
_STORED_LIST_SCHEMA = (
    "array<struct<consequent:string,rule_score:string,product:string,score:string>>"
)


def build_product_lookup(catalog: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """``(product_slug, recommendations)`` for each catalog product that is in some rule's antecedent."""
    recommendations = recommend_for_products(rules, k).join(
        catalog, "product_slug", "semi"
    )
    ranked = F.sort_array(
        F.collect_list(
            F.struct("rank", F.struct("consequent", "rule_score").alias("entry"))
        )
    )
    return recommendations.groupBy("product_slug").agg(
        F.to_json(ranked["entry"]).alias("recommendations")
    )


def build_user_lookup(user_entries: DataFrame) -> DataFrame:
    """Build ``(user_id, recommendations)`` by serialising each user's ``entries`` to JSON."""
    return user_entries.select("user_id", F.to_json("entries").alias("recommendations"))


def parse_lookup(lookup: DataFrame) -> DataFrame:
    """Replace ``recommendations`` with parsed ``entries``, which is empty unless the text is a JSON array of objects."""

    def parse_entry(raw_entry: Column) -> Column:
        scores = [
            raw_entry[field].try_cast("double") for field in ("rule_score", "score")
        ]
        return F.struct(
            F.coalesce(raw_entry["consequent"], raw_entry["product"], F.lit("")).alias(
                "product"
            ),
            F.coalesce(*scores, F.lit(0.0)).alias("score"),
        )

    parsed = lookup.withColumn(
        "stored",
        with_pushdown_barrier(
            parse_json_strict("recommendations", _STORED_LIST_SCHEMA)
        ),
    )
    entries = F.when(~has_null_entry("stored"), F.transform("stored", parse_entry))
    return parsed.withColumn("entries", F.coalesce(entries, F.array())).drop(
        "recommendations", "stored"
    )


def unpack_lookup(lookup: DataFrame, position_col: str = "pos") -> DataFrame:
    """Explode a lookup into one row per entry, with its 1-based position, ``product`` and ``score``."""
    return explode_with_rank(
        parse_lookup(lookup),
        "entries",
        *lookup.drop("recommendations").columns,
        rank=position_col
    )


def repair_lookup(lookup: DataFrame, key: str, catalog: DataFrame) -> DataFrame:
    """Filter each list to catalog products, deduplicate it and sort it by descending score, dropping empty lists.

    Ties keep their stored order. For a lookup keyed by ``product_slug``, self-recommendations and the lists of
    discontinued products are also removed.
    """
    catalog_slugs = Lookup(
        checkpoint(catalog.select(F.col("product_slug").alias("slug")).distinct()),
        "slug",
    )
    entries = unpack_lookup(lookup.select(key, "recommendations"))
    entry_schema = "struct<product:string,score:double>"
    if key == "product_slug":
        entries = catalog_slugs.join(
            entries.withColumn("slug", F.col(key)), "semi"
        ).filter("product != slug")
        entry_schema = "struct<consequent:string,rule_score:double>"
    sort_key = F.struct(
        -F.col("score"),
        "pos",
        F.struct("product", "score").cast(entry_schema).alias("entry"),
    )
    valid_entries = catalog_slugs.join(
        entries.withColumn("slug", F.col("product")), "semi"
    ).repartition(key)
    deduplicated = valid_entries.groupBy(key, "product").agg(
        F.min(sort_key).alias("place")
    )
    return deduplicated.groupBy(key).agg(
        F.to_json(F.sort_array(F.collect_list("place"))["entry"]).alias(
            "recommendations"
        )
    )


def merge_lookups(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, returning one list per key.

    ``origin`` is ``inserted``, ``updated`` or ``kept``, and ``is_changed`` flags rows that differ from ``existing``.
    """
    old, new = F.col("old"), F.col("new")
    before = existing.select(key, F.struct("recommendations").alias("old"))
    after = incoming.select(key, F.struct("recommendations").alias("new"))
    return before.join(after, key, "full").select(
        key,
        F.coalesce(new, old)["recommendations"].alias("recommendations"),
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("updated")
        .alias("origin"),
        (new.isNotNull() & ~new.eqNullSafe(old)).alias("is_changed"),
    )


def compare_lookups(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the per-key changes that result from replacing ``existing`` with ``incoming``."""
    old, new = F.col("old"), F.col("new")
    before = parse_lookup(existing).select(key, F.col("entries.product").alias("old"))
    after = parse_lookup(incoming).select(key, F.col("entries.product").alias("new"))
    return before.join(after, key, "full").select(
        key,
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("change"),
        entry_count(old).alias("old_size"),
        entry_count(new).alias("new_size"),
        entry_count(F.array_intersect(old, new)).alias("kept"),
        F.coalesce(F.get(old, 0) != F.get(new, 0), F.lit(True)).alias("top_changed"),
    )


def audit_lookup(
    lookup: DataFrame, key: str, expected: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row counting stale and missing keys, empty and unsorted lists, and entries not in the catalog.

    ``expected`` is any table whose ``key`` column holds the keys that should have a list.
    """
    parsed = checkpoint(parse_lookup(lookup))
    expected_keys = (
        expected.select(key, F.lit(True).alias("is_expected")).dropna().distinct()
    )
    is_stored = F.col("entries").isNotNull()
    scores = F.col("entries.score")
    metrics = parsed.join(expected_keys, key, "full").agg(
        F.count_if(is_stored).alias("list_count"),
        F.count_if(F.col("is_expected").isNull()).alias("stale_keys"),
        F.count_if(~is_stored).alias("missing_keys"),
        F.count_if(F.array_size("entries") == 0).alias("empty_lists"),
        F.count_if(scores != F.sort_array(scores, asc=False)).alias("unsorted_lists"),
        F.sum(entry_count("entries")).alias("entry_count"),
    )
    entries = parsed.select(F.explode("entries.product").alias("product_slug"))
    unknown_entries = Lookup(catalog.select("product_slug"), "product_slug").join(
        entries, "anti"
    )
    return metrics.fillna(0).withColumn(
        "unknown_entries", unknown_entries.agg(F.count("*")).scalar()
    )
