"""Item-to-item similarity and per-product audience targeting based on the factor model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import vectors
from basketloom.functions.binding import with_pushdown_barrier
from basketloom.functions.hashing import hash_randint
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ranking import top_k_per_group
from basketloom.operators.ratings import assign_dense_ids, count_user_items
from basketloom.operators.vector_search import find_top_products

_TIE_DECIMALS = 9
_USERS_PER_TILE = 100_000
_PRODUCTS_PER_TILE = 5_000


def similar_products(products: DataFrame, k: int = 5) -> DataFrame:
    """``(product_slug, entries)``: the ``k`` other products with the highest cosine. Zero vectors take no part.

    Cosines that agree to nine decimals tie, so the length of a vector never decides a rank.
    """
    norm = F.sqrt(
        F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    nonzero = products.withColumn("length", with_pushdown_barrier(norm)).filter(
        "length > 0"
    )
    unit_vector = F.transform("features", lambda x: x / F.col("length")).alias(
        "features"
    )
    normalised = checkpoint(nonzero.select("product_slug", unit_vector))
    nearest = find_top_products(
        normalised.withColumnRenamed("product_slug", "user_id"),
        normalised,
        k + 1,
        _TIE_DECIMALS,
    )
    other_products = F.filter(
        "entries", lambda entry: entry["product"] != F.col("user_id")
    )
    return nearest.select(
        F.col("user_id").alias("product_slug"),
        F.slice(other_products, 1, k).alias("entries"),
    )


def product_audiences(
    users: DataFrame, products: DataFrame, baskets: DataFrame, k: int = 100
) -> DataFrame:
    """``(product_slug, rank, user_id, score)``: the ``k`` best-scoring users who have never bought each product.

    Users and products meet in tiles of bounded size, and each tile passes on only its own best. Ties go to the
    smaller user. Purchases would be most of a tile, so they travel as product numbers rather than as slugs.
    """

    def score_tile(user_block: pa.Table, product_block: pa.Table) -> pa.Table:
        if not user_block.num_rows or not product_block.num_rows:
            return pa.table({})
        user_block, slugs = (
            user_block.sort_by("user_id"),
            product_block["product_slug"].combine_chunks(),
        )
        purchased_ids = user_block["bought"].combine_chunks()
        product_indices = pc.index_in(
            purchased_ids.flatten(), product_block["item_id"].combine_chunks()
        )
        excluded_indices = pc.add(
            pc.multiply(product_indices, len(user_block)),
            pc.list_parent_indices(purchased_ids),
        )
        matrices = (
            vectors.to_matrix(block["features"])
            for block in (product_block, user_block)
        )
        tile_candidates = vectors.top_k_dot_products(
            *matrices, k, barred=np.sort(excluded_indices.drop_null().to_numpy())
        )
        rows, columns, scores = vectors.top_k_per_user(tile_candidates, k)
        return pa.table(
            {
                "product_slug": slugs.take(rows),
                "user_id": user_block["user_id"].take(columns),
                "score": scores,
            }
        )

    products = checkpoint(products.select("product_slug", "features"))
    item_id_lookup = Lookup(
        assign_dense_ids(products, "product_slug", "item_id"), "product_slug"
    )
    n_user_blocks = users.count() // _USERS_PER_TILE + 1
    n_product_blocks = products.count() // _PRODUCTS_PER_TILE + 1
    purchases = item_id_lookup.join(count_user_items(baskets))
    histories = purchases.groupBy("user_id").agg(
        F.collect_list("item_id").alias("bought")
    )
    user_tiles = (
        users.select("user_id", "features")
        .join(histories, "user_id", "left")
        .withColumns(
            {
                "band": hash_randint(n_user_blocks, "user_id"),
                "block": F.expr(f"explode(sequence(0L, {n_product_blocks - 1}))"),
            }
        )
    )
    product_tiles = item_id_lookup.join(products, "left").withColumns(
        {
            "band": F.expr(f"explode(sequence(0L, {n_user_blocks - 1}))"),
            "block": hash_randint(n_product_blocks, "product_slug"),
        }
    )
    tiles = user_tiles.groupBy("band", "block").cogroup(
        product_tiles.groupBy("band", "block")
    )
    candidates = tiles.applyInArrow(
        score_tile, "product_slug string, user_id string, score double"
    )
    ranked = top_k_per_group(
        candidates, ["product_slug"], k, F.desc("score"), "user_id"
    )
    return ranked.select("product_slug", "rank", "user_id", "score")
