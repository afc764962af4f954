"""Maximum inner product search: find the top-k products for each user vector.

Users are ``(user_id, features)`` and products are ``(product_slug, features)``; the result is ``(user_id, entries)``.
Scores are computed as matrices inside tasks, and only each user's top candidates are materialized as rows.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions import vectors
from basketloom.functions.hashing import hash_randint
from basketloom.operators.joins import fits_broadcast
from basketloom.operators.partitions import checkpoint

_TILE_SIDE = 20_000


class _IvfIndex(NamedTuple):
    """Inverted file index: products map to their nearest centroid's cell; users search their top ``probes`` cells."""

    centres: np.ndarray
    probes: int


def find_top_products(
    users: DataFrame, products: DataFrame, k: int = 5, tie_decimals: int | None = None
) -> DataFrame:
    """Return the exact top ``k`` products for each user, scored in double precision.

    Ties are broken by ascending product slug. If ``tie_decimals`` is set, scores are compared at that many decimals.
    """
    return _search(users, products, k, None, tie_decimals)


def find_approx_top_products(
    users: DataFrame,
    products: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    recall_error: float = 0.01,
    n_cells: int | None = None,
    iterations: int = 4,
) -> DataFrame:
    """Return the approximate top ``k`` products per user with exact scores, using an IVF index to reduce comparisons.

    Products are clustered into ``n_cells`` cells (default: twice the square root of the product count) with
    ``iterations`` rounds of k-means. Each user probes only the cells with the highest-scoring centroids. The probe count
    needed to reach ``recall`` is estimated first, on a user sample sized for a standard error of ``recall_error``.
    """
    n_products = products.count()
    if not n_products:
        return find_top_products(users, products, k)
    centroids = _fit_centroids(
        products, n_cells or math.ceil(2 * math.sqrt(n_products)), iterations
    )
    sample_size = math.ceil(max(recall * (1 - recall), recall_error) / recall_error**2)
    user_sample = checkpoint(_sample_by_hash(users, "user_id", sample_size))
    # No cell is empty, so probing k cells is always enough to fill a top-k list.
    n_probes = max(
        k, _estimate_probe_count(user_sample, products, k, centroids, recall)
    )
    return _search(users, products, k, _IvfIndex(centroids, n_probes), None)


def _fit_centroids(products: DataFrame, n_cells: int, iterations: int) -> np.ndarray:
    """Fit up to ``n_cells`` k-means centroids, dropping empty cells. Only per-cell sums are collected to the driver."""

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1))
        for matrix in (
            vectors.to_matrix(batch["features"]) for batch in filter(len, batches)
        ):
            np.add.at(
                sums,
                vectors.nearest_centroid(matrix, centroids),
                np.column_stack([matrix, np.ones(len(matrix))]),
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    means = vectors.to_matrix(
        _sample_by_hash(products, "product_slug", n_cells).toArrow()["features"]
    )
    for _ in range(iterations + 1):
        centroids, sums = means, np.zeros((len(means), means.shape[1] + 1))
        partial_sums = products.select("features").mapInArrow(
            sum_by_cell, "place long, value double"
        )
        flat_indices, values = (
            column.to_numpy()
            for column in partial_sums.groupBy("place").sum("value").toArrow().columns
        )
        sums.flat[flat_indices] = values
        is_nonempty = sums[:, -1] > 0
        # Round to single precision to mask floating-point differences caused by the summation order across tasks.
        means = (
            (sums[is_nonempty, :-1] / sums[is_nonempty, -1:])
            .astype(np.float32)
            .astype(np.float64)
        )
    return centroids[is_nonempty]


def _sample_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    return rows.orderBy(F.xxhash64(key), key).limit(n)


def _estimate_probe_count(
    user_sample: DataFrame,
    products: DataFrame,
    k: int,
    centroids: np.ndarray,
    recall: float,
) -> int:
    exact_top_k = find_top_products(user_sample, products, k).select(
        "user_id", F.explode("entries.product").alias("product_slug")
    )
    pairs = exact_top_k.join(user_sample, "user_id").join(
        products.withColumnRenamed("features", "found"), "product_slug"
    )
    pairs = pairs.select("features", "found").toArrow()
    if not pairs.num_rows:
        return 1
    probe_order = vectors.top_centroids(
        vectors.to_matrix(pairs["features"]), centroids, len(centroids)
    )
    product_cells = vectors.nearest_centroid(
        vectors.to_matrix(pairs["found"]), centroids
    )
    return (
        int(
            np.quantile(
                np.argmax(probe_order == product_cells[:, None], axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )


def _search(
    users: DataFrame,
    products: DataFrame,
    k: int,
    cells: _IvfIndex | None,
    tie_decimals: int | None,
) -> DataFrame:
    """Run a broadcast search if the products fit, otherwise a tiled search. Exhaustive when ``cells`` is None."""
    users = users.select("user_id", "features")
    products = products.select("product_slug", "features")
    user_type = dict(users.dtypes)["user_id"]
    product_type = dict(products.dtypes)["product_slug"]
    schema = f"user_id {user_type}, entries array<struct<product:{product_type},score:double>>"
    search_fn = _search_broadcast if fits_broadcast(products) else _search_tiled
    return search_fn(users, products, k, cells, tie_decimals, schema)


def _search_broadcast(
    users: DataFrame,
    products: DataFrame,
    k: int,
    cells: _IvfIndex | None,
    tie_decimals: int | None,
    schema: str,
) -> DataFrame:
    """Score users against broadcast product vectors to avoid shuffling the users."""
    product_table = products.toArrow().sort_by("product_slug")
    if not product_table.num_rows:
        return users.sparkSession.createDataFrame([], schema)
    product_matrix = vectors.to_matrix(product_table["features"])
    centroids, n_probes = cells or _IvfIndex(product_matrix[:1].copy(), 1)
    product_cells = vectors.nearest_centroid(product_matrix, centroids)
    inverted_lists = {
        cell: (
            np.flatnonzero(product_cells == cell),
            product_matrix[product_cells == cell],
        )
        for cell in np.unique(product_cells)
    }
    broadcast_index = users.sparkSession.sparkContext.broadcast(
        (product_table["product_slug"].combine_chunks(), inverted_lists)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product_keys, inverted_lists = broadcast_index.value
        for batch in filter(len, batches):
            user_features = vectors.to_matrix(batch["features"])
            probed_cells = vectors.top_centroids(user_features, centroids, n_probes)
            sort_indices = np.argsort(probed_cells, axis=None, kind="stable")
            candidates = []
            cell_offsets = np.searchsorted(
                probed_cells.flat[sort_indices], np.arange(len(centroids) + 1)
            )
            for cell, (product_indices, product_features) in inverted_lists.items():
                user_indices = (
                    sort_indices[cell_offsets[cell] : cell_offsets[cell + 1]]
                    // probed_cells.shape[1]
                )
                matches = vectors.top_k_dot_products(
                    user_features[user_indices], product_features, k, tie_decimals
                )
                candidates += [
                    (user_indices[rows], product_indices[columns], scores)
                    for rows, columns, scores in matches
                ]
            entries = vectors.to_entries(
                vectors.top_k_per_user(candidates, k, tie_decimals),
                len(batch),
                product_keys,
            )
            yield pa.record_batch({"user_id": batch["user_id"], "entries": entries})

    return users.mapInArrow(score_batches, schema)


def _search_tiled(
    users: DataFrame,
    products: DataFrame,
    k: int,
    cells: _IvfIndex | None,
    tie_decimals: int | None,
    schema: str,
) -> DataFrame:
    """Partition each cell's products into blocks and users into bands, score each tile, and merge the top k per user."""
    product_cell, probed_cells = (
        _build_cell_assignments(cells) if cells else (F.lit(0), F.lit([0]))
    )
    products = checkpoint(products.withColumn("cell", product_cell))
    cell_sizes = dict(products.groupBy("cell").count().collect())
    n_cells = len(cells.centres) if cells else 1
    n_blocks = F.lit(
        [cell_sizes.get(cell, 0) // _TILE_SIDE + 1 for cell in range(n_cells)]
    )[F.col("cell")]
    n_bands = F.lit(users.count() // _TILE_SIDE + 1)

    def explode_range(n: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    def quantize_score(score: Column) -> Column:
        return score if tie_decimals is None else F.rint(score * 10**tie_decimals)

    def score_tile(user_band: pa.Table, product_block: pa.Table) -> pa.Table:
        if not user_band.num_rows or not product_block.num_rows:
            return pa.table({})
        product_block = product_block.sort_by("product_slug")
        matches = vectors.top_k_dot_products(
            *(
                vectors.to_matrix(table["features"])
                for table in (user_band, product_block)
            ),
            k,
            tie_decimals,
        )
        top_k = vectors.top_k_per_user(matches, k, tie_decimals)
        entries = vectors.to_entries(
            top_k, len(user_band), product_block["product_slug"].combine_chunks()
        )
        return pa.table({"user_id": user_band["user_id"], "entries": entries})

    user_probes = users.withColumn("cell", F.explode_outer(probed_cells))
    user_tiles = user_probes.withColumns(
        {"block": explode_range(n_blocks), "band": hash_randint(n_bands, "user_id")}
    )
    product_tiles = products.withColumns(
        {
            "block": hash_randint(n_blocks, "product_slug"),
            "band": explode_range(n_bands),
        }
    )
    tile_keys = ["cell", "block", "band"]
    tile_results = (
        user_tiles.groupBy(*tile_keys)
        .cogroup(product_tiles.groupBy(*tile_keys))
        .applyInArrow(score_tile, schema)
    )
    candidates = F.flatten(F.collect_list("entries"))
    keyed_candidates = F.transform(
        candidates,
        lambda entry: F.struct(-quantize_score(entry["score"]), entry.alias("entry")),
    )
    return tile_results.groupBy("user_id").agg(
        F.slice(F.sort_array(keyed_candidates), 1, k)["entry"].alias("entries")
    )


def _build_cell_assignments(cells: _IvfIndex) -> tuple[Column, Column]:
    """Return column expressions for a product's assigned cell and the cells a user probes."""
    centroids, n_probes = cells

    @F.arrow_udf("int")
    def assign_cell(features: pa.Array) -> pa.Array:
        return pa.array(
            vectors.nearest_centroid(vectors.to_matrix(features), centroids), pa.int32()
        )

    @F.arrow_udf("array<int>")
    def select_probe_cells(features: pa.Array) -> pa.Array:
        top_cells = vectors.top_centroids(
            vectors.to_matrix(features), centroids, n_probes
        )
        return vectors.from_matrix(top_cells.astype(np.int32))

    return assign_cell("features"), select_probe_cells("features")
