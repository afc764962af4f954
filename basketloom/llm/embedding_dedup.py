"""Link near-duplicate embeddings by counting collisions of one-dimensional projections (Huang et al., 2015).

Under a Gaussian projection, the difference of two unit vectors at distance r is normal with standard deviation r. The
number of projections on which one falls in a window centred on the other is therefore binomial, which gives a collision
count that a pair at the threshold reaches with high probability. Cosine similarity is computed only for pairs that
reach it.

Collisions are counted in tiles of bounded size. To avoid a quadratic number of tiles, very large labels are first
partitioned into LSH buckets by the signs of additional projections, using enough hash tables to maintain recall. The
``deal`` column holds the hash table index, and ``cell`` the bucket.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import is_finite
from basketloom.functions.vectors import chunk_slices, to_matrix
from basketloom.llm.corpus import (
    NULL_ID_SENTINEL,
    row_key,
    checkpoint_and_cleanup,
    join_results,
)
from basketloom.llm.kernels.batches import list_column
from basketloom.llm.similarity import (
    LINK_COUNTS_SCHEMA,
    binomial_quantile,
    collapse_exact_duplicates,
    replicate_to_tiles,
    is_diagonal,
    link_classes,
    aggregate_links,
)

# Half-width of the collision window, in units of the distance between two vectors at the threshold.
_WINDOW = 1.5
_MAX_SIGN_BITS = 24


@dataclass(frozen=True)
class CosineLSHSearch:
    """Finds pairs at cosine similarity ``threshold`` with recall ``1 - miss_rate``. Closer pairs have higher recall."""

    threshold: float = 0.93
    miss_rate: float = 1e-6
    n_projections: int = 64
    block_rows: int = 1024
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        if not (0 < self.n_projections < 2**8 and 0 < self.block_rows < 2**15):
            raise ValueError(
                "n_projections must be from 1 to 255, and block_rows from 1 to 32767"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum collision count for a candidate pair. The miss rate is split evenly between this and bucketing."""
        return binomial_quantile(
            self.n_projections, math.erf(_WINDOW / math.sqrt(2)), self.miss_rate / 2
        )

    def cell_plan(self, n_vectors: int) -> tuple[int, int]:
        """Return the numbers of sign bits and hash tables that minimize the cost for a label of this size."""
        same_sign_prob = 1 - math.acos(self.threshold) / math.pi
        plans = [(0, 1)] + [
            (
                n_bits,
                math.ceil(
                    math.log(self.miss_rate / 2) / math.log1p(-(same_sign_prob**n_bits))
                ),
            )
            for n_bits in range(1, _MAX_SIGN_BITS + 1)
        ]
        return min(
            plans,
            key=lambda plan: plan[1] * (n_vectors / 2 ** plan[0] + self.block_rows),
        )

    def cells(self, vectors: pa.Array, label_sizes: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        group_keys = np.stack(
            [vectors.value_lengths().to_numpy(), label_sizes.to_numpy()], axis=1
        )
        group_keys, group_of_row = np.unique(group_keys, axis=0, return_inverse=True)
        rows = np.argsort(group_of_row, kind="stable")
        buckets = []
        for (_, size), group_rows in zip(
            group_keys, np.split(rows, np.cumsum(np.bincount(group_of_row)))
        ):
            n_bits, n_tables = self.cell_plan(int(size))
            signs = (
                self._project(
                    _l2_normalize(vectors.take(group_rows)), n_bits * n_tables, stream=1
                )
                > 0
            )
            bucket_ids = signs.reshape(len(group_rows), n_tables, n_bits) @ (
                1 << np.arange(n_bits)
            )
            buckets.append(
                list_column(
                    bucket_ids.ravel().astype(np.int32),
                    np.full(len(group_rows), n_tables),
                )
            )
        return pa.concat_arrays(buckets).take(np.argsort(rows))

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """For each pair of unit vectors, count the projections on which the candidate falls in the query's window."""
        half_width = _WINDOW * math.sqrt(2 - 2 * self.threshold)
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        ranks = np.empty(len(candidates), np.uint16)
        projected = (
            self._project(side, self.n_projections, stream=0).T
            for side in (queries, candidates)
        )
        for centres, values in zip(*projected):
            order = np.argsort(values)
            ranks[order] = np.arange(len(order))
            low, high = np.searchsorted(
                values[order], [centres - half_width, centres + half_width]
            ).astype(np.uint16)
            # A rank below the window underflows to a large unsigned value, so one comparison checks both bounds.
            counts += (ranks - low[:, None] < (high - low)[:, None]).view(np.uint8)
        return counts

    def search(self, tile: pa.Table) -> pa.Table:
        """Aggregate the links in one tile. A pair is counted only in the first hash table where it shares a bucket."""
        ids, hashes = (field.to_numpy() for field in tile["node"].flatten())
        nodes = pa.concat_batches(tile.to_batches()).take(np.lexsort((hashes, ids)))
        unit_vectors = _l2_normalize(nodes["vector"])
        blocks = nodes["block"].to_numpy()
        if is_diagonal(nodes["tile"][0].as_py()):
            left, right = np.nonzero(
                np.triu(
                    self.collisions(unit_vectors, unit_vectors) >= self.min_collisions,
                    1,
                )
            )
        else:
            queries = np.flatnonzero(blocks == blocks[0])
            candidates = np.flatnonzero(blocks != blocks[0])
            left, right = np.nonzero(
                self.collisions(unit_vectors[queries], unit_vectors[candidates])
                >= self.min_collisions
            )
            left, right = queries[left], candidates[right]
        for earlier_buckets in to_matrix(nodes["cells"]).T[: nodes["deal"][0].as_py()]:
            is_new = earlier_buckets[left] != earlier_buckets[right]
            left, right = left[is_new], right[is_new]
        is_similar = np.zeros(len(left), bool)
        for chunk in chunk_slices(len(left), unit_vectors.shape[1]):
            is_similar[chunk] = (
                np.einsum(
                    "ij,ij->i", unit_vectors[left[chunk]], unit_vectors[right[chunk]]
                )
                >= self.threshold
            )
        return pa.table(aggregate_links(nodes, left[is_similar], right[is_similar]))

    def _project(self, unit_vectors: np.ndarray, n: int, stream: int) -> np.ndarray:
        return unit_vectors @ np.random.default_rng(
            [self.seed, stream]
        ).standard_normal((unit_vectors.shape[1], n))


def with_embedding_clusters(
    embeddings: DataFrame, search: CosineLSHSearch = CosineLSHSearch()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to a table of ``(vec_id, embedding, label)``.

    Rows with the same label are linked if their cosine similarity, in double precision, meets the threshold.
    ``n_links`` counts a row's direct links, ``component_id`` is the smallest id in its connected component, and
    ``kept`` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or non-finite
    element. Vectors of different lengths are not compared. Duplicate rows link to each other. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Other columns are preserved unless an added column
    has the same name.
    """

    def assign_buckets(vectors: pa.Array, label_sizes: pa.Array) -> pa.Array:
        return search.cells(vectors, label_sizes)

    key = row_key("vec_id", "label", "embedding")
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    content_cols = (
        "label",
        F.size("embedding").alias("dims"),
        F.col("embedding").alias("vector"),
    )
    rows = embeddings.filter(is_valid).select(
        key.alias("key"), digest.alias("digest"), *content_cols
    )
    nodes = collapse_exact_duplicates(rows)

    label_keys = ["label", "dims"]
    bucket_keys = [*label_keys, "deal", "cell"]
    tile_keys = [*label_keys, "deal", "cell", "tile"]
    bucketed = _with_group_size(nodes.drop("digest"), label_keys)
    bucketed = checkpoint_and_cleanup(
        bucketed.withColumn(
            "cells", F.arrow_udf(assign_buckets, "array<int>")("vector", "size")
        ).drop("size")
    )
    bucket_members = _with_group_size(
        bucketed.select("*", F.posexplode("cells").alias("deal", "cell")), bucket_keys
    )
    # Repartition explicitly, or Spark would reuse the join's partitioning and keep a bucket's tiles in one partition.
    tiles = (
        replicate_to_tiles(bucket_members, F.ceil(F.col("size") / search.block_rows))
        .repartition(*tile_keys)
        .groupBy(tile_keys)
    )
    clusters = link_classes(
        rows,
        nodes,
        tiles.applyInArrow(lambda tile: search.search(tile), LINK_COUNTS_SCHEMA),
    )

    linked = clusters.select(
        "key",
        "n_links",
        F.nullif("root.id", F.lit(NULL_ID_SENTINEL)).alias("component_id"),
    )
    singleton_defaults = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.coalesce("component_id", "vec_id"),
    }
    result = join_results(embeddings, F.when(is_valid, key), linked).withColumns(
        singleton_defaults
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _with_group_size(rows: DataFrame, group_keys: list[str]) -> DataFrame:
    return rows.join(
        checkpoint_and_cleanup(
            rows.groupBy(group_keys).agg(F.count("*").alias("size"))
        ),
        group_keys,
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
