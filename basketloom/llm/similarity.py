"""Shared helpers for similarity joins: exact deduplication, tiling of groups, and clustering of linked nodes.

Pairs are only materialized within a task. Each tile emits one row per linked node, with its link count and the
smallest node reachable in that tile, so a group of n near duplicates never expands to n^2 rows.
"""

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.components import connected_components
from basketloom.llm.corpus import KEY_TYPE, checkpoint_and_cleanup

LINK_COUNTS_SCHEMA = f"node {KEY_TYPE}, root {KEY_TYPE}, n_links long"


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate by ``digest``, keeping the minimum ``key`` as ``node``, a ``copies`` count and the other columns."""
    first_values = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in ("key", "digest")
    ]
    return checkpoint_and_cleanup(
        df.groupBy("digest").agg(
            F.min("key").alias("node"), F.count("*").alias("copies"), *first_values
        )
    )


def replicate_to_tiles(
    nodes: DataFrame, n_blocks: Column, partition_col: str | None = None
) -> DataFrame:
    """Partition a group's nodes into blocks and replicate each to every ``tile`` (block pair) with its ``block``.

    If ``partition_col`` is given, nodes with the same value in that numeric column go to the same block.
    """
    blocked = nodes.withColumn(
        "block", F.pmod(partition_col or F.xxhash64("node"), n_blocks)
    )
    paired = blocked.withColumn("tile", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return paired.withColumn(
        "tile", F.shiftleft(F.least("block", "tile"), 32) + F.greatest("block", "tile")
    )


def is_diagonal(tile: np.ndarray | int) -> np.ndarray | bool:
    """Return whether a tile pairs a block with itself."""
    return tile >> 32 == tile & 0xFFFFFFFF


def aggregate_links(
    nodes: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Compute each linked node's link count and local root. The ``(node, copies)`` rows must be sorted by node."""
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, nodes["copies"].to_numpy()[dst], len(nodes)).astype(
        np.int64
    )
    roots = np.arange(len(nodes))
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        np.minimum.at(roots, roots[src[unmerged]], roots[dst[unmerged]])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    linked = np.flatnonzero(n_links)
    keys = pa.StructArray.from_arrays(nodes["node"].flatten(), ["id", "hash"])
    return pa.record_batch(
        {
            "node": keys.take(linked),
            "root": keys.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def link_classes(
    key_digests: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return ``(key, n_links, root)`` for the ``(key, digest)`` rows linked to an exact duplicate or another node."""
    link_counts = checkpoint_and_cleanup(link_counts)
    degrees = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(link_counts.select("node", "root"))
    n_links = (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    classes = (
        nodes.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
    )
    classes = classes.select(
        "digest", n_links, F.coalesce("root", "node").alias("root")
    ).filter("n_links > 0")
    return checkpoint_and_cleanup(
        key_digests.select("key", "digest")
        .join(classes, "digest")
        .drop("digest")
        .distinct()
    )


def binomial_quantile(n: int, p: float, quantile: float) -> int:
    """Return the smallest k such that P(X <= k) exceeds ``quantile``, for X ~ Binomial(``n``, ``p``)."""
    cdf = np.cumsum([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
    return min(n, int(np.searchsorted(cdf, quantile, "right")))
