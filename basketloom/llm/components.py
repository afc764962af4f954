"""Distributed connected components, computed by repeatedly linking nodes to smaller ones (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import checkpoint_and_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in a two-column edge table, except each component's smallest (its root).

    In each iteration, a node takes its smallest neighbour as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints. This preserves connectivity and halves long
    paths. Neighbours are only aggregated, never collected into an adjacency list.
    """
    edges = _canonicalize_edges(edges)
    while True:
        aggregations = F.min("low").alias("parent"), F.count("*").alias("n_lower")
        parents = checkpoint_and_cleanup(edges.groupBy("high").agg(*aggregations))
        edges_with_parents = edges.join(
            parents.select(F.col("high").alias("low"), F.col("parent").alias("above")),
            "low",
            "left",
        )
        edges_with_parents = checkpoint_and_cleanup(
            edges_with_parents.join(parents, "high")
        )
        if edges_with_parents.filter("n_lower > 1 or above is not null").isEmpty():
            return edges.toDF("node", "root")
        new_source = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        edges = _canonicalize_edges(
            edges_with_parents.select(new_source, F.coalesce("above", "low"))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    return checkpoint_and_cleanup(
        edges.toDF("one", "other").filter("one != other").select(*endpoints).distinct()
    )
