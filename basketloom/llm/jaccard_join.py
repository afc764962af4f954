"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning of candidate pairs.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012) without materializing all pairs of a group:

1. Texts with the same words collapse into one node, and nodes that match on a band of MinHash values share a bucket.
2. Each node is assigned a bounded-size *home group*, keyed by the smallest node hash in its buckets, which co-locates
   near-duplicates.
3. Tiles of each bucket compare signatures incrementally and prune a pair once it is very unlikely to meet the
   threshold. They emit only the home groups that each node, or a whole home group, must be compared against.
4. A node's text is shuffled once to each such pair of home groups, where the remaining candidates are verified exactly.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.llm.corpus import (
    KEY_TYPE,
    NULL_ID_SENTINEL,
    doc_key,
    keyed_texts,
    checkpoint_and_cleanup,
    join_results,
)
from basketloom.llm.kernels.arrays import (
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    run_offsets,
)
from basketloom.llm.kernels.batches import (
    Batches,
    binary_column,
    flatten_binary,
    split_batches,
    rebatch_by_group,
)
from basketloom.llm.kernels.shingles import Shingles
from basketloom.llm.similarity import (
    LINK_COUNTS_SCHEMA,
    binomial_quantile,
    collapse_exact_duplicates,
    replicate_to_tiles,
    is_diagonal,
    link_classes,
    aggregate_links,
)

_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 2**16
_SHINGLES_PER_GROUP = 2**18
_MAX_UNGROUPED_CANDIDATES = 32


@dataclass(frozen=True)
class JaccardSearch:
    """Finds texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair is pruned once its posterior probability of meeting the threshold falls below ``tolerance``. With the
    defaults, banding and pruning together miss fewer than one in 100,000 pairs at the threshold, and far fewer above
    it. ``block_rows`` bounds the work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-7
    block_rows: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if self.n_values % _VALUES_PER_STEP or not 0 < self.band_values <= 8:
            raise ValueError(
                f"a band takes 1 to 8 values, and all bands a multiple of {_VALUES_PER_STEP}"
            )

    @property
    def n_values(self) -> int:
        """Length of a MinHash signature."""
        return self.bands * self.band_values

    @cached_property
    def min_matches(self) -> list[int]:
        """Minimum number of matching signature values required after each pruning step.

        Under a uniform prior, m matches in n values give a beta posterior for the similarity. Its mass above the
        threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        n_compared = range(_VALUES_PER_STEP, self.n_values + 1, _VALUES_PER_STEP)
        return [
            min(n, binomial_quantile(n + 1, self.threshold, self.tolerance))
            for n in n_compared
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may still meet the threshold after all pruning steps."""
        matches = np.zeros(len(left), np.int32)
        for values, required_matches in zip(
            np.hsplit(signatures, len(self.min_matches)), self.min_matches
        ):
            for n_equal in np.bitwise_count(
                (values[left] == values[right]).view(np.uint64)
            ).T:
                matches += n_equal
            is_candidate = matches >= required_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    def sign(self, texts: Batches) -> Batches:
        """Compute MinHash signatures, yielding ``(key, digest, n_shingles, signature)`` for each text."""
        for batch in split_batches(texts):
            shingles = Shingles(batch["utf8"], self.shingle_words)
            signatures = binary_column(
                shingles.signatures(self.n_values),
                np.arange(len(batch) + 1) * self.n_values,
            )
            signature_cols = {
                "digest": shingles.digests(),
                "n_shingles": np.diff(shingles.offsets),
                "signature": signatures,
            }
            yield pa.record_batch({"key": batch["key"], **signature_cols})

    def screen(self, tiles: Batches) -> Batches:
        """Yield ``(node, home, other_home)`` for each home group in which a node has a candidate match.

        Tiles must be sorted by block. If a tile routes many nodes from one home group to another, it emits a single
        row with ``is_crowd`` set, which routes the whole group instead.
        """
        for batch, offsets in rebatch_by_group(tiles, "bucket", "tile"):
            signatures = _signature_matrix(batch)
            bands = batch["band"].to_numpy()
            blocks = batch["block"].to_numpy()
            groups, group_of_row = np.unique(
                batch["home"].to_numpy(), return_inverse=True
            )
            band_keys = signatures.reshape(
                len(batch), self.bands, -1
            ) @ 256 ** np.arange(self.band_values, dtype="u8")
            tile_of_row = parent_indices(offsets)
            block_offsets = run_offsets(parent_indices(offsets), blocks)
            block_ends = np.repeat(block_offsets[1:], np.diff(block_offsets))
            first_candidate = np.where(
                is_diagonal(batch["tile"].to_numpy()),
                np.arange(len(batch)) + 1,
                block_ends,
            )
            n_candidates = offsets[tile_of_row + 1] - first_candidate
            encoded_routes = []
            for rows in slices_by_weight(n_candidates, _PAIRS_PER_BATCH):
                left = rows.start + parent_indices(
                    lengths_to_offsets(n_candidates[rows])
                )
                right = concat_ranges(first_candidate[rows], n_candidates[rows])
                left, right = self.prune(
                    signatures,
                    *_filter_first_band_collisions(band_keys, bands, left, right),
                )
                sources = np.concatenate([left, right])
                targets = np.concatenate([right, left])
                encoded_routes.append(
                    np.unique(sources * len(groups) + group_of_row[targets])
                )
            source_rows, target_groups = np.divmod(
                np.unique(np.concatenate(encoded_routes)), len(groups)
            )
            route_keys = (
                tile_of_row[source_rows] * len(groups) + group_of_row[source_rows]
            ) * len(groups) + target_groups
            _, first_indices, route_ids, route_counts = np.unique(
                route_keys, return_index=True, return_inverse=True, return_counts=True
            )
            is_group_route = route_counts[route_ids] > _MAX_UNGROUPED_CANDIDATES
            output_indices = np.union1d(first_indices, np.flatnonzero(~is_group_route))
            source_cols = {
                name: batch[name].take(source_rows[output_indices])
                for name in ("node", "home")
            }
            yield pa.record_batch(
                {
                    **source_cols,
                    "other_home": groups[target_groups[output_indices]],
                    "is_crowd": is_group_route[output_indices],
                }
            )

    def verify(self, group_pairs: Batches) -> Batches:
        """Verify candidates and aggregate links per home group pair, including self-pairs, from rows sorted by node."""
        for batch, offsets in rebatch_by_group(group_pairs, "low_home", "high_home"):
            for nodes in map(batch.slice, offsets[:-1], np.diff(offsets)):
                groups, low, high = (
                    nodes[name].to_numpy() for name in ("home", "low_home", "high_home")
                )
                in_group_pair = np.outer(groups == low, groups == high)
                left, right = self.prune(
                    _signature_matrix(nodes),
                    *np.nonzero(np.triu(in_group_pair | in_group_pair.T, 1)),
                )
                is_similar = (
                    Shingles(nodes["utf8"], self.shingle_words).jaccard(left, right)
                    >= self.threshold
                )
                yield aggregate_links(nodes, left[is_similar], right[is_similar])


def with_near_duplicate_clusters(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``kept`` to a table of ``(doc_id, text)``.

    ``n_links`` counts the other rows similar to this one, ``class_id`` is the smallest id in its connected component,
    and ``kept`` marks the document with that id. Matching ignores case and punctuation, and texts are not truncated.

    A text shorter than one shingle matches only texts with the same words, and a text with no words matches only an
    identical text; null is treated as empty. Null ids sort last, and ties on id are broken by text hash. Duplicate
    rows link to each other and get the same result. Other columns are preserved unless an added column has the same
    name.
    """
    class_id = F.nullif("root.id", F.lit(NULL_ID_SENTINEL)).alias("class_id")
    linked = _cluster_documents(docs, search).select(
        "key", "n_links", class_id, (F.col("key") == F.col("root")).alias("kept")
    )
    singleton_defaults = {
        "n_links": F.lit(0),
        "class_id": F.col("doc_id"),
        "kept": F.lit(True),
    }
    return join_results(docs, doc_key(), linked).withColumns(
        {
            name: F.coalesce(name, singleton_defaults[name])
            for name in singleton_defaults
        }
    )


def drop_near_duplicates(
    docs: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return each cluster's representative document with its original columns, once even if its row is duplicated."""
    duplicates = _cluster_documents(docs, search).filter("key != root")
    unique_docs = docs.groupBy(doc_key().alias("key")).agg(
        F.first(F.struct("*")).alias("row")
    )
    return (
        unique_docs.join(duplicates, "key", "left")
        .filter("root is null")
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, search: JaccardSearch) -> DataFrame:
    texts = keyed_texts(docs)
    signatures = checkpoint_and_cleanup(
        texts.mapInArrow(
            search.sign,
            f"key {KEY_TYPE}, digest binary, n_shingles long, signature binary",
        )
    )
    nodes = collapse_exact_duplicates(signatures)
    grouped_nodes = _assign_home_groups(nodes.drop("digest"), search)

    bucket_members = grouped_nodes.select(
        "node", "home", "signature", F.inline("buckets")
    )
    tiles = replicate_to_tiles(
        bucket_members, F.ceil(F.col("size") / search.block_rows), "home"
    ).drop("size")
    tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "block"
    )
    routes = tiles.mapInArrow(
        search.screen, f"node {KEY_TYPE}, home long, other_home long, is_crowd boolean"
    )
    routes = checkpoint_and_cleanup(
        routes.selectExpr(
            "if(is_crowd, null, node) node", "home", "other_home"
        ).distinct()
    )
    expanded_group_routes = (
        routes.filter("node is null")
        .drop("node")
        .join(grouped_nodes.select("node", "home"), "home")
    )
    node_routes = (
        routes.filter("node is not null").unionByName(expanded_group_routes).distinct()
    )

    pair_keys = {
        "low_home": F.least("home", "other_home"),
        "high_home": F.greatest("home", "other_home"),
    }
    candidates = node_routes.withColumns(pair_keys).join(
        grouped_nodes.select("node", "copies", "signature"), "node"
    )
    candidates = candidates.join(
        texts.withColumnRenamed("key", "node").dropDuplicates(["node"]), "node"
    )
    group_pairs = (
        candidates.drop("other_home")
        .repartition(*pair_keys)
        .sortWithinPartitions(*pair_keys, "node")
    )
    return link_classes(
        signatures, nodes, group_pairs.mapInArrow(search.verify, LINK_COUNTS_SCHEMA)
    )


def _assign_home_groups(nodes: DataFrame, search: JaccardSearch) -> DataFrame:
    """Return the nodes that share a bucket with another node, with those ``buckets`` and their ``home`` group.

    Home groups with the same leader get consecutive ids so that they can be distributed evenly across blocks.
    """

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band),
            F.substring("signature", band * search.band_values + 1, search.band_values),
        )

    banded = nodes.select(
        "node",
        F.posexplode(F.array(*map(hash_band, range(search.bands)))).alias(
            "band", "bucket"
        ),
    )
    buckets = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node.hash").alias("leader")
    )
    aggregations = F.min("leader").alias("leader"), F.collect_list(
        F.struct("band", "bucket", "size")
    ).alias("buckets")
    colliding_nodes = (
        banded.join(checkpoint_and_cleanup(buckets.filter("size > 1")), "bucket")
        .groupBy("node")
        .agg(*aggregations)
    )
    colliding_nodes = checkpoint_and_cleanup(nodes.join(colliding_nodes, "node"))
    n_groups = F.ceil(
        F.greatest(
            F.count("*") / search.block_rows, F.sum("n_shingles") / _SHINGLES_PER_GROUP
        )
    )
    skewed_leaders = checkpoint_and_cleanup(
        colliding_nodes.groupBy("leader")
        .agg(n_groups.alias("n_homes"))
        .filter("n_homes > 1")
    )
    group_id = F.shiftright(F.xxhash64("leader"), 1) + F.zeroifnull(
        F.pmod("node.hash", "n_homes")
    )
    return checkpoint_and_cleanup(
        colliding_nodes.join(skewed_leaders, "leader", "left").withColumn(
            "home", group_id
        )
    )


def _filter_first_band_collisions(
    band_keys: np.ndarray, bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep only the pairs that do not collide in any band before their current bucket's band."""
    for band, values in enumerate(band_keys.T):
        is_new = (values[left] != values[right]) | (bands[left] <= band)
        left, right = left[is_new], right[is_new]
    return left, right


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_binary(batch["signature"])[0].reshape(len(batch), -1)
