import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.llm import embedding_dedup, queries
from basketloom.llm.components import connected_components
from basketloom.llm.corpus import read_corpus_table
from basketloom.llm.embedding_dedup import CosineLSHSearch, with_embedding_clusters
from basketloom.llm.jaccard_join import (
    JaccardSearch,
    drop_near_duplicates,
    with_near_duplicate_clusters,
)
from basketloom.llm.kernels.shingles import Shingles
from basketloom.llm.similarity import link_classes
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    random_words,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def find_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> list[tuple]:
    """Return ``(id, n_links, smallest id in the component, kept)`` for each node."""
    roots = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return [
        (node, sum(node in edge for edge in edges), roots[node], roots[node] == node)
        for node in ids
    ]


def find_text_components(rows: list[tuple[int, str]]) -> list[tuple]:
    tokens = {
        doc_id: re.findall(r"[^\W_]+", text.lower()) or [text] for doc_id, text in rows
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for doc_id, words in tokens.items()
    }
    pairs = combinations(shingles, 2)
    return find_connected_components(
        list(shingles),
        [
            (a, b)
            for a, b in pairs
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ],
    )


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_connected_components_on_long_paths_and_star_graphs(spark):
    path = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(60)),
        *((999, n) for n in range(300, 350)),
        (7000, 7000),
    ]
    expected = [
        (node, root)
        for node, _, root, is_root in find_connected_components(
            list({*sum(edges, ())}), edges
        )
        if not is_root
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_near_duplicate_documents_query_matches_brute_force(spark, small_shop):
    rows = (
        read_corpus_table(spark, small_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.near_duplicate_documents(spark, small_shop)
    assert_rows_equal(
        result_df.select("doc_id", "n_links", "class_id", "kept"),
        find_text_components(rows),
    )


@pytest.mark.parametrize("block_rows", [512, 9])
def test_large_near_duplicate_cluster_keeps_all_links_for_any_block_size(
    strained, block_rows
):
    rng, texts = random.Random(2), []
    for _ in range(90):
        edited_words = random_words(150, 1)
        for _ in range(rng.randint(0, 3)):
            edited_words[rng.randrange(150)] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(edited_words))
    source_words = random_words(400, 2)
    texts += [
        " ".join(source_words[start : start + 104]) for start in range(0, 290, 10)
    ]
    texts += [" ".join(random_words(104, 3)[:length]) for length in (104, 84, 83)]
    texts += [
        random_text(30, 4),
        random_text(30, 4).upper().replace("SS", "ß") + "!",
        "two words",
        "Two, words",
        "two more words",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result_df = with_near_duplicate_clusters(
        make_documents_df(strained, rows), JaccardSearch(block_rows=block_rows)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_links", "class_id", "kept"),
        find_text_components(rows),
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    search, n = JaccardSearch(), 500
    texts = [
        " ".join(random_words(104, seed)[:length]).encode()
        for length in (104, 84, 44)
        for seed in range(n)
    ]
    shingles = Shingles(pa.array(texts), 5)
    full_text_ids = np.arange(n)
    assert set(shingles.jaccard(full_text_ids, full_text_ids + n)) == {0.8} and set(
        shingles.jaccard(full_text_ids, full_text_ids + 2 * n)
    ) == {0.4}
    signatures = shingles.signatures(search.n_values)
    assert len(search.prune(signatures, full_text_ids, full_text_ids + n)[0]) == n
    assert len(search.prune(signatures, full_text_ids, full_text_ids + 2 * n)[0]) == 0
    matches = (signatures[full_text_ids] == signatures[full_text_ids + n]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        128, abs=1
    ) and matches.var() == pytest.approx(25.6, rel=0.25)


def test_screening_near_duplicate_tile_emits_home_group_pairs_instead_of_nodes():
    search, node_ids = JaccardSearch(), np.arange(400)
    tile_keys = {name: node_ids * 0 for name in ("band", "bucket", "block", "tile")}
    tile = pa.record_batch(
        {
            "node": node_ids,
            "home": node_ids % 4,
            "signature": [bytes(search.n_values)] * 400,
            **tile_keys,
        }
    )
    candidates = pa.Table.from_batches(search.screen([tile]))
    assert_rows_equal(
        candidates.select(["home", "other_home"]),
        [(home, other_home) for home in range(4) for other_home in range(4)],
    )


def test_comparing_entire_home_groups_keeps_all_links(spark):
    rows = [
        (n, f"{random_text(60, 1)} {random_text(1 + n % 12, 100 + n)}")
        for n in range(240)
    ]
    result_df = with_near_duplicate_clusters(
        make_documents_df(spark, rows), JaccardSearch(block_rows=80)
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_links", "class_id", "kept"),
        find_text_components(rows),
    )


def test_deduplication_handles_edge_cases_and_very_long_texts(spark):
    long_text = random_text(100_000, 1)
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, long_text),
            (2, long_text + " end"),
            (3, random_text(50_000, 1)),
        ],
    )
    expected = [
        (900, 2, 900, True),
        (901, 2, 900, False),
        (None, 2, 900, False),
        (None, 0, None, True),
    ]
    expected += [(doc_id, 0, doc_id, True) for doc_id in (902, 903, 904, 904, 3)]
    expected += [
        (905, 1, 905, True),
        (905, 1, 905, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert_rows_equal(
        with_near_duplicate_clusters(docs_df).select(
            "doc_id", "n_links", "class_id", "kept"
        ),
        expected,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (900, None, 902, 903, 904, 904, 905, 1, 3)],
    )


def test_empty_input_produces_no_clusters(spark):
    assert with_near_duplicate_clusters(make_documents_df(spark, [])).collect() == []
    assert (
        with_embedding_clusters(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize("block_rows", [1024, 100, 8])
def test_embedding_clusters_match_brute_force_with_one_tile_many_tiles_and_lsh_cells(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    centres = l2_normalize(rng.standard_normal((100, 32)))
    dense_cluster = make_vectors_at_cosine(centres[[0] * 150], 0.965, rng)
    near_threshold = [
        make_vectors_at_cosine(centres, cosine, rng) for cosine in (0.9301, 0.9299)
    ]
    vectors = np.vstack([centres, *near_threshold, dense_cluster, dense_cluster[:9]])
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    similar_pairs = np.argwhere(np.triu(vectors @ vectors.T >= 0.93, 1))
    edges = [(ids[a], ids[b]) for a, b in similar_pairs if labels[a] == labels[b]]
    search = CosineLSHSearch(block_rows=block_rows)
    assert (search.cell_plan(labels.count(0))[1] > 1) == (block_rows == 8)
    embeddings_df = spark.createDataFrame(
        list(zip(ids, (3 * vectors).tolist(), labels)), VECTORS_SCHEMA
    )
    result_df = with_embedding_clusters(embeddings_df, search)
    assert_rows_equal(
        result_df.select("vec_id", "n_links", "component_id", "kept"),
        find_connected_components(ids, edges),
    )


def test_tiles_of_single_label_are_spread_across_partitions(strained, monkeypatch):
    def link_classes_spy(rows_df, nodes_df, link_counts_df):
        partition_ids.extend(
            link_counts_df.select(F.spark_partition_id()).distinct().collect()
        )
        return link_classes(rows_df, nodes_df, link_counts_df)

    partition_ids = []
    monkeypatch.setattr(embedding_dedup, "link_classes", link_classes_spy)
    embeddings_df = strained.range(40).selectExpr(
        "id vec_id", "array(1000D, double(id)) embedding", "1 label"
    )
    result_df = with_embedding_clusters(embeddings_df, CosineLSHSearch(block_rows=10))
    assert_rows_equal(result_df.select("n_links", "component_id"), [(39, 0)] * 40)
    assert len(partition_ids) >= 3


def test_embedding_near_duplicates_query_matches_brute_force(spark, small_shop):
    ids, vectors, labels = zip(
        *read_corpus_table(spark, small_shop, "embeddings").collect()
    )
    unit_vectors = l2_normalize(np.array(vectors))
    similar_pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1))
    edges = [(ids[a], ids[b]) for a, b in similar_pairs if labels[a] == labels[b]]
    assert_rows_equal(
        queries.embedding_near_duplicates(spark, small_shop),
        find_connected_components(ids, edges),
    )


def test_collision_threshold_accepts_similar_pairs_and_rejects_random_pairs():
    rng = np.random.default_rng(1)
    search = CosineLSHSearch()
    vectors = l2_normalize(rng.standard_normal((1000, 64)))
    is_candidate = (
        search.collisions(vectors, make_vectors_at_cosine(vectors, 0.93, rng))
        >= search.min_collisions
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1100


def test_cell_plan_cost_is_subquadratic_for_large_label():
    n_bits, n_hash_tables = CosineLSHSearch().cell_plan(10**9)
    assert n_hash_tables * 10**9 / 2**n_bits < 10**5


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (10 * copy + n, vector, 1)
        for n, vector in enumerate(invalid_vectors)
        for copy in (1, 2)
    ]
    rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
        (33, [1.0, 2.0], 2),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (40, [1.0, 2.0], 1),
        (40, [1.0, 2.0], 1),
        (41, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [
        (40, 3, 40, True),
        (40, 3, 40, True),
        (41, 3, 40, False),
        (None, 3, 40, False),
    ]
    result_df = with_embedding_clusters(
        with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    assert_rows_equal(
        result_df.select("vec_id", "n_links", "component_id", "kept"), expected
    )
