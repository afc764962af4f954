import numpy as np
import pytest

from basketloom.operators import vector_search
from basketloom.operators.ranking import explode_with_rank
from basketloom.plans import factors, factors_sql
from basketloom.plans.shop import ShopDataset
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_rows, run_sql, collect_vectors
from tests.shops import make_df


def random_vectors(spark, key_col, n, distinct):
    """Generate random vectors, including a zero vector and duplicates to produce tied scores."""
    pool = np.random.default_rng(n).normal(size=(distinct, 7))
    pool[0] = 0
    rows = [(f"{n - i:03d}", pool[i % distinct].tolist()) for i in range(n)]
    return make_df(spark, rows, f"{key_col} string, features array<float>")


@pytest.mark.parametrize("n_products", [3, 61])
def test_exact_search_matches_brute_force(either_session, monkeypatch, n_products):
    monkeypatch.setattr(vector_search, "_TILE_SIDE", 16)
    users = random_vectors(either_session, "user_id", 40, distinct=30)
    products = random_vectors(either_session, "product_slug", n_products, distinct=20)
    results = explode_with_rank(
        vector_search.find_top_products(users, products, k=5), "entries", "user_id"
    )
    assert_rows_equal(
        results,
        brute_force.top_products(collect_vectors(users), collect_vectors(products), 5),
    )


def test_approximate_search_has_high_recall(spark, any_shop):
    model = ShopDataset(spark, any_shop).saved_model
    users = collect_vectors(model.users)
    products = collect_vectors(model.products)
    exact = collect_rows(run_sql(factors_sql.TOP_PRODUCTS, any_shop))
    approx = collect_rows(factors.approx_user_top_k(spark, any_shop))
    score_thresholds = {user: score for user, _, _, score in exact}
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert len({(user, product) for user, _, product, _ in approx}) == len(approx)
    assert all(
        score == users[user] @ products[product] for user, _, product, score in approx
    )
    assert sorted(approx) == sorted(approx, key=lambda row: (row[0], -row[3], row[2]))
    assert sum(
        score >= score_thresholds[user] for user, _, _, score in approx
    ) >= 0.9 * len(approx)


def test_approximate_search_returns_same_rows_without_broadcast(
    spark, strained, small_shop
):
    tiled, broadcast = (
        collect_rows(factors.approx_user_top_k(session, small_shop))
        for session in (strained, spark)
    )
    assert tiled == broadcast
