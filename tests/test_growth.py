"""Scalability tests: per-task memory, shuffle output and disk usage stay bounded as the tables grow."""

import random
import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from basketloom.functions import normal_equations
from basketloom.operators import carts, cleaning, least_squares
from basketloom.operators.ratings import encode_ratings, compute_implicit_ratings
from basketloom.operators.serving import ProductLists
from basketloom.plans import evaluation, factors, serving
from basketloom.plans.shop import ShopDataset
from tests import brute_force
from tests.helpers import assert_rows_equal, get_physical_plan, collect_rows
from tests.shops import make_df


def make_ratings_and_initial_factors(spark, n_users, n_products, rank):
    columns = (
        f"id div {n_products} user_id",
        f"id % {n_products} product_slug",
        "(id % 7 + 1) / 7D weight",
    )
    ratings = (
        spark.range(n_users * n_products)
        .filter("hash(id) % 3 = 0")
        .selectExpr(*columns)
    )
    features_expr = (
        f"transform(sequence(1, {rank}), dim -> sin(hash(product_slug, dim))) features"
    )
    return ratings, ratings.select("product_slug").distinct().selectExpr(
        "*", features_expr
    )


def test_als_iterations_clean_up_shuffle_files(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def count_remaining_shuffles():
        return len(
            {name.split("_")[1] for name in list_shuffle_files() - existing_files}
        )

    ratings, initial_factors = make_ratings_and_initial_factors(spark, 50, 20, rank=4)
    matrix = least_squares.RatingMatrix(ratings)
    existing_files = list_shuffle_files()
    matrix.alternate(initial_factors, 8, 0.1)
    deadline = time.monotonic() + 10
    while count_remaining_shuffles() > 4 and time.monotonic() < deadline:
        time.sleep(0.1)
    assert count_remaining_shuffles() <= 4


@pytest.mark.parametrize("n_held, n_shares", [(3, 3), (1, 21), (0, 30)])
def test_task_emits_one_partial_aggregate_per_buffered_product(
    monkeypatch, n_held, n_shares
):
    def compute_partials():
        return pa.Table.from_batches(iteration.product_shares(batches)).sort_by("key")

    def solve_products(partials):
        return pa.Table.from_batches(iteration.products(partials.to_batches()))

    iteration = normal_equations.ALSIteration(
        pa.array([7, 8, 9]), np.array([[1, 0.5], [0.2, -1], [0.3, 0.4]]), 0.1
    )
    batches = [
        pa.record_batch(
            {"key": [n], "products": [[7, 8, 9]], "weights": [[n / 10, 0.5, 1.0]]}
        )
        for n in range(10)
    ]
    expected = collect_rows(solve_products(compute_partials()))
    monkeypatch.setattr(normal_equations, "_USERS_AT_ONCE", 1)
    monkeypatch.setattr(
        normal_equations,
        "_HELD_SHARE_BYTES",
        n_held * len(compute_partials()["share"][0].as_py()),
    )
    assert (
        sum(
            key != normal_equations.GRAM_KEY
            for key in compute_partials()["key"].to_pylist()
        )
        == n_shares
    )
    assert_rows_equal(solve_products(compute_partials()), expected)


def test_large_fits_share_cores_and_produce_same_factors(spark, monkeypatch):
    ratings, initial_factors = make_ratings_and_initial_factors(spark, 9000, 4, rank=2)
    single_partition = least_squares.RatingMatrix(ratings, n_fits=20)
    assert single_partition.fits_at_once == 4
    monkeypatch.setattr(least_squares, "_RATINGS_PER_PIECE", 1000)
    multi_partition = least_squares.RatingMatrix(ratings, n_fits=20)
    for actual, expected in zip(
        multi_partition.alternate(initial_factors, 2, 0.1),
        single_partition.alternate(initial_factors, 2, 0.1),
    ):
        assert_rows_equal(actual, collect_rows(expected))


@pytest.mark.parametrize("weights", [[1e-6, 0.3, 1, 40], [0, 0.3]])
def test_user_solve_is_vectorized_and_matches_dense_iteration(monkeypatch, weights):
    def spy_solve(systems, rhs):
        direct_solve_counts.append(len(systems))
        return original_solve(systems, rhs)

    rng = np.random.default_rng(1)
    original_solve = np.linalg.solve
    direct_solve_counts = []
    initial_factors = rng.normal(size=(30, 8))
    rated_products = [
        rng.choice(12, length, replace=False) for length in [1, 3, 7, 8, 11] * 300
    ] + [np.arange(30)]
    user_weights = [rng.choice(weights, len(products)) for products in rated_products]
    # The dense solver treats a zero weight as a missing rating.
    ratings = {
        (user, key): max(w, 1e-300)
        for user, row in enumerate(zip(rated_products, user_weights))
        for key, w in zip(*row)
    }
    user_factors = brute_force.solve_als_step(ratings, dict(enumerate(initial_factors)))
    product_factors = brute_force.solve_als_step(
        brute_force.transpose_ratings(ratings), user_factors
    )

    monkeypatch.setattr(np.linalg, "solve", spy_solve)
    iteration = normal_equations.ALSIteration(pa.array(range(30)), initial_factors, 0.1)
    batches = [
        pa.record_batch(
            {
                "key": range(len(rated_products)),
                "products": rated_products,
                "weights": user_weights,
            }
        )
    ]
    assert_rows_equal(
        pa.Table.from_batches(iteration.users(batches)),
        [(key, vector.tolist()) for key, vector in user_factors.items()],
    )
    assert sum(direct_solve_counts) == 1
    monkeypatch.setattr(normal_equations, "_NUMBERS_IN_CACHE", 100)
    partials = (
        pa.Table.from_batches(iteration.product_shares(batches))
        .sort_by("key")
        .to_batches()
    )
    assert_rows_equal(
        pa.Table.from_batches(iteration.products(partials)),
        [(key, row.tolist()) for key, row in product_factors.items()],
    )


def test_user_subset_factors_match_full_fit(either_session):
    ratings, initial_factors = make_ratings_and_initial_factors(
        either_session, 60, 12, rank=3
    )
    matrix = least_squares.RatingMatrix(ratings)
    user_subset = matrix.panel(
        make_df(either_session, [(3,), (3,), (41,), (999,), (None,)], "user_id long")
    )
    (all_users, expected_products), (users, products) = (
        matrix.alternate(initial_factors, 2, 0.1, subset)
        for subset in (None, user_subset)
    )
    assert users.count() == 2
    assert_rows_equal(users, collect_rows(all_users.filter("user_id in (3, 41)")))
    assert_rows_equal(products, collect_rows(expected_products))


def test_user_subset_factors_require_no_join_or_shuffle(spark):
    ratings, initial_factors = make_ratings_and_initial_factors(spark, 60, 12, rank=3)
    matrix = least_squares.RatingMatrix(ratings)
    users, _ = matrix.alternate(
        initial_factors, 1, 0.1, matrix.panel(ratings.filter("user_id < 20"))
    )
    assert not re.search("Exchange|Join", get_physical_plan(users))


def test_map_to_slugs_shuffles_once(diner_orders, diner_catalog):
    assert (
        get_physical_plan(cleaning.map_to_slugs(diner_orders, diner_catalog)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_cart_replay_partitions_scale_with_event_count(spark, small_shop, monkeypatch):
    shop = ShopDataset(spark, small_shop)
    events = shop.table("cart_events")
    expected = collect_rows(carts.cart_states(events, shop.catalog))
    monkeypatch.setattr(carts, "_EVENTS_PER_TASK", events.count() // 20)
    states = carts.cart_states(events, shop.catalog)
    assert states.rdd.getNumPartitions() >= 20
    assert_rows_equal(states, expected)


@pytest.mark.parametrize("tie_decimals", [None, 9])
def test_map_side_and_join_based_cart_recommendations_match(
    spark, strained, tie_decimals
):
    rng = random.Random(1)
    scores = [0, -0.5, 0.1, 0.2, 0.3, 0.3000000001, 0.2999999996, 1 / 3, 1e-12]
    entries = [
        f'{{"product": "{product}", "score": {score}}}'
        for product in "abcdefgé"
        for score in scores
    ]
    lookup = [
        (slug, f"[{','.join(rng.choices(entries, k=6))}]") for slug in [*"abcdee", None]
    ] + [("f", None)]
    rows = [(n, rng.choices([*"abcdefgx", None], k=n % 6)) for n in range(300)] + [
        (300, None)
    ]
    map_side_df, joined_df = (
        ProductLists(
            session.createDataFrame(
                lookup, "product_slug string, recommendations string"
            )
        ).answer(make_df(session, rows, "id int, cart array<string>"), 2, tie_decimals)
        for session in (spark, strained)
    )
    assert collect_rows(map_side_df) == collect_rows(joined_df)
    assert not re.search("Exchange|Aggregate", get_physical_plan(map_side_df))


@pytest.mark.parametrize(
    "session, score, shuffles",
    [("strained", 0.7, 1), ("strained", 1e30, 2), ("spark", 1e30, 2)],
)
def test_join_based_scoring_partitions_scale_with_cart_count(
    request, monkeypatch, session, score, shuffles
):
    spark = request.getfixturevalue(session)
    lookup = [
        (
            "a",
            f'[{{"product": "b", "score": {score}}}, {{"product": "c", "score": 0.5}}]',
        )
    ]
    product_lists = ProductLists(make_df(spark, lookup, "live_product_lists"))
    monkeypatch.setattr("basketloom.operators.serving._ENTRIES_PER_TASK", 15)
    recommendations = product_lists.answer(
        spark.range(100).selectExpr("id", "array('a') cart")
    )
    assert get_physical_plan(recommendations).count("hashpartitioning(id") == shuffles
    assert recommendations.rdd.getNumPartitions() >= 20
    assert_rows_equal(
        recommendations.select("id", "answer.product"),
        [(n, ["b", "c"]) for n in range(100)],
    )


def has_aggregate_on_list_entries(df):
    return bool(
        re.search(r"Aggregate\(keys?=\[[^]]*\w#\d+L?, product#", get_physical_plan(df))
    )


def test_serve_cart_changes_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(
        serving.serve_cart_changes(spark, small_shop)
    )


def test_recommendation_uptake_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(
        serving.recommendation_uptake(spark, small_shop)
    )


def test_serve_requests_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(serving.serve_requests(spark, small_shop))


def test_catalog_coverage_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(
        serving.catalog_coverage(spark, small_shop)
    )


def test_recommendation_cards_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(
        serving.recommendation_cards(spark, small_shop)
    )


def test_served_hit_rate_does_not_aggregate_list_entries(spark, small_shop):
    assert not has_aggregate_on_list_entries(
        evaluation.served_hit_rate(spark, small_shop)
    )


def test_product_ids_are_encoded_before_shuffle_by_user(diner_baskets):
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(
        encode_ratings(diner_baskets).ratings
    ).split("hashpartitioning(user_id", 1)
    assert (
        "product_slug" in pre_shuffle_plan and "product_slug" not in post_shuffle_plan
    )


def count_scoring_partitions(df):
    return max(
        map(
            int,
            re.findall(
                r"hashpartitioning\(order_id[^)]*, (\d+)\)", get_physical_plan(df)
            ),
        )
    )


def test_hybrid_fallback_evaluation_shuffles_once(spark, small_shop):
    assert (
        get_physical_plan(evaluation.hybrid_fallback_hit_rate(spark, small_shop)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_product_audiences_collects_purchases_as_integer_ids(spark, small_shop):
    assert set(
        re.findall(
            r"collect_list\((\w+)",
            get_physical_plan(factors.product_audiences(spark, small_shop)),
        )
    ) == {"item_id"}
