from collections import defaultdict

import numpy as np
import pytest

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.operators import least_squares
from basketloom.operators.factors import FactorModel, FactorTrainer
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ratings import compute_implicit_ratings
from basketloom.plans import evaluation_sql, factors, features_sql
from basketloom.plans.shop import ShopDataset
from basketloom.plans.shop_sql import BASKETS
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_rows, run_sql, collect_vectors
from tests.shops import make_df


def compute_reference_ratings(data_dir):
    return {
        (user, product): rating
        for user, product, _, rating in collect_rows(
            run_sql(features_sql.IMPLICIT_RATINGS, data_dir)
        )
    }


def explode_factors(vectors):
    return [
        (key, dim, float(value))
        for key, vector in vectors.items()
        for dim, value in enumerate(vector, 1)
    ]


@pytest.fixture(scope="module")
def popular_hits(medium_shop):
    return collect_rows(run_sql(evaluation_sql.BASELINE_HIT_RATES, medium_shop))[0][1]


@pytest.fixture(scope="module")
def linked_cases(medium_shop):
    return run_sql(evaluation_sql.ENCODED_CASES, medium_shop).to_pylist()


@pytest.fixture(scope="module")
def planted_model(either_session):
    """Fit a model on two synthetic user clusters with six products each. Each user buys five of their cluster's products."""
    baskets = [
        (
            f"{cluster}{user}",
            [f"{cluster}-{item}" for item in range(6) if item != user % 6],
        )
        for cluster in "ab"
        for user in range(20)
    ]
    baskets_df = make_df(
        either_session,
        [*baskets, (None, ["unrated"])],
        f"user_id string, {BASKET_COLUMN} array<string>",
    )
    return FactorTrainer(baskets_df, weight="count").fit(factors=2, max_iter=10)


def test_als_recovers_synthetic_clusters(planted_model):
    recommendations = planted_model.recommend_for_all_users(6).collect()
    assert len(recommendations) == 40
    for user, entries in recommendations:
        assert sorted(entry.product for entry in entries) == [
            f"{user[0]}-{item}" for item in range(6)
        ]


def test_model_save_load_round_trip(spark, planted_model, tmp_path):
    planted_model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    requested_users = make_df(
        spark, [("a1",), ("a1",), ("stranger",), (None,)], "user_id string"
    )
    expected = collect_rows(planted_model.recommend_for_all_users())
    assert collect_rows(loaded.recommend_for_all_users()) == expected
    assert collect_rows(loaded.recommend_for_users(requested_users)) == [
        row for row in expected if row[0] == "a1"
    ]
    assert loaded.details == planted_model.details
    assert_rows_equal(loaded.ids.users, collect_rows(planted_model.ids.users))
    assert_rows_equal(loaded.ids.items, collect_rows(planted_model.ids.items))


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_als_converges_near_loss_minimum(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    ratings = compute_reference_ratings(data_dir)
    factors_df = factors.fit_als(spark, data_dir)
    user_factors = collect_vectors(
        factors_df.filter("side = 'user'").select("entity", "features")
    )
    product_factors = collect_vectors(
        factors_df.filter("side = 'product'").select("entity", "features")
    )
    optimal_user_factors = brute_force.solve_als_step(ratings, product_factors)
    optimal_product_factors = brute_force.solve_als_step(
        brute_force.transpose_ratings(ratings), user_factors
    )
    fitted_loss = brute_force.compute_loss(ratings, user_factors, product_factors)
    assert (set(user_factors), set(product_factors)) == tuple(map(set, zip(*ratings)))
    assert_rows_equal(
        factors_df.groupBy("side").sum("n_ratings"),
        [("user", len(ratings)), ("product", len(ratings))],
    )
    assert fitted_loss < sum(1 + weight for weight in ratings.values())
    assert (
        brute_force.compute_loss(ratings, optimal_user_factors, product_factors)
        > 0.99 * fitted_loss
    )
    assert (
        brute_force.compute_loss(ratings, user_factors, optimal_product_factors)
        > 0.99 * fitted_loss
    )


def test_factors_are_independent_of_task_count_and_broadcast(
    spark, strained, small_shop, monkeypatch
):
    def fit_factors(session):
        model = FactorTrainer(ShopDataset(session, small_shop).baskets).fit(
            factors=6, max_iter=3
        )
        return np.array(
            [
                *collect_vectors(model.users).values(),
                *collect_vectors(model.products).values(),
            ]
        )

    single_task_factors = fit_factors(spark)
    monkeypatch.setattr(least_squares, "_RATINGS_PER_SHARE", 1)
    assert fit_factors(spark) == pytest.approx(single_task_factors, abs=1e-6)
    assert fit_factors(strained) == pytest.approx(single_task_factors, abs=1e-6)


def test_fold_in_matches_dense_solution(either_session, odd_shop):
    model = ShopDataset(either_session, odd_shop).saved_model
    known_users = collect_vectors(model.users)
    ratings = {
        pair: weight
        for pair, weight in compute_reference_ratings(odd_shop).items()
        if pair[0] not in known_users
    }
    expected = explode_factors(
        brute_force.solve_als_step(ratings, collect_vectors(model.products))
    )
    assert expected
    assert_rows_equal(factors.fold_in_new_users(either_session, odd_shop), expected)


def test_user_ratings_stay_colocated_when_aqe_replans_join(spark, odd_shop):
    session = spark.newSession()
    # The join to known users is planned as a shuffle by user, then AQE converts it to a broadcast join at runtime.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10m")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shop = ShopDataset(session, odd_shop)
    repartitioned_ratings = checkpoint(
        compute_implicit_ratings(shop.baskets).repartition(4)
    )
    new_user_factors = shop.saved_model.fold_in(repartitioned_ratings)
    assert_rows_equal(
        factors.fold_in_new_users(spark, odd_shop),
        explode_factors(collect_vectors(new_user_factors)),
    )


def test_warm_start_matches_dense_iterations(either_session, odd_shop):
    saved_factors = collect_vectors(
        ShopDataset(either_session, odd_shop).saved_model.products
    )
    ratings = {
        pair: weight
        for pair, weight in compute_reference_ratings(odd_shop).items()
        if pair[1] in saved_factors
    }
    product_factors = {product: saved_factors[product] for _, product in ratings}
    for _ in range(3):
        product_factors = brute_force.solve_als_step(
            brute_force.transpose_ratings(ratings),
            brute_force.solve_als_step(ratings, product_factors),
        )
    assert_rows_equal(
        factors.warm_start_als(either_session, odd_shop),
        explode_factors(product_factors),
    )


@pytest.mark.parametrize(
    "query, users_from",
    [
        (factors.fit_als_counts, "train"),
        (factors.recommend_for_test_users, "linked"),
    ],
)
def test_personalized_recommendations_beat_popularity_baseline(
    spark, medium_shop, linked_cases, popular_hits, query, users_from
):
    recommendations = defaultdict(dict)
    for user, _, product, score in collect_rows(query(spark, medium_shop)):
        recommendations[user][product] = score
    users = run_sql(
        f"WITH {BASKETS} SELECT user_id FROM {users_from} WHERE user_id IS NOT NULL",
        medium_shop,
    )
    assert set(recommendations) == set(users["user_id"].to_pylist())
    for scores in (list(entries.values()) for entries in recommendations.values()):
        assert (
            len(scores) == 5
            and np.isfinite(scores).all()
            and scores == sorted(scores, reverse=True)
        )
    assert (
        sum(case["added"] in recommendations[case["user_id"]] for case in linked_cases)
        >= 1.2 * popular_hits
    )


def test_models_are_compared_on_same_holdout_cases(spark, medium_shop, popular_hits):
    sql = f"""
        WITH {BASKETS}, orders AS (SELECT user_id, count(*) AS n FROM train GROUP BY user_id)
        SELECT CASE WHEN n <= 4 THEN 'light' WHEN n <= 19 THEN 'regular' ELSE 'heavy' END, count(*),
               count(*) FILTER (order_id IN (SELECT order_id FROM ({evaluation_sql.HOLDOUT_OFFERS}) WHERE hit))
        FROM linked JOIN orders USING (user_id) GROUP BY 1"""
    report = collect_rows(factors.compare_models(spark, medium_shop))
    assert [row[:3] for row in report] == collect_rows(run_sql(sql, medium_shop))
    for _, evaluated, rule_hits, als_hits, shared_hits in report:
        assert (
            rule_hits + als_hits - evaluated <= shared_hits <= min(rule_hits, als_hits)
        )
    assert sum(row[3] for row in report) >= 1.2 * popular_hits


@pytest.mark.parametrize(
    "query",
    [
        factors.fit_als,
        factors.compare_models,
        factors.fold_in_new_users,
        factors.warm_start_als,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).isEmpty()


def test_single_fit_uses_more_cores_and_produces_same_factors(spark):
    weight_expr = "(id % 7 + 1) / 7D weight"
    ratings = (
        spark.range(1200)
        .filter("id % 5 > 0")
        .selectExpr("id div 4 user_id", "id % 4 product_slug", weight_expr)
    )
    initial_factors = spark.range(4).selectExpr(
        "id product_slug", "array(sin(id), cos(id)) features"
    )
    single_fit, multi_fit = (
        least_squares.RatingMatrix(ratings, n_fits) for n_fits in (1, 20)
    )
    assert single_fit.fits_at_once < multi_fit.fits_at_once
    for actual, expected in zip(
        single_fit.alternate(initial_factors, 2, 0.1),
        multi_fit.alternate(initial_factors, 2, 0.1),
    ):
        assert_rows_equal(actual, collect_rows(expected))
