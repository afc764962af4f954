from basketloom.operators import features, ratings
from basketloom.plans import features as feature_plans
from basketloom.plans.shop_sql import BASKETS
from tests.helpers import assert_rows_equal, collect_rows, run_sql


def test_top_items_break_ties_by_name(diner_baskets):
    expected = [(1, "burger", 5, 5 / 8), (2, "soda", 5, 5 / 8), (3, "fries", 4, 1 / 2)]
    assert_rows_equal(features.top_items(diner_baskets, 3), expected)


def test_ratings_are_normalized_by_item_count_not_order_count(diner_baskets):
    expected = [
        ("u1", "burger", 3, 3 / 7),
        ("u1", "fries", 2, 2 / 7),
        ("u1", "soda", 2, 2 / 7),
    ]
    assert_rows_equal(
        ratings.compute_implicit_ratings(diner_baskets).filter("user_id = 'u1'"),
        expected,
    )


def test_rating_encoding_round_trip(diner_baskets):
    encoded = ratings.encode_ratings(diner_baskets)
    assert_rows_equal(
        encoded.ids.items,
        [("burger", 1), ("fries", 2), ("pie", 3), ("soda", 4), ("wrap", 5)],
    )
    decoded = encoded.ratings.join(encoded.ids.users, "user_id_int").join(
        encoded.ids.items, "item_id"
    )
    decoded = decoded.select(
        "user_id", "product_slug", "historical_ordered_amount", "proportion_of_orders"
    )
    assert_rows_equal(
        decoded, collect_rows(ratings.compute_implicit_ratings(diner_baskets))
    )


def test_interaction_stats(diner_baskets):
    assert_rows_equal(features.interaction_stats(diner_baskets), [(3, 5, 12, 0.8)])


def test_profiles_count_empty_orders_and_break_ties_by_store(diner_orders):
    expected = [
        ("u1", "s1", 2, 3),
        ("u2", "s1", 1, 2),
        ("u3", "s2", 2, 3),
        ("u4", "s1", 2, 3),
    ]
    assert_rows_equal(features.user_profiles(diner_orders), expected)


def test_approx_interaction_stats_are_within_tolerance(spark, any_shop):
    counts_sql = """count(DISTINCT id), count(DISTINCT user_id), count(DISTINCT product),
                count(DISTINCT (user_id, product)) FILTER (user_id IS NOT NULL) FROM bought"""
    sql = f"""WITH {BASKETS}, bought AS (SELECT *, row_number() OVER () AS id, unnest(basket) AS product FROM baskets)
              SELECT 'all', '', {counts_sql}
              UNION ALL SELECT 'store', store_id, {counts_sql} WHERE store_id IS NOT NULL GROUP BY 2"""
    exact_rows = collect_rows(run_sql(sql, any_shop))
    for approx_row, exact_row in zip(
        collect_rows(feature_plans.approx_interaction_stats(spark, any_shop)),
        exact_rows,
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(approx - exact) <= max(2, 0.05 * exact)
            for approx, exact in zip(approx_row[3:], exact_row[3:])
        )
