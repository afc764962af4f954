import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from basketloom.operators.generation import OrderVolume, generate_orders
from basketloom.plans import catalog as catalog_plans
from basketloom.plans.catalog_sql import AFFINITY_MATRIX, TEMPLATE_CATALOGS
from tests.helpers import collect_rows, run_sql
from tests.shops import make_df

AFFINITIES_SCHEMA = "category_a string, category_b string, affinity double"


def next_product_probabilities(basket, products, affinity):
    """Return the exact distribution of the next product, marginalized over all category accept/reject outcomes."""
    remaining = {
        slug: details for slug, details in products.items() if slug not in basket
    }
    accept_probs = (
        {
            category: affinity[products[basket[0]][0], category]
            for category, _ in remaining.values()
        }
        if basket
        else {}
    )
    probabilities = defaultdict(float)
    for outcome in product([True, False], repeat=len(accept_probs)):
        outcome_prob = math.prod(
            prob if accepted else 1 - prob
            for prob, accepted in zip(accept_probs.values(), outcome)
        )
        accepted_categories = [
            category for category, accepted in zip(accept_probs, outcome) if accepted
        ]
        pools = [
            [slug for slug in remaining if remaining[slug][0] == category]
            for category in accepted_categories
        ] or [list(remaining)]
        for pool in pools:
            for slug in pool:
                probabilities[slug] += (
                    outcome_prob
                    / len(pools)
                    * remaining[slug][1]
                    / sum(remaining[other][1] for other in pool)
                )
    return probabilities


def assert_shares(orders, group_col, expected):
    counts = dict(collect_rows(orders.groupBy(group_col).count()))
    assert {
        key: count / sum(counts.values()) for key, count in counts.items()
    } == pytest.approx(expected, abs=0.005)


@pytest.fixture(scope="module")
def music_orders(spark, small_shop):
    return catalog_plans.generate_orders(spark, small_shop)


def test_ids_and_dates_cover_expected_ranges(music_orders):
    ranges = {
        "order_id": ("order_000000000", "order_000499999", 500_000),
        "user_id": ("user_000000", "user_009999", 10_000),
        "order_date": (date(2024, 12, 31), date(2025, 12, 31), 366),
    }
    for column, expected in ranges.items():
        assert collect_rows(
            music_orders.agg(F.min(column), F.max(column), F.count_distinct(column))
        ) == [expected]
    assert (
        music_orders.dropna()
        .filter("array_distinct(array_compact(products)) = products")
        .count()
        == 500_000
    )
    assert_shares(
        music_orders,
        "store_id",
        {f"store_{number:03d}": 1 / 50 for number in range(50)},
    )
    assert_shares(
        music_orders,
        F.size("products"),
        dict(enumerate([0.05, 0.2, 0.3, 0.25, 0.1, 0.05, 0.03, 0.02], 1)),
    )


def test_first_product_and_second_category_distributions_match_template(
    music_orders, small_shop
):
    def query_music_rows(sql):
        return run_sql(f"FROM ({sql}) WHERE vertical = 'music'", small_shop).to_pylist()

    products = {
        row["product_slug"]: (row["category"], row["popularity_weight"])
        for row in query_music_rows(TEMPLATE_CATALOGS)
    }
    affinity = {
        (row["category_a"], row["category_b"]): row["affinity"]
        for row in query_music_rows(AFFINITY_MATRIX)
    }
    first_product_probs = next_product_probabilities([], products, affinity)
    second_category_probs = Counter()
    for first, first_prob in first_product_probs.items():
        for second, conditional_prob in next_product_probabilities(
            [first], products, affinity
        ).items():
            second_category_probs[products[second][0]] += first_prob * conditional_prob
    categories = {slug: category for slug, (category, _) in products.items()}
    assert_shares(music_orders, F.col("products")[0], first_product_probs)
    second_products = music_orders.select(F.get("products", 1).alias("second")).dropna()
    assert_shares(second_products.replace(categories), "second", second_category_probs)


def test_small_catalog_baskets_match_exact_distribution(spark):
    products = {"a": ("x", 5.0), "b": ("x", 0.5), "c": ("y", 2.0), "d": ("", 1.0)}
    affinity = dict(
        zip(
            product(["x", "y", ""], repeat=2),
            [0.05, 0.9, 0.0, 0.3, 0.5, 1.0, 0.2, 0.2, 0.6],
        )
    )
    invalid_entries = [
        (None, "x", 1.0),
        ("e", None, 1.0),
        ("f", "x", 0.0),
        ("g", "x", None),
        ("h", "y", math.nan),
    ]
    catalog_entries = [
        ("a", "x", 2.0),
        ("a", "y", 3.0),
        ("b", "x", 0.5),
        ("c", "y", 2.0),
        ("d", "", 1.0),
        *invalid_entries,
    ]
    rows = [
        (str(n), "", slug, category, 1.0, weight)
        for n, (slug, category, weight) in enumerate(catalog_entries)
    ]
    catalog = make_df(spark, rows, "product_catalog")
    affinities_df = make_df(
        spark, [(*pair, value) for pair, value in affinity.items()], AFFINITIES_SCHEMA
    )

    expected, prefix_probs = {}, {(): 1.0}
    for size_prob in (0.05, 0.2, 0.3, 0.45):
        prefix_probs = {
            (*basket, slug): prob * conditional_prob
            for basket, prob in prefix_probs.items()
            for slug, conditional_prob in next_product_probabilities(
                basket, products, affinity
            ).items()
        }
        expected |= {
            "".join(basket): prob * size_prob
            for basket, prob in prefix_probs.items()
            if prob
        }
    # Generate enough orders that the rarest basket has an expected count of about 12.
    assert_shares(
        generate_orders(catalog, affinities_df, OrderVolume(orders=600_000)),
        F.concat_ws("", "products"),
        expected,
    )


def test_orders_depend_on_seed_not_execution_plan(spark, strained, small_shop):
    def generate_order_rows(session, seed):
        catalog = catalog_plans.build_catalog(session, small_shop).filter(
            "vertical = 'florist'"
        )
        affinities = catalog_plans.affinity_matrix(session, small_shop).filter(
            "vertical = 'florist'"
        )
        return collect_rows(
            generate_orders(catalog, affinities, OrderVolume(orders=300), seed)
        )

    assert (
        generate_order_rows(strained, 1)
        == generate_order_rows(spark, 1)
        != generate_order_rows(spark, 2)
    )


def test_rejects_catalog_without_positive_weights(spark, diner_catalog):
    zero_weight_catalog = diner_catalog.withColumn("popularity_weight", F.lit(0.0))
    with pytest.raises(ValueError, match="positive weight"):
        generate_orders(
            zero_weight_catalog, make_df(spark, [], AFFINITIES_SCHEMA), OrderVolume()
        )
