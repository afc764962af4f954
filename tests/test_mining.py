import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.functions.hashing import hash_randint
from basketloom.operators.cart_scoring import recommend_for_products
from basketloom.operators.itemsets import (
    SupportThreshold,
    approx_frequent_itemsets,
    frequent_itemsets,
)
from basketloom.operators.product_offers import mine_product_offers
from basketloom.operators.rules import (
    METRICS,
    mine_association_rules,
    derive_multi_consequent_rules,
)
from basketloom.plans import rules as rule_plans
from basketloom.plans.shop import ShopDataset
from tests import brute_force
from tests.helpers import assert_rows_equal, collect_rows
from tests.shops import SLUGS, make_df


def make_baskets_df(spark, baskets):
    return make_df(
        spark, [(basket,) for basket in baskets], f"{BASKET_COLUMN} array<string>"
    )


def test_association_rules_match_expected_metrics(diner_rules):
    expected = [
        (["burger"], "fries", 3 / 5, 6 / 5, 3 / 8),
        (["burger"], "pie", 2 / 5, 16 / 15, 1 / 4),
        (["burger"], "soda", 3 / 5, 24 / 25, 3 / 8),
        (["fries"], "burger", 3 / 4, 6 / 5, 3 / 8),
        (["fries"], "soda", 3 / 4, 6 / 5, 3 / 8),
        (["pie"], "burger", 2 / 3, 16 / 15, 1 / 4),
        (["soda"], "burger", 3 / 5, 24 / 25, 3 / 8),
        (["soda"], "fries", 3 / 5, 6 / 5, 3 / 8),
        (["soda"], "wrap", 2 / 5, 8 / 5, 1 / 4),
        (["wrap"], "soda", 1.0, 8 / 5, 1 / 4),
        (["burger", "fries"], "soda", 2 / 3, 16 / 15, 1 / 4),
        (["burger", "soda"], "fries", 2 / 3, 4 / 3, 1 / 4),
        (["fries", "soda"], "burger", 2 / 3, 16 / 15, 1 / 4),
    ]
    assert_rows_equal(
        diner_rules.select("antecedent", "consequent", *METRICS), expected
    )


def test_multi_consequent_rules_match_expected_metrics(diner_baskets):
    rules = derive_multi_consequent_rules(
        frequent_itemsets(diner_baskets, SupportThreshold(min_count=2))
    )
    expected = [
        (["burger"], ["fries", "soda"], 2 / 5, 16 / 15),
        (["fries"], ["burger", "soda"], 1 / 2, 4 / 3),
        (["soda"], ["burger", "fries"], 2 / 5, 16 / 15),
    ]
    assert rules.count() == 16
    assert_rows_equal(
        rules.filter("size(consequent) > 1").select(
            "antecedent", "consequent", "confidence", "lift"
        ),
        expected,
    )


def test_min_confidence_is_inclusive(diner_baskets):
    confidences = [
        row.confidence
        for row in mine_association_rules(
            diner_baskets, SupportThreshold(min_count=2), 0.6
        ).collect()
    ]
    assert (len(confidences), min(confidences)) == (11, 0.6)


def test_min_support_is_inclusive(spark):
    baskets = make_baskets_df(
        spark, [["edge"]] * 7 + [["under"]] * 6 + [["common"]] * 87
    )
    assert_rows_equal(
        frequent_itemsets(baskets, SupportThreshold(0.07)).select("items", "freq"),
        [(["edge"], 7), (["common"], 87)],
    )


def test_min_count_above_basket_count_returns_no_itemsets(diner_baskets):
    assert frequent_itemsets(diner_baskets, SupportThreshold(min_count=9)).isEmpty()


@pytest.mark.parametrize("arguments", [{"min_support": -0.1}, {"min_count": 0}])
def test_rejects_invalid_support_threshold(arguments):
    with pytest.raises(ValueError):
        SupportThreshold(**arguments)


def test_long_itemsets_in_dense_groups_match_brute_force(either_session):
    rng = random.Random(1)
    groups = {"dense": (40, 12), "sparse": (200, 4), "tiny": (2, 3)}
    baskets = {
        name: [rng.sample(SLUGS, rng.randint(1, max_size)) for _ in range(n)]
        for name, (n, max_size) in groups.items()
    }
    rows = [(name, basket) for name, group in baskets.items() for basket in group]
    baskets_df = make_df(
        either_session, rows, f"shop string, {BASKET_COLUMN} array<string>"
    )
    itemsets = frequent_itemsets(baskets_df, SupportThreshold(0.025, 3), by=["shop"])
    expected = [
        (name, list(items), count, len(group))
        for name, group in baskets.items()
        for items, count in brute_force.count_itemsets(
            group, max(3, len(group) // 40)
        ).items()
    ]
    assert max(len(row[1]) for row in expected) > 9
    assert_rows_equal(itemsets.drop("support"), expected)


def test_large_baskets_are_fully_counted_without_enumerating_subsets(spark):
    products = [f"p{number:03d}" for number in range(120)]
    # "hub" is the least frequent item but forms a frequent pair with every other, so its conditional transactions are long.
    baskets = [[product] for product in products] * 130 + [
        ["hub", product] for product in products
    ]
    itemsets = frequent_itemsets(
        make_baskets_df(spark, baskets + [["hub", *products]] * 2),
        SupportThreshold(min_count=3),
    )
    expected = [(["hub"], 122)] + [([product], 133) for product in products]
    assert_rows_equal(
        itemsets.select("items", "freq"),
        expected + [(["hub", product], 3) for product in products],
    )


def test_too_many_itemsets_raises_actionable_error(spark):
    with pytest.raises(ValueError, match="raise the threshold"):
        frequent_itemsets(
            make_baskets_df(spark, [[f"p{number}" for number in range(45)]] * 5)
        )


@pytest.mark.parametrize("k", [1, 20])
def test_directly_mined_recommendations_match_full_rule_mining(spark, k):
    rng = random.Random(k)
    # Single-item baskets lower the confidence of short rules, so long antecedents determine many of the rankings.
    rows = [rng.sample(SLUGS, size) for size in [1] * 600 + [2] * 900 + [6] * 12] + [
        SLUGS[:5]
    ] * 3
    baskets = make_baskets_df(spark, rows)
    threshold = SupportThreshold(min_count=3)
    expected = collect_rows(
        recommend_for_products(mine_association_rules(baskets, threshold), k)
    )
    assert 1 / 3 in {row[3] for row in expected}
    assert collect_rows(mine_product_offers(baskets, threshold, k)) == expected


def test_mine_product_offers_handles_repeated_large_baskets(spark):
    products = [f"p{number:02d}" for number in range(60)]
    recommendations = mine_product_offers(
        make_baskets_df(
            spark, [products] * 5 + [[product] for product in products] * 20
        ),
        k=2,
    )
    expected = {
        product: [other for other in products[:3] if other != product][:2]
        for product in products
    }
    assert_rows_equal(
        recommendations,
        [
            (key, rank, other, 0.5)
            for key in products
            for rank, other in enumerate(expected[key], 1)
        ],
    )


def test_rules_match_spark_ml_fpgrowth(spark, small_shop):
    baskets = ShopDataset(spark, small_shop).baskets
    fpgrowth_rules = (
        FPGrowth(itemsCol=BASKET_COLUMN, minSupport=0.004, minConfidence=0.21)
        .fit(baskets)
        .associationRules
    )
    expected = collect_rows(
        fpgrowth_rules.select(
            F.sort_array("antecedent"), F.col("consequent")[0], *METRICS
        )
    )
    actual = mine_association_rules(
        baskets, SupportThreshold(0.004), min_confidence=0.21
    )
    assert_rows_equal(actual.select("antecedent", "consequent", *METRICS), expected)


def test_approx_itemsets_stay_within_error_bounds_when_one_third_of_baskets_are_identical(
    spark,
):
    item_cols = [
        hash_randint(hash_randint(30, "id", F.lit(-n)) + 1, "id", F.lit(n)).cast(
            "string"
        )
        for n in (1, 2, 3)
    ]
    basket = F.when(F.col("id") % 3 == 0, F.lit(["x", "y"])).otherwise(
        F.array_distinct(F.array(*item_cols))
    )
    baskets = spark.range(200_000).withColumn(BASKET_COLUMN, basket)
    estimates = collect_rows(
        approx_frequent_itemsets(baskets, "id", SupportThreshold(0.02))
    )
    exact_support = {
        tuple(row["items"]): row.support
        for row in frequent_itemsets(baskets, SupportThreshold(0.015)).collect()
    }
    errors = {
        tuple(items): abs(support - exact_support[tuple(items)])
        for items, support in estimates
    }
    assert {
        items for items, support in exact_support.items() if support >= 0.025
    } <= set(errors)
    assert all(
        0 < error <= max(0.005, exact_support[items] / 10)
        for items, error in errors.items()
    )
    assert_rows_equal(
        approx_frequent_itemsets(baskets.repartition(3), "id", SupportThreshold(0.02)),
        estimates,
    )


def test_approx_itemsets_are_exact_when_input_is_below_sample_size(spark, odd_shop):
    exact = rule_plans.frequent_itemsets(spark, odd_shop).drop("freq")
    assert_rows_equal(
        rule_plans.approx_frequent_itemsets(spark, odd_shop), collect_rows(exact)
    )
