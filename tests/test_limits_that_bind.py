"""Test queries that use sampling, top-k limits or tiling on tables large enough for these to take effect."""

import pytest

from basketloom.operators import merchandising
from basketloom.plans import evaluation, evaluation_sql, factors, factors_sql, rules
from basketloom.plans.shop import ShopDataset
from tests.helpers import assert_matches_sql, collect_rows


@pytest.mark.parametrize(
    "query, sql, n_cases",
    [
        (evaluation.sample_holdout, evaluation_sql.SAMPLED_CASES, 3000),
        (evaluation.sampled_cart_hit_rate, evaluation_sql.SAMPLED_CART_HIT_RATE, 3000),
        (evaluation.sampled_user_hit_rate, evaluation_sql.SAMPLED_USER_HIT_RATE, 2000),
    ],
    ids=["cases", "carts", "users"],
)
def test_sample_size_is_exact_when_holdout_exceeds_limit(
    spark, medium_shop, query, sql, n_cases
):
    result = query(spark, medium_shop)
    assert_matches_sql(result, sql, medium_shop)
    sample_size = (
        result.first().evaluated if "evaluated" in result.columns else result.count()
    )
    assert sample_size == n_cases < ShopDataset(spark, medium_shop).cases().count()


def test_approx_itemsets_stay_within_error_bounds_when_half_of_orders_are_empty(
    spark, tmp_path
):
    products_expr = "if(id % 2 = 0, array(), array('all', string(id / 2 % 250), if(id / 2 % 800 = 0, 'rare', null)))"
    spark.range(2_400_000).selectExpr(f"{products_expr} AS products").write.parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    estimates = {
        tuple(items): support
        for items, support in collect_rows(
            rules.approx_frequent_itemsets(spark, str(tmp_path))
        )
    }
    assert estimates.pop(("all",)) == 1 and len(estimates) == 500
    assert 0 < max(abs(support - 0.004) for support in estimates.values()) <= 0.0005


def test_audiences_are_limited_to_top_100_across_tiles(spark, medium_shop, monkeypatch):
    monkeypatch.setattr(merchandising, "_USERS_PER_TILE", 300)
    monkeypatch.setattr(merchandising, "_PRODUCTS_PER_TILE", 500)
    assert_matches_sql(
        factors.product_audiences(spark, medium_shop),
        factors_sql.PRODUCT_AUDIENCES,
        medium_shop,
    )
