import pytest

from basketloom.operators.splitting import sample_holdout, split_orders
from basketloom.plans.shop import ShopDataset
from tests.helpers import assert_rows_equal, collect_rows


def test_split_is_complete_disjoint_and_independent_of_row_order(spark, small_shop):
    baskets = ShopDataset(spark, small_shop).baskets
    train, test = split_orders(baskets, train_percent=70, seed=1)
    assert_rows_equal(train.union(test), collect_rows(baskets))
    assert train.join(test, "order_id").isEmpty()
    assert train.count() / baskets.count() == pytest.approx(0.7, abs=0.04)
    assert_rows_equal(
        split_orders(baskets.repartition(5), 70, 1)[1], collect_rows(test)
    )
    assert collect_rows(split_orders(baskets, 70, 2)[1]) != collect_rows(test)


def test_smaller_holdout_sample_is_subset_of_larger_sample(spark, small_shop):
    cases = ShopDataset(spark, small_shop).cases().select("order_id")
    small_sample, large_sample = (
        set(collect_rows(sample_holdout(cases.repartition(n // 10), n)))
        for n in (20, 50)
    )
    assert (len(small_sample), len(large_sample)) == (20, 50)
    assert small_sample < large_sample
