"""Split orders into training and test sets, and evaluate the models on the test set."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.operators import (
    rule_evaluation,
    served_evaluation,
    splitting,
    user_evaluation,
)
from basketloom.operators.cart_scoring import recommend_for_carts
from basketloom.operators.lookups import parse_lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ratings import build_id_maps
from basketloom.operators.reports import stack
from basketloom.operators.rules import mine_association_rules
from basketloom.plans.shop import ShopDataset

log = logging.getLogger(__name__)


def split_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/test split as two tables and return their orders labeled by ``dataset``."""
    shop = ShopDataset(spark, data_dir)
    store = shop.new_store("split")
    splits = {
        "train": store.replace("train_orders", shop.train),
        "test": store.replace("test_orders", shop.test),
    }
    return stack("dataset", splits).select(
        "order_id", "user_id", BASKET_COLUMN, "dataset"
    )


def holdout_last_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build evaluation cases by holding out the last product of each test order."""
    return ShopDataset(spark, data_dir).cases("user_id")


def link_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases a factor model can score, encoded with training ids. Log evaluable and dropped order counts."""
    shop = ShopDataset(spark, data_dir)
    encoded_cases = splitting.encode_holdout(
        shop.cases("user_id").drop("cart"), build_id_maps(shop.train)
    )
    encoded_cases = checkpoint(
        encoded_cases.select(
            "order_id", "user_id", "added", "user_id_int", "added_item_id"
        )
    )
    n_evaluable = encoded_cases.count()
    n_test_orders = shop.test.select("order_id").distinct().count()
    log.info(
        "%d test orders are evaluable and %d were dropped",
        n_evaluable,
        n_test_orders - n_evaluable,
    )
    return encoded_cases


def holdout_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test orders included in the factor model's Hit@5, and the excluded orders by reason."""
    shop = ShopDataset(spark, data_dir)
    return splitting.summarize_holdout_attrition(shop.train, shop.test)


def sample_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 3,000 evaluation cases."""
    return splitting.sample_holdout(ShopDataset(spark, data_dir).cases("user_id"), 3000)


def recommend_for_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from training orders and recommend five products per test cart; ``hit`` flags the held-out product."""
    shop = ShopDataset(spark, data_dir)
    recommendations = recommend_for_carts(shop.cases(), shop.training_rules)
    return recommendations.withColumn(
        "hit", F.col("consequent") == F.col("added")
    ).drop("added")


def cart_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule model's Hit@5 over carts with at least one recommendation and over all carts."""
    shop = ShopDataset(spark, data_dir)
    return rule_evaluation.cart_hit_rate(shop.cases(), shop.training_rules)


def sampled_cart_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Hit@5 over all carts from a sample of 3,000 cases."""
    shop = ShopDataset(spark, data_dir)
    hit_rates = rule_evaluation.cart_hit_rate(
        splitting.sample_holdout(shop.cases(), 3000), shop.training_rules
    )
    return hit_rates.filter(F.col("denominator") == "all").drop("denominator")


def served_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Hit@5 of the recommendations served to guests with the whole-cart scoring reported in training."""
    shop = ShopDataset(spark, data_dir)
    return rule_evaluation.served_hit_rate(
        shop.cases(), shop.training_rules, shop.catalog
    )


def hit_rate_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hit@1 through Hit@10, ranking by confidence and by lift, to help choose k and the ranking metric."""
    shop = ShopDataset(spark, data_dir)
    return rule_evaluation.hit_rate_by_k(shop.cases(), shop.training_rules)


def hit_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule model's coverage and Hit@5 by store, month and cart size to find underperforming segments."""
    shop = ShopDataset(spark, data_dir)
    return rule_evaluation.hit_rate_by_segment(
        shop.cases("store_id", "order_date"), shop.training_rules
    )


def tune_rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size, coverage and Hit@5 over a 3x3 grid of minimum support and confidence thresholds."""
    shop = ShopDataset(spark, data_dir)
    return rule_evaluation.tune_rule_thresholds(
        shop.cases(),
        mine_association_rules(shop.train),
        supports=(0.002, 0.005, 0.01),
        confidences=(0, 0.1, 0.3),
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's Hit@5 using rules mined from the previous three months."""
    return rule_evaluation.monthly_backtest(
        ShopDataset(spark, data_dir).baskets.select(
            "order_id", "order_date", BASKET_COLUMN
        )
    )


def user_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hit@5 of the live per-user recommendation lists."""
    shop = ShopDataset(spark, data_dir)
    case_counts = splitting.filter_evaluable_cases(shop.counted_cases, shop.train)
    return user_evaluation.compute_user_hit_rate(
        case_counts, parse_lookup(shop.table("live_user_lists"))
    )


def sampled_user_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Hit@5 of the live per-user lists from a sample of 2,000 cases whose user has a non-empty list."""
    shop = ShopDataset(spark, data_dir)
    user_lists = checkpoint(
        parse_lookup(shop.table("live_user_lists")).filter(F.size("entries") > 0)
    )
    cases = splitting.filter_evaluable_cases(
        checkpoint(shop.cases("user_id").drop("cart")), shop.train, among=user_lists
    )
    case_counts = user_evaluation.count_cases(splitting.sample_holdout(cases, 2000))
    return user_evaluation.compute_user_hit_rate(case_counts, user_lists).fillna(0.0)


def hybrid_fallback_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hit@5 when short or missing user lists are padded with recommendations for the cart's products."""
    shop = ShopDataset(spark, data_dir)
    return served_evaluation.evaluate_hybrid_fallback(
        shop.cases("user_id"), shop.served_lists
    )


def baseline_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Hit@5 of the best-seller and repeat-purchase baselines used to benchmark personalized models."""
    shop = ShopDataset(spark, data_dir)
    return user_evaluation.compute_baseline_hit_rates(shop.counted_cases, shop.train)
