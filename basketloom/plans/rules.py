"""Mine frequent itemsets and association rules, and use them to score carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import cart_scoring, itemsets, rules
from basketloom.operators.cleaning import clean_orders
from basketloom.operators.product_offers import mine_product_offers
from basketloom.operators.rule_model import RuleModel
from basketloom.plans.shop import ShopDataset
from basketloom.sources.folders import make_scratch_path


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets with a minimum support of 0.2% and a minimum count of five baskets."""
    return itemsets.frequent_itemsets(ShopDataset(spark, data_dir).baskets).drop(
        "n_baskets"
    )


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a sample of bounded size."""
    row_key = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    orders = (
        ShopDataset(spark, data_dir)
        .table("raw_orders")
        .select(row_key.alias("row_key"), "products")
    )
    return itemsets.approx_frequent_itemsets(
        clean_orders(orders), "row_key", expected_baskets=orders.count()
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with a single consequent."""
    return ShopDataset(spark, data_dir).rules.drop(*rules.COUNTS)


def multi_consequent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rules with one or more products in the consequent, for bundle offers."""
    bundle_rules = rules.derive_multi_consequent_rules(
        itemsets.frequent_itemsets(ShopDataset(spark, data_dir).baskets)
    )
    return bundle_rules.drop(*rules.COUNTS).withColumnsRenamed(
        {"antecedent": "antecedents", "consequent": "consequents"}
    )


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rules by confidence, then lift."""
    return rules.get_top_rules(association_rules(spark, data_dir))


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added rules, removed rules and confidence changes between the first and second half of 2025."""
    return rules.detect_rule_drift(
        ShopDataset(spark, data_dir).baskets, first_new_day="2025-07-01"
    )


def store_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommendations per store and product, using rules mined separately for each store."""
    baskets = ShopDataset(spark, data_dir).baskets.filter(F.col("store_id").isNotNull())
    return mine_product_offers(baskets, by=["store_id"])


def recommend_for_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommendations for each request's cart, scored by confidence."""
    shop = ShopDataset(spark, data_dir)
    return cart_scoring.recommend_for_carts(shop.carts, shop.scoring_rules)


def recommend_for_carts_by_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recommendations per cart by lift, which favours strong associations over popularity."""
    shop = ShopDataset(spark, data_dir)
    return cart_scoring.recommend_for_carts(
        shop.carts, shop.scoring_rules, metric="lift"
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rules for each cart, with the number of antecedent products in the cart."""
    return _score_rule_matches(ShopDataset(spark, data_dir)).select(
        "request_id", "antecedent", "consequent", "shared"
    )


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cart-rule match, without filtering to the best rule per product."""
    scored = _score_rule_matches(ShopDataset(spark, data_dir))
    return scored.select(
        "request_id", "antecedent", "consequent", "match_score", "rule_score"
    )


def best_rule_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count, top-scoring rule and score components for each cart and candidate product."""
    shop = ShopDataset(spark, data_dir)
    return cart_scoring.best_rule_per_item(shop.carts, shop.rules)


def predict_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the rule model, then predict for every cart. Unmatched carts get an empty prediction."""
    shop = ShopDataset(spark, data_dir)
    path = make_scratch_path(spark, "rule-model")
    RuleModel(shop.scoring_rules).save(path)
    return RuleModel.load(spark, path).predict(shop.carts, "request_id")


def complete_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an add-on bundle of up to three products for each cart."""
    shop = ShopDataset(spark, data_dir)
    return cart_scoring.RuleIndex(shop.scoring_rules).complete(shop.carts)


def _score_rule_matches(shop: ShopDataset) -> DataFrame:
    return cart_scoring.score_rules(cart_scoring.match_rules(shop.carts, shop.rules))
