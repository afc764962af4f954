"""Train, tune, refresh and score the factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.concurrency import side_by_side
from basketloom.jobs.refresh import upsert_lookup
from basketloom.operators import merchandising, tuning, user_evaluation
from basketloom.operators.cart_scoring import RuleIndex
from basketloom.operators.factors import FactorModel, FactorTrainer, warm_start
from basketloom.operators.lookups import unpack_lookup, build_user_lookup
from basketloom.operators.ranking import explode_with_rank
from basketloom.operators.ratings import compute_implicit_ratings
from basketloom.operators.reports import stack
from basketloom.operators.rule_evaluation import with_outcomes
from basketloom.operators.splitting import encode_holdout
from basketloom.operators.vector_search import find_approx_top_products
from basketloom.plans.shop import ShopDataset
from basketloom.sources.folders import make_scratch_path


def fit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS and return a vector of ten latent factors for each user and product with ratings."""
    trainer = FactorTrainer(ShopDataset(spark, data_dir).baskets)
    model, (user_counts, product_counts) = trainer.fit(), trainer.rating_counts()
    factors_by_side = {
        "user": user_counts.join(model.users, "user_id"),
        "product": product_counts.join(model.products, "product_slug"),
    }
    return stack(
        "side",
        {
            side: df.toDF("entity", "n_ratings", "features")
            for side, df in factors_by_side.items()
        },
    )


def fit_als_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS with ratings weighted by purchase count and return each training user's top five products."""
    model = FactorTrainer(ShopDataset(spark, data_dir).train, weight="count").fit()
    return _explode_user_lists(model.recommend_for_all_users())


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ALS rank and iteration count for Hit@5 over 20 trials and return the trial log."""
    shop = ShopDataset(spark, data_dir)
    return tuning.trial_log(spark, tuning.tune_als(shop.train, shop.cases("user_id")))


def recommend_for_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training orders, save and reload the model, and recommend products for users in the test set."""
    shop = ShopDataset(spark, data_dir)
    model_path = make_scratch_path(spark, "factor-model")
    FactorTrainer(shop.train).fit().save(model_path)
    model = FactorModel.load(spark, model_path)
    return _explode_user_lists(
        model.recommend_for_users(encode_holdout(shop.counted_cases, model.ids))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule and factor models on the same test orders, segmented by the user's training order count."""
    shop = ShopDataset(spark, data_dir)
    training_tasks = [
        lambda: FactorTrainer(shop.train).fit(),
        lambda: RuleIndex(shop.training_rules),
    ]
    model, rule_index = side_by_side(spark, training_tasks)
    case_counts = user_evaluation.count_cases(
        with_outcomes(shop.cases("user_id"), rule_index), "hit_rank"
    )
    return user_evaluation.compare_models(
        encode_holdout(case_counts, model.ids),
        model.recommend_for_all_users(),
        shop.train,
    )


def recommend_for_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all users with the saved model, write the user lookup table and return its entries."""
    shop = ShopDataset(spark, data_dir)
    lookup = build_user_lookup(shop.saved_model.recommend_for_all_users())
    return unpack_lookup(
        shop.new_store("score").replace("als_recommendations", lookup), "rank"
    )


def recommend_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the saved model to score only the signed-in users who requested recommendations."""
    return _explode_user_lists(
        _recommend_for_active_users(ShopDataset(spark, data_dir))
    )


def sync_user_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert active users' new recommendations into a copy of the live lookup; return its entries with their origin."""
    shop = ShopDataset(spark, data_dir)
    target_table = shop.new_store("sync").table("als_recommendations")
    target_table.replace(shop.table("live_user_lists"))
    merged = upsert_lookup(
        target_table, build_user_lookup(_recommend_for_active_users(shop)), "user_id"
    )
    return unpack_lookup(merged).select("user_id", "pos", "product", "score", "origin")


def approx_user_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top five products per user without scoring every user-product pair."""
    model = ShopDataset(spark, data_dir).saved_model
    return _explode_user_lists(find_approx_top_products(model.users, model.products))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five most similar products per catalog product, even those too rare for a rule; return them exploded."""
    shop = ShopDataset(spark, data_dir)
    neighbors = merchandising.similar_products(_get_catalog_product_factors(shop))
    related_products = shop.new_store("similar").replace(
        "related_products", neighbors, "product_slug"
    )
    return explode_with_rank(
        related_products, "entries", "product_slug"
    ).withColumnRenamed("score", "similarity")


def product_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a campaign audience for each catalog product: the 100 highest-scoring users who have never bought it."""
    shop = ShopDataset(spark, data_dir)
    return merchandising.product_audiences(
        shop.saved_model.users, _get_catalog_product_factors(shop), shop.baskets
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for buyers missing from the saved model, without retraining it."""
    shop = ShopDataset(spark, data_dir)
    return _explode_factors(
        shop.saved_model.fold_in(compute_implicit_ratings(shop.baskets)), "user_id"
    )


def warm_start_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the saved model for three iterations on current orders, save it and return its product vectors."""
    shop = ShopDataset(spark, data_dir)
    model = warm_start(
        compute_implicit_ratings(shop.baskets), shop.saved_model.products
    )
    model.save(make_scratch_path(spark, "factor-model"))
    return _explode_factors(model.products, "product_slug")


def _get_catalog_product_factors(shop: ShopDataset) -> DataFrame:
    return shop.saved_model.products.join(shop.catalog, "product_slug", "semi")


def _recommend_for_active_users(shop: ShopDataset) -> DataFrame:
    return shop.saved_model.recommend_for_users(
        shop.requests.filter(F.col("mode") == "known")
    )


def _explode_user_lists(user_lists: DataFrame) -> DataFrame:
    return explode_with_rank(user_lists, "entries", "user_id")


def _explode_factors(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(
        key, F.posexplode("features").alias("dim", "factor")
    ).withColumn("dim", F.col("dim") + 1)
