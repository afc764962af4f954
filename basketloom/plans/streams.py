"""Run each streaming job over all available data in its source table and return the output."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.rule_model import RuleModel
from basketloom.plans.shop import ShopDataset
from basketloom.sources.folders import make_scratch_path
from basketloom.sources.readers import stream_table
from basketloom.streaming.carts import CurrentCartsJob
from basketloom.streaming.orders import (
    CleanOrdersJob,
    PairRulesJob,
    UserProfilesJob,
    WeeklySupportJob,
)
from basketloom.streaming.requests import (
    PredictCartsJob,
    ServeRequestsJob,
    ServingHealthJob,
)


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the order stream."""
    job = CleanOrdersJob(spark, make_scratch_path(spark, "clean-orders"))
    return job.drain(stream_table(spark, data_dir, "raw_orders"))


def stream_weekly_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly support per product, including late-arriving orders."""
    job = WeeklySupportJob(spark, make_scratch_path(spark, "weekly-support"))
    return job.drain(stream_table(spark, data_dir, "raw_orders"))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update user profiles from the order stream."""
    job = UserProfilesJob(spark, make_scratch_path(spark, "user-profiles"))
    return job.drain(stream_table(spark, data_dir, "raw_orders"))


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update product-to-product association rules between training runs."""
    job = PairRulesJob(spark, make_scratch_path(spark, "pair-rules"))
    return job.drain(stream_table(spark, data_dir, "raw_orders"))


def stream_current_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current contents of each cart from the cart event stream."""
    job = CurrentCartsJob(
        spark,
        make_scratch_path(spark, "current-carts"),
        ShopDataset(spark, data_dir).catalog,
    )
    return job.drain(stream_table(spark, data_dir, "cart_events"))


def serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request from the serving lookup tables."""
    job = ServeRequestsJob(
        spark,
        make_scratch_path(spark, "responses"),
        ShopDataset(spark, data_dir).served_lists,
    )
    return job.drain(stream_table(spark, data_dir, "recommend_requests"))


def stream_serving_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour, source and outcome (rejected, empty, short or full)."""
    job = ServingHealthJob(
        spark,
        make_scratch_path(spark, "serving-health"),
        ShopDataset(spark, data_dir).served_lists,
    )
    return job.drain(stream_table(spark, data_dir, "recommend_requests"))


def stream_predict_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rule model, then use it to score the full cart of each request."""
    model_path = make_scratch_path(spark, "rule-model")
    RuleModel(ShopDataset(spark, data_dir).scoring_rules).save(model_path)
    job = PredictCartsJob(spark, make_scratch_path(spark, "cart-scores"), model_path)
    return job.drain(stream_table(spark, data_dir, "recommend_requests"))
