"""Hit@k for per-user recommendations: how often an order's held-out product is in its user's top k.

These functions take the output of ``count_cases``. Pre-aggregating limits join skew: even a shared account with a
large fraction of all orders contributes no more rows to a join than there are products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ranking import top_k_per_group
from basketloom.operators.ratings import count_purchases
from basketloom.operators.reports import stack


def count_cases(cases: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``n_cases`` per ``user_id``, held-out product ``added`` and ``extra_keys``, and checkpoint for reuse."""
    return checkpoint(
        cases.groupBy("user_id", "added", *extra_keys).agg(
            F.count("*").alias("n_cases")
        )
    )


def compute_user_hit_rate(
    case_counts: DataFrame, user_lists: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(hits, evaluated, hit_at_k)`` for cases whose user has ``entries``. Cart products are not excluded."""
    top_products = user_lists.filter(F.size("entries") > 0).select(
        "user_id", F.slice("entries.product", 1, k).alias("offered")
    )
    return _aggregate_hit_rate(case_counts.join(top_products, "user_id"))


def compute_baseline_hit_rates(
    case_counts: DataFrame, train: DataFrame, k: int = 5
) -> DataFrame:
    """Compute baseline Hit@k for best sellers (``popular``) and each user's most purchased products (``repeat``).

    As with a factor model, only cases whose user and held-out product appear in the training set are evaluated.
    """
    purchase_counts = checkpoint(
        count_purchases(train).toDF("user_id", "added", "times")
    )
    product_sales = checkpoint(
        purchase_counts.groupBy("added").agg(F.sum("times").alias("times"))
    )
    sort_order = [F.desc("times"), F.asc("added")]
    products_agg = F.collect_list("added").alias("offered")
    user_top_products = (
        top_k_per_group(purchase_counts, ["user_id"], k, *sort_order)
        .groupBy("user_id")
        .agg(products_agg)
    )
    repeat_cases = (
        Lookup(product_sales, "added")
        .join(case_counts, "semi")
        .join(user_top_products, "user_id")
    )
    popular_cases = repeat_cases.withColumn(
        "offered",
        product_sales.orderBy(*sort_order).limit(k).agg(products_agg).scalar(),
    )
    return stack(
        "baseline",
        {
            "popular": _aggregate_hit_rate(popular_cases),
            "repeat": _aggregate_hit_rate(repeat_cases),
        },
    )


def compare_models(
    case_counts: DataFrame, user_lists: DataFrame, train: DataFrame
) -> DataFrame:
    """Count hits for the rule model, the per-user lists and both, segmented by the user's training order count.

    ``case_counts`` must include the rule model's ``hit_rank`` as an extra grouping key.
    """
    order_count = F.count("*")
    history_segment = (
        F.when(order_count < 5, "light")
        .when(order_count < 20, "regular")
        .otherwise("heavy")
    )
    is_rule_hit = F.col("hit_rank").isNotNull()
    is_factor_hit = F.array_contains("entries.product", F.col("added"))
    hit_conditions = {
        "rule_hits": is_rule_hit,
        "factor_hits": is_factor_hit,
        "both_hits": is_rule_hit & is_factor_hit,
    }
    return (
        case_counts.join(
            train.groupBy("user_id").agg(history_segment.alias("history")), "user_id"
        )
        .join(user_lists, "user_id", "left")
        .groupBy("history")
        .agg(
            F.sum("n_cases").alias("evaluated"),
            *[
                _count_cases_where(is_hit).alias(name)
                for name, is_hit in hit_conditions.items()
            ]
        )
    )


def _count_cases_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("n_cases"))))


def _aggregate_hit_rate(case_counts: DataFrame) -> DataFrame:
    is_hit = F.array_contains("offered", F.col("added"))
    totals = case_counts.agg(
        _count_cases_where(is_hit).alias("hits"),
        _count_cases_where(F.lit(True)).alias("evaluated"),
    )
    return totals.withColumn("hit_at_k", F.try_divide("hits", "evaluated"))
