"""Check that physical plans prune columns, minimize shuffles and avoid quadratic operations."""

import re

import pytest

from basketloom.plans import catalog, evaluation, factors, features, rules, serving
from tests.helpers import get_physical_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (evaluation.recommend_for_holdout, 1),
        (rules.complete_carts, 1),
        (rules.best_rule_per_item, 1),
        (serving.serve_anonymous, 1),
        (serving.serve_requests, 2),
        (serving.cart_subtotals, 1),
        (features.implicit_ratings, 2),
        (factors.approx_user_top_k, 0),
        (catalog.search_products, 0),
    ],
)
def test_final_plan_has_expected_shuffle_count(spark, small_shop, query, shuffles):
    plan = get_physical_plan(query(spark, small_shop))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_scan_prunes_unused_columns(spark, small_shop):
    assert "ReadSchema: struct<user_id:string,store_id:string>" in get_physical_plan(
        features.user_profiles(spark, small_shop)
    )


def test_request_mode_filter_is_pushed_down(spark, small_shop):
    assert "EqualTo(mode,known)" in get_physical_plan(
        serving.serve_known(spark, small_shop)
    )


@pytest.mark.parametrize("session, most_jobs", [("spark", 45), ("strained", 110)])
def test_recommend_for_holdout_stays_within_job_limit(
    request, small_shop, session, most_jobs
):
    spark = request.getfixturevalue(session)
    job_group = f"flagship in {session}"
    spark.sparkContext.setJobGroup(job_group, job_group)
    try:
        evaluation.recommend_for_holdout(spark, small_shop).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))
        <= most_jobs
    )
