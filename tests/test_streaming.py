"""Test that streaming jobs match their batch results regardless of micro-batch boundaries or restarts."""

import pyarrow.parquet as pq
import pytest
from basketloom.plans import features_sql, rules_sql, serving_sql, streams_sql
from basketloom.plans.shop import ShopDataset
from basketloom.sources.readers import stream_table, get_table_path
from basketloom.streaming.carts import CurrentCartsJob, build_range_filter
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
from tests.helpers import assert_matches_sql, assert_rows_equal, get_physical_plan

# Maps each job to its input table, required fixtures and the SQL for its expected result.
JOBS = {
    CleanOrdersJob: ("raw_orders", [], streams_sql.DISTINCT_CLEANED_ORDERS),
    WeeklySupportJob: ("raw_orders", [], streams_sql.WEEKLY_SUPPORT),
    UserProfilesJob: ("raw_orders", [], features_sql.USER_PROFILES),
    PairRulesJob: ("raw_orders", [], streams_sql.PAIR_RULES),
    CurrentCartsJob: ("cart_events", ["catalog"], serving_sql.CURRENT_CARTS),
    ServeRequestsJob: ("recommend_requests", ["lists"], serving_sql.RESPONSES),
    ServingHealthJob: ("recommend_requests", ["lists"], streams_sql.SERVING_HEALTH),
    PredictCartsJob: ("recommend_requests", ["model_path"], rules_sql.CART_OFFERS),
}


@pytest.fixture
def catalog(spark, odd_shop):
    return ShopDataset(spark, odd_shop).catalog


@pytest.fixture
def lists(spark, odd_shop):
    return ShopDataset(spark, odd_shop).served_lists


def inject_failure_after_write(job):
    """Patch the job to fail after writing a micro-batch but before Spark commits it."""
    original_store = job.store

    def store_and_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise RuntimeError("stopped")

    job.store = store_and_fail
    return job


def test_forty_batches_with_restart_use_rocksdb_state_and_compact_output(
    spark, odd_shop, tmp_path
):
    raw_orders = pq.read_table(get_table_path(odd_shop, "raw_orders"))
    input_dir = tmp_path / "raw_orders.parquet"
    input_dir.mkdir()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    stream = stream_table(session, str(tmp_path), "raw_orders", files_per_batch=1)
    for file_indices in (range(23), range(23, 40)):
        for file_index in file_indices:
            pq.write_table(
                raw_orders.take(list(range(file_index, len(raw_orders), 40))),
                input_dir / f"{file_index}.parquet",
            )
        job = CleanOrdersJob(session, str(tmp_path / "job"))
        query = job.start(stream, availableNow=True)
        query.awaitTermination()
    assert_matches_sql(job.result(), streams_sql.DISTINCT_CLEANED_ORDERS, odd_shop)
    assert (
        query.lastProgress.batchId == 39
        and len(job.tables.table("cleaned_orders").current_paths()) == 5
    )
    assert all(
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )


def test_range_filter_selects_batch_id_ranges_with_predicate_pushdown(spark, tmp_path):
    spark.range(10_000).write.parquet(str(tmp_path / "ids"))
    batch_keys = spark.createDataFrame([(3,), (5,), (9000,)], "id long")
    filtered = spark.read.parquet(str(tmp_path / "ids")).filter(
        build_range_filter(batch_keys, "id")
    )
    assert_rows_equal(filtered, [(3,), (4,), (5,), (9000,)])
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(id," in get_physical_plan(
        filtered
    )
