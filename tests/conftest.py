"""Spark session and dataset fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.cleaning import clean_orders
from basketloom.operators.itemsets import SupportThreshold
from basketloom.operators.joins import BROADCAST_LIMIT_SETTING
from basketloom.operators.partitions import checkpoint
from basketloom.operators.rules import mine_association_rules
from basketloom.session import create_local_session
from tests.shops import (
    DINER_CATALOG,
    DINER_ORDERS,
    make_df,
    make_edge_case_shop_rows,
    write_shop,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session(cores=8)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session that forces large-table code paths: no broadcasts, no partition coalescing and tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session", params=["spark", "strained"])
def either_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_folders() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_folders) -> str:
    return str(data_folders / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_folders) -> str:
    return str(data_folders / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd_shop"), make_edge_case_shop_rows())


@pytest.fixture(scope="session")
def empty_shop(spark, tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture(scope="session", params=["medium_shop", "odd_shop", "empty_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def diner_catalog(spark) -> DataFrame:
    return make_df(spark, DINER_CATALOG, "product_catalog")


@pytest.fixture(scope="session")
def diner_orders(spark) -> DataFrame:
    return make_df(spark, DINER_ORDERS, "raw_orders")


@pytest.fixture(scope="session")
def diner_baskets(diner_orders) -> DataFrame:
    return clean_orders(diner_orders, exclude=["ketchup"])


@pytest.fixture(scope="session")
def diner_rules(diner_baskets) -> DataFrame:
    return checkpoint(
        mine_association_rules(diner_baskets, SupportThreshold(min_count=2))
    )
