import pytest
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.operators import cleaning, quality
from basketloom.sources.readers import read_orders
from basketloom.sources.schemas import SchemaError
from tests.helpers import assert_rows_equal, collect_rows
from tests.shops import make_df

TICKETS_SCHEMA = "order_id string, products array<string>"


def test_cleaning_drops_duplicate_items_excluded_items_and_empty_orders(diner_baskets):
    baskets = dict(collect_rows(diner_baskets.select("order_id", BASKET_COLUMN)))
    assert sorted(baskets) == [f"o0{i}" for i in range(1, 9)]
    assert baskets["o02"] == ["burger", "fries"]
    assert baskets["o03"] == ["burger", "soda"]


def test_cleaning_is_idempotent(diner_baskets):
    recleaned_df = cleaning.clean_orders(
        diner_baskets.withColumnRenamed(BASKET_COLUMN, "products"), ["ketchup"]
    )
    assert_rows_equal(recleaned_df, collect_rows(diner_baskets))


def test_map_to_slugs_matches_names_exactly_and_preserves_order(spark, diner_catalog):
    orders_df = make_df(
        spark,
        [("a", ["Soda", "Napkin", None, "Burger", "Soda"]), ("b", ["burger", "Soda "])],
        TICKETS_SCHEMA,
    )
    assert_rows_equal(
        cleaning.map_to_slugs(orders_df, diner_catalog), [("a", ["soda", "burger"])]
    )


def test_multi_row_order_is_merged_by_earliest_position(spark, diner_catalog):
    orders_df = make_df(
        spark,
        [(None, ["Wrap", "Pie", "Tea"]), (None, ["Tea", "Fries"])],
        TICKETS_SCHEMA,
    )
    assert_rows_equal(
        cleaning.map_to_slugs(orders_df, diner_catalog),
        [(None, ["tea", "wrap", "fries", "pie"])],
    )


def test_exclusions_match_product_names_not_slugs(spark, diner_catalog):
    orders_df = make_df(spark, [("a", ["Tea", "Pie"])], TICKETS_SCHEMA)
    assert_rows_equal(
        cleaning.clean_orders(orders_df, ["Tea", "pie"], diner_catalog),
        [("a", ["pie"])],
    )


def test_quarantine_reports_first_reason_and_keeps_duplicates(spark, diner_catalog):
    baskets = {
        "a": None,
        "b": [None],
        "c": ["Tea", None],
        "d": ["Tea", "tea"],
        "kept": ["Napkin", "Pie"],
    }
    orders_df = make_df(spark, [*baskets.items(), ("d", baskets["d"])], TICKETS_SCHEMA)
    expected = [
        ("a", 0, "null_basket"),
        ("b", 1, "empty_basket"),
        ("c", 2, "all_excluded"),
    ]
    rejected_df = quality.quarantine(orders_df, diner_catalog, ["Tea"]).drop("products")
    assert_rows_equal(rejected_df, expected + [("d", 2, "all_unknown")] * 2)


def test_read_orders_allows_missing_store_id_and_extra_columns(spark, diner_orders):
    diner_orders.drop("store_id").withColumn(
        "channel", F.lit("web")
    ).createOrReplaceTempView("web_orders")
    orders_df = read_orders(spark, "web_orders")
    violation_counts = dict(collect_rows(quality.count_quality_violations(orders_df)))
    assert "channel" in cleaning.clean_orders(orders_df).columns
    assert {name: count for name, count in violation_counts.items() if count} == {
        "rows": 11,
        "null_store": 11,
        "empty_basket": 2,
        "repeated_product": 1,
    }


def test_read_orders_reports_all_schema_errors(spark, diner_orders):
    diner_orders.drop("user_id").withColumn(
        "products", F.lit("burger")
    ).createOrReplaceTempView("flat_orders")
    with pytest.raises(
        SchemaError,
        match="'user_id' is missing.*'products' is string, expected array<string>",
    ):
        read_orders(spark, "flat_orders")
