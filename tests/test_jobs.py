import json
from dataclasses import replace

import pytest

from basketloom import cli
from basketloom.jobs.intake import check_source
from basketloom.jobs.settings import Settings
from basketloom.operators.ratings import compute_implicit_ratings
from basketloom.plans import features_sql, orders_sql
from basketloom.plans.shop import ShopDataset
from basketloom.sources.readers import get_table_path
from basketloom.sources.tables import FolderTable
from tests.helpers import assert_matches_sql, collect_rows, run_sql


@pytest.fixture
def settings(odd_shop, tmp_path):
    inputs = {
        "source": get_table_path(odd_shop, "raw_orders"),
        "catalog": get_table_path(odd_shop, "product_catalog"),
    }
    return Settings(str(tmp_path / "output"), trials=2, **inputs)


def stop(_):
    raise RuntimeError("stopped")


def test_check_source_reports_defects_and_quarantines_invalid_orders(spark, odd_shop):
    workspace = ShopDataset(spark, odd_shop).new_workspace("check", "till_orders")
    report = check_source(workspace)
    assert report["defects"] == dict(
        collect_rows(run_sql(orders_sql.ORDER_DEFECTS, odd_shop))
    )
    assert report["quarantined_orders"] == len(
        run_sql(orders_sql.QUARANTINED_ORDERS, odd_shop)
    )
    assert_matches_sql(
        workspace.tables.read("unmapped_product_names"),
        orders_sql.UNMAPPED_NAMES,
        odd_shop,
    )


def test_cli_retrain_runs_end_to_end_from_template(spark, small_shop, tmp_path, capsys):
    (tmp_path / "shop.toml").write_text(f"""
        output = "{tmp_path / "output"}"
        templates = "{get_table_path(small_shop, "shop_templates")}"
        vertical = "florist"
        order_count = 2000
        user_count = 40
        end_date = 2026-02-01
        min_transactions = 10
        trials = 1
    """)
    cli.main(["retrain", str(tmp_path / "shop.toml")])
    reports = json.loads(capsys.readouterr().out)
    assert reports["prepare"] == {"raw_orders": 2000, "cleaned_orders": 2000}
    assert reports["rules"]["min_support"] == 0.005
    assert reports["rules"]["hit_at_k"]["all"] > 5 / 29
    assert (
        reports["publish"]["product_catalog"],
        reports["publish"]["als_recommendations"],
    ) == (31, 40)


def test_cli_lists_queries_and_writes_query_result(spark, odd_shop, tmp_path, capsys):
    cli.main(["queries"])
    assert "The 25 products with the most support." in capsys.readouterr().out
    cli.main(["query", "top_items", odd_shop, "--to", str(tmp_path)])
    assert_matches_sql(
        FolderTable(spark, str(tmp_path / "top_items")).read(),
        features_sql.TOP_ITEMS,
        odd_shop,
    )
