"""Compare every query that has a SQL equivalent against DuckDB on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketloom.plans import (
    catalog,
    catalog_sql,
    evaluation,
    evaluation_sql,
    factors,
    factors_sql,
    features,
    features_sql,
    orders,
    orders_sql,
    rules,
    rules_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    orders.prepare_orders: orders_sql.CLEANED_ORDERS,
    orders.prepare_till_orders: orders_sql.CLEANED_TILL_ORDERS,
    orders.drop_empty_baskets: orders_sql.NON_EMPTY_ORDERS,
    orders.dedupe_baskets: orders_sql.ORDERS_WITH_DISTINCT_PRODUCTS,
    orders.map_to_slugs: orders_sql.TILL_ORDERS_AS_SLUGS,
    orders.exclude_items: orders_sql.TILL_ORDERS_WITHOUT_EXTRAS,
    orders.validate_order_source: orders_sql.ORDER_DEFECTS,
    orders.quarantine_till_orders: orders_sql.QUARANTINED_ORDERS,
    orders.unmapped_product_names: orders_sql.UNMAPPED_NAMES,
    catalog.build_catalog: catalog_sql.TEMPLATE_CATALOGS,
    catalog.affinity_matrix: catalog_sql.AFFINITY_MATRIX,
    catalog.observed_category_affinity: catalog_sql.OBSERVED_AFFINITY,
    catalog.list_products: catalog_sql.PRODUCT_LISTING,
    catalog.list_categories: catalog_sql.CATEGORY_MENU,
    catalog.search_products: catalog_sql.SEARCH_RESULTS,
    features.item_support: features_sql.ITEM_SUPPORT,
    features.top_items: features_sql.TOP_ITEMS,
    features.user_item_counts: features_sql.USER_ITEM_COUNTS,
    features.implicit_ratings: features_sql.IMPLICIT_RATINGS,
    features.dense_ids: features_sql.DENSE_IDS,
    features.encode_ratings: features_sql.ENCODED_RATINGS,
    features.interaction_stats: features_sql.INTERACTION_STATS,
    features.primary_store: features_sql.PRIMARY_STORES,
    features.user_profiles: features_sql.USER_PROFILES,
    features.merge_ratings: features_sql.IMPLICIT_RATINGS,
    rules.frequent_itemsets: rules_sql.FREQUENT_ITEMSETS,
    rules.association_rules: rules_sql.ASSOCIATION_RULES,
    rules.multi_consequent_rules: rules_sql.BUNDLE_RULES,
    rules.top_rules: rules_sql.TOP_RULES,
    rules.rule_drift: rules_sql.RULE_DRIFT,
    rules.store_product_lookup: rules_sql.STORE_PRODUCT_OFFERS,
    rules.recommend_for_carts: rules_sql.CART_OFFERS,
    rules.recommend_for_carts_by_lift: rules_sql.CART_OFFERS_BY_LIFT,
    rules.match_rules: rules_sql.RULE_MATCHES,
    rules.score_rules: rules_sql.RULE_SCORES,
    rules.best_rule_per_item: rules_sql.WINNING_RULES,
    rules.predict_carts: rules_sql.CART_PREDICTIONS,
    rules.complete_carts: rules_sql.CART_BUNDLES,
    evaluation.split_orders: evaluation_sql.SPLIT_ORDERS,
    evaluation.holdout_last_item: evaluation_sql.HOLDOUT_CASES,
    evaluation.link_holdout: evaluation_sql.ENCODED_CASES,
    evaluation.holdout_attrition: evaluation_sql.HOLDOUT_ATTRITION,
    evaluation.sample_holdout: evaluation_sql.SAMPLED_CASES,
    evaluation.recommend_for_holdout: evaluation_sql.HOLDOUT_OFFERS,
    evaluation.cart_hit_rate: evaluation_sql.CART_HIT_RATE,
    evaluation.sampled_cart_hit_rate: evaluation_sql.SAMPLED_CART_HIT_RATE,
    evaluation.served_hit_rate: evaluation_sql.SERVED_HIT_RATE,
    evaluation.hit_rate_by_k: evaluation_sql.HIT_RATE_BY_K,
    evaluation.hit_rate_by_segment: evaluation_sql.HIT_RATE_BY_SEGMENT,
    evaluation.tune_rule_thresholds: evaluation_sql.HIT_RATE_BY_THRESHOLD,
    evaluation.monthly_backtest: evaluation_sql.HIT_RATE_BY_MONTH,
    evaluation.user_hit_rate: evaluation_sql.USER_HIT_RATE,
    evaluation.sampled_user_hit_rate: evaluation_sql.SAMPLED_USER_HIT_RATE,
    evaluation.hybrid_fallback_hit_rate: evaluation_sql.HYBRID_HIT_RATES,
    evaluation.baseline_hit_rates: evaluation_sql.BASELINE_HIT_RATES,
    factors.recommend_for_all_users: factors_sql.TOP_PRODUCTS,
    factors.recommend_for_users: factors_sql.TOP_PRODUCTS_OF_ACTIVE_USERS,
    factors.similar_products: factors_sql.SIMILAR_PRODUCTS,
    factors.product_audiences: factors_sql.PRODUCT_AUDIENCES,
    factors.sync_user_lookup: factors_sql.SYNCED_USER_ENTRIES,
    serving.parse_request_bodies: serving_sql.PARSED_BODIES,
    serving.unpack_lookup: serving_sql.LOOKUP_ENTRIES,
    serving.serve_known: serving_sql.USER_ANSWERS,
    serving.serve_anonymous: serving_sql.GUEST_ANSWERS,
    serving.serve_requests: serving_sql.RESPONSES,
    serving.recommendation_cards: serving_sql.CARDS,
    serving.cart_subtotals: serving_sql.CART_SUBTOTALS,
    serving.current_carts: serving_sql.CURRENT_CARTS,
    serving.serve_cart_changes: serving_sql.IMPRESSIONS,
    serving.recommendation_uptake: serving_sql.CONVERSION_RATES,
    serving.list_users: serving_sql.USER_PICKER,
    serving.lookup_profiles: serving_sql.REQUESTER_PROFILES,
    serving.audit_lookups: serving_sql.LOOKUP_AUDIT,
    serving.catalog_coverage: serving_sql.CATALOG_COVERAGE,
    streams.stream_clean_orders: streams_sql.DISTINCT_CLEANED_ORDERS,
    streams.stream_weekly_support: streams_sql.WEEKLY_SUPPORT,
    streams.stream_user_profiles: features_sql.USER_PROFILES,
    streams.stream_pair_rules: streams_sql.PAIR_RULES,
    streams.stream_current_carts: serving_sql.CURRENT_CARTS,
    streams.serve_stream: serving_sql.RESPONSES,
    streams.stream_serving_health: streams_sql.SERVING_HEALTH,
    streams.stream_predict_carts: rules_sql.CART_OFFERS,
}
# The edge-case dataset (odd_shop) exercises the large-table code paths; the others exercise the small-table paths.
SESSION_FIXTURE_BY_SHOP = {
    "small_shop": "spark",
    "odd_shop": "strained",
    "empty_shop": "spark",
}


def check(query, spark, data_dir):
    result = query(spark, data_dir)
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected checks concurrently, since each uses only one or two cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(5)
    yield {
        (case["query"], case["shop"]): pool.submit(
            check,
            case["query"],
            get_fixture(SESSION_FIXTURE_BY_SHOP[case["shop"]]),
            get_fixture(case["shop"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("shop", SESSION_FIXTURE_BY_SHOP)
def test_query_matches_sql(checks, query, shop):
    checks[query, shop].result()
