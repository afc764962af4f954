import json
from datetime import datetime
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from basketloom.operators import search, storefront
from basketloom.operators.lookups import build_product_lookup, unpack_lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.requests import parse_request_bodies
from basketloom.operators.serving import ProductLists, ServedLists, serve_requests
from tests.helpers import assert_rows_equal, collect_rows
from tests.shops import make_df

NOON = datetime(2026, 1, 1, 12)


def to_recommendations_json(**scores):
    return json.dumps(
        [{"product": product, "score": score} for product, score in scores.items()]
    )


def test_serve_requests_returns_recommendations_or_error_codes(
    spark, diner_catalog, diner_rules
):
    user_lookup = make_df(
        spark,
        [("u1", to_recommendations_json(burger=0.9, soda=0.5, pie=0.10006))],
        "live_user_lists",
    )
    lists = ServedLists.parse(
        user_lookup, build_product_lookup(diner_catalog, diner_rules)
    )
    cases = [
        (("known", "u1", ["burger"]), ("als", None, ["soda", "pie"], [0.5, 0.1001])),
        (
            ("known", "u1", None),
            ("als", None, ["burger", "soda", "pie"], [0.9, 0.5, 0.1001]),
        ),
        (("known", "u9", ["burger"]), ("als", None, [], [])),
        (
            ("anonymous", "u1", ["burger", "fries"]),
            ("mba", None, ["soda", "pie"], [1.35, 0.4]),
        ),
        (
            ("anonymous", None, ["burger", "burger"]),
            ("mba", None, ["fries", "soda", "pie"], [0.6, 0.6, 0.4]),
        ),
        (("anonymous", None, ["tea"]), ("mba", None, [], [])),
        (("known", "", []), (None, "missing_user", [], [])),
        (("known", None, [None]), (None, "bad_cart", [], [])),
        (("anonymous", None, []), (None, "empty_cart", [], [])),
        (("guest", None, [None]), (None, "bad_mode", [], [])),
    ]
    requests = make_df(
        spark,
        [(n, NOON, *request) for n, (request, _) in enumerate(cases)] * 2,
        "recommend_requests",
    )
    expected = [
        (n, request[0], *response) for n, (request, response) in enumerate(cases)
    ]
    assert_rows_equal(serve_requests(requests, lists), expected)


def test_summed_scores_tie_as_decimals_and_handle_extreme_values(spark):
    lookup = [
        ("x", to_recommendations_json(b=0.1, a=0.3, huge=1e300, tiny=1e-40)),
        ("y", to_recommendations_json(b=0.2, c=0.3, tiny=2e-40, nil=0)),
    ]
    cart = make_df(spark, [(1, ["x", "y"])], "id int, cart array<string>")
    scores = dict(
        ProductLists(make_df(spark, lookup, "live_product_lists"))
        .answer(cart, k=9)
        .first()
        .answer
    )
    assert list(scores) == ["huge", "a", "b", "c", "tiny", "nil"]
    assert (scores["b"], scores["tiny"]) == (0.3, 3e-40)


def test_extreme_scores_sum_exactly_in_any_order(either_session):
    lookup = [
        ("x", to_recommendations_json(a=1e30, b=1e-30, c=8e-30)),
        ("y", to_recommendations_json(a=0.5, b=7e-30)),
        ("z", to_recommendations_json(a=-1e30)),
    ]
    carts = make_df(
        either_session,
        list(enumerate(map(list, permutations("xyz")))),
        "id int, cart array<string>",
    )
    recommendations = ProductLists(
        make_df(either_session, lookup, "live_product_lists")
    ).answer(carts)
    assert [row.answer for row in recommendations.collect()] == 6 * [
        [("a", 0.5), ("b", 8e-30), ("c", 8e-30)]
    ]


def test_unpack_lookup_requires_single_valid_json_array_of_objects(spark):
    # Synthetic test data, intentionally malformed.
    valid_json = to_recommendations_json(tea=1)
    malformed = [
        None,
        "",
        valid_json[:-1],
        valid_json[1:-1],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        f"[{valid_json}]",
    ]
    malformed += [
        valid_json.replace('"', "'"),
        '[{"score": NaN}]',
        '[{}, "tea"]',
        "[{}, null]",
        f'{valid_json}],"seal":""}}',
    ]
    parseable_json = ' [{"consequent": null, "product": "caf\\u00e9", "score": 1E-3, "Score": 5}, {}]\n'
    lookup = make_df(
        spark,
        [("bad", text) for text in malformed] + [("good", parseable_json)],
        "live_user_lists",
    )
    assert_rows_equal(
        unpack_lookup(lookup), [("good", 1, "café", 0.001), ("good", 2, "", 0.0)]
    )


def test_field_with_nested_duplicate_keys_is_rejected_as_wrong_type(spark):
    # Synthetic test data.
    duplicate_key_json = '{"a": 1, "a": 2}'
    cases = {
        f'{{"mode": "anonymous", "user_id": {duplicate_key_json}, "cart": ["tea"]}}': "bad_user",
        f'{{"mode": {duplicate_key_json}, "user_id": {duplicate_key_json}}}': "bad_mode",
        f'{{"mode": "known", "user_id": "7", "cart": {duplicate_key_json}}}': "bad_cart",
        f'{{"mode": "anonymous", "cart": ["tea", {duplicate_key_json}]}}': "bad_cart",
        f'{{"mode": "anonymous", "user_id": {duplicate_key_json}': "bad_json",
    }
    assert_rows_equal(
        parse_request_bodies(make_df(spark, list(zip(cases)), "body string"))[
            "body", "error"
        ],
        cases.items(),
    )


def test_parse_request_bodies_validates_json_types(spark):
    # Synthetic test data.
    cases = {
        '{"mode": "known", "user_id": "7", "x": {"a": 1, "a": 2}}': (
            None,
            "known",
            "7",
            [],
        ),
        '{"mode": "anonymous", "mode": "anonymous", "cart": ["1", "1"]}': (
            None,
            "anonymous",
            None,
            ["1", "1"],
        ),
        '{"mode": "known", "user_id": 7}': ("bad_user", None, None, None),
        '{"mode": "anonymous", "cart": [1]}': ("bad_cart", None, None, None),
        '{"mode": "known", "user_id": "7", "cart": null}': (
            "bad_cart",
            None,
            None,
            None,
        ),
        '{"client": {"mode": "known"}}': ("bad_mode", None, None, None),
        '{"mode": "known", "user_id": "7"}}': ("bad_json", None, None, None),
    }
    parsed = parse_request_bodies(make_df(spark, list(zip(cases)), "body string"))
    assert_rows_equal(parsed, [(body, *expected) for body, expected in cases.items()])


@pytest.mark.parametrize(
    "scores, percents",
    [
        ([1.0, 0.5, 0.0], [95, 78, 60]),
        ([0.4], [95]),
        ([0.3009, 0.3], [95, 95]),
        ([0.1, 0.101, 0.1001], [60, 95, 64]),
        ([1e30, 0.5, 0.1], [95, 60, 60]),
        ([1e30, 1e30], [95, 95]),
        ([1.5e308, 0.0, -1.5e308], [95, 78, 60]),
    ],
)
def test_match_percentages(spark, scores, percents):
    response = make_df(spark, [(scores,)], "scores array<double>")
    assert collect_rows(
        response.select(storefront.scale_to_match_percentages("scores"))
    ) == [(percents,)]


def test_subtotals_count_each_product_once(spark, diner_catalog):
    carts = make_df(
        spark,
        [(1, ["burger", "fries", "soda", "soda", "napkin"]), (2, [])],
        "id int, cart array<string>",
    )
    assert_rows_equal(
        storefront.compute_cart_subtotals(carts, diner_catalog),
        [(1, 4, Decimal("13.75")), (2, 0, Decimal("0.00"))],
    )


def test_subtotal_is_null_when_price_overflows(spark):
    products = [
        (str(price), "", str(price), None, price, None) for price in (1.0, 1e17, 1e30)
    ]
    catalog = make_df(spark, products, "product_catalog")
    carts = make_df(
        spark,
        [(1, ["1.0"]), (2, ["1.0", "1e+17"]), (3, ["1.0", "1e+30"])],
        "id int, cart array<string>",
    )
    assert_rows_equal(
        storefront.compute_cart_subtotals(carts, catalog),
        [(1, 1, Decimal("1.00")), (2, 2, None), (3, 2, None)],
    )


def test_categories_may_share_a_priority(spark):
    catalog = make_df(spark, list(zip("dcba")), "category string")
    categories = storefront.list_categories(catalog, {"d": 1, "b": 1, "c": 0})
    assert_rows_equal(categories, [("c", 0, 1), ("b", 1, 2), ("d", 1, 3), ("a", 99, 4)])


def test_empty_search_on_large_catalog_distributes_row_numbering(strained, monkeypatch):
    def checkpoint_spy(df):
        df = checkpoint(df)
        if "in_slice" in df.columns:
            partition_sizes.extend(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return df

    partition_sizes = []
    padded_id = F.format_string("%05d", "id")
    monkeypatch.setattr(search, "checkpoint", checkpoint_spy)
    columns = dict.fromkeys(
        ["product_id", "product_name", "product_slug", "category"], padded_id
    )
    catalog = strained.range(5000).withColumns(columns)
    results = search.search_products(
        make_df(strained, [(1, NOON, "", None)], "product_searches"), catalog
    )
    assert_rows_equal(
        results.select("product_id", "list_pos"),
        [(f"{n:05d}", n + 1) for n in range(5000)],
    )
    assert len(partition_sizes) >= 3 and sum(partition_sizes) == 5000
