"""DuckDB reference SQL for the ``rules`` queries."""

from basketloom.plans.shop_sql import (
    ALL_RULES,
    BASKETS,
    PRODUCT_OFFERS,
    REQUEST_CARTS,
    build_rule_mining_ctes,
    build_cart_scoring_ctes,
)

_SCORED_REQUESTS = f"""
WITH RECURSIVE {ALL_RULES}, {REQUEST_CARTS}, {build_cart_scoring_ctes("SELECT 0, request_id, products FROM request_carts")}"""

FREQUENT_ITEMSETS = (
    f"WITH RECURSIVE {ALL_RULES} SELECT items, freq, freq / n AS support FROM itemsets"
)

ASSOCIATION_RULES = f"WITH RECURSIVE {ALL_RULES} SELECT antecedent, consequent, confidence, lift, support FROM rules"

BUNDLE_RULES = f"""
WITH RECURSIVE {ALL_RULES}
SELECT a.items AS antecedents, c.items AS consequents, x.freq / a.freq AS confidence,
       x.freq * x.n / (a.freq * c.freq) AS lift, x.freq / x.n AS support
FROM itemsets x
JOIN itemsets a ON len(a.items) < len(x.items) AND list_has_all(x.items, a.items)
JOIN itemsets c ON c.items = list_filter(x.items, lambda item: NOT list_contains(a.items, item))"""

TOP_RULES = f"""
SELECT (row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedent, consequent))::INT AS rank, *
FROM ({ASSOCIATION_RULES}) QUALIFY rank <= 20"""

RULE_DRIFT = f"""
WITH RECURSIVE {BASKETS},
{build_rule_mining_ctes("SELECT order_date >= '2025-07-01', basket FROM baskets WHERE order_date IS NOT NULL")}
SELECT antecedent, consequent, CASE WHEN count(*) = 2 THEN 'kept' WHEN max(model) THEN 'new' ELSE 'gone' END AS status,
       max(confidence) FILTER (NOT model) AS old_confidence, max(confidence) FILTER (model) AS new_confidence
FROM rules GROUP BY antecedent, consequent"""

STORE_PRODUCT_OFFERS = f"""
WITH RECURSIVE {BASKETS}, {build_rule_mining_ctes("SELECT store_id, basket FROM baskets WHERE store_id IS NOT NULL")},
{PRODUCT_OFFERS}
SELECT model AS store_id, product_slug, rank, consequent, rule_score FROM product_offers"""

CART_OFFERS = f"""
{_SCORED_REQUESTS} SELECT cart_key AS request_id, rank, consequent, rule_score FROM offers WHERE rank <= 5"""

CART_OFFERS_BY_LIFT = f"""
{_SCORED_REQUESTS}
SELECT cart_key AS request_id, lift_rank AS rank, consequent, lift_score AS rule_score
FROM offers WHERE lift_rank <= 5"""

RULE_MATCHES = f"""
{_SCORED_REQUESTS} SELECT cart_key AS request_id, antecedent, consequent, shared::INT AS shared FROM matches"""

RULE_SCORES = f"""
{_SCORED_REQUESTS}
SELECT cart_key AS request_id, antecedent, consequent, match_score, by_confidence AS rule_score FROM matches"""

WINNING_RULES = f"""
{_SCORED_REQUESTS}
SELECT cart_key AS request_id, consequent, count(*) OVER (PARTITION BY cart_key, consequent) AS matching_rules,
       antecedent, shared::INT AS shared, match_score, by_confidence AS rule_score
FROM matches
QUALIFY row_number() OVER (PARTITION BY cart_key, consequent ORDER BY by_confidence DESC, antecedent) = 1"""

CART_PREDICTIONS = f"""
{_SCORED_REQUESTS}
SELECT request_id, sent_cart AS cart, coalesce(names, []) AS recommendations, coalesce(scores, []) AS rule_score
FROM request_carts LEFT JOIN (
    SELECT cart_key, list(consequent ORDER BY rank) AS names, list(rule_score ORDER BY rank) AS scores
    FROM offers WHERE rank <= 5 GROUP BY cart_key
) ON cart_key = request_id"""


def _build_bundle_step_ctes(step: int, carts_table: str) -> str:
    return f"""
step_{step} AS (
    WITH {build_cart_scoring_ctes(f"SELECT 0, request_id, products FROM {carts_table}")}
    SELECT request_id, {step} AS step, consequent AS product, offers.rule_score,
           list_append(products, consequent) AS products
    FROM offers JOIN {carts_table} ON cart_key = request_id WHERE rank = 1
)"""


CART_BUNDLES = f"""
WITH RECURSIVE {ALL_RULES}, {REQUEST_CARTS},
{_build_bundle_step_ctes(1, "request_carts")}, {_build_bundle_step_ctes(2, "step_1")}, {_build_bundle_step_ctes(3, "step_2")}
SELECT * EXCLUDE (products) FROM (FROM step_1 UNION ALL FROM step_2 UNION ALL FROM step_3)"""
