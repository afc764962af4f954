"""DuckDB SQL reference queries for the ``evaluation`` plans."""

from basketloom.plans.serving_sql import ANSWERS
from basketloom.plans.shop_sql import (
    BASKETS,
    IS_TRAINING,
    PRODUCT_OFFERS,
    STORED_ENTRIES,
    TRAINING_RULES,
    build_rule_mining_ctes,
    build_cart_scoring_ctes,
)

_SAMPLE_ORDER = "ORDER BY md5('sample:42:' || order_id), order_id"
_HIT_AGGREGATES = "count(*) FILTER (hit_rank <= 5) AS hits, count(*) FILTER (is_covered) AS covered, count(*) AS evaluated"


def _build_outcome_ctes(cases_query: str, rules_table: str = "rules") -> str:
    return f"""
tested AS ({cases_query}), {build_cart_scoring_ctes("SELECT model, order_id, cart FROM tested", rules_table)},
outcomes AS (
    SELECT tested.*, count(consequent) > 0 AS is_covered, min(rank) FILTER (consequent = added) AS hit_rank,
           min(lift_rank) FILTER (consequent = added) AS lift_hit_rank
    FROM tested LEFT JOIN offers ON offers.model = tested.model AND cart_key = order_id GROUP BY ALL
)"""


_SCORED_CASES = f"WITH RECURSIVE {TRAINING_RULES}, {_build_outcome_ctes('SELECT 0 AS model, * FROM cases')}"

SPLIT_ORDERS = f"""
WITH {BASKETS}
SELECT order_id, user_id, basket AS order_product_list, if({IS_TRAINING}, 'train', 'test') AS dataset FROM baskets"""

HOLDOUT_CASES = f"WITH {BASKETS} SELECT order_id, user_id, cart, added FROM cases"

SAMPLED_CASES = f"{HOLDOUT_CASES} {_SAMPLE_ORDER} LIMIT 3000"

ENCODED_CASES = f"""
WITH {BASKETS},
users AS (SELECT user_id, row_number() OVER (ORDER BY user_id NULLS LAST) AS n FROM train GROUP BY user_id),
items AS (SELECT product, row_number() OVER (ORDER BY product) AS n FROM train_lines GROUP BY product)
SELECT order_id, user_id, added, users.n::INT AS user_id_int, items.n::INT AS added_item_id
FROM cases JOIN users USING (user_id) JOIN items ON product = added"""

HOLDOUT_OFFERS = f"""
{_SCORED_CASES}
SELECT order_id, rank, consequent, rule_score, consequent = added AS hit
FROM offers JOIN cases ON cart_key = order_id WHERE rank <= 5"""

CART_HIT_RATE = f"""
{_SCORED_CASES}, tally AS (SELECT {_HIT_AGGREGATES} FROM outcomes)
SELECT 'covered' AS denominator, hits, covered AS evaluated, hits / nullif(covered, 0) AS hit_at_k FROM tally
UNION ALL SELECT 'all', hits, evaluated, hits / greatest(evaluated, 1) FROM tally"""

SAMPLED_CART_HIT_RATE = f"""
{_SCORED_CASES}
SELECT hits, evaluated, hits / greatest(evaluated, 1) AS hit_at_k
FROM (SELECT {_HIT_AGGREGATES} FROM (FROM outcomes {_SAMPLE_ORDER} LIMIT 3000))"""

SERVED_HIT_RATE = f"""
{_SCORED_CASES}, {PRODUCT_OFFERS},
served AS (
    SELECT order_id, consequent,
           row_number() OVER (PARTITION BY order_id ORDER BY round(sum(rule_score), 9) DESC, consequent) AS place
    FROM (SELECT *, unnest(cart) AS product_slug FROM cases) JOIN product_lookup USING (product_slug)
    WHERE NOT list_contains(cart, consequent) GROUP BY order_id, consequent
),
served_outcomes AS (
    SELECT count(consequent) > 0 AS is_covered, min(place) FILTER (consequent = added) AS hit_rank
    FROM cases LEFT JOIN served USING (order_id) GROUP BY order_id
)
SELECT *, hits / greatest(evaluated, 1) AS hit_at_k FROM (
    SELECT 'whole_cart' AS method, {_HIT_AGGREGATES} FROM outcomes UNION ALL SELECT 'served', {_HIT_AGGREGATES} FROM served_outcomes
)"""

HIT_RATE_BY_K = f"""
{_SCORED_CASES}
SELECT *, hits / nullif(covered, 0) AS hit_at_k FROM (
    SELECT metric, k::INT AS k,
           (SELECT count(*) FROM outcomes WHERE if(metric = 'lift', lift_hit_rank, hit_rank) <= k) AS hits,
           (SELECT count(*) FROM outcomes WHERE is_covered) AS covered
    FROM unnest(['confidence', 'lift']) AS metrics(metric), range(1, 11) AS lengths(k)
)"""

HIT_RATE_BY_SEGMENT = f"""
{_SCORED_CASES}
SELECT dimension, coalesce(label, 'unknown') AS segment, {_HIT_AGGREGATES}, hits / nullif(covered, 0) AS hit_at_k
FROM (
    SELECT *, unnest(['store', 'month', 'cart_size']) AS dimension,
           unnest([store_id, strftime(order_date, '%Y-%m'), len(cart)::VARCHAR]) AS label
    FROM outcomes
) GROUP BY dimension, segment"""

HIT_RATE_BY_THRESHOLD = f"""
WITH RECURSIVE {TRAINING_RULES},
grid AS MATERIALIZED (
    SELECT row_number() OVER () AS model, *
    FROM unnest([0.002, 0.005, 0.01]) AS s(min_support), unnest([0, 0.1, 0.3]) AS c(min_confidence)
),
kept AS (
    SELECT grid.model, rules.* EXCLUDE (model)
    FROM grid JOIN rules ON freq >= min_support * n AND freq >= min_confidence * a_freq
),
{_build_outcome_ctes("SELECT model, cases.* FROM grid, cases", "kept")}
SELECT min_support::DOUBLE AS min_support, min_confidence::DOUBLE AS min_confidence,
       (SELECT count(*) FROM kept WHERE kept.model = grid.model) AS rule_count,
       coalesce(hits, 0) AS hits, coalesce(covered, 0) AS covered, coalesce(evaluated, 0) AS evaluated,
       coalesce(hits / evaluated, 0) AS hit_at_k
FROM grid LEFT JOIN (SELECT model, {_HIT_AGGREGATES} FROM outcomes GROUP BY model) USING (model)"""

HIT_RATE_BY_MONTH = f"""
WITH RECURSIVE {BASKETS},
dated AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM baskets WHERE order_date IS NOT NULL),
{build_rule_mining_ctes("SELECT (month + to_months(ahead))::DATE, basket FROM dated, unnest([1, 2, 3]) AS t(ahead)")},
monthly_cases AS (
    SELECT DISTINCT month AS model, order_id, basket[:-2] AS cart, basket[-1] AS added FROM dated WHERE len(basket) > 1
),
{_build_outcome_ctes("FROM monthly_cases")}
SELECT model AS month_start, (SELECT count(*) FROM mined WHERE mined.model = tally.model) AS train_baskets,
       (SELECT count(*) FROM rules WHERE rules.model = tally.model) AS rule_count,
       hits, covered, evaluated, hits / nullif(covered, 0) AS hit_at_k
FROM (SELECT model, {_HIT_AGGREGATES} FROM outcomes GROUP BY model) tally"""

_USER_LIST_OUTCOMES = f"""
WITH {BASKETS}, {STORED_ENTRIES},
listed AS (
    SELECT order_id, bool_or(product = added AND pos <= 5) AS is_hit
    FROM linked JOIN stored_entries ON kind = 'user' AND lookup_key = user_id GROUP BY order_id
)
SELECT count(*) FILTER (is_hit) AS hits, count(*) AS evaluated"""

USER_HIT_RATE = (
    f"{_USER_LIST_OUTCOMES}, hits / nullif(evaluated, 0) AS hit_at_k FROM listed"
)

SAMPLED_USER_HIT_RATE = f"""
{_USER_LIST_OUTCOMES}, hits / greatest(evaluated, 1) AS hit_at_k FROM (FROM listed {_SAMPLE_ORDER} LIMIT 2000)"""

BASELINE_HIT_RATES = f"""
WITH {BASKETS},
popular AS (SELECT product FROM train_lines GROUP BY product ORDER BY count(*) DESC, product LIMIT 5),
favourites AS (
    SELECT user_id, product FROM train_lines GROUP BY user_id, product
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, product) <= 5
)
SELECT *, hits / nullif(evaluated, 0) AS hit_at_k FROM (
    SELECT 'popular' AS baseline, count(*) AS hits FROM linked JOIN popular ON product = added
    UNION ALL
    SELECT 'repeat', count(*) FROM linked JOIN favourites ON favourites.user_id = linked.user_id AND product = added
), (SELECT count(*) AS evaluated FROM linked)"""

HOLDOUT_ATTRITION = f"""
WITH {BASKETS},
judged AS (
    SELECT CASE WHEN len(basket) = 1 THEN 'one_product'
                WHEN user_id IS NULL THEN 'null_user'
                WHEN user_id NOT IN (SELECT user_id FROM train WHERE user_id IS NOT NULL) THEN 'unseen_user'
                WHEN basket[-1] NOT IN (SELECT product FROM train_lines) THEN 'unseen_product'
                ELSE 'evaluable' END AS reached
    FROM (SELECT DISTINCT order_id, user_id, basket FROM baskets WHERE NOT ({IS_TRAINING}))
)
SELECT outcome, count(reached) AS order_count, order_count / nullif((SELECT count(*) FROM judged), 0) AS share
FROM unnest(['one_product', 'null_user', 'unseen_user', 'unseen_product', 'evaluable']) AS outcomes(outcome)
LEFT JOIN judged ON reached = outcome GROUP BY outcome"""

HYBRID_HIT_RATES = f"""
WITH {BASKETS},
asked AS (
    SELECT (order_id, source) AS id, source, user_id, cart
    FROM cases, unnest(['als', 'mba']) AS sources(source) WHERE user_id <> ''
),
{ANSWERS},
listed AS (SELECT id, list(product ORDER BY rank) AS products FROM answers GROUP BY id),
filled AS (
    SELECT added, coalesce(u.products, []) AS own,
           list_filter(p.products, lambda x: NOT list_contains(coalesce(u.products, []), x)) AS others,
           list_concat(own, others)[:5] AS mix,
           CASE len(own) WHEN 0 THEN 'empty' WHEN 5 THEN 'full' ELSE 'short' END AS kind
    FROM cases LEFT JOIN listed u ON u.id = (order_id, 'als') LEFT JOIN listed p ON p.id = (order_id, 'mba')
    WHERE user_id <> ''
)
SELECT segment, count(kind) AS evaluated, count(*) FILTER (len(mix) > len(own)) AS filled,
       count(*) FILTER (list_contains(own, added)) AS user_hits,
       count(*) FILTER (list_contains(mix, added)) AS hybrid_hits,
       user_hits / nullif(evaluated, 0) AS user_hit_at_k, hybrid_hits / nullif(evaluated, 0) AS hybrid_hit_at_k
FROM unnest(['empty', 'short', 'full', 'all']) AS segments(segment)
LEFT JOIN filled ON segment IN (kind, 'all') GROUP BY segment"""

# Release gate columns that do not depend on the newly fitted factors.
RELEASE_COUNTS = f"""
WITH {BASKETS},
asked AS (
    SELECT (order_id, source) AS id, source, user_id, cart, added
    FROM cases, unnest(['als', 'mba']) AS sources(source) WHERE source = 'mba' OR user_id <> ''
),
{ANSWERS},
live AS (
    SELECT asked.source = 'mba' AS by_product, count(product) > 0 AS is_covered, bool_or(product = added) AS is_hit
    FROM asked LEFT JOIN answers USING (id) GROUP BY id, by_product
)
SELECT * EXCLUDE (covered, hits), covered AS product_new_covered, hits AS product_new_hits,
       product_cases > 0 AND hits >= product_live_hits AND 10 * covered >= 9 * product_live_covered AS product_publish
FROM (
    SELECT count(*) FILTER (by_product) AS product_cases,
           count(*) FILTER (by_product AND is_covered) AS product_live_covered,
           count(*) FILTER (by_product AND is_hit) AS product_live_hits,
           count(*) FILTER (NOT by_product) AS user_cases,
           count(*) FILTER (NOT by_product AND is_covered) AS user_live_covered,
           count(*) FILTER (NOT by_product AND is_hit) AS user_live_hits,
           user_live_hits / nullif(user_cases, 0) AS user_live_hit_at_k
    FROM live
), (SELECT covered, hits FROM ({SERVED_HIT_RATE}) WHERE method = 'served')"""
