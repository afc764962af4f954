"""DuckDB reference SQL for the ``features`` queries."""

from basketloom.plans.shop_sql import BASKETS, PROFILES

ITEM_SUPPORT = f"""
WITH {BASKETS}
SELECT product, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support
FROM lines GROUP BY product"""

TOP_ITEMS = f"""
SELECT (row_number() OVER (ORDER BY basket_count DESC, product))::INT AS rank, *
FROM ({ITEM_SUPPORT}) QUALIFY rank <= 25"""

IMPLICIT_RATINGS = f"""
WITH {BASKETS}
SELECT user_id, product AS product_slug, count(*) AS item_order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS proportion_of_orders
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id, product"""

USER_ITEM_COUNTS = f"SELECT * EXCLUDE (proportion_of_orders) FROM ({IMPLICIT_RATINGS})"

DENSE_IDS = f"""
WITH {BASKETS}
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY entity))::INT AS dense_id
FROM (SELECT 'user' AS kind, user_id AS entity FROM lines UNION SELECT 'item', product FROM lines)
WHERE entity IS NOT NULL"""

ENCODED_RATINGS = f"""
WITH ids AS ({DENSE_IDS})
SELECT users.dense_id AS user_id_int, items.dense_id AS item_id, item_order_count AS historical_ordered_amount,
       (sum(item_order_count) OVER (PARTITION BY user_id))::BIGINT AS total_orders, proportion_of_orders
FROM ({IMPLICIT_RATINGS})
JOIN ids users ON users.kind = 'user' AND users.entity = user_id
JOIN ids items ON items.kind = 'item' AND items.entity = product_slug"""

INTERACTION_STATS = f"""
WITH {BASKETS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT product) AS n_items, count(user_id) AS n_pairs,
       n_pairs / nullif(n_users * n_items, 0) AS density
FROM (SELECT DISTINCT user_id, product FROM lines)"""

PRIMARY_STORES = f"WITH {PROFILES} SELECT * EXCLUDE (total_orders) FROM profiles"

USER_PROFILES = f"WITH {PROFILES} FROM profiles"
