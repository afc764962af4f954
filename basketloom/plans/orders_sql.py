"""DuckDB reference SQL for the ``orders`` queries."""

from basketloom.plans.shop_sql import (
    BASKETS,
    CHECKOUT_EXTRAS,
    build_distinct_products_expr,
    build_till_basket_ctes,
)

CLEANED_ORDERS = f"WITH {BASKETS} SELECT * EXCLUDE (basket), basket AS order_product_list FROM baskets"

CLEANED_TILL_ORDERS = f"""
WITH {build_till_basket_ctes()} SELECT * EXCLUDE (basket), basket AS order_product_list FROM till_baskets"""

NON_EMPTY_ORDERS = "FROM raw_orders WHERE list_count(products) > 0"

ORDERS_WITH_DISTINCT_PRODUCTS = f"SELECT * REPLACE ({build_distinct_products_expr('products')} AS products) FROM raw_orders"

TILL_ORDERS_AS_SLUGS = f"WITH {build_till_basket_ctes('true')} SELECT * EXCLUDE (basket), basket AS products FROM till_baskets"

TILL_ORDERS_WITHOUT_EXTRAS = f"""
FROM (
    SELECT * REPLACE (list_filter({build_distinct_products_expr("products")}, lambda x: x NOT IN {CHECKOUT_EXTRAS}) AS products)
    FROM till_orders
) WHERE len(products) > 0"""

ORDER_DEFECTS = """
WITH reused AS (
    SELECT order_id FROM (SELECT DISTINCT order_id, user_id, order_date, store_id FROM till_orders)
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
),
counts AS (
    SELECT count(*) AS "rows",
           count(*) FILTER (order_id IS NULL) AS null_order_id,
           count(*) FILTER (order_date IS NULL) AS null_date,
           count(*) FILTER (store_id IS NULL) AS null_store,
           count(*) FILTER (coalesce(user_id, '') = '') AS blank_user,
           count(*) FILTER (coalesce(len(products), 0) = 0) AS empty_basket,
           count(*) FILTER (list_count(products) < len(products)) AS null_product,
           count(*) FILTER (list_unique(products) < list_count(products)) AS repeated_product,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM till_orders)) AS repeated_row,
           count(*) FILTER (order_id IN (FROM reused)) AS reused_order_id
    FROM till_orders
)
UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE row_count"""

QUARANTINED_ORDERS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM till_orders),
names AS (FROM (SELECT id, unnest(products) AS name FROM numbered) WHERE name NOT IN {CHECKOUT_EXTRAS})
SELECT order_id, user_id, order_date, store_id, coalesce(len(products), 0)::INT AS entry_count,
       CASE WHEN products IS NULL THEN 'null_basket'
            WHEN list_count(products) = 0 THEN 'empty_basket'
            WHEN id NOT IN (SELECT id FROM names) THEN 'all_excluded'
            ELSE 'all_unknown' END AS reason
FROM numbered WHERE id NOT IN (SELECT id FROM names JOIN product_catalog ON name = product_name)"""

UNMAPPED_NAMES = f"""
SELECT product_name, count(*) AS row_count, count(DISTINCT store_id) AS store_count, max(order_date) AS last_seen
FROM (SELECT store_id, order_date, unnest(list_distinct(products)) AS product_name FROM till_orders)
WHERE product_name NOT IN {CHECKOUT_EXTRAS} AND product_name NOT IN (SELECT product_name FROM product_catalog)
GROUP BY product_name"""
