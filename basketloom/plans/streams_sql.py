"""DuckDB reference queries for the ``streams`` results that have no batch equivalent."""

from basketloom.plans.orders_sql import CLEANED_ORDERS
from basketloom.plans.serving_sql import RESPONSE_TABLES
from basketloom.plans.shop_sql import ALL_RULES, BASKETS

DISTINCT_CLEANED_ORDERS = f"SELECT DISTINCT * FROM ({CLEANED_ORDERS})"

WEEKLY_SUPPORT = f"""
WITH {BASKETS},
weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, basket, count(*) OVER (PARTITION BY week_start) AS n
    FROM baskets WHERE order_date IS NOT NULL
)
SELECT week_start, product, count(*) AS basket_count, count(*) / n AS support
FROM (SELECT *, unnest(basket) AS product FROM weekly) GROUP BY week_start, product, n"""

PAIR_RULES = f"""
WITH RECURSIVE {ALL_RULES}
SELECT antecedent[1] AS antecedent, consequent, freq AS pair_count, confidence, lift
FROM rules WHERE len(rules.antecedent) = 1"""

SERVING_HEALTH = f"""
WITH {RESPONSE_TABLES}
SELECT date_trunc('hour', requested_at) AS hour_start, coalesce(source, 'none') AS source,
       coalesce(error, CASE len(products) WHEN 0 THEN 'empty' WHEN 5 THEN 'full' ELSE 'short' END) AS outcome,
       count(*) AS request_count
FROM responses GROUP BY ALL"""
