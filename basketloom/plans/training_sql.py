"""DuckDB reference queries for the ``training`` results."""

from basketloom.plans.shop_sql import (
    IS_TRAINING,
    PRODUCT_OFFERS,
    STORED_ENTRIES,
    TRAINING_RULES,
    build_rule_mining_ctes,
    build_till_basket_ctes,
)

PRODUCT_LOOKUP = (
    f"WITH RECURSIVE {TRAINING_RULES}, {PRODUCT_OFFERS} FROM product_lookup"
)

TILL_PRODUCT_LOOKUP = f"""
WITH RECURSIVE {build_till_basket_ctes()}, {build_rule_mining_ctes(f"SELECT 0, basket FROM till_baskets WHERE {IS_TRAINING}")},
{PRODUCT_OFFERS} FROM product_lookup"""

PUBLISHED_COUNTS = """
SELECT 'product_catalog' AS table_name, count(*) AS row_count FROM product_catalog
UNION ALL SELECT 'mba_recommendations', count(*) FROM live_product_lists
UNION ALL SELECT 'als_recommendations', count(*) FROM live_user_lists
UNION ALL SELECT 'user_profiles', count(DISTINCT user_id) FROM raw_orders"""

RETRAINED_COUNTS = f"""
WITH RECURSIVE {TRAINING_RULES}, {PRODUCT_OFFERS}
SELECT 'product_catalog' AS table_name, count(*) AS row_count, 0 AS entry_count FROM product_catalog
UNION ALL SELECT 'mba_recommendations', count(DISTINCT product_slug), count(*) FROM product_lookup
UNION ALL SELECT 'user_profiles', count(DISTINCT user_id), 0 FROM raw_orders
UNION ALL
SELECT 'als_recommendations', count(DISTINCT user_id), count(DISTINCT user_id) * least(5, count(DISTINCT product))
FROM lines WHERE user_id IS NOT NULL"""

PRODUCT_LOOKUP_CHANGES = f"""
WITH RECURSIVE {TRAINING_RULES}, {PRODUCT_OFFERS}, {STORED_ENTRIES},
served AS (
    SELECT product_slug, coalesce(list(product ORDER BY pos) FILTER (pos IS NOT NULL), []) AS old
    FROM live_product_lists LEFT JOIN stored_entries ON kind = 'product' AND lookup_key = product_slug GROUP BY ALL
),
trained AS (SELECT product_slug, list(consequent ORDER BY rank) AS new FROM product_lookup GROUP BY ALL)
SELECT product_slug, CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(len(old), 0)::INT AS old_size, coalesce(len(new), 0)::INT AS new_size,
       coalesce(len(list_intersect(old, new)), 0)::INT AS kept, coalesce(old[1] <> new[1], true) AS top_changed
FROM served FULL JOIN trained USING (product_slug)"""

REPAIRED_ENTRIES = f"""
WITH {STORED_ENTRIES}, on_sale AS (SELECT product_slug FROM product_catalog),
firsts AS (
    FROM stored_entries
    WHERE product IN (FROM on_sale) AND (kind = 'user' OR lookup_key IN (FROM on_sale) AND product <> lookup_key)
    QUALIFY row_number() OVER (PARTITION BY kind, lookup_key, product ORDER BY score DESC, pos) = 1
)
SELECT * REPLACE ((row_number() OVER (PARTITION BY kind, lookup_key ORDER BY score DESC, pos))::INT AS pos)
FROM firsts"""
