"""DuckDB reference SQL for the ``factors`` queries that can be computed from the saved factor vectors."""

from basketloom.plans.shop_sql import STORED_ENTRIES

_IS_VALID_VECTOR = (
    "len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16"
)

TOP_PRODUCTS = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product))::INT AS rank, product, score
FROM (
    SELECT user_id, product_slug AS product, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM (FROM user_factors WHERE {_IS_VALID_VECTOR}) u, (FROM product_factors WHERE {_IS_VALID_VECTOR}) p
) QUALIFY rank <= 5"""

TOP_PRODUCTS_OF_ACTIVE_USERS = f"""
FROM ({TOP_PRODUCTS}) WHERE user_id IN (SELECT user_id FROM recommend_requests WHERE mode = 'known')"""

SYNCED_USER_ENTRIES = f"""
WITH {STORED_ENTRIES}, fresh AS ({TOP_PRODUCTS_OF_ACTIVE_USERS})
SELECT user_id, rank AS pos, product, score,
       if(user_id IN (SELECT user_id FROM live_user_lists), 'updated', 'inserted') AS origin
FROM fresh
UNION ALL
SELECT lookup_key, pos, product, score, 'kept'
FROM stored_entries WHERE kind = 'user' AND lookup_key NOT IN (SELECT user_id FROM fresh)"""

_CATALOG_PRODUCT_FACTORS = f"""
on_sale AS MATERIALIZED (
    SELECT product_slug, features::DOUBLE[] AS vector FROM product_factors
    WHERE {_IS_VALID_VECTOR} AND product_slug IN (SELECT product_slug FROM product_catalog)
)"""

SIMILAR_PRODUCTS = f"""
WITH {_CATALOG_PRODUCT_FACTORS}, measured AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS size FROM on_sale WHERE size > 0)
SELECT product_slug,
       (row_number() OVER (PARTITION BY product_slug ORDER BY round(similarity, 9) DESC, product))::INT AS rank,
       product, similarity
FROM (
    SELECT a.product_slug, b.product_slug AS product,
           list_dot_product(a.vector, b.vector) / a.size / b.size AS similarity
    FROM measured a JOIN measured b ON a.product_slug <> b.product_slug
) QUALIFY rank <= 5"""

PRODUCT_AUDIENCES = f"""
WITH {_CATALOG_PRODUCT_FACTORS}
SELECT product_slug, (row_number() OVER (PARTITION BY product_slug ORDER BY score DESC, user_id))::INT AS rank,
       user_id, score
FROM (
    SELECT product_slug, user_id, list_dot_product(features::DOUBLE[], vector) AS score
    FROM (FROM user_factors WHERE {_IS_VALID_VECTOR}), on_sale
) ANTI JOIN (SELECT user_id, unnest(products) AS product_slug FROM raw_orders) USING (user_id, product_slug)
QUALIFY rank <= 100"""
