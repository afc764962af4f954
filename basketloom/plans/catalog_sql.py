"""DuckDB SQL reference queries for the ``catalog`` plans."""

from basketloom.plans.shop_sql import BASKETS, CATEGORY_PRIORITY, PRODUCT_DETAILS

TEMPLATE_CATALOGS = """
SELECT vertical, printf('prod_%04d', place - 1) AS product_id, p.name AS product_name, p.slug AS product_slug,
       p.category, p.base_price, p.popularity_weight::DOUBLE AS popularity_weight
FROM (SELECT vertical, unnest(products) AS p, generate_subscripts(products, 1) AS place FROM shop_templates)"""

AFFINITY_MATRIX = """
WITH categories AS (
    SELECT vertical, unnest(list_distinct(list_transform(products, lambda p: p.category))) AS category
    FROM shop_templates
),
listed AS (
    SELECT vertical, e.category_a AS a, e.category_b AS b, arg_max(e.affinity, place) AS affinity
    FROM (
        SELECT vertical, unnest(affinities) AS e, generate_subscripts(affinities, 1) AS place FROM shop_templates
    ) WHERE e.affinity IS NOT NULL GROUP BY ALL
)
SELECT x.vertical, x.category AS category_a, y.category AS category_b,
       coalesce(own.affinity, reversed.affinity, 0.05) AS affinity
FROM categories x JOIN categories y ON x.vertical = y.vertical
LEFT JOIN listed own ON (own.vertical, own.a, own.b) = (x.vertical, x.category, y.category)
LEFT JOIN listed reversed ON (reversed.vertical, reversed.b, reversed.a) = (x.vertical, x.category, y.category)"""

OBSERVED_AFFINITY = f"""
WITH {BASKETS}, {PRODUCT_DETAILS},
begun AS MATERIALIZED (
    SELECT row_number() OVER () AS id, category AS category_a, basket,
           count(*) OVER (PARTITION BY category) AS first_baskets
    FROM baskets JOIN product_details ON product_slug = basket[1] WHERE category IS NOT NULL
)
SELECT category_a, category AS category_b, count(DISTINCT id) AS pair_baskets, first_baskets,
       pair_baskets / first_baskets AS affinity
FROM (SELECT *, unnest(basket[2:]) AS product_slug FROM begun) JOIN product_details USING (product_slug)
WHERE category IS NOT NULL GROUP BY category_a, category, first_baskets"""

PRODUCT_LISTING = """
SELECT * EXCLUDE (popularity_weight),
       (row_number() OVER (ORDER BY category NULLS LAST, product_name, product_id))::INT AS list_pos
FROM product_catalog"""

CATEGORY_MENU = f"""
SELECT category, {CATEGORY_PRIORITY} AS priority, (row_number() OVER (ORDER BY priority, category))::INT AS list_pos
FROM (SELECT DISTINCT category FROM product_catalog WHERE category IS NOT NULL)"""

SEARCH_RESULTS = f"""
SELECT search_id, product_id, product_slug,
       (row_number() OVER (
           PARTITION BY search_id ORDER BY {CATEGORY_PRIORITY}, category NULLS LAST, product_name, product_id
       ))::INT AS list_pos
FROM (SELECT search_id, coalesce(search_text, '') AS text, coalesce(category, '') AS chosen FROM product_searches)
JOIN product_catalog ON contains(lower(product_name), lower(text)) AND (chosen = '' OR chosen = category)"""
