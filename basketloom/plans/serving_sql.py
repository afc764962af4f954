"""DuckDB reference SQL for the ``serving`` queries."""

from basketloom.plans.shop_sql import (
    BASKETS,
    PRODUCT_DETAILS,
    PROFILES,
    REQUEST_CARTS,
    STORED_ENTRIES,
)

# Ranks recommendations per request. Requires an ``asked`` table with columns (id, source, user_id, cart).
ANSWERS = f"""
{STORED_ENTRIES},
answers AS (
    SELECT id, source, (row_number() OVER (PARTITION BY id ORDER BY pos))::INT AS rank, product, score
    FROM asked JOIN stored_entries ON kind = 'user' AND lookup_key = user_id
    WHERE source = 'als' AND NOT list_contains(cart, product) QUALIFY rank <= 5
    UNION ALL
    SELECT id, source, (row_number() OVER (PARTITION BY id ORDER BY total DESC, product))::INT AS rank,
           product, total::VARCHAR::DOUBLE
    FROM (
        SELECT id, source, product, sum(score::VARCHAR::DECIMAL(38, 24)) AS total
        FROM (SELECT *, unnest(list_distinct(cart)) AS held FROM asked WHERE source = 'mba')
        JOIN stored_entries ON kind = 'product' AND lookup_key = held
        WHERE NOT list_contains(cart, product) GROUP BY ALL
    ) QUALIFY rank <= 5
)"""

RESPONSE_TABLES = f"""
asked AS (
    SELECT DISTINCT request_id AS id, requested_at, mode, user_id, coalesce(cart, []) AS cart,
           CASE WHEN coalesce(mode, '') NOT IN ('known', 'anonymous') THEN 'bad_mode'
                WHEN list_count(cart) < len(cart) THEN 'bad_cart'
                WHEN mode = 'known' AND coalesce(user_id, '') = '' THEN 'missing_user'
                WHEN mode = 'anonymous' AND coalesce(len(cart), 0) = 0 THEN 'empty_cart' END AS error,
           CASE WHEN error IS NULL THEN if(mode = 'known', 'als', 'mba') END AS source
    FROM recommend_requests
),
{ANSWERS},
served AS (SELECT * REPLACE (floor(score * 10000 + 0.5) / 10000 AS score) FROM answers),
responses AS (
    SELECT id AS request_id, requested_at, mode, source, error,
           coalesce(products, []) AS products, coalesce(scores, []) AS scores
    FROM asked LEFT JOIN (
        SELECT id, list(product ORDER BY rank) AS products, list(score ORDER BY rank) AS scores FROM served GROUP BY id
    ) USING (id)
)"""

# Replays each cart's events one at a time, in event-time order.
_CART_REPLAY_CTES = """
numbered AS MATERIALIZED (
    SELECT *, product_slug IN (SELECT product_slug FROM product_catalog) AS on_sale,
           row_number() OVER (PARTITION BY cart_id ORDER BY event_time, event_id) AS step
    FROM (SELECT DISTINCT * FROM cart_events)
),
replay(cart_id, step, previous, cart) AS (
    SELECT DISTINCT cart_id, 0::BIGINT, []::VARCHAR[], []::VARCHAR[] FROM cart_events
    UNION ALL
    SELECT e.cart_id, e.step, cart,
           CASE WHEN event_type = 'clear' THEN []
                WHEN event_type = 'remove' THEN list_filter(cart, lambda held: held IS DISTINCT FROM product_slug)
                WHEN event_type = 'add' AND on_sale AND NOT list_contains(cart, product_slug)
                    THEN list_append(cart, product_slug)
                ELSE cart END
    FROM replay JOIN numbered e ON e.cart_id = replay.cart_id AND e.step = replay.step + 1
)"""

_IMPRESSION_CTES = f"""
WITH changes AS (
    WITH RECURSIVE {_CART_REPLAY_CTES}
    SELECT event_id AS id, cart_id, user_id, cart, if(user_id <> '', 'als', 'mba') AS source,
           lead(if(event_type = 'add', product_slug, NULL)) OVER (PARTITION BY cart_id ORDER BY step) AS next_added
    FROM replay JOIN numbered USING (cart_id, step) WHERE cart <> previous
),
asked AS (FROM changes WHERE len(cart) > 0), {ANSWERS}"""

PARSED_BODIES = """
WITH judged AS (
    SELECT call_id, TRY_CAST(body AS JSON) AS sent, sent ->> '$.mode' AS sent_mode,
           CASE WHEN json_type(sent) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN coalesce(sent_mode, '') NOT IN ('known', 'anonymous') THEN 'bad_mode'
                WHEN json_type(sent, '$.user_id') NOT IN ('VARCHAR', 'NULL') THEN 'bad_user'
                WHEN json_type(sent, '$.cart') <> 'ARRAY'
                    OR len(list_filter(json_type(sent, '$.cart[*]'), lambda t: t <> 'VARCHAR')) > 0 THEN 'bad_cart'
                WHEN sent_mode = 'known' AND coalesce(sent ->> '$.user_id', '') = '' THEN 'missing_user'
                WHEN sent_mode = 'anonymous' AND coalesce(json_array_length(sent, '$.cart'), 0) = 0
                    THEN 'empty_cart' END AS error
    FROM request_bodies
)
SELECT call_id, error, NULL AS mode, NULL AS user_id, NULL AS cart FROM judged WHERE error IS NOT NULL
UNION ALL
SELECT call_id, error, sent_mode, sent ->> '$.user_id', sent ->> '$.cart[*]' FROM judged WHERE error IS NULL"""

LOOKUP_ENTRIES = f"WITH {STORED_ENTRIES} FROM stored_entries"

_ALL_ANSWERS = (
    f"WITH {RESPONSE_TABLES} SELECT id AS request_id, rank, product, score FROM answers"
)

USER_ANSWERS = f"{_ALL_ANSWERS} WHERE source = 'als'"

GUEST_ANSWERS = f"{_ALL_ANSWERS} WHERE source = 'mba'"

RESPONSES = f"WITH {RESPONSE_TABLES} SELECT * EXCLUDE (requested_at) FROM responses"

CARDS = f"""
WITH {RESPONSE_TABLES}, {PRODUCT_DETAILS},
spans AS (
    SELECT *, (score * 10000)::BIGINT AS units, units - min(units) OVER (PARTITION BY id) AS lead,
           max(units) OVER (PARTITION BY id) - min(units) OVER (PARTITION BY id) AS span
    FROM served
)
SELECT id AS request_id, rank, product, coalesce(product_name, product) AS product_name,
       coalesce(base_price, 0) AS price, score,
       if(span < 10, 95, floor(60 + 35 * lead / span + 0.5))::INT AS match_percent
FROM spans LEFT JOIN product_details ON product_slug = product"""

CART_SUBTOTALS = f"""
WITH {REQUEST_CARTS}, {PRODUCT_DETAILS},
priced AS (
    SELECT request_id, sum(base_price::VARCHAR::DECIMAL(38, 20)) AS total
    FROM (SELECT request_id, unnest(products) AS product_slug FROM request_carts)
    JOIN product_details USING (product_slug) WHERE isfinite(base_price) GROUP BY request_id
)
SELECT request_id, coalesce(len(products), 0)::INT AS item_count, coalesce(total, 0)::DECIMAL(18, 2) AS subtotal
FROM request_carts LEFT JOIN priced USING (request_id)"""

CURRENT_CARTS = f"WITH RECURSIVE {_CART_REPLAY_CTES} SELECT cart_id, arg_max(cart, step) AS cart FROM replay GROUP BY cart_id"

IMPRESSIONS = f"""
{_IMPRESSION_CTES} SELECT id AS event_id, rank, cart_id, source, product, score FROM answers JOIN asked USING (id, source)"""

CONVERSION_RATES = f"""
{_IMPRESSION_CTES}
SELECT source, rank, count(*) AS shown, count(*) FILTER (product = next_added) AS taken, taken / shown AS uptake
FROM answers JOIN asked USING (id, source) GROUP BY source, rank"""

USER_PICKER = f"""
WITH {PROFILES}
SELECT user_id, primary_store, total_orders
FROM live_user_lists LEFT JOIN profiles USING (user_id) ORDER BY user_id LIMIT 20"""

REQUESTER_PROFILES = f"""
WITH {PROFILES}
FROM (SELECT DISTINCT user_id FROM recommend_requests WHERE user_id IS NOT NULL) LEFT JOIN profiles USING (user_id)"""

LOOKUP_AUDIT = f"""
WITH {STORED_ENTRIES},
expected AS (
    SELECT 'product' AS kind, product_slug AS lookup_key FROM product_catalog
    UNION SELECT 'user', user_id FROM raw_orders WHERE user_id IS NOT NULL
),
stale AS (FROM stored_lists ANTI JOIN expected USING (kind, lookup_key)),
missing AS (FROM expected ANTI JOIN stored_lists USING (kind, lookup_key)),
unreadable AS (FROM stored_lists ANTI JOIN stored_entries USING (kind, lookup_key)),
rises AS (FROM stored_entries QUALIFY score > lag(score) OVER (PARTITION BY kind, lookup_key ORDER BY pos)),
retired AS (FROM stored_entries ANTI JOIN product_catalog ON product = product_slug)
SELECT audited AS kind,
       (SELECT count(*) FROM stored_lists WHERE kind = audited) AS list_count,
       (SELECT count(*) FROM stale WHERE kind = audited) AS stale_keys,
       (SELECT count(*) FROM missing WHERE kind = audited) AS missing_keys,
       (SELECT count(*) FROM unreadable WHERE kind = audited) AS empty_lists,
       (SELECT count(DISTINCT lookup_key) FROM rises WHERE kind = audited) AS unsorted_lists,
       (SELECT count(*) FROM stored_entries WHERE kind = audited) AS entry_count,
       (SELECT count(*) FROM retired WHERE kind = audited) AS unknown_entries
FROM unnest(['product', 'user']) AS kinds(audited)"""

CATALOG_COVERAGE = f"""
WITH {BASKETS}, {RESPONSE_TABLES}
SELECT product_slug,
       (SELECT count(*) FROM lines WHERE product = product_slug) AS basket_count,
       (SELECT count(DISTINCT id) FROM served WHERE product = product_slug AND source = 'als') AS known_served,
       (SELECT count(DISTINCT id) FROM served WHERE product = product_slug AND source = 'mba') AS anonymous_served,
       (SELECT count(*) FROM served WHERE product = product_slug AND rank = 1) AS first_served
FROM (SELECT DISTINCT product_slug FROM product_catalog)"""
