"""DuckDB CTEs and expressions shared by the other ``_sql`` modules. They favour readability over performance."""


def build_distinct_products_expr(products_col: str) -> str:
    """Build an expression that removes nulls and duplicates from a list, preserving first-occurrence order."""
    return f"list_filter({products_col}, lambda x, i: x IS NOT NULL AND list_position({products_col}, x) = i)"


CHECKOUT_EXTRAS = "('Carrier Bag', 'Gift Receipt', 'Bottle Deposit')"
CATEGORY_PRIORITY = "coalesce(list_position(['Teas', 'Roastery', 'Grains', 'Preserves'], category) - 1, 99)"
IS_TRAINING = "('0x' || md5('42:' || coalesce(order_id, ''))[:8])::BIGINT % 100 < 80"

BASKETS = f"""
baskets AS (
    SELECT order_id, user_id, order_date, store_id, {build_distinct_products_expr("products")} AS basket
    FROM raw_orders WHERE len(basket) > 0
),
lines AS (SELECT order_id, user_id, order_date, unnest(basket) AS product FROM baskets),
train AS (FROM baskets WHERE {IS_TRAINING}),
train_lines AS (FROM lines WHERE {IS_TRAINING}),
cases AS (
    SELECT DISTINCT order_id, user_id, order_date, store_id, basket[:-2] AS cart, basket[-1] AS added
    FROM baskets WHERE NOT ({IS_TRAINING}) AND len(basket) > 1
),
linked AS (
    FROM cases WHERE user_id IN (SELECT user_id FROM train) AND added IN (SELECT product FROM train_lines)
)"""


def build_till_basket_ctes(
    predicate: str = f"product_name NOT IN {CHECKOUT_EXTRAS}",
) -> str:
    """Build CTEs that filter till line items by ``predicate``, map names to slugs and group them into baskets."""
    return f"""
till_slugs AS (
    SELECT order_id, user_id, order_date, store_id, product_slug, min(place) AS place
    FROM (SELECT *, unnest(products) AS product_name, generate_subscripts(products, 1) AS place FROM till_orders)
    JOIN product_catalog USING (product_name)
    WHERE {predicate}
    GROUP BY ALL
),
till_baskets AS (
    SELECT order_id, user_id, order_date, store_id, list(product_slug ORDER BY place, product_slug) AS basket
    FROM till_slugs GROUP BY ALL
)"""


REQUEST_CARTS = f"""
request_carts AS (
    SELECT DISTINCT request_id, cart AS sent_cart, {build_distinct_products_expr("cart")} AS products FROM recommend_requests
)"""

PRODUCT_DETAILS = """
product_details AS (
    FROM product_catalog
    QUALIFY row_number() OVER (
        PARTITION BY product_slug ORDER BY category DESC NULLS FIRST, product_name DESC, product_id DESC
    ) = 1
)"""

PROFILES = """
profiles AS (
    SELECT user_id, store_id AS primary_store, count(*) AS store_visits,
           (sum(count(*)) OVER (PARTITION BY user_id))::BIGINT AS total_orders
    FROM raw_orders WHERE user_id IS NOT NULL GROUP BY user_id, store_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, store_id NULLS LAST) = 1
)"""

STORED_ENTRIES = """
stored_lists AS (
    SELECT 'product' AS kind, product_slug AS lookup_key, recommendations FROM live_product_lists
    UNION ALL SELECT 'user', user_id, recommendations FROM live_user_lists
),
stored_objects AS (
    SELECT kind, lookup_key, unnest(objects) AS entry, generate_subscripts(objects, 1)::INT AS pos
    FROM (SELECT *, json_extract(TRY_CAST(recommendations AS JSON), '$[*]') AS objects FROM stored_lists)
    WHERE len(list_filter(objects, lambda entry: json_type(entry) <> 'OBJECT')) = 0
),
stored_entries AS (
    SELECT kind, lookup_key, pos,
           coalesce(entry ->> 'consequent', entry ->> 'product', '') AS product,
           coalesce(entry ->> 'rule_score', entry ->> 'score', '0')::DOUBLE AS score
    FROM stored_objects
)"""


def build_rule_mining_ctes(baskets_query: str) -> str:
    """Build per-model ``itemsets`` and ``rules`` CTEs from a ``(model, basket)`` query. Requires WITH RECURSIVE."""
    return f"""
mined AS MATERIALIZED (
    SELECT model, basket, row_number() OVER () AS id, count(*) OVER (PARTITION BY model) AS n
    FROM ({baskets_query}) AS given(model, basket)
),
singles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY model, item) AS freq
    FROM (SELECT model, n, id, unnest(basket) AS item FROM mined)
    QUALIFY freq >= 5 AND 500 * freq >= n
),
occurrences(model, n, id, items, freq) AS (
    SELECT model, n, id, [item], freq FROM singles
    UNION ALL
    SELECT o.model, o.n, o.id, list_append(o.items, s.item),
           count(*) OVER (PARTITION BY o.model, o.items, s.item) AS together
    FROM occurrences o JOIN singles s ON s.id = o.id AND s.item > o.items[-1]
    QUALIFY together >= 5 AND 500 * together >= o.n
),
itemsets AS MATERIALIZED (SELECT DISTINCT model, n, items, freq FROM occurrences),
rules AS MATERIALIZED (
    SELECT x.model, a.items AS antecedent, x.consequent, x.n, x.freq, a.freq AS a_freq, c.freq AS c_freq,
           x.freq / a.freq AS confidence, x.freq * x.n / (a.freq * c.freq) AS lift, x.freq / x.n AS support
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets) x
    JOIN itemsets a ON a.model = x.model AND a.items = list_filter(x.items, lambda item: item <> x.consequent)
    JOIN itemsets c ON c.model = x.model AND c.items = [x.consequent]
)"""


def build_cart_scoring_ctes(carts_query: str, rules_table: str = "rules") -> str:
    """Build ``matches`` and ``offers`` CTEs for a ``(model, cart_key, cart)`` query, ranked by confidence and by lift."""
    return f"""
matches AS (
    SELECT *, shared * shared / (len(antecedent) * size) AS match_score,
           freq * shared * shared / (a_freq * len(antecedent) * size) AS by_confidence,
           freq * n * shared * shared / (a_freq * c_freq * len(antecedent) * size) AS by_lift
    FROM (
        SELECT model, cart_key, len(cart) AS size, antecedent, consequent, n, freq, a_freq, c_freq,
               count(*) AS shared
        FROM (SELECT *, unnest(cart) AS item FROM ({carts_query}) AS given(model, cart_key, cart))
        JOIN (SELECT *, unnest(antecedent) AS item FROM {rules_table}) USING (model, item)
        WHERE NOT list_contains(cart, consequent)
        GROUP BY ALL
    )
),
offers AS (
    SELECT model, cart_key, consequent, max(by_confidence) AS rule_score, max(by_lift) AS lift_score,
           (row_number() OVER (PARTITION BY model, cart_key ORDER BY rule_score DESC, consequent))::INT AS rank,
           (row_number() OVER (PARTITION BY model, cart_key ORDER BY lift_score DESC, consequent))::INT AS lift_rank
    FROM matches GROUP BY model, cart_key, consequent
)"""


PRODUCT_OFFERS = """
product_offers AS (
    SELECT model, product_slug, consequent, max(freq / (a_freq * len(antecedent))) AS rule_score,
           (row_number() OVER (PARTITION BY model, product_slug ORDER BY rule_score DESC, consequent))::INT AS rank
    FROM (SELECT *, unnest(antecedent) AS product_slug FROM rules)
    GROUP BY model, product_slug, consequent QUALIFY rank <= 5
),
product_lookup AS (
    SELECT product_slug, rank, consequent, rule_score
    FROM product_offers WHERE product_slug IN (SELECT product_slug FROM product_catalog)
)"""

ALL_RULES = f"{BASKETS}, {build_rule_mining_ctes('SELECT 0, basket FROM baskets')}"
TRAINING_RULES = f"{BASKETS}, {build_rule_mining_ctes('SELECT 0, basket FROM train')}"
