"""Train/test splitting, and holdout evaluation cases built from the test orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN, explode_basket, prepend_null
from basketloom.functions.hashing import percent_bucket, salted_md5
from basketloom.operators.cleaning import distinct_orders
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ratings import IdMaps


def split_orders(
    baskets: DataFrame, train_percent: int = 80, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split orders into training and test sets by hashing the order ID, so duplicates land in the same set."""
    is_train = percent_bucket("order_id", seed) < train_percent
    return baskets.filter(is_train), baskets.filter(~is_train)


def holdout_last_item(baskets: DataFrame) -> DataFrame:
    """Build one case per distinct multi-product order: ``added`` is its last product and ``cart`` is the rest."""
    holdout_cols = {
        "cart": F.slice(BASKET_COLUMN, 1, F.size(BASKET_COLUMN) - 1),
        "added": F.element_at(BASKET_COLUMN, -1),
    }
    return (
        distinct_orders(baskets.filter(F.size(BASKET_COLUMN) > 1))
        .withColumns(holdout_cols)
        .drop(BASKET_COLUMN, "copies")
    )


def encode_holdout(cases: DataFrame, id_maps: IdMaps) -> DataFrame:
    """Add ``user_id_int`` and ``added_item_id``, dropping cases whose user or held-out product has no ID mapping."""
    items = id_maps.items.select(
        F.col("product_slug").alias("added"), F.col("item_id").alias("added_item_id")
    )
    return Lookup(id_maps.users, "user_id").join(Lookup(items, "added").join(cases))


def filter_evaluable_cases(
    cases: DataFrame, train: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the cases that ``encode_holdout`` would keep, unencoded and optionally limited to users in ``among``."""
    users, products = _get_distinct_users_and_products(train)
    if among is not None:
        users = checkpoint(users.join(among, "user_id", "semi"))
    return Lookup(users, "user_id").join(
        Lookup(products, "added").join(cases, "semi"), "semi"
    )


def summarize_holdout_attrition(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return ``(outcome, order_count, share)`` for test orders: evaluable by a factor model, or the exclusion reason."""
    users, products = _get_distinct_users_and_products(train)
    orders = distinct_orders(test.select("order_id", "user_id", BASKET_COLUMN))
    case_counts = orders.groupBy(
        "user_id",
        F.when(F.size(BASKET_COLUMN) > 1, F.element_at(BASKET_COLUMN, -1)).alias(
            "added"
        ),
    ).count()
    case_counts = case_counts.join(
        users.withColumn("user_seen", F.lit(True)), "user_id", "left"
    )
    case_counts = Lookup(
        products.withColumn("product_seen", F.lit(True)), "added"
    ).join(case_counts, "left")
    # Exclusion reasons in order of precedence, each mapped to the column that is null when it applies.
    reasons = dict(
        one_product="added",
        null_user="user_id",
        unseen_user="user_seen",
        unseen_product="product_seen",
    )
    outcome = F.coalesce(
        *(F.when(F.isnull(column), reason) for reason, column in reasons.items()),
        F.lit("evaluable"),
    )
    summary_rows = []
    for name in [*reasons, "evaluable"]:
        count = F.zeroifnull(F.sum(F.when(outcome == name, F.col("count"))))
        share = F.try_divide(count, F.sum("count"))
        summary_rows.append(
            F.struct(
                F.lit(name).alias("outcome"),
                count.alias("order_count"),
                share.alias("share"),
            )
        )
    return case_counts.agg(F.array(*summary_rows).alias("rows")).select(
        F.inline("rows")
    )


def sample_holdout(cases: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Return a deterministic sample of at most ``n`` cases. Smaller samples are subsets of larger ones."""
    return cases.orderBy(salted_md5("order_id", f"sample:{seed}"), "order_id").limit(n)


def _get_distinct_users_and_products(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct users (as ``user_id``) and the distinct products (as ``added``)."""
    # Compute both in a single scan: each row holds either a product or the basket's user.
    line_items = train.select(
        "user_id", explode_basket(prepend_null(BASKET_COLUMN)).alias("added")
    )
    distinct_keys = checkpoint(
        line_items.withColumn(
            "user_id", F.when(F.col("added").isNull(), F.col("user_id"))
        ).distinct()
    )
    return (
        distinct_keys.select("user_id").dropna(),
        distinct_keys.select("added").dropna(),
    )
