"""Batch serving of recommendation requests from the stored lookups.

In a DataFrame of carts, the columns other than ``cart`` must together form a unique key.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import (
    decimal_sum,
    to_exact_decimal,
    to_four_places,
    wide_decimal_sum,
)
from basketloom.functions.baskets import entry_count, empty_product_array
from basketloom.functions.list_sums import ScoreListAggregator
from basketloom.operators.joins import Lookup
from basketloom.operators.lookups import parse_lookup
from basketloom.operators.partitions import checkpoint, repartition_at_least
from basketloom.operators.ranking import explode_with_rank
from basketloom.operators.requests import (
    SOURCE_BY_MODE,
    deduplicate_requests,
    is_signed_in,
    validate_requests,
)

# In join-based scoring, a task holds all the lookup entries of its carts, which are many times larger than the carts.
_ENTRIES_PER_TASK = 500_000


class UserLists:
    """The user lookup, parsed once, for serving signed-in users."""

    def __init__(self, lookup: DataFrame):
        self._lists = Lookup(
            checkpoint(parse_lookup(lookup.select("user_id", "recommendations"))),
            "user_id",
        )

    def answer(self, carts: DataFrame, k: int = 5) -> DataFrame:
        """Replace ``cart`` with ``answer``: the user's first ``k`` recommendations that are not in the cart."""
        cart_items = F.coalesce("cart", empty_product_array())
        candidates = F.filter(
            "entries", lambda entry: ~F.array_contains(cart_items, entry["product"])
        )
        top_k = F.coalesce(F.slice(candidates, 1, k), F.array())
        return self._lists.join(carts, "left").select(
            *carts.drop("cart").columns, top_k.alias("answer")
        )


class ProductLists:
    """The product lookup, parsed once, for serving guests.

    If the lookup can be broadcast and its scores fit a decimal, carts are scored in batches without a shuffle.
    Otherwise the same sums are computed with a join.
    """

    def __init__(self, lookup: DataFrame):
        parsed = parse_lookup(lookup.select("product_slug", "recommendations"))
        entries = F.transform(
            "entries",
            lambda entry: entry.withField("decimal", to_exact_decimal(entry["score"])),
        )
        self._lists = Lookup(
            checkpoint(parsed.withColumn("entries", entries)), "product_slug"
        )
        stats = F.bool_or(F.exists("entries.decimal", F.isnull)), F.zeroifnull(
            F.avg(F.size("entries"))
        )
        self._has_extremes, self._mean_length = self._lists.rows.agg(*stats).first()
        self._total = (
            wide_decimal_sum("score") if self._has_extremes else decimal_sum("decimal")
        )
        self._sums = None
        if self._lists.is_small and not self._has_extremes:
            self._sums = lookup.sparkSession.sparkContext.broadcast(
                ScoreListAggregator(self._lists.rows.toArrow())
            )

    def answer(
        self, carts: DataFrame, k: int = 5, tie_decimals: int | None = None
    ) -> DataFrame:
        """Replace ``cart`` with ``answer``: the top ``k`` products not in the cart, by score summed over its items.

        Sums tie if they are equal as decimals, or after rounding to ``tie_decimals`` places if that is given.
        """
        keys = carts.drop("cart").columns

        def build_sort_key(entry: Column) -> Column:
            score = (
                entry["score"]
                if tie_decimals is None
                else F.round(entry["score"], tie_decimals)
            )
            return F.struct(-score, entry.alias("entry"))

        tolerance = 0.0 if tie_decimals is None else 2 * 10.0**-tie_decimals
        scored = (
            self._summed_in_place(carts, k, tolerance)
            if self._sums
            else self._summed_by_join(carts)
        )
        top_k = F.slice(F.sort_array(F.transform("candidates", build_sort_key)), 1, k)
        return scored.select(*keys, top_k["entry"].alias("answer"))

    def _summed_in_place(self, carts: DataFrame, k: int, tolerance: float) -> DataFrame:
        broadcast_aggregator = self._sums

        @F.arrow_udf("array<struct<product:string,score:double>>")
        def score_candidates(cart: pa.Array) -> pa.Array:
            return broadcast_aggregator.value.best(cart, k, tolerance)

        return carts.withColumn(
            "candidates", score_candidates(F.coalesce("cart", empty_product_array()))
        )

    def _summed_by_join(self, carts: DataFrame) -> DataFrame:
        keys = carts.drop("cart").columns
        (num_items,) = carts.agg(
            F.zeroifnull(F.sum(F.greatest(entry_count("cart"), F.lit(1))))
        ).first()

        def partition_by_cart(df: DataFrame) -> DataFrame:
            return (
                repartition_at_least(
                    df, num_items * (self._mean_length + 1) / _ENTRIES_PER_TASK, *keys
                )
                if keys
                else df
            )

        def join_lookup(df: DataFrame) -> DataFrame:
            line_items = df.select(
                *keys, F.explode_outer(F.array_distinct("cart")).alias("product_slug")
            )
            return self._lists.join(line_items, "left")

        # A broadcast join preserves partitioning, so repartitioning carts first avoids shuffling their many entries.
        joined = (
            join_lookup(partition_by_cart(carts))
            if self._lists.is_small
            else partition_by_cart(join_lookup(carts))
        )
        # Each cart product adds a null-score entry for itself, which excludes it from the recommendations.
        exclusion_entry = F.expr(
            "named_struct('product', product_slug, 'score', NULL, 'decimal', NULL)"
        )
        totals = (
            joined.select(
                *keys,
                F.inline_outer(
                    F.concat(F.array(exclusion_entry), F.coalesce("entries", F.array()))
                ),
            )
            .groupBy(*keys, "product")
            .agg(F.when(F.count("score") == F.count("*"), self._total).alias("score"))
        )
        # Spark shuffles again after a Python aggregation, and would size those partitions by compressed bytes.
        totals = partition_by_cart(totals) if self._has_extremes else totals
        candidate = F.when(F.col("score").isNotNull(), F.struct("product", "score"))
        return totals.groupBy(*keys).agg(F.collect_list(candidate).alias("candidates"))


@dataclass(frozen=True)
class ServedLists:
    """The parsed user and product lookups."""

    users: UserLists
    products: ProductLists

    @classmethod
    def parse(cls, user_lookup: DataFrame, product_lookup: DataFrame) -> "ServedLists":
        """Parse the stored user and product lookup tables."""
        return cls(UserLists(user_lookup), ProductLists(product_lookup))

    def answer(self, carts: DataFrame, k: int = 5) -> DataFrame:
        """Replace ``user_id`` and ``cart`` with the ``answer`` from each row's ``source`` (empty for a null source)."""
        is_user, is_guest = (
            F.col("source").eqNullSafe(SOURCE_BY_MODE[mode])
            for mode in ("known", "anonymous")
        )
        remaining_carts = carts.filter(~is_user).drop("user_id")
        product_recs = self.products.answer(
            remaining_carts.withColumn("cart", F.when(is_guest, F.col("cart"))), k
        )
        return (
            self.users.answer(carts.filter(is_user), k)
            .drop("user_id")
            .unionByName(product_recs)
        )


def serve_known(requests: DataFrame, lookup: UserLists, k: int = 5) -> DataFrame:
    """Return ``(request_id, rank, product, score)`` for valid signed-in requests."""
    carts = _filter_valid_requests(requests, "known").select(
        "request_id", "user_id", "cart"
    )
    return explode_with_rank(lookup.answer(carts, k), "answer", "request_id")


def serve_anonymous(requests: DataFrame, lookup: ProductLists, k: int = 5) -> DataFrame:
    """Return ``(request_id, rank, product, score)`` for valid guest requests."""
    carts = _filter_valid_requests(requests, "anonymous").select("request_id", "cart")
    return explode_with_rank(lookup.answer(carts, k), "answer", "request_id")


def serve_requests(
    requests: DataFrame, lookups: ServedLists, k: int = 5, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one response per request: its ``source`` or ``error``, with parallel ``products`` and ``scores``."""
    validated = validate_requests(
        requests.select("request_id", *keep, "mode", "user_id", "cart")
    )
    # With source in the deduplication key, Spark pushes down the routing filters and shuffles each request in one branch.
    return lookups.answer(validated.dropDuplicates(["request_id", "source"]), k).select(
        "request_id",
        *keep,
        "mode",
        "source",
        "error",
        F.col("answer.product").alias("products"),
        F.transform("answer.score", to_four_places).alias("scores"),
    )


def serve_cart_changes(
    states: DataFrame, lookups: ServedLists, k: int = 5
) -> DataFrame:
    """Return one row per product shown for each ``cart_states`` row; ``is_taken`` marks the product added next."""
    source = F.when(is_signed_in(), SOURCE_BY_MODE["known"]).otherwise(
        SOURCE_BY_MODE["anonymous"]
    )
    recs = lookups.answer(checkpoint(states.withColumn("source", source)), k)
    impressions = explode_with_rank(
        recs, "answer", "event_id", "cart_id", "source", "next_added"
    )
    is_taken = F.col("product").eqNullSafe(F.col("next_added")).alias("is_taken")
    return impressions.select(
        "event_id", "rank", "cart_id", "source", "product", "score", is_taken
    )


def _filter_valid_requests(requests: DataFrame, mode: str) -> DataFrame:
    return deduplicate_requests(
        validate_requests(requests.filter(F.col("mode") == mode)).filter(
            F.col("error").isNull()
        )
    )
