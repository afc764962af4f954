"""Evaluate hit@k of stored lookups through the actual serving logic, on ``(user_id, cart, added)`` cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import ceil_fraction_of
from basketloom.operators.reports import stack
from basketloom.operators.requests import is_signed_in
from basketloom.operators.serving import ServedLists

_SEGMENTS = "empty", "short", "full"


def evaluate_hybrid_fallback(
    cases: DataFrame, lookups: ServedLists, k: int = 5
) -> DataFrame:
    """Measure the gain from padding a signed-in user's recommendations with cart-based ones from the product lookup.

    Returns one row per segment (user recommendations are ``empty``, ``short`` or ``full``), plus one for ``all``.
    """
    user_recs = lookups.users.answer(
        cases.filter(is_signed_in()).withColumn("held", F.col("cart")), k
    )
    user_recs = user_recs.select(
        "order_id", "added", F.col("answer.product").alias("own"), "held"
    )
    hybrid_recs = lookups.products.answer(
        user_recs.withColumn("cart", F.when(F.size("own") < k, F.col("held"))).drop(
            "held"
        ),
        k,
    )
    fallback_items = F.slice(
        F.array_except("answer.product", "own"), 1, k - F.size("own")
    )
    segment_label = (
        F.when(F.size("own") == 0, "empty")
        .when(F.size("own") < k, "short")
        .otherwise("full")
    )
    is_hit = F.array_contains("own", F.col("added"))
    outcomes = {
        "evaluated": F.lit(True),
        "filled": F.size(fallback_items) > 0,
        "user_hits": is_hit,
        "hybrid_hits": is_hit | F.array_contains(fallback_items, F.col("added")),
    }

    def count_outcomes(segment: str) -> Column:
        in_segment = F.col("kind").isin(*(_SEGMENTS if segment == "all" else [segment]))
        counts = (F.count_if(in_segment & F.col(name)).alias(name) for name in outcomes)
        return F.struct(F.lit(segment).alias("segment"), *counts)

    segment_counts = hybrid_recs.withColumns({"kind": segment_label, **outcomes}).agg(
        F.array(*map(count_outcomes, [*_SEGMENTS, "all"])).alias("rows")
    )
    hit_rates = {
        f"{strategy}_hit_at_k": F.try_divide(f"{strategy}_hits", "evaluated")
        for strategy in ("user", "hybrid")
    }
    return segment_counts.select(F.inline("rows")).withColumns(hit_rates)


def evaluate_release_gate(
    cases: DataFrame,
    live: ServedLists,
    candidate: ServedLists,
    k: int = 5,
    min_coverage: float = 0.9,
) -> DataFrame:
    """Compare candidate and live lookups, returning one row with a ``publish`` decision per lookup type.

    A candidate needs at least as many hits as the live lookup, and at least ``min_coverage`` times its coverage.
    Product lookups are evaluated on all cases, and user lookups on those of signed-in users.
    """
    carts = cases.drop("user_id")
    signed_in_cases = cases.filter(is_signed_in())
    # Candidate scores are fractions, so their sums are compared to nine decimal places rather than exactly.
    recs_by_lookup = {
        "product_live": live.products.answer(carts, k),
        "product_new": candidate.products.answer(carts, k, tie_decimals=9),
        "user_live": live.users.answer(signed_in_cases, k),
        "user_new": candidate.users.answer(signed_in_cases, k),
    }
    is_covered = F.size("answer") > 0
    is_hit = F.array_contains("answer.product", F.col("added"))
    metrics = {}
    for kind in ("product", "user"):
        num_cases = metrics[f"{kind}_cases"] = F.count_if(
            F.col("lookup") == f"{kind}_live"
        )
        for lookup in (f"{kind}_live", f"{kind}_new"):
            metrics[f"{lookup}_covered"] = F.count_if(
                (F.col("lookup") == lookup) & is_covered
            )
            metrics[f"{lookup}_hits"] = F.count_if((F.col("lookup") == lookup) & is_hit)
            metrics[f"{lookup}_hit_at_k"] = F.try_divide(
                metrics[f"{lookup}_hits"], num_cases
            )
        has_enough_coverage = metrics[f"{kind}_new_covered"] >= ceil_fraction_of(
            metrics[f"{kind}_live_covered"], min_coverage
        )
        has_enough_hits = metrics[f"{kind}_new_hits"] >= metrics[f"{kind}_live_hits"]
        metrics[f"{kind}_publish"] = (
            (num_cases > 0) & has_enough_hits & has_enough_coverage
        )
    outcomes = stack(
        "lookup",
        {lookup: df.select("added", "answer") for lookup, df in recs_by_lookup.items()},
    )
    return outcomes.agg(*(value.alias(name) for name, value in metrics.items()))
