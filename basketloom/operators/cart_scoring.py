"""Recommend the next products for a cart from association rules.

A rule matches a cart that holds at least one product of its antecedent and lacks its consequent. With ``h``
shared products it scores ``metric * h**2 / (antecedent size * cart size)``, and a product is as good as its best
rule. Nulls and repeats in a cart do not count. In a table of carts, the columns other than ``cart`` together must
tell the rows apart.

A best seller may be in thousands of antecedents, so carts do not meet rules one by one. Every part of an
antecedent is a *trigger*, and the rules are first reduced to the best one per trigger and consequent. A cart then
meets only the triggers that it holds in full.

``RuleIndex`` and the two ``recommend`` functions also take ``condensed_rules``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import exact_ratio
from basketloom.functions.baskets import (
    contains_all,
    distinct_products,
    empty_product_array,
    subset_by_mask,
    subset_masks,
    prepend_null,
)
from basketloom.functions.binding import bind_once
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.operators.product_offers import rank_product_offers
from basketloom.operators.ranking import explode_with_rank
from basketloom.operators.rules import COUNTS

# An antecedent of up to this size is expanded into all its triggers at once.
_MAX_EXPANDED_SIZE = 6


class RuleIndex:
    """Rules arranged for scoring many carts. With ``by``, each cart is scored by the rules of its own group."""

    def __init__(
        self, rules: DataFrame, metric: str = "confidence", by: Sequence[str] = ()
    ):
        arrange = _index_condensed_rules if "closure" in rules.columns else _index_rules
        self._triggers, self._head = arrange(rules, metric, by)

    def with_offers(self, carts: DataFrame, k: int = 5) -> DataFrame:
        """Every cart with up to ``k`` ``offers`` of ``(consequent, rule_score)``.

        Only the head of each trigger's ranking is read. That is exact, because a product in the cart's top k is
        also in the top k of the trigger that scores it best. Carts that are partitioned by their id are not
        shuffled again, as long as the index is small.
        """
        keys = carts.drop("cart").columns
        # Each product of the cart can knock one offer out of the head.
        head = self._head(k + F.size("held"))
        gathered = (
            _match_triggers(carts, self._triggers)
            .select(
                *keys,
                head.alias("head"),
                F.when(F.col("item").isNull(), F.col("cart")).alias("cart"),
            )
            .groupBy(*keys)
            .agg(
                F.first("cart", ignorenulls=True).alias("cart"),
                F.flatten(F.collect_list("head")).alias("heads"),
            )
        )
        return gathered.select(
            *carts.columns, _top_k_offers("heads", "cart", k).alias("offers")
        )

    def recommend(self, carts: DataFrame, k: int = 5) -> DataFrame:
        """One row per cart and ``rank``, with ``consequent`` and ``rule_score``. An unmatched cart has none."""
        return explode_with_rank(
            self.with_offers(carts, k), "offers", *carts.drop("cart").columns
        )

    def complete(self, carts: DataFrame, steps: int = 3) -> DataFrame:
        """Build a bundle per cart: add the best offer and score again, for up to ``steps`` products."""
        keys = carts.drop("cart").columns
        additions = [f"addition_{step}" for step in range(steps)]
        for addition in additions:
            scored = self.with_offers(carts, 1).withColumnRenamed("offers", addition)
            carts = scored.withColumn(
                "cart", F.concat("cart", f"{addition}.consequent")
            )
        bundles = carts.withColumn("bundle", F.concat(*additions))
        return explode_with_rank(
            bundles, "bundle", *keys, rank="step"
        ).withColumnRenamed("consequent", "product")


def recommend_for_carts(
    carts: DataFrame, rules: DataFrame, k: int = 5, metric: str = "confidence"
) -> DataFrame:
    """Each cart's best ``k`` next products by ``confidence`` or ``lift``; ties go to the smaller product."""
    return RuleIndex(rules, metric).recommend(carts, k)


def recommend_for_products(rules: DataFrame, k: int = 5) -> DataFrame:
    """What a cart holding one product alone is offered: ``(product_slug, rank, consequent, rule_score)``."""
    holders = "closure" if "closure" in rules.columns else "antecedent"
    offers = _explode_consequents(rules).withColumn("product_slug", F.explode(holders))
    size = F.size(F.array_union("antecedent", F.array("product_slug")))
    return rank_product_offers(
        offers.withColumn(
            "rule_score", _rule_strength(rules, "confidence", F.lit(1), size)
        ),
        k,
    )


def best_rule_per_item(
    carts: DataFrame, rules: DataFrame, metric: str = "confidence"
) -> DataFrame:
    """Per cart and consequent: how many rules match, and the one that wins; ties go to the smaller antecedent."""
    shared = F.size("trigger")
    # A matching rule is counted under every part of what it shares with the cart. Alternating signs make that one.
    signed_count = F.sum("n_rules") * F.when(shared % 2 == 1, 1).otherwise(-1)
    winner = F.min(F.struct("negated", "antecedent", shared.alias("shared")))
    per_trigger = (
        _rules_by_trigger(rules, metric, [], counted=True)
        .groupBy("trigger", "consequent")
        .agg(signed_count.alias("signed_count"), winner.alias("winner"))
    )
    keys = carts.drop("cart").columns
    return (
        _match_triggers(
            carts,
            _index_triggers(
                _build_rankings(
                    per_trigger, [], "consequent", "signed_count", "winner"
                ),
                [],
            ),
        )
        .select(*keys, "held", F.inline("ranking"))
        .filter(~F.array_contains("held", F.col("consequent")))
        .groupBy(*keys, "consequent", F.size("held").alias("cart_size"))
        .agg(
            F.sum("signed_count").alias("matching_rules"),
            F.min("winner").alias("winner"),
        )
        .select(*keys, "consequent", "matching_rules", "cart_size", "winner.*")
        .withColumns(_scores(-F.col("negated"), F.col("cart_size")))
        .drop("negated", "cart_size")
    )


def match_rules(carts: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per cart and matching rule, with the number of products that they have ``shared``."""
    by_item = _explode_consequents(rules).select(
        "*", F.posexplode("antecedent").alias("at", "item")
    )
    lines = carts.withColumn("cart", distinct_products("cart")).withColumn(
        "item", F.explode_outer("cart")
    )
    # A rule is met once per shared product; the row of the first one stands for them all.
    is_first = (F.col("at") == 0) | ~F.arrays_overlap(
        F.slice("antecedent", 1, F.col("at")), "cart"
    )
    is_last = F.col("at") == F.size("antecedent") - 1
    shared = F.when(is_last, 1).otherwise(
        F.size(F.array_intersect("antecedent", "cart"))
    )
    return (
        Lookup(checkpoint(by_item), "item")
        .join(lines)
        .filter(~F.array_contains("cart", F.col("consequent")) & is_first)
        .withColumn("shared", shared)
        .drop("at", "item")
    )


def score_rules(matches: DataFrame, metric: str = "confidence") -> DataFrame:
    """Add ``match_score``, the squared cosine of antecedent and cart, and ``rule_score`` to ``match_rules``."""
    strength = _rule_strength(matches, metric, F.col("shared"), F.size("antecedent"))
    return matches.withColumns(_scores(strength, F.size("cart")))


def _scores(strength: Column, cart_size: Column) -> dict[str, Column]:
    match_score = F.col("shared") * F.col("shared") / (F.size("antecedent") * cart_size)
    return {"match_score": match_score, "rule_score": strength / cart_size}


def _rule_strength(
    rules: DataFrame, metric: str, shared: Column, size: Column
) -> Column:
    """A rule's score before it is divided by the cart size: one exact division, if the rules have their counts."""
    if metric not in ("confidence", "lift"):
        raise ValueError(f"metric must be 'confidence' or 'lift', not '{metric}'")
    if not set(COUNTS) <= set(rules.columns):
        return F.col(metric) * (shared * shared) / size
    return _exact_strength(F.struct(*COUNTS), metric, shared, size)


def _exact_strength(
    counts: Column, metric: str, shared: Column, size: Column
) -> Column:
    freq, antecedent_freq, consequent_freq, n_baskets = (
        counts[name] for name in COUNTS
    )
    if metric == "confidence":
        return freq * shared * shared / (antecedent_freq * size)
    return exact_ratio(
        [freq * shared * shared, n_baskets], [antecedent_freq * size, consequent_freq]
    )


def _explode_consequents(rules: DataFrame) -> DataFrame:
    """Offer each product of a bundle rule on its own."""
    is_bundle = dict(rules.dtypes)["consequent"].startswith("array")
    return (
        rules.withColumn("consequent", F.explode("consequent")) if is_bundle else rules
    )


def _index_rules(
    rules: DataFrame, metric: str, by: Sequence[str]
) -> tuple[Lookup, Callable[[Column], Column]]:
    """The triggers, and how to read so many ``(negated, consequent)`` from a ranking, less the trigger's products."""
    rivals = _rules_by_trigger(rules, metric, by).groupBy(*by, "trigger", "consequent")
    best = rivals.agg(F.min("negated").alias("negated"))
    triggers = _index_triggers(_build_rankings(best, by, "negated", "consequent"), by)
    return triggers, lambda length: F.slice(
        "ranking", 1, length - F.size("also_needs") - 1
    )


def _index_condensed_rules(
    rules: DataFrame, metric: str, by: Sequence[str]
) -> tuple[Lookup, Callable[[Column], Column]]:
    """The same for generators, whose strength is known only with the cart.

    The antecedent is then all that the cart holds of the ``closure``, and the generator's other ``n_missing`` products.
    A cart may hold none of the generator itself, so each product of the closure is a trigger too.
    """
    has_closure = F.size("closure") > F.size("antecedent")
    named = rules.withColumn(
        "closure_id", F.when(has_closure, F.unhex(F.md5(F.to_json("closure"))))
    )
    closures = checkpoint(
        named.filter(has_closure).select("closure_id", "closure").distinct()
    )
    masks = F.when(
        has_closure, F.array_prepend(subset_masks("antecedent"), 0)
    ).otherwise(subset_masks("antecedent"))
    trigger = {
        "trigger": subset_by_mask("antecedent", "mask"),
        "n_missing": F.size("antecedent") - F.bit_count("mask"),
    }
    rule = F.struct(
        (-_rule_strength(rules, metric, F.lit(1), F.lit(1))).alias("negated"),
        "consequent",
        *COUNTS,
    )
    kind = [*by, "closure_id", "n_missing"]
    rivals = (
        named.withColumn("rule", rule)
        .withColumn("mask", F.explode(masks))
        .withColumns(trigger)
    )
    best = rivals.groupBy(*kind, "trigger", "consequent").agg(
        F.min("rule").alias("rule")
    )
    rankings = Lookup(closures, "closure_id").join(
        _build_rankings(best, kind, "rule"), "left"
    )
    triggers = F.when(F.size("trigger") > 0, F.array("trigger")).otherwise(
        F.transform("closure", lambda x: F.array(x))
    )

    def head(length: Column) -> Column:
        def offer(entry: Column, shared: Column) -> Column:
            strength = _exact_strength(
                entry["rule"], metric, shared, shared + F.col("n_missing")
            )
            return F.struct(
                (-strength).alias("negated"),
                entry["rule"]["consequent"].alias("consequent"),
            )

        shared = F.coalesce(
            F.array_size(F.array_intersect("held", "closure")), F.size("also_needs") + 1
        )
        return bind_once(
            shared,
            lambda n: F.transform(
                F.slice("ranking", 1, length), lambda entry: offer(entry, n)
            ),
        )

    return (
        _index_triggers(
            rankings.withColumn("trigger", F.explode(triggers)).drop("closure_id"), by
        ),
        head,
    )


def _rules_by_trigger(
    rules: DataFrame, metric: str, by: Sequence[str], counted: bool = False
) -> DataFrame:
    """Rules under their triggers, with their strength there ``negated``, so that the best sorts first.

    A frequent set of n products has n * 3**(n - 1) pairs of a rule and a trigger. So long triggers lose one product
    at a time, and at each step only the best rule per trigger and consequent goes on. If ``counted``, that is the best
    of each antecedent size, and ``n_rules`` says how many it stands for.
    """
    size = F.size("antecedent")
    shared = F.size("trigger")
    fields = rules.drop(*by, "antecedent", "consequent").columns
    rule = F.struct(
        (-_rule_strength(rules, metric, F.lit(1), size)).alias("negated"),
        "antecedent",
        *fields,
    )
    waiting = _explode_consequents(rules).withColumns(
        {"trigger": F.sort_array("antecedent"), "n_rules": F.lit(1)}
    )
    short = waiting.filter(size <= _MAX_EXPANDED_SIZE).withColumn(
        "mask", F.explode(subset_masks("trigger"))
    )
    levels = [
        short.withColumn("trigger", subset_by_mask("trigger", "mask")).drop("mask")
    ]
    longest = rules.agg(F.max(size)).first()[0] or 0
    passed_down = waiting.limit(0)
    for length in range(longest if longest > _MAX_EXPANDED_SIZE else 0, 0, -1):
        arrivals = passed_down.unionByName(
            waiting.filter((size == length) & (size > _MAX_EXPANDED_SIZE))
        )
        rivals = arrivals.groupBy(
            *by, "trigger", "consequent", *([size] if counted else [])
        )
        best = rivals.agg(
            F.min(rule).alias("rule"), F.sum("n_rules").alias("n_rules")
        ).select("*", "rule.*")
        # A rule arrives once for each product that its antecedent has beyond the trigger.
        n_rules = F.call_function(
            "div", F.col("n_rules"), F.greatest(size - length, F.lit(1))
        )
        levels.append(
            checkpoint(best.withColumn("n_rules", n_rules).select(waiting.columns))
        )
        shorter = F.transform("trigger", lambda item: F.array_remove("trigger", item))
        passed_down = levels[-1].withColumn("trigger", F.explode(shorter))
    return reduce(DataFrame.unionByName, levels).withColumn(
        "negated", -_rule_strength(rules, metric, shared, size)
    )


def _build_rankings(offers: DataFrame, kind: Sequence[str], *fields: str) -> DataFrame:
    """One row per kind and trigger, with the sorted ``ranking`` of the fields."""
    return offers.groupBy(*kind, "trigger").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("ranking")
    )


def _index_triggers(rankings: DataFrame, by: Sequence[str]) -> Lookup:
    """File each trigger under its first ``item``, with what it ``also_needs``."""
    parts = {
        "item": F.col("trigger")[0],
        "also_needs": F.slice("trigger", 2, F.size("trigger")),
    }
    return Lookup(checkpoint(rankings.withColumns(parts).drop("trigger")), *by, "item")


def _match_triggers(carts: DataFrame, triggers: Lookup) -> DataFrame:
    """A row for each trigger among the products ``held`` by a cart, and one with a null ``item`` for every cart."""
    lines = carts.withColumn("held", distinct_products("cart")).withColumn(
        "item", F.explode_outer(prepend_null("held"))
    )
    return triggers.join(lines, "left").filter(
        F.col("item").isNull() | contains_all("held", "also_needs")
    )


def _top_k_offers(heads: str, cart: str, k: int) -> Column:
    """The first ``k`` distinct products outside the cart among the sorted heads, each with its best score."""

    def unzip(ranked: Column) -> Column:
        held = F.coalesce(distinct_products(cart), empty_product_array())
        return F.struct(
            ranked["consequent"].alias("products"),
            ranked["negated"].alias("negated"),
            held.alias("held"),
        )

    def pick(given: Column) -> Column:
        def offer(product: Column) -> Column:
            negated = given["negated"][F.array_position(given["products"], product) - 1]
            return F.struct(
                product.alias("consequent"),
                (-negated / F.size(given["held"])).alias("rule_score"),
            )

        return F.transform(
            F.slice(F.array_except(given["products"], given["held"]), 1, k), offer
        )

    return bind_once(bind_once(F.sort_array(heads), unzip), pick)
