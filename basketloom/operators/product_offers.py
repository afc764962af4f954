"""Mine each product's top-k recommendations directly from baskets, without enumerating all rules.

A rule with ``m`` antecedent products scores at most ``1 / m`` for a single-product cart. Antecedents therefore grow
one product at a time, and a product is pruned as soon as no rule with a longer antecedent could enter its top k.
The result is exact, and stays cheap even when the number of rules grows exponentially, such as when a small store
gets the same bulk order every week and each of its subsets is frequent.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.operators import itemsets
from basketloom.operators.itemsets import DEFAULT_THRESHOLD, SupportThreshold
from basketloom.operators.partitions import checkpoint, ensure_parallelism
from basketloom.operators.ranking import top_k_per_group


def mine_product_offers(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    k: int = 5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the same rows as ``recommend_for_products`` applied to ``mine_association_rules``, per basket group."""
    baskets = ensure_parallelism(baskets.select(*by, BASKET_COLUMN))
    rules = build_pair_rules(
        itemsets.frequent_pairs(
            baskets, itemsets.frequent_items(baskets, threshold, by), by
        ),
        by,
    )
    suffixes = itemsets.initial_suffixes(baskets, by)
    product_keys = [*by, "product_slug"]
    top_offers = None
    for prefix_size in count(1):
        score = F.col("freq") / (F.col("prefix_freq") * prefix_size)
        rules = rules.withColumns(
            {"product_slug": F.col("prefix")[0], "rule_score": score}
        )
        offers = (
            rules
            if top_offers is None
            else rules.unionByName(top_offers, allowMissingColumns=True)
        )
        top_offers = checkpoint(rank_product_offers(offers, k, by))
        finalized = top_offers.filter(
            (F.col("rank") == k) & (F.col("rule_score") > 1 / (prefix_size + 1))
        )
        extensions = rules.groupBy(*product_keys, "needed", "prefix").agg(
            F.collect_list("consequent").alias("partners")
        )
        extensions = extensions.filter(F.size("partners") > 1).join(
            finalized, product_keys, "anti"
        )
        suffixes = itemsets.prune_suffixes(suffixes, extensions, by, min_size=1)
        if suffixes.isEmpty():
            return top_offers
        suffixes = _extend_prefixes(suffixes)
        rules = checkpoint(count_frequent_rules(suffixes, by))


def rank_product_offers(offers: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Each ``product_slug``'s first ``k`` consequents by their highest ``rule_score``, with their ``rank``."""
    max_scores = offers.groupBy(*by, "product_slug", "consequent").agg(
        F.max("rule_score").alias("rule_score")
    )
    ranked = top_k_per_group(
        max_scores, [*by, "product_slug"], k, F.desc("rule_score"), "consequent"
    )
    return ranked.select(*by, "product_slug", "rank", "consequent", "rule_score")


def build_pair_rules(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build each pair's rules in both directions. ``prefix`` is the antecedent, with the source product first."""
    rule_structs = [
        F.struct(
            F.array(f"{antecedent}.item").alias("prefix"),
            F.col(f"{antecedent}.freq").alias("prefix_freq"),
            F.col(f"{consequent}.item").alias("consequent"),
        )
        for antecedent, consequent in [("rarer", "commoner"), ("commoner", "rarer")]
    ]
    return pairs.select(*by, "needed", "freq", F.inline(F.array(*rule_structs)))


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend each prefix by one suffix item. Items after the first ascend, which avoids duplicate antecedents."""
    extensions = suffixes.withColumn("item", F.explode("tail")).filter(
        "size(prefix) = 1 OR item > element_at(prefix, -1)"
    )
    return extensions.withColumn("prefix", F.concat("prefix", F.array("item")))


def count_frequent_rules(suffixes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each prefix's frequent rules. Its last item is still in the suffixes and gives the prefix frequency."""
    prefix_keys = [*by, "needed", "prefix"]
    return (
        suffixes.withColumn("consequent", F.explode("tail"))
        .groupBy(*prefix_keys, "consequent")
        .agg(F.sum("weight").alias("freq"))
        .filter("freq >= needed")
        .groupBy(*prefix_keys)
        .agg(
            F.max("freq").alias("prefix_freq"),
            F.collect_list(F.struct("consequent", "freq")).alias("rules"),
        )
        .select(*prefix_keys, "prefix_freq", F.inline("rules"))
        .filter("consequent != element_at(prefix, -1)")
    )
