"""Mine a rule set for cart scoring that stays small even when a repeated bulk order makes all its subsets frequent.

An itemset's *closure* is the intersection of the baskets that contain it, and a *generator* is an itemset with lower
support than any of its proper subsets (Bastide et al., 2000). All antecedents between a generator and its closure occur
in the same baskets, so they have the same confidence and lift. For a given cart, the best of them is the generator plus
the closure's products in that cart. Generator rules and their closures therefore reproduce the scores of the full rule
set exactly.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.operators import itemsets
from basketloom.operators.itemsets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    TooManyItemsetsError,
)
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint, ensure_parallelism
from basketloom.operators.product_offers import count_frequent_rules, build_pair_rules
from basketloom.operators.rules import COUNTS, derive_single_consequent_rules

# Up to this size, enumerating the subsets of a repeated order is faster than computing closures.
_MAX_ENUMERATED_SET_SIZE = 8


def scoring_rules(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine full or condensed association rules, whichever is cheaper. Both produce the same cart scores."""
    try:
        return derive_single_consequent_rules(
            itemsets.frequent_itemsets(
                baskets, threshold, by, _MAX_ENUMERATED_SET_SIZE
            ),
            by=by,
        )
    except TooManyItemsetsError:
        return mine_condensed_rules(baskets, threshold, by)


def mine_condensed_rules(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine the rules whose ``antecedent`` is a generator, with their counts and the antecedent's sorted ``closure``."""
    baskets = ensure_parallelism(baskets.select(*by, BASKET_COLUMN))
    items = itemsets.frequent_items(baskets, threshold, by)
    rules = build_pair_rules(itemsets.frequent_pairs(baskets, items, by), by)
    suffixes = itemsets.initial_suffixes(baskets, by)
    implied = F.collect_list(
        F.when(F.expr("freq = prefix_freq"), F.col("consequent"))
    ).alias("implied")
    prefix_rules = F.collect_list(F.struct("consequent", "freq")).alias("rules")
    levels = []
    while True:
        levels.append(
            checkpoint(
                rules.groupBy(*by, "needed", "prefix", "prefix_freq").agg(
                    implied, prefix_rules
                )
            )
        )
        extensions = checkpoint(_find_generator_extensions(levels[-1], by))
        if extensions.isEmpty():
            break
        cooccurring_items = levels[-1].select(
            *by, "needed", "prefix", F.col("rules.consequent").alias("partners")
        )
        suffixes = itemsets.prune_suffixes(
            suffixes,
            cooccurring_items.join(extensions, [*by, "prefix"]),
            by,
            min_size=1,
        )
        suffixes = suffixes.withColumn(
            "item", F.explode(F.array_intersect("tail", "additions"))
        )
        suffixes = suffixes.withColumn("prefix", F.concat("prefix", F.array("item")))
        rules = count_frequent_rules(suffixes, by)

    generators = reduce(DataFrame.unionByName, levels).select(
        *by,
        F.col("prefix").alias("antecedent"),
        F.sort_array(F.concat("prefix", "implied")).alias("closure"),
        F.col("prefix_freq").alias("antecedent_freq"),
        F.inline("rules"),
    )
    consequents = items.selectExpr(
        *by, "item AS consequent", "freq AS consequent_freq", "n_baskets"
    )
    rules_with_counts = Lookup(consequents, *by, "consequent").join(generators)
    return rules_with_counts.select(*by, "antecedent", "closure", "consequent", *COUNTS)


def _find_generator_extensions(generators: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each ``prefix``, find the products later in sort order that extend it to another generator.

    An itemset is a generator if removing any one product leaves a generator that does not imply that product.
    """
    inexact_rules = generators.select(
        *by, "prefix", "prefix_freq", F.inline("rules")
    ).filter("freq < prefix_freq")
    candidates = inexact_rules.groupBy(
        *by, F.sort_array(F.concat("prefix", F.array("consequent"))).alias("items")
    ).count()
    prefix = F.slice("items", 1, F.size("items") - 1).alias("prefix")
    last_item = F.element_at("items", -1)
    return (
        candidates.filter("count = size(items)")
        .groupBy(*by, prefix)
        .agg(F.collect_list(last_item).alias("additions"))
    )
