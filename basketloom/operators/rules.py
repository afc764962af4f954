"""Association rule mining: shoppers who buy the antecedent also buy the consequent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import exact_ratio, ceil_fraction_of
from basketloom.functions.baskets import subset_by_mask, subset_masks
from basketloom.operators.itemsets import (
    DEFAULT_THRESHOLD,
    SupportThreshold,
    frequent_itemsets,
)
from basketloom.operators.joins import Lookup
from basketloom.operators.ranking import top_n_overall

METRICS = ["confidence", "lift", "support"]
# Rules retain the basket counts underlying their metrics, so that mathematically equal scores tie exactly.
COUNTS = ["freq", "antecedent_freq", "consequent_freq", "n_baskets"]


def mine_association_rules(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    min_confidence: float = 0.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine rules with a sorted ``antecedent`` array and one ``consequent``, including their metrics and counts."""
    return derive_single_consequent_rules(
        frequent_itemsets(baskets, threshold, by), min_confidence, by
    )


def derive_single_consequent_rules(
    itemsets: DataFrame, min_confidence: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Derive one rule per item of each frequent itemset, using that item as the consequent."""
    splits = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    rules = _compute_rule_metrics(
        splits.withColumn("consequent", F.array("consequent")),
        itemsets,
        min_confidence,
        by,
    )
    return rules.withColumn("consequent", F.col("consequent")[0])


def derive_multi_consequent_rules(
    itemsets: DataFrame, min_confidence: float = 0.0, by: Sequence[str] = ()
) -> DataFrame:
    """Derive one rule per two-way split of each frequent itemset, with ``consequent`` as a sorted array."""
    masks = itemsets.filter(F.size("items") > 1).withColumn(
        "mask", F.explode(subset_masks("items"))
    )
    splits = masks.filter(F.bit_count("mask") < F.size("items")).withColumn(
        "consequent", subset_by_mask("items", "mask")
    )
    return _compute_rule_metrics(splits, itemsets, min_confidence, by)


def meets_thresholds(min_support: float = 0.0, min_confidence: float = 0.0) -> Column:
    """Return whether a rule meets both the minimum support and the minimum confidence, using exact arithmetic."""
    min_freq = F.greatest(
        ceil_fraction_of(F.col("n_baskets"), min_support),
        ceil_fraction_of(F.col("antecedent_freq"), min_confidence),
    )
    return F.col("freq") >= min_freq


def get_top_rules(rules: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rules, ranked by confidence and then lift."""
    return top_n_overall(
        rules, n, F.desc("confidence"), F.desc("lift"), "antecedent", "consequent"
    )


def detect_rule_drift(
    baskets: DataFrame,
    first_new_day: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare rules before and on or after ``first_new_day``, labeling each as ``kept``, ``gone`` or ``new``."""
    dated_baskets = baskets.filter(F.col("order_date").isNotNull())
    labeled_baskets = dated_baskets.withColumn(
        "is_new", F.col("order_date") >= F.lit(first_new_day).cast("date")
    )
    old_confidence = F.max(F.when(~F.col("is_new"), F.col("confidence")))
    new_confidence = F.max(F.when(F.col("is_new"), F.col("confidence")))
    status = (
        F.when(old_confidence.isNull(), "new")
        .when(new_confidence.isNull(), "gone")
        .otherwise("kept")
    )
    return (
        mine_association_rules(labeled_baskets, threshold, by=["is_new"])
        .groupBy("antecedent", "consequent")
        .agg(
            status.alias("status"),
            old_confidence.alias("old_confidence"),
            new_confidence.alias("new_confidence"),
        )
    )


def _compute_rule_metrics(
    splits: DataFrame, itemsets: DataFrame, min_confidence: float, by: Sequence[str]
) -> DataFrame:
    """Look up the antecedent and consequent frequencies of each split and compute the rule metrics."""
    freq_lookup = Lookup(
        itemsets.select(*by, F.col("items").alias("half"), F.col("freq").alias("n")),
        *by,
        "half",
    )
    rules = splits.withColumn("antecedent", F.array_except("items", "consequent"))
    for side in ("antecedent", "consequent"):
        rules = freq_lookup.join(
            rules.withColumn("half", F.col(side))
        ).withColumnRenamed("n", f"{side}_freq")
    freq, antecedent_freq, consequent_freq, n_baskets = map(F.col, COUNTS)
    metrics = {
        "confidence": freq / antecedent_freq,
        "lift": exact_ratio([freq, n_baskets], [antecedent_freq, consequent_freq]),
    }
    if min_confidence:
        rules = rules.filter(meets_thresholds(min_confidence=min_confidence))
    return rules.withColumns(metrics).select(
        *by, "antecedent", "consequent", *METRICS, *COUNTS
    )
