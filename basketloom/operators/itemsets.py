"""Frequent itemset mining using map-side partial aggregation.

The baskets are scanned three times, regardless of itemset size:

1. Count products.
2. Count pairs of frequent products, using the less frequent product of each frequent pair as its prefix.
3. For each product in a basket, project the basket onto that prefix's frequent extensions. These *suffixes* (the
   ``tail`` column) are short and often identical, so duplicates are merged into one weighted row.

Larger itemsets are mined from the suffixes alone. Only counts are shuffled, and no task ever holds all the baskets
of one product, store or month, which avoids the skew that a best seller causes in tree-based miners.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import ceil_fraction_of
from basketloom.functions.baskets import (
    BASKET_COLUMN,
    explode_basket,
    subset_by_mask,
    subset_masks,
)
from basketloom.functions.binding import with_pushdown_barrier
from basketloom.functions.hashing import hash_uniform
from basketloom.operators.features import count_items
from basketloom.operators.joins import Lookup, with_total
from basketloom.operators.partitions import checkpoint, ensure_parallelism

# All subsets of the suffixes are counted in one pass when that costs no more than a few level-wise steps.
_MAX_ENUMERATED_SUFFIX_LENGTH = 16
_MIN_STEPS_TO_SKIP = 4
# A frequent itemset of this size has over a trillion frequent subsets.
_INTRACTABLE_ITEMSET_SIZE = 40
# Oversample slightly to compensate for empty baskets and sampling variance.
_OVERSAMPLING_FACTOR = 1.1


class TooManyItemsetsError(ValueError):
    """Raised when a frequent itemset has too many subsets to enumerate."""


@dataclass(frozen=True)
class SupportThreshold:
    """The minimum number (``min_count``) and fraction (``min_support``) of baskets a frequent itemset must appear in."""

    min_support: float = 0.0
    min_count: int = 1

    def __post_init__(self):
        if self.min_support < 0 or self.min_count < 1:
            raise ValueError(
                "min_support must not be negative, and min_count must be at least 1"
            )

    def baskets_needed(self, n_baskets: Column) -> Column:
        """Return the minimum support count for a total of ``n_baskets`` baskets."""
        return F.greatest(
            F.lit(self.min_count), ceil_fraction_of(n_baskets, self.min_support)
        )


DEFAULT_THRESHOLD = SupportThreshold(min_support=0.002, min_count=5)


def frequent_itemsets(
    baskets: DataFrame,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    by: Sequence[str] = (),
    size_limit: int = _INTRACTABLE_ITEMSET_SIZE,
) -> DataFrame:
    """Return all frequent itemsets of any size as ``(items, freq, n_baskets, support)``, with sorted items.

    With ``by``, each group of baskets is mined independently within the same passes. Group keys must not be null.
    Baskets that are expensive to compute, such as those with mapped names, are best written to a table first.

    The result is never truncated. If repeated orders show that an itemset of over ``size_limit`` products is frequent,
    ``TooManyItemsetsError`` is raised. In that case, carts can still be scored with ``scoring_rules``.
    """
    return _mine_itemsets(
        ensure_parallelism(baskets.select(*by, BASKET_COLUMN)),
        threshold,
        by,
        size_limit,
    )


def _mine_itemsets(
    baskets: DataFrame, threshold: SupportThreshold, by: Sequence[str], size_limit: int
) -> DataFrame:
    items = frequent_items(baskets, threshold, by)
    pairs = frequent_pairs(baskets, items, by)
    pairs = pairs.withColumns(
        {"prefix": F.array("rarer.item"), "added": F.array("commoner.item")}
    )

    levels = [items.select(*by, F.array("item").alias("items"), "freq", "n_baskets")]
    for level in _extend_prefixes(initial_suffixes(baskets, by), pairs, by, size_limit):
        levels.append(
            level.select(
                *by,
                F.sort_array(F.concat("prefix", "added")).alias("items"),
                "freq",
                "n_baskets",
            )
        )
    itemsets = checkpoint(reduce(DataFrame.unionByName, levels).hint("rebalance"))
    return itemsets.withColumn("support", F.col("freq") / F.col("n_baskets"))


def approx_frequent_itemsets(
    baskets: DataFrame,
    row_key: str,
    threshold: SupportThreshold = DEFAULT_THRESHOLD,
    relative_error: float = 0.1,
    threshold_error: float = 0.25,
    z_score: float = 5.0,
    expected_baskets: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Estimate ``(items, support)`` from a sample whose size depends on the target precision, not the table size.

    An estimate must be ``z_score`` standard errors off to miss by both ``relative_error`` times the support and
    ``threshold_error`` times the threshold. A table smaller than the required sample is used in full.
    ``row_key`` must name a unique column, so that duplicate baskets are sampled independently.
    ``expected_baskets``, such as the row count before cleaning, saves a pass; a large overestimate causes resampling.
    """
    if threshold.min_support == 0:
        raise ValueError("sampling needs a threshold with a min_support")
    # The bound is tightest at the support where both errors are equal.
    min_sample_size = z_score**2 / (
        relative_error * threshold_error * threshold.min_support
    )
    n_baskets = baskets.count() if expected_baskets is None else expected_baskets
    while True:
        fraction = min(1.0, _OVERSAMPLING_FACTOR * min_sample_size / max(n_baskets, 1))
        sample = baskets.filter(hash_uniform(row_key, F.lit(seed)) < fraction).select(
            BASKET_COLUMN
        )
        sample = checkpoint(
            sample.repartition(baskets.sparkSession.sparkContext.defaultParallelism)
        )
        if fraction == 1 or (sample_size := sample.count()) >= min_sample_size:
            break
        n_baskets = max(sample_size, 1) / fraction
    sample_threshold = SupportThreshold(
        threshold.min_support, max(1, math.floor(threshold.min_count * fraction))
    )
    return _mine_itemsets(
        sample, sample_threshold, (), _INTRACTABLE_ITEMSET_SIZE
    ).select("items", "support")


def frequent_items(
    baskets: DataFrame, threshold: SupportThreshold, by: Sequence[str]
) -> DataFrame:
    """Return each frequent ``item`` with its ``freq``, a unique ``code``, and its group's ``n_baskets`` and ``needed``."""
    counts = with_total(
        checkpoint(count_items(baskets, *by)), "first_count", "n_baskets", by
    )
    items = counts.select(
        *by,
        "n_baskets",
        threshold.baskets_needed(F.col("n_baskets")).alias("needed"),
        F.col("product").alias("item"),
        F.col("basket_count").alias("freq"),
    )
    return checkpoint(
        items.filter("freq >= needed").withColumn(
            "code", F.monotonically_increasing_id()
        )
    )


def frequent_pairs(
    baskets: DataFrame, items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each frequent pair with its ``freq``, and its ``rarer`` and ``commoner`` product as ``(freq, item)``.

    Pairs are generated within each basket and counted map-side. Their number is bounded by the threshold rather than
    the table size, because at most ``mean basket size / min_support`` products can be frequent.
    """
    code_lookup = Lookup(items, *by, "item")
    first_items = code_lookup.join(
        baskets.select(
            *by, BASKET_COLUMN, F.posexplode_outer(BASKET_COLUMN).alias("start", "item")
        )
    )
    pairs = first_items.select(
        *by,
        "start",
        F.col("code").alias("first"),
        F.posexplode_outer(BASKET_COLUMN).alias("at", "item"),
    )
    pair_items = (
        code_lookup.join(pairs.filter("at > start"))
        .groupBy(
            F.least("first", "code").alias("low"),
            F.greatest("first", "code").alias("high"),
            "needed",
        )
        .count()
        .filter("count >= needed")
        .select("low", "high", "count", F.explode(F.array("low", "high")).alias("code"))
    )
    product = F.struct("freq", "item")
    return checkpoint(
        code_lookup.by("code")
        .join(pair_items)
        .groupBy("low", "high", *by, "n_baskets", "needed")
        .agg(
            F.max("count").alias("freq"),
            F.min(product).alias("rarer"),
            F.max(product).alias("commoner"),
        )
        .drop("low", "high")
    )


def initial_suffixes(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per basket item, with the item as ``prefix``, the full basket as ``tail`` and a ``weight`` of 1."""
    line_items = baskets.select(
        *by, explode_basket().alias("item"), F.col(BASKET_COLUMN).alias("tail")
    )
    return line_items.select(
        *by, F.array("item").alias("prefix"), "tail", F.lit(1).alias("weight")
    )


def prune_suffixes(
    suffixes: DataFrame, extensions: DataFrame, by: Sequence[str], min_size: int
) -> DataFrame:
    """Intersect each suffix with its prefix's ``partners``, in that array's order, and merge duplicates.

    The result includes the other columns of ``extensions``, which must be unique by group and prefix.
    """
    group_cols = extensions.drop("partners").columns
    return checkpoint(
        Lookup(checkpoint(extensions), *by, "prefix")
        .join(suffixes.select(*by, "prefix", "tail", "weight"))
        .select(
            *group_cols,
            "weight",
            with_pushdown_barrier(F.array_intersect("partners", "tail")).alias("tail"),
        )
        .filter(F.size("tail") >= min_size)
        .groupBy(*group_cols, "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_prefixes(
    suffixes: DataFrame, level: DataFrame, by: Sequence[str], size_limit: int
) -> Iterator[DataFrame]:
    """Yield ``level``, the frequent single-item extensions of the current prefixes, then all longer extensions."""
    group_cols = [*by, "n_baskets", "needed", "prefix"]
    suffix_size = F.size("tail")
    items_by_freq = F.flatten(
        F.sort_array(F.collect_list(F.struct("freq", "added")))["added"]
    ).alias("partners")

    def count_frequent_extensions(df: DataFrame, added: Column) -> DataFrame:
        return (
            df.groupBy(*group_cols, added.alias("added"))
            .agg(F.sum("weight").alias("freq"))
            .filter("freq >= needed")
        )

    while True:
        yield level
        suffixes = prune_suffixes(
            suffixes,
            level.groupBy(*group_cols).agg(items_by_freq).filter("size(partners) > 1"),
            by,
            min_size=2,
        )
        stats = suffixes.agg(
            F.max(suffix_size).alias("longest"),
            F.max(F.when(F.expr("weight >= needed"), suffix_size).otherwise(0)).alias(
                "longest_frequent"
            ),
            (F.sum(2**suffix_size) / F.sum(suffix_size**2)).alias("steps_to_list_all"),
        ).first()
        if stats.longest is None:
            return
        if stats.longest_frequent >= size_limit:
            raise TooManyItemsetsError(
                f"a set of over {stats.longest_frequent} products is frequent, and so are all its subsets, "
                "which are too many to list; raise the threshold or leave out repeated bulk orders"
            )
        if (
            stats.longest <= _MAX_ENUMERATED_SUFFIX_LENGTH
            and stats.steps_to_list_all <= _MIN_STEPS_TO_SKIP
        ):
            subsets = suffixes.withColumn(
                "mask", F.explode(subset_masks("tail"))
            ).filter(F.bit_count("mask") > 1)
            yield count_frequent_extensions(subsets, subset_by_mask("tail", "mask"))
            return
        suffixes = suffixes.select(
            "*", F.posexplode("tail").alias("at", "item")
        ).withColumns(
            {
                "prefix": F.concat("prefix", F.array("item")),
                "tail": F.slice("tail", F.col("at") + 2, suffix_size),
            }
        )
        level = checkpoint(
            count_frequent_extensions(
                suffixes.withColumn("item", F.explode("tail")), F.array("item")
            )
        )
