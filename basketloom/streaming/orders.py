"""Streaming jobs for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import exact_ratio
from basketloom.functions.baskets import BASKET_COLUMN, explode_basket, prepend_null
from basketloom.operators.cleaning import clean_orders
from basketloom.operators.features import primary_store_aggregates
from basketloom.operators.itemsets import DEFAULT_THRESHOLD, SupportThreshold
from basketloom.operators.joins import Lookup
from basketloom.operators.partitions import checkpoint
from basketloom.streaming.base import (
    UpsertTable,
    StreamJob,
    make_batch_label,
    deduplicate_stream,
)


class CleanOrdersJob(StreamJob):
    """Clean, deduplicate and store orders for the next training run."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(clean_orders(stream), "order_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.table("cleaned_orders").append(batch, make_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.tables.read("cleaned_orders")


class WeeklySupportJob(StreamJob):
    """Compute product support per week (Monday to Sunday). The null-product row holds the week's basket total."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._counts = UpsertTable(
            self.tables, "weekly_counts", "week_start", "product"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        baskets = clean_orders(stream).filter(F.col("order_date").isNotNull())
        order_lines = baskets.select(
            F.date_sub("order_date", F.weekday("order_date")).alias("week_start"),
            explode_basket(prepend_null(BASKET_COLUMN)).alias("product"),
        )
        return order_lines.groupBy("week_start", "product").agg(
            F.count("*").alias("basket_count")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        counts = self._counts.read()
        weekly_totals = counts.filter("product IS NULL").select(
            "week_start", F.col("basket_count").alias("n_baskets")
        )
        product_counts = Lookup(weekly_totals, "week_start").join(
            counts.filter("product IS NOT NULL")
        )
        return product_counts.select(
            *counts.columns,
            (F.col("basket_count") / F.col("n_baskets")).alias("support"),
        )


class UserProfilesJob(StreamJob):
    """Maintain each user's most visited store and total order count.

    Counts increase monotonically, so each batch can append a user's top store among those it updated without reading
    the table back. The current profile is the maximum over all rows written for that user.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._profiles = self.tables.table("user_profiles", self._best)

    def transform(self, stream: DataFrame) -> DataFrame:
        orders = stream.filter(F.col("user_id").isNotNull()).withColumn(
            "is_total", F.explode(F.lit([False, True]))
        )
        store_col = F.when(~F.col("is_total"), F.col("store_id")).alias("primary_store")
        return orders.groupBy("user_id", "is_total", store_col).count()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_total = F.col("is_total")
        count = F.col("count")
        count_cols = {
            "store_visits": F.when(is_total, 0).otherwise(count),
            "total_orders": F.when(is_total, count),
        }
        self._profiles.append(
            self._best(batch.withColumns(count_cols)), make_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self._profiles.read()

    @staticmethod
    def _best(df: DataFrame) -> DataFrame:
        total_orders = F.max("total_orders").alias("total_orders")
        return df.groupBy("user_id").agg(
            *primary_store_aggregates("primary_store", "store_visits"), total_orders
        )


class PairRulesJob(StreamJob):
    """Maintain product-to-product association rules using exact counts over the entire stream.

    Any pair may become frequent later, so every co-purchased pair is counted; state size depends on the number of
    products rather than the number of orders. Null is a wildcard: ``(null, x)`` counts the baskets containing ``x``,
    and ``(null, null)`` counts all baskets.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        threshold: SupportThreshold = DEFAULT_THRESHOLD,
    ):
        super().__init__(spark, job_dir)
        self._threshold = threshold
        self._counts = UpsertTable(self.tables, "pair_counts", "low", "high")

    def transform(self, stream: DataFrame) -> DataFrame:
        products = prepend_null(F.sort_array(BASKET_COLUMN)).alias("products")
        low_items = (
            clean_orders(stream)
            .select(products)
            .select("*", F.posexplode_outer("products").alias("at", "low"))
        )
        high_items = F.slice(
            "products",
            F.when(F.col("at") == 0, 1).otherwise(F.col("at") + 2),
            F.size("products"),
        )
        counts = (
            low_items.withColumn("high", F.explode(high_items))
            .groupBy("low", "high")
            .count()
        )
        # Lower counts remain in the state store and are only emitted once they reach min_count.
        return counts.filter(F.col("count") >= self._threshold.min_count)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        counts = self._counts.read()
        counts = counts.withColumn(
            "n_baskets", counts.filter("high IS NULL").select("count").scalar()
        )
        frequent_itemsets = checkpoint(
            counts.filter(
                F.col("count") >= self._threshold.baskets_needed(F.col("n_baskets"))
            )
        )
        product_counts = Lookup(
            frequent_itemsets.filter("low IS NULL")
            .select("high", "count")
            .toDF("product", "n"),
            "product",
        )
        directed_pairs = [
            F.struct(
                F.col(antecedent).alias("antecedent"),
                F.col(consequent).alias("consequent"),
            )
            for antecedent, consequent in [("low", "high"), ("high", "low")]
        ]
        rules = frequent_itemsets.filter("low IS NOT NULL").select(
            "count", "n_baskets", F.inline(F.array(*directed_pairs))
        )
        for side in ("antecedent", "consequent"):
            rules = product_counts.join(
                rules.withColumn("product", F.col(side))
            ).withColumnRenamed("n", f"{side}_freq")
        pair_count, n_baskets, antecedent_freq, consequent_freq = map(
            F.col, ["count", "n_baskets", "antecedent_freq", "consequent_freq"]
        )
        return rules.select(
            "antecedent",
            "consequent",
            pair_count.alias("pair_count"),
            (pair_count / antecedent_freq).alias("confidence"),
            exact_ratio(
                [pair_count, n_baskets], [antecedent_freq, consequent_freq]
            ).alias("lift"),
        )
