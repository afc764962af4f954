"""Streaming job for cart events."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.carts import to_cart_actions, fold_actions, live_actions
from basketloom.operators.joins import Lookup
from basketloom.streaming.base import UpsertTable, StreamJob, make_batch_label

_MAX_ID_RANGES = 32


class CurrentCartsJob(StreamJob):
    """Maintain the current contents of each cart, handling late, duplicate and out-of-order events.

    State is a table of the actions that a late event could still make relevant. Using a table instead of Spark's
    state store avoids holding a hot cart in a single state row processed by one task. The table is sorted by cart ID
    and each batch reads only the ID ranges it affects, so long-inactive carts are not scanned.
    """

    def __init__(self, spark: SparkSession, job_dir: str, catalog: DataFrame):
        super().__init__(spark, job_dir)
        self._catalog = catalog
        self._actions = self.tables.table(
            "live_actions", live_actions, sort_by="cart_id"
        )
        self._carts = UpsertTable(self.tables, "carts", "cart_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._actions.append(
            live_actions(to_cart_actions(batch, self._catalog)),
            make_batch_label(batch_id),
        )
        affected_carts = Lookup(batch.select("cart_id").distinct(), "cart_id")
        # Read without merging so that only the affected carts are shuffled.
        candidate_actions = self.tables.read("live_actions").filter(
            build_range_filter(batch, "cart_id")
        )
        self._carts.upsert(
            fold_actions(affected_carts.join(candidate_actions, "semi")), batch_id
        )

    def result(self) -> DataFrame:
        return self._carts.read()


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter of a few ranges covering all values of an integer column, for Parquet predicate pushdown."""
    value_col = F.col(column)
    min_max_aggs = [F.min(column), F.max(column)]
    low, high = (float(bound or 0) for bound in df.agg(*min_max_aggs).first())
    ranges = (
        df.groupBy(F.width_bucket(value_col, F.lit(low), F.lit(high), _MAX_ID_RANGES))
        .agg(*min_max_aggs)
        .collect()
    )
    return reduce(
        or_, (value_col.between(start, end) for _, start, end in ranges), F.lit(False)
    )
