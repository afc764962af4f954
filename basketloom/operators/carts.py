"""Rebuild carts from a log of add, remove and clear events that may be late, duplicated or out of order.

Regular carts are replayed with window functions after one shuffle. A skewed cart (a hot key, such as a kiosk) is
first range-partitioned into consecutive slices. Each slice is reduced to its net effect, a few rows per product, and
only those reduced rows are ever combined in a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketloom.functions.binding import with_pushdown_barrier
from basketloom.operators.joins import Lookup, find_hot_keys
from basketloom.operators.partitions import (
    checkpoint,
    repartition_at_least,
    range_partition,
)

_SLICE_KEYS = ["cart_id", "slice"]
_STEPS_PER_RUN = 32
# Keep partitions small, because a replay sorts its events several times within one task.
_EVENTS_PER_TASK = 200_000


def to_cart_actions(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events as ``(cart_id, action, product_slug, moment, user_id)``; all but the id is null if one does nothing."""
    on_sale = checkpoint(
        catalog.select("product_slug", F.lit(True).alias("on_sale")).distinct()
    )
    event_type = F.col("event_type")
    slug = F.col("product_slug")
    is_product_action = ((event_type == "add") & F.col("on_sale")) | (
        (event_type == "remove") & slug.isNotNull()
    )
    is_valid_action = is_product_action | (event_type == "clear")
    enriched = Lookup(on_sale, "product_slug").join(events, "left")
    return enriched.select(
        "cart_id",
        F.when(is_valid_action, event_type).alias("action"),
        F.when(is_product_action, slug).alias("product_slug"),
        F.when(is_valid_action, F.struct("event_time", "event_id")).alias("moment"),
        F.when(is_valid_action, F.col("user_id")).alias("user_id"),
    )


def current_carts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each cart's final contents as ``(cart_id, cart)``, with products in the order they were added."""
    return fold_actions(to_cart_actions(events, catalog))


def fold_actions(actions: DataFrame) -> DataFrame:
    """Compute ``current_carts`` from the output of ``to_cart_actions``."""
    rows, skewed = _split_skewed_carts(actions.drop("user_id"))
    if skewed is not None:
        rows = rows.unionByName(_net_effects(skewed))
    added_at = F.min(F.when(_is_action("add"), F.col("moment"))).alias("added_at")
    products = (
        _drop_undone_actions(rows, "cart_id")
        .groupBy("cart_id", "product_slug")
        .agg(added_at)
    )
    cart_items = F.collect_list(
        F.when(F.col("added_at").isNotNull(), F.struct("added_at", "product_slug"))
    )
    return products.groupBy("cart_id").agg(
        F.sort_array(cart_items)["product_slug"].alias("cart")
    )


def live_actions(actions: DataFrame) -> DataFrame:
    """Drop actions permanently superseded by a later remove or clear, regardless of late-arriving events."""
    rows, skewed = _split_skewed_carts(actions.drop("user_id"))
    if skewed is not None:
        rows = rows.unionByName(skewed)
    return _drop_undone_actions(rows, *_SLICE_KEYS).distinct().drop("slice")


def cart_states(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a ``cart`` snapshot after every add or remove that changed the cart and left it non-empty.

    Each row has the event's ``cart_id``, ``event_id`` and ``user_id``. ``next_added`` is the product added by the
    cart's next change, or null if that change is not an add.
    """
    regular, skewed = _split_skewed_carts(
        to_cart_actions(events, catalog).filter(F.col("action").isNotNull())
    )
    regular = repartition_at_least(
        regular, events.count() / _EVENTS_PER_TASK, "cart_id"
    )
    changes = _extract_state_changes(regular.withColumn("is_carried", F.lit(False)))
    states = _reconstruct_states(changes)
    if skewed is not None:
        replay = skewed.withColumn("is_carried", F.lit(False)).unionByName(
            _carry_forward_adds(skewed), allowMissingColumns=True
        )
        states = states.unionByName(
            _reconstruct_states(
                _link_adjacent_slices(checkpoint(_extract_state_changes(replay)))
            )
        )
    return states


def _is_action(action: str) -> Column:
    return F.col("action") == action


def _event_time_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("moment")


def _cumulative_window(*keys: str) -> WindowSpec:
    return _event_time_window(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _split_skewed_carts(actions: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split actions into regular carts (one slice each) and skewed carts (many slices; ``None`` if there are none)."""
    hot_keys = find_hot_keys(actions, "cart_id")
    if hot_keys.isEmpty():
        return actions.withColumn("slice", F.lit(0)), None
    skewed = range_partition(
        actions.join(hot_keys, "cart_id", "semi").distinct(), "cart_id", "moment"
    )
    return actions.join(hot_keys, "cart_id", "anti").withColumn(
        "slice", F.lit(0)
    ), skewed.drop("slice_row")


def _drop_undone_actions(actions: DataFrame, *keys: str) -> DataFrame:
    cleared_at = F.max(F.when(_is_action("clear"), F.col("moment"))).over(
        Window.partitionBy(*keys)
    )
    removed_at = F.max(F.when(_is_action("remove"), F.col("moment"))).over(
        Window.partitionBy(*keys, "product_slug")
    )
    with_cutoff = actions.withColumn("cleared", cleared_at).withColumn(
        "undone_at", F.greatest("cleared", removed_at)
    )
    return with_cutoff.filter("undone_at IS NULL OR moment >= undone_at").select(
        *actions.columns
    )


def _net_effects(sliced: DataFrame) -> DataFrame:
    """Reduce each slice to its last clear, and each product's last remove and first subsequent add."""
    return (
        _drop_undone_actions(sliced, *_SLICE_KEYS)
        .groupBy(*_SLICE_KEYS, "action", "product_slug")
        .agg(F.min("moment").alias("moment"))
    )


def _carry_forward_adds(sliced: DataFrame) -> DataFrame:
    """For each slice, return the earlier adds whose products are still in the cart when the slice begins."""

    def find_next_slice(action: str, *keys: str) -> Column:
        lookahead = (
            Window.partitionBy(*keys)
            .orderBy(F.desc("moment"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.min(F.when(_is_action(action), F.col("slice"))).over(lookahead)

    last_active_slice = F.least(
        find_next_slice("clear", "cart_id"),
        F.max("slice").over(Window.partitionBy("cart_id")),
        find_next_slice("remove", "cart_id", "product_slug"),
    )
    return (
        _net_effects(sliced)
        .withColumn("held_until", last_active_slice)
        .filter(_is_action("add") & (F.col("held_until") > F.col("slice")))
        .groupBy("cart_id", "action", "product_slug", "held_until")
        .agg(F.min("moment").alias("moment"), F.min("slice").alias("slice"))
        .withColumns(
            {
                "slice": F.explode(F.sequence(F.col("slice") + 1, "held_until")),
                "is_carried": F.lit(True),
            }
        )
        .drop("held_until")
    )


def _extract_state_changes(actions: DataFrame) -> DataFrame:
    """Drop no-op adds and removes, and number each slice's non-carried changes as ``step``.

    A ``visit`` lasts from one clear to the next. Adds and removes are idempotent, so duplicate deliveries are no-ops.
    """
    was_in_cart = F.lag(_is_action("add"), 1, False).over(
        _event_time_window(*_SLICE_KEYS, "visit", "product_slug")
    )
    return (
        actions.withColumn(
            "visit",
            F.count_if(_is_action("clear")).over(_cumulative_window(*_SLICE_KEYS)),
        )
        .withColumn("was_held", was_in_cart)
        .filter(_is_action("clear") | (_is_action("remove") == F.col("was_held")))
        .withColumns(
            {
                "step": F.count_if(~F.col("is_carried")).over(
                    _cumulative_window(*_SLICE_KEYS)
                ),
                "next_change": F.lead(F.struct("action", "product_slug")).over(
                    _event_time_window(*_SLICE_KEYS)
                ),
            }
        )
    )


def _link_adjacent_slices(changes: DataFrame) -> DataFrame:
    """Set ``next_change`` on the last change of each slice to the first change of the cart's next slice."""
    next_first_change = F.lead("opening").over(
        Window.partitionBy("cart_id").orderBy("slice")
    )
    first_changes = changes.filter("step = 1").select(
        *_SLICE_KEYS, F.struct("action", "product_slug").alias("opening")
    )
    links = Lookup(
        checkpoint(
            first_changes.select(*_SLICE_KEYS, next_first_change.alias("following"))
        ),
        *_SLICE_KEYS,
    )
    return links.join(changes, "left").withColumn(
        "next_change", F.coalesce("next_change", "following")
    )


def _reconstruct_states(changes: DataFrame) -> DataFrame:
    """Reconstruct the cart contents at each change.

    Each add defines a validity interval from its own step to the ``last_step`` before a remove or clear. Steps are
    bucketed into short runs, so a change is compared only with the intervals that overlap its run.
    """
    visit_end = F.max("step").over(Window.partitionBy(*_SLICE_KEYS, "visit"))
    removed_at = F.lead("step").over(
        _event_time_window(*_SLICE_KEYS, "visit", "product_slug")
    )
    last_step = F.when(
        _is_action("add"), F.coalesce(removed_at - 1, F.col("visit_end"))
    ).otherwise(F.col("step"))
    first_run, last_run = (
        F.floor(F.col(step_col) / _STEPS_PER_RUN) for step_col in ("step", "last_step")
    )
    interval = F.when(
        _is_action("add"), F.struct("moment", "product_slug", "step", "last_step")
    )
    next_added = F.when(
        F.col("next_change.action") == "add", F.col("next_change.product_slug")
    ).alias("next_added")
    is_original_change = ~F.col("is_carried") & (F.col("run") == first_run)
    change = F.when(
        is_original_change, F.struct("step", "moment.event_id", "user_id", next_added)
    )
    active_intervals = F.filter(
        "holdings", lambda x: F.col("step").between(x["step"], x["last_step"])
    )
    return (
        changes.filter(~_is_action("clear"))
        .withColumn("visit_end", visit_end)
        .withColumn("last_step", last_step)
        .withColumn("run", F.explode_outer(F.sequence(first_run, last_run)))
        .groupBy(*_SLICE_KEYS, "visit", "run")
        .agg(
            F.sort_array(F.collect_list(interval)).alias("holdings"),
            F.collect_list(change).alias("changes"),
        )
        .select("cart_id", "holdings", F.inline("changes"))
        .select(
            "cart_id",
            "event_id",
            "user_id",
            "next_added",
            with_pushdown_barrier(active_intervals["product_slug"]).alias("cart"),
        )
        .filter(F.size("cart") > 0)
    )
