import random
from datetime import datetime

import pytest

from basketloom.operators.carts import (
    to_cart_actions,
    cart_states,
    current_carts,
    fold_actions,
    live_actions,
)
from tests import brute_force
from tests.helpers import assert_rows_equal
from tests.shops import SLUGS, cart_events, make_df

CATALOG_ROWS = [(slug, slug, slug, None, None, None) for slug in SLUGS]


def test_removed_and_readded_product_moves_to_end_of_cart(spark, diner_catalog):
    steps = [
        "add burger",
        "add fries",
        "add burger",
        "add napkin",
        "remove burger",
        "add burger",
    ]
    event_time = datetime(2026, 1, 1)
    events = [
        (10 * cart_id + n, cart_id, event_time, event_time, None, *step.split())
        for cart_id in (1, 2)
        for n, step in enumerate(steps)
    ]
    events.append((29, 2, event_time, event_time, None, "clear", None))
    assert_rows_equal(
        current_carts(make_df(spark, events, "cart_events"), diner_catalog),
        [(1, ["fries", "burger"]), (2, [])],
    )


@pytest.mark.parametrize("n_events, clears", [(12_000, 0), (500, 0), (500, 1), (60, 1)])
def test_partitioned_replay_matches_sequential_replay(spark, n_events, clears):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    rows = cart_events(random.Random(n_events + clears), n_events, clears)
    events_df = make_df(session, rows, "cart_events")
    catalog_df = make_df(session, CATALOG_ROWS, "product_catalog")
    expected_carts, expected_states = brute_force.replay_cart_events(rows, set(SLUGS))
    assert_rows_equal(
        current_carts(events_df, catalog_df), list(expected_carts.items())
    )
    assert_rows_equal(cart_states(events_df, catalog_df), expected_states)


def test_late_events_apply_correctly_after_pruning_actions(spark):
    rows = cart_events(random.Random(3), 300)
    catalog_df = make_df(spark, CATALOG_ROWS, "product_catalog")
    early_df, late_df = (
        to_cart_actions(make_df(spark, batch, "cart_events"), catalog_df)
        for batch in (rows[:200], rows[200:])
    )
    pruned_df = live_actions(early_df)
    assert pruned_df.count() < 150
    assert_rows_equal(
        fold_actions(pruned_df.unionByName(late_df, True)),
        list(brute_force.replay_cart_events(rows, set(SLUGS))[0].items()),
    )
