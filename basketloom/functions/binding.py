"""Helpers that make Spark evaluate an expensive expression once instead of at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding the value to a lambda variable so that it is evaluated once."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through a column, so that downstream filters do not re-evaluate its expression."""
    return F.explode_outer(F.array(value))
