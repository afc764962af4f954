"""Column expressions for product arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BASKET_COLUMN = "order_product_list"


def empty_product_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return F.array().cast("array<string>")


def distinct_products(products: Column | str, exclude: Iterable[str] = ()) -> Column:
    """Deduplicate the array in first-seen order, dropping nulls and any products in ``exclude``."""
    return F.array_except(
        products, F.array(F.lit(None).cast("string"), *map(F.lit, exclude))
    )


def prepend_null(products: Column | str) -> Column:
    """Prepend a null sentinel. When the array is exploded, the sentinel row represents the whole array."""
    return F.concat(F.array(F.lit(None).cast("string")), products)


def has_product(products: Column | str) -> Column:
    """Check whether the array has a non-null element. Returns false for a null array."""
    return F.array_max(products).isNotNull()


def has_null_entry(products: Column | str) -> Column:
    """Check whether the array has a null element. Returns false for a null array."""
    return F.coalesce(F.exists(products, lambda entry: entry.isNull()), F.lit(False))


def contains_all(products: Column | str, required: Column | str) -> Column:
    """Check that all ``required`` products are present. Testing the first one avoids building a set for most rows."""
    contains_rest = (F.array_size(required) == 1) | (
        F.size(F.array_except(required, products)) == 0
    )
    return (F.array_size(required) == 0) | (
        F.array_contains(products, F.get(required, 0)) & contains_rest
    )


def entry_count(entries: Column | str) -> Column:
    """Return the array size, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0))


def explode_basket(basket: Column | str = BASKET_COLUMN) -> Column:
    """Explode a basket into one row per product. The basket must be non-empty.

    ``explode_outer`` is deliberate. For a plain ``explode``, Spark infers a non-empty filter and pushes it below the
    cleaning step, which then runs three times per row.
    """
    return F.explode_outer(basket)


def subset_masks(items: Column | str) -> Column:
    """Return the bitmasks of all non-empty subsets of a short, non-empty array."""
    return F.sequence(
        F.lit(1).cast("long"), F.pow(F.lit(2), F.size(items)).cast("long") - 1
    )


def subset_by_mask(items: Column | str, mask: Column | str) -> Column:
    """Select the elements whose bit is set in ``mask``, preserving their order."""
    return F.filter(items, lambda _, position: F.getbit(mask, position) == 1)
