"""Validation of recommendation requests, for both typed rows and raw JSON bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.baskets import (
    entry_count,
    has_null_entry,
    empty_product_array,
)
from basketloom.functions.binding import with_pushdown_barrier
from basketloom.functions.json_text import parse_json_strict

# Maps each request mode to the model whose lookup serves it.
SOURCE_BY_MODE = {"known": "als", "anonymous": "mba"}


def is_signed_in() -> Column:
    """Return whether the row's ``user_id`` is neither null nor empty."""
    return F.coalesce("user_id", F.lit("")) != ""


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add an ``error`` code to invalid requests and the serving ``source`` to valid ones."""
    validated = requests.withColumn(
        "error", _first_error(F.lit(False), has_null_entry("cart"))
    )
    source = F.coalesce(
        *[F.when(F.col("mode") == mode, name) for mode, name in SOURCE_BY_MODE.items()]
    )
    return validated.withColumn("source", F.when(F.col("error").isNull(), source))


def parse_request_bodies(raw_requests: DataFrame) -> DataFrame:
    """Parse each ``body``, adding an ``error`` if it is invalid, or its ``mode``, ``user_id`` and ``cart`` if valid.

    Fields are read as variants, because Spark would otherwise silently coerce numbers to strings.
    A variant cannot hold an object with duplicate keys. Such a value is valid JSON of the wrong type for every field,
    so an empty object is used as a placeholder.
    """

    def get_json_type(value: Column | str) -> Column:
        return F.schema_of_variant(value)

    def extract_string(value: Column) -> Column:
        return F.when(get_json_type(value) == "STRING", value.cast("string"))

    def parse_field(field: str) -> Column:
        placeholder = F.struct(F.parse_json(F.lit("{}")).alias(field))
        return F.coalesce(
            parse_json_strict("body", f"struct<{field}:variant>"), placeholder
        )[field].alias(field)

    is_object = parse_json_strict("body", "struct<mode:string>").isNotNull()
    fallback = F.when(
        is_object, F.struct(*map(parse_field, ("mode", "user_id", "cart")))
    )
    payload = F.coalesce(
        parse_json_strict("body", "struct<mode:variant,user_id:variant,cart:variant>"),
        fallback,
    )
    parsed = raw_requests.withColumn(
        "sent", with_pushdown_barrier(payload)
    ).withColumns(
        {
            "mode": extract_string(F.col("sent.mode")),
            "user_id": extract_string(F.col("sent.user_id")),
            "cart": F.transform(
                F.try_variant_get("sent.cart", "$", "array<variant>"), extract_string
            ),
        }
    )
    is_invalid_user = ~get_json_type("sent.user_id").isin("STRING", "VOID")
    is_invalid_cart = (
        F.col("sent.cart").isNotNull() & F.col("cart").isNull()
    ) | has_null_entry("cart")
    error = F.when(F.col("sent").isNull(), "bad_json").otherwise(
        _first_error(is_invalid_user, is_invalid_cart)
    )
    fields = {
        "mode": F.col("mode"),
        "user_id": F.col("user_id"),
        "cart": F.coalesce("cart", empty_product_array()),
    }
    valid_fields = [
        F.when(F.col("error").isNull(), value).alias(name)
        for name, value in fields.items()
    ]
    return parsed.withColumn("error", error).select(
        *raw_requests.columns, "error", *valid_fields
    )


def _first_error(is_invalid_user: Column, is_invalid_cart: Column) -> Column:
    mode = F.coalesce("mode", F.lit(""))
    return (
        F.when(~mode.isin(*SOURCE_BY_MODE), "bad_mode")
        .when(is_invalid_user, "bad_user")
        .when(is_invalid_cart, "bad_cart")
        .when((mode == "known") & ~is_signed_in(), "missing_user")
        .when((mode == "anonymous") & (entry_count("cart") == 0), "empty_cart")
    )
