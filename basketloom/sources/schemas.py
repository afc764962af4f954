"""Schema definitions for the shop tables, and schema validation."""

from pyspark.sql import DataFrame

ColumnTypes = dict[str, str]

ORDERS_SCHEMA: ColumnTypes = {
    "order_id": "string",
    "user_id": "string",
    "order_date": "date",
    "store_id": "string",
    "products": "array<string>",
}
CATALOG_SCHEMA: ColumnTypes = {
    "product_id": "string",
    "product_name": "string",
    "product_slug": "string",
    "category": "string",
    "base_price": "double",
    "popularity_weight": "double",
}
SHOP_TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "raw_orders": ORDERS_SCHEMA,
    "till_orders": ORDERS_SCHEMA,
    "product_catalog": CATALOG_SCHEMA,
    "shop_templates": {
        "vertical": "string",
        "products": "array<struct<name:string,slug:string,category:string,"
        "base_price:double,popularity_weight:int>>",
        "affinities": "array<struct<category_a:string,category_b:string,affinity:double>>",
    },
    "recommend_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "mode": "string",
        "user_id": "string",
        "cart": "array<string>",
    },
    "request_bodies": {
        "call_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "cart_events": {
        "event_id": "bigint",
        "cart_id": "bigint",
        "event_time": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "user_id": "string",
        "event_type": "string",
        "product_slug": "string",
    },
    "product_searches": {
        "search_id": "bigint",
        "searched_at": "timestamp_ntz",
        "search_text": "string",
        "category": "string",
    },
    "live_product_lists": {"product_slug": "string", "recommendations": "string"},
    "live_user_lists": {"user_id": "string", "recommendations": "string"},
    "product_factors": {"product_slug": "string", "features": "array<float>"},
    "user_factors": {"user_id": "string", "features": "array<float>"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema definition to a Spark DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def require_columns(
    df: DataFrame, expected_schema: ColumnTypes, description: str
) -> DataFrame:
    """Return ``df`` if it has the expected columns and types, or raise a ``SchemaError`` listing every mismatch."""
    actual_schema = dict(df.dtypes)
    errors = [
        f"column '{name}' is {actual_schema.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_schema.items()
        if actual_schema.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{description}: {'; '.join(errors)}")
    return df
