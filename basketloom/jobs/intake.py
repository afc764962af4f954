"""Validate incoming data and quarantine invalid records with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.jobs.settings import Workspace
from basketloom.operators.partitions import checkpoint
from basketloom.operators.quality import (
    count_quality_violations,
    quarantine,
    unmapped_names,
)
from basketloom.operators.requests import parse_request_bodies
from basketloom.sources.stores import TableStore


def check_source(workspace: Workspace) -> dict:
    """Count data quality violations in the source orders. For display names, also write unmapped rows and names."""
    settings = workspace.settings
    orders_df = workspace.orders()
    report = {"defects": dict(count_quality_violations(orders_df).collect())}
    if settings.display_names and workspace.has_catalog():
        for name, find_unmapped in [
            ("quarantined_orders", quarantine),
            ("unmapped_product_names", unmapped_names),
        ]:
            unmapped_df = find_unmapped(
                orders_df, workspace.catalog(), settings.exclude_items
            )
            report[name] = workspace.tables.replace(name, unmapped_df).count()
    return report


def validate_request_bodies(
    requests_df: DataFrame, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Parse request bodies, then overwrite and return ``accepted_requests`` and ``rejected_bodies`` (with errors)."""
    parsed_df = checkpoint(parse_request_bodies(requests_df))
    is_valid = F.col("error").isNull()
    accepted_df = store.replace(
        "accepted_requests", parsed_df.filter(is_valid).drop("body", "error")
    )
    rejected_df = store.replace(
        "rejected_bodies", parsed_df.filter(~is_valid).drop("mode", "user_id", "cart")
    )
    return accepted_df, rejected_df
