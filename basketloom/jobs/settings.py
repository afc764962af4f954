"""Settings shared by all jobs, and access to the configured tables."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.generation import OrderVolume
from basketloom.operators.itemsets import DEFAULT_THRESHOLD, SupportThreshold
from basketloom.sources.readers import read_catalog, read_orders
from basketloom.sources.schemas import ORDERS_SCHEMA
from basketloom.sources.stores import (
    FolderStore,
    TableStore,
    open_store,
    open_workspace,
)


@dataclass(frozen=True)
class Settings:
    """Input, training and output settings. A location is a path if it contains a slash, otherwise a catalog name.

    Attributes:
        output: Directory or namespace for the jobs' tables and models.
        serving: Directory, namespace or JDBC URL to publish to. Defaults to ``serving`` under the output.
        jdbc_properties: Additional JDBC connection properties, such as ``user`` and ``password``.
        jdbc_text_type: Database column type for text.
        jdbc_list_type: Database column type for JSON lists, such as ``JSONB``. Defaults to ``jdbc_text_type``.
        export: Directory for exported releases. Defaults to ``export`` under the output.
        export_format: Export file format, which must support arrays: ``parquet``, ``orc`` or ``json``.
        source: Source orders table. Defaults to the generated ``raw_orders`` in the output.
        catalog: Product catalog table. Defaults to ``product_catalog`` in the output, if it exists.
        display_names: Whether the source uses display names, which the catalog maps to slugs.
        exclude_items: Items to drop from every basket, as they appear in the source.
        templates: Table of shop templates used to generate orders when there is no source.
        vertical: Which shop template to use.
        min_support: Minimum fraction of training baskets that must contain a frequent itemset.
        min_count: Minimum number of training baskets that must contain it, in addition to ``min_support``.
        min_transactions: Overrides ``min_support``, expressed as a count out of all cleaned orders.
        k: Length of the stored recommendation lists, and the k in Hit@k.
        trials: Number of hyperparameter trials for the factor model.
    """

    output: str
    serving: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict, repr=False)
    jdbc_text_type: str = "TEXT"
    jdbc_list_type: str | None = None
    export: str | None = None
    export_format: str = "parquet"
    source: str | None = None
    catalog: str | None = None
    display_names: bool = False
    exclude_items: tuple[str, ...] = ()
    templates: str | None = None
    vertical: str | None = None
    order_count: int = OrderVolume.orders
    user_count: int = OrderVolume.users
    store_count: int = OrderVolume.stores
    end_date: date = OrderVolume.end_date
    train_percent: int = 80
    min_support: float = DEFAULT_THRESHOLD.min_support
    min_count: int = DEFAULT_THRESHOLD.min_count
    min_transactions: int | None = None
    min_confidence: float = 0.0
    k: int = 5
    trials: int = 20
    seed: int = 42

    def __post_init__(self):
        if min(self.k, self.trials) < 1:
            raise ValueError("k and trials must be at least 1")
        if not (0 < self.train_percent <= 100 and 0 <= self.min_confidence <= 1):
            raise ValueError(
                "train_percent must lie between 1 and 100, and min_confidence between 0 and 1"
            )

    def threshold(self, n_orders: int) -> SupportThreshold:
        """Return the support threshold for frequent itemsets, given the number of cleaned orders."""
        support = (
            self.min_support
            if self.min_transactions is None
            else self.min_transactions / max(n_orders, 1)
        )
        return SupportThreshold(support, self.min_count)

    @property
    def volume(self) -> OrderVolume:
        """The volume of synthetic order data to generate."""
        return OrderVolume(
            self.order_count, self.user_count, self.store_count, self.end_date
        )

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys match the field names."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        return cls(
            **{**values, "exclude_items": tuple(values.get("exclude_items", ()))}
        )


class Workspace:
    """The configured inputs and outputs. Each is opened lazily, and inputs are validated on first use."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    @cached_property
    def tables(self) -> FolderStore:
        """The store for the jobs' internal tables."""
        return open_workspace(self.spark, self.settings.output)

    @cached_property
    def serving(self) -> TableStore:
        """The store for the published serving tables."""
        settings = self.settings
        location = settings.serving or (self.tables.folder / "serving").path
        column_types = {
            "text_type": settings.jdbc_text_type,
            "list_type": settings.jdbc_list_type,
        }
        return open_store(
            self.spark, location, properties=settings.jdbc_properties, **column_types
        )

    def orders(self) -> DataFrame:
        """Read the raw orders, selecting only the columns in ``ORDERS_SCHEMA``."""
        source = self.settings.source
        return (
            read_orders(self.spark, source)
            if source
            else self.tables.read("raw_orders")
        ).select(*ORDERS_SCHEMA)

    def has_catalog(self) -> bool:
        """Check whether a product catalog is configured or has been generated."""
        return (
            bool(self.settings.catalog) or self.tables.table("product_catalog").exists()
        )

    def catalog(self) -> DataFrame:
        """Read the product catalog."""
        source = self.settings.catalog
        return (
            read_catalog(self.spark, source)
            if source
            else self.tables.read("product_catalog")
        )

    def model_path(self, name: str) -> str:
        """Return the storage path of the ``rules`` or ``factors`` model."""
        return (self.tables.folder / "models" / name).path
