"""Shop configuration, source tables and derived datasets used by the built-in queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketloom.functions.baskets import BASKET_COLUMN
from basketloom.jobs.settings import Settings, Workspace
from basketloom.operators.cleaning import clean_orders
from basketloom.operators.condensed_rules import scoring_rules
from basketloom.operators.factors import FactorModel, filter_valid_vectors
from basketloom.operators.requests import deduplicate_requests
from basketloom.operators.rules import mine_association_rules
from basketloom.operators.serving import ServedLists
from basketloom.operators.splitting import holdout_last_item, split_orders
from basketloom.operators.user_evaluation import count_cases
from basketloom.sources.folders import make_scratch_path
from basketloom.sources.readers import read_table, get_table_path
from basketloom.sources.stores import FolderStore

# Line items added at checkout that should never be recommended.
CHECKOUT_EXTRAS = ("Carrier Bag", "Gift Receipt", "Bottle Deposit")
# Categories listed first in the menu, in display order.
FEATURED_CATEGORIES = ("Teas", "Roastery", "Grains", "Preserves")
# The length of the vectors in user_factors and product_factors.
SAVED_MODEL_RANK = 16


class ShopDataset:
    """Lazy access to the tables in a data directory and the datasets derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a source table by name."""
        return read_table(self.spark, self.data_dir, name)

    def new_store(self, label: str) -> FolderStore:
        """Create an empty scratch store for one query's output."""
        return FolderStore(self.spark, make_scratch_path(self.spark, label))

    def new_workspace(
        self, label: str, orders_table: str = "raw_orders", **settings
    ) -> Workspace:
        """Create a job workspace. For ``till_orders``, enable name-to-slug mapping and exclude checkout extras."""
        if orders_table == "till_orders":
            settings |= {"display_names": True, "exclude_items": CHECKOUT_EXTRAS}
        input_paths = {
            "source": get_table_path(self.data_dir, orders_table),
            "catalog": get_table_path(self.data_dir, "product_catalog"),
        }
        return Workspace(
            self.spark,
            Settings(make_scratch_path(self.spark, label), **input_paths, **settings),
        )

    @cached_property
    def catalog(self) -> DataFrame:
        """The current product catalog."""
        return self.table("product_catalog")

    @cached_property
    def baskets(self) -> DataFrame:
        """All cleaned orders."""
        return clean_orders(self.table("raw_orders"))

    @cached_property
    def train(self) -> DataFrame:
        """The training split of the baskets."""
        return split_orders(self.baskets)[0]

    @cached_property
    def test(self) -> DataFrame:
        """The test split of the baskets."""
        return split_orders(self.baskets)[1]

    def cases(self, *extra_cols: str) -> DataFrame:
        """Build evaluation cases by holding out the last product of each test order, retaining ``extra_cols``."""
        return holdout_last_item(
            self.test.select("order_id", *extra_cols, BASKET_COLUMN)
        )

    @cached_property
    def counted_cases(self) -> DataFrame:
        """The number of evaluation cases per user and held-out product."""
        return count_cases(self.cases("user_id"))

    @cached_property
    def rules(self) -> DataFrame:
        """The association rules mined from all baskets."""
        return mine_association_rules(self.baskets)

    @cached_property
    def scoring_rules(self) -> DataFrame:
        """The subset of association rules needed for cart scoring."""
        return scoring_rules(self.baskets)

    @cached_property
    def training_rules(self) -> DataFrame:
        """The cart scoring rules mined from the training split."""
        return scoring_rules(self.train)

    @cached_property
    def requests(self) -> DataFrame:
        """The raw recommendation requests."""
        return self.table("recommend_requests")

    @cached_property
    def carts(self) -> DataFrame:
        """The cart of each deduplicated request."""
        return deduplicate_requests(self.requests.select("request_id", "cart"))

    @cached_property
    def served_lists(self) -> ServedLists:
        """The live user and product lookups."""
        return ServedLists.parse(
            self.table("live_user_lists"), self.table("live_product_lists")
        )

    @cached_property
    def saved_model(self) -> FactorModel:
        """The factor model from the previous release, with invalid vectors filtered out."""
        user_factors, product_factors = (
            filter_valid_vectors(self.table(f"{entity}_factors"), SAVED_MODEL_RANK)
            for entity in ("user", "product")
        )
        return FactorModel(user_factors, product_factors)
