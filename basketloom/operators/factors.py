"""Personalised matrix factorisation: a latent vector per user and product, whose dot product scores their affinity."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.functions.arithmetic import is_finite
from basketloom.functions.hashing import hash_uniform
from basketloom.operators.joins import Lookup
from basketloom.operators.least_squares import RatingMatrix, Sides, solve_users
from basketloom.operators.partitions import checkpoint
from basketloom.operators.ratings import IdMaps, encode_ratings
from basketloom.operators.vector_search import find_top_products
from basketloom.sources.model_folders import load_model, save_model

REGULARISATION = 0.1
_WEIGHT_COLUMNS = {
    "proportion": "proportion_of_orders",
    "count": "historical_ordered_amount",
}


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``rank`` values, all finite."""
    return vectors.filter(
        (F.size("features") == rank) & F.forall("features", is_finite)
    )


@dataclass(frozen=True)
class FactorModel:
    """``(user_id, features)`` and ``(product_slug, features)``, with the id maps and details of their training."""

    users: DataFrame
    products: DataFrame
    ids: IdMaps | None = None
    details: dict = field(default_factory=dict)

    def recommend_for_all_users(self, k: int = 5) -> DataFrame:
        """Return every user's top ``k`` products as ``(user_id, entries)``, including those already purchased."""
        return find_top_products(self.users, self.products, k)

    def recommend_for_users(self, users: DataFrame, k: int = 5) -> DataFrame:
        """Return the top ``k`` products for the ids in ``users.user_id``. Users without a vector are omitted."""
        return find_top_products(
            self.users.join(users.select("user_id").distinct(), "user_id"),
            self.products,
            k,
        )

    def fold_in(
        self, ratings: DataFrame, regularisation: float = REGULARISATION
    ) -> DataFrame:
        """Fit vectors for new users in the output of ``compute_implicit_ratings``, holding product vectors fixed."""
        new_user_ratings = _to_weighted_ratings(ratings).join(
            self.users.select("user_id"), "user_id", "anti"
        )
        return solve_users(new_user_ratings, self.products, regularisation)

    def save(self, path: str) -> None:
        """Save the vectors, id maps and metadata as a new version of the model at ``path``."""
        id_maps = (
            {"user_map": self.ids.users, "item_map": self.ids.items} if self.ids else {}
        )
        save_model(
            path,
            "factor",
            {"user_factors": self.users, "product_factors": self.products, **id_maps},
            self.details,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model version saved at ``path``."""
        tables, details = load_model(spark, path, "factor")
        ids = (
            IdMaps(tables["user_map"], tables["item_map"])
            if "user_map" in tables
            else None
        )
        return cls(tables["user_factors"], tables["product_factors"], ids, details)


class FactorTrainer:
    """Train factor models from baskets, encoding the rating matrix once and reusing it across fits.

    ``weight`` is ``proportion``, which weights all users equally, or ``count``, which favours repeat purchases.
    ``n_fits`` is the number of fits that will share the cores.
    """

    def __init__(
        self,
        baskets: DataFrame,
        weight: str = "proportion",
        seed: int = 42,
        n_fits: int = 1,
    ):
        if weight not in _WEIGHT_COLUMNS:
            raise ValueError(f"weight must be 'proportion' or 'count', not '{weight}'")
        encoded = encode_ratings(baskets)
        self.ids = encoded.ids
        self._seed = seed
        ratings = encoded.ratings.select(
            "user_id_int", "item_id", _WEIGHT_COLUMNS[weight]
        )
        self._ratings = checkpoint(ratings.toDF("user_id", "product_slug", "weight"))
        self._products = checkpoint(self._ratings.select("product_slug").distinct())
        self._matrix = RatingMatrix(self._ratings, n_fits)
        self.fits_at_once = self._matrix.fits_at_once

    def fit(
        self,
        factors: int = 10,
        max_iter: int = 10,
        regularisation: float = REGULARISATION,
    ) -> FactorModel:
        """Fit vectors of length ``factors`` for all rated users and products."""
        encoded_model = self.fit_numbered(factors, max_iter, regularisation)
        users, products = map(
            checkpoint, self._named(encoded_model.users, encoded_model.products)
        )
        details = {
            "factors": factors,
            "max_iter": max_iter,
            "regularisation": regularisation,
            "seed": self._seed,
        }
        return FactorModel(users, products, self.ids, details)

    def panel(self, users: DataFrame) -> DataFrame:
        """Build a user panel from the encoded ids in ``users.user_id``, reusable across ``fit_numbered`` calls."""
        return self._matrix.panel(users)

    def fit_numbered(
        self,
        factors: int,
        max_iter: int,
        regularisation: float = REGULARISATION,
        panel: DataFrame | None = None,
    ) -> FactorModel:
        """Like ``fit``, but users and products are keyed by their integer ids in ``ids``.

        Vectors are initialised from hashes, so the same seed gives the same model regardless of partitioning.
        Given a ``panel``, the model is still fitted to all ratings, but only includes user vectors for that panel.
        """
        dims = F.sequence(F.lit(1), F.lit(factors))
        init_vector = F.transform(
            dims, lambda dim: hash_uniform("product_slug", dim, F.lit(self._seed)) - 0.5
        )
        factor_dfs = self._matrix.alternate(
            self._products.withColumn("features", init_vector),
            max_iter,
            regularisation,
            panel,
        )
        return FactorModel(
            *(
                df.withColumn("features", F.col("features").cast("array<float>"))
                for df in factor_dfs
            )
        )

    def rating_counts(self) -> Sides:
        """``n_ratings`` by ``user_id`` and by ``product_slug``."""
        n_ratings = F.count("*").alias("n_ratings")
        return self._named(
            *(
                self._ratings.groupBy(key).agg(n_ratings)
                for key in ("user_id", "product_slug")
            )
        )

    def _named(self, users: DataFrame, products: DataFrame) -> Sides:
        """Decode the integer keys of both tables back to user ids and product slugs."""
        users = self.ids.users.join(
            users.withColumnRenamed("user_id", "user_id_int"), "user_id_int"
        )
        products = self.ids.items.join(
            products.withColumnRenamed("product_slug", "item_id"), "item_id"
        )
        return users.drop("user_id_int"), products.drop("item_id")


def warm_start(
    ratings: DataFrame,
    products: DataFrame,
    iterations: int = 3,
    regularisation: float = REGULARISATION,
) -> FactorModel:
    """Refit saved product vectors on current ``compute_implicit_ratings`` output, using only products in both."""
    matched_ratings = checkpoint(
        Lookup(products.select("product_slug"), "product_slug").join(
            _to_weighted_ratings(ratings), "semi"
        )
    )
    init_vectors = checkpoint(
        products.join(matched_ratings.select("product_slug").distinct(), "product_slug")
    )
    details = {"warm_start_iterations": iterations, "regularisation": regularisation}
    return FactorModel(
        *RatingMatrix(matched_ratings).alternate(
            init_vectors, iterations, regularisation
        ),
        details=details,
    )


def _to_weighted_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(
        "user_id", "product_slug", F.col("proportion_of_orders").alias("weight")
    )
