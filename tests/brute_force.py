"""Brute-force reference implementations of the library's algorithms, using exact fractions where ties matter."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np

Ratings = dict[tuple[str, str], float]
Vectors = dict[str, np.ndarray]


def count_itemsets(baskets: list[list[str]], min_count: int) -> dict[tuple, int]:
    """Count every non-empty subset of every basket and keep those that occur at least ``min_count`` times."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(len(basket))
        for subset in combinations(sorted(basket), size + 1)
    )
    return {subset: count for subset, count in counts.items() if count >= min_count}


def rank_offers(
    cart: list | None, counts: dict[tuple, int], n_baskets: int, metric: str
) -> list[tuple[str, Fraction]]:
    """Score every association rule against a cart and rank the consequents by their best score."""
    cart_items = set(cart or []) - {None}
    best_scores = {}
    for itemset, count in counts.items():
        for consequent in set(itemset) - cart_items:
            antecedent = tuple(item for item in itemset if item != consequent)
            if overlap := len(cart_items & set(antecedent)):
                metric_value = Fraction(count, counts[antecedent])
                metric_value *= (
                    Fraction(n_baskets, counts[(consequent,)])
                    if metric == "lift"
                    else 1
                )
                score = metric_value * overlap**2 / (len(antecedent) * len(cart_items))
                best_scores[consequent] = max(score, best_scores.get(consequent, 0))
    return sorted(best_scores.items(), key=lambda offer: (-offer[1], offer[0]))


def replay_cart_events(
    events: list[tuple], available_slugs: set[str]
) -> tuple[dict[int, list], list[tuple]]:
    """Return the final carts and ``(cart_id, event_id, user_id, next_added, cart)`` for each non-empty cart state."""
    carts, changes = {}, []
    for event_id, cart_id, _, _, user_id, event_type, slug in sorted(
        set(events), key=lambda e: (e[1], e[2], e[0])
    ):
        previous_cart = carts.setdefault(cart_id, [])
        if (
            event_type == "add"
            and slug in available_slugs
            and slug not in previous_cart
        ):
            carts[cart_id] = [*previous_cart, slug]
        elif event_type in ("remove", "clear"):
            carts[cart_id] = [
                item
                for item in previous_cart
                if event_type == "remove" and item != slug
            ]
        if carts[cart_id] != previous_cart:
            if event_type == "add" and changes and changes[-1][0] == cart_id:
                changes[-1][3] = slug
            changes.append([cart_id, event_id, user_id, None, carts[cart_id]])
    return carts, [tuple(change) for change in changes if change[4]]


def transpose_ratings(ratings: Ratings) -> Ratings:
    """Swap the row and column keys of the ratings."""
    return {(right, left): weight for (left, right), weight in ratings.items()}


def solve_als_step(
    ratings: Ratings, fixed_factors: Vectors, regularisation: float = 0.1
) -> Vectors:
    """Solve a weighted ridge regression for each left key against all the fixed factors."""
    keys = sorted({left for left, right in ratings if right in fixed_factors})
    matrix = np.array(list(fixed_factors.values()))
    solved_factors = {}
    for key, weights in zip(keys, _to_dense_matrix(ratings, keys, list(fixed_factors))):
        weighted = matrix.T * (1 + weights)
        ridge = regularisation * np.count_nonzero(weights) * np.eye(matrix.shape[1])
        solved_factors[key] = np.linalg.solve(
            weighted @ matrix + ridge, weighted @ (weights > 0)
        )
    return solved_factors


def compute_loss(
    ratings: Ratings, users: Vectors, products: Vectors, regularisation: float = 0.1
) -> float:
    """Compute the implicit-feedback loss over the full user-product matrix."""
    weights = _to_dense_matrix(ratings, list(users), list(products))
    user_matrix = np.array(list(users.values()))
    product_matrix = np.array(list(products.values()))
    rated = weights > 0
    penalty = rated.sum(axis=1) @ (user_matrix**2).sum(axis=1) + rated.sum(axis=0) @ (
        product_matrix**2
    ).sum(axis=1)
    return (
        (1 + weights) * (rated - user_matrix @ product_matrix.T) ** 2
    ).sum() + regularisation * penalty


def top_products(users: Vectors, products: Vectors, k: int) -> list[tuple]:
    """Return ``(user, rank, product, score)`` for each user's top ``k`` products by dot product."""
    rows = []
    for user, user_vector in users.items():
        scores = {
            product: sum(map(float, user_vector * product_vector))
            for product, product_vector in products.items()
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        rows += [(user, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    return rows


def _to_dense_matrix(
    ratings: Ratings, rows: list[str], columns: list[str]
) -> np.ndarray:
    return np.array(
        [[ratings.get((row, column), 0.0) for column in columns] for row in rows]
    )
