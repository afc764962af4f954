"""Numpy routines for batches of vectors inside tasks."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Sent along with each task, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ELEMENTS_PER_CHUNK = 500_000

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def chunk_slices(length: int, numbers_per_row: int) -> Iterator[slice]:
    """Ranges of rows whose working memory stays within a few megabytes."""
    step = max(1, _ELEMENTS_PER_CHUNK // numbers_per_row)
    return (slice(start, start + step) for start in range(0, length, step))


def top_k_per_user(
    found: Iterable[Matches], k: int, tie_decimals: int | None = None
) -> Matches:
    """Each user's ``k`` best of ``(user, product, score)`` triples, in order; ties go to the smaller product."""
    users, products, scores = map(np.concatenate, zip(*found))
    order = np.lexsort(
        (
            products,
            -(scores if tie_decimals is None else scores.round(tie_decimals)),
            users,
        )
    )
    place = np.arange(len(order)) - np.searchsorted(users[order], users[order])
    best = order[place < k]
    return users[best], products[best], scores[best]


def top_k_dot_products(
    users: np.ndarray,
    products: np.ndarray,
    k: int,
    tie_decimals: int | None = None,
    barred: np.ndarray | None = None,
) -> Iterator[Matches]:
    """Each user's ``k`` highest dot products, as row numbers and scores.

    ``barred`` lists pairs to leave out, as ascending values of ``user * len(products) + product``. A matrix product
    may differ in the last bit between equal vectors. So it only shortlists, and the shortlist is added up again in a
    fixed order.
    """
    k = min(k, len(products))
    slack = (
        1e-12 * np.linalg.norm(users, axis=1) * np.linalg.norm(products, axis=1).max()
    )
    slack += 0 if tie_decimals is None else 10.0**-tie_decimals
    # The k-th highest of the maxima of some runs of products is a bar that all of the k best clear.
    runs = np.arange(0, len(products), max(1, len(products) // (4 * k)))
    for part in chunk_slices(len(users), len(products)):
        rough = users[part] @ products.T
        first_pair = part.start * len(products)
        if barred is not None:
            start, end = barred.searchsorted([first_pair, first_pair + rough.size])
            rough.flat[barred[start:end] - first_pair] = -np.inf
        bar = (
            np.partition(np.maximum.reduceat(rough, runs, axis=1), -k, axis=1)[:, -k]
            - slack[part]
        )
        rows, columns = np.divmod(
            np.flatnonzero(rough >= np.nan_to_num(bar)[:, None]) + first_pair,
            len(products),
        )
        scores = sum(
            users[rows, dim] * products[columns, dim] for dim in range(users.shape[1])
        )
        yield top_k_per_user([(rows, columns, scores)], k, tie_decimals)


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the centre that lies closest to each vector."""
    lengths = (centres**2).sum(axis=1)
    parts = chunk_slices(len(vectors), len(centres))
    return np.concatenate(
        [np.argmin(lengths - 2 * vectors[part] @ centres.T, axis=1) for part in parts]
    )


def top_centroids(users: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """For each user, the ``n`` centres with the highest dot product, best first."""
    found = []
    for part in chunk_slices(len(users), len(centres)):
        negated = -users[part] @ centres.T
        best = np.sort(
            np.argpartition(negated, min(n, len(centres)) - 1, axis=1)[:, :n], axis=1
        )
        order = np.argsort(
            np.take_along_axis(negated, best, axis=1), axis=1, kind="stable"
        )
        found.append(np.take_along_axis(best, order, axis=1))
    return np.concatenate(found)


def to_entries(matches: Matches, n_users: int, product_keys: pa.Array) -> pa.Array:
    """Matches in user order as one list of ``(product, score)`` per user."""
    users, products, scores = matches
    entries = pa.StructArray.from_arrays(
        [product_keys.take(products), pa.array(scores)], ["product", "score"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(users, np.arange(n_users + 1)).astype(np.int32), entries
    )
