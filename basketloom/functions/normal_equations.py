"""Build and solve the normal equations for each latent factor vector, over Arrow batches sorted by ``key``."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from basketloom.functions.vectors import chunk_slices, from_matrix, to_matrix

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Sentinel key for partial sums of the user Gram matrix. Sorts before all product indices.
GRAM_KEY = -1

_RATINGS_PER_BATCH = 1_000_000
_USERS_AT_ONCE = 100_000
_HELD_SHARE_BYTES = 256 * 2**20
# Gather vectors in blocks that fit in the per-core CPU cache, since memory access costs more than the multiplication.
_NUMBERS_IN_CACHE = 30_000
# A group of ratings whose vectors total at least this many elements is worth processing individually.
_LARGE_GROUP_ELEMENTS = 4_000
# With at least this many systems, a vectorized solve is faster than solving them one by one.
_MIN_VECTORIZED_SYSTEMS = 48


class NormalEquations:
    """Linear systems of the form ``(gram + A) x = b``, where ``A`` and ``b`` are sums over one key's ratings.

    Partial sums are serialized in the ``share`` column as the upper triangle of ``[A | b]``, since ``A`` is symmetric.
    """

    def __init__(self, gram: np.ndarray, regularisation: float):
        self._gram = gram
        self._ridge = regularisation * np.eye(len(gram), len(gram) + 1)
        rows, columns = np.indices(self._ridge.shape).reshape(2, -1)
        upper_indices = np.minimum(rows, columns) * (len(gram) + 1) + np.maximum(
            rows, columns
        )
        self._folding, self._unfolding = np.unique(upper_indices, return_inverse=True)

    def shares(self, ratings: Batches) -> Batches:
        """Aggregate consecutive ``(key, weight, features)`` rows with the same key into one partial sum."""
        for batch in filter(len, ratings):
            features = to_matrix(batch["features"])
            starts = _group_starts(batch["key"])
            for chunk, sums in self._systems(
                features, np.arange(len(batch)), batch["weight"].to_numpy(), starts
            ):
                yield self._folded(batch["key"].take(starts[chunk]), sums)

    def solve(self, partials: Batches) -> Batches:
        """Merge each key's partial sums and solve for its factor vector."""
        for keys, sums in _sum_partials_by_key(partials):
            yield _to_features_batch(
                keys, self._solutions(sums.take(self._unfolding, axis=1), self._gram)
            )

    def _folded(self, keys: pa.Array, sums: np.ndarray) -> pa.RecordBatch:
        return _to_partials_batch(keys, sums.take(self._folding, axis=1))

    def _systems(
        self,
        fixed: np.ndarray,
        rated: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the flattened ``[A | b]`` per group of ratings of the ``fixed`` vectors. Batch small groups by size."""
        lengths = np.diff(starts, append=len(rated))
        is_large = (lengths * fixed.shape[1] >= _LARGE_GROUP_ELEMENTS) & (
            weights.min() >= 0
        )
        for chunk in chunk_slices(len(starts), self._ridge.size):
            sums = lengths[chunk, None, None] * self._ridge
            for group in np.flatnonzero(is_large[chunk]):
                group_slice = slice(
                    starts[chunk][group], starts[chunk][group] + lengths[chunk][group]
                )
                _accumulate_ratings(
                    sums[group], fixed, rated[group_slice], weights[group_slice]
                )
            for length in np.unique(lengths[chunk][~is_large[chunk]]):
                groups = np.flatnonzero(lengths[chunk] == length)
                ratings = starts[chunk][groups, None] + np.arange(length)
                features = fixed[rated[ratings]]
                weight = weights[ratings, None]
                sums[groups] += features.mT @ np.concatenate(
                    [features * weight, 1 + weight], axis=2
                )
            yield chunk, sums.reshape(len(sums), -1)

    def _solutions(self, sums: np.ndarray, gram: np.ndarray) -> np.ndarray:
        systems = sums.reshape(len(sums), *self._ridge.shape)
        return np.linalg.solve(systems[:, :, :-1] + gram, systems[:, :, -1:])[:, :, 0]


class ALSIteration(NormalEquations):
    """One ALS iteration over ``(key, products, weights)`` user rows, for tasks that hold all product vectors."""

    def __init__(self, keys: pa.Array, vectors: np.ndarray, regularisation: float):
        super().__init__(vectors.T @ vectors, regularisation)
        eigenvalues, self._axes = np.linalg.eigh(self._gram)
        self._keys = keys
        self._regularisation = regularisation
        self._spectrum, self._rotated = eigenvalues.clip(0), vectors @ self._axes

    def users(self, user_batches: Batches) -> Batches:
        """Solve for each user's factor vector."""
        for batch in filter(len, user_batches):
            yield _to_features_batch(
                batch["key"], self._solve_users(*self._ratings(batch))
            )

    def product_shares(self, user_batches: Batches) -> Batches:
        """Solve for the user vectors and yield partial sums for the Gram matrix and for each product, keyed by index.

        Each task pre-aggregates and emits one partial sum per product, regardless of its user count. If these do not
        all fit in memory, the most rated products are buffered and the rest are emitted once per batch of users.
        """
        n_slots = min(len(self._keys), _HELD_SHARE_BYTES // (8 * len(self._folding)))
        buffer = np.zeros((n_slots, len(self._folding)))
        slots = np.full(len(self._keys), -1)
        for batch in map(pa.concat_batches, _group_batches(user_batches)):
            rated, weights, starts = self._ratings(batch)
            users = self._solve_users(rated, weights, starts)
            order = np.argsort(
                rated.astype(np.min_scalar_type(len(self._keys))), kind="stable"
            )
            gram = np.pad(users.T @ users, [(0, 0), (0, 1)])
            yield self._folded(pa.array([GRAM_KEY], pa.int32()), gram.reshape(1, -1))
            user_indices = pc.list_parent_indices(batch["products"]).to_numpy()[order]
            products, counts = np.unique(rated, return_counts=True)
            most_rated = products[np.argsort(-counts, kind="stable")]
            n_used_slots = slots.max() + 1
            new_products = most_rated[slots[most_rated] < 0][: n_slots - n_used_slots]
            slots[new_products] = n_used_slots + np.arange(len(new_products))
            for chunk, sums in self._systems(
                users, user_indices, weights[order], np.cumsum(counts) - counts
            ):
                packed = sums.take(self._folding, axis=1)
                chunk_slots = slots[products[chunk]]
                for row in np.flatnonzero(chunk_slots >= 0):
                    buffer[chunk_slots[row]] += packed[row]
                if (chunk_slots < 0).any():
                    yield _to_partials_batch(
                        pa.array(products[chunk][chunk_slots < 0]),
                        packed[chunk_slots < 0],
                    )
        products = np.flatnonzero(slots >= 0).astype(np.int32)
        for chunk in chunk_slices(len(products), len(self._folding)):
            yield _to_partials_batch(
                pa.array(products[chunk]), buffer[slots[products[chunk]]]
            )

    def products(self, partials: Batches) -> Batches:
        """Solve for each product's factor vector from its own partial sums and all those of the Gram matrix."""
        gram = None
        for keys, packed in _sum_partials_by_key(partials):
            sums = packed.take(self._unfolding, axis=1)
            if gram is None:
                gram = sums[0].reshape(self._ridge.shape)[:, :-1]
                keys = keys[1:]
                sums = sums[1:]
            yield _to_features_batch(keys, self._solutions(sums, gram))

    def _ratings(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rated = pc.index_in(batch["products"].flatten(), self._keys)
        lengths = batch["products"].value_lengths()
        return (
            rated.to_numpy(),
            batch["weights"].flatten().to_numpy(),
            np.cumsum(lengths) - lengths,
        )

    def _solve_users(
        self, rated: np.ndarray, weights: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Solve for users grouped by rating count, in a basis where their regularised Gram matrix is the identity."""
        lengths = np.diff(starts, append=len(rated))
        users = np.empty((len(starts), len(self._axes)))
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            scale = (self._spectrum + self._regularisation * length) ** -0.5
            ratings = starts[group, None] + np.arange(length)
            if ratings.size < len(self._rotated):
                fixed = self._rotated[rated[ratings.ravel()]] * scale
                rows = np.arange(ratings.size).reshape(-1, length)
            else:
                fixed = self._rotated * scale
                rows = rated[ratings]
            solve = (
                _solve_dual
                if length < len(scale) and weights[ratings].min() > 0
                else _solve_primal
            )
            for chunk in chunk_slices(len(group), min(length, len(scale)) * len(scale)):
                users[group[chunk]] = (
                    solve(fixed, rows[chunk], weights[ratings[chunk]])
                    @ (self._axes * scale).T
                )
        return users


def _gather_blocks(
    fixed: np.ndarray, rated: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``fixed[rated]`` in cache-sized blocks of rows."""
    step = max(1, _NUMBERS_IN_CACHE // (rated[0].size * fixed.shape[1]))
    for start in range(0, len(rated), step):
        yield slice(start, start + step), fixed.take(
            rated[start : start + step], axis=0
        )


def _accumulate_ratings(
    system: np.ndarray, fixed: np.ndarray, rated: np.ndarray, weights: np.ndarray
) -> None:
    """Add ratings to ``[A | b]`` in place. Scaling by ``sqrt(weights)`` lets NumPy compute only half of ``A``."""
    for block, features in _gather_blocks(fixed, rated):
        system[:, -1] += (1 + weights[block]) @ features
        features *= np.sqrt(weights[block, None])
        system[:, :-1] += features.T @ features


def _solve_primal(
    fixed: np.ndarray, rated: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve ``(I + F'WF) x = F'(1 + w)`` for each row of ratings, where ``F`` is ``fixed[rated]``."""
    rank = fixed.shape[1]
    systems = np.empty((len(rated), rank, rank))
    rhs = np.empty((len(rated), 1, rank))
    for block, features in _gather_blocks(fixed, rated):
        np.matmul(features.mT, features * weights[block, :, None], out=systems[block])
        np.matmul(1 + weights[block, None], features, out=rhs[block])
    return _solve_positive_definite(systems, np.ones((1, rank)), rhs[:, 0])


def _solve_dual(
    fixed: np.ndarray, rated: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve the dual form (Woodbury identity), one unknown per rating: ``x = F'z`` and ``(FF' + 1/W) z = 1 + 1/w``."""
    systems = np.empty((*rated.shape, rated.shape[1]))
    users = np.empty((len(rated), 1, fixed.shape[1]))
    for block, features in _gather_blocks(fixed, rated):
        # Without the copy, NumPy uses its symmetric product routine, which is slow for matrices this small.
        np.matmul(features, features.copy().mT, out=systems[block])
    dual_coefs = _solve_positive_definite(systems, 1 / weights, 1 + 1 / weights)
    for block, features in _gather_blocks(fixed, rated):
        np.matmul(dual_coefs[block, None], features, out=users[block])
    return users[:, 0]


def _solve_positive_definite(
    systems: np.ndarray, diagonals: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Add the diagonals to a stack of Gram matrices in place and solve with vectorized Gaussian elimination."""
    n_systems, size = rhs.shape
    systems.reshape(n_systems, -1)[:, :: size + 1] += diagonals
    if n_systems < _MIN_VECTORIZED_SYSTEMS:
        return np.linalg.solve(systems, rhs[:, :, None])[:, :, 0]
    # Positive definite systems need no pivoting and only the upper triangle. The last column is the right-hand side.
    upper = np.empty((size, size + 1, n_systems))
    solutions = upper[:, -1]
    pivots = upper.diagonal().T
    solutions[:] = rhs.T
    for i, row in enumerate(upper):
        row[i:-1] = systems[:, i, i:].T
        row[i:] -= np.einsum("kin,kn->in", upper[:i, i:], upper[:i, i] / pivots[:i])
    for i in reversed(range(size)):
        solutions[i] -= np.einsum("kn,kn->n", upper[i, i + 1 : -1], solutions[i + 1 :])
        solutions[i] /= pivots[i]
    return solutions.T.copy()


def _group_batches(user_batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Group as many user batches as fit in memory, since each group builds a system for every product."""
    buffer, n_users, n_ratings = [], 0, 0
    for batch in filter(len, user_batches):
        buffer.append(batch)
        n_users = n_users + len(batch)
        n_ratings = n_ratings + len(batch["weights"].flatten())
        if n_users >= _USERS_AT_ONCE or n_ratings >= _RATINGS_PER_BATCH:
            yield buffer
            buffer, n_users, n_ratings = [], 0, 0
    if buffer:
        yield buffer


def _sum_partials_by_key(partials: Batches) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Merge partial sums by key and yield the totals in chunks. A key's rows may span batch boundaries."""
    pending_key = pending_sum = None
    for batch in filter(len, partials):
        for chunk in chunk_slices(len(batch), len(batch["share"][0].as_py()) // 8):
            keys = batch["key"][chunk]
            starts = _group_starts(batch["key"][chunk])
            packed = np.frombuffer(b"".join(batch["share"][chunk].to_pylist())).reshape(
                len(keys), -1
            )
            keys = keys.take(starts)
            sums = _group_sums(packed, starts)
            if pending_key is not None and pending_key.equals(keys[:1]):
                sums[:1] += pending_sum
            elif pending_key is not None:
                yield pending_key, pending_sum
            pending_key, pending_sum = keys[-1:], sums[-1:]
            if len(keys) > 1:
                yield keys[:-1], sums[:-1]
    if pending_key is not None:
        yield pending_key, pending_sum


def _group_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = rows[starts]
    lengths = np.diff(starts, append=len(rows))
    for offset in range(1, lengths.max()):
        sums[lengths > offset] += rows[starts[lengths > offset] + offset]
    return sums


def _group_starts(keys: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        np.diff(keys.dictionary_encode().indices.to_numpy(), prepend=-1)
    )


def _to_partials_batch(keys: pa.Array, packed: np.ndarray) -> pa.RecordBatch:
    partials = pa.Array.from_buffers(
        pa.binary(packed[0].nbytes), len(packed), [None, pa.py_buffer(packed)]
    )
    return pa.record_batch({"key": keys, "share": partials.cast(pa.binary())})


def _to_features_batch(keys: pa.Array, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": keys, "features": from_matrix(matrix)})
