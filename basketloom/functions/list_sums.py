"""Add up the stored lists of each cart's products, for Arrow batches of carts inside tasks."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Sent along with each task, so that executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRIES_PER_BATCH = 500_000


class ScoreListAggregator:
    """Lists of ``(product_slug, entries)``, where an entry has a ``product`` and its score as a ``decimal``."""

    def __init__(self, lists: pa.Table):
        lists = lists.drop_null()
        slugs, entries = (
            lists[name].combine_chunks() for name in ("product_slug", "entries")
        )
        offered, decimals = (
            entries.flatten().field(name) for name in ("product", "decimal")
        )
        coded = pa.concat_arrays(
            [slugs.take(pc.list_parent_indices(entries)), offered]
        ).dictionary_encode()
        owners, offered = np.split(coded.indices.to_numpy(), 2)
        order = np.argsort(owners)
        self._names = coded.dictionary
        self._offered = offered[order]
        self._decimals = decimals.take(order)
        self._starts = np.searchsorted(owners[order], np.arange(len(self._names) + 1))

    def best(self, carts: pa.Array, k: int, slack: float) -> pa.Array:
        """Per cart, the ``(product, score)`` outside it whose exact sum is within ``slack`` of the k-th or higher."""
        codes = pc.index_in(carts.flatten(), self._names)
        held = np.unique(
            pc.add(pc.multiply(pc.list_parent_indices(carts), 2**32), codes)
            .drop_null()
            .to_numpy()
        )
        rows = held >> 32
        lengths = np.diff(self._starts)[held % 2**32]
        lots = np.cumsum(np.bincount(rows, lengths))[rows] // _ENTRIES_PER_BATCH
        found = [
            self._best_of_lot(lot, k, slack)
            for lot in np.split(held, np.flatnonzero(np.diff(lots)) + 1)
        ]
        pairs, scores = map(np.concatenate, zip(*found))
        entries = pa.StructArray.from_arrays(
            [self._names.take(pairs % 2**32), pa.array(scores)], ["product", "score"]
        )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(carts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    def _best_of_lot(
        self, held: np.ndarray, k: int, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The same for some whole carts. A cart's row and a product's number are the two halves of one integer."""
        rows, products = np.divmod(held, 2**32)
        lengths = np.diff(self._starts)[products]
        places = np.arange(lengths.sum()) + np.repeat(
            self._starts[products + 1] - np.cumsum(lengths), lengths
        )
        pairs = np.repeat(rows << 32, lengths) + self._offered[places]
        terms = pa.table({"pair": pairs, "decimal": self._decimals.take(places)})
        terms = terms.filter(pc.invert(pc.is_in(terms["pair"], pa.array(held))))
        sums = terms.group_by("pair", use_threads=False).aggregate([("decimal", "sum")])
        # Only by way of text does a decimal become the nearest double.
        pairs = sums["pair"].to_numpy()
        scores = sums["decimal_sum"].cast(pa.string()).cast(pa.float64()).to_numpy()
        order = np.lexsort((-scores, pairs >> 32))
        pairs, scores, rows = pairs[order], scores[order], pairs[order] >> 32
        kth = (
            np.minimum(rows.searchsorted(rows) + k, rows.searchsorted(rows, "right"))
            - 1
        )
        is_close = scores >= scores[kth] - slack
        return pairs[is_close], scores[is_close]
