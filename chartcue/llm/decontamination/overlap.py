"""Find all passages that share enough shingles with an item to meet a similarity threshold.

Identical shingles have identical fingerprints, so the total weight of passage shingles whose
fingerprints occur in an item is at least the true overlap. This gives an upper bound on similarity.
"""

from collections.abc import Iterator

import numpy as np

from chartcue.llm.blocks import distinct, sizes_to_offsets, concat_ranges, run_offsets
from chartcue.llm.decontamination.simhash import HammingIndex


def shingle_weights(weights: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling sum of `weights` over windows of length `size`."""
    prefix_sums = sizes_to_offsets(weights)
    return prefix_sums[size:] - prefix_sums[:-size]


class ShingleIndex:
    """Inverted index from the fingerprints of `size`-word shingles to benchmark items.

    Args:
        items: Tuples of (item index, shingle fingerprints, shingle weights).
    """

    def __init__(
        self, size: int, items: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> None:
        self._size = size
        self._items, fingerprints, weights = zip(*items)
        self._counts = np.array(
            [len(item_fingerprints) for item_fingerprints in fingerprints]
        )
        self._totals = np.array([item_weights.sum() for item_weights in weights])
        fingerprints = np.concatenate(fingerprints)
        order = np.argsort(fingerprints)
        self._owners = np.repeat(np.arange(len(items)), self._counts)[order]
        self._weights = np.concatenate(weights)[order]
        self._offsets = run_offsets(fingerprints[order])
        self.fingerprints = HammingIndex(fingerprints[order][self._offsets[:-1]], 0)

    def passages(
        self,
        weights: np.ndarray,
        positions: np.ndarray,
        match_ids: np.ndarray,
        threshold: float,
    ) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """Yield each candidate item for a text with its (similarity upper bound, start) pairs.

        Pairs are sorted by descending upper bound.

        Args:
            weights: Weight of each word in the text.
            positions: Word offsets of shingles matching an indexed fingerprint, in ascending order.
            match_ids: Index of the matching fingerprint at each position.
        """
        unique_ids = distinct(match_ids)
        sizes = self._offsets[unique_ids + 1] - self._offsets[unique_ids]
        postings = concat_ranges(self._offsets[unique_ids], sizes)
        posting_items = self._owners[postings]
        item_overlap = np.bincount(
            posting_items, self._weights[postings], len(self._items)
        )
        candidates = np.flatnonzero(
            2 * item_overlap / (self._totals + item_overlap) >= threshold
        )
        if not len(candidates):
            return
        weights = shingle_weights(weights, self._size)
        prefix_sums = sizes_to_offsets(weights)
        unique_ids = np.repeat(unique_ids, sizes)
        for item in candidates:
            hits = positions[np.isin(match_ids, unique_ids[posting_items == item])]
            n_shingles = self._counts[item]
            # For each match, add the starts of passages that contain it but not the previous match.
            n_new_starts = np.minimum(np.diff(hits, prepend=-n_shingles), n_shingles)
            starts = concat_ranges(hits - n_new_starts + 1, n_new_starts)
            lo = np.maximum(starts, 0)
            hi = np.minimum(starts + n_shingles, len(weights))
            lo_sums, hi_sums = sizes_to_offsets(weights[hits])[
                np.searchsorted(hits, [lo, hi])
            ]
            overlap = np.minimum(hi_sums - lo_sums, item_overlap[item])
            bounds = (
                2 * overlap / (self._totals[item] + prefix_sums[hi] - prefix_sums[lo])
            )
            order = np.argsort(-bounds, kind="stable")[
                : np.count_nonzero(bounds >= threshold)
            ]
            if len(order):
                yield self._items[item], list(
                    zip(bounds[order].tolist(), starts[order].tolist())
                )
