"""Verify candidate pairs and bucket tiles by the exact Jaccard similarity of full shingle sets."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from chartcue.llm.runtime import Batches, rows_to_batches, iter_rows

EDGE_SCHEMA = "a long, b long"
_EDGE_ARROW_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class SimilarityCriterion:
    """Shingle size and Jaccard threshold that define near-duplicate texts."""

    shingle_words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased shingles of `text`.

        A text with fewer than `shingle_words` words forms a single shingle.
        """
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def is_reached(
        self, overlap: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Check the Jaccard threshold using integer arithmetic.

        `overlap` is the intersection size, and `total_size` is the sum of the two set sizes.
        """
        union_size = total_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def confirm_pairs(self, batches: Batches) -> Batches:
        """Emit an edge for each (a, b, text_a, text_b) row whose texts are near-duplicates."""
        get_shingles = lru_cache(maxsize=4)(self.shingles)

        def iter_edges() -> Iterator[tuple[int, int]]:
            for a, b, *texts in iter_rows(batches):
                shingles_a, shingles_b = map(get_shingles, texts)
                if self.is_reached(
                    len(shingles_a & shingles_b), len(shingles_a) + len(shingles_b)
                ):
                    yield a, b

        return rows_to_batches(iter_edges(), _EDGE_ARROW_SCHEMA)

    def connect(
        self, components: list[int], texts: list[bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges merging all components that share near-duplicate texts."""
        labels = np.array(components)
        shingle_sets = [self.shingles(text) for text in texts]
        counts = Counter(chain.from_iterable(shingle_sets))
        shared_shingles = {shingle for shingle, count in counts.items() if count > 1}
        # Shingles unique to one text cannot overlap, which prunes most pairs before comparison.
        shared_sets = [shingles & shared_shingles for shingles in shingle_sets]
        sizes, max_overlaps = np.array(
            [list(map(len, shingle_sets)), list(map(len, shared_sets))]
        )
        for i in range(1, len(shingle_sets)):
            total_sizes = sizes[:i] + sizes[i]
            can_match = self.is_reached(
                np.minimum(max_overlaps[:i], max_overlaps[i]), total_sizes
            )
            candidates = np.flatnonzero(can_match & (labels[:i] != labels[i]))
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.is_reached(
                    len(shared_sets[i] & shared_sets[j]), total_sizes[j]
                ):
                    yield int(labels[i]), int(labels[j])
                    labels[labels == labels[i]] = labels[j]
                    candidates = candidates[labels[candidates] != labels[i]]

    def connect_tiles(self, batches: Batches) -> Batches:
        """Run `connect` on each tile (a pair of blocks within a bucket).

        Rows are (bucket, low, high, component, text) and must be sorted by the first three columns.
        """

        def iter_edges() -> Iterator[tuple[int, int]]:
            for _, rows in groupby(iter_rows(batches), itemgetter(0, 1, 2)):
                *_, components, texts = zip(*rows)
                if len(set(components)) > 1:
                    yield from self.connect(components, texts)

        return rows_to_batches(iter_edges(), _EDGE_ARROW_SCHEMA)
