"""Circulant MinHash signatures and locality-sensitive hashing (LSH) bands.

See Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (2022). An initial
permutation is applied to the set's elements. Signature coordinate k is their minimum value under a
second permutation, circularly shifted by k positions. All coordinates for one element are therefore
contiguous in memory, and no additional hashing is needed.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartcue.llm.blocks import Words, distinct, mix64, iter_slices, window_hashes

_UNIVERSE_BITS = 20
_ELEMENTS_PER_BATCH = 512


def compute_num_bands(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the band count that limits the false negative rate at `similarity` to `miss_rate`."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))


@lru_cache(maxsize=2)
def permutation(number: int) -> np.ndarray:
    """Return a permutation of the hash universe, stable across machines and NumPy versions."""
    elements = np.arange(1 << _UNIVERSE_BITS, dtype=np.uint64)
    return np.argsort(mix64(elements + (number << _UNIVERSE_BITS))).astype(np.uint32)


class CirculantMinHash:
    """Hasher that computes C-MinHash signatures of length `size`."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._scatter = permutation(1)
        circulant_perm = permutation(2)
        wrapped = np.concatenate([circulant_perm, circulant_perm[:size]])
        # Sliding-window view: item i holds `size` values of the second permutation, starting at i.
        self._shifts = np.ndarray(
            len(circulant_perm),
            f"V{wrapped.itemsize * size}",
            wrapped,
            strides=wrapped.strides,
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the signature of a non-empty set of 64-bit hashes."""
        elements = self._scatter[(hashes >> (64 - _UNIVERSE_BITS)).view(np.int64)]
        batch_minima = [
            self._shifts[elements[start : start + _ELEMENTS_PER_BATCH]]
            .view(np.uint32)
            .reshape(-1, self._size)
            .min(axis=0)
            for start in range(0, len(elements), _ELEMENTS_PER_BATCH)
        ]
        return (
            batch_minima[0] if len(batch_minima) == 1 else np.min(batch_minima, axis=0)
        )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the 64-bit hashes of each text's distinct shingles."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, shingle_words)
    for start, n_words in zip(words.offsets.tolist(), words.counts.tolist()):
        if n_words >= shingle_words:
            yield distinct(shingles[start : start + n_words - shingle_words + 1])
        else:
            yield window_hashes(word_hashes[start : start + n_words], max(n_words, 1))


def list_shingles(shingle_words: int, batches: Iterator[pa.Array]) -> Iterator[dict]:
    """Yield batches with a `shingles` column holding each text's hashes as signed integers."""
    for texts in batches:
        for row_slice in iter_slices(texts):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in shingle_hashes(texts[row_slice], shingle_words)
            ]
            yield {"shingles": pa.array(shingle_sets, pa.list_(pa.int64()))}


def band_texts(
    shingle_words: int, bands: int, rows_per_band: int, batches: Iterator[pa.Array]
) -> Iterator[dict]:
    """Yield batches with each text's `n_shingles` and LSH `buckets`, one bucket per band.

    All empty shingle sets hash to the same buckets.
    """
    signature_size = bands * rows_per_band
    hasher = CirculantMinHash(signature_size)
    position_bits = np.arange(signature_size, dtype=np.uint64) << _UNIVERSE_BITS
    for texts in batches:
        for row_slice in iter_slices(texts):
            shingle_sets = list(shingle_hashes(texts[row_slice], shingle_words))
            signatures = np.zeros((len(shingle_sets), signature_size), np.uint64)
            for row, hashes in enumerate(shingle_sets):
                if len(hashes):
                    signatures[row] = hasher.signature(hashes)
            buckets = (
                mix64(signatures | position_bits)
                .reshape(-1, rows_per_band)
                .sum(axis=1)
                .view(np.int64)
            )
            offsets = np.arange(0, len(buckets) + 1, bands, dtype=np.int32)
            yield {
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "buckets": pa.ListArray.from_arrays(offsets, buckets),
            }
