"""Hashed word n-grams and skip-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from chartcue.llm.blocks import Words, distinct

_BITS_PER_KIND = 20
_KINDS = 4
FEATURES = _KINDS << _BITS_PER_KIND

_STEM_BYTES = 5
_PAIR_FACTOR = 0x9E3779B97F4A7C15


def _hashes_by_kind(words: Words) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the hash at each word position and the lookahead in words, for each feature kind."""
    hashes = words.hashes()
    yield hashes, 0
    # Prefix stems let the model generalize across inflections of a word.
    yield words.block.hashes(
        words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
    ), 0
    for lookahead in (1, 2):
        yield hashes[:-lookahead] * _PAIR_FACTOR + hashes[lookahead:], lookahead


def present_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two parallel arrays.

    Features are unigrams, stems, bigrams and one-word skip-grams. Each kind has its own index
    range, so the many word pairs never collide with unigrams. `feature_mask` is an optional boolean
    mask over all features that selects which to return.
    """
    words = Words.normalized(texts)
    row_indices, packed_pairs = words.rows, []
    for kind, (hashes, lookahead) in enumerate(_hashes_by_kind(words)):
        features = (hashes >> (64 - _BITS_PER_KIND)).view(np.int64) + (
            kind << _BITS_PER_KIND
        )
        positions = (
            np.arange(len(features))
            if feature_mask is None
            else np.flatnonzero(feature_mask[features])
        )
        positions = positions[
            row_indices[positions] == row_indices[positions + lookahead]
        ]
        packed_pairs.append(row_indices[positions] << 32 | features[positions])
    unique_pairs = distinct(np.concatenate(packed_pairs))
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF
