"""Match texts against a bounded set of benchmark items."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartcue.llm.blocks import Words, run_offsets
from chartcue.llm.decontamination.overlap import ShingleIndex, shingle_weights
from chartcue.llm.decontamination.simhash import (
    MAX_WEIGHT,
    MAX_WINDOW,
    HammingIndex,
    SlidingSimHash,
)

_WINDOWS_PER_BATCH = 1 << 13


class Leak(NamedTuple):
    """The passage of a text that best matches a benchmark item. `text` and `item` are indices."""

    text: int
    item: int
    first_word: int
    n_words: int
    similarity: float


def window_size(item_length: int) -> int:
    """Round an item's word count down by less than 20% so items of similar length share a scan."""
    size = 1
    while (next_size := size + max(1, size // 4)) <= min(item_length, MAX_WINDOW):
        size = next_size
    return size


def weighted_shingles(words: list[bytes], size: int) -> Counter:
    """Map each shingle of `size` words to its total word weight across all occurrences."""
    weights = [min(len(word), MAX_WEIGHT) for word in words]
    shingles = Counter()
    for start in range(len(words) - size + 1):
        shingles[tuple(words[start : start + size])] += sum(
            weights[start : start + size]
        )
    return shingles


def weighted_similarity(left: Counter, right: Counter) -> float:
    """Return the weighted Dice coefficient of two shingle counters."""
    return 2 * (left & right).total() / (left.total() + right.total())


def _weights(words: Words) -> np.ndarray:
    return np.minimum(words.ends - words.starts, MAX_WEIGHT)


def _compute_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and weight. Longer words are rarer and thus more informative."""
    return words.hashes(), _weights(words)


def _search_index(
    index: HammingIndex,
    words: Words,
    window_length: int,
    offset: int,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return the text index, word offset and fingerprint ID of each match within a single text."""
    window_indices, match_ids = index.search(fingerprints)
    starts = offset + window_indices
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    in_bounds = starts + window_length <= words.offsets[rows + 1]
    return np.stack([rows, starts - words.offsets[rows], match_ids])[:, in_bounds]


class ItemMatcher:
    """Find candidate passages with sliding-window SimHash and verify them by shingle similarity.

    A passage has the same length as the item unless it is truncated at a text boundary. Passages
    with an item-sized window within Hamming distance `radius` of the item's are checked first.
    Truncated or edited quotes often fall outside that radius, so shingle-sized windows are also
    indexed to find every passage that could meet the threshold. The best similarity therefore
    equals that of an exhaustive search, regardless of the radius.
    """

    def __init__(
        self, items: pa.Array, radius: int, shingle_words: int, threshold: float
    ) -> None:
        self._items = Words.normalized(items)
        self._shingle_words = shingle_words
        self._threshold = threshold
        hashes, weights = _compute_word_features(self._items)
        windows = defaultdict(list)
        shingles = defaultdict(list)
        for item in np.flatnonzero(self._items.counts).tolist():
            span = slice(*self._items.offsets[item : item + 2])
            size = window_size(span.stop - span.start)
            simhash = SlidingSimHash(hashes[span], weights[span])
            fingerprints = simhash.fingerprints(size)
            windows[size].append(
                (
                    fingerprints,
                    np.full(len(fingerprints), item),
                    np.arange(len(fingerprints)),
                )
            )
            size = min(shingle_words, int(span.stop - span.start))
            fingerprints = simhash.fingerprints(size)
            shingles[size].append(
                (item, fingerprints, shingle_weights(weights[span], size))
            )
        self._shingles = {
            size: ShingleIndex(size, entries) for size, entries in shingles.items()
        }
        self._indexes = {}
        for size, entries in windows.items():
            fingerprints, item_indices, window_offsets = map(
                np.concatenate, zip(*entries)
            )
            self._indexes[size] = (
                HammingIndex(fingerprints, radius),
                item_indices,
                window_offsets,
            )

    def _windows(self, words: Words) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield batches of (index window size, actual window size, word offset, fingerprints)."""
        hashes, weights = _compute_word_features(words)
        sizes = sorted({*self._indexes, *self._shingles})
        max_size = max(sizes, default=0)
        for offset in range(0, len(hashes), _WINDOWS_PER_BATCH):
            span = slice(offset, offset + _WINDOWS_PER_BATCH + max_size)
            simhash = SlidingSimHash(hashes[span], weights[span])
            for size in sizes:
                yield size, size, offset, simhash.fingerprints(size)[
                    :_WINDOWS_PER_BATCH
                ]
        # A text shorter than the window can still contain most of an item; treat it as one window.
        for row in np.flatnonzero((words.counts > 0) & (words.counts < max_size)):
            start, stop = words.offsets[row : row + 2].tolist()
            simhash = SlidingSimHash(hashes[start:stop], weights[start:stop])
            text_fingerprint = simhash.fingerprints(stop - start)
            for size in self._indexes:
                if size > stop - start:
                    yield size, stop - start, start, text_fingerprint

    def _candidates(
        self, words: Words
    ) -> dict[tuple[int, int], list[tuple[float, int]]]:
        """Map each (text, item) pair to (similarity upper bound, start) pairs, highest first."""
        votes = defaultdict(Counter)
        shingle_matches = defaultdict(list)
        for size, window_length, *batch in self._windows(words):
            if size in self._indexes:
                index, item_indices, window_offsets = self._indexes[size]
                rows, starts, match_ids = _search_index(
                    index, words, window_length, *batch
                )
                hits = np.stack(
                    [rows, item_indices[match_ids], starts - window_offsets[match_ids]],
                    axis=1,
                )
                for row, item, start in hits.tolist():
                    votes[row, item][start] += 1
            if size in self._shingles and window_length == size:
                shingle_matches[size].append(
                    _search_index(
                        self._shingles[size].fingerprints, words, size, *batch
                    )
                )
        candidates = defaultdict(list)
        for pair, counts in votes.items():
            ranked = sorted(counts.items(), key=lambda vote: (-vote[1], vote[0]))
            candidates[pair] = [(1.0, start) for start, _ in ranked]
        weights = _weights(words)
        for size, match_batches in shingle_matches.items():
            rows, positions, match_ids = np.concatenate(match_batches, axis=1)
            for run_start, run_stop in pairwise(run_offsets(rows).tolist()):
                row = int(rows[run_start])
                span = slice(run_start, run_stop)
                query = (
                    weights[slice(*words.offsets[row : row + 2])],
                    positions[span],
                    match_ids[span],
                )
                for item, passages in self._shingles[size].passages(
                    *query, self._threshold
                ):
                    candidates[row, item] += passages
        return candidates

    def leaks(self, texts: pa.Array) -> Iterator[Leak]:
        """Yield the best passage for each (text, item) pair that meets the similarity threshold."""
        words = Words.normalized(texts)
        for (row, item), passages in self._candidates(words).items():
            item_words = self._items.spelled(*self._items.offsets[item : item + 2])
            size = min(self._shingle_words, len(item_words))
            item_shingles = weighted_shingles(item_words, size)
            text_start, text_stop = words.offsets[row : row + 2].tolist()
            best = Leak(row, item, 0, 0, 0.0)
            for upper_bound, offset in passages:
                if upper_bound <= best.similarity:
                    break
                offset += text_start
                start = max(offset, text_start)
                stop = min(offset + len(item_words), text_stop)
                shingles = weighted_shingles(words.spelled(start, stop), size)
                if (
                    similarity := weighted_similarity(item_shingles, shingles)
                ) > best.similarity:
                    best = Leak(row, item, start - text_start, stop - start, similarity)
            if best.similarity >= self._threshold:
                yield best
