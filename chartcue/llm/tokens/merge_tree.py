"""BPE merging with a segment tree over the ranks of adjacent pairs.

Each word has a tree with one leaf per symbol, which packs the (rank, position) of the pair starting
there. Internal nodes store the minimum of their children, so the root is the leftmost pair with the
lowest rank. A merge updates three leaves and their ancestors, so a word of n bytes takes
O(n log n). Words of similar length are vectorized, with one merge per word in each NumPy step.
Length buckets with few words, as is typical for very long words, are processed one word at a time.
"""

from functools import cached_property

import numpy as np

from chartcue.llm.blocks import mix64, sizes_to_offsets, concat_ranges

_NO_RANK = np.iinfo(np.int32).max
_NO_MERGE = _NO_RANK << 32
_TOMBSTONE = -1
# Break-even point: one vectorized step costs about as much as this many scalar merges.
_MIN_VECTORIZED_ROWS = 16


class MergeTable:
    """A hash table from token id pairs to merge ranks, with vectorized linear probing."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        """Build the table from (left id, right id, merged id) tuples in rank order."""
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        by_key = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        keys = np.array(list(by_key), np.int64)
        ranks = np.array(list(by_key.values()), np.int64)
        self._mask = (4 << len(keys).bit_length()) - 1
        self._keys = np.full(self._mask + 1, _TOMBSTONE)
        self._ranks = np.full(self._mask + 1, _NO_RANK)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == _TOMBSTONE
            self._keys[slots[is_empty]] = keys[is_empty]
            stored = self._keys[slots] == keys
            self._ranks[slots[stored]] = ranks[stored]
            keys = keys[~stored]
            ranks = ranks[~stored]
            slots = (slots[~stored] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys.view(np.uint64)).view(np.int64) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Unmergeable pairs get `_NO_RANK`, which exceeds every rank."""
        keys = left << 32 | right
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _TOMBSTONE))
        while len(pending):
            slots[pending] = (slots[pending] + 1) & self._mask
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _TOMBSTONE)]
        return self._ranks[slots]

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """Merge ranks keyed by `left << 32 | right`, for scalar lookups."""
        is_occupied = self._keys != _TOMBSTONE
        return dict(
            zip(self._keys[is_occupied].tolist(), self._ranks[is_occupied].tolist())
        )


def _merge_row(row: np.ndarray, table: MergeTable) -> None:
    """Merge one word in place. `row` must have a power-of-two length and end in a tombstone."""
    ids = row.tolist()
    width = len(row)
    get_rank = table.rank_by_pair.get
    next_pos = list(range(1, width + 1))
    prev_pos = list(range(-1, width - 1))
    # Node 1 is the root, and the children of node i are 2i and 2i + 1.
    tree = [_NO_MERGE] * (2 * width)

    def update_tree(pos: int) -> None:
        rank = (
            None
            if ids[pos] == _TOMBSTONE
            else get_rank(ids[pos] << 32 | ids[next_pos[pos]])
        )
        node = width + pos
        min_value = _NO_MERGE if rank is None else rank << 32 | pos
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    for pos in range(ids.index(_TOMBSTONE)):
        update_tree(pos)
    while (best_pair := tree[1]) < _NO_MERGE:
        left = best_pair & 0xFFFFFFFF
        right = next_pos[left]
        ids[left], ids[right] = table.merged.item(best_pair >> 32), _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        update_tree(right)
        if left:
            update_tree(prev_pos[left])
        update_tree(left)
    row[:] = ids


def _merge_rows(ids: np.ndarray, height: int, table: MergeTable) -> None:
    """Merge a batch of words in place. Each is a row of 2 ** height ids ending in a tombstone."""
    next_pos = np.arange(1, len(ids) + 1)
    prev_pos = np.arange(-1, len(ids) - 1)

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        return table.ranks(ids[positions], ids[next_pos[positions]]) << 32 | positions

    # All trees share one array per level: the children of node i are 2i and 2i + 1 one level down.
    levels = [np.full(len(ids), _NO_MERGE)]
    occupied = np.flatnonzero(ids != _TOMBSTONE)
    levels[0][occupied] = compute_leaves(occupied)
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

    roots = levels[-1]
    while len(best_pairs := roots[roots < _NO_MERGE]):
        left = best_pairs & 0xFFFFFFFF
        right = next_pos[left]
        ids[left], ids[right] = table.merged[best_pairs >> 32], _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left

        non_initial = left[left & ((1 << height) - 1) != 0]
        dirty_leaves = np.concatenate([left, prev_pos[non_initial]])
        levels[0][dirty_leaves], levels[0][right] = (
            compute_leaves(dirty_leaves),
            _NO_MERGE,
        )
        nodes = np.concatenate([dirty_leaves, right])
        for child_level, parent_level in zip(levels, levels[1:]):
            min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = min_values


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge within each word until no mergeable pair remains. Return the new ids and offsets."""
    symbols = symbols.astype(np.int64)
    sizes = np.diff(offsets)
    heights = np.frexp(sizes)[1]
    for height in np.unique(heights[sizes > 1]).tolist():
        word_indices = np.flatnonzero(heights == height)
        source_indices = concat_ranges(offsets[word_indices], sizes[word_indices])
        target_indices = concat_ranges(
            np.arange(len(word_indices)) << height, sizes[word_indices]
        )
        padded_ids = np.full(len(word_indices) << height, _TOMBSTONE)
        padded_ids[target_indices] = symbols[source_indices]
        if len(word_indices) >= _MIN_VECTORIZED_ROWS:
            _merge_rows(padded_ids, height, table)
        else:
            for row in padded_ids.reshape(len(word_indices), -1):
                _merge_row(row, table)
        symbols[source_indices] = padded_ids[target_indices]
    keep_mask = symbols != _TOMBSTONE
    return symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets]
