"""Sliding-window SimHash fingerprints and multi-index hashing for Hamming radius search.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

import numpy as np

from chartcue.llm.blocks import distinct, sizes_to_offsets, concat_ranges

MAX_WEIGHT = 8
# A window's net vote for each bit must fit in a signed 16-bit counter.
MAX_WINDOW = 4095

_NUM_BLOCKS = 4
_LANE_LSB_MASK = 0x0001000100010001


def _build_vote_table() -> np.ndarray:
    """Precompute signed bit votes for each (weight, byte), packed into the lanes of two int64s."""
    signs = 2 * (np.arange(256)[:, None] >> np.arange(8) & 1) - 1
    lanes = (signs.reshape(256, 2, 4) << 16 * np.arange(4)).sum(axis=2)
    return np.concatenate([weight * lanes for weight in range(MAX_WEIGHT + 1)])


_VOTE_TABLE = _build_vote_table()


class SlidingSimHash:
    """Compute the SimHash of any window from prefix sums of weighted feature votes.

    Each 64-bit integer packs the counters for four bits, so sixteen sums cover a fingerprint. The
    prefix sums overflow and borrow across lanes, but their differences over a window are exact.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        vote_indices = np.repeat(weights.astype(np.intp) << 8, 8) + hashes.view(
            np.uint8
        )
        self._sums = np.zeros((len(hashes) + 1, 16), np.int64)
        np.cumsum(
            _VOTE_TABLE.take(vote_indices, axis=0).reshape(-1, 16),
            axis=0,
            out=self._sums[1:],
        )
        # Bias each counter so its top bit is set if and only if the net vote is positive.
        self._biased = self._sums + 0x7FFF * _LANE_LSB_MASK

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the SimHash fingerprint of each window of `size` consecutive features."""
        counters = (self._biased[size:] - self._sums[:-size]).view(np.int16)
        return np.packbits(counters < 0, bitorder="little").view(np.uint64)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return (
        fingerprints.view(np.uint16)
        .reshape(-1, _NUM_BLOCKS)
        .T.astype(np.intp, order="C")
    )


class HammingIndex:
    """Index for finding all stored fingerprints within Hamming distance `radius` of a query.

    In any match, at least one of the four 16-bit blocks differs by at most `radius // 4` bits. Each
    block's table indexes a fingerprint under every value within that distance, so a query needs
    four lookups. A radius below 3 needs fewer, since one of any `radius + 1` blocks is identical.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(1 << 16)) <= radius // _NUM_BLOCKS
        )
        self._tables = []
        for block in _split_into_blocks(fingerprints)[: radius + 1]:
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=1 << 16)
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (sizes > 0, sizes_to_offsets(sizes).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored fingerprint indices of all distinct matches."""
        matches = []
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_ids = np.flatnonzero(occupied[block])
            starts = offsets[block[query_ids]]
            sizes = offsets[block[query_ids] + 1] - starts
            query_ids = np.repeat(query_ids, sizes)
            candidate_ids = entries[concat_ranges(starts, sizes)]
            in_radius = (
                np.bitwise_count(queries[query_ids] ^ self._fingerprints[candidate_ids])
                <= self._radius
            )
            matches.append(query_ids[in_radius] << 32 | candidate_ids[in_radius])
        unique_matches = distinct(np.concatenate(matches))
        return unique_matches >> 32, unique_matches & 0xFFFFFFFF
