"""Vectorized word tokenization and hashing over texts packed into a contiguous byte array."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a fast, stable `argsort` of non-negative integers below 2 ** 32."""
    packed_keys = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    packed_keys.sort()
    return packed_keys.view(np.int64) & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `length` symbols. High bits mix best."""
    if len(symbols) < length:
        return np.empty(0, np.uint64)
    symbol_hashes = symbols.astype(np.uint64, copy=False) * _GOLDEN
    hashes, window_size = symbol_hashes, 1
    for bit in f"{length:b}"[1:]:
        doubled = hashes[:-window_size] * pow(_GOLDEN, window_size, 1 << 64)
        doubled += hashes[window_size:]
        hashes, window_size = doubled, 2 * window_size
        if bit == "1":
            hashes = hashes[:-1] * _GOLDEN
            hashes += symbol_hashes[window_size:]
            window_size += 1
    return hashes


def iter_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a string or binary array at row boundaries into slices of about `target_bytes`."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = run_offsets(sizes_to_offsets(lengths)[:-1] // target_bytes)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


@dataclass(frozen=True)
class Block:
    """Byte strings in a contiguous buffer: string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Create a view of an Arrow string (UTF-8) or binary array. Nulls become empty strings."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the strings to an Arrow binary array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.data))]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_matrix(self, width: int) -> np.ndarray:
        """Return a zero-padded matrix with one row per string. No string may exceed `width`."""
        matrix = np.zeros((len(self.offsets) - 1, width), np.uint8)
        matrix[np.arange(width) < self.sizes[:, None]] = self.data
        return matrix

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Block":
        """Copy the given byte ranges of `data`, which may overlap, into a new block."""
        return Block(
            self.data.take(concat_ranges(starts, ends - starts)),
            sizes_to_offsets(ends - starts),
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range of `data`, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = ends - starts
        hashes = uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        hashes += sizes.view(np.uint64) * _GOLDEN
        long_indices = np.flatnonzero(sizes > 8)
        if len(long_indices):
            n_extra_chunks = (sizes[long_indices] - 1) >> 3
            range_indices = np.repeat(long_indices, n_extra_chunks)
            byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
            chunks = uint64_view[starts[range_indices] + byte_offsets]
            chunks &= _LOW_BYTE_MASKS.take(
                sizes[range_indices] - byte_offsets, mode="clip"
            )
            chunks += byte_offsets.view(np.uint64) * _GOLDEN
            hashes[long_indices] += np.add.reduceat(
                mix64(chunks), sizes_to_offsets(n_extra_chunks)[:-1]
            )
        return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word spans within a block. The words of text `i` start at word index `offsets[i]`."""

    block: Block
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        return cls._split(Block.of(texts), _NOT_SPACE)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of Unicode letters, marks and digits."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        return cls._split(Block.of(cleaned), _ALPHANUMERIC)

    @classmethod
    def _split(cls, block: Block, word_byte_table: bytes) -> "Words":
        in_word = np.frombuffer(block.data.tobytes().translate(word_byte_table), bool)
        can_start, can_end = np.zeros((2, len(in_word) + 1), bool)
        can_start[:-1] = can_end[1:] = in_word
        mid_word = can_start & can_end
        mid_word[block.offsets] = False
        starts = np.flatnonzero(can_start ^ mid_word)
        ends = np.flatnonzero(can_end ^ mid_word)
        return cls(block, starts, ends, np.searchsorted(starts, block.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return self.block.hashes(self.starts, self.ends)

    def spelled(self, first: int, stop: int) -> list[bytes]:
        """Return the bytes of each word in the index range `[first, stop)`."""
        data = self.block.data.data
        bounds = zip(self.starts[first:stop].tolist(), self.ends[first:stop].tolist())
        return [bytes(data[start:end]) for start, end in bounds]
