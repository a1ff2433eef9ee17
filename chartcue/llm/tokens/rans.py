"""A static, interleaved range asymmetric numeral system (rANS) codec for token ids.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). The
i-th id belongs to lane i mod `num_lanes`. Each lane has its own state, and all lanes share one
stream of 32-bit words, so each NumPy step codes one id per lane. All integers are little-endian:

    header       magic, CRC-32 of the table, id count (8 bytes), lane count, ids per segment
    checkpoints  per segment: word offset (8 bytes), CRC-32 of its ids, 8 bytes of state per lane
    words        the encoded stream
    trailer      CRC-32 of all preceding bytes

Decoding can start at any checkpoint, so the segments of one block can be read in parallel.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

from chartcue.llm.blocks import sizes_to_offsets

PRECISION = 20
TOTAL_FREQUENCY = 1 << PRECISION

# Between steps, every state is in the interval [2 ** 31, 2 ** 63).
_MIN_STATE = 1 << 31
_MAX_LANES = 2048
_STEPS_PER_SEGMENT = 384
_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQII")


class CorruptTokensError(ValueError):
    """Raised when stored tokens do not match their checksums or frequency table."""


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype([("word", "<i8"), ("crc", "<u4"), ("states", "<i8", (num_lanes,))])


class FrequencyTable:
    """Token id frequencies normalized to `TOTAL_FREQUENCY`, shared by all blocks of a store."""

    def __init__(self, frequencies: np.ndarray | list[int]) -> None:
        self.frequencies = np.asarray(frequencies, np.int64)
        self.first_slots = sizes_to_offsets(self.frequencies)
        self.crc = zlib.crc32(self.frequencies.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts, indexed by id, giving every observed id a frequency of at least 1."""
        is_present = counts > 0
        if not is_present.any():
            return cls([TOTAL_FREQUENCY])
        remaining_slots = TOTAL_FREQUENCY - int(is_present.sum())
        frequencies = is_present + (counts * (remaining_slots / counts.sum())).astype(
            np.int64
        )
        frequencies[counts.argmax()] += TOTAL_FREQUENCY - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def owners(self) -> np.ndarray:
        """Lookup table from slot to token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies)


def encode(
    ids: np.ndarray, table: FrequencyTable, max_lanes: int = _MAX_LANES
) -> bytes:
    """Encode token ids as a single block that can be decoded with only the frequency table."""
    if len(ids) and (
        ids.max() >= len(table.frequencies) or not (table.frequencies > 0)[ids].all()
    ):
        raise ValueError("an id is missing from the frequency table")
    num_lanes = min(max_lanes, len(ids) // _STEPS_PER_SEGMENT + 1)
    segment_size = num_lanes * _STEPS_PER_SEGMENT
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, _MIN_STATE)
    words, words_written = [], 0
    # rANS is last-in, first-out, so encode in reverse to decode in the original order.
    for pos in reversed(range(0, len(ids), num_lanes)):
        syms = ids[pos : pos + num_lanes].astype(np.intp)
        frequency = table.frequencies[syms]
        state = states[: len(syms)]
        to_flush = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
        words.append(state[to_flush].astype("<u4").tobytes())
        words_written += len(to_flush)
        state[to_flush] >>= 32
        state += (
            state // frequency * (TOTAL_FREQUENCY - frequency) + table.first_slots[syms]
        )
        if pos % segment_size == 0:
            crc = zlib.crc32(ids[pos : pos + segment_size].astype("<u4"))
            checkpoints[pos // segment_size] = (words_written, crc, states)
    checkpoints["word"] = words_written - checkpoints["word"]
    header = _HEADER.pack(_MAGIC, table.crc, len(ids), num_lanes, segment_size)
    body = b"".join([header, checkpoints.tobytes(), *reversed(words)])
    return body + zlib.crc32(body).to_bytes(4, "little")


class EncodedBlock:
    """An rANS-encoded block whose checksum is verified on construction."""

    def __init__(self, payload: bytes, table: FrequencyTable) -> None:
        body = memoryview(payload)[:-4]
        if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
            payload[-4:], "little"
        ):
            raise CorruptTokensError("a block does not match its checksum")
        magic, table_crc, self.size, self._lanes, self._span = _HEADER.unpack_from(body)
        if (magic, table_crc) != (_MAGIC, table.crc):
            raise CorruptTokensError(
                "a block was not written with this frequency table"
            )
        self.segments = -(-self.size // self._span)
        dtype = _checkpoint_dtype(self._lanes)
        self._checkpoints = np.frombuffer(body, dtype, self.segments, _HEADER.size)
        self._words = np.frombuffer(
            body[_HEADER.size + self._checkpoints.nbytes :], "<u4"
        )
        self._table = table

    def decode_segment(self, segment_index: int) -> np.ndarray:
        """Decode one segment from its checkpoint and verify the checksum of the decoded ids."""
        table = self._table
        checkpoint = self._checkpoints[segment_index]
        ids = np.empty(min(self._span, self.size - segment_index * self._span), "<u4")
        state = checkpoint["states"].astype(np.int64)
        cursor = int(checkpoint["word"])
        for pos in range(0, len(ids), self._lanes):
            state = state[: len(ids) - pos]
            slot = state & (TOTAL_FREQUENCY - 1)
            syms = table.owners[slot].astype(np.intp)
            ids[pos : pos + len(syms)] = syms
            state = (
                table.frequencies[syms] * (state >> PRECISION)
                + slot
                - table.first_slots[syms]
            )
            to_fill = np.flatnonzero(state < _MIN_STATE)
            state[to_fill] = (
                state[to_fill] << 32 | self._words[cursor : cursor + len(to_fill)]
            )
            cursor += len(to_fill)
        if zlib.crc32(ids) != checkpoint["crc"]:
            raise CorruptTokensError("decoded ids do not match their checksum")
        return ids

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, decoding only the overlapping segments."""
        stop = self.size if stop is None else min(stop, self.size)
        first_segment = start // self._span
        segments = map(
            self.decode_segment, range(first_segment, -(-stop // self._span))
        )
        offset = first_segment * self._span
        return np.concatenate([np.empty(0, "<u4"), *segments])[
            start - offset : stop - offset
        ]
