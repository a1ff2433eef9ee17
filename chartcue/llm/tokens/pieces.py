"""Piecewise tokenization with a cache, to avoid re-encoding repeated words within a task."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa

from chartcue.llm.blocks import Block, iter_slices
from chartcue.llm.tokens.spec import WORD_ENDING_MARKS

_BLOCK_BYTES = 3 << 20
_PIECE_CACHE_SIZE = 1 << 19
_OTHER, _SPACE, _LETTER = range(3)
_SPLIT_BYTES = f" \n{WORD_ENDING_MARKS}".encode()
_IS_SPLIT_BYTE = np.isin(np.arange(256), list(_SPLIT_BYTES))

EncodeFn = Callable[[list[str]], pa.BinaryArray]


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from two UTF-8 bytes to the class of the character ending there.

    Ambiguous byte pairs are conservatively classified as whitespace or non-letters.
    """
    char_classes = np.full((256, 256), _OTHER, np.uint8)
    # U+3000 is the highest whitespace code point. Only letters of up to two bytes are unambiguous.
    for char in map(chr, range(0x3001)):
        encoded = char.encode()
        index = (slice(None), encoded[0]) if len(encoded) == 1 else tuple(encoded[-2:])
        is_unicode_3_2_letter = unicodedata.ucd_3_2_0.category(char).startswith("L")
        if char.isspace():
            char_classes[index] = _SPACE
        elif len(encoded) <= 2 and is_unicode_3_2_letter and char.lower().isalpha():
            char_classes[index] = _LETTER
    return char_classes


def find_piece_offsets(block: Block) -> np.ndarray:
    """Return byte offsets that never fall inside a word under the supported split patterns.

    These are text boundaries, a space or newline after non-whitespace, word-ending punctuation
    after a letter, and an ASCII letter after such a newline.
    """
    data = block.data
    indices = np.flatnonzero(data <= max(_SPLIT_BYTES))
    indices = indices[_IS_SPLIT_BYTE[data[indices]]]
    delimiters = data[indices]
    prev_class = _build_char_class_table()[
        data.take(indices - 2, mode="clip"), data[indices - 1]
    ]
    splits = np.zeros(len(data) + 1, bool)
    splits[indices] = (prev_class == _LETTER) | (
        (prev_class == _OTHER) & (delimiters <= ord(" "))
    )
    newlines = indices[delimiters == ord("\n")]
    lowered = data.take(newlines + 1, mode="clip") | 0x20
    splits[
        newlines[splits[newlines] & (lowered >= ord("a")) & (lowered <= ord("z"))] + 1
    ] = True
    splits[block.offsets] = True
    return np.flatnonzero(splits)


class PieceCache:
    """A bounded cache of token ids by text piece. Eviction affects only speed, never results."""

    def __init__(self, encode: EncodeFn) -> None:
        self._encode = encode
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, block: Block) -> pa.BinaryArray:
        """Return the packed token ids of each text, encoding only the uncached pieces."""
        offsets = find_piece_offsets(block)
        num_cached = len(self._pieces)
        pieces = Block(block.data, offsets).to_arrow()
        # Dictionary encoding orders values by first occurrence, so cached pieces come first.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        distinct = dict_array.dictionary
        misses = dict_array.dictionary[num_cached:].cast(pa.string())
        parts = (
            misses[s].to_numpy(zero_copy_only=False)
            for s in iter_slices(misses, 1 << 17)
        )
        piece_ids = pa.concat_arrays(
            [self._ids, *(self._encode(part.tolist()) for part in parts)]
        )
        ids = Block.of(piece_ids.take(dict_array.indices[num_cached:]))

        # Evict the newest pieces first, since frequent words tend to appear early.
        while (
            len(distinct) > _PIECE_CACHE_SIZE
            or distinct.nbytes > 32 * _PIECE_CACHE_SIZE
        ):
            distinct = distinct[: len(distinct) * 3 // 4]
        self._pieces, self._ids = distinct, piece_ids[: len(distinct)]
        return Block(
            ids.data, ids.offsets[np.searchsorted(offsets, block.offsets)]
        ).to_arrow()


def make_text_encoder(
    encode: EncodeFn, piecewise: bool
) -> Callable[[Iterable[pa.Array]], Iterator]:
    """Build a broadcastable function that encodes batches of texts to packed token ids.

    With `piecewise`, `encode` is called only on cache misses. Workers reuse broadcast values
    across tasks, so later tasks start with a warm cache.
    """
    return partial(_encode_batches, encode, PieceCache(encode) if piecewise else None)


def _encode_batches(
    encode: EncodeFn, known: PieceCache | None, batches: Iterable[pa.Array]
) -> Iterator[pa.BinaryArray]:
    for texts in batches:
        for part in (texts[rows] for rows in iter_slices(texts, _BLOCK_BYTES)):
            yield (
                known.encode(Block.of(part))
                if known
                else encode(part.fill_null("").to_pylist())
            )


def encode_texts(
    batches: Iterable[pa.Array], encode: EncodeFn, piecewise: bool
) -> Iterator[pa.BinaryArray]:
    """Encode texts to packed ids. With `piecewise`, `encode` is called only on cache misses."""
    return make_text_encoder(encode, piecewise)(batches)
