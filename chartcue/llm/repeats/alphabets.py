"""Tokenizers that represent texts as symbol sequences of either UTF-8 bytes or words."""

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartcue.llm.blocks import Block, Words, sizes_to_offsets, concat_ranges


class ByteSymbols:
    """A batch of texts tokenized into bytes. Text `i` starts at symbol index `offsets[i]`."""

    COUNT_COLUMN = "n_bytes"
    KEPT_COLUMN = "kept_bytes"
    SYMBOL_BYTES = 1

    def __init__(self, texts: pa.Array) -> None:
        self._block = Block.of(texts)
        self.offsets = self._block.offsets

    def values(self) -> np.ndarray:
        """Return the numeric value of each symbol."""
        return self._block.data

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the bytes of each half-open symbol range."""
        return self._block.excerpts(starts, ends).to_arrow()

    @staticmethod
    def prefix(text: Column, count: Column) -> Column:
        """Return the first `count` symbols of a value produced by `spell`."""
        return F.substring(text, 1, count)

    @staticmethod
    def split(text: bytes) -> bytes:
        """Return a single text as a sequence of symbols."""
        return text

    @staticmethod
    def join(parts: Iterable[bytes]) -> bytes:
        """Concatenate slices of `split` output into a text."""
        return b"".join(parts)


class WordSymbols:
    """A batch of texts tokenized on ASCII whitespace, with the same interface as `ByteSymbols`."""

    COUNT_COLUMN = "n_words"
    KEPT_COLUMN = "kept_text"
    # Low estimate of the size of a word plus its separator, used to estimate the task count.
    SYMBOL_BYTES = 4

    def __init__(self, texts: pa.Array) -> None:
        self._words = Words.between_spaces(texts)
        self.offsets = self._words.offsets

    def values(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._words.hashes()

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract the text of each half-open word range, with one space after every word."""
        word_indices = concat_ranges(starts, ends - starts)
        byte_starts = self._words.starts[word_indices]
        sizes = self._words.ends[word_indices] - byte_starts + 1
        data = self._words.block.data.take(
            concat_ranges(byte_starts, sizes), mode="clip"
        )
        word_offsets = sizes_to_offsets(sizes)
        data[word_offsets[1:] - 1] = ord(" ")
        return Block(data, word_offsets[sizes_to_offsets(ends - starts)]).to_arrow()

    @staticmethod
    def prefix(text: Column, count: Column) -> Column:
        """Return the first `count` words of a value produced by `spell`."""
        return F.call_function(
            "substring_index", text.cast("string"), F.lit(" "), count
        )

    @staticmethod
    def split(text: bytes) -> list[bytes]:
        """Split a single text into words."""
        return text.split()

    @staticmethod
    def join(parts: Iterable[list[bytes]]) -> bytes:
        """Join slices of `split` output, with one space between words."""
        return b" ".join(chain.from_iterable(parts))


Alphabet = type[ByteSymbols] | type[WordSymbols]
