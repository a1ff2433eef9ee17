"""Batch encoding of short texts with the Hugging Face `tokenizers` library."""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chartcue.llm.blocks import Block, sizes_to_offsets
from chartcue.llm.tokens.spec import (
    BYTE_LEVEL_PATTERN,
    byte_alphabet,
    supports_piecewise_encoding,
    get_word_pattern,
)

# Latin or Cyrillic letters after an optional space, which the byte-level pattern never splits.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+$"
_WORDS_PER_CALL = 48


def _find_separator_byte(spec: dict) -> int | None:
    """Find a control byte that appears in no merge rule, for use as a word separator.

    Returns None if there is no such byte or plain words cannot be passed directly to the model.
    """
    model = spec["model"]
    unsupported = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (
        not supports_piecewise_encoding(spec)
        or get_word_pattern(spec) != BYTE_LEVEL_PATTERN
        or spec["normalizer"] is not None
        or any(token["content"].strip().isalpha() for token in spec["added_tokens"])
        or "merges" not in model
        or any(map(model.get, unsupported))
    ):
        return None
    unmerged = model["vocab"].keys() - set("".join(map("".join, model["merges"])))
    return next(
        (byte for byte, char in enumerate(byte_alphabet()[:32]) if char in unmerged),
        None,
    )


class HuggingFaceTokenizer:
    """Wraps any Hugging Face tokenizer, without truncating, padding or adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.piecewise = supports_piecewise_encoding(spec)
        self._separator = _find_separator_byte(spec)
        self._letters = np.array(list(map(ord, byte_alphabet())), "<u2")

    def _encode_any(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int64), sizes_to_offsets(sizes)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words directly with the BPE model, in chunks delimited by an unmergeable byte."""
        block = Block.of(words)
        model = self._tokenizer.model
        code_points = self._letters[
            np.insert(block.data, block.offsets[1:], self._separator)
        ]
        joined = code_points.tobytes().decode("utf-16-le")
        chunk_starts = (block.offsets[:-1] + np.arange(len(words)))[
            ::_WORDS_PER_CALL
        ].tolist()
        chunks = [joined[start:stop] for start, stop in pairwise([*chunk_starts, None])]
        encodings = Tokenizer(model).encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        sep_indices = np.flatnonzero(
            ids == model.token_to_id(chr(self._letters[self._separator]))
        )
        return np.delete(ids, sep_indices), np.append(
            0, sep_indices - np.arange(len(sep_indices))
        )

    def encode(self, texts: list[str], id_bytes: int) -> pa.BinaryArray:
        """Encode each text to ids, packed as little-endian unsigned integers of `id_bytes` bytes.

        Plain words take a fast path that skips pre-tokenization and calls the model directly.
        """
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
            return Block(
                ids.astype(f"<u{id_bytes}").view(np.uint8), id_bytes * offsets
            ).to_arrow()

        text_array = pa.array(texts, pa.large_string())
        if self._separator is None:
            return pack_ids(*self._encode_any(text_array))
        is_word = pc.match_substring_regex(text_array, _PLAIN_WORD_PATTERN)
        encoded_non_words = pack_ids(
            *self._encode_any(text_array.filter(pc.invert(is_word)))
        )
        encoded_words = pack_ids(*self._encode_words(text_array.filter(is_word)))
        restore_indices = pc.rank(is_word, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([encoded_non_words, encoded_words]).take(
            restore_indices
        )
