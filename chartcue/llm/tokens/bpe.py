"""Byte-pair encoding (BPE) and decoding that match the output of the `tokenizers` library."""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chartcue.llm.blocks import Block, iter_slices
from chartcue.llm.runtime import text_or_empty, with_computed_columns
from chartcue.llm.tokens.merge_tree import MergeTable, merge_words
from chartcue.llm.tokens.pieces import encode_texts
from chartcue.llm.tokens.spec import (
    byte_alphabet,
    supports_piecewise_encoding,
    has_plain_added_tokens,
    read_tokenizer,
    flatten_steps,
    get_word_pattern,
)


def _lower_case(text: str) -> str:
    """Lowercase each character independently, bypassing Unicode's final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_case
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"the normalizer {step} is not supported")


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Characters are classified using the Unicode tables of Python and `regex`. Results for newer
    characters can differ from implementations that use an older Unicode version.
    """

    def __init__(self, spec: dict) -> None:
        """Initialize from a parsed tokenizer file, ignoring truncation, padding and post-processor.

        Raises:
            ValueError: If the spec uses options that this implementation cannot reproduce exactly.
        """
        model = spec["model"]
        pattern = get_word_pattern(spec)
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"only BPE without {', '.join(unsupported)} is supported")
        if (
            not pattern
            or decoder not in (None, "ByteLevel")
            or not has_plain_added_tokens(spec)
        ):
            raise ValueError(
                "only byte-level tokenizers with literal added tokens are supported"
            )

        self.piecewise = supports_piecewise_encoding(spec)
        self._normalizers = [
            _build_normalizer(step) for step in flatten_steps(spec["normalizer"])
        ]
        self._words = regex.compile(pattern)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )

        vocabulary = model["vocab"]
        alphabet = byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(merges)

        self._spaced = decoder is None
        self._spellings = self._spell({**vocabulary, **self._added}, alphabet)

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Load a tokenizer from a `tokenizer.json` file."""
        return cls(json.loads(read_tokenizer(path)))

    def _spell(
        self, token_to_id: dict[str, int], alphabet: list[str]
    ) -> pa.BinaryArray:
        """Build the id-to-bytes decoding table, with a trailing empty entry for unknown ids."""
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            if self._spaced:
                id_to_bytes[token_id] = f" {token}".encode()
            elif char_to_byte.keys() >= set(token):
                id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
            else:
                id_to_bytes[token_id] = token.encode()
        return pa.array(id_to_bytes, pa.binary())

    def _split(self, texts: list[str]) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize texts into (words, per-text word offsets, added token ids by word index)."""
        has_added_tokens = self._added and self._added_pattern.search("".join(texts))
        words, offsets, added_ids = [], [0], {}
        for text in texts:
            for part in (
                self._added_pattern.split(text) if has_added_tokens else (text,)
            ):
                if has_added_tokens and part in self._added:
                    added_ids[len(words)] = self._added[part]
                    # Use a single-byte word as a placeholder, since it has no pairs to merge.
                    words.append("?")
                    continue
                for normalize in self._normalizers:
                    part = normalize(part)
                words += self._words.findall(part)
            offsets.append(len(words))
        return words, offsets, added_ids

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Encode each text to token ids, packed as little-endian unsigned 32-bit integers."""
        words, text_offsets, added_ids = self._split(texts)
        block = Block.of(pa.array(words, pa.large_string()))
        symbols = self._inner_ids[block.data]
        last_byte_indices = block.offsets[1:][block.sizes > 0] - 1
        symbols[last_byte_indices] = self._final_ids[block.data[last_byte_indices]]
        symbols[block.offsets[list(added_ids)]] = list(added_ids.values())
        ids, word_offsets = merge_words(symbols, block.offsets, self._merges)
        return Block(
            ids.astype("<u4").view(np.uint8), 4 * word_offsets[text_offsets]
        ).to_arrow()

    def decode(self, packed: pa.Array) -> pa.StringArray:
        """Decode each row of packed ids, keeping special tokens and dropping unknown ids."""
        block = Block.of(packed)
        ids = np.minimum(block.data.view("<u4"), len(self._spellings) - 1)
        decoded = Block.of(self._spellings.take(ids))
        texts = (
            Block(decoded.data, decoded.offsets[block.offsets // 4])
            .to_arrow()
            .to_pylist()
        )
        start = int(self._spaced)
        return pa.array(
            [text[start:].decode(errors="replace") for text in texts], pa.string()
        )


def with_token_ids(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add `token_ids`, the untruncated encoding of `text` as packed little-endian uint32 values.

    No special tokens are added, but any that appear literally in the text are recognised. Null or
    empty text produces no tokens. Rows are encoded independently without a shuffle, so document
    ids may be null or duplicated.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for ids in encode_texts(
            batches, broadcast.value.encode, broadcast.value.piecewise
        ):
            yield {"token_ids": ids}

    return with_computed_columns(docs, encode, "token_ids binary", text_or_empty())


def with_decoded_text(tokens_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`. Null or empty ids give an empty string.

    A tokenizer without a decoder joins its tokens with spaces. Invalid UTF-8 bytes are replaced
    with U+FFFD.
    """
    broadcast = tokens_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for packed in batches:
            for rows in iter_slices(packed, 1 << 20):
                yield {"decoded": broadcast.value.decode(packed[rows])}

    return with_computed_columns(tokens_df, decode, "decoded string", "token_ids")


def with_round_trip(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_text` in a single pass, and add `n_tokens`."""
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[dict]:
        for packed in encode_texts(
            batches, broadcast.value.encode, broadcast.value.piecewise
        ):
            for ids in (packed[rows] for rows in iter_slices(packed, 1 << 20)):
                counts = Block.of(ids).sizes // 4
                yield {
                    "n_tokens": counts,
                    "token_ids": ids,
                    "decoded": broadcast.value.decode(ids),
                }

    schema = "n_tokens long, token_ids binary, decoded string"
    return with_computed_columns(docs, encode_and_decode, schema, text_or_empty())
