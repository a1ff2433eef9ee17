"""Helpers for reading and inspecting tokenizer files in the `tokenizers` JSON format."""

import os
from pathlib import Path

# Tokenizers are broadcast in full, so their size is capped. Public ones are well below this limit.
MAX_TOKENIZER_BYTES = 64 << 20

# Pre-tokenization patterns used by public byte-level and word-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Punctuation that terminates a run of letters under both patterns.
WORD_ENDING_MARKS = '!"#$%&()*+,-.:;=?'

_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def flatten_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, flattening nested sequences."""
    if component is None:
        return []
    if component["type"] != "Sequence":
        return [component]
    children = component.get("normalizers") or component.get("pretokenizers") or []
    return [step for child in children for step in flatten_steps(child)]


def get_word_pattern(spec: dict) -> str | None:
    """Return the word regex of a supported byte-level pre-tokenizer, or None for any other."""
    match flatten_steps(spec["pre_tokenizer"]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def has_plain_added_tokens(spec: dict) -> bool:
    """Return whether all added tokens match literally in the raw text, regardless of context."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(
        token[option] for token in spec["added_tokens"] for option in options
    )


def supports_piecewise_encoding(spec: dict) -> bool:
    """Return whether splitting at `find_piece_offsets` is guaranteed to preserve the token ids."""
    delimiters = set(f" \n{WORD_ENDING_MARKS}")
    return (
        get_word_pattern(spec) in (BYTE_LEVEL_PATTERN, WORD_LEVEL_PATTERN)
        and all(
            step in _LOCAL_NORMALIZERS for step in flatten_steps(spec["normalizer"])
        )
        and has_plain_added_tokens(spec)
        and not any(
            set(token["content"]) & delimiters for token in spec["added_tokens"]
        )
        and not spec["model"].get("dropout")
    )


def byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping used by byte-level BPE.

    Printable, non-space bytes map to themselves; the rest get consecutive code points from U+0100.
    """
    printable_bytes = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    }
    unused_code_points = iter(range(256, 512))
    return [
        chr(b if b in printable_bytes else next(unused_code_points)) for b in range(256)
    ]
